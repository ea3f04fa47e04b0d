"""Removing lines that repeat, exactly or within a few edits, across a corpus.

Equal lines of any length meet by their hash. Close ones are matched by a segment-partition join: a line cut into one segment
more than the allowed edits keeps at least one segment unchanged, so lines
within the threshold meet on an equal segment at a nearby place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pollumetry.llm.common import components, stored

MAX_EDITS = 2
# Shorter lines are within a few edits of each other by chance, so only their exact repeats count.
LEAST_CHARS = 40
# Characters hashed at a time, and lines remembered per task to skip those just indexed.
CHARS_AT_ONCE, REMEMBERED_LINES = 1 << 20, 500_000
# Members of one segment key are compared in blocks of this many lines.
BLOCK_LINES = 64
# Lines compared by one call; blocks of several keys share it.
LINES_AT_ONCE = 2000
# Cells of the filters that pick shared segments and the lines to verify: a byte each in every task.
FILTER_CELLS = 1 << 24
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def numbered_lines(text: str | None, least: int = 1) -> list[tuple[int, str]]:
    """Numbered lines of a text that have ``least`` characters or more without outer white space, which is cut off."""
    return [(i, line) for i, raw in enumerate((text or "").split("\n")) if len(line := raw.strip()) >= least]


def long_lines(text: str | None) -> list[tuple[int, str]]:
    """The numbered lines that are long enough to match within a few edits."""
    return numbered_lines(text, LEAST_CHARS)


def line_hash(line: str) -> int:
    """Signed 64-bit identity of a line."""
    value = xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def segment_starts(length: np.ndarray, i: int) -> np.ndarray:
    """Start of segment ``i`` of lines cut into ``MAX_EDITS + 1`` segments as even as possible; the last are longer."""
    parts = MAX_EDITS + 1
    return i * (length // parts) + np.maximum(0, i - (parts - length % parts))


def segment_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each line is indexed and probed, as (line number, key).

    A line is indexed under its own segments, and probes those that a line of
    equal length or up to ``MAX_EDITS`` shorter would have. Edits before and
    after a segment bound how far it can move. The hash of every substring comes
    from one running sum over all lines.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), base, np.uint64))) for base in (BASE, UNBASE))
    running = np.append(np.uint64(0), np.cumsum(codes * powers[:-1]))
    length = np.array([len(line) for line in lines])
    first = np.cumsum(length) - length
    numbers, keys = [], []
    for shorter in range(MAX_EDITS + 1):
        other = length - shorter
        for i in range(MAX_EDITS + 1):
            start, end = segment_starts(other, i), segment_starts(other, i + 1)
            for move in range(max(-i, shorter - (MAX_EDITS - i)), min(i, shorter + MAX_EDITS - i) + 1):
                low, high = first + start + move, first + end + move
                inside = (start + move >= 0) & (end + move <= length)
                low, high = np.where(inside, low, first), np.where(inside, high, first)
                segment = (running[high] - running[low]) * inverse[low]
                key = ((segment ^ (segment >> np.uint64(31))) * BASE + (other * (MAX_EDITS + 1) + i).astype(np.uint64)) * BASE
                numbers.append(np.flatnonzero(inside))
                keys.append((key ^ (key >> np.uint64(32)))[inside])
    return np.concatenate(numbers), np.concatenate(keys).view(np.int64)


def within_edits(pairs: list[tuple[str, str]], most: int = MAX_EDITS) -> np.ndarray:
    """Whether each pair of texts is within ``most`` edits, by a banded bit-parallel computation.

    Bit ``k`` of a word stands for the diagonal ``k - side`` of the edit-distance
    table, and all pairs take a step per character together. The words hold the
    vertical differences of a column within the band, which is one diagonal
    wider than needed on either side: a path that leaves it costs more than ``most``.
    """
    lengths = np.array([(len(a), len(b)) for a, b in pairs]).reshape(-1, 2)
    result = lengths.max(axis=1, initial=0) <= most
    near = np.flatnonzero((np.abs(lengths[:, 0] - lengths[:, 1]) <= most) & (lengths[:, 1] > 0))
    near = near[np.argsort(lengths[near, 1])]
    side = most + 1
    width = 2 * side + 1
    for chunk in np.array_split(near, max(1, int(lengths[near].sum()) // CHARS_AT_ONCE + 1)):
        if not len(chunk):
            continue
        m, n = lengths[chunk].T
        steps = int(n.max())
        left = np.zeros((steps + width + side, len(chunk)), np.uint32)
        right = np.zeros((steps, len(chunk)), np.uint32)
        for column, pair in enumerate(chunk):
            a, b = (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") + 1 for text in pairs[pair])
            left[side : side + len(a), column] = a
            right[: len(b), column] = b
        # Row r of the band in column j is row j + r - side of the table; rows above the table cost as much as its edge allows.
        full = (1 << width) - 1
        up = np.full(len(chunk), full & ~((1 << side) - 1), np.int64)  # +1 from the first row on
        down = np.zeros(len(chunk), np.int64)
        corner = np.zeros(len(chunk), np.int64)  # value on the main diagonal
        top = 1 << side
        for j in range(steps):
            equal = np.zeros(len(chunk), np.int64)
            for r in range(width):
                equal |= (left[j + r] == right[j]).astype(np.int64) << r
            # Table rows before the first never match.
            if j < side:
                equal &= full & ~((1 << (side - j)) - 1)
            flat = ((((equal & up) + up) ^ up) | equal | down) & full
            plus, minus = (down | ~(flat | up)) & full, flat & up
            corner += (j < n) & ((flat & top) == 0)
            shifted = flat >> 1
            up, down = (minus | ~(shifted | plus)) & full, shifted & plus
            ended = np.flatnonzero(n == j + 1)
            if len(ended):
                # From the main diagonal down or up to the last row, which is m - n rows away.
                value, gap = corner[ended], (m - n)[ended]
                for step in range(1, most + 1):
                    below, above = 1 << (side + step - 1), 1 << (side - step)
                    value = value + np.where(gap >= step, ((up[ended] & below) != 0).astype(int) - ((down[ended] & below) != 0), 0)
                    value = value - np.where(gap <= -step, ((up[ended] & above) != 0).astype(int) - ((down[ended] & above) != 0), 0)
                result[chunk[ended]] = value <= most
    return result


def line_places(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``line`` (its identity), ``row``, ``place`` (number in the text) and whether it is the ``first`` such line there."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int32(), pa.bool_())
        for batch in batches:
            found = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                seen: set[int] = set()
                for i, line in numbered_lines(text.as_py()):
                    found.append((identity := line_hash(line), row, i, identity not in seen))
                    seen.add(identity)
            columns = zip(*found) if found else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["line", "row", "place", "first"])

    return docs.select("row", "text").mapInArrow(listed, "line long, row long, place int, first boolean")


def cell_filter(df: DataFrame, column: str) -> Broadcast:
    """Marks, for every task, the cells that the numbers in ``column`` fall into; its size does not depend on their count."""
    cells = df.select(F.pmod(column, F.lit(FILTER_CELLS)).alias("cell")).groupBy(F.shiftright("cell", 5).alias("word"))
    masks = cells.agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 32 as int))")).alias("mask")).toPandas()
    table = np.zeros(FILTER_CELLS // 32, np.int64)
    table[masks["word"].to_numpy(np.int64)] = masks["mask"]
    return df.sparkSession.sparkContext.broadcast(np.unpackbits(table.astype("<u4").view(np.uint8), bitorder="little"))


def segment_index(docs: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """``key`` and ``line`` for all segments under which lines are indexed and probed, or those whose cells are ``wanted``.

    A task skips lines it has just seen.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        lines: list[str] = []
        size = 0

        def keyed() -> pa.RecordBatch:
            numbers, keys = segment_keys(lines)
            if wanted is not None:
                found = wanted.value[keys % FILTER_CELLS] == 1
                numbers, keys = numbers[found], keys[found]
            identity = np.array([line_hash(line) for line in lines], np.int64)
            return pa.record_batch([pa.array(keys), pa.array(identity[numbers])], ["key", "line"])

        for batch in batches:
            for text in batch["text"]:
                for _, line in long_lines(text.as_py()):
                    if (identity := line_hash(line)) not in seen:
                        seen.add(identity)
                        lines.append(line)
                        size += len(line)
                if size > CHARS_AT_ONCE:
                    yield keyed()
                    lines, size = [], 0
                if len(seen) > REMEMBERED_LINES:
                    seen.clear()
        if lines:
            yield keyed()

    return docs.select("text").mapInArrow(indexed, "key long, line long")


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the lines in ``wanted``; a filter keeps most others from being shuffled."""
    shared = cell_filter(wanted, "line")

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for text in batch["text"]:
                for _, line in long_lines(text.as_py()):
                    if cells[(identity := line_hash(line)) % FILTER_CELLS] and identity not in seen:
                        found[identity] = line
            seen = seen | found.keys() if len(seen) < REMEMBERED_LINES else set(found)
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["line", "text"])

    texts = docs.select("text").mapInArrow(picked, "line long, text string")
    return texts.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def linked_lines(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect close lines within each block pair (``key, low, high``) of ``rows``, without those that close a circle."""
    groups: dict[tuple[int, int, int], list[int]] = {}
    for i, block in enumerate(zip(rows["key"], rows["low"], rows["high"])):
        groups.setdefault(block, []).append(i)
    lines, texts, own = rows["line"].tolist(), rows["text"].tolist(), rows["own"].tolist()
    pairs = [(i, j) for (_, low, high), found in groups.items() for n, i in enumerate(found) for j in found[:n] if low == high or own[i] != own[j]]
    root: dict[int, int] = {}

    def find(line: int) -> int:
        while (above := root.get(line, line)) != line:
            root[line] = line = root.get(above, above)
        return line

    links = []
    for (i, j), close in zip(pairs, within_edits([(texts[i], texts[j]) for i, j in pairs])):
        if close and (a := find(lines[i])) != (b := find(lines[j])):
            root[a] = b
            links.append((lines[i], lines[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_lines(docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different lines within ``MAX_EDITS`` edits, enough to connect every group of them.

    Lines that share a segment key are compared in blocks of bounded size, so
    a segment common to very many lines is spread over tasks; each task returns
    the links that join its lines, not all its pairs.
    """
    shared = stored(segment_index(docs).groupBy("key").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least <> most").select("key"), "shared-segments")
    members = stored(segment_index(docs, cell_filter(shared, "key")).join(shared, "key").distinct(), "segment-members")
    texts = stored(line_texts(docs, members.select("line").distinct()), "line-texts")
    sizes = stored(members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks")), "segment-sizes")
    own = F.pmod(F.xxhash64("line"), "blocks").cast("int").alias("own")
    # A line meets the lines of every block once: the block pair (low, high) holds the lines of both.
    placed = members.join(sizes, "key").select("key", "line", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = stored(placed.select("key", "line", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")), "segment-blocks")
    tasks = -(-placed.count() // LINES_AT_ONCE) or 1
    bucket = F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)).alias("bucket")
    return placed.join(texts, "line").select("*", bucket).groupBy("bucket").applyInPandas(linked_lines, "a long, b long").distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep only the first of lines that repeat in or across documents, exactly or within ``MAX_EDITS`` edits.

    Lines are compared without outer white space; blank ones stay. Those under
    ``LEAST_CHARS`` characters count as repeats only if they are equal. First means the smallest ``doc_id``,
    then the earliest line. Close lines form groups, and each group keeps one
    line. Returns the columns of ``docs`` with ``text`` cut, and
    ``removed_lines``. Every document is returned, also those left without a
    line; null texts stay null, documents with a null ``doc_id`` stay as they
    are, and rows that repeat a ``doc_id`` count as one document. Columns named
    ``removed_lines`` are replaced.
    """
    docs = docs.drop("removed_lines")
    source = docs.select(F.col("doc_id").cast("long").alias("row"), "text").where("row is not null and text is not null")
    places = stored(line_places(source), "line-places")
    lines = stored(places.where("first").groupBy("line").agg(F.min("row").alias("row"), F.min_by("place", "row").alias("place"), F.count("*").alias("n")), "lines")
    groups = components(near_lines(source)).withColumnRenamed("node", "line")
    grouped = groups.join(lines, "line")
    leaders = grouped.groupBy("component").agg(F.min(F.struct("row", "place")).alias("kept"))
    of_line = grouped.join(leaders, "component").select("line", F.col("kept.row").alias("kept_row"), F.col("kept.place").alias("kept_place"))
    kept = stored(
        lines.join(of_line, "line", "left").select("line", F.coalesce("kept_row", "row").alias("kept_row"), F.coalesce("kept_place", "place").alias("kept_place")), "kept-lines"
    )
    repeats = places.join(kept, "line").where("row <> kept_row or place <> kept_place")
    removed = stored(repeats.groupBy("row").agg(F.collect_set("place").alias("places")), "removed-lines")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places__"].to_pylist()):
                gone = set(places or ())
                texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
                counts.append(len(gone))
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names]
            yield pa.record_batch([*columns, pa.array(counts, pa.int32())], [*names, "removed_lines"])

    marked = docs.join(removed.select(F.col("row").alias("row__"), F.col("places").alias("places__")).hint("merge"), F.col("doc_id").cast("long") == F.col("row__"), "left").drop("row__")
    return marked.mapInArrow(cut, docs.select("*", F.lit(0).alias("removed_lines")).schema)
