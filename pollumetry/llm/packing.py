"""Packing tokenised documents into fixed-length training sequences.

Lengths are whole numbers up to the sequence length, so the packing problem is
solved on their histogram, which has at most that many rows however large the
corpus is. Documents then take the places planned for their length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pollumetry.llm.common import stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Lengths above this share of a sequence count as large and are packed by configurations.
LARGE_SHARE = 1 / 8
SIZE_GROUPS = 48
# Words, and runs of letters, remembered per worker; the older half is forgotten when full.
REMEMBERED_WORDS = 250_000
# Letters up to here have one composed form and a lower case that does not depend on their neighbours.
LAST_LATIN = "\u024f"
LETTERS = re.compile(r"([^\W\d_]+)")
# Byte-level vocabularies write bytes without a printable Latin-1 character as characters from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
# Rows of one length are ranked in this many independent parts.
RANK_PARTS = 64


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The vocabulary's split pattern never crosses white space, so a text's ids
    are the ids of its words in a row, and a repeated word is looked up. Plain
    Latin words go to the merge model as runs of letters and of other
    characters, which the pattern keeps apart too; any other word takes the
    tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.runs: dict[str, bytes] = {}
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def __missing__(self, word: str) -> bytes:
        ids = self.older[0].get(word)
        if ids is None:
            if "'" in word or "<|" in word or not (word.isascii() or max(word) <= LAST_LATIN):
                ids = self.ids_of(word)
            elif (lower := word.lower()).isalpha():
                ids = self.runs.get(lower) or self.run_ids(lower)
            else:
                ids = b"".join([self.runs.get(run) or self.run_ids(run) for run in LETTERS.split(lower) if run])
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ids_of(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def run_ids(self, run: str) -> bytes:
        ids = self.older[1].get(run)
        if ids is None:
            if run.isalpha():
                letters = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
            else:
                ids = self.ids_of(run)
        if len(run) <= 64:
            self.runs[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # Many words share few runs of letters, so those are kept for longer.
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self), self.older[1]
            self.clear()
        if len(self.runs) > REMEMBERED_WORDS:
            self.older, self.runs = (self.older[0], self.runs), {}
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and cut those longer than a sequence.

    One row per piece: ``doc_id``, ``piece``, ``start`` (tokens before it),
    ``length`` and ``ids``, the token ids as little-endian 32-bit integers.
    Each document ends with the end-of-document id; a null text is that id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py() or "") + end
                rows += [(doc_id, i // width, i // 4, len(part := ids[i : i + width]) // 4, part) for i in range(0, len(ids), width)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class Plan:
    """Places for a histogram of lengths: rows (length, first rank, items, first sequence, offset, items per sequence)."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.taken: dict[int, int] = {}
        # Free tokens -> runs of sequences (first, count) with exactly that much room.
        self.room: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, items: int, first: int, offset: int, each: int) -> None:
        rank = self.taken.get(length, 0)
        self.taken[length] = rank + items
        self.rows.append((length, rank, items, first, offset, each))

    def free(self, first: int, count: int, room: int) -> None:
        if count and room:
            self.room.setdefault(room, []).append((first, count))

    def best_fit(self, length: int, items: int) -> None:
        """Put equal items where they leave least room: tightest sequences first, then new ones."""
        for room in sorted(r for r in self.room if r >= length):
            runs = self.room.pop(room)
            while runs and items:
                first, count = runs.pop()
                items = self.fill(first, count, room, length, items)
            if runs:
                self.room.setdefault(room, []).extend(runs)
            if not items:
                return
        each = self.capacity // length
        count = -(-items // each)
        self.sequences += count
        self.fill(self.sequences - count, count, self.capacity, length, items)

    def fill(self, first: int, count: int, room: int, length: int, items: int) -> int:
        """Fill a run of alike sequences one after another; returns the items left over."""
        each, offset = room // length, self.capacity - room
        full = min(count, items // each)
        if full:
            self.put(length, full * each, first, offset, each)
            self.free(first, full, room - each * length)
            items -= full * each
        if full < count:
            if items:
                self.put(length, items, first + full, offset, items)
                self.free(first + full, 1, room - items * length)
                full, items = full + 1, 0
            self.free(first + full, count - full, room)
        return items


def size_groups(lengths: np.ndarray, counts: np.ndarray, groups: int) -> np.ndarray:
    """Linear grouping: cut the sorted items into groups of equal number; a length's rounded size is its group's largest."""
    middle = np.cumsum(counts) - counts / 2
    group = np.minimum(middle * groups // max(counts.sum(), 1), groups - 1).astype(int)
    return np.array([lengths[group == g].max() for g in group], int)


def fullest_configuration(sizes: list[int], stock: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of rounded sizes in stock that starts with the largest and leaves the least room.

    ``sizes`` fall. Sums that the smaller sizes can make are kept as the bits
    of a number, so the work is bounded by the sizes and the capacity. Of
    equally full configurations, the one with more of the larger sizes is taken.
    """
    room = capacity - sizes[0]
    left = {size: min(stock[size] - (size == sizes[0]), room // size) for size in sizes}
    sums = [1]
    for size in reversed(sizes):
        reached = sums[-1]
        for _ in range(left[size]):
            reached |= reached << size & (1 << room + 1) - 1
        sums.append(reached)
    rest, chosen = sums.pop().bit_length() - 1, {sizes[0]: 1}
    for size in sizes:
        smaller = sums.pop()
        count = next(n for n in range(min(left[size], rest // size), -1, -1) if smaller >> rest - n * size & 1)
        rest -= count * size
        chosen[size] = chosen.get(size, 0) + count
    return {size: n for size, n in chosen.items() if n}


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Plan places for every length of ``histogram`` (length -> documents).

    Large lengths are rounded up within groups of equal cardinality; each
    configuration of rounded sizes is chosen to leave the least room and
    repeated as often as its sizes last. Actual lengths, largest first, take the
    rounded places, and best fit puts small documents into what remains.
    """
    plan = Plan(capacity)
    full = histogram.get(capacity, 0)
    if full:
        plan.best_fit(capacity, full)
    large = sorted(n for n in histogram if capacity * LARGE_SHARE < n < capacity)
    if large:
        lengths, counts = np.array(large), np.array([histogram[n] for n in large])
        rounded = size_groups(lengths, counts, SIZE_GROUPS)
        # Actual lengths of each rounded size, smallest first so that the largest is taken from the end.
        actual = {int(s): [[int(n), int(c)] for n, c in zip(lengths[rounded == s], counts[rounded == s])] for s in set(rounded)}
        stock = {s: sum(c for _, c in items) for s, items in actual.items()}
        while sizes := sorted((s for s, n in stock.items() if n), reverse=True):
            chosen = fullest_configuration(sizes, stock, capacity)
            repeats = min(stock[s] // n for s, n in chosen.items())
            place_configuration(plan, chosen, repeats, actual)
            for s, n in chosen.items():
                stock[s] -= n * repeats
    for length in sorted((n for n in histogram if n <= capacity * LARGE_SHARE), reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def place_configuration(plan: Plan, chosen: dict[int, int], repeats: int, actual: dict[int, list[list[int]]]) -> None:
    """Open ``repeats`` sequences with the sizes of a configuration, each place taken by an actual length of its group."""
    runs = [(plan.sequences, repeats, 0)]  # first sequence, count, tokens used
    plan.sequences += repeats
    for size in (s for s, n in chosen.items() for _ in range(n)):
        filled = []
        for first, count, used in runs:
            while count:
                length, left = actual[size][-1]
                n = min(count, left)
                plan.put(length, n, first, used, 1)
                filled.append((first, n, used + length))
                first, count = first + n, count - n
                actual[size][-1][1] -= n
                if left == n:
                    actual[size].pop()
        runs = filled
    for first, count, used in runs:
        plan.free(first, count, plan.capacity - used)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``length``, any other columns) a sequence and an offset in it.

    Adds ``sequence_id`` and ``offset``. Sequences are gapless from offset 0.
    Pieces of one length are interchangeable: each takes the planned place of
    its rank. Ranks are counted in ``RANK_PARTS`` parts per length, so a length
    that a third of all pieces share still spreads over many tasks.
    """
    pieces = stored(pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).collect()  # at most capacity x RANK_PARTS rows
    starts: dict[tuple[int, int], int] = {}
    histogram: dict[int, int] = {}
    for length, part, n in sorted(parts):
        starts[length, part] = histogram.get(length, 0)
        histogram[length] = histogram.get(length, 0) + n
    plan = np.array(sorted(plan_packing(histogram, capacity).rows), np.int64).reshape(-1, 6)
    base = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    for (length, part), start in starts.items():
        base[length, part] = start
    row_of = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
    shared = pieces.sparkSession.sparkContext.broadcast((plan, base, row_of))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, base, row_of = shared.value
        for batch in batches:
            length, part = batch["length"].to_numpy(), batch["part"].to_numpy()
            rank = base[length, part] + batch["rank"].to_numpy() - 1
            row = np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for of_length in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                low, high = row_of[n := length[of_length[0]]], row_of[n + 1]
                row[of_length] = low + np.searchsorted(plan[low:high, 1], rank[of_length], side="right") - 1
            _, first_rank, _, first, offset, each = plan[row].T
            place, within = np.divmod(rank - first_rank, each)
            columns = [batch[c] for c in kept] + [pa.array(first + place), pa.array(offset + within * length)]
            yield pa.record_batch(columns, [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c != "part"]
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces that still carry ``ids``: one row per sequence with its token ids in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))")
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of ``docs`` and where they lie in the packed sequences, which ``sequences`` assembles.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``.
    Null and empty texts are pieces of one token; an empty table gives no rows;
    other columns of ``docs`` are ignored.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)
