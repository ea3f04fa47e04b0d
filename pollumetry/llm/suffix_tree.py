"""Text probabilities from a probabilistic suffix tree over characters, beside a word-frequency baseline.

A text is lower-cased (A-Z), its words are joined by single spaces and an end
mark follows. The tree predicts each byte of that from the longest retained
context before it.

The tree is a table of n-grams that grows with the training texts. Texts are
dealt into blocks; each block asks for the distinct n-grams and words it holds
and gets their probabilities back, so no task needs the whole tree. An n-gram
travels once with the list of all blocks that ask for it, and texts travel
compressed, so that the scratch space stays a small multiple of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pollumetry.llm.common import stored

END = b"\n"
DEPTH = 6
# N-grams that share a context of this length are in one task when the probabilities after longer ones are computed.
SHORT = 4
# Least divergence of a context's next bytes from those of its suffix, in nats over all its occurrences.
LEAST_DIVERGENCE = 20.0
# Occurrences that the distribution of the suffix counts for in that of a context.
SUFFIX_WEIGHT = 4.0
# Bytes of text that share one lookup table (up to half as many more) and that are compressed together, and n-grams sorted or looked up at a time.
BLOCK_BYTES, CHUNK_BYTES, AT_ONCE = 56_000_000, 4_000_000, 1_000_000
# Answers in a row: few enough that a batch of rows stays small.
ROW_KEYS = 128


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def token_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of a text's tokens, its words and the end, as negative numbers; n-grams are never negative."""
    return np.fromiter(map(xxh64_intdigest, [*words, END]), np.uint64, len(words) + 1).view(np.int64) | np.iinfo(np.int64).min


def packed_grams(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of a text and its end with the ``DEPTH`` bytes before it as one number, the latest byte lowest."""
    data = np.frombuffer(END * DEPTH + text + END, np.uint8)
    for start in range(0, len(data) - DEPTH, AT_ONCE):
        part = data[start : start + AT_ONCE + DEPTH]
        gram = part[: len(part) - DEPTH].astype(np.int64)
        for i in range(1, DEPTH + 1):
            gram = gram << 8 | part[i : len(part) - DEPTH + i]
        yield gram


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each distinct key starts in it; fast if they are sorted in long pieces."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def compressed(batch: pa.RecordBatch) -> bytes:
    """A record batch as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def low_bytes(n: int) -> int:
    """Mask of the lowest ``n`` bytes of a number."""
    return (1 << 8 * n) - 1


def text_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal texts into about this many blocks, none much over 1.5 ``BLOCK_BYTES``: ``block, texts``.

    Each row has some documents of a block, as a ``compressed`` batch of
    ``doc_id, held_out`` and the joined words as ``text``.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, waiting = TaskContext.get().partitionId(), 0, 0
        rows: list[tuple[int | None, bool, bytes]] = []

        def chunk() -> pa.RecordBatch:
            ids, folds, texts = zip(*rows)
            rows.clear()
            batch = pa.record_batch([pa.array(ids, pa.int64()), pa.array(folds, pa.bool_()), pa.array(texts, pa.large_binary())], ["doc_id", "held_out", "text"])
            return pa.record_batch([pa.array([block], pa.int32()), pa.array([compressed(batch)])], ["block", "texts"])

        for batch in batches:
            for doc_id, held_out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                rows.append((doc_id, held_out, b" ".join(words_of(text.as_py()))))
                size += len(rows[-1][2]) + 1
                waiting += len(rows[-1][2]) + 1
                if waiting >= CHUNK_BYTES or size >= 1.5 * BLOCK_BYTES:
                    yield chunk()
                    waiting = 0
                if size >= 1.5 * BLOCK_BYTES:
                    block, size = block + blocks, 0
        if rows:
            yield chunk()

    # Full blocks ask for fewer n-grams in all than many small ones.
    return docs.coalesce(blocks).mapInArrow(dealt, "block int, texts binary")


def lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def block_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Distinct words and n-grams of each block, and how often they occur in its training texts: ``block, part, keys, n``.

    Equal keys have the same ``part``, one of ``parts``. A block that several
    tasks read may name a key more than once.
    """

    def tallied(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = map(np.concatenate, zip(*pieces))
        order, starts = runs(keys)
        return keys[order[starts]], np.add.reduceat(n[order], starts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        fresh: dict[bool, list[np.ndarray]] = {False: [], True: []}
        waiting = {False: 0, True: 0}
        sums: list[tuple[np.ndarray, np.ndarray]] = []

        def reduce(held_out: bool) -> None:
            keys, n = np.unique(np.concatenate(fresh[held_out]), return_counts=True)
            fresh[held_out], waiting[held_out] = [], 0
            sums.append((keys, n * (not held_out)))
            if sum(len(keys) for keys, _ in sums[1:]) > max(AT_ONCE, len(sums[0][0])):
                sums[:] = [tallied(sums)]

        def finished() -> Iterator[pa.RecordBatch]:
            for held_out in fresh:
                if fresh[held_out]:
                    reduce(held_out)
            if sums:
                every, numbers = tallied(sums)
                sums.clear()
                for start in range(0, len(every), AT_ONCE):
                    keys, n = every[start : start + AT_ONCE], numbers[start : start + AT_ONCE]
                    part = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
                    order, starts = runs(part.astype(np.int32))
                    names = part[order[starts]].astype(np.int32)
                    yield pa.record_batch([np.full(len(names), block, np.int32), names, lists(starts, keys[order]), lists(starts, n[order])], ["block", "part", "keys", "n"])

        for batch in batches:
            for at, chunk in zip(batch["block"].to_pylist(), batch["texts"]):
                if at != block:
                    yield from finished()
                    block = at
                docs = pa.ipc.open_stream(chunk.as_buffer()).read_all()
                for held_out, text in zip(docs["held_out"].to_pylist(), docs["text"]):
                    text = text.as_py()
                    for keys in chain([token_hashes(text.split())], packed_grams(text)):
                        fresh[held_out].append(keys)
                        waiting[held_out] += len(keys)
                        if waiting[held_out] >= AT_ONCE:
                            reduce(held_out)
        yield from finished()

    return texts.mapInArrow(counted, "block int, part int, keys array<long>, n array<long>")


def merged_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Each word and n-gram once, with its number in all training texts and the blocks that hold it: ``key, n, blocks``."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            sizes = np.diff(batch["keys"].offsets.to_numpy())
            held.append((np.repeat(batch["block"].to_numpy(), sizes), batch["keys"].flatten().to_numpy(), batch["n"].flatten().to_numpy()))
        if not held:
            return
        blocks, keys, n = map(np.concatenate, zip(*held))
        held.clear()
        order, starts = runs(keys)
        sums, ends = np.add.reduceat(n[order], starts), np.append(starts, len(keys))
        for i in range(0, len(starts), 100_000):
            part, end = starts[i : i + 100_000], ends[min(i + 100_000, len(starts))]
            yield pa.record_batch([keys[order[part]], sums[i : i + 100_000], lists(part - part[0], blocks[order[part[0] : end]])], ["key", "n", "blocks"])

    # Several small parts for each task, so that all tasks get about as much.
    return block_counts(texts, 8 * parts).repartition(parts, "part").mapInArrow(merged, "key long, n long, blocks array<int>")


def short_chances(grams: DataFrame) -> DataFrame:
    """Probability of the last byte of each n-gram after the ``SHORT`` bytes before it: ``key, chance``.

    ``grams`` has each n-gram once as ``key``, with its number ``n`` in the
    training texts, which may be 0. From the empty context to the longest, a
    context's own distribution, smoothed with that of its suffix, is retained
    if it diverges enough from it; otherwise the suffix's stands.
    """
    chances = None
    for depth in range(SHORT + 1):
        counts = grams.groupBy(F.col("key").bitwiseAND(F.lit(low_bytes(depth + 1))).alias("key")).agg(F.sum("n").cast("double").alias("n"))
        if chances is None:
            total = F.sum("n").over(Window.partitionBy(F.lit(0)))  # At most 256 rows, one for each byte.
            chances = counts.select("key", ((F.col("n") + 0.5) / (total + 128)).alias("chance"))
            continue
        shorter = chances.select(F.col("key").alias("suffix"), F.col("chance").alias("before"))
        context = Window.partitionBy(F.shiftright("key", 8))  # At most 256 rows too.
        gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("before"))).otherwise(0.0)
        known = (
            counts.withColumn("suffix", F.col("key").bitwiseAND(F.lit(low_bytes(depth)))).join(shorter, "suffix")
            .select("key", "n", "before", F.sum("n").over(context).alias("total"), F.sum(gain).over(context).alias("gain"))
        )
        diverges = (F.col("total") > 0) & (F.col("gain") - F.col("total") * F.log("total") >= LEAST_DIVERGENCE)
        own = (F.col("n") + SUFFIX_WEIGHT * F.col("before")) / (F.col("total") + SUFFIX_WEIGHT)
        chances = known.select("key", F.when(diverges, own).otherwise(F.col("before")).alias("chance"))
    return chances


def log_chances(keys: np.ndarray, n: np.ndarray, short: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each n-gram's last byte after the ``DEPTH`` bytes before it.

    Goes on from the ``short_chances`` by the same rule. All n-grams that share
    a context of ``SHORT`` bytes must be there, each once.
    """
    order = np.argsort(short)
    short, chance = short[order], chance[order]
    for depth in range(SHORT + 1, DEPTH + 1):
        grams, at = np.unique(keys & low_bytes(depth + 1), return_inverse=True)
        number = np.bincount(at, n, len(grams))
        before = chance[np.searchsorted(short, grams & low_bytes(depth))]
        contexts, of = np.unique(grams >> 8, return_inverse=True)
        total = np.bincount(of, number, len(contexts))
        gain = np.bincount(of, number * np.log(np.where(number > 0, number / before, 1)), len(contexts))
        diverges = (total > 0) & (gain - total * np.log(np.maximum(total, 1)) >= LEAST_DIVERGENCE)
        own = (number + SUFFIX_WEIGHT * before) / (total[of] + SUFFIX_WEIGHT)
        short, chance = grams, np.where(diverges[of], own, before)
    return np.log(chance[np.searchsorted(short, keys)])


def block_answers(counts: DataFrame, chances: DataFrame, parts: int) -> DataFrame:
    """What each block asks for: ``block, keys, found``, the numbers of its words and the ``log_chances`` of its n-grams."""

    def answered(asked: pa.Table, short: pa.Table) -> pa.Table:
        asked = asked.sort_by("key")  # Sorted keys compress well.
        keys, n = asked["key"].to_numpy(), asked["n"].to_numpy()
        found, words = n.astype(float), np.searchsorted(keys, 0)
        if words < len(keys):
            found[words:] = log_chances(keys[words:], n[words:], short["key"].to_numpy(), short["chance"].to_numpy())
        blocks = asked["blocks"].combine_chunks()
        row = np.repeat(np.arange(len(blocks), dtype=np.int32), np.diff(blocks.offsets.to_numpy()))
        blocks = blocks.flatten().to_numpy()
        order, starts = runs(blocks)
        row, starts = row[order], np.union1d(starts, np.arange(0, len(blocks), ROW_KEYS))
        return pa.table([pa.array(blocks[order[starts]]), lists(starts, keys[row]), lists(starts, found[row])], ["block", "keys", "found"])

    part = lambda key: F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")
    context = lambda key: F.shiftright(key.bitwiseAND(F.lit(low_bytes(SHORT + 1))), 8)
    asked = counts.select(part(F.when(F.col("key") >= 0, context(F.col("key"))).otherwise(F.col("key"))), "*")
    return asked.groupBy("part").cogroup(chances.select(part(context(F.col("key"))), "*").groupBy("part")).applyInArrow(
        answered, "block int, keys array<long>, found array<double>"
    )


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a tree and by word frequencies learnt from the documents that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null
    counts as empty text, which is the end token alone. Repeated rows are
    scored, and learnt from, each time. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``, both scores
    as log10 probabilities. An empty table gives no rows; without training
    documents every token is unknown and all bytes are equally likely.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    texts = stored(text_blocks(docs, blocks), "text-blocks")
    counts = stored(merged_counts(texts, 4 * blocks), "training-counts")
    of_word = F.when(F.col("key") < 0, F.col("n"))
    total, distinct, asked = counts.agg(F.coalesce(F.sum(of_word), F.lit(0)), F.count_if(of_word > 0), F.coalesce(F.sum(F.size("blocks")), F.lit(0))).first()
    share = total + 0.5 * (distinct + 1)
    grams = counts.where("key >= 0").groupBy(F.col("key").bitwiseAND(F.lit(low_bytes(SHORT + 1))).alias("key")).agg(F.sum("n").alias("n"))
    answers = block_answers(counts, short_chances(stored(grams, "short-counts")), asked // AT_ONCE + 1)

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        known = np.concatenate([batch["keys"].flatten().to_numpy() for batch in found.to_batches()])
        order = np.argsort(known, kind="stable")
        known = known[order]
        values = np.concatenate([batch["found"].flatten().to_numpy() for batch in found.to_batches()])[order]
        del order
        ids, columns = [], []
        for chunk in block["texts"]:
            docs = pa.ipc.open_stream(chunk.as_buffer()).read_all()
            ids.append(docs.select(["doc_id", "held_out"]))
            sums = np.zeros((4, len(docs)))
            waiting: list[tuple[int, np.ndarray]] = []

            def look_up() -> None:
                keys = np.concatenate([keys for _, keys in waiting])
                doc = np.repeat([i for i, _ in waiting], [len(keys) for _, keys in waiting])
                waiting.clear()
                order = np.argsort(keys)  # Sorted keys are found much faster.
                keys, doc = keys[order], doc[order]
                value, words = values[np.searchsorted(known, keys)], np.searchsorted(keys, 0)
                c, of = value[:words], doc[:words]
                for i, (at, weights) in enumerate([(of, None), (of, c > 0), (of, np.log10((c + 0.5) / share)), (doc[words:], value[words:] / np.log(10))]):
                    sums[i] += np.bincount(at, weights, len(docs))

            size = 0
            for i, text in enumerate(docs["text"]):
                text = text.as_py()
                for keys in chain([token_hashes(text.split())], packed_grams(text)):
                    waiting.append((i, keys))
                    size += len(keys)
                    if size >= AT_ONCE // 4:
                        look_up()
                        size = 0
            if waiting:
                look_up()
            columns.append(sums)
        docs = pa.concat_tables(ids)
        n_tokens, n_known, base, score = np.concatenate(columns, axis=1)
        columns = [docs["doc_id"], docs["held_out"], *(pa.array(n.astype(np.int64)) for n in (n_tokens, n_known)), pa.array(np.full(len(docs), total)), pa.array(base), pa.array(score)]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
