"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pollumetry.llm.common import components, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Segments shared by more fingerprints than this are linked through common neighbours instead of in pairs.
PAIRED_FINGERPRINTS = 16
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: each bit is set if more than half of the shingle hashes have it."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(count)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document; null texts have none set."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py() or "", shingle_words) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``MAX_BITS`` of each other.

    Two fingerprints with at most two differing bits have a half that differs
    in at most one, so they share one of the 64 halves with one bit left out.
    Pairs that share such a key are verified. A key shared by many fingerprints
    is not paired out: its members are linked through the fingerprints one bit
    away from them, since two fingerprints differ in at most two bits exactly
    if they have such a neighbour (or one another) in common. That finds the
    same groups with 65 rows per member.
    """
    low, bit = F.lit(0xFFFFFFFF), F.col("bit")
    one = F.expr("shiftleft(1L, cast(bit % 32 as int))")
    half = F.when(bit < 32, F.col("bits").bitwiseAND(low)).otherwise(F.shiftrightunsigned("bits", 32))
    key = half.bitwiseAND(F.bitwise_not(one)) + F.col("bit").cast("long") * (1 << 32)
    indexed = distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select("bits", key.alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS

    shared = stored(
        indexed.groupBy("key").agg(F.count("*").alias("members"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("members > 1"),
        "shared-halves",
    )
    pairs = shared.where("members = 2").select("a", "b")
    groups = stored(indexed.join(shared.where("members > 2").select("key", "members"), "key"), "half-groups")
    few = groups.where(F.col("members") <= PAIRED_FINGERPRINTS)
    more_pairs = few.select("key", F.col("bits").alias("a")).join(few.select("key", F.col("bits").alias("b")), "key").where("a < b").select("a", "b")

    crowded = groups.where(F.col("members") > PAIRED_FINGERPRINTS).select("bits").distinct()
    around = F.transform(F.sequence(F.lit(-1), F.lit(63)), lambda i: F.when(i < 0, F.col("bits")).otherwise(F.col("bits").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    neighbours = stored(crowded.select("bits", F.explode(around).alias("neighbour")), "neighbours")
    centres = stored(neighbours.groupBy("neighbour").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1").select("neighbour", "a"), "centres")
    through = neighbours.join(centres, "neighbour").select("a", F.col("bits").alias("b")).where("a <> b")
    return pairs.union(more_pairs).where(near).union(through).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``MAX_BITS`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest document id of the group. Empty and null texts have fingerprint
    zero and are linked like any other; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(fingerprint_links(distinct.select("bits"))).withColumnRenamed("node", "bits")
    grouped = distinct.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_bits = stored(grouped.join(smallest, "component").select("bits", "component_id"), "fingerprint-components")
    return marked.join(of_bits, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
