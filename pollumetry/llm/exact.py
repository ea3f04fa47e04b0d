"""Exact deduplication that shuffles only documents whose text may occur twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.llm.common import stored

# Cells of the filter. Its table has at most FILTER_CELLS / 64 rows of 16 bytes: 16 MB, whatever the corpus size.
FILTER_CELLS = 1 << 26
WHITE_SPACE = " \t\n\x0b\x0c\r"


def repeated_cells(keys: DataFrame, cells: int = FILTER_CELLS) -> DataFrame:
    """First pass: the filter cells that two or more rows of ``keys`` (``cell_a``, ``cell_b``) fall into.

    Counts are summed within each task first. Returned as 64-cell ``word``
    bit masks ``seen`` so that the result has a fixed size bound.
    """
    hit = keys.select(F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("cell_a").alias("cell")), F.struct(F.lit(1).alias("side"), F.col("cell_b").alias("cell")))).alias("hit"))
    twice = hit.groupBy("hit.side", "hit.cell").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy("side", F.expr("shiftright(cell, 6)").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("seen"))


def exact_duplicates(docs: DataFrame, cells: int = FILTER_CELLS) -> DataFrame:
    """Find documents that are equal apart from ASCII white space and name the one that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null
    counts as empty text. Of equal texts the longest original stays, then the
    smallest ``doc_id``. Returns one row per document: ``doc_id, keep_id,
    group_size, kept, text_sha256``; an empty table gives no rows.

    Two passes of a Bloom filter with two hash functions find the texts that may
    be repeated. All others pass straight through; only the rest are grouped,
    which settles false alarms of the filter exactly.
    """
    text = F.coalesce("text", F.lit(""))
    half = cells // 2
    facts = stored(
        docs.select(F.col("doc_id").cast("long"), F.length(text).alias("n_chars"), F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"))
        .withColumn("hash", F.xxhash64("text_sha256"))
        .select("*", F.pmod("hash", F.lit(half)).alias("cell_a"), F.pmod(F.xxhash64("hash"), F.lit(half)).alias("cell_b"))
        .drop("hash"),
        "text-digests",
    )
    seen = stored(repeated_cells(facts, cells), "repeated-cells")
    marked = facts
    for side, cell in enumerate(("cell_a", "cell_b")):
        words = F.broadcast(seen.where(F.col("side") == side).select(F.col("word").alias(f"word_{side}"), F.col("seen").alias(f"seen_{side}")))
        marked = marked.join(words, F.expr(f"shiftright({cell}, 6) = word_{side}"), "left")
    both = " and ".join(f"coalesce(shiftright(seen_{side}, cast({cell} % 64 as int)) & 1L, 0L) = 1L" for side, cell in enumerate(("cell_a", "cell_b")))
    marked = stored(marked.select("doc_id", "n_chars", "text_sha256", F.expr(both).alias("maybe")), "filtered-digests")

    alone = marked.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    # Two counts of fixed width aggregate in place: the longest text first, then the smallest id among the longest.
    maybe = marked.where("maybe")
    longest = stored(maybe.groupBy("text_sha256", "n_chars").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "text-lengths")
    groups = stored(longest.groupBy("text_sha256").agg(F.max_by("first_id", "n_chars").alias("keep_id"), F.sum("n").alias("group_size")), "text-groups")
    grouped = maybe.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.union(grouped)
