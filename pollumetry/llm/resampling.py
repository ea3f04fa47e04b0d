"""Draw documents that resemble a target corpus: importance weights from hashed word n-grams, drawn with Gumbel noise."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.llm.common import global_ranks, stored
from pollumetry.llm.words import split_words

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Weights and noise are whole thousandths of a natural logarithm.
UNITS = 1000


def feature_hashes(words: list[bytes], longest: int = LONGEST_RUN) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words joined by single spaces.

    The checksum of a run continues that of the run without its last word, so no run is ever put together.
    """
    runs = list(map(crc32, words))
    found, further = runs, [b" " + word for word in words] if longest > 1 else []
    for size in range(1, longest):
        runs = list(map(crc32, further[size:], runs))
        found = found + runs
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task sums its own first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(feature_hashes(split_words(text.as_py()), longest))
            np.add.at(total, np.fromiter(found, np.int64, len(found)) % buckets, np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # One row per bucket at most.
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a feature of each bucket is in the target than in the raw texts, each count raised by one."""
    raw_total, target_total = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array([math.floor(UNITS * math.log((t + 1.0) * raw_total / ((s + 1.0) * target_total))) for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the summed gains of its features, of every document."""
    buckets = len(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_words(text.as_py())
                found = feature_hashes(words, longest)
                rows.append((len(words), len(found), int(gains[np.array(found, np.int64) % buckets].sum())))
            facts = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.record_batch([batch["doc_id"], *(pa.array(column) for column in facts.T)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, those like ``target`` most often.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored and null texts have no words. A document's weight is
    the log-likelihood ratio of its features between both corpora. Adding
    Gumbel noise made from ``seed`` and its id and keeping the highest scores
    draws in proportion to the weights. Only documents of at least
    ``least_words`` words are drawn from. Returns every row of ``docs`` as
    ``doc_id, n_features, weight, score, rank``; rank is null unless drawn,
    ties go to the smaller id, and a null id counts as an empty one. Empty
    tables give no rows, an empty target favours no document.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-UNITS * F.ln(-F.ln(share)))
    scored = stored(importance_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise), "importance-scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * long_enough.count() // 100
    columns = ("doc_id", "n_features", "weight", "score")
    ranks = global_ranks(long_enough.select(*columns), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranks.select(*columns, rank.alias("rank")).union(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long")))
