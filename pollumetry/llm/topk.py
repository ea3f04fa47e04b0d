"""Exact top-k search by inner product, pruned with segment means and deviations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.llm.common import stored

TOP = 10
SCALE = 1024
# Vectors in a block of queries and of candidates; memory and work per task follow their product.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
# Segments per vector, coarse to fine.
RESOLUTIONS = (1, 4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that a product of rows bounds the inner product.

    Within a segment of n components, x.y is at most n * (mean_x * mean_y +
    deviation_x * deviation_y). Equivalently the squared distance is at least n
    times the squared differences of the means and of the deviations.
    """
    parts = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(parts, axis=1)


def block_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> list[tuple[int, int, int]]:
    """The ``top`` best candidates of one block for each query, as (query, candidate, score).

    Only candidates whose upper bound reaches the current k-th best score go
    on to the next resolution, and only survivors get exact scores.
    """
    slack = 1e-6 * (1 + np.linalg.norm(vectors, axis=1).max(initial=0) * np.linalg.norm(queries, axis=1))  # rounding of the bounds
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in RESOLUTIONS]
    coarse = levels[0][0] @ levels[0][1].T
    exact = np.int64 if max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0)) > 2**20 else np.float64
    whole_queries, whole = queries.astype(exact), vectors.astype(exact)
    found = []
    for q, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        if len(left) > top:
            # Exact scores of the most promising few give the first k-th best score.
            first = left[np.argpartition(-coarse[q, left], top - 1)[: 4 * top]]
            least = np.partition(whole[first] @ whole_queries[q], -top)[-top]
            left = left[coarse[q, left] >= least - slack[q]]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[q] >= least - slack[q]]
        scores = whole[left] @ whole_queries[q]
        best = np.lexsort((ids[left], -scores))[:top]
        found += [(int(query_id), int(ids[left[i]]), int(scores[i])) for i in best]
    return found


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """Exact ``top`` nearest vectors by inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows. Components are scaled by ``SCALE`` and floored to integers first.
    Null vectors and those with null or non-finite components take no part;
    vectors are compared with those of their own length only. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.

    Queries and candidates meet in blocks of bounded size, so no task or
    executor ever holds all of either.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    numbers = stored(
        vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("v"), F.size("embedding").alias("dims"), is_query.alias("is_query")),
        "vectors",
    )
    rows, asked = numbers.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks, query_blocks = -(-rows // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    in_block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked_rows = numbers.where("is_query").select("dims", in_block(query_blocks).alias("qb"), every(candidate_blocks).alias("cb"), "vec_id", "v")
    all_rows = numbers.select("dims", every(query_blocks).alias("qb"), in_block(candidate_blocks).alias("cb"), "vec_id", "v")

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates) and queries["dims"].iloc[0]:
            found = block_search(
                np.stack(queries["v"]).astype(float), queries["vec_id"].to_numpy(), np.stack(candidates["v"]).astype(float), candidates["vec_id"].to_numpy(), top
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "qb", "cb"]
    best = asked_rows.groupBy(keys).cogroup(all_rows.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
