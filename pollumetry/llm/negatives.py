"""Hard negatives for contrastive training: exact inner products of all vectors from tables of subset sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score.
LEAST_PERCENT = 80
# Vectors in a block of anchors and of candidates; memory and work per task follow their product.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1024, 8192
# Candidates looked up at once, so that their scores stay in the processor's cache.
AT_ONCE = 256
GROUP = 8


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Vectors of whole numbers as ``bits`` planes, lowest first: per plane one byte for each eight dimensions."""
    planes = [np.packbits((values >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)]
    return np.stack(planes, axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each subset of them, the sum of every anchor's components in it."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    tables = np.zeros((padded.shape[1] // GROUP, 1, len(anchors)), anchors.dtype)
    for place in range(GROUP):
        tables = np.concatenate([tables, tables + padded[:, place::GROUP].T[:, None, :]], axis=1)
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores, one row per candidate and one column per anchor.

    Each byte of a candidate's planes picks a subset sum. Planes are added from
    the highest, which carries the sign, to the lowest, doubling in between.
    """
    tables = subset_sums(anchors)
    scores = np.zeros((len(planes), len(anchors)), anchors.dtype)
    for start in range(0, len(planes), AT_ONCE):
        part, total = planes[start : start + AT_ONCE], scores[start : start + AT_ONCE]
        for bit in reversed(range(planes.shape[1])):
            total *= 2
            for table, chosen in zip(tables, part[:, bit].T):
                total += table[chosen]
            if bit == planes.shape[1] - 1:
                np.negative(total, out=total)
    return scores


def highest(scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` of ``places`` with the highest scores, ties to the earlier place."""
    found = scores[places]
    if len(places) > count:
        places = places[found >= np.partition(found, -count)[-count]]
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _block(rows: pd.DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and planes of a block's rows in order of their ids."""
    rows = rows.sort_values("vec_id", kind="stable")
    planes = np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(len(rows), bits, -1)
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), planes


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    anchor_block: int = ANCHOR_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Vectors of another label that score nearly as high with an anchor as one of its own label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on its rows. Components are scaled by ``SCALE`` and floored; a
    score is the inner product. The anchor's positives are the ``positives``
    best other vectors of its label. For each of them the ``negatives`` best
    vectors of other labels are returned that score at most as high, and at
    least ``least_percent`` of it, as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ties go to the smaller id.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part, and vectors meet only those of their own length. Of rows
    with the same id, the one with the smallest label and components counts.

    Blocks of anchors meet blocks of candidates, and only the best few of each
    pair of blocks go on. A candidate travels as its packed bit planes.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    scaled = F.struct(
        F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("v"),
        F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    single = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(scaled).alias("row"))
    numbers = stored(single.select("vec_id", "row.*").where("dims > 0"), "labelled-vectors")
    greatest = F.array_max(F.transform("v", lambda v: F.greatest(v, -v - 1)))
    rows, asked, largest, dims = numbers.agg(F.count("*"), F.count_if("is_anchor"), F.max(greatest), F.max("dims")).first()
    bits = int(largest or 0).bit_length() + 1
    whole = np.int32 if (dims or 0) << (2 * bits) < 1 << 31 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = [bit_planes(np.array([v.as_py()], np.int64), bits).tobytes() for v in batch["v"]] if len(set(batch["dims"].to_pylist())) > 1 else [
                row.tobytes() for row in bit_planes(batch["v"].flatten().to_numpy().reshape(len(batch), -1), bits)
            ]
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["dims"], pa.array(planes, pa.binary())], ["vec_id", "label", "dims", "planes"])

    packed = stored(numbers.select("vec_id", "label", "dims", "v").mapInArrow(pack, "vec_id long, label long, dims int, planes binary"), "bit-planes")
    anchor_blocks, candidate_blocks = -(-asked // anchor_block) or 1, -(-rows // candidate_block) or 1
    in_block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["dims", "anchor_block", "candidate_block"]
    candidates = packed.select("*", in_block(candidate_blocks).alias("candidate_block"), every(anchor_blocks).alias("anchor_block")).groupBy(keys)
    anchors = numbers.where("is_anchor").select("vec_id", "label", "dims", "v")

    def meet(asking: DataFrame, search, schema: str) -> DataFrame:
        blocks = asking.select("*", in_block(anchor_blocks).alias("anchor_block"), every(candidate_blocks).alias("candidate_block"))
        return blocks.groupBy(keys).cogroup(candidates).applyInPandas(search, schema)

    def best_positives(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(others):
            ids, labels, planes = _block(others, bits)
            for label, group in asking.groupby("label"):
                same = np.flatnonzero(labels == label)
                scores = inner_products(np.stack(group["v"]).astype(whole), planes[same])
                for anchor, column in zip(group["vec_id"], scores.T):
                    best = highest(column, np.flatnonzero(ids[same] != anchor), positives)
                    found += [(anchor, int(ids[same[i]]), int(column[i])) for i in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(others):
            ids, labels, planes = _block(others, bits)
            scores = inner_products(np.stack(asking["v"]).astype(whole), planes).astype(np.int64)
            for anchor, label, pairs, column in zip(asking["vec_id"], asking["label"], asking["positives"], scores.T):
                different = (labels != label) & (ids != anchor)
                for pair in pairs:
                    limit = pair["positive_score"]
                    close = different & (100 * column >= least_percent * limit) & (column <= limit)
                    best = highest(column, np.flatnonzero(close), negatives)
                    found += [(anchor, pair["positive_id"], int(ids[i]), limit, int(column[i])) for i in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = meet(anchors, best_positives, "anchor_id long, positive_id long, positive_score long").withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
    pairs = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(anchors.join(pairs, "vec_id"), "anchors")
    found = meet(paired, best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
