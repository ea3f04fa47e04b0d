"""Steps the corpus operators share: tables written between passes, splits by id, and components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so losing an
    executor never repeats the work before this point.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_training() -> Column:
    """Documents that classifiers may learn from; the third of four folds is held out to measure them."""
    return F.coalesce(id_fold(F.col("doc_id"), 4) != 2, F.lit(True))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``; the result has one row per node
    that occurs in an edge to another node: ``node`` and ``component``, the
    smallest node it can reach. Every pass takes the smallest label among a
    node, its neighbours and its current label's label, so the number of passes
    follows the logarithm of the longest path. Labels only fall, hence an
    unchanged sum means that none changed.
    """
    edges = edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = stored(
        links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")),
        "labels",
    )
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while before is not None:
        other = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        passed = links.join(other, "b").select(F.col("a").alias("node"), F.col("near").alias("component"))
        jumped = labels.join(other, labels["component"] == other["b"]).select("node", F.col("near").alias("component"))
        labels = stored(labels.union(passed).union(jumped).groupBy("node").agg(F.min("component").alias("component")), "labels")
        after = labels.agg(total).first()[0]
        if after == before:
            break
        before = after
    return labels


def global_ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """Number all ``rows`` from 1 in the given order, as ``rank``, without sorting them in one task.

    Rows are dealt into ranges of the order, written so that the ranges stay as
    they are if a task is repeated, and numbered within each range on from the
    number of rows in the ranges before it.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)  # One row per range.
    starts = ranges.groupBy("range_id").agg(F.count("*").alias("n")).select("range_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("range_id").orderBy(*order))
    numbered = ranges.withColumn("rank", within).join(F.broadcast(starts), "range_id")
    return numbered.withColumn("rank", F.col("rank") + F.col("before")).drop("range_id", "before")
