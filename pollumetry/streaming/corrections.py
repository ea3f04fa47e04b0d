"""Publish each report window once, when it closes, and correct it with the readings that come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.operators.corrections import close_windows, slot_sums
from pollumetry.operators.readings import pollution_readings
from pollumetry.sources.transport import read_stream


def window_closer(spark: SparkSession, work_dir: str):
    """``foreachBatch`` body: store the batch's window sums, publish the windows it closes, set late readings aside.

    Each table has a folder per micro-batch, and a step reads no later
    micro-batch than its own, so a repeated one writes the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{work_dir}/sums/batch_id={batch_id}"
        slot_sums(pollution_readings(batch, keep=("timestamp",))).write.mode("overwrite").parquet(path)
        newest = spark.read.parquet(path).groupBy("slot").agg(F.max("newest").alias("newest"))
        newest.write.mode("overwrite").parquet(f"{work_dir}/progress/batch_id={batch_id}")
        close_windows(spark, work_dir, batch_id)

    return write


def start_closing_report(
    spark: SparkSession, source: str, work_dir: str, source_options: dict[str, str] | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start or resume the report that publishes each window once; records must arrive in order of ingestion."""
    stream = read_stream(spark, source, options=source_options)
    return stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**(trigger or {"availableNow": True})).foreachBatch(window_closer(spark, work_dir)).start()


def publish_rest(spark: SparkSession, work_dir: str) -> None:
    """After the last record: publish the windows that are still open."""
    last = spark.read.parquet(f"{work_dir}/progress").agg(F.max("batch_id")).first()[0]
    if last is not None:
        close_windows(spark, work_dir, last + 1, last=True)
