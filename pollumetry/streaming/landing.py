"""Landing jobs: raw records into a date-partitioned table, reports merged into the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.functions.time import utc_date
from pollumetry.operators.history import decode_results, latest_results, merge_results, result_latency
from pollumetry.operators.readings import parse_message_keys
from pollumetry.sources.transport import read_stream

LANDED_COLUMNS = [
    "topic", "partition", "offset", "ingested_at", "ingest_date", "key", "value",
    "measurement_id", "event_time", "sensor_id",
]


def landed_rows(records: DataFrame) -> DataFrame:
    """Raw records with text key and value, ingestion date and the message's id, time and sensor."""
    parsed = parse_message_keys(records, keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ingested_at"),
        utc_date(F.col("timestamp")).alias("ingest_date"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "measurement_id",
        "event_time",
        "sensor_id",
    )


def start_raw_landing(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every input record to a Parquet table partitioned by ingestion date.

    The file sink commits each micro-batch in its own log under the table, so
    with the checkpoint a stop and restart lands every record exactly once.
    """
    stream = read_stream(spark, source, options=source_options)
    return (
        landed_rows(stream)
        .writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table_path)
    )


def results_merger(spark: SparkSession, table_path: str):
    """``foreachBatch`` body: upsert the batch's report records into the results table.

    The latest-wins merge is idempotent, so a batch replayed after a failure
    leaves the table unchanged.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_results(spark, latest_results(decode_results(batch)), table_path)

    return merge


def start_results_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Consume result-topic records and merge each micro-batch into the results table."""
    stream = read_stream(spark, source, options=source_options).where(F.col("topic") == "report")
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(results_merger(spark, table_path))
        .start()
    )


def latency_writer(readings: DataFrame, sink_path: str):
    """``foreachBatch`` body: latency of the batch's report records against the readings, one folder per batch.

    Only readings within the time span of the batch's windows are read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        results = decode_results(batch)
        start, end = results.agg(F.unix_micros(F.min("window.start")), F.unix_micros(F.max("window.end"))).first()
        inside = F.col("event_time").between(F.timestamp_micros(F.lit(start).cast("long")), F.timestamp_micros(F.lit(end).cast("long")))
        result_latency(results, readings.where(inside)).write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return write


def start_result_latency(
    spark: SparkSession,
    source: str,
    readings: DataFrame,
    sink_path: str,
    checkpoint: str,
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Latency of each published report record as it arrives, joined to the readings table.

    ``readings`` (``sensor_id, pollution_type, event_time, timestamp``) is a
    table, re-read by every micro-batch, so records published later see the
    readings landed since. Each record is scored in exactly one micro-batch,
    so the sink holds one row per record, as the batch job computes it.
    """
    stream = read_stream(spark, source, options=source_options).where(F.col("topic") == "report")
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(latency_writer(readings, sink_path))
        .start()
    )
