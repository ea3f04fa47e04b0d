"""Result sinks: a topic, or a folder that keeps each micro-batch's output apart.

Offline the result topics are emulated by folders: micro-batch ``b`` of a
sink is written to ``<sink>/batch_id=b`` with overwrite, so replaying a
batch after a failure rewrites the same files instead of adding copies.
Records carry only a JSON ``value``, as on the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.functions.time import parse_iso_utc
from pollumetry.schemas import REPORT_JSON

BatchWriter = Callable[[DataFrame, int], None]

# Report rows as read back from a sink; an empty sink (no files yet) gives this empty schema.
REPORT_ROW_SCHEMA = "sensor_id string, pollution_type string, pollution_level double, window struct<start:timestamp,end:timestamp>"


def mark_finished(spark: SparkSession, path: str, batch_id: int) -> None:
    """Record beside a sink that a micro-batch was written, whether or not it had rows."""
    spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{path.rstrip('/')}-finished/{batch_id}")


def last_finished(spark: SparkSession, path: str) -> int | None:
    """The newest micro-batch written to a sink; it may be empty."""
    try:
        return spark.read.schema("id long").parquet(f"{path.rstrip('/')}-finished/*").agg(F.max("id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def batch_folder_writer(path: str) -> BatchWriter:
    """A ``foreachBatch`` function writing each micro-batch to its own folder (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
        mark_finished(batch.sparkSession, path, batch_id)

    return write


def start_value_sink(
    values: DataFrame,
    name: str,
    checkpoint: str,
    output_mode: str,
    sink_path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
    folder_writer: Callable[[str], BatchWriter] = batch_folder_writer,
) -> StreamingQuery:
    """Start a query writing the ``value`` column to topic ``name`` (Kafka) or to a batch-folder sink.

    ``folder_writer`` makes the function that writes each micro-batch below ``sink_path``.
    """
    writer = values.select("value").writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if kafka_options is not None:
        return writer.format("kafka").options(**kafka_options).option("topic", name).start()
    if sink_path is None:
        raise ValueError("a sink folder or Kafka options are required")
    return writer.foreachBatch(folder_writer(sink_path)).start()


def read_batches(spark: SparkSession, sink_path: str) -> DataFrame:
    """All records of a batch-folder sink with their ``batch_id``."""
    return spark.read.parquet(sink_path)


def decode_report_values(values: DataFrame) -> DataFrame:
    """Parse report JSON values back into report columns."""
    r = F.from_json(F.col("value"), REPORT_JSON)
    return values.select(
        "*",
        r["sensor_id"].alias("sensor_id"),
        r["pollution_type"].alias("pollution_type"),
        r["pollution_level"].alias("pollution_level"),
        F.struct(parse_iso_utc(r["window"]["start"]).alias("start"), parse_iso_utc(r["window"]["end"]).alias("end")).alias("window"),
    ).drop("value")


def final_content(spark: SparkSession, sink_path: str, output_mode: str) -> DataFrame:
    """What a reader of the sink ends up with, as report rows.

    complete: the last micro-batch (each one re-emits the whole result);
    update: the newest version of each key; append: every record.
    """
    try:
        rows = decode_report_values(read_batches(spark, sink_path))
    except AnalysisException:
        return spark.createDataFrame([], REPORT_ROW_SCHEMA)
    if output_mode == "complete":
        rows = rows.where(F.col("batch_id") == F.lit(last_finished(spark, sink_path)))
    elif output_mode == "update":
        newest = Window.partitionBy("sensor_id", "pollution_type", "window").orderBy(F.col("batch_id").desc())
        rows = rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
    return rows.select("sensor_id", "pollution_type", "pollution_level", "window")
