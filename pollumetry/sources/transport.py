"""Transport records: topics in Kafka, or files with the same seven columns.

A record has ``key`` and ``value`` bytes plus ``topic``, ``partition``,
``offset``, the ingestion ``timestamp`` and ``timestampType``. The analytics
never look at the transport itself, so a topic, a Parquet table with the
same columns, or a folder of such files feed the same operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.schemas import TRANSPORT
from pollumetry.sources.tables import read_if_present


def decode_payload(records: DataFrame) -> DataFrame:
    """Message text of each record; every transport column is dropped."""
    return records.select(F.col("value").cast("string").alias("value"))


def read_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Open a transport stream.

    ``fmt="kafka"`` subscribes to a topic: ``source`` is the topic and
    ``options`` carry ``kafka.bootstrap.servers``. A first start reads on from
    the topic's latest position unless ``startingOffsets`` says otherwise;
    later starts go on from the checkpoint. Any file format reads a folder (or
    file) of transport records with the fixed schema, from the first file on
    (``read_stream_from_latest`` skips what is there already);
    ``maxFilesPerTrigger`` in ``options`` bounds each micro-batch.
    """
    opts = dict(options or {})
    reader = spark.readStream
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "latest")
        return reader.format("kafka").option("subscribe", source).options(**opts).load()
    return reader.format(fmt).schema(TRANSPORT).options(**opts).load(source)


def read_stream_from_latest(
    spark: SparkSession,
    source: str,
    position_path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Open a transport stream that leaves out the records already in the topic at the job's first start.

    A Kafka topic keeps positions itself. For files, the moment of the first
    start (``now``, else the current time) is stored under ``position_path``;
    records ingested before it are skipped, in later starts too. With the
    query's checkpoint, records that arrive while the job is down are read
    when it starts again.
    """
    stream = read_stream(spark, source, fmt, options)
    if fmt == "kafka":
        return stream
    stored = read_if_present(spark, position_path, "started_us long").first()
    if stored is None:
        started_us = round((now or dt.datetime.now(dt.timezone.utc)).timestamp() * 1_000_000)
        spark.range(1).select(F.lit(started_us).cast("long").alias("started_us")).write.parquet(position_path)
    else:
        started_us = stored.started_us
    return stream.where(F.col("timestamp") >= F.timestamp_micros(F.lit(started_us)))


def encode_records(rows: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Project rows to transport columns ``key`` (may be null) and ``value`` as UTF-8 bytes."""
    key = F.col(key_col).cast("string").cast("binary") if key_col else F.lit(None).cast("binary")
    return rows.select(key.alias("key"), F.col(value_col).cast("string").cast("binary").alias("value"))


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic's records in batch: all of a Kafka topic, or a folder of transport records."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").option("subscribe", source).options(**opts).load()
    return spark.read.format(fmt).schema(TRANSPORT).options(**opts).load(source)


def publish(records: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` records: to Kafka topic ``target``, or appended to a folder of records."""
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**(options or {})).option("topic", target).save()
        return
    records.write.mode("append").format(fmt).options(**(options or {})).save(target)
