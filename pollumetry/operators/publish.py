"""Encoding measurements as keyed transport records, and reading JSON-array files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.functions.json import parse_json_object, quoted_decimals
from pollumetry.functions.time import format_utc, parse_event_time
from pollumetry.operators.readings import parse_measurements
from pollumetry.schemas import MEASUREMENT


def keyed_records(records: DataFrame) -> DataFrame:
    """Re-encode each JSON-object message with the measurement schema, keyed by its sensor id.

    ``value`` holds only the schema's fields (unknown fields are not carried),
    null fields left out, the event time written ``yyyy-MM-dd HH:mm:ss``.
    ``key`` is the sensor id text, null without a sensor id.
    """
    staged = records.select("partition", "offset", F.col("value").cast("string").alias("_text"))
    parsed = parse_json_object(staged, "_text", MEASUREMENT, "_m").where(F.col("_m").isNotNull())
    m = F.col("_m")
    body = F.struct(
        m["id"].alias("id"),
        format_utc(parse_event_time(m["timestamp"])).alias("timestamp"),
        m["location"].alias("location"),
        m["sensor"].alias("sensor"),
        m["sensordatavalues"].alias("sensordatavalues"),
    )
    return parsed.select(
        "partition",
        "offset",
        m["sensor"]["id"].cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "true"}).cast("binary").alias("value"),
    )


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of measurements; one row per element.

    Each file is read whole and cut into the texts of its elements, which are
    then parsed like transport records, odd readings and numbers included.
    """
    files = spark.read.text(path, wholetext=True)
    texts = F.from_json(quoted_decimals(F.col("value")), "array<string>", {"allowSingleQuotes": "false"})
    return parse_measurements(files.select(F.explode(texts).alias("value")), keep=())
