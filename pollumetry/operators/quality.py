"""Data quality of the message stream: validation, schema versions, times and lag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollumetry.functions.json import computed_once, parse_json_object, top_level_keys
from pollumetry.functions.levels import decimal_text_is_finite, float_level
from pollumetry.functions.time import parse_event_time, utc_date
from pollumetry.schemas import (
    MEASUREMENT_FIELDS,
    MEASUREMENT_PRESENCE,
    MEASUREMENT_READINGS,
    READINGS,
)

# Validation verdicts, in the order the checks run.
STATUSES = ("malformed", "missing_field", "bad_timestamp", "bad_value", "unknown_field", "valid")

# Schema versions the report job reads by default.
SUPPORTED_VERSIONS = (1, 2)

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_VERSION_FIELD = T.StructType([T.StructField("schema_version", T.IntegerType())])


def validation_status(m: F.Column, keys: F.Column | None = None) -> F.Column:
    """Verdict for a message parsed with the presence schema (``m`` null when not a JSON object).

    Checks in order: not a JSON object; a required field absent or null
    (also an empty readings array or a reading without id, value or type);
    a timestamp not in ``yyyy-MM-dd HH:mm:ss``; a reading value that is not a
    finite decimal number; with ``keys`` (strict mode), a top-level field
    outside the measurement schema.
    """
    arr = m["sensordatavalues"]
    missing = (
        m["id"].isNull()
        | m["timestamp"].isNull()
        | m["location"].isNull()
        | m["location"]["id"].isNull()
        | m["sensor"].isNull()
        | m["sensor"]["id"].isNull()
        | arr.isNull()
        | (F.size(arr) == 0)
        | F.exists(arr, lambda r: r.isNull() | r["id"].isNull() | r["value"].isNull() | r["value_type"].isNull())
    )
    bad_time = ~m["timestamp"].rlike(_TIMESTAMP_TEXT) | parse_event_time(m["timestamp"]).isNull()
    bad_value = F.exists(arr, lambda r: ~decimal_text_is_finite(r["value"]))
    status = (
        F.when(m.isNull(), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad_time, F.lit("bad_timestamp"))
        .when(bad_value, F.lit("bad_value"))
    )
    if keys is not None:
        allowed = F.array(*[F.lit(f) for f in MEASUREMENT_FIELDS])
        status = status.when(F.size(F.array_except(keys, allowed)) > 0, F.lit("unknown_field"))
    return status.otherwise(F.lit("valid"))


def validate_measurements(records: DataFrame, strict: bool = False, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Status of each record: its first failing check (see ``validation_status``), or ``valid``.

    Presence is judged on text, so a field of an unexpected JSON type still
    counts as present.
    """
    keep = list(keep)
    text = F.col("value").cast("string")
    keys = [top_level_keys(text).alias("_keys")] if strict else []
    staged = records.select(*keep, text.alias("_text"), *keys)
    parsed = parse_json_object(staged, "_text", MEASUREMENT_PRESENCE, "_m")
    status = validation_status(F.col("_m"), F.col("_keys") if strict else None)
    return parsed.select(*keep, status.alias("status"))


def message_facts(records: DataFrame, types: Iterable[str] = ("P1", "P2")) -> DataFrame:
    """One narrow row per record from a single parse: key, validation status, sensor, time, levels.

    ``levels`` holds the record's readings of ``types`` as (pollution_type,
    level) in array order. Jobs that need validity, message times and
    pollution levels of the same records read this instead of parsing three
    times.
    """
    text = F.col("value").cast("string")
    staged = records.select(F.col("key").cast("string").alias("key"), text.alias("_text"))
    parsed = parse_json_object(staged, "_text", MEASUREMENT_PRESENCE, "_m")
    m = F.col("_m")
    wanted = F.filter(m["sensordatavalues"], lambda r: r["value_type"].isin(list(types)))
    levels = F.transform(
        wanted, lambda r: F.struct(r["value_type"].alias("pollution_type"), float_level(r["value"]).alias("level"))
    )
    return parsed.select(
        "key",
        validation_status(m).alias("status"),
        m["sensor"]["id"].alias("sensor_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        levels.alias("levels"),
    )


def with_schema_version(records: DataFrame) -> DataFrame:
    """Add each record's top-level ``fields`` and declared ``schema_version``.

    The version is the integer field of that name, 1 when absent, null
    otherwise. Each message is parsed once for its fields; only those that
    declare a version are read again for its value.
    """
    text, fields = F.col("value").cast("string"), F.col("fields")
    declared = F.from_json(text, _VERSION_FIELD, {"mode": "PERMISSIVE"})["schema_version"]
    version = F.when(F.array_contains(fields, "schema_version"), declared).when(fields.isNotNull(), F.lit(1))
    return computed_once(computed_once(records, "fields", top_level_keys(text)), "schema_version", version)


def route_schema_versions(records: DataFrame, supported: Iterable[int] = SUPPORTED_VERSIONS) -> DataFrame:
    """Add ``schema_version`` and ``route`` ('processed' when supported, else 'held') to each record."""
    route = F.when(F.col("schema_version").isin(list(supported)), F.lit("processed")).otherwise(F.lit("held"))
    return with_schema_version(records).drop("fields").withColumn("route", route)


# Where each version keeps its readings; all other fields read alike.
VERSION_READINGS_FIELD = {1: "sensordatavalues", 2: "sensordatavalues", 3: "readings"}

# Parse schema covering every known version: both places readings can live.
_ALL_VERSIONS = T.StructType(MEASUREMENT_READINGS.fields + [T.StructField("readings", READINGS)])


def versioned_pollution_readings(routed: DataFrame, supported: Iterable[int] = SUPPORTED_VERSIONS) -> DataFrame:
    """P1/P2 readings of processed records, each taking its readings where its version keeps them.

    One parse covers all versions, so the records are scanned once.
    """
    supported = list(supported)
    moved = [v for v in supported if VERSION_READINGS_FIELD.get(v, "sensordatavalues") == "readings"]
    processed = routed.where(F.col("schema_version").isin(supported)).withColumn("_text", F.col("value").cast("string"))
    parsed = parse_json_object(processed, "_text", _ALL_VERSIONS, "_m")
    m = F.col("_m")
    readings = F.when(F.col("schema_version").isin(moved), m["readings"]).otherwise(m["sensordatavalues"]) if moved else m["sensordatavalues"]
    exploded = parsed.select(
        "partition",
        "offset",
        m["id"].alias("measurement_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["sensor"]["id"].alias("sensor_id"),
        F.posexplode(readings).alias("reading_index", "_r"),
    )
    return exploded.where(F.col("_r.value_type").isin("P1", "P2")).select(
        "partition",
        "offset",
        F.col("reading_index").cast("int").alias("reading_index"),
        "measurement_id",
        "event_time",
        "sensor_id",
        F.col("_r.id").alias("reading_id"),
        F.col("_r.value_type").alias("pollution_type"),
        float_level(F.col("_r.value")).alias("level"),
    )


def schema_drift_census(records: DataFrame) -> DataFrame:
    """Records per (declared version, sorted set of top-level fields), with first and last ingestion."""
    tagged = with_schema_version(records.select("value", "timestamp")).withColumn("fields", F.array_sort(F.array_distinct("fields")))
    return tagged.groupBy("schema_version", "fields").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ingested"),
        F.max("timestamp").alias("last_ingested"),
    )


def resolve_event_time(parsed: DataFrame) -> DataFrame:
    """A usable time per record: event time, else ingestion time, else processing time."""
    source = (
        F.when(F.col("event_time").isNotNull(), F.lit("event"))
        .when(F.col("timestamp").isNotNull(), F.lit("ingestion"))
        .otherwise(F.lit("processing"))
    )
    return parsed.select(
        "partition",
        "offset",
        F.coalesce("event_time", "timestamp", F.current_timestamp()).alias("resolved_time"),
        source.alias("time_source"),
    )


def ingestion_lag(parsed: DataFrame) -> DataFrame:
    """Per (sensor_id, UTC day of event time): messages and mean/min/max seconds from event to ingestion."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = parsed.where(F.col("event_time").isNotNull()).select(
        "sensor_id", utc_date(F.col("event_time")).alias("day"), lag.alias("lag_s")
    )
    return timed.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


def quality_summary(statuses: DataFrame) -> DataFrame:
    """Records per (sensor_id, ingestion day, status) and their share of the sensor's day.

    Input: validation statuses joined to their records' ``key`` and
    ``timestamp``. The share comes from a window over the aggregated table,
    which has one row per sensor, day and status.
    """
    tagged = statuses.select(
        F.col("key").cast("string").alias("sensor_id"),
        utc_date(F.col("timestamp")).alias("day"),
        "status",
    )
    counts = tagged.groupBy("sensor_id", "day", "status").agg(F.count(F.lit(1)).alias("records"))
    day_total = F.sum("records").over(Window.partitionBy("sensor_id", "day"))
    return counts.withColumn("share", F.col("records") / day_total)
