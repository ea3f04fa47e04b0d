"""From transport records to parsed measurements and one row per reading.

All functions accept batch or streaming DataFrames with the transport
columns and add no shuffle: parsing, flattening and exploding are narrow
operations that stay in one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.functions.json import parse_json_object
from pollumetry.functions.levels import float_level
from pollumetry.functions.time import parse_event_time
from pollumetry.schemas import MEASUREMENT, MEASUREMENT_KEYS, MEASUREMENT_PLACE, MEASUREMENT_READINGS

# Reading types that count as pollution (dust) readings; matched exactly, case included.
POLLUTANT_TYPES = ("P1", "P2")

# Reading types of weather sensors.
WEATHER_TYPES = ("temperature", "humidity", "pressure")

PARSED_COLUMNS = (
    "measurement_id",
    "event_time",
    "location_id",
    "latitude",
    "longitude",
    "altitude",
    "country",
    "exact_location",
    "indoor",
    "sensor_id",
    "sensor_pin",
    "sensor_type_id",
    "sensor_type_name",
    "sensor_manufacturer",
    "readings",
)


def _with_text(records: DataFrame) -> DataFrame:
    return records.withColumn("_text", F.col("value").cast("string"))


def parse_measurements(records: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Parse every record against the measurement schema and flatten it.

    One row per record. Absent, null or mistyped fields are null, unknown
    fields are ignored, and text that is not a JSON object gives a row whose
    parsed columns are all null. ``keep`` names record columns to carry along.
    """
    m = F.col("_m")
    parsed = parse_json_object(_with_text(records), "_text", MEASUREMENT, "_m")
    return parsed.select(
        *[F.col(c) for c in keep],
        m["id"].alias("measurement_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["location"]["id"].alias("location_id"),
        m["location"]["latitude"].alias("latitude"),
        m["location"]["longitude"].alias("longitude"),
        m["location"]["altitude"].alias("altitude"),
        m["location"]["country"].alias("country"),
        m["location"]["exact_location"].alias("exact_location"),
        m["location"]["indoor"].alias("indoor"),
        m["sensor"]["id"].alias("sensor_id"),
        m["sensor"]["pin"].alias("sensor_pin"),
        m["sensor"]["sensor_type"]["id"].alias("sensor_type_id"),
        m["sensor"]["sensor_type"]["name"].alias("sensor_type_name"),
        m["sensor"]["sensor_type"]["manufacturer"].alias("sensor_manufacturer"),
        m["sensordatavalues"].alias("readings"),
    )


def parse_message_keys(records: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Measurement id, event time and sensor id of every record, parsing nothing else.

    Values match ``parse_measurements``; jobs that only need when and from
    which sensor a message came use this narrower, cheaper parse.
    """
    m = F.col("_m")
    parsed = parse_json_object(_with_text(records), "_text", MEASUREMENT_KEYS, "_m")
    return parsed.select(
        *[F.col(c) for c in keep],
        m["id"].alias("measurement_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["sensor"]["id"].alias("sensor_id"),
    )


def message_places(records: DataFrame) -> DataFrame:
    """Sensor id, event time and location id of every record (a narrow parse)."""
    m = F.col("_m")
    parsed = parse_json_object(_with_text(records), "_text", MEASUREMENT_PLACE, "_m")
    return parsed.select(
        m["sensor"]["id"].alias("sensor_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["location"]["id"].alias("location_id"),
    )


def explode_readings(parsed: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """One row per element of ``readings``; null or empty arrays give no row.

    Values stay text, unchanged; every reading type is kept.
    """
    return parsed.select(
        *[F.col(c) for c in keep],
        F.posexplode("readings").alias("reading_index", "_r"),
        "measurement_id",
        "event_time",
        "sensor_id",
    ).select(
        *[F.col(c) for c in keep],
        "reading_index",
        "measurement_id",
        "event_time",
        "sensor_id",
        F.col("_r.id").alias("reading_id"),
        F.col("_r.value").alias("value"),
        F.col("_r.value_type").alias("value_type"),
    )


def typed_readings(
    records: DataFrame,
    types: Iterable[str] = POLLUTANT_TYPES,
    keep: Iterable[str] = ("partition", "offset"),
    type_alias: str = "pollution_type",
) -> DataFrame:
    """Readings whose ``value_type`` is one of ``types``, with the level as float widened to double.

    Only the fields the windowed averages need are parsed (id, timestamp,
    sensor id and the readings), so the parser skips the rest of each message.
    The type filter sits right after the explode, ahead of any shuffle.
    """
    keep = list(keep)
    m = F.col("_m")
    parsed = parse_json_object(_with_text(records), "_text", MEASUREMENT_READINGS, "_m")
    exploded = parsed.select(
        *[F.col(c) for c in keep],
        m["id"].alias("measurement_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        m["sensor"]["id"].alias("sensor_id"),
        F.posexplode(m["sensordatavalues"]).alias("reading_index", "_r"),
    )
    return exploded.where(F.col("_r.value_type").isin(list(types))).select(
        *[F.col(c) for c in keep],
        F.col("reading_index").cast("int").alias("reading_index"),
        "measurement_id",
        "event_time",
        "sensor_id",
        F.col("_r.id").alias("reading_id"),
        F.col("_r.value_type").alias(type_alias),
        float_level(F.col("_r.value")).alias("level"),
    )


def pollution_messages(records: DataFrame) -> DataFrame:
    """One narrow row per record with P1 or P2 readings: ``digest``, ``sensor_id``, ``event_time``, ``levels``.

    ``digest`` is the SHA-256 of the record's bytes, so deliveries of one
    message share it. ``levels`` holds (pollution_type, level) per reading.
    """
    m = F.col("_m")
    parsed = parse_json_object(_with_text(records), "_text", MEASUREMENT_READINGS, "_m")
    wanted = F.filter(m["sensordatavalues"], lambda r: r["value_type"].isin(list(POLLUTANT_TYPES)))
    levels = F.transform(wanted, lambda r: F.struct(r["value_type"].alias("pollution_type"), float_level(r["value"]).alias("level")))
    rows = parsed.select(
        F.unhex(F.sha2("value", 256)).alias("digest"),
        m["sensor"]["id"].alias("sensor_id"),
        parse_event_time(m["timestamp"]).alias("event_time"),
        levels.alias("levels"),
    )
    return rows.where(F.size("levels") > 0)


def pollution_readings(records: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """P1 and P2 readings of the transport records, one row per reading."""
    return typed_readings(records, POLLUTANT_TYPES, keep)
