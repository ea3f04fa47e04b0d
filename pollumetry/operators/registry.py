"""Sensor registry: newest metadata per sensor and validity intervals for as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.functions.levels import decimal_text_is_finite

# Degrees by which a message's position, rounded to 3 decimals, may differ from the registered one, which has 4.
MOVE_TOLERANCE = 0.00055


def latest_registration(registry: DataFrame) -> DataFrame:
    """One row per sensor_id: the registration with the greatest ``registered_at``.

    Rows equal in sensor and time are identical imports, so any of them may
    win. ``max_by`` combines partially before the shuffle.
    """
    cols = [c for c in registry.columns if c != "sensor_id"]
    newest = registry.groupBy("sensor_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("registered_at")).alias("_r")
    )
    return newest.select("sensor_id", *[F.col("_r")[c].alias(c) for c in cols])


def registration_intervals(registry: DataFrame) -> DataFrame:
    """Registry rows with ``valid_from`` / ``valid_to`` (null while current), sensor id as text.

    Duplicate imports are collapsed first. A sensor has one row per
    registration, so the per-sensor window is tiny.
    """
    dedup = registry.dropDuplicates(["sensor_id", "registered_at"])
    w = Window.partitionBy("sensor_id").orderBy("registered_at")
    return dedup.select(
        F.col("sensor_id").cast("string").alias("reg_sensor_id"),
        *[F.col(c) for c in dedup.columns if c != "sensor_id"],
        F.col("registered_at").alias("valid_from"),
        F.lead("registered_at").over(w).alias("valid_to"),
    )


def sensor_positions(registry: DataFrame) -> DataFrame:
    """Current latitude/longitude per sensor (id as text); sensors without both are left out."""
    latest = latest_registration(registry)
    return latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("sensor_id").cast("string").alias("sensor_id"), "latitude", "longitude"
    )


def move_audit(places: DataFrame, registry: DataFrame) -> DataFrame:
    """Per sensor: messages, those sent while unregistered, and those whose location id
    differs from the registration valid at their event time.

    ``places`` holds ``sensor_id, event_time, location_id`` per message. The
    registry intervals are joined as-of; the
    counts combine partially before the shuffle on the sensor.
    """
    reg = registration_intervals(registry).select(
        "reg_sensor_id", "valid_from", "valid_to", F.col("location_id").alias("reg_location_id")
    )
    timed = places.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    cond = (
        (F.col("sensor_id") == reg["reg_sensor_id"])
        & (reg["valid_from"] <= F.col("event_time"))
        & (reg["valid_to"].isNull() | (F.col("event_time") < reg["valid_to"]))
    )
    joined = timed.join(reg, cond, "left")
    unregistered = F.col("reg_sensor_id").isNull()
    mismatch = ~unregistered & ~F.col("location_id").eqNullSafe(F.col("reg_location_id"))
    return joined.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(unregistered.cast("long")).alias("unregistered_messages"),
        F.sum(mismatch.cast("long")).alias("location_mismatches"),
        F.min(F.when(mismatch, F.col("event_time"))).alias("first_mismatch_at"),
        F.countDistinct("location_id").alias("message_locations"),
    )


def with_registration(rows: DataFrame, at: str, registry: DataFrame) -> DataFrame:
    """Left join of ``rows`` (``sensor_id`` as text) to the registration valid at the time in column ``at``.

    Adds ``reg_sensor_id`` (null when unregistered then), ``reg_location_id``,
    ``reg_latitude`` and ``reg_longitude``.
    """
    places = [F.col(c).alias(f"reg_{c}") for c in ("location_id", "latitude", "longitude")]
    reg = registration_intervals(registry).select("reg_sensor_id", "valid_from", "valid_to", *places)
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(reg, (F.col("sensor_id") == F.col("reg_sensor_id")) & valid, "left").drop("valid_from", "valid_to")


def moved_sensors(parsed: DataFrame, registry: DataFrame, tolerance: float = MOVE_TOLERANCE) -> DataFrame:
    """Per sensor: messages sent while unregistered, or from another location id or position than registered then.

    Positions differ when latitude or longitude is more than ``tolerance``
    degrees off; a missing or unreadable coordinate never differs. Sensors
    without such messages are left out.
    """
    timed = parsed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    joined = with_registration(timed.select("sensor_id", "event_time", "location_id", "latitude", "longitude"), "event_time", registry)
    apart, known = F.lit(False), F.lit(True)
    for name in ("latitude", "longitude"):
        own, registered = F.regexp_replace(name, r"^\s+|\s+$", "").try_cast("double"), F.col(f"reg_{name}")
        known = known & decimal_text_is_finite(F.col(name)) & (F.abs(registered) < float("inf"))
        apart = apart | (F.abs(own - registered) > tolerance)
    id_differs = F.coalesce(F.col("location_id") != F.col("reg_location_id"), F.lit(False))
    position_differs = F.coalesce(known & apart, F.lit(False))
    moved = id_differs | position_differs
    counts = joined.groupBy("sensor_id").agg(
        F.count_if(F.col("reg_sensor_id").isNull()).alias("unregistered"),
        F.count_if(id_differs).alias("id_differs"),
        F.count_if(position_differs).alias("position_differs"),
        F.count_if(moved).alias("moved"),
        F.min(F.when(moved, F.col("event_time"))).alias("first_moved_at"),
    )
    return counts.where("unregistered > 0 or moved > 0")
