"""Air-quality index from pollutant averages, and the alert-rate signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.functions.time import utc_floor

# Alert-rate defaults: hourly buckets, critical above 10 alerts.
ALERT_BUCKET_SECONDS = 3600
ALERT_LIMIT = 10


def band_levels(report: DataFrame, bands: DataFrame, type_col: str = "pollution_type", level_col: str = "pollution_level", how: str = "inner") -> DataFrame:
    """Attach the band of each level: lower_bound <= level < upper_bound (null upper is open).

    Null and NaN levels, and levels no band covers (unless ``how`` is "left"), are left out. The band
    table is a handful of rows per pollutant; Spark broadcasts it by
    its measured size, joined on the pollutant with the range as join condition.
    """
    b = bands.select("pollutant", "band", "lower_bound", "upper_bound", "label")
    finite = report.where(F.col(level_col).isNotNull() & ~F.isnan(F.col(level_col)))
    cond = (
        (F.col(type_col) == b["pollutant"])
        & (F.col(level_col) >= b["lower_bound"])
        & (b["upper_bound"].isNull() | (F.col(level_col) < b["upper_bound"]))
    )
    return finite.join(b, cond, how)


def air_quality_index(report: DataFrame, bands: DataFrame) -> DataFrame:
    """Worst pollutant band per (sensor_id, window), its label and how many pollutants were banded."""
    banded = band_levels(report, bands)
    return banded.groupBy("sensor_id", "window").agg(
        F.max("band").cast("int").alias("aqi_band"),
        F.max_by("label", "band").alias("label"),
        F.countDistinct("pollution_type").cast("int").alias("pollutants"),
    )


def alert_rate(alerts: DataFrame, bucket_seconds: int = ALERT_BUCKET_SECONDS, limit: int = ALERT_LIMIT) -> DataFrame:
    """Alerts per epoch-aligned bucket of their window start; critical when above ``limit``."""
    start = utc_floor(F.col("window.start"), bucket_seconds)
    per_bucket = alerts.groupBy(start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("sensor_id").alias("sensors"),
    )
    return per_bucket.select(
        "bucket_start",
        F.timestamp_micros(F.unix_micros("bucket_start") + F.lit(bucket_seconds * 1_000_000)).alias("bucket_end"),
        "alerts",
        "sensors",
        (F.col("alerts") > F.lit(limit)).alias("critical"),
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Overlapping or touching alert windows of a sensor and pollutant merged into episodes.

    Alerts hold at most one row per (sensor, type, window), so each series'
    scan is bounded by the number of windows in the time span. An episode
    starts at a window that begins after the latest end seen so far in its
    series; a running count of such starts numbers the episodes.
    """
    series = ["sensor_id", "pollution_type"]
    w = Window.partitionBy(*series).orderBy(F.col("window.start"), F.col("window.end"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    starts = alerts.withColumn("_reach", F.max("window.end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("window.start") > F.col("_reach")), 1).otherwise(0)
    )
    numbered = starts.withColumn("episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*series, "episode").agg(
        F.min("window.start").alias("episode_start"),
        F.max("window.end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("pollution_level").alias("peak_level"),
    ).select(*series, "episode_start", "episode_end", "windows", "peak_level")
