"""Event-time window averages, threshold alerts and report encoding.

The averages are plain ``groupBy(key, window(...)).agg(avg)``: Spark expands
each reading into its sliding windows, combines partial averages before the
shuffle and hashes on (sensor, type, window). Because the window is part of
the key, one very active sensor spreads over many shuffle partitions. The
same functions run on streaming input, where the aggregate becomes state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults of the report job: 15-minute windows sliding by 5 minutes, 5 minutes allowed lateness.
REPORT_WINDOW = "15 minutes"
REPORT_SLIDE = "5 minutes"
REPORT_LATENESS = "5 minutes"

# One threshold for both pollutant types; an alert needs an average strictly above it.
ALERT_THRESHOLD = 100.0

REPORT_COLUMNS = ("sensor_id", "pollution_type", "pollution_level", "window")


def windowed_average(
    readings: DataFrame,
    size: str = REPORT_WINDOW,
    slide: str | None = REPORT_SLIDE,
    type_col: str = "pollution_type",
    level_col: str = "level",
    out_level: str = "pollution_level",
    watermark: str | None = None,
) -> DataFrame:
    """Mean level per (sensor_id, type, window) over epoch-aligned half-open windows.

    Readings without event time are dropped. Null levels are ignored (an
    all-null group has a null mean) and a NaN level makes the mean NaN. With
    ``watermark`` the event-time column is declared late after that delay,
    which bounds streaming state in update and append modes.
    """
    timed = readings.where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    win = F.window("event_time", size, slide) if slide and slide != size else F.window("event_time", size)
    return timed.groupBy("sensor_id", F.col(type_col), win.alias("window")).agg(
        F.avg(level_col).alias(out_level)
    ).select("sensor_id", type_col, out_level, "window")


def threshold_alerts(report: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Report rows with a level strictly above ``threshold`` (NaN alerts, null does not)."""
    return report.where(F.col("pollution_level") > F.lit(threshold))


def encode_report_json(report: DataFrame) -> DataFrame:
    """Each report row as one JSON text: null fields left out, window bounds as ISO UTC with ``Z``."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in REPORT_COLUMNS]),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "ignoreNullFields": "true"},
    )
    return report.select("sensor_id", "pollution_type", "window", value.alias("value"))
