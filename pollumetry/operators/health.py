"""One health row per sending sensor, combining volume, validity, silences and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sensor_health(
    statuses: DataFrame,
    silences: DataFrame,
    anomalies: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Per distinct non-null record key (as text): volume, valid share, silences, anomalies, registration.

    ``statuses`` holds each record's ``key`` and validation ``status``. Every
    input is first reduced to one row per sensor, so the final joins are
    between per-sensor tables.
    """
    keyed = statuses.select(F.col("key").cast("string").alias("sensor_id"), "status").where(
        F.col("sensor_id").isNotNull()
    )
    volume = keyed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg((F.col("status") == "valid").cast("double")).alias("valid_share"),
    )
    silent = silences.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("silences"), F.max("gap_s").alias("longest_gap_s")
    )
    odd = anomalies.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("anomalies"))
    known = registry.select(F.col("sensor_id").cast("string").alias("sensor_id")).distinct().withColumn("registered", F.lit(True))
    out = (
        volume.join(silent, "sensor_id", "left")
        .join(odd, "sensor_id", "left")
        .join(known, "sensor_id", "left")
    )
    return out.select(
        "sensor_id",
        "messages",
        "valid_share",
        F.coalesce("silences", F.lit(0)).cast("long").alias("silences"),
        "longest_gap_s",
        F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )
