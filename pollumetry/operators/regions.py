"""Levels per country, location and sensor, from summaries stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.functions.levels import is_finite
from pollumetry.functions.time import utc_date

# Size of the quantile sketches. Up to this many levels they are exact; beyond it ranks are off by about 0.3%.
SKETCH_SIZE = 1000

PLACE = ["country", "location_id", "sensor_id"]

SUMMARY = "pollution_type string, country string, location_id int, sensor_id string, windows bigint, level_sum double, levels binary, day date"


def daily_summaries(enriched: DataFrame) -> DataFrame:
    """Count, sum and quantile sketch of the finite levels per UTC day, pollutant and sensor's place."""
    finite = enriched.where(is_finite(F.col("pollution_level")))
    return finite.groupBy("pollution_type", *PLACE, utc_date(F.col("window_start")).alias("day")).agg(
        F.count("*").alias("windows"), F.sum("pollution_level").alias("level_sum"), F.kll_sketch_agg_double("pollution_level", SKETCH_SIZE).alias("levels")
    ).select("pollution_type", *PLACE, "windows", "level_sum", "levels", "day")


def store_summaries(enriched: DataFrame, table_path: str) -> None:
    """Summarise the days of ``enriched`` into the summary table; other days there are neither read nor changed."""
    daily_summaries(enriched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)


def regional_report(spark: SparkSession, table_path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Windows, mean, median and 95th percentile in total and per country, location and sensor, from stored summaries alone.

    ``scope`` tells a total over all countries, say, from the group of
    sensors without a known one. Days are UTC dates, both included.
    """
    summaries = spark.read.schema(SUMMARY).parquet(table_path)
    if first_day:
        summaries = summaries.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        summaries = summaries.where(F.col("day") <= F.lit(last_day).cast("date"))
    columns = [F.col(c) for c in ["pollution_type", *PLACE]]
    merged = summaries.groupingSets([columns[:n] for n in range(1, 5)], *columns).agg(
        F.grouping_id().alias("left_out"), F.sum("windows").alias("windows"), F.sum("level_sum").alias("level_sum"), F.kll_merge_agg_double("levels", SKETCH_SIZE).alias("levels")
    )
    scope = F.element_at(F.create_map(*[F.lit(x) for pair in ((7, "all"), (3, "country"), (1, "location"), (0, "sensor")) for x in pair]), F.col("left_out").cast("int"))
    return merged.select(
        scope.alias("scope"), "pollution_type", *PLACE, "windows", (F.col("level_sum") / F.col("windows")).alias("mean_level"),
        F.kll_sketch_get_quantile_double("levels", F.lit(0.5)).alias("median_level"), F.kll_sketch_get_quantile_double("levels", F.lit(0.95)).alias("p95_level"),
    )
