"""Jobs over the published result history and the sensor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.operators import history as H
from pollumetry.operators import readings as R
from pollumetry.operators import regions
from pollumetry.operators.registry import latest_registration
from pollumetry.session import scratch_path
from pollumetry.plans.reports import messages
from pollumetry.sources.tables import RESULT_RECORDS, SENSOR_REGISTRY, read_table

# Default split point of the history, 2026-03-07 00:00:00 UTC, in epoch microseconds.
DEFAULT_CUTOFF_US = 1_772_841_600_000_000

PREPARED_COLUMNS = ["sensor_id", "pollution_type", "window_start", "level", "filled", "z", "location_id", "country"]


def result_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-topic records with their report JSON parsed."""
    return H.decode_results(read_table(spark, tables_dir, RESULT_RECORDS))


def ingest_results(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge report records into the results table (newest per sensor, type and window) and read it back."""
    target = table_path or scratch_path(spark, "results")
    latest = H.latest_results(result_decode(spark, tables_dir))
    table = H.merge_results(spark, latest, target)
    return table.select(*H.HISTORY_COLUMNS)


def sensor_registry_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest registration per sensor, columns as stored."""
    return latest_registration(read_table(spark, tables_dir, SENSOR_REGISTRY))


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows: the newest report per sensor, type and window, as the results table holds them.

    Computed from the result records directly; a deployment that keeps the
    results table (``ingest_results``) reads it with ``results_table``.
    """
    return H.latest_results(result_decode(spark, tables_dir)).select(*H.HISTORY_COLUMNS)


def results_table(spark: SparkSession, table_path: str) -> DataFrame:
    """An existing results table, pruned to the history columns (``window_date`` partitions prune)."""
    return spark.read.parquet(table_path).select(*H.HISTORY_COLUMNS)


def enrich_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History joined to the registration valid at each window's start."""
    return H.enrich_history(stored_history(spark, tables_dir), read_table(spark, tables_dir, SENSOR_REGISTRY))


def remove_outliers(spark: SparkSession, tables_dir: str, k: float = H.OUTLIER_K) -> DataFrame:
    """History rows inside k interquartile ranges of their series."""
    kept = H.remove_outliers(stored_history(spark, tables_dir), k)
    return kept.select("sensor_id", "pollution_type", "window_start", "window_end", "pollution_level")


def approx_outlier_bounds(spark: SparkSession, tables_dir: str, k: float = H.OUTLIER_K) -> DataFrame:
    """Approximate quartiles and outlier fences per series."""
    return H.approx_outlier_bounds(stored_history(spark, tables_dir), k)


def fill_missing(spark: SparkSession, tables_dir: str, step_seconds: int = H.FILL_STEP_SECONDS) -> DataFrame:
    """History series on a regular grid, gaps filled forward."""
    return H.fill_missing(stored_history(spark, tables_dir), step_seconds)


def normalize_history(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Z-scored history levels, written as a table and read back."""
    z = H.normalize(stored_history(spark, tables_dir)).select("sensor_id", "pollution_type", "window_start", "pollution_level", "z")
    target = output_path or scratch_path(spark, "normalized")
    z.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def prepare_history(history: DataFrame, registry: DataFrame, k: float = H.OUTLIER_K, step_seconds: int = H.FILL_STEP_SECONDS) -> DataFrame:
    """Enrich, drop outliers, fill gaps on the grid and z-score the levels (filled ones included)."""
    enriched = H.enrich_history(history, registry)
    kept = H.remove_outliers(enriched, k)
    filled = H.fill_missing(kept, step_seconds, extra=["location_id", "country"]).where(F.col("level").isNotNull())
    return H.normalize(filled, level_col="level").select(*PREPARED_COLUMNS)


def history_preparation(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The batch preparation of the history, saved as a table and read back."""
    prepared = prepare_history(stored_history(spark, tables_dir), read_table(spark, tables_dir, SENSOR_REGISTRY))
    target = output_path or scratch_path(spark, "prepared")
    prepared.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def train_test_split(spark: SparkSession, tables_dir: str, cutoff_us: int = DEFAULT_CUTOFF_US, output_dir: str | None = None) -> DataFrame:
    """History split at the cutoff; one write gives the train and test tables, ``split=train`` and ``split=test``."""
    split = H.train_test_split(stored_history(spark, tables_dir), cutoff_us).select(
        "sensor_id", "pollution_type", "window_start", "window_end", "pollution_level", "split"
    )
    target = output_dir or scratch_path(spark, "split")
    split.write.mode("overwrite").partitionBy("split").parquet(target)
    return spark.read.schema(split.schema).parquet(target)


def long_term_trend(spark: SparkSession, tables_dir: str, grain_seconds: int = 86_400) -> DataFrame:
    """Slope of the daily mean level per series."""
    return H.long_term_trend(stored_history(spark, tables_dir), grain_seconds)


def result_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the newest contributing event and ingestion to each published report record."""
    readings = R.pollution_readings(messages(spark, tables_dir), keep=("timestamp",))
    return H.result_latency(result_decode(spark, tables_dir), readings)


def regional_report(spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None, table_path: str | None = None) -> DataFrame:
    """Levels per country, location and sensor, with totals, made from daily summaries of the history.

    Pass ``table_path`` to keep the summaries: later days are added with
    ``regions.store_summaries``, and reports then read them alone.
    """
    target = table_path or scratch_path(spark, "daily-summaries")
    regions.store_summaries(enrich_history(spark, tables_dir), target)
    return regions.regional_report(spark, target, first_day, last_day)
