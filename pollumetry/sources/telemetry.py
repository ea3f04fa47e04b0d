"""The telemetry store: append-only Parquet with the fixed telemetry schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollumetry.schemas import TELEMETRY


def append_telemetry(rows: DataFrame, store_path: str) -> None:
    """Append telemetry documents; earlier files are never rewritten."""
    rows.select(*[f.name for f in TELEMETRY.fields]).write.mode("append").parquet(store_path)


def read_telemetry(spark: SparkSession, store_path: str) -> DataFrame:
    """Scan the store with the explicit schema."""
    return spark.read.schema(TELEMETRY).parquet(store_path)
