"""Stored tables, one Parquet dataset per name under a tables folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SENSOR_MESSAGES = "sensor_messages"
SENSOR_REGISTRY = "sensor_registry"
RESULT_RECORDS = "result_records"
QUERY_PROGRESS = "query_progress"
SUMMARY_LINES = "summary_lines"
AQI_BANDS = "aqi_bands"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path pattern a file stream can read for table ``name`` (a single file or a folder)."""
    return table_path(tables_dir, name) + "*"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with the given schema; no rows if nothing was written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
