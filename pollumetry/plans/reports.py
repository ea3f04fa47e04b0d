"""Jobs over the message table: decoding, readings, window reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollumetry.operators import readings as R
from pollumetry.operators import weather
from pollumetry.operators import windows as W
from pollumetry.sources.tables import SENSOR_MESSAGES, read_table
from pollumetry.sources.transport import decode_payload


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input topic's records as stored."""
    return read_table(spark, tables_dir, SENSOR_MESSAGES)


def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text of every record, re-deliveries included."""
    return decode_payload(messages(spark, tables_dir))


def parsed_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record parsed against the measurement schema and flattened."""
    return R.parse_measurements(messages(spark, tables_dir))


def reading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading of any type, value kept as text."""
    return R.explode_readings(R.parse_measurements(messages(spark, tables_dir)))


def pollution_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per P1 or P2 reading with its level as a float."""
    return R.pollution_readings(messages(spark, tables_dir))


def pollution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean P1 and P2 level per sensor, type and 15-minute window sliding by 5 minutes."""
    return W.windowed_average(R.pollution_readings(messages(spark, tables_dir), keep=()))


def pollution_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose average is strictly above 100."""
    return W.threshold_alerts(pollution_report(spark, tables_dir))


def report_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report row with the JSON text published on the result topics."""
    return W.encode_report_json(pollution_report(spark, tables_dir))


def hourly_average(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Mean P1 and P2 level per sensor and type over tumbling event-time windows."""
    return W.windowed_average(R.pollution_readings(messages(spark, tables_dir), keep=()), size=size, slide=None)


def weather_window_average(
    spark: SparkSession, tables_dir: str, types: tuple[str, ...] = R.WEATHER_TYPES
) -> DataFrame:
    """The sliding window average applied to weather reading types."""
    readings = R.typed_readings(messages(spark, tables_dir), types, keep=(), type_alias="reading_type")
    return W.windowed_average(readings, type_col="reading_type", out_level="level")


def weather_pollution_correlation(spark: SparkSession, tables_dir: str, min_hours: int = weather.LEAST_HOURS) -> DataFrame:
    """Correlation of hourly dust levels with temperature, humidity and pressure at the same location."""
    return weather.weather_correlation(weather.hourly_means(messages(spark, tables_dir)), min_hours)
