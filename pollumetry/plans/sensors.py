"""Jobs about sensor behaviour: air-quality bands, alert rates, spikes, silences, neighbours, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollumetry.operators import aqi as A
from pollumetry.operators import anomalies as N
from pollumetry.operators import map as M
from pollumetry.operators import readings as R
from pollumetry.operators.registry import sensor_positions
from pollumetry.plans.reports import hourly_average, messages, pollution_alerts, pollution_report
from pollumetry.sources.tables import AQI_BANDS, SENSOR_REGISTRY, read_table


def air_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst P1/P2 band per sensor and 15-minute window."""
    return A.air_quality_index(pollution_report(spark, tables_dir), read_table(spark, tables_dir, AQI_BANDS))


def hourly_air_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst P1/P2 band per sensor and hour."""
    return A.air_quality_index(hourly_average(spark, tables_dir), read_table(spark, tables_dir, AQI_BANDS))


def alert_rate(spark: SparkSession, tables_dir: str, bucket_seconds: int = A.ALERT_BUCKET_SECONDS, limit: int = A.ALERT_LIMIT) -> DataFrame:
    """Alerts per hour of window start, flagged critical above the limit."""
    return A.alert_rate(pollution_alerts(spark, tables_dir), bucket_seconds, limit)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of overlapping alert windows per sensor and pollutant, with start, end and peak."""
    return A.alert_episodes(pollution_alerts(spark, tables_dir))


def trend_spikes(spark: SparkSession, tables_dir: str, n: int = N.SPIKE_HISTORY, factor: float = N.SPIKE_FACTOR) -> DataFrame:
    """P1/P2 readings far above the mean of the sensor's previous readings of that type."""
    return N.trend_spikes(R.pollution_readings(messages(spark, tables_dir)), n, factor)


def silent_sensors(spark: SparkSession, tables_dir: str, gap_seconds: int = N.SILENCE_GAP_SECONDS) -> DataFrame:
    """Periods longer than the gap in which a sensor sent no message."""
    parsed = R.parse_message_keys(messages(spark, tables_dir), keep=())
    return N.silent_sensors(parsed, gap_seconds)


def neighbour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows far from the median of sensors within 25 km in the same window."""
    positions = sensor_positions(read_table(spark, tables_dir, SENSOR_REGISTRY))
    return N.neighbour_anomalies(pollution_report(spark, tables_dir), positions)


def late_arrivals(spark: SparkSession, tables_dir: str, lateness_seconds: int = N.LATENESS_SECONDS) -> DataFrame:
    """Records that arrive later than the lateness behind the newest event time seen before them."""
    parsed = R.parse_message_keys(messages(spark, tables_dir), keep=("partition", "offset", "timestamp"))
    return N.late_arrivals(spark, parsed, lateness_seconds)


def pollution_map(spark: SparkSession, tables_dir: str, cell: str = M.CELL_DEGREES) -> DataFrame:
    """Hourly median level and air-quality band per map cell."""
    registry, bands = read_table(spark, tables_dir, SENSOR_REGISTRY), read_table(spark, tables_dir, AQI_BANDS)
    return M.pollution_map(hourly_average(spark, tables_dir), registry, bands, cell)
