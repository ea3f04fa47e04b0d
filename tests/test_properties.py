"""Properties: time-zone independence, partition-count independence, alerts within the report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators.quality import ingestion_lag
from pollumetry.operators.readings import parse_message_keys, pollution_readings
from pollumetry.operators.windows import encode_report_json, threshold_alerts, windowed_average
from pollumetry.sources.tables import SENSOR_MESSAGES, read_table


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_report_ignores_partitioning_and_row_order(spark, tables_dir):
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    base = spark_rows(windowed_average(pollution_readings(table, keep=())))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            shuffled = table.repartition(parts * 3).orderBy(F.rand(seed=parts))
            assert_same_rows(spark_rows(windowed_average(pollution_readings(shuffled, keep=()))), base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_alerts_are_report_rows_and_each_reading_counts_three_times(spark, tables_dir):
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    readings = pollution_readings(table, keep=())
    report = windowed_average(readings)
    alerts = threshold_alerts(report)
    r = report.alias("r")
    same_key = (
        F.col("a.sensor_id").eqNullSafe(F.col("r.sensor_id"))
        & (F.col("a.pollution_type") == F.col("r.pollution_type"))
        & (F.col("a.window") == F.col("r.window"))
    )
    assert alerts.alias("a").join(r, same_key, "left_anti").count() == 0
    counted = readings.where(F.col("event_time").isNotNull()).groupBy(
        "sensor_id", "pollution_type", F.window("event_time", "15 minutes", "5 minutes").alias("window")
    ).count()
    timed = readings.where(F.col("event_time").isNotNull()).count()
    assert counted.agg(F.sum("count")).first()[0] == 3 * timed
    assert counted.count() == report.count()


def test_window_edges_in_any_zone(spark, other_zone):
    rows = windowed_average(pollution_readings(records(spark, [measurement(1, "2024-01-01 12:05:00")]), keep=())).collect()
    starts = sorted(r.window.start.timestamp() for r in rows)
    noon = 1704110400.0
    assert starts == [noon - 300, noon, noon + 300]
