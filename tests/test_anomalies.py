"""Chunked scans agree with one unchunked pass, whatever the chunk or range sizes."""

from __future__ import annotations

import math

import pytest

from compare import assert_same_rows, spark_rows
from pollumetry.operators import anomalies as N
from pollumetry.operators import readings as R
from pollumetry.operators.registry import sensor_positions
from pollumetry.plans.reports import pollution_report
from pollumetry.sources.tables import SENSOR_MESSAGES, SENSOR_REGISTRY, read_table


@pytest.fixture(scope="module")
def messages(spark, tables_dir):
    return read_table(spark, tables_dir, SENSOR_MESSAGES)


def test_trend_spikes_same_for_any_chunk(spark, messages):
    readings = R.pollution_readings(messages)
    base = spark_rows(N.trend_spikes(readings, chunk_seconds=7 * 86400))
    for chunk in (30, 600, 3600):
        assert_same_rows(spark_rows(N.trend_spikes(readings, chunk_seconds=chunk)), base)


def test_silences_same_for_any_chunk(spark, messages):
    parsed = R.parse_measurements(messages, keep=())
    base = spark_rows(N.silent_sensors(parsed, chunk_seconds=30 * 86400))
    for chunk in (600, 3600):
        assert_same_rows(spark_rows(N.silent_sensors(parsed, chunk_seconds=chunk)), base)


def test_late_arrivals_same_for_any_range_count(spark, messages):
    parsed = R.parse_measurements(messages, keep=("partition", "offset", "timestamp"))
    base = spark_rows(N.late_arrivals(spark, parsed, ranges=1))
    for n in (3, 17):
        assert_same_rows(spark_rows(N.late_arrivals(spark, parsed, ranges=n)), base)


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_neighbour_anomalies_match_brute_force(spark, tables_dir):
    report = pollution_report(spark, tables_dir)
    positions = sensor_positions(read_table(spark, tables_dir, SENSOR_REGISTRY))
    got = spark_rows(N.neighbour_anomalies(report, positions))
    pos = {r.sensor_id: (r.latitude, r.longitude) for r in positions.collect()}
    rows = [r for r in report.collect() if r.sensor_id in pos and r.pollution_level is not None
            and math.isfinite(r.pollution_level)]
    cells = {}
    for r in rows:
        cells.setdefault((r.pollution_type, r.window), []).append(r)
    expected = []
    for (ptype, window), group in cells.items():
        for r in group:
            levels = sorted(o.pollution_level for o in group
                            if o.sensor_id != r.sensor_id and haversine(pos[r.sensor_id], pos[o.sensor_id]) <= 25.0)
            if len(levels) < 2:
                continue
            mid = len(levels) // 2
            median = levels[mid] if len(levels) % 2 else (levels[mid - 1] + levels[mid]) / 2
            if abs(r.pollution_level - median) > 25.0:
                expected.append((r.sensor_id, ptype, window, r.pollution_level, median, len(levels)))
    from compare import canon
    assert_same_rows(got, [tuple(canon(v) for v in e) for e in expected])
    assert len(expected) > 0


def test_neighbour_check_shuffles_a_report_row_once(spark):
    # Made-up report: 40 sensors close together, so that every row has 39 neighbours; the last one disagrees.
    sensors = spark.range(40)
    positions = sensors.selectExpr("cast(id as string) sensor_id", "48 + id / 1000 latitude", "9D longitude")
    report = sensors.join(spark.range(6).toDF("w")).selectExpr(
        "cast(id as string) sensor_id", "'P1' pollution_type", "if(id = 39, 500D, cast(id as double)) pollution_level",
        "struct(timestamp_seconds(w * 300) as start, timestamp_seconds(w * 300 + 900) as end) as window",
    )
    found = N.neighbour_anomalies(report, positions)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2 and "Aggregate" not in plan  # The report's own join, and that with the positions.
    assert {(r.sensor_id, r.neighbour_median, r.neighbours) for r in found.where("pollution_level = 500").collect()} == {("39", 19.0, 39)}
    assert found.where("pollution_level = 500").count() == 6


def test_silences_keep_only_the_ends_of_days_and_gaps(spark, monkeypatch):
    # One sensor, every minute for two days, each time sent twice, with one pause of 59 minutes.
    minutes = spark.range(2 * 1440).where("id not between 601 and 658")
    sent = minutes.union(minutes).selectExpr("'7' as sensor_id", "timestamp_seconds(id * 60) as event_time")
    stored, checkpoint = [], type(sent).checkpoint

    def counted(df, eager=True):
        kept = checkpoint(df, eager)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(type(sent), "checkpoint", counted)
    assert [row.gap_s for row in N.silent_sensors(sent).collect()] == [59 * 60]
    assert stored == [2 * 2 + 1]
