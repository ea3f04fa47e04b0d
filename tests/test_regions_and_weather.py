"""Regional levels from stored days, and dust levels against the weather, on small made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.functions.levels import is_finite
from pollumetry.operators import regions, weather
from pollumetry.plans import history

SCOPES = {"all": [], "country": ["country"], "location": ["country", "location_id"], "sensor": ["country", "location_id", "sensor_id"]}


def test_regional_levels_equal_direct_grouping(spark, tables_dir):
    levels = history.enrich_history(spark, tables_dir).where(is_finite(F.col("pollution_level"))).collect()
    found = history.regional_report(spark, tables_dir).collect()
    assert {r.scope for r in found} == set(SCOPES) and any(r.country is None for r in found if r.scope == "country")
    groups = {}
    for row in levels:
        for scope, columns in SCOPES.items():
            place = tuple(row[c] if c in columns else None for c in regions.PLACE)
            groups.setdefault((scope, row.pollution_type, *place), []).append(row.pollution_level)
    assert len(found) == len(groups)
    for r in found:
        group = groups[r.scope, r.pollution_type, r.country, r.location_id, r.sensor_id]
        assert r.windows == len(group) and math.isclose(r.mean_level, sum(group) / len(group))
        for share, value in ((0.5, r.median_level), (0.95, r.p95_level)):
            assert value in group
            assert sum(x < value for x in group) <= (share + 0.01) * len(group) and sum(x <= value for x in group) >= (share - 0.01) * len(group)


def test_a_new_day_leaves_stored_days_alone(spark, tmp_path):
    day = lambda date, level, sensor="1": (sensor, "P1", f"{date} 12:00:00", level, 7, "DE")
    build = lambda *rows: spark.createDataFrame(rows, "sensor_id string, pollution_type string, window_start string, pollution_level double, location_id int, country string").withColumn("window_start", F.to_timestamp("window_start"))
    path = str(tmp_path / "summaries")
    regions.store_summaries(build(day("2024-01-01", 1.0), day("2024-01-01", float("nan"))), path)
    files = lambda date: sorted(p.name for p in (tmp_path / "summaries" / f"day={date}").glob("*.parquet"))
    first = files("2024-01-01")
    for _ in range(2):
        regions.store_summaries(build(day("2024-01-02", 3.0), day("2024-01-02", 5.0, None)), path)
    assert files("2024-01-01") == first
    total = lambda *days: regions.regional_report(spark, path, *days).where("scope = 'all'").first()
    assert (total().windows, total().mean_level) == (3, 3.0) and total("2024-01-02").windows == 2 and total(None, "2024-01-01").mean_level == 1.0


def test_correlation_with_constant_missing_and_odd_values(spark):
    rows = []
    for hour in range(5):
        at = f"2024-01-01 {hour:02d}:10:00"
        rows.append(measurement(hour, at, readings=[("P1", str(10 + hour)), ("P2", "5.1"), ("p1", "900")]))
        rows.append(measurement(hour, at, sensor=2, readings=[("temperature", str(30 - 2 * hour)), ("humidity", "n/a" if hour < 3 else "50"), ("pressure", "nan")]))
    rows += [rows[0], measurement(99, None, readings=[("P1", "1")]), measurement(98, "2024-01-01 00:10:00", location={"id": None}, readings=[("P1", "1")]), "[]"]
    expected = [(7, "P1", "temperature", 5, -1.0), (7, "P2", "temperature", 5, None)]
    hours = weather.hourly_means(records(spark, rows))
    assert_same_rows(spark_rows(weather.weather_correlation(hours)), expected)
    assert weather.weather_correlation(hours, 2).count() == 4 and weather.weather_correlation(hours.limit(0)).count() == 0
