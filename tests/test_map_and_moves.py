"""Map cells, moved sensors and streams that fall behind. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from builders import BASE, measurement, records
from pollumetry.operators.map import grid_cell, pollution_map
from pollumetry.operators.readings import parse_measurements, pollution_readings
from pollumetry.operators.registry import moved_sensors
from pollumetry.operators.telemetry import streams_falling_behind
from pollumetry.operators.windows import windowed_average
from pyspark.sql import functions as F

REGISTRY = "sensor_id long, location_id int, latitude double, longitude double, registered_at timestamp"
EARLY, LATER = BASE - dt.timedelta(days=1), BASE + dt.timedelta(hours=1)


def test_cells_are_exact(spark):
    degrees = [47.3, -0.05, 0.3, 0.7, -0.3, 0.0, 179.9, -90.0, 1e-5, 8.799999999999999]
    found = [r.c for r in spark.createDataFrame([(d,) for d in degrees], "d double").select(grid_cell(F.col("d")).alias("c")).collect()]
    assert found == [473, -1, 3, 7, -3, 0, 1799, -900, 0, 87]


def test_map_takes_the_median_of_sensors_where_they_were(spark):
    registry = spark.createDataFrame([(1, 7, 48.12, 9.21, EARLY), (1, 8, 50.0, 9.21, LATER), (2, 7, 48.19, 9.29, EARLY), (3, 7, float("nan"), 9.2, EARLY)], REGISTRY)
    bands = spark.createDataFrame([("P1", 1, 0.0, 20.0, "low"), ("P1", 2, 20.0, 50.0, "high")], "pollutant string, band int, lower_bound double, upper_bound double, label string")
    texts = [measurement(i, ts, sensor, ((kind, level),)) for i, (ts, sensor, kind, level) in enumerate([
        ("2024-01-01 12:10:00", 1, "P1", "10"), ("2024-01-01 12:20:00", 2, "P1", "40"), ("2024-01-01 12:20:00", 3, "P1", "900"),
        ("2024-01-01 12:20:00", 4, "P1", "900"), ("2024-01-01 13:00:00", 1, "P1", "60"), ("2024-01-01 12:20:00", 2, "P2", "nan")])]
    hourly = windowed_average(pollution_readings(records(spark, texts), keep=()), size="1 hour", slide=None)
    found = {(r.cell_lat, r.cell_lon, r.hour.hour, r.sensors, r.pollution_level, r.aqi_band) for r in pollution_map(hourly, registry, bands).collect()}
    assert found == {(481, 92, BASE.hour, 2, 25.0, 2), (500, 92, BASE.hour + 1, 1, 60.0, None)}


def test_moves_by_id_and_position(spark):
    registry = spark.createDataFrame([(1, 7, 48.1004, 9.2, EARLY), (2, 7, 48.1006, 9.2, EARLY), (3, 9, None, 9.2, EARLY), (4, 7, 48.1, 9.2, LATER)], REGISTRY)
    texts = [measurement(s, "2024-01-01 12:00:00", s) for s in (1, 2, 2, 3, 4)]
    found = {tuple(r)[:5] for r in moved_sensors(parse_measurements(records(spark, texts)), registry).collect()}
    assert found == {("2", 0, 0, 2, 2), ("3", 0, 1, 0, 1), ("4", 1, 0, 0, 0)}


def test_series_of_slow_batches(spark):
    nan = float("nan")
    rates = {"a": [(5, 1), (5, 2), (5, 3), (1, 1), (9, 1), (9, 1)], "b": [(nan, 1), (4, 1), (4, 1), (4, 1)], "c": [(5, 1), (5, 1), (5, nan), (5, 1)]}
    rows = [(f"{run}{i}{copy}", "progress", run, BASE + dt.timedelta(seconds=i), float(ips) + 100 * copy, float(ops))
            for run, batches in rates.items() for i, (ips, ops) in enumerate(batches) for copy in (0, 1)]
    scanned = spark.createDataFrame(rows, "doc_id string, kind string, run_id string, event_at timestamp, inputRowsPerSecond double, processedRowsPerSecond double")
    found = {(r.run_id, r.behind_from, r.behind_until, r.batches, r.avg_ips, r.avg_ops, r.recovered) for r in streams_falling_behind(scanned).collect()}
    at = [BASE + dt.timedelta(seconds=i) for i in range(6)]
    assert found == {("a", at[0], at[2], 3, 5.0, 2.0, True), ("b", at[1], at[3], 3, 4.0, 1.0, False)}
