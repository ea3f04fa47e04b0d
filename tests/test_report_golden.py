"""Golden cases of the report and alerts: window edges, threshold, and odd messages."""

from __future__ import annotations

import json
import math

from builders import measurement, records
from pollumetry.operators.readings import parse_measurements, pollution_readings
from pollumetry.operators.windows import encode_report_json, threshold_alerts, windowed_average


def report_of(spark, values):
    return windowed_average(pollution_readings(records(spark, values), keep=()))


def as_dict(df):
    return {(r.sensor_id, r.pollution_type, r.window.start.strftime("%H:%M")): r.pollution_level for r in df.collect()}


def test_three_readings_give_five_windows_and_strict_threshold(spark):
    rep = report_of(spark, [
        measurement(1, "2024-01-01 12:01:00", readings=[("P1", "90")]),
        measurement(2, "2024-01-01 12:06:00", readings=[("P1", "110")]),
        measurement(3, "2024-01-01 12:11:00", readings=[("P1", "130")]),
    ])
    got = as_dict(rep)
    assert got == {
        ("1", "P1", "11:50"): 90.0,
        ("1", "P1", "11:55"): 100.0,
        ("1", "P1", "12:00"): 110.0,
        ("1", "P1", "12:05"): 120.0,
        ("1", "P1", "12:10"): 130.0,
    }
    alerts = {k[2] for k in as_dict(threshold_alerts(rep))}
    assert alerts == {"12:00", "12:05", "12:10"}


def test_reading_on_a_window_edge(spark):
    got = as_dict(report_of(spark, [measurement(1, "2024-01-01 12:05:00")]))
    assert sorted(k[2] for k in got) == ["11:55", "12:00", "12:05"]


def test_messages_that_give_no_rows(spark):
    # Made-up messages for the test: weather types only, lower-case type, empty and null arrays,
    # a missing timestamp and truncated JSON.
    values = [
        measurement(1, "2024-01-01 12:01:00", readings=[("temperature", "3"), ("humidity", "50")]),
        measurement(2, "2024-01-01 12:01:00", readings=[("p1", "50")]),
        measurement(3, "2024-01-01 12:01:00", readings=[]),
        json.dumps({"id": 4, "timestamp": "2024-01-01 12:01:00", "sensor": {"id": 1}, "sensordatavalues": None}),
        json.dumps({"id": 5, "sensor": {"id": 1}, "sensordatavalues": [{"id": "a", "value": "5", "value_type": "P1"}]}),
        '{"id": 6, "timestamp": "2024-01-01 12:01:00", "sensordatavalues": [{"id": "a", "value": "5", "value_typ',
        "[1, 2]",
        None,
    ]
    assert report_of(spark, values).count() == 0


def test_unknown_field_changes_nothing(spark):
    plain = measurement(1, "2024-01-01 12:01:00", readings=[("P1", "42")])
    extended = measurement(1, "2024-01-01 12:01:00", readings=[("P1", "42")], extra_field="extra_value")
    assert as_dict(report_of(spark, [plain])) == as_dict(report_of(spark, [extended]))


def test_null_and_unreadable_values(spark):
    rows = report_of(spark, [
        measurement(1, "2024-01-01 12:01:00", readings=[("P1", None), ("P1", "10")]),
        measurement(2, "2024-01-01 12:01:00", sensor=2, readings=[("P1", "n/a"), ("P1", "12,7")]),
        measurement(3, "2024-01-01 12:01:00", sensor=3, readings=[("P1", "20.1")]),
        measurement(4, "2024-01-01 12:01:00", sensor=4, readings=[("P1", "nan")]),
        measurement(5, "2024-01-01 12:01:00", sensor=5, readings=[("P1", " 7 "), ("P1", "12f")]),
    ])
    got = as_dict(rows)
    assert got[("1", "P1", "12:00")] == 10.0
    assert got[("2", "P1", "12:00")] is None
    assert got[("3", "P1", "12:00")] == 20.100000381469727
    assert math.isnan(got[("4", "P1", "12:00")])
    assert got[("5", "P1", "12:00")] == 7.0
    alerted = {k[0] for k in as_dict(threshold_alerts(rows))}
    assert alerted == {"4"}
    encoded = {r.sensor_id: json.loads(r.value.replace("NaN", "null")) for r in encode_report_json(rows).collect()}
    assert "pollution_level" not in encoded["2"]
    assert encoded["3"]["window"]["start"].endswith(".000Z")


def test_missing_sensor_and_repeats(spark):
    msg = measurement(1, "2024-01-01 12:01:00", readings=[("P1", "10")])
    no_sensor = measurement(2, "2024-01-01 12:01:00", sensor=None, readings=[("P1", "30")])
    rows = pollution_readings(records(spark, [msg, msg, no_sensor]), keep=()).collect()
    assert sorted((r.sensor_id or "-", r.level) for r in rows) == [("-", 30.0), ("1", 10.0), ("1", 10.0)]


def test_mistyped_field_keeps_the_rest(spark):
    # Made-up message for the test: a flag sent as 0 instead of a boolean.
    text = measurement(1, "2024-01-01 12:01:00").replace('"exact_location": false', '"exact_location": 0')
    row = parse_measurements(records(spark, [text, "not json"])).orderBy("offset").collect()
    assert row[0].exact_location is None and row[0].location_id == 7 and row[0].sensor_id == "1"
    assert row[1].measurement_id is None and row[1].readings is None
