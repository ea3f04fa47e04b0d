"""Validation verdicts, version routing and the quality summary."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from builders import measurement, records
from pollumetry.operators import quality as Q


def test_validation_statuses_in_check_order(spark):
    # Made-up messages for the test, one per defect.
    good = measurement(1, "2024-01-01 12:00:00", readings=[("P1", " 12.5 "), ("humidity", "40")])
    cases = {
        "valid": good,
        "malformed": good[:40],
        "missing_field": measurement(2, "2024-01-01 12:00:00", readings=[]),
        "missing_sensor": measurement(3, "2024-01-01 12:00:00", sensor=None),
        "null_value": measurement(4, "2024-01-01 12:00:00", readings=[("P1", None)]),
        "bad_timestamp": measurement(5, "2024-01-01T12:00:00"),
        "bad_value": measurement(6, "2024-01-01 12:00:00", readings=[("P1", "nan")]),
        "bad_value_comma": measurement(7, "2024-01-01 12:00:00", readings=[("P1", "12,7")]),
        "extra": measurement(8, "2024-01-01 12:00:00", extra_field="x"),
        "number_id_reading": json.dumps({**json.loads(good), "sensordatavalues": [{"id": 12, "value": "3", "value_type": "P1"}]}),
    }
    names = list(cases)
    df = records(spark, [cases[n] for n in names])
    lax = {names[r.offset]: r.status for r in Q.validate_measurements(df).collect()}
    strict = {names[r.offset]: r.status for r in Q.validate_measurements(df, strict=True).collect()}
    assert lax == {
        "valid": "valid", "malformed": "malformed", "missing_field": "missing_field", "missing_sensor": "missing_field",
        "null_value": "missing_field", "bad_timestamp": "bad_timestamp", "bad_value": "bad_value",
        "bad_value_comma": "bad_value", "extra": "valid", "number_id_reading": "valid",
    }
    assert strict["extra"] == "unknown_field" and strict["valid"] == "valid"


def test_route_versions(spark):
    v1 = measurement(1, "2024-01-01 12:00:00")
    v2 = measurement(2, "2024-01-01 12:00:00", schema_version=2)
    v3 = measurement(3, "2024-01-01 12:00:00", schema_version=3)
    odd = measurement(4, "2024-01-01 12:00:00", schema_version="2")
    routed = Q.route_schema_versions(records(spark, [v1, v2, v3, odd, "oops"])).orderBy("offset").collect()
    assert [(r.schema_version, r.route) for r in routed] == [
        (1, "processed"), (2, "processed"), (3, "held"), (None, "held"), (None, "held")]


def test_version_three_readings_when_supported(spark):
    v3 = json.loads(measurement(3, "2024-01-01 12:00:00", schema_version=3, readings=[("P1", "40")]))
    v3["readings"] = v3.pop("sensordatavalues")
    routed = Q.route_schema_versions(records(spark, [json.dumps(v3)]), supported=(1, 2, 3))
    rows = Q.versioned_pollution_readings(routed, (1, 2, 3)).collect()
    assert [(r.pollution_type, r.level) for r in rows] == [("P1", 40.0)]


def test_quality_summary_shares_add_up(spark, tables_dir):
    from pollumetry.plans.quality import measurement_quality_summary

    summary = measurement_quality_summary(spark, tables_dir)
    sums = summary.groupBy("sensor_id", "day").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
