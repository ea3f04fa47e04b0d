"""Odd message texts: what counts as an object, and what survives beside a bad part. All texts are made up for the test."""

from __future__ import annotations

from builders import measurement, records
from pollumetry.operators.quality import route_schema_versions, validate_measurements
from pollumetry.operators.readings import parse_measurements, pollution_readings

WHOLE = measurement(1, "2024-01-01 12:00:00")
NOT_OBJECTS = [WHOLE + " trailing", WHOLE + WHOLE, WHOLE + "," + WHOLE, WHOLE + ', "x": 1', WHOLE.replace('"', "'"), f"[{WHOLE}]", "5", "", "null", WHOLE[:-1], None]


def test_only_one_whole_object_is_a_message(spark):
    texts = records(spark, [WHOLE, f" {WHOLE}\n", *NOT_OBJECTS])
    status = [r.status for r in validate_measurements(texts).orderBy("offset").collect()]
    assert status == ["valid"] * 2 + ["malformed"] * len(NOT_OBJECTS)
    versions = [r.schema_version for r in route_schema_versions(texts).orderBy("offset").collect()]
    assert versions == [1] * 2 + [None] * len(NOT_OBJECTS)
    assert parse_measurements(texts).where("measurement_id is not null").count() == 2


def test_good_readings_survive_beside_a_bad_element(spark):
    mixed = WHOLE.replace('"sensordatavalues": [', '"sensordatavalues": [5, "text", null, ')
    found = pollution_readings(records(spark, [mixed])).collect()
    assert [(r.reading_index, r.pollution_type, r.level) for r in found] == [(3, "P1", 90.0)]
    assert len(parse_measurements(records(spark, [mixed])).first().readings) == 4


def test_numbers_keep_their_text(spark):
    text = '{"id": 1e2, "location": {"id": 3, "latitude": 47.2860, "longitude": -0.50, "country": "a\\", 1.50"}, "sensor": {"id": 12.0}}'
    row = parse_measurements(records(spark, [text])).first()
    assert (row.measurement_id, row.location_id, row.latitude, row.longitude, row.sensor_id) == ("1e2", 3, "47.2860", "-0.50", "12.0")
    assert row.country == 'a", 1.50'
