"""Finished report windows that change: records read later, readings that come late."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators import corrections as C
from pollumetry.operators import quality as Q
from pollumetry.operators.readings import pollution_readings
from pollumetry.operators.windows import windowed_average
from pollumetry.plans import streams
from pollumetry.sources.tables import SENSOR_MESSAGES, read_table
from pollumetry.streaming import corrections


def version_3(value):
    body = json.loads(value)
    return json.dumps({("readings" if k == "sensordatavalues" else k): v for k, v in body.items()} | {"schema_version": 3})


def test_replaying_held_records_equals_support_from_the_start(spark, tmp_path):
    known = [measurement(i, f"2024-01-01 12:{i:02d}:00", readings=[("P1", str(i)), ("P2", "n/a")]) for i in range(20)]
    moved = [measurement(50 + i, f"2024-01-01 12:{i:02d}:30", readings=[("P1", str(100 * i)), ("P2", "")]) for i in range(0, 20, 7)]
    other = [measurement(90, "2024-01-01 12:00:00", schema_version=4), measurement(91, "2024-01-01 12:00:00", schema_version="3"), "no JSON"]
    store = str(tmp_path)
    C.store_report_and_hold(records(spark, known + [version_3(v) for v in moved] + other), store)
    before = C.merged_report(spark, store)
    assert_same_rows(spark_rows(before.drop("replayed").select("sensor_id", "pollution_type", "pollution_level", "window")), spark_rows(windowed_average(pollution_readings(records(spark, known)))))
    for _ in range(2):
        C.replay_version(spark, store, 3)
        after = C.merged_report(spark, store)
        expected = windowed_average(pollution_readings(records(spark, known + moved)))
        assert_same_rows(spark_rows(after.select("sensor_id", "pollution_type", "pollution_level", "window")), spark_rows(expected))
        assert after.agg(F.sum("replayed")).first()[0] == 2 * 3 * len(moved)
    held = spark.read.schema(C.HELD).parquet(f"{store}/held")
    assert sorted(bytes(r.value).decode() for r in held.collect()) == sorted([version_3(v) for v in moved] + other)
    C.replay_version(spark, store, 7)
    assert C.merged_report(spark, store).count() == after.count()


@pytest.mark.parametrize("files", [2, 5])
def test_corrections_do_not_depend_on_batches_or_restarts(spark, tables_dir, tmp_path, files, monkeypatch):
    source, work = f"{tmp_path}/source", f"{tmp_path}/work"
    order = ["timestamp", "partition", "offset"]
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    bounds = table.select(F.unix_micros("timestamp").cast("double").alias("t")).approxQuantile("t", [i / files for i in range(files + 1)], 0)
    for low, high in zip([0, *bounds[1:-1]], [*bounds[1:-1], 1e18]):
        table.where(F.unix_micros("timestamp").cast("double").between(low, high - 1)).coalesce(1).sortWithinPartitions(*order).write.mode("append").parquet(source)
    one_file = {"maxFilesPerTrigger": "1"}
    with monkeypatch.context() as broken:
        close = C.close_windows

        def close_and_fail(spark, work_dir, batch_id, last=False):
            close(spark, work_dir, batch_id, last)
            if batch_id == 1:
                raise OSError("made up for the test")

        broken.setattr(corrections, "close_windows", close_and_fail)
        with pytest.raises(StreamingQueryException):
            corrections.start_closing_report(spark, source, work, one_file).awaitTermination()
    corrections.start_closing_report(spark, source, work, one_file).awaitTermination()
    published = spark.read.parquet(f"{work}/published")
    corrections.publish_rest(spark, work)
    assert 0 < published.count() < (rest := spark.read.parquet(f"{work}/published")).count() == rest.select(*C.WINDOW_KEY).distinct().count()
    whole = spark_rows(streams.late_reading_corrections(spark, tables_dir))
    assert_same_rows(spark_rows(C.corrected_report(spark, work)), whole)
    assert any(row[5] for row in whole)


def test_schema_jobs_parse_each_message_once(spark, tables_dir):
    # Texts that declare a version are read again for its value, in a branch of its own.
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(Q.schema_drift_census(table)).count("from_json(") <= 2
    report = plan(windowed_average(Q.versioned_pollution_readings(Q.route_schema_versions(table))))
    assert report.count("MapType(StringType") == 1
