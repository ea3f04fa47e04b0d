"""Benchmark CSV parsing, summaries, the telemetry store and the query listener."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pollumetry.sources.tables import QUERY_PROGRESS, read_table
from pollumetry.sources.telemetry import append_telemetry, read_telemetry

LINES = [
    ("a.csv", 1, "n_sensors,msg_p_s,p_extra,p_missing,p_wrong,avg_ips,avg_ops,avg_batch_duration"),
    ("a.csv", 2, "10,100,0,0,0,90.5,88.0,20000"),
    ("a.csv", 3, "10,100,0,0,0.25,0,0"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "n_sensors, msg_p_s, p_extra, p_missing, p_wrong, avg_ips, avg_ops, avg_batch_duration, runId"),
    ("a.csv", 6, "1, 100, 0.5, 0.0, 0.0, 99.0, 97.5, 18000.5, run-1"),
    ("b.csv", 2, "100,100,0.0,0.0,0.0,80,70,30000,run-2"),
    ("b.csv", 1, "n_sensors,msg_p_s,p_extra,p_missing,p_wrong,avg_ips,avg_ops,avg_batch_duration,runId"),
]


def test_telemetry_store_appends_without_loss(spark, tables_dir):
    rows = read_table(spark, tables_dir, QUERY_PROGRESS)
    store = tempfile.mkdtemp(prefix="telemetry-") + "/store"
    append_telemetry(rows.where(F.col("doc_id") < "8"), store)
    append_telemetry(rows.where(F.col("doc_id") >= "8"), store)
    assert_same_rows(spark_rows(read_telemetry(spark, store)), spark_rows(rows))


def test_listener_records_batches_and_lifecycle(spark, small_dir):
    from pollumetry.plans.streams import query_event_log

    events = query_event_log(spark, small_dir)
    states = [r.state for r in events.collect()]
    assert states.count("started") == 2 and states.count("terminated") == 2
    progress = events.where(F.col("state").isNull())
    assert progress.count() >= 2 and progress.agg(F.sum("numInputRows")).first()[0] >= 2 * 777
