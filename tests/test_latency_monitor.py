"""The latency monitor gives the same hours whichever topic runs ahead, and forgets what can no longer match."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pollumetry.plans import streams
from pollumetry.sources.tables import RESULT_RECORDS, SENSOR_MESSAGES, read_table
from pollumetry.streaming import latency


def in_order(spark, tables_dir, table, folder, parts):
    """The table as a folder of files, each with the records of one span of time, the oldest written first."""
    rows = read_table(spark, tables_dir, table)
    edges = rows.select(F.unix_micros("timestamp").cast("double").alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.01)
    at = F.unix_micros("timestamp")
    for i, (low, high) in enumerate(zip([float("-inf"), *edges], [*edges, float("inf")])):
        rows.where((at > F.lit(low)) & (at <= F.lit(high))).coalesce(1).write.parquet(f"{folder}/{table}/{i:02d}")
    return f"{folder}/{table}/*"


@pytest.fixture(scope="module")
def topics(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("topics")
    return in_order(spark, small_dir, SENSOR_MESSAGES, folder, 4), in_order(spark, small_dir, RESULT_RECORDS, folder, 3)


@pytest.mark.parametrize("ahead", ["messages", "results"])
def test_either_topic_may_run_ahead(spark, small_dir, topics, ahead):
    slow = {"maxFilesPerTrigger": "1"}
    options = {"source_options": slow if ahead == "results" else None, "result_options": slow if ahead == "messages" else None}
    found = streams.latency_monitor(spark, small_dir, topics[0], results=topics[1], **options)
    assert_same_rows(spark_rows(found), spark_rows(streams.latency_monitor(spark, small_dir)))


def test_state_is_dropped_once_both_topics_have_passed(spark, topics, tmp_path):
    slow = {"maxFilesPerTrigger": "1"}
    queries = latency.start_latency_monitor(spark, *topics, str(tmp_path), slow, slow)
    for query in queries:
        query.awaitTermination()
    waiting = [state for progress in queries[1].recentProgress for state in progress["stateOperators"]]
    assert sum(state["numRowsRemoved"] for state in waiting) > 0
