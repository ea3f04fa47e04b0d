"""Joins that Spark broadcasts give the same rows when it shuffles them."""

from __future__ import annotations

from compare import assert_same_rows, spark_rows
from pollumetry.plans import history, sensors


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_join_gives_the_same_rows(spark, tables_dir):
    jobs = (history.enrich_history, sensors.neighbour_anomalies, sensors.air_quality_index)
    broadcast = [spark_rows(job(spark, tables_dir)) for job in jobs]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, expected in zip(jobs, broadcast):
            df = job(spark, tables_dir)
            assert "BroadcastHashJoin" not in plan_of(df) and "BroadcastNestedLoopJoin" not in plan_of(df)
            assert_same_rows(spark_rows(df), expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
