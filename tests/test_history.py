"""Result history: order-free merging, approximate bounds and outlier removal."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pollumetry.operators import history as H
from pollumetry.sources.tables import RESULT_RECORDS, read_table


def test_merge_gives_the_same_table_in_any_order(spark, tables_dir):
    records = read_table(spark, tables_dir, RESULT_RECORDS)
    decoded = H.decode_results(records)
    whole = tempfile.mkdtemp(prefix="merge-") + "/t"
    H.merge_results(spark, H.latest_results(decoded), whole)
    parts = tempfile.mkdtemp(prefix="merge-") + "/t"
    late_first = decoded.where(F.col("offset") % 2 == 1)
    early_second = decoded.where(F.col("offset") % 2 == 0)
    H.merge_results(spark, H.latest_results(late_first), parts)
    H.merge_results(spark, H.latest_results(early_second), parts)
    H.merge_results(spark, H.latest_results(early_second), parts)
    cols = H.HISTORY_COLUMNS
    assert_same_rows(spark_rows(spark.read.parquet(parts).select(*cols)), spark_rows(spark.read.parquet(whole).select(*cols)))


def test_approx_bounds_near_exact_ranks(spark, tables_dir):
    from pollumetry.plans.history import stored_history

    history = stored_history(spark, tables_dir)
    approx = {(r.sensor_id, r.pollution_type): r for r in H.approx_outlier_bounds(history).collect()}
    finite = history.where(F.col("pollution_level").isNotNull() & ~F.isnan("pollution_level")).collect()
    series = {}
    for r in finite:
        series.setdefault((r.sensor_id, r.pollution_type), []).append(r.pollution_level)
    for key, levels in series.items():
        levels.sort()
        n = len(levels)
        row = approx[key]
        assert row.n == n
        for q, target in ((row.q1, 0.25 * n), (row.q3, 0.75 * n)):
            ranks = [i for i, v in enumerate(levels) if v == q]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1
        assert row.lower_bound == row.q1 - 1.5 * (row.q3 - row.q1)
