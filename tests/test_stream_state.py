"""A stream keeps its state in parts that do not grow with its input."""

from __future__ import annotations

import glob

import pytest

from pollumetry.streaming import monitors, report_job, state
from test_streaming import sample_batches, write_batches


@pytest.mark.parametrize("start", [
    lambda spark, source, work: report_job.start_report_once(spark, source, work),
    lambda spark, source, work: report_job.start_report_alert(spark, source, work, names=("report",))["report"],
    lambda spark, source, work: monitors.run_alert_rate_stream(spark, source, work),
])
def test_more_records_make_more_parts(spark, tmp_path, monkeypatch, start):
    batches = sample_batches()
    monkeypatch.setattr(state, "RECORDS_PER_PART", 5)
    source, work = write_batches(spark, batches), f"{tmp_path}/work"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start(spark, source, work).awaitTermination()
    parts = {folder.rsplit("/", 1)[1] for folder in glob.glob(f"{work}/**/state/0/*", recursive=True)} - {"_metadata"}
    records = sum(map(len, batches))
    assert records > 5 * int(before)
    assert len(parts) == -(-records // 5)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_small_or_missing_input_keeps_the_session_setting(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state.state_sized_for(spark, f"{tmp_path}/nothing-yet"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
