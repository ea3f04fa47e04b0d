"""The command-line runner writes a job's result and lists the jobs."""

from __future__ import annotations

import tempfile

from pollumetry.__main__ import main
from pollumetry.plans.reports import pollution_alerts


def test_runs_a_job_and_lists_jobs(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/alerts"
    assert main(["pollution_alerts", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == pollution_alerts(spark, small_dir).count()
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "pollution_report" in listed and "sensor_health_report" in listed
    assert main(["no_such_job", small_dir, out]) == 2
