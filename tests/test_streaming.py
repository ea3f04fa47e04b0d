"""Streaming jobs: complete mode equals the batch report, restarts lose nothing, modes bound state."""

from __future__ import annotations

import tempfile

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators.readings import pollution_readings
from pollumetry.operators.windows import threshold_alerts, windowed_average
from pollumetry.streaming import report_job, sinks
from pollumetry.streaming.landing import start_raw_landing


def write_batches(spark, batches) -> str:
    """Each batch of message texts becomes one file of transport records."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    offset = 0
    for i, values in enumerate(batches):
        records(spark, values, start_offset=offset).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        offset += len(values)
    return folder + "/*"


def sample_batches():
    batches = []
    for b in range(4):
        batch = []
        for s in range(3):
            for m in range(5):
                minute = b * 7 + m * 3
                level = str(40 + 30 * ((s + m + b) % 4))
                batch.append(measurement(b * 100 + s * 10 + m, f"2024-01-01 12:{minute:02d}:00", sensor=s, readings=[("P1", level), ("P2", "5")]))
        batches.append(batch)
    batches[2].append(batches[0][0])
    return batches


def batch_answer(spark, batches):
    flat = [v for b in batches for v in b]
    report = windowed_average(pollution_readings(records(spark, flat), keep=()))
    return report, threshold_alerts(report)


def test_complete_mode_equals_batch(spark):
    batches = sample_batches()
    source = write_batches(spark, batches)
    work = tempfile.mkdtemp(prefix="stream-work-")
    out = report_job.run_until_drained(spark, source, work, "complete", {"maxFilesPerTrigger": "1"})
    report, alerts = batch_answer(spark, batches)
    got_report = out.where("sink = 'report'").drop("sink")
    got_alert = out.where("sink = 'alert'").drop("sink")
    assert_same_rows(spark_rows(got_report), spark_rows(report))
    assert_same_rows(spark_rows(got_alert), spark_rows(alerts))


def test_restart_from_checkpoint_equals_uninterrupted(spark):
    batches = sample_batches()
    source = write_batches(spark, batches)
    work = tempfile.mkdtemp(prefix="stream-restart-")
    out = report_job.run_with_restarts(spark, source, work, stops_after_batches=(1, 1, 2))
    report, _ = batch_answer(spark, batches)
    assert_same_rows(spark_rows(out), spark_rows(report))


def test_update_and_append_drop_late_rows(spark):
    batches = [
        [measurement(1, "2024-01-01 00:01:00")],
        [measurement(2, "2024-01-01 01:00:00")],
        [measurement(3, "2024-01-01 01:01:00")],
        [measurement(4, "2024-01-01 00:02:00", readings=[("P1", "500")])],
    ]
    source = write_batches(spark, batches)
    complete = report_job.run_until_drained(spark, source, tempfile.mkdtemp(), "complete", {"maxFilesPerTrigger": "1"})
    update = report_job.run_until_drained(spark, source, tempfile.mkdtemp(), "update", {"maxFilesPerTrigger": "1"})
    append = report_job.run_until_drained(spark, source, tempfile.mkdtemp(), "append", {"maxFilesPerTrigger": "1"})

    def levels(df):
        return {r.window.start.strftime("%H:%M"): r.pollution_level for r in df.where("sink = 'report'").collect()}

    assert levels(complete)["00:00"] == 295.0
    assert levels(update)["00:00"] == 90.0
    appended = levels(append)
    assert appended and all(level == 90.0 for start, level in appended.items() if start < "00:05")


def test_raw_landing_lands_every_record_once(spark):
    batches = sample_batches()
    source = write_batches(spark, batches)
    work = tempfile.mkdtemp(prefix="landing-")
    for _ in range(2):
        start_raw_landing(spark, source, f"{work}/table", f"{work}/ck", {"maxFilesPerTrigger": "2"}).awaitTermination()
    landed = spark.read.parquet(f"{work}/table")
    assert landed.count() == sum(len(b) for b in batches)
    assert landed.select("partition", "offset").distinct().count() == landed.count()


def test_job_stops_when_either_sink_stops(spark):
    import threading

    source = write_batches(spark, sample_batches())
    work = tempfile.mkdtemp(prefix="either-")
    queries = report_job.start_report_alert(spark, source, work, trigger={"processingTime": "1 second"})
    stopper = threading.Timer(3.0, queries["alert"].stop)
    stopper.start()
    try:
        report_job.run_until_either_stops(queries)
    finally:
        stopper.cancel()
    assert not queries["report"].isActive and not queries["alert"].isActive


def test_alerts_that_vanish_in_an_empty_last_batch_are_gone(spark, tmp_path):
    # Made up for the test: one alert in the first micro-batch, none in the second.
    write = sinks.batch_folder_writer(f"{tmp_path}/alert")
    value = '{"sensor_id":"1","pollution_type":"P1","pollution_level":150.0,"window":{"start":"2026-03-02T00:00:00.000Z","end":"2026-03-02T00:15:00.000Z"}}'
    rows = spark.createDataFrame([(value,)], "value string")
    write(rows, 0)
    assert sinks.final_content(spark, f"{tmp_path}/alert", "complete").count() == 1
    write(rows.limit(0), 1)
    assert sinks.final_content(spark, f"{tmp_path}/alert", "complete").count() == 0
