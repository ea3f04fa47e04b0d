"""Alert-rate signal, results merging, silence state and batch inference as streams."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators import aqi as A
from pollumetry.operators import history as H
from pollumetry.operators.readings import pollution_readings
from pollumetry.operators.windows import threshold_alerts, windowed_average
from pollumetry.sources.tables import RESULT_RECORDS, read_table
from pollumetry.streaming import inference, landing, monitors
from test_streaming import write_batches


def spiky_batches():
    batches = []
    for b in range(3):
        batch = []
        for s in range(12):
            for m in range(4):
                level = "150" if (s + b) % 2 == 0 else "20"
                batch.append(measurement(b * 1000 + s * 10 + m, f"2024-01-01 {10 + b:02d}:{m * 10:02d}:00", sensor=s, readings=[("P1", level)]))
        batches.append(batch)
    return batches


def test_alert_rate_stream_equals_batch_and_signals_once(spark):
    batches = spiky_batches()
    source = write_batches(spark, batches)
    work = tempfile.mkdtemp(prefix="alert-rate-")
    monitors.run_alert_rate_stream(spark, source, work, source_options={"maxFilesPerTrigger": "1"}).awaitTermination()
    flat = [v for b in batches for v in b]
    expected = A.alert_rate(threshold_alerts(windowed_average(pollution_readings(records(spark, flat), keep=()))))
    assert_same_rows(spark_rows(monitors.latest_buckets(spark, work)), spark_rows(expected))
    signals = spark.read.parquet(f"{work}/signals")
    critical = expected.where("critical").count()
    assert critical > 0
    assert signals.count() == critical and signals.select("bucket_start").distinct().count() == critical


def test_results_stream_with_restarts_equals_batch_merge(spark, tables_dir):
    table = read_table(spark, tables_dir, RESULT_RECORDS)
    folder = tempfile.mkdtemp(prefix="results-src-")
    table.repartitionByRange(5, "timestamp").write.parquet(f"{folder}/files")
    work = tempfile.mkdtemp(prefix="results-work-")
    for _ in range(3):
        query = landing.start_results_ingest(spark, f"{folder}/files", f"{work}/table", f"{work}/ck", {"maxFilesPerTrigger": "2"})
        query.awaitTermination()
    got = spark.read.parquet(f"{work}/table").select(*H.HISTORY_COLUMNS)
    expected = H.latest_results(H.decode_results(table)).select(*H.HISTORY_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_silence_state_reports_gaps_and_timeouts(spark):
    times = ["00:00", "00:10", "01:30", "01:35"]
    batches = [[measurement(i, f"2024-01-01 {t}:00", sensor=1)] for i, t in enumerate(times)]
    batches.append([measurement(99, "2024-01-01 05:00:00", sensor=2)])
    source = write_batches(spark, batches)
    from pollumetry.sources.transport import read_stream

    work = tempfile.mkdtemp(prefix="silence-")
    stream = read_stream(spark, source, options={"maxFilesPerTrigger": "1"})
    (monitors.silent_sensor_stream(stream, gap_seconds=1800).writeStream.format("parquet")
     .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start(f"{work}/out").awaitTermination())
    rows = spark.read.parquet(f"{work}/out").where(F.col("sensor_id") == "1").collect()
    closed = [(r.silent_from.strftime("%H:%M"), r.silent_until.strftime("%H:%M"), r.gap_s) for r in rows if r.silent_until]
    assert ("00:10", "01:30", 4800) in closed
    assert any(r.silent_until is None and r.silent_from.strftime("%H:%M") == "01:35" for r in rows)


def test_batch_inference_applies_the_callers_function(spark, tables_dir):
    table = read_table(spark, tables_dir, RESULT_RECORDS)
    folder = tempfile.mkdtemp(prefix="infer-src-")
    table.write.parquet(f"{folder}/files")
    work = tempfile.mkdtemp(prefix="infer-")

    def doubled(batch):
        return batch["pollution_level"] * 2

    inference.start_batch_inference(spark, f"{folder}/files", f"{work}/out", f"{work}/ck", predict=doubled, interval=None).awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == table.where("topic = 'report'").count()
    assert out.where(~F.col("predicted_level").eqNullSafe(F.col("pollution_level") * 2)).count() == 0


def test_latency_stream_equals_batch(spark, tables_dir):
    from pollumetry.operators.readings import pollution_readings
    from pollumetry.sources.tables import SENSOR_MESSAGES

    results = read_table(spark, tables_dir, RESULT_RECORDS)
    folder = tempfile.mkdtemp(prefix="latency-src-")
    results.repartitionByRange(4, "timestamp").write.parquet(f"{folder}/files")
    readings = pollution_readings(read_table(spark, tables_dir, SENSOR_MESSAGES), keep=("timestamp",))
    work = tempfile.mkdtemp(prefix="latency-")
    landing.start_result_latency(spark, f"{folder}/files", readings, f"{work}/out", f"{work}/ck", {"maxFilesPerTrigger": "1"}).awaitTermination()
    got = spark.read.parquet(f"{work}/out").drop("batch_id")
    expected = H.result_latency(H.decode_results(results), readings)
    assert_same_rows(spark_rows(got), spark_rows(expected))
