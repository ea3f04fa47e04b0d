"""Streaming jobs run over a stored table as their topic, until the input is drained.

Each job reads the table with a file stream (the same columns as a Kafka
topic), runs with ``availableNow`` and returns what its sinks hold at the
end. In production the same functions take a topic and a processing-time
trigger.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.operators.aqi import ALERT_LIMIT
from pollumetry.operators.corrections import corrected_report
from pollumetry.operators.history import train_test_split
from pollumetry.operators.readings import pollution_readings
from pollumetry.plans.forecast import analyse_history
from pollumetry.plans.history import DEFAULT_CUTOFF_US, stored_history
from pollumetry.plans.reports import messages
from pollumetry.session import scratch_path
from pollumetry.sources.tables import RESULT_RECORDS, SENSOR_MESSAGES, SENSOR_REGISTRY, read_table, table_stream_path
from pollumetry.sources.telemetry import read_telemetry
from pollumetry.sources.transport import read_stream
from pollumetry.streaming import corrections, critical, inference, landing, latency, monitors, report_job
from pollumetry.streaming import live_forecast as forecasts
from pollumetry.streaming.listener import TelemetryListener
from pollumetry.streaming.sinks import BatchWriter, batch_folder_writer, final_content


def stop_when_drained(query: StreamingQuery) -> None:
    """Let a query that runs at an interval read all that is there now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def messages_stream_path(tables_dir: str) -> str:
    """The message table as a stream source."""
    return table_stream_path(tables_dir, SENSOR_MESSAGES)


def report_alert_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """The report/alert job in complete mode; final content of both sinks.

    ``work_dir`` holds the sinks and checkpoints; pass the same folder again
    to resume where the last run stopped.
    """
    return report_job.run_until_drained(
        spark, source or messages_stream_path(tables_dir), work_dir or scratch_path(spark, "report-alert"), "complete", source_options
    )


def _report_sink(spark: SparkSession, tables_dir: str, mode: str, source: str | None, source_options: dict[str, str] | None) -> DataFrame:
    out = report_job.run_until_drained(
        spark, source or messages_stream_path(tables_dir), scratch_path(spark, f"report-{mode}"), mode, source_options
    )
    return out.where(F.col("sink") == "report").drop("sink")


def report_stream_update(spark: SparkSession, tables_dir: str, source: str | None = None, source_options: dict[str, str] | None = None) -> DataFrame:
    """Report in update mode with a 5-minute watermark: the newest version of each window's row."""
    return _report_sink(spark, tables_dir, "update", source, source_options)


def report_stream_append(spark: SparkSession, tables_dir: str, source: str | None = None, source_options: dict[str, str] | None = None) -> DataFrame:
    """Report in append mode: windows written once the watermark passes their end."""
    return _report_sink(spark, tables_dir, "append", source, source_options)


def report_stream_restart(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    stops_after_batches: tuple[int, ...] = (1,),
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Report run with stops and restarts from its checkpoint; equals an uninterrupted run."""
    return report_job.run_with_restarts(
        spark, source or messages_stream_path(tables_dir), scratch_path(spark, "report-restart"), stops_after_batches, source_options
    )


def alert_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert rate kept up to date over the message stream; final buckets (critical ones also signalled)."""
    work = work_dir or scratch_path(spark, "alert-rate")
    monitors.run_alert_rate_stream(spark, source or messages_stream_path(tables_dir), work, source_options=source_options).awaitTermination()
    return monitors.latest_buckets(spark, work)


def raw_landing(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Raw records landed in a table partitioned by ingestion date, read back."""
    work = work_dir or scratch_path(spark, "landing")
    landing.start_raw_landing(
        spark, source or messages_stream_path(tables_dir), f"{work}/table", f"{work}/checkpoint", source_options
    ).awaitTermination()
    return spark.read.parquet(f"{work}/table").select(*landing.LANDED_COLUMNS)


def results_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report records merged batch by batch into the results table, read back."""
    work = work_dir or scratch_path(spark, "results-stream")
    landing.start_results_ingest(
        spark, source or table_stream_path(tables_dir, RESULT_RECORDS), f"{work}/table", f"{work}/checkpoint", source_options
    ).awaitTermination()
    return spark.read.parquet(f"{work}/table").select(
        "sensor_id", "pollution_type", "window_start", "window_end", "pollution_level", "published_at"
    )


def result_latency_stream(spark: SparkSession, tables_dir: str, source: str | None = None, source_options: dict[str, str] | None = None) -> DataFrame:
    """Result latency computed as report records stream in, against the message readings; read back.

    The messages are parsed once, into a readings table ordered by event time
    that every micro-batch reads a part of.
    """
    work = scratch_path(spark, "latency-stream")
    parsed = pollution_readings(messages(spark, tables_dir), keep=("timestamp",)).select("sensor_id", "pollution_type", "event_time", "timestamp")
    parsed.repartitionByRange("event_time", "sensor_id").sortWithinPartitions("event_time").write.parquet(f"{work}/readings")
    readings = spark.read.parquet(f"{work}/readings")
    landing.start_result_latency(
        spark, source or table_stream_path(tables_dir, RESULT_RECORDS), readings, f"{work}/out", f"{work}/checkpoint", source_options
    ).awaitTermination()
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def latency_monitor(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    results: str | None = None,
    result_options: dict[str, str] | None = None,
) -> DataFrame:
    """Both topics followed together: per hour, how old results are when published and how much of that passes after ingestion."""
    work = scratch_path(spark, "latency-monitor")
    queries = latency.start_latency_monitor(
        spark, source or messages_stream_path(tables_dir), results or table_stream_path(tables_dir, RESULT_RECORDS), work, source_options, result_options
    )
    for query in queries:
        query.awaitTermination()
    return latency.latency_by_hour(spark, work)


def silent_sensors_stream(spark: SparkSession, tables_dir: str, source: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Silences detected by per-sensor state with an event-time timeout, as emitted."""
    work = scratch_path(spark, "silences")
    stream = read_stream(spark, source or messages_stream_path(tables_dir))
    (
        monitors.silent_sensor_stream(stream, gap_seconds)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/out")
        .awaitTermination()
    )
    return spark.read.parquet(f"{work}/out")


def batch_inference(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Published report records scored by the default (persistence) predictor in a micro-batch per second, as published."""
    work = scratch_path(spark, "inference")
    stop_when_drained(inference.start_batch_inference(
        spark, source or table_stream_path(tables_dir, RESULT_RECORDS), f"{work}/out", f"{work}/checkpoint", interval="1 second"
    ))
    return spark.read.parquet(f"{work}/out")


def live_forecast(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    cutoff_us: int = DEFAULT_CUTOFF_US,
    interval: str = "1 second",
) -> DataFrame:
    """Train on the windows that end by the cutoff, then forecast the next level for every later result as it is published."""
    work = scratch_path(spark, "live-forecast")
    train = train_test_split(stored_history(spark, tables_dir), cutoff_us).where("split = 'train'")
    if forecasts.train_next_level(train, f"{work}/model"):
        stop_when_drained(forecasts.start_live_forecast(
            spark, source or table_stream_path(tables_dir, RESULT_RECORDS), f"{work}/model", work, cutoff_us, interval, source_options=source_options
        ))
    return forecasts.published_forecasts(spark, work)


def run_with_telemetry(
    spark: SparkSession,
    source: str,
    work_dir: str,
    source_options: dict[str, str] | None = None,
    folder_writer: Callable[[str], BatchWriter] = batch_folder_writer,
    timeout_s: float = 300.0,
) -> DataFrame:
    """Start or resume the report/alert job in ``work_dir`` and run it until its input is drained or either sink fails.

    Events go to the telemetry store (``<work_dir>/telemetry``) as they happen.
    Returns one row per query run: ``sink, runId`` and ``error``, null unless
    the run ended by one. Fails if the last event of a stopped query has not
    arrived after ``timeout_s``.
    """
    listener = TelemetryListener(spark, f"{work_dir}/telemetry")
    spark.streams.addListener(listener)
    try:
        queries = report_job.start_report_alert(spark, source, work_dir, source_options=source_options, folder_writer=folder_writer)
        try:
            report_job.run_until_either_stops(queries, drains=True)
        except StreamingQueryException:
            pass  # Reported per run below.
        run_ids = {str(q.runId) for q in queries.values()}
        deadline = time.monotonic() + timeout_s
        while not run_ids <= listener.terminated:
            if time.monotonic() > deadline:
                raise TimeoutError(f"no termination event of {run_ids - listener.terminated} after {timeout_s} s")
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    errors = {name: q.exception() for name, q in queries.items()}
    runs = [(name, str(q.runId), str(errors[name]) if errors[name] else None) for name, q in queries.items()]
    return spark.createDataFrame(runs, "sink string, runId string, error string")


def query_event_log(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Run the report/alert job with telemetry and return all recorded events; a failed sink fails the job."""
    work = scratch_path(spark, "events")
    failed = run_with_telemetry(spark, source or messages_stream_path(tables_dir), work).where("error is not null").first()
    if failed:
        raise RuntimeError(f"{failed.sink} sink failed: {failed.error}")
    return read_telemetry(spark, f"{work}/telemetry")


def sink_summary(spark: SparkSession, work_dir: str, runs: DataFrame) -> DataFrame:
    """Per sink of a monitored job: its runs, failures, records read and rows now in the sink.

    ``runs`` are the rows of all its ``run_with_telemetry`` calls; the counts
    come from the telemetry store.
    """
    events = read_telemetry(spark, f"{work_dir}/telemetry").join(F.broadcast(runs.select("sink", "runId")), "runId")
    counts = events.groupBy("sink").agg(
        F.count_if(F.col("state") == "started").alias("runs"),
        F.count_if(F.col("state") == "failed").alias("failures"),
        F.sum("numInputRows").alias("input_rows"),
    )
    rows = None
    for name in report_job.SINKS:
        found = final_content(spark, f"{work_dir}/sinks/{name}", "complete").agg(F.count("*").alias("result_rows")).select(F.lit(name).alias("sink"), "result_rows")
        rows = found if rows is None else rows.union(found)
    return counts.join(rows, "sink")


def critical_alert_analysis(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_options: dict[str, str] | None = None,
    work_dir: str | None = None,
    bucket_seconds: int = critical.DAY_SECONDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Train and score a forecast on the history so far for each day whose alerts exceed a limit; the notices sent."""
    work, registry = work_dir or scratch_path(spark, "critical-alerts"), read_table(spark, tables_dir, SENSOR_REGISTRY)
    critical.start_critical_analysis(
        spark, source or table_stream_path(tables_dir, RESULT_RECORDS), work, lambda history, path: analyse_history(spark, history, registry, path),
        bucket_seconds=bucket_seconds, limit=limit, source_options=source_options,
    ).awaitTermination()
    return critical.notices(spark, work)


def late_reading_corrections(spark: SparkSession, tables_dir: str, source: str | None = None, source_options: dict[str, str] | None = None) -> DataFrame:
    """Report windows as published when they closed, and as corrected with the readings that came too late."""
    work = scratch_path(spark, "closing-report")
    corrections.start_closing_report(spark, source or messages_stream_path(tables_dir), work, source_options).awaitTermination()
    corrections.publish_rest(spark, work)
    return corrected_report(spark, work)
