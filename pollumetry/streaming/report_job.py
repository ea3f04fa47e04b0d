"""The report/alert streaming job and its variants.

Two queries read the message stream, average P1/P2 per sensor and sliding
window, and publish the report and the threshold alerts, each with its own
checkpoint. In complete mode every micro-batch re-emits the whole result,
the lateness declaration drops nothing, and the final sinks equal the batch
report. Update and append modes bound the state with the watermark.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.operators.readings import pollution_messages, pollution_readings
from pollumetry.operators.windows import REPORT_LATENESS, encode_report_json, threshold_alerts, windowed_average
from pollumetry.sources.transport import read_stream, read_stream_from_latest
from pollumetry.streaming.sinks import BatchWriter, batch_folder_writer, final_content, start_value_sink
from pollumetry.streaming.state import state_sized_for

SINKS = ("report", "alert")


def report_and_alerts(stream: DataFrame, lateness: str = REPORT_LATENESS) -> dict[str, DataFrame]:
    """The report and alert DataFrames of a transport stream (or table)."""
    report = windowed_average(pollution_readings(stream, keep=()), watermark=lateness)
    return {"report": report, "alert": threshold_alerts(report)}


def report_counting_once(stream: DataFrame) -> DataFrame:
    """The report of a transport stream with every message counted once, however often it was delivered.

    The digests of all counted messages stay in the query's state, without
    expiry, so a copy is known however late it comes. That state grows with
    the number of different messages, by 32 bytes and a key each. Records are reduced to their
    levels before they are dealt out by digest. Windows have no watermark, so
    late readings count too.
    """
    once = pollution_messages(stream).dropDuplicates(["digest"])
    return windowed_average(once.select("sensor_id", "event_time", F.inline("levels")))


def start_report_once(
    spark: SparkSession,
    source: str,
    work_dir: str,
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
    folder_writer: Callable[[str], BatchWriter] = batch_folder_writer,
) -> StreamingQuery:
    """Start or resume the exactly-once report in ``work_dir``.

    Each micro-batch stores the windows it changed in a folder of its own
    number. A micro-batch repeated after a failure replaces that folder with
    the same rows, and ``stored_report`` takes the newest version of a window.
    """
    values = encode_report_json(report_counting_once(read_stream(spark, source, options=source_options)))
    with state_sized_for(spark, source):
        return start_value_sink(
            values, "report-once", f"{work_dir}/checkpoint", "update", sink_path=f"{work_dir}/report", trigger=trigger, folder_writer=folder_writer
        )


def stored_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """The report as stored by ``start_report_once`` or ``start_report_from_latest``, one row per window."""
    return final_content(spark, f"{work_dir}/report", "update")


def start_report_from_latest(
    spark: SparkSession,
    source: str,
    work_dir: str,
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    first_start: dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the report at the topic's latest position, or resume it in ``work_dir`` from where it stopped.

    What the topic held before the first start never counts; what arrives
    while the job is down counts once it runs again, whatever its event time.
    """
    stream = read_stream_from_latest(spark, source, f"{work_dir}/first-start", source_format, source_options, first_start)
    values = encode_report_json(windowed_average(pollution_readings(stream, keep=())))
    with state_sized_for(spark, source, source_format):
        return start_value_sink(values, "report-from-latest", f"{work_dir}/checkpoint", "update", sink_path=f"{work_dir}/report", trigger=trigger)


def start_report_alert(
    spark: SparkSession,
    source: str,
    work_dir: str,
    output_mode: str = "complete",
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
    names: tuple[str, ...] = SINKS,
    folder_writer: Callable[[str], BatchWriter] = batch_folder_writer,
) -> dict[str, StreamingQuery]:
    """Start the report and alert queries; sinks and checkpoints live under ``work_dir``."""
    stream = read_stream(spark, source, source_format, source_options)
    queries = {}
    with state_sized_for(spark, source, source_format):
        for name, df in report_and_alerts(stream).items():
            if name not in names:
                continue
            values = encode_report_json(df)
            queries[name] = start_value_sink(
                values,
                name,
                f"{work_dir}/checkpoints/{name}",
                output_mode,
                sink_path=f"{work_dir}/sinks/{name}",
                kafka_options=kafka_options,
                trigger=trigger,
                folder_writer=folder_writer,
            )
    return queries


def run_until_either_stops(queries: dict[str, StreamingQuery], drains: bool = False) -> None:
    """Block until one of these queries stops, then stop the others; a failure is raised again.

    With ``drains`` the queries end by themselves once their input is used up,
    and one that does so leaves the others running until they have read it too.
    """
    running = list(queries.values())
    while running:
        ended = [q for q in running if not q.isActive]
        running = [q for q in running if q not in ended]
        if ended and (not drains or any(q.exception() for q in ended)):
            for q in running:
                q.stop()
            running = []
        time.sleep(0.2)
    for q in queries.values():
        q.awaitTermination()


def run_until_drained(
    spark: SparkSession,
    source: str,
    work_dir: str,
    output_mode: str = "complete",
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Process everything available, then return the final content of both sinks (``sink`` column)."""
    run_until_either_stops(start_report_alert(spark, source, work_dir, output_mode, source_options=source_options), drains=True)
    parts = [
        final_content(spark, f"{work_dir}/sinks/{name}", output_mode).select(F.lit(name).alias("sink"), "*")
        for name in SINKS
    ]
    return parts[0].unionByName(parts[1])


def stop_after_batches(query: StreamingQuery, limit: int, poll_s: float = 0.2) -> None:
    """Stop a query once it has finished ``limit`` micro-batches with input, unless it ends before."""
    while query.isActive:
        if sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0) >= limit:
            query.stop()
            break
        time.sleep(poll_s)
    query.awaitTermination()


def run_with_restarts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    stops_after_batches: tuple[int, ...] = (1,),
    source_options: dict[str, str] | None = None,
    poll_s: float = 0.2,
) -> DataFrame:
    """Run the report query, stopping it after the given numbers of micro-batches and restarting it.

    Every restart resumes from the same checkpoint (offsets and window
    state), so the final report equals an uninterrupted run.
    """
    opts = dict(source_options or {})
    opts.setdefault("maxFilesPerTrigger", "1")
    for limit in stops_after_batches:
        stop_after_batches(start_report_alert(spark, source, work_dir, source_options=opts, names=("report",))["report"], limit, poll_s)
    final = start_report_alert(spark, source, work_dir, source_options=opts, names=("report",))["report"]
    final.awaitTermination()
    return final_content(spark, f"{work_dir}/sinks/report", "complete")
