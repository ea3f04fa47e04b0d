"""Streaming monitors: the alert-rate signal and silent-sensor detection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pollumetry.operators.aqi import ALERT_BUCKET_SECONDS, ALERT_LIMIT, alert_rate
from pollumetry.operators.readings import parse_message_keys
from pollumetry.operators.windows import threshold_alerts
from pollumetry.sources.transport import read_stream
from pollumetry.streaming.report_job import report_and_alerts
from pollumetry.streaming.sinks import last_finished, mark_finished
from pollumetry.streaming.state import state_sized_for


def alert_rate_writer(spark: SparkSession, work_dir: str, bucket_seconds: int, limit: int):
    """``foreachBatch`` body: re-emit all alert-rate buckets and signal newly critical ones.

    The incoming batch is the complete current report. Buckets go to
    ``buckets/batch_id=b``; a critical bucket not signalled in an earlier
    batch is appended once to ``signals/batch_id=b`` (overwrite per batch, so
    a replayed batch does not signal twice).
    """

    def write(report: DataFrame, batch_id: int) -> None:
        buckets = alert_rate(threshold_alerts(report), bucket_seconds, limit)
        buckets.write.mode("overwrite").parquet(f"{work_dir}/buckets/batch_id={batch_id}")
        critical = spark.read.parquet(f"{work_dir}/buckets/batch_id={batch_id}").where(F.col("critical"))
        try:
            earlier = spark.read.parquet(f"{work_dir}/signals").where(F.col("batch_id") < F.lit(batch_id)).select("bucket_start")
            fresh = critical.join(earlier, "bucket_start", "left_anti")
        except AnalysisException:
            fresh = critical
        fresh.select("bucket_start", "bucket_end", "alerts").write.mode("overwrite").parquet(
            f"{work_dir}/signals/batch_id={batch_id}"
        )
        mark_finished(spark, f"{work_dir}/buckets", batch_id)

    return write


def run_alert_rate_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    bucket_seconds: int = ALERT_BUCKET_SECONDS,
    limit: int = ALERT_LIMIT,
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the alert rate of the report stream up to date; complete output, checkpointed."""
    stream = read_stream(spark, source, options=source_options)
    report = report_and_alerts(stream)["report"]
    writer = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(alert_rate_writer(spark, work_dir, bucket_seconds, limit))
    )
    with state_sized_for(spark, source):
        return writer.start()


def latest_buckets(spark: SparkSession, work_dir: str) -> DataFrame:
    """The bucket table of the newest micro-batch."""
    rows = spark.read.parquet(f"{work_dir}/buckets")
    return rows.where(F.col("batch_id") == F.lit(last_finished(spark, f"{work_dir}/buckets"))).drop("batch_id")


# Times pass through Python as epoch microseconds, which no session zone shifts.
SILENCE_OUTPUT = "sensor_id string, from_us long, until_us long, gap_s long"
SILENCE_COLUMNS = ["sensor_id", "from_us", "until_us", "gap_s"]
SILENCE_STATE = "last_us long, silent boolean"


def silence_tracker(gap_seconds: int):
    """State function for ``applyInPandasWithState``: one state row per sensor (its newest time).

    A message more than the gap after the previous one closes a silence; when
    event time passes the newest message by the gap without news, the
    timeout opens one (``silent_until`` null) and a later message closes it.
    """
    gap_us = gap_seconds * 1_000_000

    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        out = []
        if state.hasTimedOut:
            last_us, _ = state.get
            out.append((sensor, last_us, None, None))
            state.update((last_us, True))
            yield pd.DataFrame(out, columns=SILENCE_COLUMNS).astype({c: "Int64" for c in SILENCE_COLUMNS[1:]})
            return
        # Event times are whole seconds, so the distinct ones are few however many messages a sensor sends.
        times: list[int] = []
        for pdf in batches:
            times = np.union1d(times, pdf["event_us"].to_numpy("int64")).astype("int64").tolist()
        last_us, silent = state.get if state.exists else (None, False)
        for t in times:
            if last_us is not None and t > last_us:
                if t - last_us > gap_us:
                    out.append((sensor, last_us, t, (t - last_us) // 1_000_000))
                last_us = t
            elif last_us is None:
                last_us = t
        state.update((last_us, False))
        state.setTimeoutTimestamp(last_us // 1_000 + gap_seconds * 1_000)
        yield pd.DataFrame(out, columns=SILENCE_COLUMNS).astype({c: "Int64" for c in SILENCE_COLUMNS[1:]})

    return track


def silent_sensor_stream(records: DataFrame, gap_seconds: int = 1800, lateness: str = "5 minutes") -> DataFrame:
    """Streaming silences per sensor, from parsed message times with an event-time timeout."""
    parsed = parse_message_keys(records, keep=())
    times = parsed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select("sensor_id", "event_time", F.unix_micros("event_time").alias("event_us"))
    silences = (
        times.withWatermark("event_time", lateness)
        .groupBy("sensor_id")
        .applyInPandasWithState(
            silence_tracker(gap_seconds), SILENCE_OUTPUT, SILENCE_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return silences.select("sensor_id", F.timestamp_micros("from_us").alias("silent_from"), F.timestamp_micros("until_us").alias("silent_until"), "gap_s")
