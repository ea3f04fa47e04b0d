"""Streaming telemetry: scanning the store and summarising load-test runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollumetry.functions.time import parse_iso_utc

# Start of the default analysis range of the telemetry queries, 2026-03-05 00:00:00 UTC, in epoch microseconds.
DEFAULT_SINCE_US = 1_772_668_800_000_000


def scan_telemetry(store: DataFrame) -> DataFrame:
    """Tell progress rows from idle rows and parse their ISO time.

    Idle documents keep the query id where progress documents keep the run
    id, so the two are split into ``run_id`` and ``query_id``.
    """
    idle = F.col("state") == F.lit("idle")
    is_idle = F.coalesce(idle, F.lit(False))
    return store.select(
        "doc_id",
        F.when(is_idle, F.lit("idle")).otherwise(F.lit("progress")).alias("kind"),
        F.when(~is_idle, F.col("runId")).alias("run_id"),
        F.when(is_idle, F.col("runId")).alias("query_id"),
        parse_iso_utc(F.col("timestamp")).alias("event_at"),
        "numInputRows",
        "inputRowsPerSecond",
        "processedRowsPerSecond",
        "durationMs",
        "batchDuration",
    )


def telemetry_since(scanned: DataFrame, since_us: int = DEFAULT_SINCE_US) -> DataFrame:
    """Rows strictly after the instant (epoch microseconds); rows without a time are dropped."""
    return scanned.where(F.col("event_at") > F.timestamp_micros(F.lit(since_us)))


def distinct_runs(since: DataFrame) -> DataFrame:
    """One row: records in range (copies included) and distinct stored ids among them."""
    stored_id = F.coalesce("run_id", "query_id")
    return since.agg(F.count(F.lit(1)).alias("records"), F.countDistinct(stored_id).alias("runs"))


def run_summary(
    since: DataFrame,
    msg_p_s: int,
    n_sensors: int = 10,
    p_extra: float = 0.0,
    p_missing: float = 0.0,
    p_wrong: float = 0.0,
) -> DataFrame:
    """Per run, plain means of input rate, processing rate and batch time, tagged with the load."""
    progress = since.where(F.col("kind") == "progress")
    means = progress.groupBy(F.col("run_id").alias("runId")).agg(
        F.avg("inputRowsPerSecond").alias("avg_ips"),
        F.avg("processedRowsPerSecond").alias("avg_ops"),
        F.avg("batchDuration").alias("avg_batch_duration"),
    )
    return means.select(
        F.lit(n_sensors).cast("int").alias("n_sensors"),
        F.lit(msg_p_s).cast("int").alias("msg_p_s"),
        F.lit(float(p_extra)).alias("p_extra"),
        F.lit(float(p_missing)).alias("p_missing"),
        F.lit(float(p_wrong)).alias("p_wrong"),
        "avg_ips",
        "avg_ops",
        "avg_batch_duration",
        "runId",
    )


def latest_idle(scanned: DataFrame, since_us: int = DEFAULT_SINCE_US) -> DataFrame:
    """The newest idle record (top-1 by time) and whether it is after the instant."""
    idle = scanned.where((F.col("kind") == "idle") & F.col("event_at").isNotNull())
    newest = idle.orderBy(F.col("event_at").desc()).limit(1)
    return newest.select(
        "doc_id",
        "query_id",
        "event_at",
        (F.col("event_at") > F.timestamp_micros(F.lit(since_us))).alias("after_t"),
    )


def total_throughput(scanned: DataFrame, start_us: int | None = None, end_us: int | None = None) -> DataFrame:
    """Sum over runs of each run's mean processing and input rate in [start, end).

    NaN and null rates are ignored in the per-run means; a run with no usable
    value adds nothing. No rows in range gives 0 runs and null sums.
    """
    rows = scanned.where(F.col("kind") == "progress")
    if start_us is not None:
        rows = rows.where(F.col("event_at") >= F.timestamp_micros(F.lit(start_us)))
    if end_us is not None:
        rows = rows.where(F.col("event_at") < F.timestamp_micros(F.lit(end_us)))
    else:
        rows = rows.where(F.col("event_at").isNotNull())

    def usable(c: str) -> F.Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))

    per_run = rows.groupBy("run_id").agg(
        F.avg(usable("processedRowsPerSecond")).alias("ops"), F.avg(usable("inputRowsPerSecond")).alias("ips")
    )
    return per_run.agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("ops").alias("total_processed_rows_per_second"),
        F.sum("ips").alias("total_input_rows_per_second"),
    )


def streams_falling_behind(scanned: DataFrame, n: int = 3) -> DataFrame:
    """Unbroken series of at least ``n`` micro-batches of a run that processed rows more slowly than they came in.

    Progress recorded twice counts once. ``recovered`` is false when the run's
    records end while it is behind. A missing or NaN rate is not behind.
    """
    ips, ops = F.col("rates.ips"), F.col("rates.ops")
    rates = F.struct(F.col("inputRowsPerSecond").alias("ips"), F.col("processedRowsPerSecond").alias("ops"))
    timed = scanned.where((F.col("kind") == "progress") & F.col("event_at").isNotNull())
    batches = timed.groupBy("run_id", "event_at").agg(F.min_by(rates, "doc_id").alias("rates"))
    behind = F.coalesce((ops < ips) & ~F.isnan(ips) & ~F.isnan(ops), F.lit(False))
    run = Window.partitionBy("run_id")
    series = F.count_if(~F.col("behind")).over(run.orderBy("event_at").rowsBetween(Window.unboundedPreceding, 0))
    marked = batches.withColumn("behind", behind).select("*", series.alias("series"), F.max("event_at").over(run).alias("run_until"))
    return (
        marked.where("behind")
        .groupBy("run_id", "series")
        .agg(
            F.min("event_at").alias("behind_from"),
            F.max("event_at").alias("behind_until"),
            F.count("*").alias("batches"),
            F.avg(ips).alias("avg_ips"),
            F.avg(ops).alias("avg_ops"),
            (F.max("run_until") > F.max("event_at")).alias("recovered"),
        )
        .where(F.col("batches") >= n)
        .drop("series")
    )
