"""Start the batch analysis of the result history when alerts become critical, once per time bucket."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.functions.time import utc_floor
from pollumetry.operators.aqi import ALERT_LIMIT
from pollumetry.operators.history import HISTORY_COLUMNS, decode_results, latest_results
from pollumetry.sources.tables import read_if_present
from pollumetry.sources.transport import read_stream, read_topic

DAY_SECONDS = 86_400

EARLIEST = "bucket_start timestamp, alerted_at timestamp"
NOTICE = "bucket_start timestamp, triggered_at timestamp, history_rows bigint, result_path string, test_error double"

# Analyses a history; saves its result under the given folder and returns the model's error, or None.
Analysis = Callable[[DataFrame, str], float | None]


def earliest_alerts(alerts: DataFrame, count: int) -> DataFrame:
    """The ``count`` earliest alerts of each bucket with their ``place`` in it.

    Every task passes on only its own ``count`` earliest of a bucket, so a
    flood of alerts in one bucket does not gather in one task.
    """
    in_order = Window.partitionBy("bucket_start").orderBy("alerted_at")
    return alerts.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= count)


def critical_buckets(spark: SparkSession, work_dir: str, batch: DataFrame, batch_id: int, bucket_seconds: int, limit: int) -> DataFrame:
    """Buckets of this micro-batch that have had more than ``limit`` alerts so far, and when they exceeded it.

    The first ``limit`` + 1 alerts of a bucket are kept per micro-batch; a
    repeated micro-batch replaces its own.
    """
    alerts = batch.where("topic = 'alert'").select(utc_floor(F.col("timestamp"), bucket_seconds).alias("bucket_start"), F.col("timestamp").alias("alerted_at"))
    path = f"{work_dir}/alerts"
    earliest_alerts(alerts, limit + 1).drop("place").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    seen = spark.read.schema(f"{EARLIEST}, batch_id long").parquet(path)
    here = seen.where(F.col("batch_id") == batch_id).select("bucket_start").distinct()
    first = earliest_alerts(seen.where(F.col("batch_id") <= batch_id).join(here, "bucket_start", "left_semi"), limit + 1)
    return first.where(F.col("place") == limit + 1).select("bucket_start", F.col("alerted_at").alias("triggered_at"))


def analysis_starter(
    spark: SparkSession,
    work_dir: str,
    read_results: Callable[[], DataFrame],
    analyse: Analysis,
    notify: Callable[[Row], None] | None = None,
    bucket_seconds: int = DAY_SECONDS,
    limit: int = ALERT_LIMIT,
):
    """``foreachBatch`` body: analyse the history once for each bucket that becomes critical, then notify.

    Three steps are recorded under ``work_dir``, each only once: the analysis
    saves its result under ``results``, a row in ``analysed`` says that it is
    complete, and a row in ``notices`` is the notice. After a stop between any
    two of them the repeated micro-batch goes on with the step that is
    missing; only an analysis that was broken off starts again, in a new
    folder. ``notify`` is called before its notice is recorded, so it may be
    called again after a stop at that very point.
    """

    def start(batch: DataFrame, batch_id: int) -> None:
        noticed = read_if_present(spark, f"{work_dir}/notices", NOTICE)
        critical = critical_buckets(spark, work_dir, batch, batch_id, bucket_seconds, limit).join(noticed, "bucket_start", "left_anti")
        microseconds = critical.select(F.unix_micros("bucket_start").alias("bucket_us"), F.unix_micros("triggered_at").alias("triggered_us"))
        for bucket_us, triggered_us in sorted(map(tuple, microseconds.collect())):  # One row per critical bucket.
            this_bucket = F.col("bucket_start") == F.timestamp_micros(F.lit(bucket_us))
            analysed = lambda: read_if_present(spark, f"{work_dir}/analysed", NOTICE).where(this_bucket)
            if analysed().isEmpty():
                triggered_at = F.timestamp_micros(F.lit(triggered_us))
                published = read_results().where((F.col("topic") == "report") & (F.col("timestamp") <= triggered_at))
                history = latest_results(decode_results(published)).select(*HISTORY_COLUMNS).checkpoint()
                result_path = f"{work_dir}/results/{bucket_us}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
                error = analyse(history, result_path)
                facts = spark.createDataFrame([(history.count(), result_path, error)], "history_rows bigint, result_path string, test_error double")
                facts.select(F.timestamp_micros(F.lit(bucket_us)).alias("bucket_start"), triggered_at.alias("triggered_at"), "*").write.mode("append").parquet(f"{work_dir}/analysed")
            notice = analysed()
            if notify:
                notify(notice.first())
            notice.write.mode("append").parquet(f"{work_dir}/notices")

    return start


def start_critical_analysis(
    spark: SparkSession,
    source: str,
    work_dir: str,
    analyse: Analysis,
    notify: Callable[[Row], None] | None = None,
    bucket_seconds: int = DAY_SECONDS,
    limit: int = ALERT_LIMIT,
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch the result topics and analyse the history so far whenever a bucket has more than ``limit`` alerts.

    Alerts belong to the epoch-aligned bucket of their publishing time. The
    history consists of the reports published up to the alert that exceeded
    the limit, so it does not depend on how the stream is cut into
    micro-batches.
    """
    start = analysis_starter(spark, work_dir, lambda: read_topic(spark, source, source_format, source_options), analyse, notify, bucket_seconds, limit)
    stream = read_stream(spark, source, source_format, source_options)
    return stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**(trigger or {"availableNow": True})).foreachBatch(start).start()


def notices(spark: SparkSession, work_dir: str) -> DataFrame:
    """All notices so far, one per critical bucket."""
    return read_if_present(spark, f"{work_dir}/notices", NOTICE)
