"""How old results are when published, from the input and the report topic followed together.

Two queries fill the job's folder: one keeps every published result, the other
joins results with the readings behind them while both stream in. Either topic
may run ahead: rows wait in the join until the slower topic has passed the time
at which they could still match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.operators.history import decode_results
from pollumetry.operators.readings import POLLUTANT_TYPES, pollution_readings
from pollumetry.sources.tables import read_if_present
from pollumetry.sources.transport import read_stream

# A result can stem from readings ingested this long before it was published.
LONGEST_WAIT = "1 hour"
# Records of one topic may be this far out of order.
DISORDER = "1 minute"
PANE_SECONDS = 300
RESULT = "sensor_id string, pollution_type string, window_start timestamp, window_end timestamp, published_at timestamp"
RESULT_KEY = ["sensor_id", "pollution_type", "window_start", "window_end", "published_at"]


def published_results(records: DataFrame) -> DataFrame:
    """Report records of a sensor, pollutant and window, resent copies included."""
    results = decode_results(records.where(F.col("topic") == "report"))
    named = F.col("sensor_id").isNotNull() & F.col("window").isNotNull() & F.col("pollution_type").isin(*POLLUTANT_TYPES)
    return results.where(named).select("sensor_id", "pollution_type", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "published_at")


def pane(micros: F.Column) -> F.Column:
    """Number of the five minutes that a time in microseconds lies in."""
    return F.floor(micros / F.lit(PANE_SECONDS * 1_000_000)).cast("long")


def contributing_readings(results: DataFrame, readings: DataFrame) -> DataFrame:
    """Each result with each reading behind it, joined as two streams with bounded state.

    Rows meet by sensor, pollutant and five-minute pane of the event time, so a
    busy sensor is spread over its panes.
    """
    spread = (
        results.withWatermark("published_at", DISORDER).where("window_end > window_start")
        .withColumn("pane", F.explode(F.sequence(pane(F.unix_micros("window_start")), pane(F.unix_micros("window_end") - 1))))
    )
    read = (
        readings.where("event_time is not null and sensor_id is not null").withWatermark("timestamp", DISORDER)
        .select(F.col("sensor_id").alias("r_sensor"), F.col("pollution_type").alias("r_type"), pane(F.unix_micros("event_time")).alias("r_pane"), "event_time", F.col("timestamp").alias("ingested_at"))
    )
    behind = F.expr(
        "sensor_id = r_sensor and pollution_type = r_type and pane = r_pane and event_time >= window_start and event_time < window_end "
        f"and ingested_at <= published_at and ingested_at >= published_at - interval {LONGEST_WAIT}"
    )
    return spread.join(read, behind).select(*RESULT_KEY, "event_time", "ingested_at")


def newest_behind(matches: DataFrame) -> DataFrame:
    """The latest event and the latest ingestion behind each result."""
    return matches.groupBy(*RESULT_KEY).agg(F.max("event_time").alias("event_time"), F.max("ingested_at").alias("ingested_at"))


def start_latency_monitor(
    spark: SparkSession,
    messages: str,
    results: str,
    work_dir: str,
    message_options: dict[str, str] | None = None,
    result_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start or resume following both topics in ``work_dir``; ``latency_by_hour`` reads what they found."""
    trigger = trigger or {"availableNow": True}

    def folder_per_batch(name: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        # A batch that is repeated after a failure replaces its own folder.
        return lambda batch, batch_id: shape(batch).write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")

    published = published_results(read_stream(spark, results, options=result_options))
    readings = pollution_readings(read_stream(spark, messages, options=message_options), keep=("timestamp",))
    sinks = {"results": (published, lambda batch: batch), "matches": (contributing_readings(published, readings), newest_behind)}
    return [
        stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/{name}").trigger(**trigger).foreachBatch(folder_per_batch(name, shape)).start()
        for name, (stream, shape) in sinks.items()
    ]


def latency_by_hour(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per hour of publication: results, those without a reading behind them, and the mean latencies of the others in seconds.

    ``event_latency_s`` counts from the latest event behind a result,
    ``ingestion_latency_s`` from the latest ingestion.
    """
    results = read_if_present(spark, f"{work_dir}/results", RESULT)
    matches = newest_behind(read_if_present(spark, f"{work_dir}/matches", f"{RESULT}, event_time timestamp, ingested_at timestamp"))
    same = [results[name].eqNullSafe(matches[name]) for name in RESULT_KEY]
    joined = results.join(matches, same, "left").select(results["published_at"], "event_time", "ingested_at")

    def seconds_since(earlier: str) -> F.Column:
        return (F.unix_micros("published_at") - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    return joined.groupBy(F.date_trunc("hour", "published_at").alias("hour")).agg(
        F.count("*").alias("results"),
        F.count_if(F.col("event_time").isNull()).alias("unmatched"),
        F.avg(seconds_since("event_time")).alias("event_latency_s"),
        F.avg(seconds_since("ingested_at")).alias("ingestion_latency_s"),
    )
