"""The stored result history: decoding, latest-wins merging and batch preparation.

The history holds one row per (sensor, type, window). A series therefore
has at most one row per window start, so per-series windows and
percentiles are bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollumetry.functions.json import parse_json_object
from pollumetry.functions.levels import is_finite
from pollumetry.functions.time import parse_iso_utc, utc_date
from pollumetry.operators.registry import registration_intervals
from pollumetry.schemas import REPORT_JSON

HISTORY_COLUMNS = ["sensor_id", "pollution_type", "window_start", "window_end", "pollution_level", "published_at"]

# Outlier fence: k interquartile ranges beyond the quartiles.
OUTLIER_K = 1.5

# Grid step of the filled history, in seconds.
FILL_STEP_SECONDS = 300

# Relative rank accuracy of the approximate quartiles (1 / accuracy of n).
APPROX_ACCURACY = 10_000


def _finite(c: str) -> F.Column:
    return is_finite(F.col(c))


def decode_results(records: DataFrame) -> DataFrame:
    """Parse result-topic records; non-objects give nulls, window bounds read as UTC."""
    staged = records.withColumn("_text", F.col("value").cast("string"))
    parsed = parse_json_object(staged, "_text", REPORT_JSON, "_m")
    m = F.col("_m")
    window = F.when(
        m["window"].isNotNull(),
        F.struct(parse_iso_utc(m["window"]["start"]).alias("start"), parse_iso_utc(m["window"]["end"]).alias("end")),
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("published_at"),
        m["sensor_id"].alias("sensor_id"),
        m["pollution_type"].alias("pollution_type"),
        m["pollution_level"].alias("pollution_level"),
        window.alias("window"),
    )


def latest_results(decoded: DataFrame) -> DataFrame:
    """Newest report record per (sensor, type, window): latest publish time, then partition, then offset.

    The level of the winner is kept even when null. ``source_partition`` and
    ``source_offset`` stay with the row so that later merges break ties the
    same way. ``max_by`` combines partially before the shuffle on the key.
    """
    reports = decoded.where((F.col("topic") == "report") & F.col("window").isNotNull())
    rank = F.struct("published_at", "partition", "offset")
    winner = F.struct(
        F.col("pollution_level").alias("pollution_level"),
        F.col("published_at").alias("published_at"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    newest = reports.groupBy("sensor_id", "pollution_type", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")).agg(
        F.max_by(winner, rank).alias("_w")
    )
    return newest.select(
        "sensor_id",
        "pollution_type",
        "window_start",
        "window_end",
        F.col("_w.pollution_level").alias("pollution_level"),
        F.col("_w.published_at").alias("published_at"),
        F.col("_w.source_partition").alias("source_partition"),
        F.col("_w.source_offset").alias("source_offset"),
    )


def _reduce_latest(rows: DataFrame) -> DataFrame:
    rank = F.struct("published_at", "source_partition", "source_offset")
    keys = ["sensor_id", "pollution_type", "window_start", "window_end"]
    rest = [c for c in rows.columns if c not in keys]
    reduced = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("_w"))
    return reduced.select(*keys, *[F.col("_w")[c].alias(c) for c in rest])


def merge_results(spark: SparkSession, new_rows: DataFrame, table_path: str) -> DataFrame:
    """Upsert ``latest_results`` rows into the results table at ``table_path``.

    The table is partitioned by ``window_date`` (UTC date of the window
    start). Only the date partitions touched by ``new_rows`` are read, merged
    with the latest-wins rule and rewritten (dynamic partition overwrite), so
    loading records in any order, or in several runs, gives the same table.
    The merged partitions are checkpointed before the overwrite, because
    they are computed from the files being replaced.
    """
    dated = new_rows.withColumn("window_date", utc_date(F.col("window_start")))
    try:
        existing = spark.read.schema(dated.schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        touched = dated.select("window_date").distinct()
        old = existing.join(touched, "window_date", "left_semi")
        merged = _reduce_latest(old.unionByName(dated.select(*old.columns))).withColumn(
            "window_date", utc_date(F.col("window_start"))
        )
        merged = merged.checkpoint(eager=True)
    else:
        merged = _reduce_latest(dated.drop("window_date")).withColumn("window_date", utc_date(F.col("window_start")))
    # Range partitioning keeps each task on one or two dates (few files per
    # date) while sampling splits a busy date over several tasks.
    (
        merged.repartitionByRange("window_date", "sensor_id", "pollution_type", "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date")
        .parquet(table_path)
    )
    return spark.read.schema(merged.schema).parquet(table_path)


def enrich_history(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each history row to the registration valid at its window start (left join).

    The registry is turned into validity intervals and joined on the sensor
    id (as text) with the interval as condition, one match at most per row.
    Country is trimmed and upper-cased.
    """
    reg = registration_intervals(registry).select(
        "reg_sensor_id", "valid_from", "valid_to", "location_id", "latitude", "longitude", "altitude",
        F.upper(F.trim(F.col("country"))).alias("country"), "sensor_type", "indoor",
    )
    cond = (
        (F.col("sensor_id") == reg["reg_sensor_id"])
        & (reg["valid_from"] <= F.col("window_start"))
        & (reg["valid_to"].isNull() | (F.col("window_start") < reg["valid_to"]))
    )
    joined = history.join(reg, cond, "left")
    return joined.select(
        "sensor_id", "pollution_type", "window_start", "window_end", "pollution_level",
        "location_id", "latitude", "longitude", "altitude", "country", "sensor_type", "indoor",
    )


def _series() -> Window:
    """The whole series of a row; a null sensor id forms its own series."""
    return Window.partitionBy("sensor_id", "pollution_type")


def remove_outliers(history: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Keep finite levels within ``k`` interquartile ranges of their series' quartiles.

    Quartiles are exact (linear interpolation between order statistics),
    computed over each series with a window aggregate: one shuffle on the
    series, whose size is bounded by the windows in the time span.
    """
    finite = history.where(_finite("pollution_level"))
    q = F.percentile("pollution_level", F.array(F.lit(0.25), F.lit(0.75))).over(_series())
    with_q = finite.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    kept = with_q.where(
        (F.col("pollution_level") >= q1 - F.lit(k) * iqr) & (F.col("pollution_level") <= q3 + F.lit(k) * iqr)
    )
    return kept.drop("_q")


def approx_outlier_bounds(history: DataFrame, k: float = OUTLIER_K, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles and fences per series, from mergeable quantile sketches."""
    finite = history.where(_finite("pollution_level"))
    stats = finite.groupBy("sensor_id", "pollution_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pollution_level", [0.25, 0.75], accuracy).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return stats.select(
        "sensor_id", "pollution_type", "n",
        q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_bound"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_bound"),
    )


def fill_missing(history: DataFrame, step_seconds: int = FILL_STEP_SECONDS, extra: list[str] | None = None) -> DataFrame:
    """Each series on a regular grid of window starts, gaps filled with the last finite level.

    The grid runs from the first to the last window start of the series; it
    is generated day by day so no single array grows with the span. ``extra``
    columns of the source rows are carried forward with the level.
    """
    extra = list(extra or [])
    step_us = step_seconds * 1_000_000
    rows = history.where(F.col("sensor_id").isNotNull())
    observed = rows.groupBy("sensor_id", "pollution_type", "window_start").agg(
        F.max_by(
            F.struct(F.col("pollution_level").alias("level"), *[F.col(c) for c in extra]),
            _finite("pollution_level").cast("int"),
        ).alias("_o")
    ).checkpoint(eager=True)
    bounds = observed.groupBy("sensor_id", "pollution_type").agg(
        F.min(F.unix_micros("window_start")).alias("lo"), F.max(F.unix_micros("window_start")).alias("hi")
    )
    day_us = 86_400 * 1_000_000
    per_step_day = max(1, day_us // step_us)
    days = bounds.select(
        "sensor_id", "pollution_type", "lo", "hi",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / F.lit(step_us * per_step_day)).cast("long"))).alias("block"),
    )
    grid = days.select(
        "sensor_id", "pollution_type",
        F.explode(
            F.sequence(
                F.col("lo") + F.col("block") * F.lit(step_us * per_step_day),
                F.least(F.col("hi"), F.col("lo") + (F.col("block") + 1) * F.lit(step_us * per_step_day) - 1),
                F.lit(step_us).cast("long"),
            )
        ).alias("t_us"),
    ).select("sensor_id", "pollution_type", F.timestamp_micros("t_us").alias("window_start"))
    joined = grid.join(observed, ["sensor_id", "pollution_type", "window_start"], "left")
    own = F.col("_o.level")
    own_ok = own.isNotNull() & ~F.isnan(own) & (F.abs(own) < F.lit(float("inf")))
    carry = F.struct(own.alias("level"), *[F.col("_o")[c].alias(c) for c in extra])
    w = Window.partitionBy("sensor_id", "pollution_type").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("_last", F.last(F.when(own_ok, carry), ignorenulls=True).over(w))
    return filled.select(
        "sensor_id", "pollution_type", "window_start",
        F.col("_last.level").alias("level"),
        (~own_ok).alias("filled"),
        *[F.col("_last")[c].alias(c) for c in extra],
    )


def normalize(history: DataFrame, level_col: str = "pollution_level") -> DataFrame:
    """Z-score of each finite level within its series (null sensor forms its own series).

    z is null when the series has one row or no spread. Mean and deviation
    are window aggregates over the series, so the rows are shuffled once.
    """
    finite = history.where(_finite(level_col))
    mean = F.avg(level_col).over(_series())
    sd = F.stddev_samp(level_col).over(_series())
    staged = finite.withColumn("_mean", mean).withColumn("_sd", sd)
    z = F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0), (F.col(level_col) - F.col("_mean")) / F.col("_sd"))
    return staged.withColumn("z", z).drop("_mean", "_sd")


def train_test_split(history: DataFrame, cutoff_us: int) -> DataFrame:
    """Tag windows ending by the cutoff 'train' and starting at or after it 'test'; drop the rest."""
    cutoff = F.timestamp_micros(F.lit(cutoff_us))
    split = F.when(F.col("window_end") <= cutoff, F.lit("train")).when(F.col("window_start") >= cutoff, F.lit("test"))
    return history.withColumn("split", split).where(F.col("split").isNotNull())


def long_term_trend(history: DataFrame, grain_seconds: int = 86_400) -> DataFrame:
    """Least-squares slope of the per-period mean level against the period index, per series."""
    rows = history.where(F.col("sensor_id").isNotNull() & _finite("pollution_level"))
    period = F.floor(F.unix_micros("window_start") / F.lit(grain_seconds * 1_000_000)).cast("long")
    means = rows.groupBy("sensor_id", "pollution_type", period.alias("period")).agg(
        F.avg("pollution_level").alias("mean_level")
    )
    trend = means.groupBy("sensor_id", "pollution_type").agg(
        F.count(F.lit(1)).alias("periods"),
        F.regr_slope(F.col("mean_level"), F.col("period").cast("double")).alias("slope_per_grain"),
    )
    return trend.where(F.col("periods") >= 2)


def result_latency(results: DataFrame, readings: DataFrame, pane_seconds: int = 300) -> DataFrame:
    """Seconds from the newest contributing event, and from its ingestion, to each report record.

    ``readings`` carry ``sensor_id, pollution_type, event_time, timestamp``.
    They are first reduced to one row per (sensor, type, event second) with
    the newest ingestion time, then bucketed into panes. Each report record
    lists the panes its window touches, joins on (sensor, type, pane) and
    keeps the exact ``start <= event_time < end`` matches. One hot sensor is
    spread over its panes, and repeated readings collapse before the join.
    """
    pane_us = pane_seconds * 1_000_000
    per_second = (
        readings.where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "pollution_type", "event_time")
        .agg(F.max("timestamp").alias("ingested_at"))
        .withColumn("pane", F.floor(F.unix_micros("event_time") / F.lit(pane_us)).cast("long"))
    )
    reports = results.where(
        (F.col("topic") == "report") & F.col("sensor_id").isNotNull() & F.col("window").isNotNull()
        & F.col("window.start").isNotNull() & F.col("window.end").isNotNull()
        & (F.col("window.end") > F.col("window.start"))
    )
    first_pane = F.floor(F.unix_micros("window.start") / F.lit(pane_us)).cast("long")
    last_pane = F.floor((F.unix_micros("window.end") - F.lit(1)) / F.lit(pane_us)).cast("long")
    spread = reports.select(
        "topic", "partition", "offset", "sensor_id", "pollution_type", "published_at",
        F.col("window.start").alias("w_start"), F.col("window.end").alias("w_end"),
        F.explode(F.sequence(first_pane, last_pane)).alias("pane"),
    )
    matched = spread.join(per_second, ["sensor_id", "pollution_type", "pane"], "inner").where(
        (F.col("event_time") >= F.col("w_start")) & (F.col("event_time") < F.col("w_end"))
    )
    latest = matched.groupBy("topic", "partition", "offset", "sensor_id", "published_at").agg(
        F.max("event_time").alias("last_event"), F.max("ingested_at").alias("last_ingest")
    )
    def secs(later: F.Column, earlier: F.Column) -> F.Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    return latest.select(
        "topic", "partition", "offset", "sensor_id",
        secs(F.col("published_at"), F.col("last_event")).alias("event_latency_s"),
        secs(F.col("published_at"), F.col("last_ingest")).alias("ingestion_latency_s"),
    )
