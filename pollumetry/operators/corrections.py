"""Report windows kept as sums and counts, so that readings which turn up later can still be added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollumetry.operators.quality import SUPPORTED_VERSIONS, route_schema_versions, versioned_pollution_readings
from pollumetry.operators.windows import REPORT_SLIDE, REPORT_WINDOW
from pollumetry.schemas import TRANSPORT
from pollumetry.sources.tables import read_if_present

WINDOW_KEY = ["sensor_id", "pollution_type", "window"]

SUMS = "sensor_id string, pollution_type string, window struct<start:timestamp,end:timestamp>, level_sum double, levels long, readings long"

HELD = T.StructType(TRANSPORT.fields + [T.StructField("schema_version", T.IntegerType())])


def window_sums(readings: DataFrame, *more: Column) -> DataFrame:
    """Sum and number of the levels, and number of readings, per sensor, type and report window (and ``more``)."""
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.groupBy("sensor_id", "pollution_type", F.window("event_time", REPORT_WINDOW, REPORT_SLIDE).alias("window"), *more).agg(
        F.sum("level").alias("level_sum"), F.count("level").alias("levels"), F.count("*").alias("readings")
    )


def mean_level(counts: Column | None = None) -> Column:
    """Mean of the merged sums, of the rows where ``counts`` holds if given; null without levels."""
    part = lambda c: F.sum(F.when(counts, F.col(c)) if counts is not None else F.col(c))
    return F.try_divide(part("level_sum"), part("levels"))


def store_report_and_hold(records: DataFrame, store: str, supported: tuple[int, ...] = SUPPORTED_VERSIONS) -> None:
    """Store the window sums of supported schema versions, and all other records unchanged for later."""
    routed = route_schema_versions(records, supported)
    routed.where("route = 'held'").select(*[f.name for f in HELD]).write.partitionBy("schema_version").parquet(f"{store}/held")
    window_sums(versioned_pollution_readings(routed, supported)).write.parquet(f"{store}/sums/replayed_version=0")


def replay_version(spark: SparkSession, store: str, version: int) -> None:
    """Add the held records of a schema version that is supported from now on to the stored report.

    Only that version's records are read. Its sums have a folder of their
    own, which a repeated replay replaces with the same sums.
    """
    held = spark.read.schema(HELD).parquet(f"{store}/held").where(F.col("schema_version") == version)
    window_sums(versioned_pollution_readings(held, (version,))).write.mode("overwrite").parquet(f"{store}/sums/replayed_version={version}")


def merged_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report with all replayed records, and how many readings of each window were replayed."""
    sums = spark.read.schema(f"{SUMS}, replayed_version int").parquet(f"{store}/sums")
    replayed = F.sum(F.when(F.col("replayed_version") > 0, F.col("readings")).otherwise(0))
    return sums.groupBy(*WINDOW_KEY).agg(mean_level().alias("pollution_level"), replayed.alias("replayed"))


# --- Windows that close ---

SLOT_SECONDS = 300
LATENESS_SECONDS = 300
_SLOT_SUMS = f"{SUMS}, slot long, newest long, batch_id long"


def slot_sums(readings: DataFrame) -> DataFrame:
    """Window sums per five-minute slot of ingestion (its start in epoch seconds), with the ``newest`` event time in them."""
    slot = F.floor(F.unix_micros("timestamp") / F.lit(SLOT_SECONDS * 1_000_000)) * SLOT_SECONDS
    timed = readings.where(F.col("event_time").isNotNull()).withColumn("slot", slot)
    return timed.groupBy("sensor_id", "pollution_type", F.window("event_time", REPORT_WINDOW, REPORT_SLIDE).alias("window"), "slot").agg(
        F.sum("level").alias("level_sum"), F.count("level").alias("levels"), F.count("*").alias("readings"), F.max(F.unix_seconds("event_time")).alias("newest")
    )


def closing_marks(progress: DataFrame) -> DataFrame:
    """For the end of each slot, ``closed_at``, the latest window end (``reach``) that is closed by then.

    ``progress`` has one row per slot, so the running maximum over all of them
    passes a few hundred rows per day, whatever the number of messages.
    """
    so_far = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return progress.select((F.max("newest").over(so_far) - LATENESS_SECONDS).alias("reach"), (F.col("slot") + SLOT_SECONDS).alias("closed_at"))


def with_closing_time(sums: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``closed_at``, the first mark that reaches the window's end, null if none does.

    The distinct window ends and the marks, both as few as the five-minute
    steps of the time span, are put in one order to find it.
    """
    ends = sums.select(F.unix_seconds("window.end").alias("reach"), F.lit(None).cast("long").alias("closed_at"), F.lit(1).alias("kind")).distinct()
    later = Window.orderBy(F.desc("reach"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    ordered = ends.union(marks.select("reach", "closed_at", F.lit(0))).withColumn("closed_at", F.min("closed_at").over(later))
    closing = ordered.where("kind = 1").select(F.col("reach").alias("window_end"), "closed_at")
    return sums.join(closing, F.unix_seconds("window.end") == F.col("window_end")).drop("window_end")


def close_windows(spark: SparkSession, work_dir: str, batch_id: int, last: bool = False) -> None:
    """Publish the windows that this micro-batch closes, and set its late readings aside.

    A mark counts once records from after it have come. ``last`` says that no
    more will, and publishes all windows that are left.
    """
    upto = lambda path, schema, b: read_if_present(spark, f"{work_dir}/{path}", schema).where(F.col("batch_id") <= b)
    progress = upto("progress", "slot long, newest long, batch_id long", batch_id)

    def marks(b: int) -> DataFrame:
        known = progress.where(F.col("batch_id") <= b).groupBy("slot").agg(F.max("newest").alias("newest"))
        return closing_marks(known).where(F.col("closed_at") <= (known.agg(F.max("slot")).first()[0] or 0))

    reach = lambda found: found.agg(F.max("reach")).first()[0]
    before = reach(marks(batch_id - 1)) or 0
    now = closing_marks(progress.groupBy("slot").agg(F.max("newest").alias("newest"))) if last else marks(batch_id)
    end, sums = F.unix_seconds("window.end"), upto("sums", _SLOT_SUMS, batch_id)
    closing = sums.where(end > before) if last else sums.where((end > before) & (end <= (reach(now) or 0)))
    in_time = F.col("closed_at").isNull() | (F.col("slot") < F.col("closed_at"))
    merged = [F.sum(c).alias(c) for c in ("level_sum", "levels", "readings")]
    with_closing_time(closing, now).where(in_time).groupBy(*WINDOW_KEY).agg(*merged).write.mode("overwrite").parquet(f"{work_dir}/published/batch_id={batch_id}")
    if not last:
        new = sums.where(F.col("batch_id") == batch_id)
        with_closing_time(new, now).where(~in_time).select(*WINDOW_KEY, "level_sum", "levels", "readings").write.mode("overwrite").parquet(f"{work_dir}/late/batch_id={batch_id}")


def corrected_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every published window with its level then, the late readings since, and its level with them."""
    read = lambda path: spark.read.schema(SUMS).parquet(f"{work_dir}/{path}")
    both = read("published").withColumn("late", F.lit(False)).union(read("late").withColumn("late", F.lit(True)))
    report = both.groupBy(*WINDOW_KEY).agg(
        mean_level(~F.col("late")).alias("published_level"),
        F.sum(F.when(F.col("late"), F.col("readings")).otherwise(0)).alias("late_readings"),
        mean_level().alias("pollution_level"),
    )
    progress = spark.read.parquet(f"{work_dir}/progress").groupBy("slot").agg(F.max("newest").alias("newest"))
    return with_closing_time(report, closing_marks(progress)).select(
        *WINDOW_KEY, F.timestamp_seconds("closed_at").alias("closed_at"), "published_level", "late_readings", "pollution_level"
    )
