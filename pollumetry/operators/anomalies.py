"""Sensor behaviour: spikes, silences, neighbour disagreement and late arrivals.

Per-sensor ordered scans are split into time chunks so that one very
active sensor never has to be sorted whole in a single task. Each chunk is
processed with an ordinary window; what a chunk needs from before its start
(the last few readings, or the last time seen) comes from a small
per-chunk summary table joined back on (key, chunk).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollumetry.functions.geo import chord, unit_vector

# Defaults of the spike detector: compare with the mean of the 10 previous readings, flag above twice that.
SPIKE_HISTORY = 10
SPIKE_FACTOR = 2.0

# A sensor is silent after 30 minutes without a message.
SILENCE_GAP_SECONDS = 1800

# Neighbour check: sensors within 25 km, at least 2 of them, disagreement above 25.
NEIGHBOUR_RADIUS_KM = 25.0
NEIGHBOUR_MIN = 2
NEIGHBOUR_LIMIT = 25.0
# Pairs of sensors whose distance is measured at a time.
PAIRS_AT_ONCE = 1_000_000

# Allowed lateness behind the newest event time seen.
LATENESS_SECONDS = 300


def _chunk(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def trend_spikes(
    readings: DataFrame,
    n: int = SPIKE_HISTORY,
    factor: float = SPIKE_FACTOR,
    chunk_seconds: int = 300,
) -> DataFrame:
    """Readings whose level exceeds ``factor`` times the mean of the ``n`` preceding readings.

    Input: readings with ``partition, offset, reading_index, sensor_id,
    pollution_type, event_time, level``. Only rows with sensor, event time and
    a finite level take part. Order within a (sensor, type) series is event
    time, then partition, offset and reading index.

    Each series is cut into event-time chunks (5 minutes by default, so even
    a sensor sending a third of all messages sorts only minutes of readings
    per task). Inside a chunk a sliding window gives the sum and count of up
    to ``n`` preceding readings. The
    first rows of a chunk also need the last readings before it: every chunk
    contributes its last ``n`` levels ("tail"), a window over the tails
    collects, for each chunk end, the ``n`` newest levels so far, and the
    chunk after it takes that list as its halo. A busy series has at most
    ``n`` tail rows per chunk; a quiet one has few rows to begin with.
    """
    key = ["sensor_id", "pollution_type"]
    order = ["event_time", "partition", "offset", "reading_index"]
    rows = readings.where(
        F.col("sensor_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("level").isNotNull()
        & ~F.isnan("level")
        & (F.abs("level") < F.lit(float("inf")))
    ).withColumn("chunk", _chunk("event_time", chunk_seconds)).checkpoint(eager=True)

    in_chunk = Window.partitionBy(*key, "chunk").orderBy(*order)
    whole_chunk = Window.partitionBy(*key, "chunk")
    prev_n = in_chunk.rowsBetween(-n, -1)
    ranked = (
        rows.withColumn("pos", F.row_number().over(in_chunk))
        .withColumn("chunk_rows", F.count(F.lit(1)).over(whole_chunk))
        .withColumn("in_sum", F.sum("level").over(prev_n))
        .withColumn("in_cnt", F.count("level").over(prev_n))
    )

    tails = ranked.where(F.col("pos") > F.col("chunk_rows") - F.lit(n))
    over_tails = Window.partitionBy(*key).orderBy("chunk", *order).rowsBetween(-(n - 1), 0)
    chunk_ends = (
        tails.withColumn("last_levels", F.collect_list("level").over(over_tails))
        .where(F.col("pos") == F.col("chunk_rows"))
        .select(*key, "chunk", "last_levels")
    )
    halos = chunk_ends.withColumn(
        "halo", F.lag("last_levels").over(Window.partitionBy(*key).orderBy("chunk"))
    ).select(*key, "chunk", "halo")

    joined = ranked.join(halos, key + ["chunk"], "left")
    need = F.lit(n) - F.col("in_cnt")
    halo = F.coalesce(F.col("halo"), F.array().cast("array<double>"))
    take = F.least(need, F.size(halo))
    halo_part = F.when(
        take > 0, F.slice(halo, F.size(halo) - take + F.lit(1), take)
    ).otherwise(F.array().cast("array<double>"))
    halo_sum = F.aggregate(halo_part, F.lit(0.0), lambda acc, x: acc + x)
    total_cnt = F.col("in_cnt") + F.size(halo_part)
    total_sum = F.coalesce(F.col("in_sum"), F.lit(0.0)) + halo_sum
    scored = joined.withColumn(
        "recent_mean", F.when(total_cnt > 0, total_sum / total_cnt.cast("double"))
    )
    return scored.where(
        F.col("recent_mean").isNotNull() & (F.col("level") > F.lit(factor) * F.col("recent_mean"))
    ).select("partition", "offset", "reading_index", "sensor_id", "pollution_type", "event_time", "level", "recent_mean")


def silent_sensors(
    messages: DataFrame, gap_seconds: int = SILENCE_GAP_SECONDS, chunk_seconds: int = 86400
) -> DataFrame:
    """Periods longer than ``gap_seconds`` in which a sensor sent nothing.

    Input: parsed messages with ``sensor_id`` and ``event_time``. Each pair
    of consecutive distinct times more than the gap apart gives a row; a
    sensor whose last time lies more than the gap before the newest time of
    all sensors gives a row with ``silent_until`` null.

    Times are shuffled once and scanned per (sensor, day). Only the first and
    last of a day and those after a gap are written to the checkpoint folder,
    where three steps read them; gaps that cross a day boundary come from the
    per-day first/last table.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    longer = (F.unix_micros("event_time") - F.unix_micros("prev")) > gap
    w = Window.partitionBy("sensor_id", "chunk").orderBy("event_time")
    times = (
        messages.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .select("sensor_id", "event_time", _chunk("event_time", chunk_seconds).alias("chunk"))
        .select("*", F.lag("event_time").over(w).alias("prev"), F.lead("event_time").over(w).alias("next"))
        .where(F.col("prev").isNull() | F.col("next").isNull() | longer)
        .checkpoint(eager=True)
    )

    def seconds(later, earlier):
        return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")

    inner = times.where(longer).select(
        "sensor_id",
        F.col("prev").alias("silent_from"),
        F.col("event_time").alias("silent_until"),
    )
    bounds = times.groupBy("sensor_id", "chunk").agg(
        F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t")
    )
    wc = Window.partitionBy("sensor_id").orderBy("chunk")
    across = (
        bounds.withColumn("prev_last", F.lag("last_t").over(wc))
        .where(F.col("prev_last").isNotNull() & ((F.unix_micros("first_t") - F.unix_micros("prev_last")) > gap))
        .select(
            "sensor_id",
            F.col("prev_last").alias("silent_from"),
            F.col("first_t").alias("silent_until"),
        )
    )
    gaps = inner.unionByName(across).withColumn("gap_s", seconds(F.col("silent_until"), F.col("silent_from")))

    # The newest time over all sensors is one scalar of the small per-day table.
    end_us = bounds.agg(F.max(F.unix_micros("last_t"))).first()[0]
    if end_us is None:
        return gaps
    end = F.timestamp_micros(F.lit(end_us))
    last = bounds.groupBy("sensor_id").agg(F.max("last_t").alias("silent_from"))
    trailing = last.where((F.unix_micros(end) - F.unix_micros("silent_from")) > gap).select(
        "sensor_id",
        "silent_from",
        F.lit(None).cast("timestamp").alias("silent_until"),
        seconds(end, F.col("silent_from")).alias("gap_s"),
    )
    return gaps.unionByName(trailing)


def late_arrivals(
    spark: SparkSession,
    records: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    ranges: int | None = None,
) -> DataFrame:
    """Records whose event time is older than the newest earlier event time minus the lateness.

    Input: ``partition, offset, timestamp`` (ingestion) plus parsed
    ``sensor_id`` and ``event_time``. The arrival order is (timestamp,
    partition, offset) over the whole table, so the running maximum is a
    prefix scan over a total order. It runs distributed: the rows are
    range-partitioned on the order (balanced by sampling, so no hot key can
    pile up), the ranges are written to the checkpoint folder (their
    numbering must not change if a task is recomputed), each range takes its
    in-range running maximum with a window, and the maxima of all earlier
    ranges arrive through a table with one row per range.
    """
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["ingested_at", "partition", "offset"]
    base = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ingested_at"),
        "sensor_id",
        "event_time",
    )
    ranged = (
        base.repartitionByRange(n, *order)
        .withColumn("range_id", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("seen_max", F.max("event_time").over(w))
    range_max = ranged.groupBy("range_id").agg(F.max("event_time").alias("range_max"))
    carry = range_max.select(
        "range_id",
        F.max("range_max")
        .over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry_max"),
    )
    # ``carry`` has one row per range: its size is bounded by ``n``.
    marked = scanned.join(F.broadcast(carry), "range_id", "left").withColumn(
        "mark_us",
        F.greatest(F.unix_micros("seen_max"), F.unix_micros("carry_max")) - F.lit(lateness_seconds * 1_000_000),
    )
    event_us = F.unix_micros("event_time")
    late = marked.where(event_us.isNotNull() & F.col("mark_us").isNotNull() & (event_us < F.col("mark_us")))
    return late.select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "ingested_at",
        F.floor((F.col("mark_us") - event_us) / F.lit(1_000_000)).cast("long").alias("behind_s"),
    )


def neighbours_disagreeing(rows: pa.Table, radius_km: float, min_neighbours: int, limit: float) -> pa.Table:
    """The report rows of some windows of one pollutant that lie more than ``limit`` from their neighbours' median.

    Rows are ordered by window and by the height of their place over the
    equator's plane. Those within the radius differ little in it, so each row
    is only measured against a short run, ``PAIRS_AT_ONCE`` pairs at a time.
    """
    level, reach = rows["pollution_level"].to_numpy(), chord(radius_km)
    sensor = pc.dictionary_encode(rows["sensor_id"]).combine_chunks().indices.to_numpy()
    window = np.unique(pc.struct_field(rows["window"], "start").cast(pa.int64()).to_numpy(), return_inverse=True)[1]
    x, y, z = unit_vector(rows["latitude"].to_numpy(), rows["longitude"].to_numpy())
    height = z + 8.0 * window  # Heights differ by at most 2 within a window.
    order = np.argsort(height, kind="stable")
    level, sensor, x, y, z, height = (c[order] for c in (level, sensor, x, y, z, height))
    first = np.searchsorted(height, height - reach - 1e-8, "left")
    count = np.searchsorted(height, height + reach + 1e-8, "right") - first
    by_level = np.argsort(level)
    rank = np.empty(len(level), np.int64)
    rank[by_level] = np.arange(len(level))
    median, neighbours = np.zeros(len(level)), np.zeros(len(level), np.int32)
    part_of = (np.cumsum(count) - count) // PAIRS_AT_ONCE
    for part in np.split(np.arange(len(level)), np.flatnonzero(np.diff(part_of)) + 1):
        n = count[part]
        row = np.repeat(part, n)
        other = np.arange(len(row)) + np.repeat(first[part] - np.cumsum(n) + n, n)
        apart = (x[row] - x[other]) ** 2 + (y[row] - y[other]) ** 2 + (z[row] - z[other]) ** 2
        near = (sensor[row] != sensor[other]) & (apart <= reach**2)
        # Sorted by row, then by level.
        pairs = np.sort(row[near] * len(level) + rank[other[near]])
        n = np.bincount(row[near] - part[0], minlength=len(part))
        start, some = np.cumsum(n) - n, n > 0
        middle = [level[by_level[pairs[(start + k)[some]] % len(level)]] for k in ((n - 1) // 2, n // 2)]
        median[part[some]] = 0.5 * middle[0] + 0.5 * middle[1]
        neighbours[part] = n
    odd = np.flatnonzero((neighbours >= max(min_neighbours, 1)) & (np.abs(level - median) > limit))
    found = rows.select(["sensor_id", "pollution_type", "window", "pollution_level"]).take(order[odd])
    return found.append_column("neighbour_median", pa.array(median[odd])).append_column("neighbours", pa.array(neighbours[odd]))


def neighbour_anomalies(
    report: DataFrame,
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = NEIGHBOUR_MIN,
    limit: float = NEIGHBOUR_LIMIT,
) -> DataFrame:
    """Report rows whose level differs by more than ``limit`` from the median of nearby sensors.

    Neighbours are other positioned sensors within ``radius_km`` with a
    finite level for the same pollutant and window. The rows of an hour's
    windows meet in one group, which holds a few rows per sensor, so every
    report row is shuffled once, however many neighbours it has.
    """
    placed = report.where(
        F.col("pollution_type").isNotNull()
        & F.col("window").isNotNull()
        & F.col("pollution_level").isNotNull()
        & ~F.isnan("pollution_level")
        & (F.abs("pollution_level") < F.lit(float("inf")))
    ).join(positions, "sensor_id").select("sensor_id", "pollution_type", "window", "pollution_level", "latitude", "longitude")

    def disagreeing(rows: pa.Table) -> pa.Table:
        return neighbours_disagreeing(rows, radius_km, min_neighbours, limit)

    found = placed.select(
        "sensor_id", "pollution_type", "window", "pollution_level", F.lit(0.0).alias("neighbour_median"), F.lit(0).alias("neighbours")
    )
    return placed.groupBy("pollution_type", F.date_trunc("hour", F.col("window.start"))).applyInArrow(disagreeing, found.schema)
