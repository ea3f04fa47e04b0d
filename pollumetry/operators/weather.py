"""How dust levels go with the weather measured at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollumetry.functions.json import parse_json_object
from pollumetry.functions.levels import float_level, is_finite
from pollumetry.functions.time import parse_event_time, utc_floor
from pollumetry.operators.readings import POLLUTANT_TYPES, WEATHER_TYPES
from pollumetry.schemas import PLACE_READINGS

# Hours in which both must have been measured before a correlation is given.
LEAST_HOURS = 3


def hourly_means(records: DataFrame) -> DataFrame:
    """One row per location and UTC hour, with the mean of each pollutant and weather value as a column.

    A place that sends a large part of all messages is spread over its hours,
    and each task adds up its own readings before the shuffle.
    """
    m, types = F.col("_m"), POLLUTANT_TYPES + WEATHER_TYPES
    parsed = parse_json_object(records.select(F.col("value").cast("string").alias("_text")), "_text", PLACE_READINGS, "_m")
    rows = parsed.select(
        m["location"]["id"].alias("location_id"), utc_floor(parse_event_time(m["timestamp"]), 3600).alias("hour"), F.explode(m["sensordatavalues"]).alias("reading")
    ).select("location_id", "hour", F.col("reading.value_type").alias("value_type"), float_level(F.col("reading.value")).alias("value"))
    known = rows.where(F.col("location_id").isNotNull() & F.col("hour").isNotNull() & F.col("value_type").isin(list(types)) & is_finite(F.col("value")))
    return known.groupBy("location_id", "hour").agg(*[F.avg(F.when(F.col("value_type") == kind, F.col("value"))).alias(kind) for kind in types])


def weather_correlation(hours: DataFrame, min_hours: int = LEAST_HOURS) -> DataFrame:
    """Pearson's coefficient of hourly dust and weather means per location, pollutant and weather type.

    Only hours with both values count, and pairs with fewer than ``min_hours``
    of them are left out. The coefficient is null if either side never changes.
    """
    pairs = F.array(*[
        F.struct(F.lit(dust).alias("pollution_type"), F.lit(weather).alias("weather_type"), F.col(dust).alias("x"), F.col(weather).alias("y"))
        for dust in POLLUTANT_TYPES for weather in WEATHER_TYPES
    ])
    paired = hours.select("location_id", F.inline(F.filter(pairs, lambda p: p["x"].isNotNull() & p["y"].isNotNull())))
    changes = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))  # ``corr`` fails on a constant side.
    correlation = F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)))
    found = paired.groupBy("location_id", "pollution_type", "weather_type").agg(F.count("*").alias("hours"), correlation.alias("correlation"))
    return found.where(F.col("hours") >= min_hours)
