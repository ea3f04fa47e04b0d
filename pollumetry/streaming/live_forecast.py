"""Forecasts of the next window's level, made by a saved model as results are published."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.functions.levels import is_finite
from pollumetry.operators.history import decode_results
from pollumetry.sources.tables import read_if_present
from pollumetry.sources.transport import read_stream
from pollumetry.streaming.sinks import start_value_sink

FEATURES = ["pollution_level", "day_sin", "day_cos", "is_p2"]

FORECAST = "partition int, offset bigint, sensor_id string, pollution_type string, forecast_for timestamp, forecast_level double"


def level_features(results: DataFrame) -> DataFrame:
    """What is known when a result is published: its level, the time of day at its window's end and the pollutant."""
    of_day = F.pmod(F.unix_seconds("window_end"), F.lit(86_400)) * (2 * math.pi / 86_400)
    return results.select("*", F.sin(of_day).alias("day_sin"), F.cos(of_day).alias("day_cos"), (F.col("pollution_type") == "P2").cast("double").alias("is_p2"))


def train_next_level(history: DataFrame, model_path: str) -> bool:
    """Fit a linear model of the level one window later and save it; false if the history has no finite level.

    ``history`` has one row per sensor, type and window. Its rows are paired
    with the window that starts where theirs ends. Without a single such pair
    the model learns to repeat the level.
    """
    known = history.where(F.col("sensor_id").isNotNull() & F.col("pollution_type").isNotNull() & is_finite(F.col("pollution_level")))
    later = known.select("sensor_id", "pollution_type", F.col("window_start").alias("window_end"), F.col("pollution_level").alias("next_level"))
    pairs = level_features(known.join(later, ["sensor_id", "pollution_type", "window_end"])).select(*FEATURES, "next_level").checkpoint()
    if pairs.isEmpty():
        pairs = level_features(known).select(*FEATURES, F.col("pollution_level").alias("next_level"))
        if pairs.isEmpty():
            return False
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="next_level", regParam=0.01)]
    Pipeline(stages=stages).fit(pairs).save(model_path)
    return True


def forecast_values(records: DataFrame, model: PipelineModel, since_us: int) -> DataFrame:
    """One JSON ``value`` per finite report record whose window starts at or after ``since_us``: the next window's level."""
    results = decode_results(records).select(
        "topic", "partition", "offset", "sensor_id", "pollution_type", "pollution_level",
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
    )
    wanted = results.where(
        (F.col("topic") == "report") & F.col("sensor_id").isNotNull() & F.col("pollution_type").isNotNull() & F.col("window_end").isNotNull()
        & is_finite(F.col("pollution_level")) & (F.unix_micros("window_start") >= since_us)
    )
    level = F.when(is_finite(F.col("prediction")), F.col("prediction")).otherwise(F.col("pollution_level"))
    forecast = model.transform(level_features(wanted)).select(
        "partition", "offset", "sensor_id", "pollution_type", F.unix_micros("window_end").alias("forecast_for_us"), level.alias("forecast_level")
    )
    return forecast.select(F.to_json(F.struct("*")).alias("value"))


def start_live_forecast(
    spark: SparkSession,
    source: str,
    model_path: str,
    work_dir: str,
    since_us: int,
    interval: str = "30 seconds",
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Load the saved model and publish a forecast to topic ``forecast`` for every result, in a micro-batch per ``interval``."""
    values = forecast_values(read_stream(spark, source, source_format, source_options), PipelineModel.load(model_path), since_us)
    return start_value_sink(
        values, "forecast", f"{work_dir}/checkpoint", "append", sink_path=f"{work_dir}/forecast", kafka_options=kafka_options, trigger={"processingTime": interval}
    )


def published_forecasts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The forecasts in the folder that stands for the topic."""
    told = FORECAST.replace("forecast_for timestamp", "forecast_for_us bigint")
    rows = read_if_present(spark, f"{work_dir}/forecast", "value string").select(F.from_json("value", told).alias("f")).select("f.*")
    return rows.select("partition", "offset", "sensor_id", "pollution_type", F.timestamp_micros("forecast_for_us").alias("forecast_for"), "forecast_level")
