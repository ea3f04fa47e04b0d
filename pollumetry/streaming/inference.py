"""Scoring published results in micro-batches with a caller's prediction function."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollumetry.operators.history import decode_results
from pollumetry.sources.transport import read_stream

PREDICTION_SCHEMA = (
    "topic string, partition int, offset bigint, sensor_id string, pollution_type string, "
    "window_start timestamp, pollution_level double, predicted_level double"
)

Predictor = Callable[[pd.DataFrame], pd.Series]


def persistence_forecast(batch: pd.DataFrame) -> pd.Series:
    """The simplest forecast: the next level equals the current one."""
    return batch["pollution_level"]


def predictions(results: DataFrame, predict: Predictor) -> DataFrame:
    """Apply ``predict`` to Arrow batches of decoded report records (``mapInPandas``)."""
    flat = results.where(F.col("topic") == "report").select(
        "topic", "partition", "offset", "sensor_id", "pollution_type",
        F.col("window.start").alias("window_start"), "pollution_level",
    )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf.copy()
            out["predicted_level"] = pd.Series(predict(pdf), index=pdf.index).astype("float64")
            yield out

    return flat.mapInPandas(score, PREDICTION_SCHEMA)


def start_batch_inference(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint: str,
    predict: Predictor = persistence_forecast,
    interval: str | None = "30 seconds",
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Read result records as a stream and publish predictions every ``interval``.

    ``interval=None`` processes what is available and stops.
    """
    stream = decode_results(read_stream(spark, source, options=source_options))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        predictions(stream, predict)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink_path)
    )
