"""Forecasting pollution levels from the prepared history with Spark MLlib.

Features of a grid point are the three previous levels of its series, the
hour of day and the pollutant; the label is the level. Lags look only
backwards, and the split is by time, so nothing from the test period leaks
into training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollumetry.plans.history import DEFAULT_CUTOFF_US, stored_history, prepare_history
from pollumetry.session import scratch_path
from pollumetry.sources.tables import SENSOR_REGISTRY, read_table

LAGS = 3
SCORE_SCHEMA = "metric string, value double, rows bigint"
FEATURES = [f"lag_{i}" for i in range(1, LAGS + 1)] + ["hour", "is_p2"]


def forecast_features(prepared: DataFrame) -> DataFrame:
    """Lagged levels, UTC hour of day and pollutant flag per grid point; rows without full lags dropped."""
    w = Window.partitionBy("sensor_id", "pollution_type").orderBy("window_start")
    out = prepared
    for i in range(1, LAGS + 1):
        out = out.withColumn(f"lag_{i}", F.lag("level", i).over(w))
    utc_hour = F.floor(F.pmod(F.unix_seconds("window_start"), F.lit(86_400)) / F.lit(3600))
    out = out.withColumn("hour", utc_hour.cast("double")).withColumn(
        "is_p2", (F.col("pollution_type") == "P2").cast("double")
    )
    return out.where(F.col("lag_3").isNotNull())


def split_by_time(features: DataFrame, cutoff_us: int = DEFAULT_CUTOFF_US) -> tuple[DataFrame, DataFrame]:
    """Windows that end by the cutoff for training, those that start at or after it for testing; none that cross it."""
    cutoff = F.timestamp_micros(F.lit(cutoff_us))
    ends = F.col("window_start") + F.expr("interval 15 minutes")
    return features.where(ends <= cutoff), features.where(F.col("window_start") >= cutoff)


def fit_forecast(train: DataFrame) -> PipelineModel:
    """Fit a linear model of the level on the features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip"),
            LinearRegression(featuresCol="features", labelCol="level", predictionCol="prediction", regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def evaluate_forecast(spark: SparkSession, model: PipelineModel, test: DataFrame) -> DataFrame:
    """RMSE, MAE and R2 of the model on ``test``, one row per metric."""
    scored = model.transform(test).cache()
    try:
        rows = scored.count()
        metrics = []
        for name in ("rmse", "mae", "r2"):
            value = (
                RegressionEvaluator(labelCol="level", predictionCol="prediction", metricName=name).evaluate(scored)
                if rows
                else None
            )
            metrics.append((name, float(value) if value is not None else None, rows))
    finally:
        scored.unpersist()
    return spark.createDataFrame(metrics, SCORE_SCHEMA)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the prepared history, written to the checkpoint folder once.

    Fitting and scoring pass over the features several times; without the
    checkpoint every pass would recompute the whole history preparation.
    """
    prepared = prepare_history(stored_history(spark, tables_dir), read_table(spark, tables_dir, SENSOR_REGISTRY))
    return forecast_features(prepared).checkpoint(eager=True)


def train_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the model on the training period, save it, and describe it (one row)."""
    train, _ = split_by_time(_features(spark, tables_dir))
    model = fit_forecast(train)
    target = model_path or scratch_path(spark, "forecast-model")
    model.write().overwrite().save(target)
    lr = model.stages[-1]
    summary = [(target, list(FEATURES), [float(c) for c in lr.coefficients], float(lr.intercept), int(lr.summary.totalIterations), float(lr.summary.rootMeanSquaredError))]
    return spark.createDataFrame(
        summary,
        "model_path string, features array<string>, coefficients array<double>, intercept double, iterations int, train_rmse double",
    )


def score_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None, scores_path: str | None = None) -> DataFrame:
    """Apply the saved model (fitted first when no path is given) to the test period; save the scores."""
    features = _features(spark, tables_dir)
    train, test = split_by_time(features)
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = fit_forecast(train)
        model.write().overwrite().save(scratch_path(spark, "forecast-model"))
    scores = evaluate_forecast(spark, model, test)
    target = scores_path or scratch_path(spark, "forecast-scores")
    scores.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def analyse_history(spark: SparkSession, history: DataFrame, registry: DataFrame, output_dir: str, cutoff_us: int | None = None) -> float | None:
    """Prepare a history, split, train, score, and save features, model and scores under ``output_dir``.

    Without a cutoff the last fifth of the history's time span is the test
    period. Returns the root mean squared error there, null (and no model or
    scores) if either period has no rows.
    """
    forecast_features(prepare_history(history, registry)).write.mode("overwrite").parquet(f"{output_dir}/features")
    stored = spark.read.parquet(f"{output_dir}/features")
    if cutoff_us is None:
        first, last = stored.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))).first()
        cutoff_us = last - (last - first) // 5 if first is not None else 0
    train, test = split_by_time(stored, cutoff_us)
    if train.isEmpty() or test.isEmpty():
        return None
    fit_forecast(train).write().overwrite().save(f"{output_dir}/model")
    scores = evaluate_forecast(spark, PipelineModel.load(f"{output_dir}/model"), test)
    scores.write.mode("overwrite").parquet(f"{output_dir}/scores")
    return spark.read.parquet(f"{output_dir}/scores").where("metric = 'rmse'").first().value


def forecast_workflow(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare history, split, train, score, and save model and scores under one folder."""
    base = output_dir or scratch_path(spark, "forecast")
    error = analyse_history(spark, stored_history(spark, tables_dir), read_table(spark, tables_dir, SENSOR_REGISTRY), base, DEFAULT_CUTOFF_US)
    if error is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.parquet(f"{base}/scores")
