"""The forecast: time split without leakage, and held-out accuracy above a naive baseline."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pollumetry.plans import forecast as FC
from pollumetry.plans.history import prepare_history, stored_history
from pollumetry.sources.tables import SENSOR_REGISTRY, read_table


def test_model_beats_the_training_mean_on_held_out_windows(spark, tables_dir):
    prepared = prepare_history(stored_history(spark, tables_dir), read_table(spark, tables_dir, SENSOR_REGISTRY))
    features = FC.forecast_features(prepared).cache()
    train, test = FC.split_by_time(features)
    assert train.agg(F.max("window_start")).first()[0] < test.agg(F.min("window_start")).first()[0]
    model = FC.fit_forecast(train)
    scores = {r.metric: r.value for r in FC.evaluate_forecast(spark, model, test).collect()}
    mean = train.agg(F.avg("level")).first()[0]
    baseline = math.sqrt(test.agg(F.avg((F.col("level") - F.lit(mean)) ** 2)).first()[0])
    features.unpersist()
    assert scores["rmse"] < baseline
    assert scores["r2"] > 0
