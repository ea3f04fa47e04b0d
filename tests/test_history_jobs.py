"""Analyses started by critical alerts, and forecasts made as results arrive."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pollumetry.operators.history import decode_results, latest_results
from pollumetry.plans import streams
from pollumetry.plans.history import DEFAULT_CUTOFF_US, stored_history
from pollumetry.schemas import TRANSPORT
from pollumetry.sources.tables import RESULT_RECORDS, read_table
from pollumetry.streaming import critical
from pollumetry.streaming.live_forecast import train_next_level

DAY = dt.datetime(2024, 1, 1)


def result_records(spark, rows):
    """Records of the result topics, made up for the test, from (topic, seconds after midnight, level, window start in seconds)."""
    iso = lambda seconds: f"{DAY + dt.timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%S}.000Z"
    found = []
    for i, (topic, at, level, start) in enumerate(rows):
        value = json.dumps({"sensor_id": "1", "pollution_type": "P1", "pollution_level": level, "window": {"start": iso(start), "end": iso(start + 900)}})
        found.append((None, value.encode(), topic, 0, i, DAY + dt.timedelta(seconds=at), 0))
    return spark.createDataFrame(found, TRANSPORT)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Three hours of reports, every second one with an alert; the second hour has only one alert."""
    rows = [("report", 60 * i, float(i), 300 * i) for i in range(180)]
    rows += [("alert", 60 * i, float(i), 300 * i) for i in range(0, 180, 2) if not 61 < i < 120]
    table = result_records(spark, sorted(rows, key=lambda row: row[1]))
    folder = str(tmp_path_factory.mktemp("results"))
    for part in range(6):
        table.where(F.floor(F.minute("timestamp") / 30) + 2 * F.hour("timestamp") == part).coalesce(1).write.mode("append").parquet(folder)
    return table, folder


def expected_notices(table, limit):
    """From the rows themselves: the alert after the limit in each hour, and the distinct report windows up to it."""
    rows = sorted((r.timestamp, r.topic, r.value) for r in table.collect())
    found = {}
    for hour in {r[0].replace(minute=0, second=0) for r in rows}:
        alerts = [at for at, topic, _ in rows if topic == "alert" and at.replace(minute=0, second=0) == hour]
        if len(alerts) > limit:
            windows = {str(json.loads(value)["window"]) for at, topic, value in rows if topic == "report" and at <= alerts[limit]}
            found[hour] = (alerts[limit], len(windows))
    return found


@pytest.mark.parametrize("files", ["1", "3", "100"])
def test_one_analysis_per_critical_bucket_whatever_the_batches(spark, published, tmp_path, files):
    table, folder = published
    analysed = []

    def analyse(history, path):
        analysed.append(path)
        history.write.parquet(path)
        return 0.5

    for _ in range(2):
        critical.start_critical_analysis(
            spark, folder, str(tmp_path), analyse, bucket_seconds=3600, limit=10, source_options={"maxFilesPerTrigger": files}
        ).awaitTermination()
    rows = critical.notices(spark, str(tmp_path)).collect()
    assert {r.bucket_start: (r.triggered_at, r.history_rows) for r in rows} == expected_notices(table, 10)
    assert len(rows) == 2 and sorted(r.result_path for r in rows) == sorted(analysed)
    assert all(spark.read.parquet(r.result_path).count() == r.history_rows and r.test_error == 0.5 for r in rows)


def test_a_stop_between_result_and_notice_repeats_neither(spark, published, tmp_path):
    _, folder = published
    analysed, told = [], []

    def stop_at_first(notice):
        told.append(notice.bucket_start)
        if len(told) == 1:
            raise OSError("made up for the test")

    start = lambda: critical.start_critical_analysis(
        spark, folder, str(tmp_path), lambda history, path: analysed.append(path), stop_at_first, bucket_seconds=3600, limit=10
    )
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    assert critical.notices(spark, str(tmp_path)).count() == 0 and len(analysed) == 1
    start().awaitTermination()
    notices = critical.notices(spark, str(tmp_path)).collect()
    assert len(notices) == 2 == len(analysed) and {n.result_path for n in notices} == set(analysed)


def test_registered_analysis_saves_its_model(spark, tables_dir):
    from pyspark.ml import PipelineModel

    rows = streams.critical_alert_analysis(spark, tables_dir).collect()
    assert rows
    for row in rows:
        upto = read_table(spark, tables_dir, RESULT_RECORDS).where(F.col("timestamp") <= F.lit(row.triggered_at))
        assert row.history_rows == latest_results(decode_results(upto)).count()
        if row.test_error is not None:
            assert PipelineModel.load(f"{row.result_path}/model") and spark.read.parquet(f"{row.result_path}/scores").count() == 3


def test_live_forecasts_cover_every_later_result_and_beat_the_mean(spark, tables_dir):
    found = streams.live_forecast(spark, tables_dir).cache()
    results = decode_results(read_table(spark, tables_dir, RESULT_RECORDS)).where(
        "topic = 'report' and sensor_id is not null and pollution_type is not null and window is not null and abs(pollution_level) < double('inf')"
    ).where(F.unix_micros("window.start") >= DEFAULT_CUTOFF_US)
    same = found.join(results.select("partition", "offset", "sensor_id", "pollution_type", F.col("window.end").alias("forecast_for")), ["partition", "offset", "sensor_id", "pollution_type", "forecast_for"])
    assert same.count() == found.count() == results.count() > 0
    assert found.where("forecast_level is null or isnan(forecast_level) or abs(forecast_level) = double('inf')").isEmpty()
    history = stored_history(spark, tables_dir).where("abs(pollution_level) < double('inf')")
    mean = history.where(F.unix_micros("window_end") <= DEFAULT_CUTOFF_US).agg(F.avg("pollution_level")).first()[0]
    later = found.join(history.withColumnRenamed("window_start", "forecast_for"), ["sensor_id", "pollution_type", "forecast_for"])
    model, constant = later.agg(F.avg(F.abs(F.col("forecast_level") - F.col("pollution_level"))), F.avg(F.abs(F.lit(mean) - F.col("pollution_level")))).first()
    assert model < constant / 2


def test_forecasts_without_pairs_or_without_history(spark, tmp_path):
    history = latest_results(decode_results(result_records(spark, [("report", 0, 5.0, 0), ("report", 0, 9.0, 300), ("report", 0, None, 600)])))
    assert train_next_level(history, f"{tmp_path}/model") and not train_next_level(history.limit(0), f"{tmp_path}/none")
    assert not train_next_level(history.where("pollution_level is null"), f"{tmp_path}/none")


def test_inference_runs_at_an_interval(spark, tables_dir):
    reports = read_table(spark, tables_dir, RESULT_RECORDS).where("topic = 'report'").count()
    assert streams.batch_inference(spark, tables_dir).count() == reports
