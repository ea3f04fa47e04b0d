"""Round trips: keyed records, report JSON and JSON-array files."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from builders import measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators.history import decode_results
from pollumetry.operators.publish import keyed_records, read_json_array_files
from pollumetry.operators.readings import PARSED_COLUMNS, parse_measurements
from pollumetry.operators.windows import encode_report_json
from pollumetry.plans.reports import pollution_report
from pollumetry.sources.tables import SENSOR_MESSAGES, read_table


def test_keyed_records_parse_back_to_the_same_rows(spark, tables_dir):
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    keyed = keyed_records(table)
    again = keyed.select("key", "value", F.lit("t").alias("topic"), "partition", "offset",
                         F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    original = parse_measurements(table).where(F.col("measurement_id").isNotNull() | F.col("readings").isNotNull())
    assert_same_rows(spark_rows(parse_measurements(again)), spark_rows(original))
    bad_keys = keyed.join(parse_measurements(table), ["partition", "offset"]).where(
        ~F.col("key").cast("string").eqNullSafe(F.col("sensor_id")))
    assert bad_keys.count() == 0


def test_report_json_parses_back(spark, tables_dir):
    report = pollution_report(spark, tables_dir)
    encoded = encode_report_json(report)
    as_records = encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                F.lit("report").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = decode_results(as_records).select("sensor_id", "pollution_type", "pollution_level", "window")
    assert_same_rows(spark_rows(decoded), spark_rows(report), rel=0.0)
    nan_rows = [r for r in report.collect() if r.pollution_level is not None and math.isnan(r.pollution_level)]
    assert len([r for r in decoded.collect() if r.pollution_level is not None and math.isnan(r.pollution_level)]) == len(nan_rows)


def test_json_array_files_read_as_parsed_rows(spark, tables_dir):
    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    texts = table.select(F.col("value").cast("string").alias("t"), F.pmod(F.col("offset"), F.lit(3)).alias("g")).where(
        F.json_object_keys("t").isNotNull())
    folder = tempfile.mkdtemp(prefix="arrays-") + "/files"
    texts.groupBy("g").agg(F.concat(F.lit("[\n"), F.concat_ws(",\n", F.collect_list("t")), F.lit("\n]")).alias("value")) \
        .write.partitionBy("g").text(folder)
    got = read_json_array_files(spark, folder)
    expected = parse_measurements(table, keep=()).where(
        " OR ".join(f"{c} IS NOT NULL" for c in PARSED_COLUMNS))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_json_array_files_keep_readings_beside_odd_elements(spark, tmp_path):
    # Made up for the test: an element that is no object, and numbers where text is expected.
    odd = '{"id": 1, "location": {"latitude": 47.2860}, "sensordatavalues": ["x", {"id": 7, "value": 12.50, "value_type": "P1"}]}'
    texts = [odd, measurement(2, "2024-01-01 12:00:00"), '{"id": 3, "sensordatavalues": "none"}']
    (tmp_path / "a.json").write_text("[" + ", ".join(texts) + "]\n")
    (tmp_path / "b.json").write_text("[]")
    assert_same_rows(spark_rows(read_json_array_files(spark, str(tmp_path))), spark_rows(parse_measurements(records(spark, texts), keep=())))


def test_publish_and_read_topic_folder(spark, tables_dir):
    from pollumetry.sources.transport import publish, read_topic

    table = read_table(spark, tables_dir, SENSOR_MESSAGES)
    keyed = keyed_records(table)
    folder = tempfile.mkdtemp(prefix="topic-") + "/measurements"
    rows = keyed.select("key", "value", F.lit("measurements").alias("topic"), "partition", "offset",
                        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    publish(rows, folder)
    back = read_topic(spark, folder)
    assert back.count() == keyed.count()
    assert_same_rows(spark_rows(parse_measurements(back)), spark_rows(parse_measurements(rows)))
