"""Reports that count each message once, or only those that arrive after the first start."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from builders import BASE, measurement, records
from compare import assert_same_rows, spark_rows
from pollumetry.operators.readings import pollution_readings
from pollumetry.operators.windows import windowed_average
from pollumetry.sources.transport import read_stream_from_latest
from pollumetry.streaming import report_job
from pollumetry.streaming.sinks import batch_folder_writer
from test_streaming import sample_batches, write_batches

ONE_FILE = {"maxFilesPerTrigger": "1"}


def report(spark, values):
    return spark_rows(windowed_average(pollution_readings(records(spark, values), keep=())))


def odd_batches():
    """Batches with a missing sensor, levels that are no numbers, broken text and readings of long ago."""
    batches = sample_batches()
    batches[1] += [measurement(900, "2024-01-01 12:10:00", sensor=None), measurement(901, "2024-01-01 12:10:00", readings=[("P1", "n/a"), ("P2", "nan")]), '{"id": 1']
    batches[3] += [measurement(0, "2023-12-01 00:00:00", readings=[("P1", "7")]), measurement(902, None)]
    return batches


@pytest.mark.parametrize("copies", [1, 2])
def test_repeated_deliveries_and_a_batch_written_twice_change_nothing(spark, tmp_path, copies):
    batches = odd_batches()
    source = write_batches(spark, batches * copies)
    work = f"{tmp_path}/work"

    def breaking(path):
        write = batch_folder_writer(path)

        def write_and_fail(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 2:
                raise OSError("made up for the test")

        return write_and_fail

    report_job.stop_after_batches(report_job.start_report_once(spark, source, work, ONE_FILE), 1)
    with pytest.raises(StreamingQueryException):
        report_job.start_report_once(spark, source, work, ONE_FILE, folder_writer=breaking).awaitTermination()
    report_job.start_report_once(spark, source, work, ONE_FILE).awaitTermination()
    different = list(dict.fromkeys(value for batch in batches for value in batch))
    assert_same_rows(spark_rows(report_job.stored_report(spark, work)), report(spark, different))


def test_only_records_after_the_first_start_count(spark, tmp_path):
    batches, topic, work = odd_batches(), f"{tmp_path}/topic", f"{tmp_path}/work"
    offsets = [sum(map(len, batches[:i])) for i in range(len(batches))]
    started = BASE.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offsets[1])

    def arrive(batch):
        records(spark, batches[batch], offsets[batch]).write.mode("append").parquet(topic)

    arrive(0)
    report_job.start_report_from_latest(spark, topic, work, first_start=started).awaitTermination()
    assert report_job.stored_report(spark, work).count() == 0
    arrive(1)
    report_job.start_report_from_latest(spark, topic, work).awaitTermination()
    arrive(2)
    arrive(3)
    report_job.start_report_from_latest(spark, topic, work).awaitTermination()
    assert_same_rows(spark_rows(report_job.stored_report(spark, work)), report(spark, [v for batch in batches[1:] for v in batch]))


def test_first_start_is_now_unless_given(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    records(spark, [measurement(1, "2024-01-01 12:00:00")]).write.parquet(topic)
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    for _ in range(2):
        assert read_stream_from_latest(spark, topic, f"{tmp_path}/position").isStreaming
    stored = spark.read.parquet(f"{tmp_path}/position").collect()
    assert len(stored) == 1 and before <= stored[0].started_us / 1e6 <= dt.datetime.now(dt.timezone.utc).timestamp()
