"""The number of parts a stream keeps its state in, chosen by the size of its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pollumetry.sources.transport import read_topic

# Records whose windows one part of the state holds, about: a task keeps those of its part in memory.
RECORDS_PER_PART = 200_000
# The setting belongs to the session: one start at a time may change it.
_starting = Lock()


def state_parts(records: int, least: int) -> int:
    """Parts of the state for a topic with so many records, but not fewer than ``least``."""
    return max(least, -(-records // RECORDS_PER_PART))


@contextmanager
def state_sized_for(spark: SparkSession, source: str, fmt: str = "parquet") -> Iterator[None]:
    """Queries first started inside keep their state in more parts the more records ``source`` holds by then.

    A query keeps that number for as long as its checkpoint is used. It never
    falls below ``spark.sql.shuffle.partitions``, which alone decides for a
    Kafka topic: set it for the windows that the query will keep.
    """
    if fmt == "kafka":
        yield
        return
    try:
        records = read_topic(spark, source, fmt).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        records = 0
    with _starting:
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_parts(records, int(before))))
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
