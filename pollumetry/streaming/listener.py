"""Recording streaming query events as telemetry rows, each stored as it happens.

The listener runs on the Spark driver and appends every event (one per
micro-batch or lifecycle change) to the telemetry store before it takes the
next, so a crash loses no earlier row and none pile up in memory. Register it
before starting queries so that their start events are not missed. Termination
rows carry the time they were seen, so a run's duration is the gap between its
start and termination rows.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from pollumetry.sources.telemetry import append_telemetry

EVENT_SCHEMA = (
    "doc_id string, runId string, timestamp string, numInputRows bigint, inputRowsPerSecond double, "
    "processedRowsPerSecond double, durationMs map<string,bigint>, batchDuration bigint, state string"
)


def _doc_id() -> str:
    return uuid.uuid4().hex[:24]


def _now_iso() -> str:
    """The driver's current time as ISO-8601 UTC text with milliseconds."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


class TelemetryListener(StreamingQueryListener):
    """Append progress, idle, start, stop and failure events to the telemetry store at ``store_path``.

    ``terminated`` holds the run ids whose last event is in the store.
    """

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        super().__init__()
        self._spark = spark
        self._store_path = store_path
        self.terminated: set[str] = set()

    def _add(self, row: tuple) -> None:
        append_telemetry(self._spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1), self._store_path)

    def onQueryStarted(self, event) -> None:
        self._add((_doc_id(), str(event.runId), event.timestamp, None, None, None, None, None, "started"))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._add(
            (
                _doc_id(), str(p.runId), p.timestamp, int(p.numInputRows),
                float(p.inputRowsPerSecond), float(p.processedRowsPerSecond),
                {k: int(v) for k, v in (p.durationMs or {}).items()}, int(p.batchDuration), None,
            )
        )

    def onQueryIdle(self, event) -> None:
        self._add((_doc_id(), str(event.id), event.timestamp, None, None, None, None, None, "idle"))

    def onQueryTerminated(self, event) -> None:
        state = "failed" if event.exception else "terminated"
        self._add((_doc_id(), str(event.runId), _now_iso(), None, None, None, None, None, state))
        self.terminated.add(str(event.runId))
