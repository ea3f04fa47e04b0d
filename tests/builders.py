"""Small transport tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from pollumetry.schemas import TRANSPORT

BASE = dt.datetime(2024, 1, 1, 12, 0, 0)


def measurement(mid, ts, sensor=1, readings=(("P1", "90"),), **extra) -> str:
    """JSON text of one measurement; ``readings`` are (type, value) pairs."""
    body = {
        "id": mid,
        "timestamp": ts,
        "location": {"id": 7, "latitude": "48.10", "longitude": "9.20", "altitude": "300.0", "country": "DE",
                     "exact_location": False, "indoor": False},
        "sensor": {"id": sensor, "pin": "1", "sensor_type": {"id": 1, "name": "dust", "manufacturer": "example"}},
        "sensordatavalues": [{"id": f"{mid}-{i}", "value": v, "value_type": t} for i, (t, v) in enumerate(readings)],
    }
    if sensor is None:
        del body["sensor"]
    body.update(extra)
    return json.dumps(body)


def records(spark: SparkSession, values: list, start_offset: int = 0) -> DataFrame:
    """Transport records for message texts (or (key, text) pairs), one partition, increasing offsets."""
    rows = []
    for i, v in enumerate(values):
        key, text = v if isinstance(v, tuple) else (None, v)
        rows.append(
            (
                None if key is None else str(key).encode(),
                None if text is None else text.encode(),
                "airq-measurements",
                0,
                start_offset + i,
                BASE + dt.timedelta(seconds=start_offset + i),
                0,
            )
        )
    return spark.createDataFrame(rows, TRANSPORT)
