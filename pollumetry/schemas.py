"""Fixed schemas of the measurement messages, reports and stored telemetry.

Measurement fields that carry numbers as text (ids, coordinates, reading
values) are declared as strings: a JSON number in such a field is kept as its
decimal text, so a new producer that sends numbers needs no schema change.
The event timestamp is read as text and parsed separately, which keeps the
parse independent of the session time zone and of the JSON reader's
timestamp fallbacks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the column that receives the raw text of records that did not parse cleanly.
CORRUPT_FIELD = "_corrupt_record"

# Wall-clock format of the measurement event time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Top-level fields a message may have under strict validation: those of the schema and the unused sampling rate.
MEASUREMENT_FIELDS = ("id", "timestamp", "location", "sensor", "sensordatavalues", "sampling_rate")

SENSOR_TYPE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

SENSOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("pin", T.StringType()),
        T.StructField("sensor_type", SENSOR_TYPE),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("altitude", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("exact_location", T.BooleanType()),
        T.StructField("indoor", T.BooleanType()),
    ]
)

READING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
    ]
)

READINGS = T.ArrayType(READING)

MEASUREMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("sensor", SENSOR),
        T.StructField("sensordatavalues", READINGS),
    ]
)

# Narrow schema for the report path: only what the windowed average needs,
# so the parser skips location and sensor-type subtrees.
MEASUREMENT_READINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sensor", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("sensordatavalues", READINGS),
    ]
)

# Narrowest schema: what identifies a message in time and by sensor.
MEASUREMENT_KEYS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sensor", T.StructType([T.StructField("id", T.StringType())])),
    ]
)

# Where a message says it was sent from: sensor id, time and location id.
MEASUREMENT_PLACE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StructType([T.StructField("id", T.IntegerType())])),
        T.StructField("sensor", T.StructType([T.StructField("id", T.StringType())])),
    ]
)

# What was measured where and when, whichever sensor did it.
PLACE_READINGS = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StructType([T.StructField("id", T.IntegerType())])),
        T.StructField("sensordatavalues", READINGS),
    ]
)

# Every field as text: used by validation, where a field only has to be present.
MEASUREMENT_PRESENCE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("sensor", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("sensordatavalues", T.ArrayType(READING)),
    ]
)

WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Report record as published on the result topics (window bounds as ISO text).
REPORT_JSON = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("pollution_type", T.StringType()),
        T.StructField("pollution_level", T.DoubleType()),
        T.StructField(
            "window",
            T.StructType(
                [T.StructField("start", T.StringType()), T.StructField("end", T.StringType())]
            ),
        ),
    ]
)

# Columns of a transport record (the Kafka source layout).
TRANSPORT = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored streaming telemetry: progress documents and idle documents in one table.
TELEMETRY = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("runId", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("inputRowsPerSecond", T.DoubleType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField("durationMs", T.MapType(T.StringType(), T.LongType())),
        T.StructField("batchDuration", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)

# One benchmark summary row per load configuration and run.
SUMMARY = T.StructType(
    [
        T.StructField("n_sensors", T.IntegerType()),
        T.StructField("msg_p_s", T.IntegerType()),
        T.StructField("p_extra", T.DoubleType()),
        T.StructField("p_missing", T.DoubleType()),
        T.StructField("p_wrong", T.DoubleType()),
        T.StructField("avg_ips", T.DoubleType()),
        T.StructField("avg_ops", T.DoubleType()),
        T.StructField("avg_batch_duration", T.DoubleType()),
        T.StructField("runId", T.StringType()),
    ]
)

SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY.fields)


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """Return ``schema`` plus the corrupt-record column used to detect bad JSON."""
    return T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])
