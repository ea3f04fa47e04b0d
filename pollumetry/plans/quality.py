"""Data-quality jobs over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.operators import anomalies as N
from pollumetry.operators import corrections
from pollumetry.operators import quality as Q
from pollumetry.operators import readings as R
from pollumetry.operators.health import sensor_health
from pollumetry.operators.registry import MOVE_TOLERANCE, move_audit, moved_sensors, sensor_positions
from pollumetry.operators.windows import windowed_average
from pollumetry.plans.reports import messages
from pollumetry.session import scratch_path
from pollumetry.sources.tables import SENSOR_REGISTRY, read_table


def validate_measurements(
    spark: SparkSession, tables_dir: str, strict: bool = False, output_path: str | None = None
) -> DataFrame:
    """Status of every record, written once as a table partitioned by status, and read back.

    All records keep their transport columns in the table. Its ``valid``
    partition feeds the analytics (``accepted``), the others are the
    quarantine (``quarantine``), so neither has to validate again.
    """
    records = messages(spark, tables_dir)
    target = output_path or scratch_path(spark, "validation")
    Q.validate_measurements(records, strict, keep=records.columns).write.partitionBy("status").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "status")


def accepted(spark: SparkSession, validation_path: str) -> DataFrame:
    """Transport records that passed validation, ready for the report job (partition-pruned read)."""
    return spark.read.parquet(validation_path).where(F.col("status") == "valid").drop("status")


def quarantine(spark: SparkSession, validation_path: str) -> DataFrame:
    """Records set aside by validation, with their status (partition-pruned read)."""
    return spark.read.parquet(validation_path).where(F.col("status") != "valid")


def valid_records(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Transport records that pass validation, ready for the report job."""
    records = messages(spark, tables_dir)
    statuses = Q.validate_measurements(records, strict, keep=records.columns)
    return statuses.where(F.col("status") == "valid").drop("status")


def validated_report(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The pollution report over valid records only: the strict path of the report job."""
    return windowed_average(R.pollution_readings(valid_records(spark, tables_dir, strict), keep=()))


def measurement_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per sensor key, ingestion day and validation status, with their share."""
    statuses = Q.validate_measurements(messages(spark, tables_dir), keep=("key", "timestamp"))
    return Q.quality_summary(statuses)


def route_schema_version(
    spark: SparkSession, tables_dir: str, supported: tuple[int, ...] = Q.SUPPORTED_VERSIONS, output_path: str | None = None
) -> DataFrame:
    """Declared version and route per record; processed records are parsed, held ones set aside.

    ``records`` under the output folder has all records unchanged, partitioned
    by route: ``route=held`` is the side table. ``readings`` has the pollution
    readings of the processed ones, each version parsed with its own schema.
    """
    target = output_path or scratch_path(spark, "routing")
    Q.route_schema_versions(messages(spark, tables_dir), supported).write.partitionBy("route").parquet(f"{target}/records")
    routed = spark.read.parquet(f"{target}/records")
    Q.versioned_pollution_readings(routed.where(F.col("route") == "processed"), supported).write.parquet(f"{target}/readings")
    return routed.select("partition", "offset", "schema_version", "route")


def versioned_report(spark: SparkSession, tables_dir: str, supported: tuple[int, ...] = Q.SUPPORTED_VERSIONS) -> DataFrame:
    """The pollution report over processed records, each version read with its own schema."""
    routed = Q.route_schema_versions(messages(spark, tables_dir), supported)
    return windowed_average(Q.versioned_pollution_readings(routed, supported))


def held_record_replay(spark: SparkSession, tables_dir: str, version: int = 3, store: str | None = None) -> DataFrame:
    """The report over supported schema versions, with the held records of one more version merged in once it is supported."""
    target = store or scratch_path(spark, "versioned-report")
    corrections.store_report_and_hold(messages(spark, tables_dir), target)
    corrections.replay_version(spark, target, version)
    return corrections.merged_report(spark, target)


def report_by_resolved_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window report with each reading at its event time, or its ingestion time when that is missing."""
    readings = R.pollution_readings(messages(spark, tables_dir), keep=("timestamp",))
    resolved = readings.withColumn("event_time", F.coalesce("event_time", "timestamp"))
    return windowed_average(resolved)


def sensor_move_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: messages sent unregistered or from a location other than the registered one."""
    places = R.message_places(messages(spark, tables_dir))
    return move_audit(places, read_table(spark, tables_dir, SENSOR_REGISTRY))


def sensor_move_coordinates(spark: SparkSession, tables_dir: str, tolerance: float = MOVE_TOLERANCE) -> DataFrame:
    """Sensors that sent messages while unregistered or from elsewhere than registered, by location id or position."""
    parsed = R.parse_measurements(messages(spark, tables_dir), keep=())
    return moved_sensors(parsed, read_table(spark, tables_dir, SENSOR_REGISTRY), tolerance)


def schema_drift_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per declared version and set of top-level fields."""
    return Q.schema_drift_census(messages(spark, tables_dir))


def resolve_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A usable time per record and which clock it came from."""
    parsed = R.parse_message_keys(messages(spark, tables_dir), keep=("partition", "offset", "timestamp"))
    return Q.resolve_event_time(parsed)


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from event to ingestion per sensor and day."""
    parsed = R.parse_message_keys(messages(spark, tables_dir), keep=("timestamp",))
    return Q.ingestion_lag(parsed)


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health row per sending sensor.

    The messages are parsed once into narrow per-record facts, which are
    written to the checkpoint folder and feed the validity share, the
    silences and the window report behind the neighbour check.
    """
    facts = Q.message_facts(messages(spark, tables_dir)).checkpoint(eager=True)
    silences = N.silent_sensors(facts.select("sensor_id", "event_time"), N.SILENCE_GAP_SECONDS)
    readings = facts.select("sensor_id", "event_time", F.inline("levels"))
    report = windowed_average(readings)
    registry = read_table(spark, tables_dir, SENSOR_REGISTRY)
    anomalies = N.neighbour_anomalies(report, sensor_positions(registry))
    return sensor_health(facts.select("key", "status"), silences, anomalies, registry)
