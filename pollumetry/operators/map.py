"""Pollution levels per map cell, the data behind an air-quality map."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollumetry.operators.aqi import band_levels
from pollumetry.operators.registry import with_registration

CELL_DEGREES = "0.1"


def grid_cell(degrees: Column, size: str = CELL_DEGREES) -> Column:
    """Number of the cell a coordinate lies in: ``degrees / size`` rounded down, without binary rounding errors.

    The quotient of doubles is off by one cell at most, which a decimal comparison corrects.
    """
    exact, edge = degrees.cast("string").cast("decimal(28,20)"), F.lit(Decimal(size))
    near = F.floor(degrees / F.lit(float(size))).cast("int")
    return F.when(near * edge > exact, near - 1).when((near + 1) * edge <= exact, near + 1).otherwise(near)


def pollution_map(hourly: DataFrame, registry: DataFrame, bands: DataFrame, cell: str = CELL_DEGREES) -> DataFrame:
    """Median level of the sensors in each cell, per pollutant and hour, with its air-quality band.

    Each level counts where its sensor was registered at that hour; levels
    without a finite value or a valid position are left out. ``aqi_band`` is
    null where no band covers the median.
    """
    finite = hourly.where(F.col("sensor_id").isNotNull() & (F.abs("pollution_level") < float("inf")))
    placed = with_registration(finite.withColumn("hour", F.col("window.start")), "hour", registry)
    placed = placed.where(F.col("reg_latitude").between(-90, 90) & F.col("reg_longitude").between(-180, 180))
    key = ["cell_lat", "cell_lon", "pollution_type", "hour"]
    cells = placed.groupBy(
        grid_cell(F.col("reg_latitude"), cell).alias("cell_lat"), grid_cell(F.col("reg_longitude"), cell).alias("cell_lon"), "pollution_type", "hour"
    ).agg(F.count("*").alias("sensors"), F.median("pollution_level").alias("pollution_level"))
    return band_levels(cells, bands, how="left").select(*key, "sensors", "pollution_level", F.col("band").cast("int").alias("aqi_band"))
