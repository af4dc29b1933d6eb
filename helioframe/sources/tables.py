"""Readers for the telemetry tables.

Every reader takes the folder that holds the Parquet tables. Catalyst prunes
columns and pushes filters into the scans, so callers select what they need
after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.expressions import local_ts, nan_to_null

TIME_PARTS = ["year", "month", "day", "hour", "minute"]
IRRADIANCE = ["dhi", "dni", "ghi", "clearsky_dhi", "clearsky_dni", "clearsky_ghi"]
WEATHER = ["dew_point", "surface_albedo", "wind_speed", "precipitable_water",
           "wind_direction", "relative_humidity", "temperature", "pressure"]
# The 17 measurement columns of a reading, in export order.
MEASUREMENTS = ["dhi", "dni", "ghi", "clearsky_dhi", "clearsky_dni", "clearsky_ghi",
                "cloud_type", "dew_point", "solar_zenith_angle", "surface_albedo",
                "wind_speed", "precipitable_water", "wind_direction", "relative_humidity",
                "temperature", "pressure", "output_power"]
READING_COLUMNS = (["reading_id", "source_name", "meter_id", "site_id"] + TIME_PARTS
                   + MEASUREMENTS + ["ingested_at"])
DOUBLE_MEASUREMENTS = ["dew_point", "solar_zenith_angle", "surface_albedo", "wind_speed",
                       "precipitable_water", "wind_direction", "relative_humidity",
                       "temperature", "output_power"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter_readings exactly as delivered."""
    return table(spark, data_dir, "meter_readings")


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Adds ``ts``, the local reading time, and turns NaN measurements into NULL."""
    cols = {c: nan_to_null(c) for c in DOUBLE_MEASUREMENTS if c in readings.columns}
    cols["ts"] = local_ts()
    return readings.withColumns(cols)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``ts`` and NaN read as NULL: the input of most operators."""
    return with_reading_time(raw_readings(spark, data_dir))
