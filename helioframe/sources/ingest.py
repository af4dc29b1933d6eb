"""Bulk ingest of raw meter readings into the canonical readings table.

Rows are read with an explicit schema, checked against the headers of the
export files they came from and against the calendar, and split into the
canonical table (partitioned by site and year) and a quarantine table that
keeps every rejected row with its reason. Nothing is repaired, and returned
plus quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.functions.expressions import local_ts, nan_to_null
from helioframe.session import run_folder
from helioframe.sources.sheets import loadable_sources
from helioframe.sources.tables import DOUBLE_MEASUREMENTS, MEASUREMENTS, TIME_PARTS, table

RAW_READINGS_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("source_name", T.StringType()),
     T.StructField("meter_id", T.LongType()), T.StructField("site_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in TIME_PARTS]
    + [T.StructField(c, T.DoubleType() if c in DOUBLE_MEASUREMENTS else T.LongType())
       for c in MEASUREMENTS]
    + [T.StructField("ingested_at", T.TimestampType())])
CANONICAL_COLUMNS = (["reading_id", "source_name", "meter_id", "site_id", "ts"] + MEASUREMENTS
                     + ["ingested_at", "year"])

NO_SOURCE_FILE = "no export file with all required titles"
INVALID_TIME = "year to minute form no valid time"


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the declared schema; no inference."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def validate_readings(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``ts`` and ``reject_reason`` (NULL for rows that load).

    The set of loadable sheet names is small (one row per export) and is
    joined with a left semi-style flag, so the readings are scanned once.
    """
    ok = loadable_sources(files).withColumn("_ok", F.lit(True))
    typed = raw.withColumns({c: nan_to_null(c) for c in DOUBLE_MEASUREMENTS}).withColumn("ts", local_ts())
    flagged = typed.join(ok, "source_name", "left")
    reason = (F.when(F.col("_ok").isNull(), F.lit(NO_SOURCE_FILE))
              .when(F.col("ts").isNull(), F.lit(INVALID_TIME)))
    return flagged.withColumn("reject_reason", reason).drop("_ok")


def write_canonical(readings: DataFrame, path: str) -> None:
    """Writes the canonical table partitioned by site and year.

    Range partitioning on (site, year, meter, time) gives each task a
    contiguous slice, so a site holding a large share of the rows is spread
    over many tasks while each task still writes few partition folders.
    """
    (readings.select(*CANONICAL_COLUMNS)
     .repartitionByRange("site_id", "year", "meter_id", "ts")
     .sortWithinPartitions("site_id", "year", "meter_id", "ts", "reading_id")
     .write.partitionBy("site_id", "year").parquet(path))


def ingest_readings(spark: SparkSession, raw: DataFrame, files: DataFrame, table_path: str,
                    quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validates, writes both tables and returns (canonical, quarantine) as stored."""
    checked = validate_readings(raw, files).persist()
    good = checked.filter(F.col("reject_reason").isNull())
    bad = checked.filter(F.col("reject_reason").isNotNull())
    write_canonical(good, table_path)
    bad.write.parquet(quarantine_path)
    checked.unpersist()
    stored = (spark.read.parquet(table_path)
              .withColumns({"site_id": F.col("site_id").cast("long"), "year": F.col("year").cast("long")})
              .select(*CANONICAL_COLUMNS))
    return stored, spark.read.parquet(quarantine_path)


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw readings into a canonical table below the shared folder."""
    stored, _ = ingest_readings(
        spark, read_raw_readings(spark, f"{data_dir.rstrip('/')}/meter_readings.parquet"),
        table(spark, data_dir, "source_files"), run_folder(spark, "readings"),
        run_folder(spark, "readings_quarantine"))
    return stored.drop("year")


_VALUES_SQL = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_MEASUREMENTS else c for c in MEASUREMENTS)

READINGS_INGEST_SQL = f"""
WITH ok AS (
  SELECT DISTINCT source_name FROM source_files
  WHERE list_has_all(list_transform(coalesce(header, []::VARCHAR[]), lambda t: trim(t)),
    ['Year', 'Month', 'Day', 'Hour', 'Minute', 'GHI', 'Clearsky GHI', 'Cloud Type', 'Output Power'])
)
SELECT reading_id, source_name, meter_id, site_id, make_timestamp(year, month, day, hour, minute, 0) AS ts,
  {_VALUES_SQL}, ingested_at
FROM meter_readings WHERE source_name IN (SELECT source_name FROM ok)
"""
