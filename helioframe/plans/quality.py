"""Data-quality jobs over the readings table.

Each job takes a session and the folder holding the tables and returns a
report or a repaired table. The SQL constants state the same results for
DuckDB over views named like the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators import quality
from helioframe.plans.datasets import round_sql
from helioframe.session import materialize
from helioframe.sources.tables import (MEASUREMENTS, READING_COLUMNS, TIME_PARTS, raw_readings,
                                       readings)

# Every column except the two that differ between copies of one reading.
MEASURED = [c for c in READING_COLUMNS if c not in ("reading_id", "ingested_at")]
TIME_KEY = ["meter_id"] + TIME_PARTS


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, per export sheet and over the whole table."""
    rows = raw_readings(spark, data_dir)
    return quality.missing_counts(rows, rows.columns)


def drop_missing(spark: SparkSession, data_dir: str, columns=("output_power",)) -> DataFrame:
    """Readings whose target (or every listed column) is present."""
    rows = quality.drop_missing(readings(spark, data_dir), columns)
    return rows.select("reading_id", "meter_id", "ts", "ghi", "output_power")


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output power filled linearly by position within each meter's series."""
    filled = quality.interpolate_missing(readings(spark, data_dir))
    return filled.select("reading_id", "meter_id", "ts", "output_power", "was_filled")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated readings per sheet and over the whole table."""
    return quality.duplicate_counts(readings(spark, data_dir).drop("ts"), MEASURED, TIME_KEY)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per meter and reading time: the first delivered."""
    rows = readings(spark, data_dir).select("reading_id", "meter_id", "ts", "source_name",
                                            "output_power", "ingested_at")
    kept = quality.keep_first_delivered(rows, ["meter_id", "ts"])
    return kept.select("reading_id", "meter_id", "ts", "source_name", "output_power")


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physically invalid irradiance per sheet, counted, never repaired."""
    return quality.invalid_value_counts(raw_readings(spark, data_dir))


def clean_with_report(spark: SparkSession, data_dir: str, strategy: str = "interpolate",
                      drop_duplicates: bool = False) -> DataFrame:
    """Repairs the target per meter, writes the repaired readings and returns the per-meter report.

    The repaired table lands below the shared folder, so later jobs can
    start from it; the report counts rows, missing values and duplicates.
    """
    rows = readings(spark, data_dir)
    other = [c for c in READING_COLUMNS if c != "output_power"]
    repaired, report = quality.clean_with_report(rows, MEASURED, other, strategy=strategy,
                                                 drop_duplicates=drop_duplicates)
    materialize(spark, repaired, "repaired_readings")
    return report


def range_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range weather values per site with high humidity."""
    return quality.range_anomalies(readings(spark, data_dir))


_R = """r AS (
  SELECT *, make_timestamp(year, month, day, hour, minute, 0) AS ts FROM meter_readings
)"""

MISSING_COUNTS_SQL = """
WITH cols AS (
  SELECT source_name, unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS is_null
  FROM (SELECT source_name, map([%(names)s], [%(flags)s]) AS m FROM meter_readings)
), g AS (
  SELECT source_name, column_name, sum(is_null::BIGINT) AS missing, count(*) AS rows
  FROM cols GROUP BY GROUPING SETS ((source_name, column_name), (column_name))
)
SELECT coalesce(source_name, '*') AS source_name, column_name, missing, rows,
       %(pct)s AS pct FROM g
""" % {
    "pct": round_sql('100.0 * missing / rows', 4),
    "names": ", ".join(f"'{c}'" for c in READING_COLUMNS),
    "flags": ", ".join(
        f"({c} IS NULL OR isnan({c}))" if c in MEASUREMENTS and c not in (
            "dhi", "dni", "ghi", "clearsky_dhi", "clearsky_dni", "clearsky_ghi", "cloud_type",
            "pressure") else f"({c} IS NULL)" for c in READING_COLUMNS),
}

DROP_MISSING_SQL = f"""
WITH {_R}
SELECT reading_id, meter_id, ts, ghi, output_power FROM r
WHERE output_power IS NOT NULL AND NOT isnan(output_power)
"""

INTERPOLATE_MISSING_SQL = f"""
WITH {_R}, p AS (
  SELECT reading_id, meter_id, ts, output_power AS v,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS pos FROM r
), n AS (
  SELECT *,
    max(CASE WHEN v IS NOT NULL THEN pos END) OVER (PARTITION BY meter_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
    min(CASE WHEN v IS NOT NULL THEN pos END) OVER (PARTITION BY meter_id ORDER BY pos
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM p
), j AS (
  SELECT n.*, pa.v AS va, pb.v AS vb FROM n
  LEFT JOIN p pa ON pa.meter_id = n.meter_id AND pa.pos = n.a
  LEFT JOIN p pb ON pb.meter_id = n.meter_id AND pb.pos = n.b
)
SELECT reading_id, meter_id, ts,
  CASE WHEN v IS NOT NULL THEN v
       WHEN a IS NOT NULL AND b IS NOT NULL THEN va + (vb - va) * (pos - a) / (b - a)::DOUBLE
       WHEN a IS NOT NULL THEN va WHEN b IS NOT NULL THEN vb END AS output_power,
  (v IS NULL AND (a IS NOT NULL OR b IS NOT NULL)) AS was_filled
FROM j
"""

_MEASURED_LIST = ", ".join(MEASURED)
_MEASURED_NO_SOURCE = ", ".join(c for c in MEASURED if c != "source_name")

DUPLICATE_COUNTS_SQL = f"""
WITH per AS (
  SELECT source_name, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_MEASURED_LIST} FROM meter_readings m2
                                           WHERE m2.source_name = m.source_name)) AS dup_all,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT meter_id, year, month, day, hour, minute
                                           FROM meter_readings m3
                                           WHERE m3.source_name = m.source_name)) AS dup_time
  FROM meter_readings m GROUP BY source_name
)
SELECT * FROM per
UNION ALL
SELECT '*', (SELECT count(*) FROM meter_readings),
  (SELECT count(*) FROM meter_readings)
    - (SELECT count(*) FROM (SELECT DISTINCT {_MEASURED_LIST} FROM meter_readings)),
  (SELECT count(*) FROM meter_readings)
    - (SELECT count(*) FROM (SELECT DISTINCT meter_id, year, month, day, hour, minute FROM meter_readings))
"""

DEDUPE_KEEP_FIRST_SQL = f"""
WITH {_R}
SELECT reading_id, meter_id, ts, source_name, output_power FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY ingested_at, reading_id) AS k FROM r
) WHERE k = 1
"""

INVALID_VALUE_COUNTS_SQL = """
SELECT source_name, count(*) AS rows,
  count(*) FILTER (WHERE dhi < 0) AS neg_dhi, count(*) FILTER (WHERE dni < 0) AS neg_dni,
  count(*) FILTER (WHERE ghi < 0) AS neg_ghi, count(*) FILTER (WHERE clearsky_dhi < 0) AS neg_clearsky_dhi,
  count(*) FILTER (WHERE clearsky_dni < 0) AS neg_clearsky_dni,
  count(*) FILTER (WHERE clearsky_ghi < 0) AS neg_clearsky_ghi,
  count(*) FILTER (WHERE ghi > 1.2 * clearsky_ghi) AS excess_ghi
FROM meter_readings GROUP BY source_name
"""

CLEAN_WITH_REPORT_SQL = f"""
WITH b AS (
  SELECT meter_id, count(*) AS rows_before,
    count(*) FILTER (WHERE output_power IS NULL OR isnan(output_power)) AS missing_target,
    count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in READING_COLUMNS if c != 'output_power')}
                     OR isnan(dew_point) OR isnan(solar_zenith_angle) OR isnan(surface_albedo)
                     OR isnan(wind_speed) OR isnan(precipitable_water) OR isnan(wind_direction)
                     OR isnan(relative_humidity) OR isnan(temperature)) AS other_missing
  FROM meter_readings GROUP BY meter_id
), d AS (
  SELECT meter_id, sum(c) - count(*) AS duplicates FROM (
    SELECT {_MEASURED_LIST}, count(*) AS c FROM meter_readings GROUP BY ALL) GROUP BY meter_id
), a AS (
  SELECT meter_id, count(*) AS rows_after FROM meter_readings GROUP BY meter_id
)
SELECT b.meter_id, rows_before, rows_after, missing_target, other_missing, duplicates
FROM b JOIN d USING (meter_id) JOIN a USING (meter_id)
"""

RANGE_ANOMALIES_SQL = """
WITH s AS (
  SELECT site_id, count(*) FILTER (WHERE relative_humidity > 100) AS rows_high, count(*) AS n,
    list_sort(list(DISTINCT year) FILTER (WHERE relative_humidity > 100)) AS years,
    min(relative_humidity) FILTER (WHERE relative_humidity > 100) AS rh_min,
    max(relative_humidity) FILTER (WHERE relative_humidity > 100) AS rh_max,
    min(wind_direction) FILTER (WHERE relative_humidity > 100) AS wdir_min_high,
    max(wind_direction) FILTER (WHERE relative_humidity > 100) AS wdir_max_high,
    min(wind_direction) FILTER (WHERE relative_humidity <= 100) AS wdir_min_other,
    max(wind_direction) FILTER (WHERE relative_humidity <= 100) AS wdir_max_other,
    count(*) FILTER (WHERE wind_speed < 0) AS neg_wind,
    count(*) FILTER (WHERE surface_albedo < 0 OR surface_albedo > 1) AS bad_albedo
  FROM meter_readings GROUP BY site_id
)
SELECT site_id, rows_high, rows_high / n AS share, years, rh_min, rh_max, wdir_min_high,
       wdir_max_high, wdir_min_other, wdir_max_other, neg_wind, bad_albedo
FROM s WHERE rows_high > 0
"""
