"""Shared dataset builders: the split readings every model job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index, sky_condition
from helioframe.operators.splits import chronological_split
from helioframe.session import materialize, run_folder
from helioframe.sources.tables import readings

# The split used by every model job: per meter, NULL targets dropped, the
# earliest 80% of readings train.
TRAIN_FRAC = 0.8


def split_readings(spark: SparkSession, data_dir: str, train_frac: float = TRAIN_FRAC) -> DataFrame:
    """Readings with a known target, with ``pos``, ``cut`` and ``split`` per meter."""
    return chronological_split(readings(spark, data_dir), train_frac)


def with_sky_label(df: DataFrame) -> DataFrame:
    return df.withColumn("k", clear_sky_index()).withColumn("label", sky_condition("k"))


SPLIT_CTE = """r AS (
  SELECT *, make_timestamp(year, month, day, hour, minute, 0) AS ts FROM meter_readings
  WHERE output_power IS NOT NULL AND NOT isnan(output_power)
), p AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n FROM r
), s AS (
  SELECT *, floor(n * 0.8::DOUBLE)::BIGINT AS cut,
         CASE WHEN pos <= floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM p
)"""

SKY_LABEL_SQL_EXPR = """CASE WHEN k >= 0.85 THEN 'Clear' WHEN k >= 0.4 THEN 'Partly Cloudy'
  WHEN k IS NOT NULL THEN 'Overcast' END"""
K_SQL_EXPR = "CASE WHEN clearsky_ghi > 0 AND ghi IS NOT NULL THEN ghi::DOUBLE / clearsky_ghi END"


def quantile_sql(x: str, q: str) -> str:
    """DuckDB aggregate expression: the linearly interpolated q-quantile of x.

    Interpolates between the order statistics around position q·(n - 1) the
    same way Spark's ``percentile`` does, so ties at rounding edges agree.
    """
    lst = f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"
    pos = f"(({q})::DOUBLE * (count({x}) - 1))"
    lo = f"{lst}[floor({pos})::BIGINT + 1]"
    hi = f"{lst}[ceil({pos})::BIGINT + 1]"
    return (f"(CASE WHEN count({x}) = 0 THEN NULL WHEN floor({pos}) = {pos} THEN {lo} "
            f"WHEN {lo} = {hi} THEN {lo} "
            f"ELSE (ceil({pos}) - {pos}) * {lo} + ({pos} - floor({pos})) * {hi} END)")


def round_sql(x: str, digits: int) -> str:
    """DuckDB expression rounding half away from zero on the shortest decimal form of x.

    Spark rounds the shortest decimal representation of a double, not its
    binary value, so 19.455 rounds to 19.46 even when stored slightly below.
    """
    return f"round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38, 12)), {digits})::DOUBLE"
