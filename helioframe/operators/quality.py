"""Data-quality reports and repairs of readings.

Reports never change the data; repairs touch only the target column. All
reports are single-pass grouped aggregates, so they combine map-side before
any shuffle and cost one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index
from helioframe.operators.ordering import SERIES, interpolate_by_position, series_positions
from helioframe.sources.tables import IRRADIANCE

ALL_SOURCES = "*"


def is_missing(df: DataFrame, c: str):
    """NULL, or NaN for floating columns."""
    kind = df.schema[c].dataType.typeName()
    if kind in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def missing_counts(df: DataFrame, columns: Sequence[str], by: str = "source_name",
                   digits: int = 4) -> DataFrame:
    """Missing count, rows and percentage per (group, column), plus whole-table rows.

    One aggregate with a rollup over the group column gives both the
    per-group and the '*' totals from a single scan.
    """
    columns = list(columns)
    agg = (df.rollup(by).agg(F.grouping(by).alias("_g"), F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(is_missing(df, c)).alias(f"_m{i}")
                               for i, c in enumerate(columns)]))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                      for i, c in enumerate(columns)])
    return (agg.select(F.when(F.col("_g") == 1, F.lit(ALL_SOURCES)).otherwise(F.col(by)).alias(by),
                       "rows", F.explode(pairs).alias("_p"))
            .select(by, "_p.column_name", "_p.missing", "rows",
                    F.round(F.lit(100.0) * F.col("_p.missing") / F.col("rows"), digits).alias("pct")))


def drop_missing(df: DataFrame, columns: Sequence[str] = ("output_power",)) -> DataFrame:
    """Rows in which every listed column is present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.filter(cond)


def interpolate_missing(df: DataFrame, value: str = "output_power",
                        series: Sequence[str] = SERIES) -> DataFrame:
    """Linear fill in row position within each series, with ``was_filled``."""
    placed = series_positions(df, series)
    return interpolate_by_position(placed, value, series, flag="was_filled")


def duplicate_counts(df: DataFrame, measured: Sequence[str], time_key: Sequence[str],
                     by: str = "source_name") -> DataFrame:
    """Rows beyond the first of each equal tuple, per group and over the whole table.

    ``dup_all`` compares the measured columns, ``dup_time`` the time key;
    NULLs compare equal. The per-group tuple counts are computed once and
    reused for the whole-table figures, which count copies across groups.
    """
    measured, time_key = list(measured), list(time_key)
    tuples = df.groupBy(by, *[c for c in measured if c != by]).agg(F.count(F.lit(1)).alias("_c"))
    times = df.groupBy(by, *[c for c in time_key if c != by]).agg(F.count(F.lit(1)).alias("_c"))
    per_all = tuples.groupBy(by).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_d"))
    per_time = times.groupBy(by).agg(F.count(F.lit(1)).alias("_dt"))
    per = (per_all.join(per_time, by)
           .select(by, "rows", (F.col("rows") - F.col("_d")).alias("dup_all"),
                   (F.col("rows") - F.col("_dt")).alias("dup_time")))
    everything = F.lit(ALL_SOURCES).alias(by)
    whole_all = (tuples.groupBy(*measured).agg(F.sum("_c").alias("_c"))
                 .groupBy(everything).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_d")))
    whole_time = (times.groupBy(*time_key).agg(F.sum("_c").alias("_c"))
                  .groupBy(everything).agg(F.count(F.lit(1)).alias("_dt")))
    whole = (whole_all.join(whole_time, by)
             .select(by, "rows",
                     (F.col("rows") - F.col("_d")).alias("dup_all"),
                     (F.col("rows") - F.col("_dt")).alias("dup_time")))
    return per.unionByName(whole)


def keep_first_delivered(df: DataFrame, key: Sequence[str] = ("meter_id", "ts"),
                         order: Sequence[str] = ("ingested_at", "reading_id")) -> DataFrame:
    """One row per key, the earliest delivered; values are returned as they are.

    ``min_by`` over a struct of the ordering columns is a partial aggregate,
    so copies of a key are reduced on the map side before the shuffle.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    rank = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_k"))
    return kept.select(*key, *[F.col(f"_k.{c}").alias(c) for c in rest]).select(*df.columns)


def invalid_value_counts(df: DataFrame, by: str = "source_name") -> DataFrame:
    """Negative irradiance per column and GHI above 1.2 × clear-sky GHI, per group."""
    present = [c for c in IRRADIANCE if c in df.columns]
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) < 0).alias(f"neg_{c}") for c in present],
        F.count_if(F.col("ghi") > F.lit(1.2) * F.col("clearsky_ghi")).alias("excess_ghi"))


def range_anomalies(df: DataFrame, by: str = "site_id") -> DataFrame:
    """Out-of-range humidity, wind speed and albedo, profiled per group with high humidity."""
    high = F.col("relative_humidity") > 100
    normal = F.col("relative_humidity") <= 100
    wd = F.col("wind_direction")
    albedo = F.col("surface_albedo")
    agg = df.groupBy(by).agg(
        F.count_if(high).alias("rows_high"), F.count(F.lit(1)).alias("_rows"),
        F.sort_array(F.collect_set(F.when(high, F.col("year")))).alias("years"),
        F.min(F.when(high, F.col("relative_humidity"))).alias("rh_min"),
        F.max(F.when(high, F.col("relative_humidity"))).alias("rh_max"),
        F.min(F.when(high, wd)).alias("wdir_min_high"), F.max(F.when(high, wd)).alias("wdir_max_high"),
        F.min(F.when(normal, wd)).alias("wdir_min_other"), F.max(F.when(normal, wd)).alias("wdir_max_other"),
        F.count_if(F.col("wind_speed") < 0).alias("neg_wind"),
        F.count_if((albedo < 0) | (albedo > 1)).alias("bad_albedo"))
    return (agg.filter(F.col("rows_high") > 0)
            .withColumn("share", F.col("rows_high") / F.col("_rows"))
            .select(by, "rows_high", "share", "years", "rh_min", "rh_max", "wdir_min_high",
                    "wdir_max_high", "wdir_min_other", "wdir_max_other", "neg_wind", "bad_albedo"))


def clean_with_report(df: DataFrame, measured: Sequence[str], other: Sequence[str],
                      target: str = "output_power", strategy: str = "interpolate",
                      drop_duplicates: bool = False, series: Sequence[str] = SERIES,
                      ) -> tuple[DataFrame, DataFrame]:
    """Repairs the target per series and reports what was found before repair.

    Returns (repaired readings, report). The report has rows before and
    after, missing targets, rows missing any other column, and duplicate
    tuples of the measured columns, all measured before repair.
    """
    if strategy not in ("interpolate", "drop"):
        raise ValueError(f"unknown strategy {strategy!r}")
    series = list(series)
    any_other = F.lit(False)
    for c in other:
        any_other = any_other | is_missing(df, c)
    before = df.groupBy(*series).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_missing(df, target)).alias("missing_target"),
        F.count_if(any_other).alias("other_missing"))
    tuples = (df.groupBy(*series, *[c for c in measured if c not in series])
              .agg(F.count(F.lit(1)).alias("_c"))
              .groupBy(*series).agg((F.sum("_c") - F.count(F.lit(1))).alias("duplicates")))
    work = df
    if drop_duplicates:
        work = keep_first_delivered(work, key=list(measured))
    if strategy == "drop":
        repaired = drop_missing(work, [target])
    else:
        repaired = interpolate_missing(work, target, series).drop("pos", "series_n", "was_filled")
    after = repaired.groupBy(*series).agg(F.count(F.lit(1)).alias("rows_after"))
    report = (before.join(tuples, series).join(after, series, "left")
              .withColumn("rows_after", F.coalesce(F.col("rows_after"), F.lit(0)).cast("long"))
              .select(*series, "rows_before", "rows_after", "missing_target", "other_missing",
                      "duplicates"))
    return repaired, report


def with_clear_sky_index(df: DataFrame, name: str = "k") -> DataFrame:
    return df.withColumn(name, clear_sky_index())
