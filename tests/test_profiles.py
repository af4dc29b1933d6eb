"""Profiles of tables with rows that ordinary data seldom has."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helioframe.plans import profiling


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables, with one site whose output is always 0 and one reading on 31 February."""
    path = tmp_path_factory.mktemp("profiles")
    rows = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    site = rows.agg(F.max("site_id")).first()[0]
    silent = rows.withColumn("output_power", F.when(F.col("site_id") == site, 0.0).otherwise(F.col("output_power")))
    odd = rows.limit(1).withColumns({"meter_id": F.lit(-5).cast("long"), "year": F.lit(2020).cast("long"), "month": F.lit(2).cast("long")})
    days = odd.withColumn("day", F.explode(F.array(*[F.lit(d).cast("long") for d in (1, 3, 31)]))).select(rows.columns)
    silent.unionByName(days).write.parquet(f"{path}/meter_readings.parquet")
    return str(path), site


def test_a_silent_site_has_no_scale_to_compare_with(spark, folder):
    found = {r.site_id: r for r in profiling.target_scale_ratios(spark, folder[0]).collect()}
    assert found[folder[1]].is_smallest and all(r.vs_smallest is None for r in found.values())


def test_impossible_dates_are_no_days(spark, folder):
    found = next(r for r in profiling.calendar_coverage(spark, folder[0]).collect() if r.meter_id == -5)
    assert tuple(found)[1:] == (dt.date(2020, 2, 1), dt.date(2020, 2, 3), 3, 2, 1, 1, 1)


def test_column_profile_counts_missing_and_distinct_values(spark, folder):
    rows = spark.read.parquet(f"{folder[0]}/meter_readings.parquet").toPandas()
    for r in profiling.column_profile(spark, folder[0]).collect():
        values = r.asDict()
        column = rows[values["column_name"]]
        assert values["distinct"] == column.nunique()
        assert values["missing_pct"] == pytest.approx(100 * column.isna().mean(), abs=0.01)
