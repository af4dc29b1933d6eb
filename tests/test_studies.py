"""Laws that the model studies keep, on meters cut from the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helioframe.plans import neural


@pytest.fixture(scope="module")
def folder(spark, mid_dir, tmp_path_factory):
    """Three meters; the last one logs a single sky class."""
    path = tmp_path_factory.mktemp("studies")
    rows = spark.read.parquet(f"{mid_dir}/meter_readings.parquet")
    meters = [r[0] for r in rows.select("meter_id").distinct().orderBy("meter_id").limit(3).collect()]
    clear = F.when(F.col("meter_id") == meters[2], F.col("clearsky_ghi")).otherwise(F.col("ghi"))
    rows.filter(F.col("meter_id").isin(meters)).withColumn("ghi", clear).write.parquet(f"{path}/meter_readings.parquet")
    spark.conf.set("helioframe.results.log", f"{path}/log")
    yield str(path), meters
    spark.conf.unset("helioframe.results.log")


def test_both_scalings_adapt_on_the_same_meters(spark, folder):
    found = neural.target_scaling_ablation(spark, folder[0], source=folder[1][0], seeds=(42,)).collect()
    assert {(r.target_meter_id, r.scaling) for r in found} == {(m, s) for m in folder[1][1:] for s in ("none", "per_site")}
    for meter in folder[1][1:]:
        own = [r for r in found if r.target_meter_id == meter]
        assert own[0].n == own[1].n and own[0].rmse / own[0].nrmse == pytest.approx(own[1].rmse / own[1].nrmse)
