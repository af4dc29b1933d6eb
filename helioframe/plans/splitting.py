"""Split and sampling jobs over each meter's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.operators import splits as sp
from helioframe.plans.datasets import (K_SQL_EXPR, SKY_LABEL_SQL_EXPR, SPLIT_CTE, split_readings,
                                       with_sky_label)
from helioframe.session import run_folder
from helioframe.sources.tables import readings


def chronological_split(spark: SparkSession, data_dir: str, train_frac: float = 0.8) -> DataFrame:
    """Per meter: rows kept, the cut, test rows and the reading times either side of it."""
    split = split_readings(spark, data_dir, train_frac)
    return sp.split_summary(split).select("meter_id", "n", "cut", "n_test", "train_end", "test_start")


def inner_validation_split(spark: SparkSession, data_dir: str, val_frac: float = 0.2) -> DataFrame:
    """Role of every kept reading: fit, val (the end of training) or test."""
    roles = sp.inner_validation_split(split_readings(spark, data_dir), val_frac)
    return roles.select("reading_id", "meter_id", "role")


def overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, reading times found on both sides of the cut."""
    return sp.overlap_report(split_readings(spark, data_dir))


def _other_site(rows: DataFrame, source: int) -> int:
    return rows.filter(F.col("site_id") != source).agg(F.min("site_id")).first()[0]


def cross_site_split(spark: SparkSession, data_dir: str, source_site: int = 1,
                     target_site: int | None = None) -> DataFrame:
    """Readings of a source site for training and of a target site for testing."""
    rows = readings(spark, data_dir)
    if target_site is None:
        target_site = _other_site(rows, source_site)
    return sp.cross_site_split(rows, source_site, target_site).select("reading_id", "site_id", "role")


def labeled_subset(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
                   ) -> DataFrame:
    """An exact-size seeded draw of each meter's training rows to keep labelled."""
    train = split_readings(spark, data_dir).filter(F.col("split") == "train")
    return sp.labeled_subset(train, fraction, seed).select("reading_id", "meter_id", "part")


def few_shot_sample(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Exactly k seeded training rows per meter.

    Meters with fewer rows give none; they are listed, with what they have,
    in a table below the shared folder.
    """
    train = split_readings(spark, data_dir).filter(F.col("split") == "train")
    sample, shortfall = sp.few_shot_sample(train, k, seed)
    shortfall.write.parquet(run_folder(spark, "few_shot_shortfall"))
    return sample.select("reading_id", "meter_id", "output_power")


def stratified_subset(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
                      ) -> DataFrame:
    """floor(fraction · n) labelled training rows per meter, shared by class."""
    train = with_sky_label(split_readings(spark, data_dir).filter(F.col("split") == "train"))
    return sp.stratified_subset(train, fraction, seed).select("reading_id", "meter_id", "labeled", "label")


def class_weights(train: DataFrame, label: str = "label", group=("meter_id",)) -> DataFrame:
    """Balanced row weights n / (C · n_c) per group and class."""
    counts = (train.filter(F.col(label).isNotNull()).groupBy(*group, label)
              .agg(F.count(F.lit(1)).alias("n_c")))
    w = Window.partitionBy(*group)
    return (counts.withColumn("weight", F.sum("n_c").over(w)
                              / (F.count(F.lit(1)).over(w) * F.col("n_c")))
            .select(*group, label, "n_c", "weight"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights that balance the sky classes of each meter's training rows."""
    train = with_sky_label(split_readings(spark, data_dir).filter(F.col("split") == "train"))
    return class_weights(train)


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT meter_id, any_value(n) AS n, any_value(cut) AS cut, any_value(n) - any_value(cut) AS n_test,
  max(ts) FILTER (WHERE split = 'train') AS train_end, min(ts) FILTER (WHERE split = 'test') AS test_start
FROM s GROUP BY meter_id
"""

INNER_VALIDATION_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT reading_id, meter_id,
  CASE WHEN split = 'test' THEN 'test' WHEN pos <= floor(cut * (1 - 0.2::DOUBLE)) THEN 'fit' ELSE 'val' END AS role
FROM s
"""

OVERLAP_CHECK_SQL = f"""
WITH {SPLIT_CTE}, k AS (
  SELECT meter_id, ts, bool_or(split = 'train') AS tr, bool_or(split = 'test') AS te FROM s GROUP BY ALL)
SELECT meter_id, count(*) FILTER (WHERE tr AND te) AS shared, count(*) FILTER (WHERE tr AND te) = 0 AS disjoint
FROM k GROUP BY meter_id
"""

CROSS_SITE_SPLIT_SQL = """
WITH t AS (SELECT min(site_id) AS t FROM meter_readings WHERE site_id <> 1)
SELECT reading_id, site_id, CASE WHEN site_id = 1 THEN 'source' ELSE 'target' END AS role
FROM meter_readings WHERE (site_id = 1 OR site_id = (SELECT t FROM t))
  AND output_power IS NOT NULL AND NOT isnan(output_power)
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTE}, l AS (
  SELECT meter_id, {SKY_LABEL_SQL_EXPR} AS label FROM (SELECT *, {K_SQL_EXPR} AS k FROM s WHERE split = 'train')
), c AS (SELECT meter_id, label, count(*) AS n_c FROM l WHERE label IS NOT NULL GROUP BY ALL)
SELECT meter_id, label, n_c,
  sum(n_c) OVER (PARTITION BY meter_id) / (count(*) OVER (PARTITION BY meter_id) * n_c) AS weight
FROM c
"""
