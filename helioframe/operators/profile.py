"""Profiling aggregates of the readings table.

Each profile is one grouped aggregate (or a few sharing one scan), with
partial aggregation before the shuffle. Exact quantiles use ``percentile``,
whose buffer holds one counter per distinct value of the group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import pearson, pair_count

# Largest number of distinct values a zero-filled cross table may spread into columns.
MAX_CROSSTAB_VALUES = 10000


def describe_numeric(df: DataFrame, group: Sequence[str], column: str, digits: int | None = 2
                     ) -> DataFrame:
    """Count, missing, mean, sample deviation, extremes and quartiles per group."""
    v = F.col(column)
    q = F.percentile(v, [0.25, 0.5, 0.75])
    agg = df.groupBy(*group).agg(
        F.count(v).alias("n"), F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        q.alias("_q"), F.max(v).alias("max"))
    out = agg.select(*group, "n", "missing", "mean", "std", "min",
                     F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q75"), "max")
    if digits is not None:
        out = out.withColumns({c: F.round(F.col(c), digits)
                               for c in ("mean", "std", "min", "q25", "median", "q75", "max")})
    return out


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair, diagonal included.

    Each row is unrolled into its column pairs and aggregated per pair; the
    partial aggregate right after the unroll keeps the shuffle at one row
    per pair and partition, and each pair drops only its own NULL rows.
    """
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               F.col(columns[i]).cast("double").alias("a"),
                               F.col(columns[j]).cast("double").alias("b")) for i, j in pairs])
    per_pair = (df.select(F.explode(cells).alias("_p")).select("_p.*")
                .groupBy("i", "j").agg(pearson("a", "b").alias("r"),
                                       pair_count("a", "b").cast("long").alias("n")))
    names = F.array(*[F.lit(c) for c in columns])
    forward = F.struct(F.col("i").alias("x"), F.col("j").alias("y"))
    backward = F.struct(F.col("j").alias("x"), F.col("i").alias("y"))
    both = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))
    return (per_pair.select(F.explode(both).alias("_o"), "r", "n")
            .select(names[F.col("_o.x")].alias("col_a"), names[F.col("_o.y")].alias("col_b"), "r", "n"))


def zero_filled_counts(df: DataFrame, group: str, column: str, values: Sequence | None = None
                       ) -> DataFrame:
    """Long-form counts of each value per group, 0 where a group lacks a value.

    The value list is the distinct non-null values of the column (bounded
    by ``MAX_CROSSTAB_VALUES``) unless given; one aggregate counts them all.
    """
    if values is None:
        values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull())
                  .distinct().limit(MAX_CROSSTAB_VALUES + 1).collect()]
        if len(values) > MAX_CROSSTAB_VALUES:
            raise ValueError(f"{column} has more than {MAX_CROSSTAB_VALUES} distinct values")
        values = sorted(values)
    wide = df.groupBy(group).agg(*[F.count_if(F.col(column) == F.lit(v)).alias(f"_v{i}")
                                   for i, v in enumerate(values)])
    cells = F.array(*[F.struct(F.lit(str(v)).alias("value"), F.col(f"_v{i}").alias("rows"))
                      for i, v in enumerate(values)]) if values else F.array()
    return wide.select(group, F.explode(cells).alias("_c")).select(group, "_c.value", "_c.rows")


def histogram(df: DataFrame, group: Sequence[str], column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between each group's minimum and maximum, last bin closed.

    Zero bins are kept; density = count / (n · width), NULL for zero width.
    """
    group = list(group)
    v = F.col(column)
    rows = df.filter(v.isNotNull())
    rng = rows.groupBy(*group).agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                                   F.count(F.lit(1)).alias("n"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    rng = rng.withColumn("w", w)
    idx = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((v - F.col("lo")) / F.col("w")), F.lit(bins - 1))).cast("int")
    counts = (rows.join(rng, group).withColumn("bin", idx)
              .groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [*group, "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    return out.select(
        *group, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lo_edge"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hi_edge"), "count",
        F.when(F.col("w") != 0, F.col("count") / (F.col("n") * F.col("w"))).alias("density"))


def kernel_density(df: DataFrame, group: Sequence[str], column: str, points: int = 200
                   ) -> DataFrame:
    """Gaussian kernel density on an even grid from each group's min to max.

    Bandwidth s · n^(-1/5) (Scott's rule, sample deviation). Equal values
    are counted first, so each distinct value meets the grid once; the grid
    sum is a partial aggregate.
    """
    group = list(group)
    v = F.col(column)
    rows = df.filter(v.isNotNull())
    stats = (rows.groupBy(*group)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(v).alias("s"),
                  F.min(v).alias("lo"), F.max(v).alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    values = rows.groupBy(*group, v.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid_x = F.col("lo") + F.col("point") * step
    contrib = (values.join(stats, group)
               .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
               .withColumn("g", grid_x)
               .withColumn("k", F.col("c") * F.exp(-0.5 * F.pow((F.col("g") - F.col("x")) / F.col("h"), 2))))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return (contrib.groupBy(*group, "point").agg(F.first("g").alias("x"), F.sum("k").alias("_s"),
                                                 F.first("n").alias("n"), F.first("h").alias("h"))
            .select(*group, F.col("point").cast("int").alias("point"), "x",
                    (F.col("_s") / norm).alias("density")))


def positional_autocorrelation(lagged: DataFrame, group: Sequence[str], column: str,
                               lags: Sequence[int], digits: int = 3) -> DataFrame:
    """Pearson r of a column with each of its lags, per group, rounded."""
    group = list(group)
    agg = lagged.groupBy(*group).agg(*[pearson(column, f"{column}_lag{n}").alias(f"r{n}")
                                       for n in lags])
    cells = F.array(*[F.struct(F.lit(n).alias("lag"), F.round(F.col(f"r{n}"), digits).alias("r"))
                      for n in lags])
    return agg.select(*group, F.explode(cells).alias("_c")).select(*group, "_c.lag", "_c.r")


def grouped_moments(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Long form (group, variable, mean, std, var) with sample statistics."""
    group = list(group)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s"),
                 F.var_samp(c).alias(f"{c}__v")]
    wide = df.groupBy(*group).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"{c}__m").alias("mean"),
                               F.col(f"{c}__s").alias("std"), F.col(f"{c}__v").alias("var"))
                      for c in columns])
    return wide.select(*group, F.explode(cells).alias("_c")).select(*group, "_c.*")


def whole_table_window():
    """A window over a small per-group result table (one row per site or meter)."""
    return Window.partitionBy()
