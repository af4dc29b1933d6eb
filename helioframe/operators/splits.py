"""Chronological splits, exact seeded samples and set checks.

Every fitted statistic downstream sees training rows only, so the split is
a column on the kept readings rather than two tables: train and test stay
in one plan and share its scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import sample_key
from helioframe.operators.ordering import SERIES, series_positions


def check_fraction(frac: float, name: str = "train_frac") -> float:
    frac = float(frac)
    if not 0.0 < frac < 1.0:
        raise ValueError(f"{name} must lie strictly between 0 and 1, got {frac}")
    return frac


def chronological_split(readings: DataFrame, train_frac: float = 0.8,
                        series: Sequence[str] = SERIES, target: str = "output_power") -> DataFrame:
    """Drops rows with a NULL target and labels the earliest rows of each series 'train'.

    The first floor(n * train_frac) rows (in double precision) of a series
    of n kept rows train, the rest test. Adds ``pos``, ``series_n``, ``cut``
    and ``split``.
    """
    frac = check_fraction(train_frac)
    kept = readings.filter(F.col(target).isNotNull())
    placed = series_positions(kept, series)
    cut = F.floor(F.col("series_n").cast("double") * F.lit(frac)).cast("long")
    return (placed.withColumn("cut", cut)
            .withColumn("split", F.when(F.col("pos") <= F.col("cut"), "train").otherwise("test")))


def split_summary(split: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """One row per series: n, cut, n_test and the boundary reading times."""
    return split.groupBy(*series).agg(
        F.first("series_n").alias("n"), F.first("cut").alias("cut"),
        (F.first("series_n") - F.first("cut")).alias("n_test"),
        F.max(F.when(F.col("split") == "train", F.col("ts"))).alias("train_end"),
        F.min(F.when(F.col("split") == "test", F.col("ts"))).alias("test_start"))


def inner_validation_split(split: DataFrame, val_frac: float = 0.2) -> DataFrame:
    """Cuts the training rows again: the first floor(m * (1 - val_frac)) fit, the rest validate.

    Adds ``role`` in 'fit', 'val' and 'test' and ``fit_cut``.
    """
    check_fraction(val_frac, "val_frac")
    fit_cut = F.floor(F.col("cut").cast("double") * F.lit(1.0 - float(val_frac))).cast("long")
    role = (F.when(F.col("split") == "test", "test")
             .when(F.col("pos") <= F.col("fit_cut"), "fit").otherwise("val"))
    return split.withColumn("fit_cut", fit_cut).withColumn("role", role)


def overlap_report(split: DataFrame, series: Sequence[str] = SERIES, key: str = "ts") -> DataFrame:
    """Per series, the number of keys present on both sides of the cut."""
    sides = split.groupBy(*series, key).agg(
        F.max((F.col("split") == "train").cast("int")).alias("_tr"),
        F.max((F.col("split") == "test").cast("int")).alias("_te"))
    return (sides.groupBy(*series)
            .agg(F.count_if((F.col("_tr") == 1) & (F.col("_te") == 1)).alias("shared"))
            .withColumn("disjoint", F.col("shared") == 0))


def cross_site_split(readings: DataFrame, source_site: int, target_site: int,
                     target: str = "output_power") -> DataFrame:
    """Readings of the source site get role 'source', of the target site 'target'."""
    if source_site == target_site:
        raise ValueError("source and target site must differ")
    return (readings.filter(F.col("site_id").isin(source_site, target_site)
                            & F.col(target).isNotNull())
            .withColumn("role", F.when(F.col("site_id") == source_site, "source")
                        .otherwise("target")))


def _ranked(rows: DataFrame, group: Sequence[str], seed, row_id: str) -> DataFrame:
    """Rank rows inside each group by their seeded key, ties by row id.

    The window partitions by the group and the top 16 bits of the key, so
    a big group is spread over up to 65536 tasks; the small per-bucket count
    table is then prefix-summed to give the exact rank inside the group.
    """
    group = list(group)
    keyed = (rows.withColumn("_h", sample_key(seed, row_id))
                 .withColumn("_b", F.shiftright(F.col("_h"), 44)))
    w = Window.partitionBy(*group, "_b").orderBy("_h", row_id)
    keyed = keyed.withColumn("_r", F.row_number().over(w))
    counts = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    # As for positions in a series, both sides are dealt out and sorted by bucket already.
    return (keyed.join(counts.hint("merge"), [*group, "_b"])
            .withColumn("sample_rank", F.col("_off") + F.col("_r"))
            .drop("_h", "_b", "_r", "_off"))


def labeled_subset(train: DataFrame, fraction: float, seed: int, group: Sequence[str] = SERIES,
                   row_id: str = "reading_id") -> DataFrame:
    """Marks exactly round-half-even(fraction * n) rows per group 'labeled', the rest 'unlabeled'."""
    group = list(group)
    sized = train.join(train.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), group)
    quota = F.bround(F.col("_n").cast("double") * F.lit(float(fraction)), 0)
    ranked = _ranked(sized, group, seed, row_id)
    return (ranked.withColumn("part", F.when(F.col("sample_rank") <= quota, "labeled")
                              .otherwise("unlabeled"))
            .drop("_n", "sample_rank"))


def few_shot_samples(train: DataFrame, ks: Sequence[int], seed: int, group: Sequence[str] = SERIES,
                     row_id: str = "reading_id") -> DataFrame:
    """The samples of ``few_shot_sample`` for several sizes, told apart by a column ``k``, from one ranking of the rows."""
    group = list(group)
    ranked = _ranked(train, group, seed, row_id).filter(F.col("sample_rank") <= max(ks))
    sizes = train.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    k = F.explode(F.array(*[F.lit(k) for k in ks]))
    return (ranked.join(sizes, group).withColumn("k", k)
            .filter((F.col("k") <= F.col("_n")) & (F.col("sample_rank") <= F.col("k"))).drop("_n", "sample_rank"))


def few_shot_sample(train: DataFrame, k: int, seed: int, group: Sequence[str] = SERIES,
                    row_id: str = "reading_id") -> tuple[DataFrame, DataFrame]:
    """Exactly k rows per group without replacement.

    Returns (sample, shortfall): groups with fewer than k rows give no
    sample rows and are listed in the shortfall table with their size.
    """
    group = list(group)
    sizes = train.groupBy(*group).agg(F.count(F.lit(1)).alias("available"))
    enough = sizes.filter(F.col("available") >= k).select(*group)
    ranked = _ranked(train.join(enough, group, "left_semi"), group, seed, row_id)
    sample = ranked.filter(F.col("sample_rank") <= k).drop("sample_rank")
    shortfall = sizes.filter(F.col("available") < k).withColumn("k", F.lit(k))
    return sample, shortfall


def stratified_subset(train: DataFrame, fraction: float, seed: int, label: str = "label",
                      group: Sequence[str] = SERIES, row_id: str = "reading_id") -> DataFrame:
    """Keeps floor(fraction * n) labels per group, shared among classes by largest remainder.

    Class c gets floor(t * n_c / n) rows of the t = floor(fraction * n);
    the leftover rows go one each to the classes with the largest
    remainders, ties to the smaller class name. Adds ``labeled`` and hides
    the label of every other row.
    """
    group = list(group)
    rows = train.filter(F.col(label).isNotNull())
    counts = rows.groupBy(*group, label).agg(F.count(F.lit(1)).alias("n_c"))
    totals = Window.partitionBy(*group)
    counts = (counts.withColumn("n", F.sum("n_c").over(totals))
              .withColumn("t", F.floor(F.col("n").cast("double") * F.lit(float(fraction)))))
    exact = F.col("t") * F.col("n_c")
    counts = (counts.withColumn("base", F.floor(exact / F.col("n")))
              .withColumn("rem", exact - F.col("base") * F.col("n")))
    order = Window.partitionBy(*group).orderBy(F.col("rem").desc(), F.col(label))
    counts = (counts.withColumn("_o", F.row_number().over(order))
              .withColumn("left", F.col("t") - F.sum("base").over(totals))
              .withColumn("quota", F.col("base") + (F.col("_o") <= F.col("left")).cast("long"))
              .select(*group, label, "quota"))
    ranked = _ranked(rows.join(counts, [*group, label]), [*group, label], seed, row_id)
    labeled = F.col("sample_rank") <= F.col("quota")
    return (ranked.withColumn("labeled", labeled)
            .withColumn(label, F.when(labeled, F.col(label)))
            .drop("quota", "sample_rank"))
