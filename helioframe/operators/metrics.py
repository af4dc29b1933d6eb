"""Scores of model outputs, grouped by any keys.

Each function takes a predictions table and grouping keys, so one job scores
every run, site, model and seed in a single pass with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import SKY_CLASSES


def regression_metrics(preds: DataFrame, group: Sequence[str], y: str = "y_true",
                       p: str = "y_pred") -> DataFrame:
    """n, skipped, RMSE, MAE, R² and range-normalised RMSE per group.

    Rows with a NULL prediction are skipped and counted. R² is 1 - SSE/SST;
    with a constant target it is 1 for an exact fit, else 0. nRMSE divides
    by the target range and is NULL when the range is zero.
    """
    group = list(group)
    yv, pv = F.col(y), F.col(p)
    scored = pv.isNotNull()
    err = F.when(scored, yv - pv)
    agg = preds.groupBy(*group).agg(
        F.count_if(scored).alias("n"), F.count_if(~scored).alias("skipped"),
        F.sum(err * err).alias("_sse"), F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(F.when(scored, yv)).alias("_var"),
        F.min(F.when(scored, yv)).alias("_lo"), F.max(F.when(scored, yv)).alias("_hi"))
    n = F.col("n")
    sst = F.col("_var") * n
    rmse = F.sqrt(F.col("_sse") / n)
    r2 = (F.when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .otherwise(F.lit(1.0) - F.col("_sse") / sst))
    rng = F.col("_hi") - F.col("_lo")
    return (agg.withColumns({
        "rmse": F.when(n > 0, rmse), "mae": F.when(n > 0, F.col("_sae") / n),
        "r2": F.when(n > 0, r2), "nrmse": F.when(rng != 0, rmse / rng)})
        .drop("_sse", "_sae", "_var", "_lo", "_hi"))


def class_counts(preds: DataFrame, group: Sequence[str], y: str = "true_label",
                 p: str = "pred_label", n: str | None = None) -> DataFrame:
    """Per group and class: support, predicted count and true positives.

    Classes are the labels occurring as true or predicted among rows with a
    known true label; labels compare exactly. A row stands for as many
    predictions as its column ``n`` says, or for one.
    """
    group = list(group)
    rows, each = preds.filter(F.col(y).isNotNull()), F.col(n) if n else F.lit(1)
    as_true = rows.select(*group, F.col(y).alias("label"), each.alias("_t"),
                          F.lit(0).alias("_p"), ((F.col(y) == F.col(p)).cast("int") * each).alias("_tp"))
    as_pred = rows.filter(F.col(p).isNotNull()).select(
        *group, F.col(p).alias("label"), F.lit(0).alias("_t"), each.alias("_p"),
        F.lit(0).alias("_tp"))
    return as_true.unionByName(as_pred).groupBy(*group, "label").agg(
        F.sum("_t").alias("support"), F.sum("_p").alias("predicted"), F.sum("_tp").alias("tp"))


def _with_class_scores(counts: DataFrame) -> DataFrame:
    tp, sup, prd = F.col("tp"), F.col("support"), F.col("predicted")
    precision = F.when(prd > 0, tp / prd).otherwise(F.lit(0.0))
    recall = F.when(sup > 0, tp / sup).otherwise(F.lit(0.0))
    out = counts.withColumns({"precision": precision, "recall": recall})
    pr = F.col("precision") + F.col("recall")
    return out.withColumn("f1", F.when(pr > 0, 2 * F.col("precision") * F.col("recall") / pr)
                          .otherwise(F.lit(0.0)))


def classification_metrics(preds: DataFrame, group: Sequence[str], y: str = "true_label",
                           p: str = "pred_label", n: str | None = None) -> DataFrame:
    """Accuracy, balanced accuracy and macro precision, recall and F1 per group.

    Balanced accuracy averages recall over classes that occur as true labels;
    the macro scores average over classes occurring as true or predicted.
    A ratio with a zero divisor counts as 0. ``n`` is that of ``class_counts``.
    """
    group = list(group)
    scores = _with_class_scores(class_counts(preds, group, y, p, n))
    return scores.groupBy(*group).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))


def per_class_metrics(preds: DataFrame, group: Sequence[str], y: str = "true_label",
                      p: str = "pred_label", digits: int = 3) -> DataFrame:
    """Precision, recall and F1 (rounded) and support per class, hardest class flagged.

    The hardest class has the lowest rounded F1, ties to the first name.
    """
    group = list(group)
    scores = _with_class_scores(class_counts(preds, group, y, p)).withColumns({
        c: F.round(F.col(c), digits) for c in ("precision", "recall", "f1")})
    order = Window.partitionBy(*group).orderBy("f1", "label")
    return (scores.withColumn("hardest", F.row_number().over(order) == 1)
            .select(*group, "label", "precision", "recall", "f1", "support", "hardest"))


def confusion_matrix(preds: DataFrame, group: Sequence[str], labels: Sequence[str] = SKY_CLASSES,
                     y: str = "true_label", p: str = "pred_label") -> DataFrame:
    """Dense true × predicted counts per group, zero cells included.

    Rows whose true or predicted label is not listed are ignored. The grid
    is generated per group with ``explode`` rather than joined.
    """
    group = list(group)
    labels = list(labels)
    counts = (preds.filter(F.col(y).isin(labels) & F.col(p).isin(labels))
              .groupBy(*group, F.col(y).alias("true_label"), F.col(p).alias("pred_label"))
              .agg(F.count(F.lit(1)).alias("count")))
    cells = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(q).alias("q"), F.lit(i * len(labels) + j)
                               .alias("o")) for i, t in enumerate(labels) for j, q in enumerate(labels)])
    grid = (preds.select(*group).distinct()
            .select(*group, F.explode(cells).alias("_c"))
            .select(*group, F.col("_c.t").alias("true_label"), F.col("_c.q").alias("pred_label"),
                    F.col("_c.o").alias("cell")))
    return (grid.join(counts, [*group, "true_label", "pred_label"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))


def seed_aggregate(log: DataFrame, setting: Sequence[str], score: str = "score",
                   order: Sequence[str] = ("logged_at", "experiment_id")) -> DataFrame:
    """n, mean, population deviation and the ordered values of a score per setting."""
    setting = list(setting)
    keyed = F.struct(*[F.col(c) for c in order], F.col(score).alias("_s"))
    return (log.groupBy(*setting).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean"),
        F.stddev_pop(score).alias("std"),
        F.array_sort(F.collect_list(keyed)).alias("_v"))
        .withColumn("values", F.transform("_v", lambda s: s["_s"]))
        .drop("_v"))
