"""Least squares, ridge and principal components from per-group sufficient statistics.

A linear fit only needs the means and covariances of its inputs, which one
grouped aggregate collects with map-side combining, however many rows a
group has. The small per-group systems are then solved by a grouped pandas
function over the statistics table (one row per group), so neither a group's
rows nor all groups' systems pass through one task or the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.session import ship_package


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def scaling_stats(rows: DataFrame, features: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Per group: arrays of feature means and population deviations (zero → 1)."""
    agg = rows.groupBy(*group).agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
                                   *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)])
    s = [F.when((F.col(f"_s{i}") == 0) | F.col(f"_s{i}").isNull(), F.lit(1.0)).otherwise(F.col(f"_s{i}"))
         for i in range(len(features))]
    return agg.select(*group, F.array(*[F.col(f"_m{i}") for i in range(len(features))]).alias("scale_mean"),
                      F.array(*s).alias("scale_std"))


def moment_stats(rows: DataFrame, features: Sequence[str], target: str, group: Sequence[str]) -> DataFrame:
    """Per group: n, means of inputs and target, and their population covariances."""
    p = len(features)
    cols = list(features) + [target]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"_a{i}") for i, c in enumerate(cols)]
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    agg = rows.groupBy(*group).agg(*aggs)
    cov = [F.col(f"_c{min(i, j)}_{max(i, j)}") for i in range(p + 1) for j in range(p + 1)]
    return agg.select(*group, "n", F.array(*[F.col(f"_a{i}") for i in range(p + 1)]).alias("means"),
                      F.array(*cov).alias("cov"))


MODEL_FIELDS = [T.StructField("intercept", T.DoubleType()),
                T.StructField("weights", T.ArrayType(T.DoubleType())),
                T.StructField("scale_mean", T.ArrayType(T.DoubleType())),
                T.StructField("scale_std", T.ArrayType(T.DoubleType())),
                T.StructField("n_fit", T.LongType())]


def _solver(p: int, alpha: float, keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n = int(r["n"])
            means = np.asarray(r["means"], dtype=float)
            cov = np.asarray(r["cov"], dtype=float).reshape(p + 1, p + 1)
            m = np.asarray(r["scale_mean"], dtype=float)
            s = np.asarray(r["scale_std"], dtype=float)
            czz = cov[:p, :p] / np.outer(s, s)
            czy = cov[:p, p] / s
            a = n * czz + alpha * np.eye(p)
            w = np.linalg.lstsq(a, n * czy, rcond=None)[0]
            zbar = (means[:p] - m) / s
            b = means[p] - float(w @ zbar)
            out.append({**{k: r[k] for k in keys}, "intercept": b, "weights": w.tolist(),
                        "scale_mean": m.tolist(), "scale_std": s.tolist(), "n_fit": n})
        return pd.DataFrame(out, columns=keys + [f.name for f in MODEL_FIELDS])
    return solve


def fit_linear(rows: DataFrame, features: Sequence[str], target: str, group: Sequence[str],
               alpha: float = 0.0, scale: DataFrame | None = None) -> DataFrame:
    """Per group: minimizes Σ(y - b - w·z)² + alpha·|w|², z the standardized inputs, b free.

    ``rows`` are the fitting rows (no NULL inputs). ``scale`` gives per-group
    ``scale_mean`` and ``scale_std`` arrays; by default they come from the
    fitting rows themselves. alpha = 0 is ordinary least squares.
    """
    ship_package(rows.sparkSession)
    group = list(group)
    features = list(features)
    stats = moment_stats(rows, features, target, group)
    scale = scale if scale is not None else scaling_stats(rows, features, group)
    joined = stats.join(scale, group)
    schema = T.StructType([rows.schema[g] for g in group] + MODEL_FIELDS)
    return joined.groupBy(*group).applyInPandas(_solver(len(features), float(alpha), group), schema)


def predict_linear(df: DataFrame, model: DataFrame, features: Sequence[str], on: Sequence[str],
                   name: str = "y_pred") -> DataFrame:
    """b + Σ w_j (x_j - m_j) / s_j; NULL when an input is NULL or no model matches."""
    joined = df.join(model.select(*on, "intercept", "weights", "scale_mean", "scale_std"), list(on), "left")
    pred = F.col("intercept")
    for j, c in enumerate(features):
        pred = pred + F.col("weights")[j] * (F.col(c) - F.col("scale_mean")[j]) / F.col("scale_std")[j]
    return joined.withColumn(name, pred).drop("intercept", "weights", "scale_mean", "scale_std")


PCA_FIELDS = [T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
              T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType())))]


def _eigen(p: int, keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            cov = np.asarray(r["cov"], dtype=float).reshape(p + 1, p + 1)[:p, :p]
            s = np.asarray(r["scale_std"], dtype=float)
            corr = cov / np.outer(s, s)
            vals, vecs = np.linalg.eigh(corr)
            order = np.argsort(vals)[::-1]
            vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
            for k in range(p):
                if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
                    vecs[:, k] = -vecs[:, k]
            out.append({**{k: r[k] for k in keys}, "eigenvalues": vals.tolist(),
                        "components": vecs.T.tolist()})
        return pd.DataFrame(out, columns=keys + [f.name for f in PCA_FIELDS])
    return solve


def fit_pca(rows: DataFrame, features: Sequence[str], group: Sequence[str], scale: DataFrame) -> DataFrame:
    """Per group: eigenvalues (descending) and unit components of the standardized covariance.

    Each component is signed so its largest-magnitude loading is positive.
    """
    ship_package(rows.sparkSession)
    group = list(group)
    features = list(features)
    stats = moment_stats(rows.withColumn("_one", F.lit(0.0)), features, "_one", group)
    schema = T.StructType([rows.schema[g] for g in group] + PCA_FIELDS)
    return stats.join(scale, group).groupBy(*group).applyInPandas(_eigen(len(features), group), schema)


def _part_solver(p: int, alpha: float, group: list[str], part: list[str], earlier: bool):
    """Combines the moments of a group's parts; a part's model comes from those before it, or from all others."""
    def joined(a, b):
        (n, mean, spread), (m, other, more) = a, b
        apart = other - mean
        return n + m, mean + apart * m / (n + m), spread + more + np.outer(apart, apart) * (n * m / (n + m))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(part).reset_index(drop=True)
        moments = [(int(n), np.asarray(m, float), int(n) * np.asarray(c, float).reshape(p + 1, p + 1)) for n, m, c in zip(pdf["n"], pdf["means"], pdf["cov"])]
        none = (0, np.zeros(p + 1), np.zeros((p + 1, p + 1)))
        before, after = [none], [none]
        for k in range(len(moments) - 1):
            before.append(joined(before[-1], moments[k]))
            after.append(joined(after[-1], moments[-1 - k]))
        rows = []
        for k, rest in enumerate(reversed(after)):
            n, mean, spread = before[k] if earlier or not rest[0] else rest if not before[k][0] else joined(before[k], rest)
            if n:
                variance = np.diag(spread)[:p] / n
                # What rounding leaves of a constant input's variance is none.
                scale = np.sqrt(np.where(variance > 1e-20 * np.maximum(mean[:p] ** 2, 1), variance, 1.0))
                inner = spread[:p, :p] / np.outer(scale, scale) + alpha * np.eye(p)
                weights = np.linalg.lstsq(inner, spread[:p, p] / scale, rcond=None)[0]
                rows.append([*pdf.loc[k, group + part], mean[p], weights.tolist(), mean[:p].tolist(), scale.tolist(), n])
        return pd.DataFrame(rows, columns=group + part + [f.name for f in MODEL_FIELDS])
    return solve


def fit_across_parts(rows: DataFrame, features: Sequence[str], target: str, group: Sequence[str], part: Sequence[str],
                     alpha: float = 0.0, earlier: bool = False) -> DataFrame:
    """One linear model for every part of a group, fitted on all its other parts, or on the ``earlier`` ones alone.

    The rows are read once, for the moments of each part; the fits combine these. Inputs are
    standardized on the fitted rows, so ``intercept`` is their mean target. Parts without
    rows to fit get no model.
    """
    ship_package(rows.sparkSession)
    group, part = list(group), list(part)
    stats = moment_stats(rows, list(features), target, group + part)
    schema = T.StructType([rows.schema[c] for c in group + part] + MODEL_FIELDS)
    return stats.groupBy(*group).applyInPandas(_part_solver(len(features), float(alpha), group, part, earlier), schema)
