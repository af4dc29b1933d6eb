"""Feature engineering with state fitted on training rows only.

Fitted state (means, deviations, vocabularies, tercile edges) is a small
per-meter table computed from ``split == 'train'`` rows and joined back on
the meter key; adaptive execution broadcasts it when its measured size is
small and falls back to a shuffle join when it is not. Test rows therefore
never influence what training rows see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index, cyclical_time_columns
from helioframe.operators.ordering import SERIES, series_positions, shift
from helioframe.sources.tables import WEATHER

TIME_FEATURES = ["hour_sin", "hour_cos", "month_sin", "month_cos", "doy_sin", "doy_cos"]
SCALED_WEATHER = ["temperature", "dew_point", "relative_humidity", "wind_speed", "pressure"]
# Leakage-safe feature sets per task. The sky condition is defined by GHI and
# clear-sky GHI, so neither (nor DHI, DNI or the zenith angle, which rebuild
# GHI) may be an input; power may use irradiance but never itself or its lags.
_SKY_FEATURES = WEATHER + ["cloud_type"] + TIME_FEATURES
TASK_FEATURES = {
    "sky_condition": _SKY_FEATURES,
    "power": _SKY_FEATURES + ["solar_zenith_angle", "dhi", "dni", "ghi", "clearsky_dhi", "clearsky_dni", "clearsky_ghi"],
}
NEVER_FEATURES = {
    "sky_condition": ["ghi", "clearsky_ghi", "k", "dhi", "dni", "solar_zenith_angle", "output_power"],
    "power": ["output_power"],
}


def add_lags(df: DataFrame, column: str = "output_power", lags: Sequence[int] = (1, 2, 6),
             series: Sequence[str] = SERIES) -> DataFrame:
    """``<column>_lag<n>``: the value n positions earlier in the series, NULL if none."""
    placed = df if "pos" in df.columns else series_positions(df, series)
    return shift(placed, column, list(lags), series)


def _clear_sky_group() -> dict:
    return {"k": clear_sky_index()}


FEATURE_GROUPS = {
    "clear_sky_index": _clear_sky_group,
    "cyclical_time": cyclical_time_columns,
}


def add_feature_groups(df: DataFrame, groups: Sequence[str] = ("clear_sky_index", "cyclical_time")
                       ) -> DataFrame:
    """Adds the named groups in one projection; an unknown name fails first."""
    unknown = [g for g in groups if g not in FEATURE_GROUPS]
    if unknown:
        raise ValueError(f"unknown feature groups {unknown}; known: {sorted(FEATURE_GROUPS)}")
    cols = {}
    for g in groups:
        cols.update(FEATURE_GROUPS[g]())
    return df.withColumns(cols)


def feature_columns(task: str) -> list[str]:
    if task not in TASK_FEATURES:
        raise ValueError(f"unknown task {task!r}; known: {sorted(TASK_FEATURES)}")
    cols = TASK_FEATURES[task]
    assert not set(cols) & set(NEVER_FEATURES[task])
    return list(cols)


def project_features(df: DataFrame, task: str, keep: Sequence[str] = ("reading_id",)) -> DataFrame:
    """Key columns, then the task's leakage-safe features in order."""
    cols = feature_columns(task)
    need = [c for c in TIME_FEATURES if c in cols and c not in df.columns]
    if need:
        df = df.withColumns(cyclical_time_columns())
    return df.select(*keep, *cols)


def fit_scaler(train: DataFrame, columns: Sequence[str], group: Sequence[str] = SERIES) -> DataFrame:
    """Per group and column: mean and population deviation, zero or undefined → 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    stats = train.groupBy(*group).agg(*aggs)
    return stats.withColumns({
        f"{c}_std": F.when((F.col(f"{c}_std") == 0) | F.col(f"{c}_std").isNull(), F.lit(1.0))
        .otherwise(F.col(f"{c}_std")) for c in columns})


def apply_scaler(df: DataFrame, stats: DataFrame, columns: Sequence[str],
                 group: Sequence[str] = SERIES, suffix: str = "_z") -> DataFrame:
    """Adds ``<c><suffix> = (c - mean) / std`` from fitted stats; NULL stays NULL."""
    joined = df.join(stats, list(group), "left")
    out = joined.withColumns({
        f"{c}{suffix}": (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_std") for c in columns})
    return out.drop(*[f"{c}_{s}" for c in columns for s in ("mean", "std")])


def standard_scale(split: DataFrame, columns: Sequence[str] = SCALED_WEATHER,
                   group: Sequence[str] = SERIES) -> DataFrame:
    stats = fit_scaler(split.filter(F.col("split") == "train"), columns, group)
    return apply_scaler(split, stats, columns, group)


def fit_vocabulary(train: DataFrame, column: str = "cloud_type",
                   group: Sequence[str] = SERIES) -> DataFrame:
    """Distinct non-null training values per group: the one-hot vocabulary."""
    return (train.filter(F.col(column).isNotNull())
            .select(*group, F.col(column).alias("code")).distinct())


def one_hot_long(df: DataFrame, vocab: DataFrame, column: str = "cloud_type",
                 group: Sequence[str] = SERIES, row_id: str = "reading_id") -> DataFrame:
    """One row per (row, vocabulary code): 1.0 when the value equals the code, else 0.0.

    Unseen and NULL values give 0.0 for every code.
    """
    return (df.select(row_id, *group, column).join(vocab, list(group))
            .select(row_id, "code", F.when(F.col(column) == F.col("code"), F.lit(1.0))
                    .otherwise(F.lit(0.0)).alias("value")))


def one_hot_wide(df: DataFrame, codes: Sequence[int], column: str = "cloud_type",
                 prefix: str = "cloud_type_") -> DataFrame:
    """One 0/1 column per code of a known vocabulary, appended in its place."""
    return df.withColumns({f"{prefix}{c}": F.when(F.col(column) == c, F.lit(1.0)).otherwise(F.lit(0.0))
                           for c in codes})


def fit_target_scaler(train: DataFrame, target: str = "output_power",
                      group: Sequence[str] = SERIES) -> DataFrame:
    return fit_scaler(train, [target], group)


def scale_target(df: DataFrame, stats: DataFrame, target: str = "output_power",
                 group: Sequence[str] = SERIES) -> DataFrame:
    """Adds ``y_z`` and the exact inverse ``y_back``."""
    joined = df.join(stats, list(group), "left")
    mean, std = F.col(f"{target}_mean"), F.col(f"{target}_std")
    return (joined.withColumn("y_z", (F.col(target) - mean) / std)
            .withColumn("y_back", F.col("y_z") * std + mean)
            .drop(f"{target}_mean", f"{target}_std"))


def fit_terciles(train: DataFrame, target: str = "output_power", group: Sequence[str] = SERIES
                 ) -> DataFrame:
    """Per group: the 1/3 and 2/3 quantiles of the training target, linearly interpolated."""
    q = train.groupBy(*group).agg(F.percentile(target, [1.0 / 3.0, 2.0 / 3.0]).alias("_q"))
    return q.select(*group, F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high"))


def regime_label(value: str = "output_power", low: str = "low", high: str = "high"):
    v = F.col(value)
    return (F.when(v <= F.col(low), F.lit("Low")).when(v > F.col(high), F.lit("High"))
            .when(v.isNotNull(), F.lit("Medium")))


WINDOW_BLOCK = 512


def sequence_windows(scaled: DataFrame, features: Sequence[str], target: str = "output_power",
                     k: int = 12, series: Sequence[str] = SERIES, keep: Sequence[str] = ()) -> DataFrame:
    """Windows of the k preceding rows' feature arrays, per series and split part.

    Every part is cut into blocks of consecutive rows, and the last k rows of a
    block are also sent to the next one, where windows are then built without any
    other copies. A part of n rows yields max(n - k, 0) windows; windows never cross
    the split. ``keep`` names further columns of the windows' own rows to return.
    """
    series, place = list(series), F.col("_p") - 1
    part_pos = F.when(F.col("split") == "train", F.col("pos")).otherwise(F.col("pos") - F.col("cut"))
    size = max(WINDOW_BLOCK, k)
    rows = scaled.select("reading_id", *series, "split", part_pos.alias("_p"), F.array(*[F.col(c).cast("double") for c in features]).alias("_f"),
                         F.col(target).alias("target"), *keep)
    own = F.floor(place / size)
    rows = rows.withColumn("_b", F.explode(F.when(place % size >= size - k, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy(*series, "split", "_b").orderBy("_p").rowsBetween(-k, -1)
    return (rows.withColumn("features", F.collect_list("_f").over(before))
            .filter((F.col("_b") == own) & (F.col("_p") > k))
            .select("reading_id", *series, "split", "features", "target", *keep))
