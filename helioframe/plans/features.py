"""Feature jobs: indices, calendar encodings, lags, scaling, encodings, labels and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index, cyclical_time_columns, sky_condition
from helioframe.operators import features as fe
from helioframe.plans.datasets import (K_SQL_EXPR, SKY_LABEL_SQL_EXPR, SPLIT_CTE, materialize,
                                       quantile_sql, split_readings)
from helioframe.sources.tables import readings


def clear_sky_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = GHI / clear-sky GHI of every reading, NULL without a positive divisor."""
    return readings(spark, data_dir).select("reading_id", clear_sky_index().alias("k"))


def cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day, month and day of year as sine and cosine pairs."""
    cols = cyclical_time_columns()
    return readings(spark, data_dir).select("reading_id", *[cols[c].alias(c) for c in fe.TIME_FEATURES])


def sky_condition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear, Partly Cloudy or Overcast from the clear-sky index."""
    rows = readings(spark, data_dir).select("reading_id", clear_sky_index().alias("k"))
    return rows.withColumn("label", sky_condition("k"))


def lag_features(spark: SparkSession, data_dir: str, lags=(1, 2, 6)) -> DataFrame:
    """Output power 1, 2 and 6 positions earlier in each meter's series."""
    rows = readings(spark, data_dir).select("reading_id", "meter_id", "ts", "output_power")
    lagged = fe.add_lags(rows, "output_power", lags)
    return lagged.select("reading_id", "meter_id", *[f"output_power_lag{n}" for n in lags])


def feature_groups(spark: SparkSession, data_dir: str,
                   groups=("clear_sky_index", "cyclical_time")) -> DataFrame:
    """The named feature groups added in one projection."""
    rows = fe.add_feature_groups(readings(spark, data_dir), groups)
    cols = (["k"] if "clear_sky_index" in groups else []) + \
           (fe.TIME_FEATURES if "cyclical_time" in groups else [])
    return rows.select("reading_id", *cols)


def feature_projection(spark: SparkSession, data_dir: str, task: str = "power") -> DataFrame:
    """The leakage-safe feature set of a task, target excluded."""
    return fe.project_features(readings(spark, data_dir), task)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather columns standardized with each meter's training mean and deviation."""
    scaled = fe.standard_scale(split_readings(spark, data_dir))
    return scaled.select("reading_id", "meter_id", "split",
                         *[f"{c}_z" for c in fe.SCALED_WEATHER])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud type one-hot encoded with each meter's training vocabulary, long form."""
    split = split_readings(spark, data_dir)
    vocab = fe.fit_vocabulary(split.filter(F.col("split") == "train"))
    return fe.one_hot_long(split, vocab)


def _default_meters(rows: DataFrame) -> tuple[int, int]:
    """First meter of site 1, and the first meter of any other site."""
    got = rows.agg(F.min(F.when(F.col("site_id") == 1, F.col("meter_id"))).alias("s"),
                   F.min(F.when(F.col("site_id") != 1, F.col("meter_id"))).alias("t")).first()
    source = got["s"] if got["s"] is not None else got["t"]
    return source, got["t"] if got["t"] is not None else source


def preprocess_long(split: DataFrame, source: int, target: int) -> DataFrame:
    """Scales and encodes the target meter's rows with the source meter's training state."""
    train = split.filter((F.col("meter_id") == source) & (F.col("split") == "train"))
    stats = fe.fit_scaler(train, fe.SCALED_WEATHER).withColumn("meter_id", F.lit(target))
    vocab = fe.fit_vocabulary(train).withColumn("meter_id", F.lit(target))
    rows = split.filter(F.col("meter_id") == target)
    numeric = fe.apply_scaler(rows, stats, fe.SCALED_WEATHER)
    num_long = numeric.select("reading_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}_z").alias("value"))
        for c in fe.SCALED_WEATHER])).alias("_f")).select("reading_id", "_f.feature", "_f.value")
    cat = (fe.one_hot_long(rows, vocab)
           .select("reading_id", F.concat(F.lit("cloud_type_"), F.col("code").cast("string"))
                   .alias("feature"), "value"))
    return num_long.unionByName(cat)


def preprocess(spark: SparkSession, data_dir: str, source: int | None = None,
               target: int | None = None) -> DataFrame:
    """Scaling and one-hot state fitted on one meter, applied to another meter's rows."""
    split = split_readings(spark, data_dir)
    if source is None or target is None:
        s, t = _default_meters(split)
        source = s if source is None else source
        target = t if target is None else target
    return preprocess_long(split, source, target)


def target_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output power standardized on each meter's training rows, and inverted."""
    split = split_readings(spark, data_dir)
    stats = fe.fit_target_scaler(split.filter(F.col("split") == "train"))
    return fe.scale_target(split, stats).select("reading_id", "meter_id", "y_z", "y_back")


def tercile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium or High by terciles of each meter's training output power."""
    split = split_readings(spark, data_dir)
    edges = fe.fit_terciles(split.filter(F.col("split") == "train"))
    return (split.join(edges, "meter_id", "left")
            .select("reading_id", "meter_id", "split", "low", "high",
                    fe.regime_label().alias("label")))


SEQUENCE_FEATURES = ["temperature_z", "relative_humidity_z", "wind_speed_z", "y_z"]


def sequence_windows(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The previous k scaled rows of each reading, for forecasting its raw power."""
    split = split_readings(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    cols = ["temperature", "relative_humidity", "wind_speed"]
    scaled = fe.apply_scaler(split, fe.fit_scaler(train, cols), cols)
    scaled = fe.scale_target(scaled, fe.fit_target_scaler(train))
    return fe.sequence_windows(scaled, SEQUENCE_FEATURES, k=k)


def build_training_dataset(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model-ready rows for the power task and the fitted state per meter.

    Adds k and cyclical time, scales the weather columns and labels the
    regime with statistics of each meter's training rows only.
    """
    train = split.filter(F.col("split") == "train")
    scaler = fe.fit_scaler(train, fe.SCALED_WEATHER)
    edges = fe.fit_terciles(train)
    state = scaler.join(edges, "meter_id", "full")
    rows = fe.add_feature_groups(split)
    rows = fe.apply_scaler(rows, scaler, fe.SCALED_WEATHER).join(edges, "meter_id", "left")
    rows = rows.withColumn("regime", fe.regime_label()).drop("low", "high")
    return rows, state


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted model-ready table; its fitted state is written beside it."""
    rows, state = build_training_dataset(split_readings(spark, data_dir))
    materialize(spark, state, "training_state")
    out = rows.select("reading_id", "meter_id", "split", *[f"{c}_z" for c in fe.SCALED_WEATHER],
                      "k", "regime", "output_power")
    return materialize(spark, out, "training_dataset")


CLEAR_SKY_INDEX_SQL = f"SELECT reading_id, {K_SQL_EXPR} AS k FROM meter_readings"

_CYC = """sin(2 * pi() * (hour + minute / 60.0) / 24) AS hour_sin,
  cos(2 * pi() * (hour + minute / 60.0) / 24) AS hour_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * dayofyear(make_date(year, month, day)) / 366) AS doy_sin,
  cos(2 * pi() * dayofyear(make_date(year, month, day)) / 366) AS doy_cos"""

CYCLICAL_TIME_SQL = f"SELECT reading_id, {_CYC} FROM meter_readings"

SKY_CONDITION_LABELS_SQL = f"""
SELECT reading_id, k, {SKY_LABEL_SQL_EXPR} AS label
FROM (SELECT reading_id, {K_SQL_EXPR} AS k FROM meter_readings)
"""

LAG_FEATURES_SQL = """
WITH r AS (SELECT *, make_timestamp(year, month, day, hour, minute, 0) AS ts,
                  CASE WHEN isnan(output_power) THEN NULL ELSE output_power END AS y FROM meter_readings)
SELECT reading_id, meter_id,
  lag(y, 1) OVER w AS output_power_lag1, lag(y, 2) OVER w AS output_power_lag2,
  lag(y, 6) OVER w AS output_power_lag6
FROM r WINDOW w AS (PARTITION BY meter_id ORDER BY ts, reading_id)
"""

FEATURE_GROUPS_SQL = f"SELECT reading_id, {K_SQL_EXPR} AS k, {_CYC} FROM meter_readings"

FEATURE_PROJECTION_SQL = f"""
SELECT reading_id, dew_point, surface_albedo, wind_speed, precipitable_water, wind_direction, relative_humidity,
  temperature, pressure, cloud_type, {_CYC},
  solar_zenith_angle, dhi, dni, ghi, clearsky_dhi, clearsky_dni, clearsky_ghi FROM meter_readings
"""

_STATS = ", ".join(
    f"avg({c}) AS {c}_m, CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 "
    f"ELSE stddev_pop({c}) END AS {c}_s" for c in fe.SCALED_WEATHER + ["output_power"])

STANDARD_SCALE_SQL = f"""
WITH {SPLIT_CTE}, st AS (SELECT meter_id, {_STATS} FROM s WHERE split = 'train' GROUP BY meter_id)
SELECT reading_id, meter_id, split,
  {', '.join(f'({c} - {c}_m) / {c}_s AS {c}_z' for c in fe.SCALED_WEATHER)}
FROM s JOIN st USING (meter_id)
"""

ONE_HOT_SQL = f"""
WITH {SPLIT_CTE}, v AS (SELECT DISTINCT meter_id, cloud_type AS code FROM s
                        WHERE split = 'train' AND cloud_type IS NOT NULL)
SELECT reading_id, code, CASE WHEN cloud_type = code THEN 1.0 ELSE 0.0 END AS value
FROM s JOIN v USING (meter_id)
"""

PREPROCESS_SQL = f"""
WITH {SPLIT_CTE},
src AS (SELECT coalesce((SELECT min(meter_id) FROM s WHERE site_id = 1),
                        (SELECT min(meter_id) FROM s WHERE site_id <> 1)) AS m),
tgt AS (SELECT coalesce((SELECT min(meter_id) FROM s WHERE site_id <> 1), (SELECT m FROM src)) AS m),
st AS (SELECT {_STATS} FROM s WHERE split = 'train' AND meter_id = (SELECT m FROM src)),
v AS (SELECT DISTINCT cloud_type AS code FROM s WHERE split = 'train' AND cloud_type IS NOT NULL
      AND meter_id = (SELECT m FROM src)),
t AS (SELECT * FROM s WHERE meter_id = (SELECT m FROM tgt))
SELECT reading_id, f.feature, f.value FROM (
  SELECT reading_id, unnest([{', '.join(f"{{'feature': '{c}', 'value': ({c} - {c}_m) / {c}_s}}" for c in fe.SCALED_WEATHER)}]) AS f
  FROM t, st)
UNION ALL
SELECT reading_id, 'cloud_type_' || code::VARCHAR, CASE WHEN cloud_type = code THEN 1.0 ELSE 0.0 END
FROM t, v
"""

TARGET_SCALE_SQL = f"""
WITH {SPLIT_CTE}, st AS (SELECT meter_id, {_STATS} FROM s WHERE split = 'train' GROUP BY meter_id)
SELECT reading_id, meter_id, (output_power - output_power_m) / output_power_s AS y_z,
  ((output_power - output_power_m) / output_power_s) * output_power_s + output_power_m AS y_back
FROM s JOIN st USING (meter_id)
"""

TERCILE_LABELS_SQL = f"""
WITH {SPLIT_CTE}, e AS (
  SELECT meter_id, {quantile_sql('output_power', '1 / 3')} AS low, {quantile_sql('output_power', '2 / 3')} AS high
  FROM s WHERE split = 'train' GROUP BY meter_id)
SELECT reading_id, meter_id, split, low, high,
  CASE WHEN output_power <= low THEN 'Low' WHEN output_power > high THEN 'High' ELSE 'Medium' END AS label
FROM s LEFT JOIN e USING (meter_id)
"""

SEQUENCE_WINDOWS_SQL = f"""
WITH {SPLIT_CTE}, st AS (SELECT meter_id, {_STATS} FROM s WHERE split = 'train' GROUP BY meter_id),
z AS (
  SELECT reading_id, meter_id, split, output_power,
    CASE WHEN split = 'train' THEN pos ELSE pos - cut END AS pp,
    [(temperature - temperature_m) / temperature_s, (relative_humidity - relative_humidity_m) / relative_humidity_s,
     (wind_speed - wind_speed_m) / wind_speed_s, (output_power - output_power_m) / output_power_s] AS f
  FROM s JOIN st USING (meter_id)
), w AS (
  SELECT *, list(f) OVER (PARTITION BY meter_id, split ORDER BY pp
                          ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS features FROM z
)
SELECT reading_id, meter_id, split, features, output_power AS target FROM w WHERE pp > 12
"""

TRAINING_DATASET_SQL = f"""
WITH {SPLIT_CTE}, st AS (SELECT meter_id, {_STATS} FROM s WHERE split = 'train' GROUP BY meter_id),
e AS (SELECT meter_id, {quantile_sql('output_power', '1 / 3')} AS low, {quantile_sql('output_power', '2 / 3')} AS high
      FROM s WHERE split = 'train' GROUP BY meter_id)
SELECT reading_id, meter_id, split,
  {', '.join(f'({c} - {c}_m) / {c}_s AS {c}_z' for c in fe.SCALED_WEATHER)},
  {K_SQL_EXPR} AS k,
  CASE WHEN output_power <= low THEN 'Low' WHEN output_power > high THEN 'High' ELSE 'Medium' END AS regime,
  output_power
FROM s JOIN st USING (meter_id) LEFT JOIN e USING (meter_id)
"""
