"""Model jobs: linear forecasts, baselines and principal components per meter.

Every model is fitted on each meter's training rows only (the earliest 80%
of its readings) and scored on its test rows, all meters in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.operators import linear as lin
from helioframe.operators.metrics import regression_metrics
from helioframe.operators.splits import chronological_split
from helioframe.plans.datasets import K_SQL_EXPR, SKY_LABEL_SQL_EXPR, SPLIT_CTE, split_readings, with_sky_label
from helioframe.sources.tables import readings

# Inputs of the linear power models.
LINEAR_FEATURES = ["ghi", "clearsky_ghi", "temperature", "relative_humidity", "wind_speed",
                   "solar_zenith_angle"]
# Weather inputs of the principal components.
PCA_FEATURES = ["temperature", "dew_point", "relative_humidity", "wind_speed", "pressure",
                "precipitable_water", "surface_albedo", "wind_direction"]
LEARNING_FRACTIONS = [0.2, 0.4, 0.6, 0.8, 1.0]


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def fit_power_model(split: DataFrame, alpha: float = 0.0, group=("meter_id",)) -> DataFrame:
    """Linear power model per group on complete training rows, standardized on those rows."""
    fit_rows = lin.complete_rows(_train(split), LINEAR_FEATURES)
    return lin.fit_linear(fit_rows, LINEAR_FEATURES, "output_power", list(group), alpha)


def ridge_predictions(split: DataFrame, alpha: float = 1.0) -> DataFrame:
    model = fit_power_model(split, alpha)
    return (lin.predict_linear(_test(split), model, LINEAR_FEATURES, ["meter_id"])
            .select("reading_id", "meter_id", F.col("output_power").alias("y_true"), "y_pred"))


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression of output power on scaled weather and irradiance, per meter."""
    return ridge_predictions(split_readings(spark, data_dir), alpha)


def learning_curve_scores(split: DataFrame) -> DataFrame:
    train = _train(split)
    scale = lin.scaling_stats(lin.complete_rows(train, LINEAR_FEATURES), LINEAR_FEATURES, ["meter_id"])
    fractions = F.array(*[F.lit(f) for f in LEARNING_FRACTIONS])
    grown = (train.withColumn("fraction", F.explode(fractions))
             .filter(F.col("pos") <= F.floor(F.col("cut").cast("double") * F.col("fraction"))))
    fit_rows = lin.complete_rows(grown, LINEAR_FEATURES)
    model = lin.fit_linear(fit_rows, LINEAR_FEATURES, "output_power", ["meter_id", "fraction"], 0.0,
                           _per_fraction(scale))
    test = lin.complete_rows(_test(split), LINEAR_FEATURES).withColumn("fraction", F.explode(fractions))
    preds = lin.predict_linear(test, model, LINEAR_FEATURES, ["meter_id", "fraction"])
    scores = regression_metrics(preds.withColumnRenamed("output_power", "y_true"), ["meter_id", "fraction"])
    return (scores.join(model.select("meter_id", "fraction", "n_fit"), ["meter_id", "fraction"])
            .select("meter_id", "fraction", "n_fit", "rmse", "mae"))


def _per_fraction(scale: DataFrame) -> DataFrame:
    return scale.withColumn("fraction", F.explode(F.array(*[F.lit(f) for f in LEARNING_FRACTIONS])))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of least squares fitted on the earliest 20% to 100% of each meter's training rows."""
    return learning_curve_scores(split_readings(spark, data_dir))


def history_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares trained on a meter's short export against its long export, each split on its own."""
    rows = readings(spark, data_dir)
    kind = (F.when(F.col("source_name").contains("3yr"), F.lit("short"))
            .when(F.col("source_name").contains("5hr-daily"), F.lit("long")))
    rows = rows.withColumn("history", kind).filter(F.col("history").isNotNull())
    both = (rows.groupBy("meter_id").agg(F.count_distinct("history").alias("_h"))
            .filter(F.col("_h") == 2).select("meter_id"))
    split = chronological_split(rows.join(both, "meter_id", "left_semi"), 0.8, ["meter_id", "history"])
    model = fit_power_model(split, 0.0, ["meter_id", "history"])
    test = lin.complete_rows(_test(split), LINEAR_FEATURES)
    preds = lin.predict_linear(test, model, LINEAR_FEATURES, ["meter_id", "history"])
    scores = regression_metrics(preds.withColumnRenamed("output_power", "y_true"), ["meter_id", "history"])
    return (model.select("meter_id", "history", F.col("n_fit").alias("n_train"))
            .join(scores, ["meter_id", "history"], "left")
            .select("meter_id", "history", "n_train", F.coalesce(F.col("n"), F.lit(0)).alias("n_test"),
                    "rmse", "mae"))


def default_source_meter(rows: DataFrame) -> int:
    """The first meter of site 1, else the first meter."""
    got = rows.agg(F.min(F.when(F.col("site_id") == 1, F.col("meter_id"))), F.min("meter_id")).first()
    return got[0] if got[0] is not None else got[1]


def cross_site_zero_shot(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """A source meter's least-squares model scored on every other meter's test rows."""
    split = split_readings(spark, data_dir)
    source = default_source_meter(split) if source is None else source
    src = split.filter(F.col("meter_id") == source)
    means = _train(split).groupBy("meter_id").agg(F.avg("output_power").alias("train_mean"))
    model = (fit_power_model(src).join(means, "meter_id")
             .select(F.col("meter_id").alias("source_meter"), "intercept", "weights", "scale_mean",
                     "scale_std", F.col("train_mean").alias("source_mean")))
    test = (lin.complete_rows(_test(split).filter(F.col("meter_id") != source), LINEAR_FEATURES)
            .withColumn("source_meter", F.lit(source).cast("long")))
    scored = test.join(means, "meter_id").join(F.broadcast(model), "source_meter")
    pred = F.col("intercept")
    for j, c in enumerate(LINEAR_FEATURES):
        pred = pred + F.col("weights")[j] * (F.col(c) - F.col("scale_mean")[j]) / F.col("scale_std")[j]
    scored = scored.withColumn("p", pred)
    sq = lambda e: F.sqrt(F.avg(F.pow(F.col("output_power") - e, 2)))
    return scored.groupBy(F.col("meter_id").alias("target_meter_id")).agg(
        F.count(F.lit(1)).alias("n"), sq(F.col("p")).alias("rmse_zero_shot"),
        sq(F.col("train_mean")).alias("rmse_target_mean"),
        sq(F.col("p") * F.col("train_mean") / F.nullif("source_mean", F.lit(0.0))).alias("rmse_rescaled"))


def constant_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean power and majority sky class per meter, scored on its test rows."""
    split = with_sky_label(split_readings(spark, data_dir))
    train = _train(split)
    fitted = train.groupBy("meter_id").agg(F.avg("output_power").alias("mean_pred"))
    counts = train.filter(F.col("label").isNotNull()).groupBy("meter_id", "label").agg(F.count(F.lit(1)).alias("c"))
    majority = (counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("meter_id").orderBy(F.col("c").desc(), "label")))
        .filter("_r = 1").select("meter_id", F.col("label").alias("majority")))
    state = fitted.join(majority, "meter_id", "left")
    test = _test(split).join(state, "meter_id")
    labeled = F.col("label").isNotNull()
    return test.groupBy("meter_id").agg(
        F.first("mean_pred").alias("mean_pred"), F.first("majority").alias("majority"),
        F.sqrt(F.avg(F.pow(F.col("output_power") - F.col("mean_pred"), 2))).alias("rmse"),
        (F.count_if(labeled & (F.col("label") == F.col("majority"))) / F.count_if(labeled)).alias("_acc"),
        F.count_if(labeled).alias("_n")).select(
        "meter_id", "mean_pred", "majority", "rmse", F.when(F.col("_n") > 0, F.col("_acc")).alias("accuracy"))


def pca_inputs(split: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Complete rows, their training scale and the fitted components per meter."""
    rows = lin.complete_rows(split, PCA_FEATURES)
    train = _train(rows)
    scale = lin.scaling_stats(train, PCA_FEATURES, ["meter_id"])
    components = lin.fit_pca(train, PCA_FEATURES, ["meter_id"], scale)
    return rows, scale, components


def _standardized(rows: DataFrame, scale: DataFrame) -> DataFrame:
    z = F.array(*[(F.col(c) - F.col("scale_mean")[j]) / F.col("scale_std")[j]
                  for j, c in enumerate(PCA_FEATURES)])
    return rows.join(scale, "meter_id").withColumn("_z", z)


def _project(components: str = "components", z: str = "_z"):
    return F.transform(F.col(components), lambda comp: F.aggregate(
        F.zip_with(comp, F.col(z), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))


def pca_project(spark: SparkSession, data_dir: str, d: int = 2) -> DataFrame:
    """Each meter's rows projected on the top d components of its training weather."""
    rows, scale, comps = pca_inputs(split_readings(spark, data_dir))
    d = min(d, len(PCA_FEATURES))
    z = _standardized(rows, scale).join(comps.select("meter_id", "components"), "meter_id")
    return z.select("reading_id", "meter_id", "split", F.slice(_project(), 1, d).alias("z"))


def pca_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance and test reconstruction error per meter and number of components."""
    rows, scale, comps = pca_inputs(split_readings(spark, data_dir))
    p = len(PCA_FEATURES)
    test = (_standardized(_test(rows), scale).join(comps.select("meter_id", "components"), "meter_id")
            .withColumn("_proj", _project()))
    sq = lambda arr: F.aggregate(F.transform(arr, lambda x: x * x), F.lit(0.0), lambda a, x: a + x)
    dims = F.sequence(F.lit(1), F.lit(p))
    errs = (test.withColumn("d", F.explode(dims))
            .withColumn("_e", (sq(F.col("_z")) - sq(F.slice("_proj", 1, F.col("d")))) / p)
            .groupBy("meter_id", "d").agg(F.avg("_e").alias("recon_mse")))
    total = F.aggregate(F.col("eigenvalues"), F.lit(0.0), lambda a, x: a + x)
    explained = (comps.withColumn("d", F.explode(dims))
                 .withColumn("explained", F.when(total > 0, F.aggregate(
                     F.slice("eigenvalues", 1, F.col("d")), F.lit(0.0), lambda a, x: a + x) / total))
                 .select("meter_id", "d", "explained"))
    return (explained.join(errs, ["meter_id", "d"], "left")
            .select("meter_id", F.col("d").cast("int").alias("d"), "explained", "recon_mse"))


CONSTANT_BASELINES_SQL = f"""
WITH {SPLIT_CTE}, l AS (SELECT *, {SKY_LABEL_SQL_EXPR} AS label FROM (SELECT *, {K_SQL_EXPR} AS k FROM s)),
m AS (SELECT meter_id, avg(output_power) AS mean_pred FROM l WHERE split = 'train' GROUP BY meter_id),
c AS (SELECT meter_id, label, count(*) AS c FROM l WHERE split = 'train' AND label IS NOT NULL GROUP BY ALL),
j AS (SELECT meter_id, label AS majority FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY c DESC, label) AS r FROM c) WHERE r = 1)
SELECT l.meter_id, any_value(mean_pred) AS mean_pred, any_value(majority) AS majority,
  sqrt(avg((output_power - mean_pred) ^ 2)) AS rmse,
  CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = majority) / count(label) END AS accuracy
FROM l JOIN m USING (meter_id) LEFT JOIN j USING (meter_id) WHERE split = 'test' GROUP BY l.meter_id
"""
