"""Trees, forests, boosting and the model studies built on them.

Every meter has its own model, fitted on its training rows alone and scored on
its test rows. A meter whose rows fit in a task is fitted there, all meters side by
side; larger ones are fitted a few at a time by MLlib, which grows each tree
level by level over the distributed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import SKY_CLASSES
from helioframe.operators import features as fe
from helioframe.operators import linear as lin
from helioframe.operators.groups import large_groups
from helioframe.operators.metrics import classification_metrics, regression_metrics
from helioframe.operators.stored_models import KINDS, apply_models, fit_models
from helioframe.operators.trees import predict_by_group
from helioframe.plans.classification import cloud_codes_seen, sky_dataset
from helioframe.plans.datasets import split_readings
from helioframe.plans.evaluation import winners
from helioframe.plans.forecasting import SEEDS, scores_as_results
from helioframe.session import materialize, run_folder
from helioframe.sources import results_log as rl
from helioframe.sources.tables import table

POWER_NUMERIC = [c for c in fe.TASK_FEATURES["power"] if c != "cloud_type"]

# MLlib trees stop at depth 30; deeper trees are not supported.
MAX_DEPTH = 30
# Deep trees grow faster when rows remember their node instead of walking
# every tree again at each level.
GROWTH = {"cacheNodeIds": True}
# A forest's many trees take fewer passes over the rows when more nodes are split in each.
FOREST_GROWTH = {**GROWTH, "maxMemoryInMB": 512}
# Models of large meters that are fitted at a time.
LARGE_FITS = 5


def power_dataset(spark: SparkSession, data_dir: str, fitted_on: str = "split = 'train'") -> tuple[DataFrame, list[str]]:
    """Split rows of the power task, scaled per meter on the rows ``fitted_on`` selects and one-hot encoded."""
    split = split_readings(spark, data_dir).withColumns(fe.cyclical_time_columns())
    split = lin.complete_rows(split, POWER_NUMERIC + ["cloud_type"])
    train = split.filter(fitted_on)
    codes = cloud_codes_seen(train)
    scaled = fe.apply_scaler(split, fe.fit_scaler(train, POWER_NUMERIC), POWER_NUMERIC)
    encoded = fe.one_hot_wide(scaled, codes)
    names = [f"{c}_z" for c in POWER_NUMERIC] + [f"cloud_type_{c}" for c in codes]
    keep = ["reading_id", "meter_id", "split", "pos", "cut", "output_power"] + names
    return materialize(spark, encoded.select(*keep), "power_dataset"), names


def _assembled(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(names), outputCol="features").transform(rows)


def regressor(kind: str, seed: int, target: str = "output_power", **params):
    if kind == "decision_tree":
        return DecisionTreeRegressor(labelCol=target, **GROWTH, maxDepth=params.get("depth", MAX_DEPTH),
                                     minInstancesPerNode=params.get("leaf", 1), seed=seed)
    if kind == "random_forest":
        return RandomForestRegressor(labelCol=target, **FOREST_GROWTH, numTrees=params.get("trees", 100),
                                     maxDepth=params.get("depth", MAX_DEPTH),
                                     minInstancesPerNode=params.get("leaf", 1),
                                     featureSubsetStrategy="all", seed=seed)
    if kind == "gradient_boosting":
        return GBTRegressor(labelCol=target, maxIter=params.get("stages", 100),
                            stepSize=params.get("rate", 0.1), maxDepth=params.get("depth", 3), seed=seed)
    raise ValueError(f"unknown regressor {kind!r}")


def classifier(kind: str, seed: int, **params):
    if kind == "decision_tree":
        return DecisionTreeClassifier(labelCol="y", **GROWTH, maxDepth=params.get("depth", MAX_DEPTH),
                                      minInstancesPerNode=params.get("leaf", 1), seed=seed)
    if kind == "random_forest":
        return RandomForestClassifier(labelCol="y", **FOREST_GROWTH, numTrees=params.get("trees", 200),
                                      maxDepth=params.get("depth", MAX_DEPTH),
                                      minInstancesPerNode=params.get("leaf", 1),
                                      featureSubsetStrategy="sqrt", seed=seed)
    if kind == "gradient_boosting":
        # MLlib boosts binary trees only, so three classes take one-vs-rest.
        return OneVsRest(labelCol="y", classifier=GBTClassifier(
            maxIter=params.get("stages", 100), stepSize=params.get("rate", 0.1),
            maxDepth=params.get("depth", 3), seed=seed))
    raise ValueError(f"unknown classifier {kind!r}")


def _label_index(rows: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    idx = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return rows.withColumn("y", idx[F.col(label)])


def predictions(rows: DataFrame, names: Sequence[str], target: str, kind: str, seeds: Sequence[int],
                classes: Sequence[str] | None = None, **params) -> DataFrame:
    """Test predictions of one model per meter and seed: reading_id, meter_id, seed, the target and y_pred.

    With ``classes`` y_pred is the likeliest class, the first of equals. Meters without
    training rows give none.
    """
    large = large_groups(rows, "meter_id")
    if kind == "random_forest":
        params = {"trees": 200 if classes else 100, **params}
    inputs = max(1, int(len(names) ** 0.5)) if classes and kind == "random_forest" else None
    found = predict_by_group(rows.filter(~F.col("meter_id").isin(large)), names, target, kind, seeds, classes, inputs=inputs, **params)
    best = F.array_position("mean", F.array_max("mean")).cast("int")
    value = F.element_at(F.array(*[F.lit(c) for c in classes]), best) if classes else F.col("mean")[0]
    found = found.select("reading_id", "meter_id", "seed", target, value.alias("y_pred"))

    def fit_large(model: tuple[int, int]) -> DataFrame:
        meter, seed = model
        data = _assembled(_label_index(rows, target, classes) if classes else rows, names).filter(F.col("meter_id") == meter)
        estimator = classifier(kind, seed, **params) if classes else regressor(kind, seed, target, **params)
        fitted = estimator.fit(data.filter("split = 'train'")).transform(data.filter("split = 'test'"))
        value = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1) if classes else F.col("prediction")
        return fitted.select("reading_id", "meter_id", F.lit(seed).cast("long").alias("seed"), target, value.alias("y_pred"))

    # Every tree level is a short job of its own, so several models keep the cluster busy.
    with ThreadPool(LARGE_FITS) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(rows.sparkSession)(fit_large), [(m, s) for m in large for s in seeds]), found)


def power_scores(rows: DataFrame, names: Sequence[str], kind: str, seeds: Sequence[int] = (42,), **params) -> DataFrame:
    """Test RMSE, MAE, R² and nRMSE of output power per meter and seed."""
    found = predictions(rows, names, "output_power", kind, seeds, **params)
    return regression_metrics(found.withColumnRenamed("output_power", "y_true"), ["meter_id", "seed"])


def sky_scores(rows: DataFrame, names: Sequence[str], kind: str, seeds: Sequence[int] = (42,), **params) -> DataFrame:
    """Test accuracy, balanced accuracy and macro scores of the sky class per meter and seed."""
    found = predictions(rows, names, "label", kind, seeds, SKY_CLASSES, **params)
    return classification_metrics(found.withColumnsRenamed({"label": "true_label", "y_pred": "pred_label"}), ["meter_id", "seed"])


def _both_tasks(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    power = power_scores(*power_dataset(spark, data_dir), kind)
    sky = sky_scores(*sky_dataset(spark, data_dir), kind)
    columns = ["task", "meter_id", "n", "balanced_accuracy", "macro_f1", "rmse", "mae", "r2", "model"]
    both = power.withColumn("task", F.lit("power")).unionByName(sky.withColumn("task", F.lit("sky_condition")), allowMissingColumns=True)
    return both.withColumn("model", F.lit(kind)).select(*columns)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpruned classification and regression trees per meter."""
    return _both_tasks(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forests per meter: 200 trees for sky class, 100 for output power, unlimited depth, leaf size 1."""
    return _both_tasks(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per meter, 100 stages, rate 0.1, depth 3, for the three sky classes and for output power."""
    return _both_tasks(spark, data_dir, "gradient_boosting")


def _linear_scores(rows: DataFrame, names, alpha: float) -> DataFrame:
    train = rows.filter(F.col("split") == "train")
    model = lin.fit_linear(train, names, "output_power", ["meter_id"], alpha,
                           scale=_unit_scale(train, names))
    preds = lin.predict_linear(rows.filter(F.col("split") == "test"), model, names, ["meter_id"])
    return regression_metrics(preds.withColumnRenamed("output_power", "y_true"), ["meter_id"])


def _unit_scale(rows: DataFrame, names) -> DataFrame:
    """Inputs already standardized: keep them as they are."""
    return rows.select("meter_id").distinct().select(
        "meter_id", F.array(*[F.lit(0.0)] * len(names)).alias("scale_mean"),
        F.array(*[F.lit(1.0)] * len(names)).alias("scale_std"))


def model_sweep(spark: SparkSession, data_dir: str, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Every power model and seed on each meter's split, scored and appended to the results log.

    Models without a random part have the same score for every seed.
    """
    rows, names = power_dataset(spark, data_dir)
    mean = rows.filter(F.col("split") == "train").groupBy("meter_id").agg(F.avg("output_power").alias("y_pred"))
    constant = rows.filter(F.col("split") == "test").join(mean, "meter_id").withColumnRenamed("output_power", "y_true")
    every_seed = F.explode(F.array(*[F.lit(s).cast("long") for s in seeds]))
    parts = {"mean_baseline": regression_metrics(constant, ["meter_id"]).withColumn("seed", every_seed),
             "linear_regression": _linear_scores(rows, names, 0.0).withColumn("seed", every_seed),
             "ridge": _linear_scores(rows, names, 1.0).withColumn("seed", every_seed),
             **{kind: power_scores(rows, names, kind, seeds) for kind in ("decision_tree", "random_forest", "gradient_boosting")}}
    columns = ["meter_id", "model", "seed", "n", "rmse", "mae", "r2", "nrmse"]
    out = reduce(DataFrame.unionByName, (p.withColumn("model", F.lit(name)).select(*columns) for name, p in parts.items()))
    out = materialize(spark, out, "model_sweep")
    rl.append_results(spark, scores_as_results(out, "problem2"), rl.log_path(spark))
    return out


# Named input groups of the sky task; the leakage group adds the irradiance
# columns that rebuild GHI and so must never reach a real model.
def feature_groups_of(names: Sequence[str]) -> dict[str, list[str]]:
    time_cols = [f"{c}_z" for c in fe.TIME_FEATURES]
    cloud = [n for n in names if n.startswith("cloud_type_")]
    weather = [f"{c}_z" for c in fe.WEATHER]
    return {"time_only": time_cols, "weather_only": weather, "irradiance_weather": weather + cloud,
            "full": list(names)}


def feature_ablation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forest scores of the sky task per named feature group, including a leakage group, per meter."""
    rows, names = sky_dataset(spark, data_dir)
    groups = feature_groups_of(names)
    leak = split_readings(spark, data_dir).select("reading_id", "dhi", "dni", "solar_zenith_angle")
    leak_rows = materialize(spark, lin.complete_rows(rows.join(leak, "reading_id"), ["dhi", "dni", "solar_zenith_angle"]),
                            "ablation_leakage")
    parts = []
    for group, cols in groups.items():
        parts.append(sky_scores(rows, cols, "random_forest", [seed]).withColumn("feature_group", F.lit(group)))
    parts.append(sky_scores(leak_rows, list(names) + ["dhi", "dni", "solar_zenith_angle"], "random_forest", [seed])
                 .withColumn("feature_group", F.lit("with_leakage")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("meter_id", "feature_group", "n", "accuracy", "balanced_accuracy", "macro_f1")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refits the results log's best power model by name, stores it and scores every test reading with the stored copy.

    The best is the kind that wins most datasets by mean RMSE over seeds, among those that
    forecast a reading from its own inputs; models that read the series before it aren't
    stored. Without any logged, it is the forest.
    """
    log = table(spark, data_dir, "experiment_log").filter((F.col("problem") == "problem2") & F.col("model").isin(KINDS))
    wins = winners(log).groupBy("best_model").count().orderBy(F.col("count").desc(), "best_model").first()
    split = split_readings(spark, data_dir).withColumns(fe.cyclical_time_columns())
    train = lin.complete_rows(split.filter("split = 'train'"), POWER_NUMERIC + ["cloud_type"])
    path = run_folder(spark, "stored_models")
    fit_models(train, POWER_NUMERIC, "cloud_type", "output_power", wins["best_model"] if wins else "random_forest").write.parquet(path)
    test = split.filter("split = 'test'")
    scored = apply_models(test, spark.read.parquet(path), POWER_NUMERIC + ["cloud_type"])
    return scored.join(test.select("reading_id", F.col("output_power").alias("y_true")), "reading_id").select(
        "reading_id", "meter_id", "model", "y_true", "y_pred")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean drop in balanced accuracy per shuffled input column of each meter's logistic model.

    A column is shuffled within each meter's test rows by pairing every row
    with the row at its seeded random rank, an equi-join on (meter, rank).
    A joined row is scored once for every column, with that column alone
    swapped, and only counts of the predictions leave the task.
    """
    from helioframe.functions.expressions import sample_key
    from helioframe.operators import logistic
    rows, names = sky_dataset(spark, data_dir)
    state = logistic.fit_softmax(rows.filter(F.col("split") == "train"), names, "label", SKY_CLASSES)
    test = rows.filter(F.col("split") == "test")
    w = Window.partitionBy("meter_id")
    base_pos = materialize(spark, test.withColumn("_p", F.row_number().over(w.orderBy("reading_id"))), "ranked_rows")
    base = classification_metrics(
        logistic.predict_proba(test, state, names, SKY_CLASSES).select(
            "meter_id", F.col("label").alias("true_label"), F.col("pred").alias("pred_label")), ["meter_id"])
    counts = []
    for r in range(repeats):
        ranked = test.withColumn("_p", F.row_number().over(w.orderBy(sample_key(seed * 1000 + r), "reading_id")))
        donors = ranked.select("meter_id", "_p", *[F.col(n).alias(f"_d_{n}") for n in names])
        swapped = logistic.count_swapped(base_pos.join(donors, ["meter_id", "_p"]), state, names, SKY_CLASSES, "label", "_d_")
        counts.append(swapped.withColumn("repeat", F.lit(r)))
    counts = materialize(spark, reduce(DataFrame.unionByName, counts), "permuted_counts")
    perm = classification_metrics(counts, ["meter_id", "feature", "repeat"], n="n")
    drops = (perm.join(base.select("meter_id", F.col("balanced_accuracy").alias("_b")), "meter_id")
             .groupBy("meter_id", "feature").agg(F.avg(F.col("_b") - F.col("balanced_accuracy")).alias("importance")))
    return drops.withColumn("rank", F.row_number().over(w.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes predictions as CSV, metrics as JSON and report tables as Parquet; lists what landed.

    Each written table is read back and counted, so the listing doubles as
    a round-trip check.
    """
    from helioframe.plans.evaluation import regression_metrics as run_metrics
    folder = run_folder(spark, "exports")
    outputs = {
        "predictions": ("csv", table(spark, data_dir, "power_predictions")),
        "metrics": ("json", run_metrics(spark, data_dir)),
        "results_log": ("parquet", table(spark, data_dir, "experiment_log")),
    }
    listing = []
    for name, (fmt, df) in outputs.items():
        path = f"{folder}/{name}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            back = spark.read.option("header", True).schema(df.schema).csv(path)
        elif fmt == "json":
            writer.json(path)
            back = spark.read.schema(df.schema).json(path)
        else:
            writer.parquet(path)
            back = spark.read.parquet(path)
        listing.append((name, fmt, path, back.count(), df.count()))
    return spark.createDataFrame(listing, "name string, format string, path string, rows_read bigint, rows_written bigint")
