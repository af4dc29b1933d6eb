"""Network jobs: dense regressors and classifiers, autoencoders and cross-site transfer.

Each meter (or each meter × seed × size cell) trains its own small network, all of
them side by side. Neither rows nor the weights of all networks reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.expressions import SKY_CLASSES
from helioframe.operators import features as fe
from helioframe.operators import linear as lin
from helioframe.operators import network as nn
from helioframe.operators.metrics import classification_metrics, regression_metrics
from helioframe.operators.splits import few_shot_sample, few_shot_samples
from helioframe.plans.classification import cloud_codes_seen, sky_dataset
from helioframe.plans.datasets import split_readings
from helioframe.plans.modeling import PCA_FEATURES
from helioframe.plans.forecasting import SEEDS, scores_as_results
from helioframe.plans.trees import POWER_NUMERIC, power_dataset
from helioframe.session import materialize, run_folder
from helioframe.sources import results_log as rl
from helioframe.sources.tables import readings



def roles(rows: DataFrame, val_frac: float = 0.2) -> DataFrame:
    """Training rows split again by time: the first 80% fit, the rest validate; test rows score."""
    fit_cut = F.floor(F.col("cut").cast("double") * F.lit(1.0 - val_frac))
    return rows.withColumn("role", F.when(F.col("split") == "test", "test")
                           .when(F.col("pos") <= fit_cut, "fit").otherwise("val"))


def mlp_regressor(spark: SparkSession, data_dir: str, seed: int = 42, hidden: int = 32) -> DataFrame:
    """Two-layer ReLU network for output power per meter, early-stopped on chronological validation."""
    rows, names = power_dataset(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    stats = fe.fit_target_scaler(train)
    data = roles(fe.scale_target(rows, stats)).withColumns({
        "x": F.array(*[F.col(c) for c in names]), "y": F.array(F.col("y_z"))})
    spec = nn.NetSpec([len(names), hidden, hidden, 1], "mse")
    weights, hist = nn.train(data.filter(F.col("role") != "test"), spec, "meter_id", seed)
    preds = nn.predict(data.filter(F.col("role") == "test"), spec, weights, "meter_id")
    preds = preds.join(stats, "meter_id").withColumn(
        "y_pred", F.col("out")[0] * F.col("output_power_std") + F.col("output_power_mean"))
    scores = regression_metrics(preds.withColumnRenamed("output_power", "y_true"), ["meter_id"])
    epochs = hist.groupBy(F.col("g").cast("long").alias("meter_id")).agg(F.max("epoch").alias("epochs"))
    return scores.join(epochs, "meter_id").select("meter_id", "n", "rmse", "mae", "r2", "epochs")


def per_seed(rows: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Copies of the rows for every seed; ``cell`` names the meter and the seed."""
    rows = rows.withColumn("seed", F.explode(F.array(*[F.lit(s).cast("long") for s in seeds])))
    return rows.withColumn("cell", F.concat_ws(":", "meter_id", "seed"))


def _cell_columns(cell: str = "g") -> list:
    return [F.split(cell, ":")[0].cast("long").alias("meter_id"), F.split(cell, ":")[1].cast("long").alias("seed")]


def training_history(spark: SparkSession, data_dir: str, seeds: Sequence[int] = SEEDS, hidden: int = 32) -> DataFrame:
    """Loss of every training epoch of each meter's power network, also written as CSV.

    Networks fit the first 80% of a meter's training rows and are watched on the rest;
    losses are mean squared errors in kW². ``constant_loss`` is that of forecasting the
    fitted rows' mean, so a network whose best validation loss isn't well below it has
    learned nothing. Meters without rows on either side give none.
    """
    fitted_on = "split = 'train' and pos <= floor(cast(cut as double) * 0.8d)"
    rows, names = power_dataset(spark, data_dir, fitted_on)
    rows = roles(rows).filter("role <> 'test'")
    fitted = F.when(F.col("role") == "fit", F.col("output_power"))
    stats = rows.groupBy("meter_id").agg(F.avg(fitted).alias("mean"), F.stddev_pop(fitted).alias("spread"), F.count_if(F.col("role") == "val").alias("n_val"))
    stats = stats.filter("mean is not null and n_val > 0").withColumn("spread", F.expr("if(spread = 0, 1, spread)")).drop("n_val")
    data = rows.join(stats, "meter_id").withColumns({
        "x": F.array(*names), "y": F.array((F.col("output_power") - F.col("mean")) / F.col("spread"))})
    _, history = nn.train(per_seed(data, seeds), nn.NetSpec([len(names), hidden, hidden, 1], "mse"), "cell")
    constant = data.filter("role = 'val'").groupBy("meter_id", "spread").agg(F.avg(F.pow(F.col("output_power") - F.col("mean"), 2)).alias("constant_loss"))
    losses = history.select(*_cell_columns(), "epoch", "fit_loss", "val_loss").join(constant, "meter_id")
    kept = losses.groupBy("meter_id", "seed").agg(F.min_by("epoch", F.struct("val_loss", "epoch")).alias("kept"))
    area = F.col("spread") * F.col("spread")
    out = losses.join(kept, ["meter_id", "seed"]).select(
        "meter_id", "seed", "epoch", (F.col("fit_loss") * area).alias("train_loss"), (F.col("val_loss") * area).alias("val_loss"),
        (F.col("epoch") == F.col("kept")).alias("is_best"), "constant_loss")
    path = run_folder(spark, "training_history")
    out.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema(out.schema).csv(path)


def mlp_classifier(spark: SparkSession, data_dir: str, seed: int = 42, hidden: int = 32,
                   dropout: float = 0.2) -> DataFrame:
    """Two-layer ReLU network with dropout for the sky class per meter, trained with Adam."""
    rows, names = sky_dataset(spark, data_dir)
    idx = F.create_map(*[x for i, c in enumerate(SKY_CLASSES) for x in (F.lit(c), F.lit(float(i)))])
    data = roles(rows).withColumns({"x": F.array(*[F.col(c) for c in names]),
                                                "y": F.array(idx[F.col("label")])})
    spec = nn.NetSpec([len(names), hidden, hidden, len(SKY_CLASSES)], "xent", dropout)
    weights, _ = nn.train(data.filter(F.col("role") != "test"), spec, "meter_id", seed)
    preds = nn.predict(data.filter(F.col("role") == "test"), spec, weights, "meter_id")
    best = F.array_position(F.col("out"), F.array_max("out")).cast("int")
    preds = preds.withColumn("pred_label", F.element_at(F.array(*[F.lit(c) for c in SKY_CLASSES]), best))
    return classification_metrics(preds.withColumnRenamed("label", "true_label"), ["meter_id"])


def autoencoder(spark: SparkSession, data_dir: str, sizes: Sequence[int] = (2, 5, 10),
                seeds: Sequence[int] = SEEDS, hidden: int = 32) -> DataFrame:
    """Encoder-decoder with a linear bottleneck per meter, size and seed; test error over seeds.

    Inputs are the weather columns standardized on each meter's training
    rows; every (meter, size, seed) cell is one group of one training run.
    """
    split = lin.complete_rows(split_readings(spark, data_dir), PCA_FEATURES)
    train = split.filter(F.col("split") == "train")
    scaled = fe.apply_scaler(split, fe.fit_scaler(train, PCA_FEATURES), PCA_FEATURES)
    x = F.array(*[F.col(f"{c}_z") for c in PCA_FEATURES])
    base = materialize(spark, roles(scaled).select("reading_id", "meter_id", "role", x.alias("x")), "ae_rows")
    cells = base.withColumn("seed", F.explode(F.array(*[F.lit(x) for x in seeds]))).withColumns({
        "cell": F.concat_ws(":", F.col("meter_id").cast("string"), F.col("seed").cast("string")),
        "y": F.col("x")})
    out = []
    for d in sizes:
        spec = nn.NetSpec([len(PCA_FEATURES), hidden, d, hidden, len(PCA_FEATURES)], "mse", linear_layers=[1])
        weights, _ = nn.train(cells.filter(F.col("role") != "test"), spec, "cell", seeds[0])
        preds = nn.predict(cells.filter(F.col("role") == "test"), spec, weights, "cell")
        err = F.aggregate(F.zip_with("out", "x", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                          lambda acc, e: acc + e) / len(PCA_FEATURES)
        out.append(preds.groupBy("meter_id", "seed").agg(F.avg(err).alias("mse")).withColumn("d", F.lit(d)))
    table_ = out[0]
    for part in out[1:]:
        table_ = table_.unionByName(part)
    return table_.groupBy("meter_id", "d").agg(
        F.avg("mse").alias("recon_mse"), F.stddev_pop("mse").alias("recon_std"),
        F.count(F.lit(1)).alias("seeds"))


def _source_scaled(spark: SparkSession, data_dir: str, source: int) -> tuple[DataFrame, list[str], DataFrame]:
    """Every meter's power rows scaled with the source meter's training statistics."""
    split = lin.complete_rows(split_readings(spark, data_dir).withColumns(fe.cyclical_time_columns()),
                              POWER_NUMERIC + ["cloud_type"])
    # Everything fitted at the source reads the rows from here, so the series are put in order once.
    split = materialize(spark, split.select("reading_id", "meter_id", "split", "pos", "cut", "output_power", "cloud_type", *POWER_NUMERIC), "split_rows")
    src_train = split.filter((F.col("meter_id") == source) & (F.col("split") == "train"))
    codes = cloud_codes_seen(src_train)
    stats = fe.fit_scaler(src_train, POWER_NUMERIC).withColumnRenamed("meter_id", "source")
    ystats = materialize(spark, fe.fit_target_scaler(src_train).withColumnRenamed("meter_id", "source"), "source_target")
    rows = split.withColumn("source", F.lit(source).cast("long"))
    # Both tables have one row. As all rows have the same source, Spark has no key to join by and might send it the rows instead.
    scaled = fe.apply_scaler(rows, F.broadcast(stats), POWER_NUMERIC, ["source"])
    scaled = fe.scale_target(scaled, F.broadcast(ystats), group=["source"])
    names = [f"{c}_z" for c in POWER_NUMERIC] + [f"cloud_type_{c}" for c in codes]
    encoded = fe.one_hot_wide(scaled, codes).withColumns({"x": F.array(*[F.col(c) for c in names]),
                                                          "y": F.array(F.col("y_z"))})
    keep = ["reading_id", "meter_id", "split", "pos", "cut", "output_power", "x", "y", "source"]
    return materialize(spark, roles(encoded).select(*keep, "role"), "transfer_rows"), names, ystats


TRANSFER_HIDDEN = (128, 64)


def _transfer_spec(d: int) -> nn.NetSpec:
    return nn.NetSpec([d, *TRANSFER_HIDDEN, 1], "mse", dropout=0.2)


def _rmse_by(preds: DataFrame, ystats: DataFrame, keys: Sequence[str]) -> DataFrame:
    back = preds.join(F.broadcast(ystats), "source").withColumn(
        "y_pred", F.col("out")[0] * F.col("output_power_std") + F.col("output_power_mean"))
    return regression_metrics(back.withColumnRenamed("output_power", "y_true"), list(keys))


def _pretrain(spark, rows: DataFrame, names, source: int, seed: int):
    spec = _transfer_spec(len(names))
    src = rows.filter((F.col("meter_id") == source) & (F.col("role") != "test"))
    weights, _ = nn.train(src, spec, "source", seed)
    return spec, weights


def pretrain_zero_shot(spark: SparkSession, data_dir: str, source: int | None = None, seed: int = 42) -> DataFrame:
    """A network trained on the source meter, scored unchanged on every other meter's test rows."""
    from helioframe.plans.modeling import default_source_meter
    source = default_source_meter(readings(spark, data_dir).filter("output_power is not null")) if source is None else source
    rows, names, ystats = _source_scaled(spark, data_dir, source)
    spec, weights = _pretrain(spark, rows, names, source, seed)
    test = rows.filter((F.col("split") == "test") & (F.col("meter_id") != source))
    preds = nn.predict(test, spec, weights, "source")
    return _rmse_by(preds, ystats, ["meter_id"]).select(
        F.col("meter_id").alias("target_meter_id"), "n", "rmse", "mae", "r2")


VARIANTS = ("fresh", "fine_tuned", "fine_tuned_frozen")


def transfer_runs(spark: SparkSession, data_dir: str, ks: Sequence[int], source: int | None, seed: int,
                  epochs: int = 100) -> DataFrame:
    """Fresh and fine-tuned networks per target meter and k, on the same k sampled rows."""
    from helioframe.plans.modeling import default_source_meter
    source = default_source_meter(readings(spark, data_dir).filter("output_power is not null")) if source is None else source
    rows, names, ystats = _source_scaled(spark, data_dir, source)
    spec, weights = _pretrain(spark, rows, names, source, seed)
    targets = rows.filter(F.col("meter_id") != source)
    sampled = few_shot_samples(targets.filter(F.col("split") == "train"), ks, seed)
    sampled = sampled.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in VARIANTS])))
    cell = F.concat_ws(":", F.col("meter_id").cast("string"), F.col("k").cast("string"), F.col("variant"))
    fit_rows = materialize(spark, sampled.withColumn("cell", cell).withColumn("role", F.lit("fit")), "transfer_fit")
    pretrained = weights[str(source)]
    tuned, _ = nn.train(fit_rows, spec, "cell", seed, max_epochs=epochs, patience=None, batch=16,
                        start=lambda cell: None if cell.endswith(":fresh") else pretrained,
                        frozen_layers=lambda cell: [0] if cell.endswith(":fine_tuned_frozen") else [])
    test = targets.filter(F.col("split") == "test").select("meter_id", "source", "output_power", "x")
    preds = nn.predict_each(test, spec, tuned, "meter_id").withColumns({
        "k": F.split("cell", ":")[1].cast("int"), "variant": F.split("cell", ":")[2]})
    parts = [_rmse_by(preds, ystats, ["meter_id", "k", "variant"])]
    zero = _rmse_by(nn.predict(test, spec, weights, "source"), ystats,
                    ["meter_id"]).withColumns({"k": F.lit(0), "variant": F.lit("zero_shot")})
    out = zero
    for p in parts:
        out = out.unionByName(p)
    return out.select(F.col("meter_id").alias("target_meter_id"), "k", "variant", "n", "rmse", "mae")


def site_fine_tune(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 42) -> DataFrame:
    """Every target meter adapted from k sampled rows: fresh, fine-tuned, or fine-tuned with a frozen first layer."""
    return transfer_runs(spark, data_dir, [k], None, seed)


def transfer_study(spark: SparkSession, data_dir: str, ks: Sequence[int] = (10, 50, 100), seed: int = 42
                   ) -> DataFrame:
    """Fresh against fine-tuned networks at k = 10, 50 and 100, with zero-shot at k = 0 and the gain."""
    runs = materialize(spark, transfer_runs(spark, data_dir, ks, None, seed), "transfer_scores")
    fresh = runs.filter(F.col("variant") == "fresh").select("target_meter_id", "k", F.col("rmse").alias("few"))
    tuned = runs.filter(F.col("variant") == "fine_tuned").select("target_meter_id", "k", F.col("rmse").alias("tuned"))
    gains = fresh.join(tuned, ["target_meter_id", "k"]).withColumn("gain", F.col("few") - F.col("tuned"))
    return runs.join(gains.select("target_meter_id", "k", "gain"), ["target_meter_id", "k"], "left")


def recurrent_forecasts(spark: SparkSession, data_dir: str, seeds: Sequence[int], steps: int = 12, hidden: int = 32) -> DataFrame:
    """Forecasts of every test reading from the twelve readings before it, per meter and seed.

    Each step has the inputs of the power task and the output power, standardized on
    the training rows; a missing input counts as the training mean. The first 80% of the
    training windows are fitted, the rest decide when to stop. Returns meter_id, seed,
    y_true, y_pred and last_value, the newest output in the window.
    """
    split = split_readings(spark, data_dir).withColumns(fe.cyclical_time_columns())
    train = split.filter(F.col("split") == "train")
    codes, columns = cloud_codes_seen(train), [*POWER_NUMERIC, "output_power"]
    stats = fe.fit_scaler(train, columns)
    scaled = fe.one_hot_wide(fe.apply_scaler(split, stats, columns), codes)
    names = [f"{c}_z" for c in columns] + [f"cloud_type_{c}" for c in codes]
    scaled = scaled.withColumns({n: F.coalesce(F.col(n), F.lit(0.0)) for n in names if n != "output_power_z"})
    windows = fe.sequence_windows(scaled, names, k=steps, keep=["pos", "cut", "output_power_z"])
    rows = roles(windows).withColumns({"x": F.flatten("features"), "y": F.array("output_power_z")})
    rows = materialize(spark, rows.drop("features"), "recurrent_windows")
    spec = nn.GruSpec(steps=steps, features=len(names), hidden=hidden)
    weights, _ = nn.train(per_seed(rows.filter("role <> 'test'"), seeds), spec, "cell", lr=3e-3)
    preds = nn.predict(per_seed(rows.filter("role = 'test'"), seeds), spec, weights, "cell")
    mean, spread = F.col("output_power_mean"), F.col("output_power_std")
    newest = F.col("x")[F.lit((steps - 1) * len(names) + len(columns) - 1)]
    return preds.join(stats, "meter_id").select(
        "meter_id", "seed", F.col("target").alias("y_true"), (F.col("out")[0] * spread + mean).alias("y_pred"), (newest * spread + mean).alias("last_value"))


def gru_forecast_scores(spark: SparkSession, data_dir: str, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """How well a recurrent network forecasts each meter's next output, beside repeating the last reading."""
    preds = materialize(spark, recurrent_forecasts(spark, data_dir, seeds), "recurrent_forecasts")
    keys, metrics = ["meter_id", "seed"], ["rmse", "mae", "r2"]
    scores = regression_metrics(preds, keys)
    last = regression_metrics(preds, keys, p="last_value").select(*keys, *(F.col(m).alias(f"persistence_{m}") for m in metrics))
    scores = materialize(spark, scores.join(last, keys), "recurrent_scores")
    rl.append_results(spark, scores_as_results(scores.withColumn("model", F.lit("gru")), "problem2", '{"steps": 12}'), rl.log_path(spark))
    return scores.select(*keys, "n", *metrics, *(f"persistence_{m}" for m in metrics))


def gru_forecast(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Recurrent forecast of every test reading of each meter, beside its true output."""
    return recurrent_forecasts(spark, data_dir, [seed])


def target_scaling_ablation(spark: SparkSession, data_dir: str, source: int | None = None, k: int = 50, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Does scaling output per site help a network pretrained at one meter adapt to others from k readings?

    With 'none' networks learn kW; with 'per_site' the source's targets are standardized on its
    training rows and a target's on its k rows alone. Both adapt on the same rows.
    """
    from helioframe.plans.modeling import default_source_meter
    source = default_source_meter(readings(spark, data_dir).filter("output_power is not null")) if source is None else source
    rows, names, _ = _source_scaled(spark, data_dir, source)
    own, targets, spec = F.col("meter_id") == source, rows.filter(F.col("meter_id") != source), _transfer_spec(len(names))
    power, scaling = F.col("output_power"), F.explode(F.array(F.lit("none"), F.lit("per_site")))

    def scaled(data: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        """Targets by either scaling, and the mean and deviation to undo it with."""
        stats = data.groupBy(*keys).agg(F.avg(power).alias("own_mean"), F.stddev_pop(power).alias("own_spread")).withColumn("scaling", scaling)
        plain = F.col("scaling") == "none"
        stats = stats.select(*keys, "scaling", F.when(plain, 0.0).otherwise(F.col("own_mean")).alias("mean"),
                             F.when(plain | (F.col("own_spread") == 0), 1.0).otherwise(F.col("own_spread")).alias("spread"))
        return data.join(stats, keys).withColumn("y", F.array((power - F.col("mean")) / F.col("spread"))), stats

    every_seed = F.explode(F.array(*[F.lit(s).cast("long") for s in seeds]))
    first = scaled(rows.filter(own & (F.col("split") == "train")), ["meter_id"])[0].withColumn("seed", every_seed)
    weights, _ = nn.train(first.withColumn("cell", F.concat_ws(":", "seed", "scaling")), spec, "cell")
    draws = [few_shot_sample(targets.filter("split = 'train'"), k, s)[0].withColumn("seed", F.lit(s).cast("long")) for s in seeds]
    sample = materialize(spark, reduce(DataFrame.unionByName, draws), "adaptation_rows")
    few, stats = scaled(sample, ["meter_id", "seed"])
    cell = F.concat_ws(":", "meter_id", "seed", "scaling")
    pretrained = dict(weights)
    tuned, _ = nn.train(few.withColumns({"cell": cell, "role": F.lit("fit")}), spec, "cell", patience=None, batch=16,
                        start=lambda name: pretrained[name.split(":", 1)[1]])
    preds = nn.predict_each(targets.filter("split = 'test'").select("meter_id", "output_power", "x"), spec, tuned, "meter_id")
    preds = preds.join(stats.withColumn("cell", cell).drop("meter_id"), "cell")
    preds = preds.withColumn("y_pred", F.col("out")[0] * F.col("spread") + F.col("mean"))
    scores = materialize(spark, regression_metrics(preds, ["meter_id", "seed", "scaling"], "output_power"), "target_scaling")
    named = scores.withColumn("model", F.concat(F.lit("fine_tuned_scaling_"), "scaling"))
    rl.append_results(spark, scores_as_results(named, "problem5", metrics=["rmse", "mae", "nrmse"]), rl.log_path(spark))
    return scores.select(F.col("meter_id").alias("target_meter_id"), "seed", "scaling", "n", "rmse", "mae", "nrmse")
