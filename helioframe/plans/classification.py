"""Sky-condition classification jobs: logistic regression, self-training and label studies.

The task predicts a reading's sky class (from its clear-sky index) from
weather, cloud type and calendar features only, never from irradiance. Every
meter has its own model; all meters, label fractions or thresholds are
fitted together by treating each combination as one group of one fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import SKY_CLASSES
from helioframe.operators import features as fe
from helioframe.operators import logistic
from helioframe.operators.groups import large_groups
from helioframe.operators.metrics import classification_metrics
from helioframe.operators.profile import MAX_CROSSTAB_VALUES
from helioframe.operators.splits import stratified_subset
from helioframe.plans.datasets import materialize, split_readings, with_sky_label
from helioframe.session import ship_package
from helioframe.sources import results_log as rl

NUMERIC = [c for c in fe.TASK_FEATURES["sky_condition"] if c != "cloud_type"]
PROBS = ["p_clear", "p_partly", "p_overcast"]


def cloud_codes_seen(train: DataFrame) -> list[int]:
    """Cloud codes present in any training row: the shared one-hot vocabulary.

    A code unseen in one meter's training rows is a zero column there, so
    the per-meter L2 fit gives it weight 0, the same as dropping it.
    """
    codes = [r[0] for r in train.select("cloud_type").filter(F.col("cloud_type").isNotNull())
             .distinct().limit(MAX_CROSSTAB_VALUES + 1).collect()]
    if len(codes) > MAX_CROSSTAB_VALUES:
        raise ValueError("too many distinct cloud codes for a one-hot encoding")
    return sorted(codes)


def sky_dataset(spark: SparkSession, data_dir: str, labelled: bool = True) -> tuple[DataFrame, list[str]]:
    """Split, scaled and encoded rows of the sky task; returns (rows, feature names).

    Rows with a missing feature are left out, and with ``labelled`` those without a class.
    """
    split = with_sky_label(split_readings(spark, data_dir)).withColumns(
        {c: v for c, v in fe.cyclical_time_columns().items()})
    if labelled:
        split = split.filter(F.col("label").isNotNull())
    for c in NUMERIC + ["cloud_type"]:
        split = split.filter(F.col(c).isNotNull())
    train = split.filter(F.col("split") == "train")
    codes = cloud_codes_seen(train)
    scaled = fe.apply_scaler(split, fe.fit_scaler(train, NUMERIC), NUMERIC)
    encoded = fe.one_hot_wide(scaled, codes)
    names = [f"{c}_z" for c in NUMERIC] + [f"cloud_type_{c}" for c in codes]
    keep = ["reading_id", "meter_id", "split", "pos", "cut", "ts", "label"] + names
    return materialize(spark, encoded.select(*keep), "sky_dataset"), names


def _probs(scored: DataFrame) -> DataFrame:
    return scored.withColumnsRenamed({f"p_{i}": n for i, n in enumerate(PROBS)})


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of each meter's test readings from its own L2 logistic regression.

    A meter without training rows has no model, and so no row here.
    """
    rows, names = sky_dataset(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    state = logistic.fit_softmax(train, names, "label", SKY_CLASSES)
    test = rows.filter(F.col("split") == "test").join(train.select("meter_id").distinct(), "meter_id", "left_semi")
    scored = logistic.predict_proba(test, state, names, SKY_CLASSES)
    return _probs(scored).select("reading_id", *PROBS, "pred")


def self_train(spark: SparkSession, labeled: DataFrame, pool: DataFrame, names: Sequence[str],
               group: str, threshold: float | str = 0.9, max_rounds: int = 5, cap: int | None = None
               ) -> tuple[dict, DataFrame, DataFrame]:
    """Grows each group's labelled rows with confident pseudo-labels, refitting each round.

    ``threshold`` is one confidence level for all groups, or the name of a
    pool column holding each group's own level.

    Returns (final state, labelled rows with ``pseudo_round``, per-round log).
    A group stops when its pool is empty or a round adds nothing; every
    round's tables are written below the shared folder, which cuts lineage.
    """
    labeled = labeled.withColumn("pseudo_round", F.lit(0))
    log = []
    state = logistic.fit_softmax(labeled, names, "label", SKY_CLASSES, group)
    for rnd in range(1, max_rounds + 1):
        scored = logistic.predict_proba(pool, state, names, SKY_CLASSES, group)
        conf = F.greatest(*[F.col(f"p_{i}") for i in range(len(SKY_CLASSES))])
        level = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
        picked = scored.withColumn("confidence", conf).filter(F.col("confidence") >= level)
        if cap is not None:
            w = Window.partitionBy(group).orderBy(F.col("confidence").desc(), "reading_id")
            picked = picked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap).drop("_r")
        picked = materialize(spark, picked.select(pool.columns[0], *[c for c in pool.columns[1:]], "pred",
                                                  "confidence"), "self_training_pick")
        added = picked.groupBy(group).agg(F.count(F.lit(1)).alias("added"))
        log.append(added.withColumn("round", F.lit(rnd)))
        if picked.limit(1).count() == 0:
            break
        new_rows = (picked.drop("label", "confidence").withColumnRenamed("pred", "label")
                    .withColumn("pseudo_round", F.lit(rnd)).select(*labeled.columns))
        labeled = materialize(spark, labeled.unionByName(new_rows), "self_training_labeled")
        pool = materialize(spark, pool.join(picked.select("reading_id", group), ["reading_id", group], "left_anti"),
                           "self_training_pool")
        state = logistic.fit_softmax(labeled, names, "label", SKY_CLASSES, group)
    history = log[0]
    for part in log[1:]:
        history = history.unionByName(part)
    return state, labeled, history


def _labeled_draw(rows: DataFrame, fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    train = rows.filter(F.col("split") == "train")
    drawn = stratified_subset(train.withColumnRenamed("label", "true_label").withColumn(
        "label", F.col("true_label")), fraction, seed)
    drawn = materialize(rows.sparkSession, drawn, "labelled_draw")
    labeled = drawn.filter("labeled").drop("labeled", "true_label")
    pool = drawn.filter(~F.col("labeled")).drop("labeled").withColumn("label", F.col("true_label")) \
        .drop("true_label")
    return labeled, pool


def self_training(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42,
                  threshold: float = 0.9) -> DataFrame:
    """Per meter and round: pseudo-labels added by self-training from a 10% labelled draw."""
    rows, names = sky_dataset(spark, data_dir)
    labeled, pool = _labeled_draw(rows, fraction, seed)
    _, _, history = self_train(spark, labeled, pool, names, "meter_id", threshold)
    return history.select("meter_id", "round", "added")


def _test_scores(spark, rows, state, names, group_col: str, group_value_col: str) -> DataFrame:
    scored = logistic.predict_proba(rows, state, names, SKY_CLASSES, group_col)
    return classification_metrics(scored.withColumnRenamed("label", "true_label")
                                  .withColumnRenamed("pred", "pred_label"), [group_value_col])


def semi_supervised_study(spark: SparkSession, data_dir: str, fractions=(0.1, 0.3, 0.5), seed: int = 42,
                          threshold: float = 0.9, cap: int = 1000) -> DataFrame:
    """Supervised against self-trained logistic regression per meter and label fraction.

    Every (meter, fraction) pair is one group of the same fits. Test scores
    are appended to the session's results log.
    """
    rows, names = sky_dataset(spark, data_dir)
    parts_l, parts_p = [], []
    for f in fractions:
        lab, pool = _labeled_draw(rows, f, seed)
        tag = F.concat_ws(":", F.col("meter_id").cast("string"), F.lit(str(f)))
        parts_l.append(lab.withColumn("cell", tag))
        parts_p.append(pool.withColumn("cell", tag))
    labeled, pool = parts_l[0], parts_p[0]
    for a, b in zip(parts_l[1:], parts_p[1:]):
        labeled, pool = labeled.unionByName(a), pool.unionByName(b)
    test = rows.filter(F.col("split") == "test")
    cells = labeled.select("meter_id", "cell").distinct()
    test_cells = test.join(cells, "meter_id")
    sup_state = logistic.fit_softmax(labeled, names, "label", SKY_CLASSES, "cell")
    ssl_state, _, _ = self_train(spark, labeled, pool, names, "cell", threshold, cap=cap)
    sup = _test_scores(spark, test_cells, sup_state, names, "cell", "cell").withColumn("model", F.lit("logistic_regression"))
    ssl = _test_scores(spark, test_cells, ssl_state, names, "cell", "cell").withColumn("model", F.lit("self_training"))
    scores = (sup.unionByName(ssl)
              .withColumn("meter_id", F.split("cell", ":")[0].cast("long"))
              .withColumn("fraction", F.split("cell", ":")[1].cast("double"))
              .select("meter_id", "fraction", "model", "n", "accuracy", "balanced_accuracy", "macro_f1"))
    scores = materialize(spark, scores, "semi_supervised_scores")
    metrics = ["accuracy", "balanced_accuracy", "macro_f1"]
    log_rows = scores.select(
        F.lit("problem4").alias("problem"), "model",
        F.concat(F.lit("meter_"), F.col("meter_id").cast("string")).alias("dataset"),
        F.lit(seed).cast("long").alias("seed"),
        F.to_json(F.struct(F.col("fraction").alias("label_fraction"), F.lit(threshold).alias("threshold")))
        .alias("parameters"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in metrics])).alias("_m"),
        F.localtimestamp().alias("logged_at")).select("*", "_m.metric", "_m.score").drop("_m")
    rl.append_results(spark, log_rows.filter(F.col("score").isNotNull()), rl.log_path(spark))
    return scores


def confidence_threshold_search(spark: SparkSession, data_dir: str, candidates=(0.7, 0.8, 0.9, 0.95),
                                fraction: float = 0.1, seed: int = 42, val_frac: float = 0.2) -> DataFrame:
    """Per meter, the self-training threshold with the best hold-out balanced accuracy.

    The labelled draw is split again, stratified (seed 42), into fitting
    rows and a hold-out; each candidate runs uncapped self-training as its
    own group, and the first best candidate wins.
    """
    rows, names = sky_dataset(spark, data_dir)
    labeled, pool = _labeled_draw(rows, fraction, seed)
    inner = stratified_subset(labeled.withColumn("split", F.lit("train")), 1.0 - val_frac, 42)
    fit = inner.filter("labeled").drop("labeled")
    hold = labeled.join(fit.select("reading_id"), "reading_id", "left_anti")
    levels = F.explode(F.array(*[F.lit(float(c)) for c in candidates]))
    tag = F.concat_ws(":", F.col("meter_id").cast("string"), F.col("threshold").cast("string"))
    fit_cells = fit.withColumn("threshold", levels).withColumn("cell", tag)
    pool_cells = pool.withColumn("threshold", levels).withColumn("cell", tag)
    state, _, _ = self_train(spark, fit_cells, pool_cells, names, "cell", "threshold")
    hold_cells = hold.withColumn("threshold", levels).withColumn("cell", tag)
    table_ = _test_scores(spark, hold_cells, state, names, "cell", "cell").withColumn(
        "threshold", F.split("cell", ":")[1].cast("double"))
    table_ = table_.withColumn("meter_id", F.split("cell", ":")[0].cast("long"))
    w = Window.partitionBy("meter_id").orderBy(F.col("balanced_accuracy").desc_nulls_last(), "threshold")
    return (table_.withColumn("_r", F.row_number().over(w))
            .withColumn("chosen", F.col("_r") == 1)
            .select("meter_id", "threshold", "balanced_accuracy", "chosen"))


def class_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of logistic regression with and without balanced class weights, per meter."""
    from helioframe.plans.splitting import class_weights
    rows, names = sky_dataset(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    weighted = train.join(class_weights(train), ["meter_id", "label"])
    test = rows.filter(F.col("split") == "test")
    out = []
    for model, fit_rows, wcol in [("unweighted", train, None), ("balanced", weighted, "weight")]:
        state = logistic.fit_softmax(fit_rows, names, "label", SKY_CLASSES, weight=wcol)
        out.append(_test_scores(spark, test, state, names, "meter_id", "meter_id").withColumn("weighting", F.lit(model)))
    return out[0].unionByName(out[1])


NEIGHBOUR_FEATURES = ["temperature", "dew_point", "relative_humidity", "wind_speed", "pressure"]


def neighbour_graph(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The seven nearest other training readings of each training reading, per meter."""
    from helioframe.operators.linear import complete_rows
    from helioframe.operators.neighbours import knn_graph
    train = complete_rows(split_readings(spark, data_dir).filter(F.col("split") == "train"),
                          NEIGHBOUR_FEATURES)
    scaled = fe.apply_scaler(train, fe.fit_scaler(train, NEIGHBOUR_FEATURES), NEIGHBOUR_FEATURES)
    points = scaled.select("meter_id", "reading_id",
                           F.array(*[F.col(f"{c}_z") for c in NEIGHBOUR_FEATURES]).alias("v"))
    return knn_graph(points, "meter_id", "reading_id", "v", k, grid_dims=(0, 2, 4))


def spread_labels(spark: SparkSession, edges: DataFrame, seeds: DataFrame, alpha: float = 0.2,
                  rounds: int = 30) -> DataFrame:
    """Label spreading over a symmetric graph: F ← alpha·S·F + (1 - alpha)·Y, S degree-normalized.

    ``edges`` has (src, dst) pairs, ``seeds`` has (id, label) with NULL for
    unlabelled nodes. Returns (id, label) by the largest score, NULL when
    every score is 0. Each round is one join and one grouped sum; the
    scores are written every five rounds to keep the plan short.
    """
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct()
    deg = sym.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    s = (sym.join(deg, "src").join(deg.select(F.col("src").alias("dst"), F.col("d").alias("dd")), "dst")
         .select("src", "dst", (1.0 / F.sqrt(F.col("d") * F.col("dd"))).alias("s")))
    s = materialize(spark, s, "spreading_graph")
    y = seeds.select("id", *[(F.col("label") == c).cast("double").alias(f"y{i}") for i, c in enumerate(SKY_CLASSES)]) \
        .fillna(0.0)
    y = materialize(spark, y, "spreading_seeds")
    f = y.select("id", *[F.col(f"y{i}").alias(f"f{i}") for i in range(len(SKY_CLASSES))])
    for rnd in range(1, rounds + 1):
        spread = (s.join(f.withColumnRenamed("id", "dst"), "dst").groupBy("src")
                  .agg(*[F.sum(F.col("s") * F.col(f"f{i}")).alias(f"n{i}") for i in range(len(SKY_CLASSES))]))
        f = (y.join(spread.withColumnRenamed("src", "id"), "id", "left")
             .select("id", *[(alpha * F.coalesce(F.col(f"n{i}"), F.lit(0.0)) + (1 - alpha) * F.col(f"y{i}"))
                             .alias(f"f{i}") for i in range(len(SKY_CLASSES))]))
        if rnd % 5 == 0:
            f = materialize(spark, f, "spreading_scores")
    order = sorted(range(len(SKY_CLASSES)), key=lambda i: SKY_CLASSES[i])
    best = F.greatest(*[F.col(f"f{i}") for i in order])
    pick = F.lit(None).cast("string")
    for i in reversed(order):
        pick = F.when(F.col(f"f{i}") == best, F.lit(SKY_CLASSES[i])).otherwise(pick)
    return f.select("id", F.when(best > 0, pick).alias("label"))


def _spread_in_task(alpha: float, rounds: int):
    names = sorted(SKY_CLASSES)

    def run(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(seeds["id"].to_numpy(), return_inverse=True)
        n = len(ids)
        y = np.zeros((n, len(names)))
        for i, name in enumerate(names):
            y[place[(seeds["label"] == name).to_numpy()], i] = 1.0
        a, b = (np.searchsorted(ids, edges[c].to_numpy()) for c in ("src", "dst"))
        a, b = np.divmod(np.unique(np.concatenate([a * n + b, b * n + a])).astype("i8"), max(n, 1))
        degree = np.bincount(a, minlength=n)
        s, f = 1.0 / np.sqrt(degree[a] * degree[b]), y
        for _ in range(rounds):
            f = np.stack([alpha * np.bincount(a, s * column[b], n) for column in f.T], 1) + (1 - alpha) * y
        label = np.where(f.max(1) > 0, np.array(names, object)[f.argmax(1)], None) if n else []
        return pd.DataFrame({"id": ids, "label": label})
    return run


def spread_labels_by_group(spark: SparkSession, edges: DataFrame, seeds: DataFrame, group: str, alpha: float = 0.2, rounds: int = 30) -> DataFrame:
    """Label spreading as in ``spread_labels`` where no edge leaves its group, a column of ``seeds``.

    All rounds of a group whose rows fit in a task run there.
    """
    ship_package(spark)
    edges = edges.select("src", "dst").join(seeds.select(F.col("id").alias("src"), F.col(group).alias("owner")).distinct(), "src")
    large = large_groups(seeds, group)

    def small(column: str):
        return F.coalesce(~F.col(column).isin(large), F.lit(True))
    schema = f"id {seeds.schema['id'].dataType.simpleString()}, label string"
    found = edges.filter(small("owner")).groupBy("owner").cogroup(seeds.filter(small(group)).groupBy(group)).applyInPandas(_spread_in_task(alpha, rounds), schema)
    return found.unionByName(spread_labels(spark, edges.filter(~small("owner")), seeds.filter(~small(group)), alpha, rounds)) if large else found


def label_spreading(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Sky labels spread from a stratified 10% draw over each meter's 7-neighbour graph.

    The draw is made before anything else, so it equals that of the
    stratified subset. Training rows without a class take part in the graph;
    rows with a missing feature have no place in it and keep only a drawn label.
    """
    from helioframe.operators.neighbours import knn_graph
    every = with_sky_label(split_readings(spark, data_dir).filter(F.col("split") == "train"))
    drawn = materialize(spark, stratified_subset(every, fraction, seed).filter("labeled").select("reading_id", "label"), "drawn_labels")
    rows, _ = sky_dataset(spark, data_dir, labelled=False)
    train = rows.filter(F.col("split") == "train").drop("label")
    numeric = [f"{c}_z" for c in NUMERIC]
    points = train.select("meter_id", "reading_id", F.array(*[F.col(c) for c in numeric]).alias("v"))
    dims = [numeric.index(c) for c in ("temperature_z", "relative_humidity_z", "pressure_z")]
    edges = knn_graph(points, "meter_id", "reading_id", "v", 7, grid_dims=dims)
    every = materialize(spark, every.select("reading_id", "meter_id"), "spreading_rows")
    seeds = every.join(drawn, "reading_id", "left").withColumnRenamed("reading_id", "id")
    spread = spread_labels_by_group(spark, edges, seeds, "meter_id")
    return (every.select("reading_id", "meter_id").join(spread.withColumnRenamed("id", "reading_id"), "reading_id", "left")
            .select("reading_id", "meter_id", "label"))
