"""Evaluation jobs over model outputs and the results log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index
from helioframe.operators import metrics as mt
from helioframe.operators.ordering import series_positions, shift
from helioframe.plans.datasets import K_SQL_EXPR, quantile_sql, round_sql
from helioframe.session import run_folder
from helioframe.sources import results_log as rl
from helioframe.sources.tables import readings, table

SETTING = ["problem", "model", "dataset", "source_city", "target_city", "metric"]
# The metric each problem's best model is chosen by.
PROBLEM_METRIC = {"problem1": "balanced_accuracy", "problem2": "rmse", "problem3": "reconstruction_mse",
                  "problem4": "balanced_accuracy", "problem5": "rmse"}


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "experiment_log")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R² and normalised RMSE of power predictions per run."""
    preds = table(spark, data_dir, "power_predictions")
    return mt.regression_metrics(preds, ["run_id"]).select("run_id", "n", "skipped", "rmse", "mae", "r2", "nrmse")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy and macro scores of sky-class predictions per run."""
    return mt.classification_metrics(table(spark, data_dir, "class_predictions"), ["run_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 3 × 3 sky-class count matrix per run."""
    return (mt.confusion_matrix(table(spark, data_dir, "class_predictions"), ["run_id"])
            .select("run_id", "true_label", "pred_label", "count"))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and run, hardest class flagged."""
    return mt.per_class_metrics(table(spark, data_dir, "class_predictions"), ["run_id"])


def seed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and values of each metric across seeds per setting."""
    return mt.seed_aggregate(rl.distinct_rows(_log(spark, data_dir)), SETTING)


def _joined_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = readings(spark, data_dir).select("reading_id", "meter_id", "ts", "ghi",
                                            clear_sky_index().alias("k"))
    return table(spark, data_dir, name).join(rows, "reading_id", "left")


def misclassification_report(spark: SparkSession, data_dir: str, first_n: int = 15) -> DataFrame:
    """Errors, error rate, index context near class boundaries and the first errors per run."""
    preds = _joined_predictions(spark, data_dir, "class_predictions").filter(F.col("true_label").isNotNull())
    wrong = F.col("pred_label") != F.col("true_label")
    near = (F.abs(F.col("k") - 0.4) < 0.05) | (F.abs(F.col("k") - 0.85) < 0.05)
    summary = preds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("errors"),
        F.avg(F.when(wrong, F.col("k"))).alias("mean_k_errors"), F.avg("k").alias("mean_k_all"),
        F.count_if(wrong & near).alias("_near"))
    order = Window.partitionBy("run_id").orderBy("ts", "reading_id")
    first = (preds.filter(wrong).withColumn("_r", F.row_number().over(order))
             .filter(F.col("_r") <= first_n)
             .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("_r", "reading_id"))).alias("_e")))
    return (summary.join(first, "run_id", "left").select(
        "run_id", "rows", "errors", (F.col("errors") / F.col("rows")).alias("rate"), "mean_k_errors",
        "mean_k_all",
        F.when(F.col("errors") > 0, F.col("_near") / F.col("errors")).otherwise(F.lit(0.0)).alias("near_boundary"),
        F.coalesce(F.transform("_e", lambda e: e["reading_id"]), F.array().cast("array<bigint>"))
        .alias("first_errors")))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of power predictions overall and on light, change, cloud and clear-sky slices per run."""
    preds = _joined_predictions(spark, data_dir, "power_predictions").filter(F.col("y_pred").isNotNull())
    placed = series_positions(preds, ["run_id", "meter_id"])
    stepped = shift(placed, "ghi", [1], ["run_id", "meter_id"], name="_prev")
    stepped = stepped.withColumn("step", F.when(F.col("pos") == 1, F.lit(0.0))
                                 .otherwise(F.abs(F.col("ghi") - F.col("_prev")).cast("double")))
    edges = stepped.groupBy("run_id").agg(
        F.percentile("ghi", [1.0 / 3, 2.0 / 3]).alias("_g"), F.percentile("step", 0.9).alias("_s"))
    err = F.abs(F.col("y_true") - F.col("y_pred"))
    return (stepped.join(edges, "run_id").groupBy("run_id").agg(
        F.avg(err).alias("mae_all"),
        F.avg(F.when(F.col("ghi") <= F.col("_g")[0], err)).alias("mae_low_ghi"),
        F.avg(F.when(F.col("ghi") > F.col("_g")[1], err)).alias("mae_high_ghi"),
        F.avg(F.when(F.col("step") > F.col("_s"), err)).alias("mae_rapid"),
        F.avg(F.when(F.col("k") < 0.4, err)).alias("mae_cloudy"),
        F.avg(F.when(F.col("k") >= 0.85, err)).alias("mae_clear")))


def residual_series(spark: SparkSession, data_dir: str, first_n: int = 55) -> DataFrame:
    """Residuals of the first test rows per run and meter, actual beside predicted."""
    preds = _joined_predictions(spark, data_dir, "power_predictions")
    order = Window.partitionBy("run_id", "meter_id").orderBy("ts", "reading_id")
    return (preds.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= first_n)
            .select("run_id", "meter_id", F.col("pos").cast("int").alias("pos"), "reading_id", "y_true",
                    "y_pred", (F.col("y_true") - F.col("y_pred")).alias("residual")))


def top_results(log: DataFrame, metric: str, problem: str | None = None, top_n: int = 10) -> DataFrame:
    """Best ``top_n`` rows for a metric, ranked; ascending for error metrics."""
    if metric not in rl.LOG_METRICS:
        raise ValueError(f"unknown metric {metric!r}; known: {rl.LOG_METRICS}")
    rows = log.filter(F.col("metric") == metric)
    if problem is not None:
        rows = rows.filter(F.col("problem") == problem)
    score = F.col("score").asc() if metric in rl.LOWER_IS_BETTER else F.col("score").desc()
    order = [score, F.col("experiment_id").asc(), F.col("model"), F.col("dataset"), F.col("seed"),
             F.col("logged_at"), F.col("parameters")]
    best = rl.distinct_rows(rows).orderBy(*order).limit(top_n)
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "experiment_id", "model", "dataset", "seed", "score"))


def leaderboard(spark: SparkSession, data_dir: str, metric: str = "rmse", problem: str | None = None,
                top_n: int = 10) -> DataFrame:
    """Top results for a metric from the results log, best first."""
    return top_results(_log(spark, data_dir), metric, problem, top_n)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per model over seeds and the winner per problem and dataset."""
    return winners(_log(spark, data_dir))


def winners(log: DataFrame) -> DataFrame:
    log = rl.distinct_rows(log)
    metric = F.create_map(*[x for k, v in PROBLEM_METRIC.items() for x in (F.lit(k), F.lit(v))])
    means = (log.filter(F.col("metric") == metric[F.col("problem")])
             .groupBy("problem", "dataset", "model").agg(F.avg("score").alias("mean")))
    lower = metric[F.col("problem")].isin(rl.LOWER_IS_BETTER)
    key = F.when(lower, F.col("mean")).otherwise(-F.col("mean"))
    w = Window.partitionBy("problem", "dataset")
    return (means.withColumn("_r", F.row_number().over(w.orderBy(key, "model")))
            .withColumn("models", F.count(F.lit(1)).over(w))
            .filter(F.col("_r") == 1)
            .select("problem", "dataset", F.col("model").alias("best_model"), F.col("mean").alias("best_mean"),
                    "models"))


def representation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dataset and representation with its mean quality and downstream scores."""
    log = rl.distinct_rows(_log(spark, data_dir).filter(F.col("problem") == "problem3"))
    cols = ["explained_variance", "reconstruction_mse", "balanced_accuracy", "rmse"]
    return log.groupBy("dataset", F.col("model").alias("representation")).agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("score"))).alias(m) for m in cols])


def label_efficiency_table(log: DataFrame) -> DataFrame:
    rows = (rl.distinct_rows(log.filter(F.col("problem") == "problem4"))
            .withColumn("fraction", F.get_json_object("parameters", "$.label_fraction").cast("double"))
            .filter(F.col("fraction").isNotNull()
                    & F.col("metric").isin("macro_f1", "balanced_accuracy")
                    & F.col("model").isin("logistic_regression", "self_training")))
    sup, ssl = F.col("model") == "logistic_regression", F.col("model") == "self_training"
    agg = rows.groupBy("dataset", "fraction", "metric").agg(
        F.avg(F.when(sup, F.col("score"))).alias("sup_mean"),
        F.stddev_samp(F.when(sup, F.col("score"))).alias("sup_std"),
        F.avg(F.when(ssl, F.col("score"))).alias("ssl_mean"),
        F.stddev_samp(F.when(ssl, F.col("score"))).alias("ssl_std"))
    return agg.withColumn("gain", F.col("ssl_mean") - F.col("sup_mean"))


def label_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised against self-trained scores per label fraction."""
    return label_efficiency_table(_log(spark, data_dir))


def _trapezoid(curve: DataFrame, value: str, name: str) -> DataFrame:
    pts = curve.filter(F.col(value).isNotNull())
    w = Window.partitionBy("dataset", "metric").orderBy("fraction")
    area = (F.col("fraction") - F.lag("fraction").over(w)) * (F.col(value) + F.lag(value).over(w)) / 2
    return (pts.withColumn("_a", area).groupBy("dataset", "metric")
            .agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias(name)))


def label_efficiency_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the label-efficiency curves and whether self-training wins."""
    table_ = label_efficiency_table(_log(spark, data_dir))
    keys = table_.select("dataset", "metric").distinct()
    out = (keys.join(_trapezoid(table_, "sup_mean", "sup_auc"), ["dataset", "metric"], "left")
           .join(_trapezoid(table_, "ssl_mean", "ssl_auc"), ["dataset", "metric"], "left"))
    return out.withColumn("ssl_better", F.col("ssl_auc") > F.col("sup_auc"))


def pseudo_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, class mix and confidence of pseudo-labels per self-training round."""
    rows = table(spark, data_dir, "class_predictions").filter(F.col("pseudo_round") >= 1)
    checked = F.col("true_label").isNotNull()
    return rows.groupBy("run_id", "pseudo_round").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(checked).alias("checked"),
        (F.count_if(checked & (F.col("pred_label") == F.col("true_label"))) / F.count_if(checked))
        .alias("_acc"),
        F.count_if(F.col("pred_label") == "Clear").alias("n_clear"),
        F.count_if(F.col("pred_label") == "Partly Cloudy").alias("n_partly"),
        F.count_if(F.col("pred_label") == "Overcast").alias("n_overcast"),
        F.avg("confidence").alias("mean_confidence")).select(
        "run_id", "pseudo_round", "n", "checked",
        F.when(F.col("checked") > 0, F.col("_acc")).alias("accuracy"),
        "n_clear", "n_partly", "n_overcast", "mean_confidence")


def transfer_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tuned against few-shot RMSE per shot count and seed, and the mean curve."""
    rows = (rl.distinct_rows(_log(spark, data_dir).filter(
        (F.col("problem") == "problem5") & (F.col("metric") == "rmse")))
        .withColumn("k", F.get_json_object("parameters", "$.k").cast("long")))
    few, tuned = F.col("model") == "few_shot", F.col("model") == "fine_tuned"
    per_seed = (rows.filter(F.col("k").isNotNull()).groupBy("dataset", "k", "seed").agg(
        F.avg(F.when(few, F.col("score"))).alias("few"), F.avg(F.when(tuned, F.col("score"))).alias("tuned"))
        .filter(F.col("few").isNotNull() & F.col("tuned").isNotNull()))
    gain = F.col("few") - F.col("tuned")
    seeds = per_seed.select("dataset", "k", "seed", "few", "tuned", gain.alias("gain"),
                            F.when(F.col("few") != 0, 100 * gain / F.col("few")).alias("gain_pct"))
    curve = (per_seed.groupBy("dataset", "k").agg(F.avg("few").alias("few"), F.avg("tuned").alias("tuned"))
             .select("dataset", "k", F.lit(None).cast("long").alias("seed"), "few", "tuned", gain.alias("gain"),
                     F.when(F.col("few") != 0, 100 * gain / F.col("few")).alias("gain_pct")))
    zero = (rows.filter(F.col("model") == "zero_shot").groupBy("dataset")
            .agg(F.avg("score").alias("tuned"))
            .select("dataset", F.lit(0).cast("long").alias("k"), F.lit(None).cast("long").alias("seed"),
                    F.lit(None).cast("double").alias("few"), "tuned", F.lit(None).cast("double").alias("gain"),
                    F.lit(None).cast("double").alias("gain_pct")))
    return seeds.unionByName(curve).unionByName(zero)


def results_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results log with rerun duplicates removed, first logged row kept per result."""
    kept = rl.keep_first_result(_log(spark, data_dir))
    return kept.select("experiment_id", "metric", "logged_at", "model", "dataset", "seed", "score")


def results_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the log's rows as new results to a fresh log and returns what was stored."""
    path = rl.create_log(spark, run_folder(spark, "appended_results"))
    return rl.append_results(spark, _log(spark, data_dir), path)


REGRESSION_METRICS_SQL = """
SELECT run_id, count(y_pred) AS n, count(*) FILTER (WHERE y_pred IS NULL) AS skipped,
  sqrt(avg((y_true - y_pred) ^ 2)) AS rmse, avg(abs(y_true - y_pred)) AS mae,
  CASE WHEN count(y_pred) = 0 THEN NULL
       WHEN var_pop(y_true) FILTER (WHERE y_pred IS NOT NULL) * count(y_pred) = 0
       THEN CASE WHEN sum((y_true - y_pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) FILTER (WHERE y_pred IS NOT NULL) * count(y_pred)) END AS r2,
  CASE WHEN max(y_true) FILTER (WHERE y_pred IS NOT NULL) - min(y_true) FILTER (WHERE y_pred IS NOT NULL) <> 0
       THEN sqrt(avg((y_true - y_pred) ^ 2)) / (max(y_true) FILTER (WHERE y_pred IS NOT NULL)
            - min(y_true) FILTER (WHERE y_pred IS NOT NULL)) END AS nrmse
FROM power_predictions GROUP BY run_id
"""

_CLASS_CTE = """c AS (
  SELECT run_id, label, sum(t) AS support, sum(p) AS predicted, sum(tp) AS tp FROM (
    SELECT run_id, true_label AS label, 1 AS t, 0 AS p, (true_label = pred_label)::INT AS tp
    FROM class_predictions WHERE true_label IS NOT NULL
    UNION ALL
    SELECT run_id, pred_label, 0, 1, 0 FROM class_predictions WHERE true_label IS NOT NULL AND pred_label IS NOT NULL
  ) GROUP BY run_id, label
), s AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM c
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM s
)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_CLASS_CTE}
SELECT run_id, sum(support) AS n, sum(tp) / sum(support) AS accuracy,
  avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy, avg(precision) AS macro_precision,
  avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM f GROUP BY run_id
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_CLASS_CTE}, r AS (
  SELECT run_id, label, {round_sql('precision', 3)} AS precision, {round_sql('recall', 3)} AS recall,
         {round_sql('f1', 3)} AS f1, support FROM f
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1, label) = 1 AS hardest FROM r
"""

CONFUSION_MATRIX_SQL = """
WITH l AS (SELECT * FROM (VALUES ('Clear', 0), ('Partly Cloudy', 1), ('Overcast', 2)) t(label, o)),
g AS (SELECT r.run_id, a.label AS true_label, b.label AS pred_label
      FROM (SELECT DISTINCT run_id FROM class_predictions) r, l a, l b)
SELECT g.run_id, g.true_label, g.pred_label,
  (SELECT count(*) FROM class_predictions c WHERE c.run_id = g.run_id AND c.true_label = g.true_label
     AND c.pred_label = g.pred_label) AS count
FROM g
"""

SEED_AGGREGATE_SQL = """
SELECT problem, model, dataset, source_city, target_city, metric, count(*) AS n, avg(score) AS mean,
  stddev_pop(score) AS std, list(score ORDER BY logged_at, experiment_id, score) AS values
FROM (SELECT DISTINCT * FROM experiment_log)
GROUP BY problem, model, dataset, source_city, target_city, metric
"""

MISCLASSIFICATION_REPORT_SQL = f"""
WITH j AS (
  SELECT c.run_id, c.reading_id, c.true_label, c.pred_label, {K_SQL_EXPR} AS k,
    make_timestamp(m.year, m.month, m.day, m.hour, m.minute, 0) AS ts
  FROM class_predictions c LEFT JOIN meter_readings m USING (reading_id) WHERE c.true_label IS NOT NULL
), e AS (
  SELECT run_id, list(reading_id ORDER BY ts, reading_id) AS l FROM j WHERE pred_label <> true_label GROUP BY run_id
)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE pred_label <> true_label) AS errors,
  count(*) FILTER (WHERE pred_label <> true_label) / count(*) AS rate,
  avg(k) FILTER (WHERE pred_label <> true_label) AS mean_k_errors, avg(k) AS mean_k_all,
  CASE WHEN count(*) FILTER (WHERE pred_label <> true_label) > 0 THEN
    count(*) FILTER (WHERE pred_label <> true_label AND (abs(k - 0.4) < 0.05 OR abs(k - 0.85) < 0.05))
    / count(*) FILTER (WHERE pred_label <> true_label) ELSE 0.0 END AS near_boundary,
  coalesce(any_value(e.l[1:15]), []::BIGINT[]) AS first_errors
FROM j LEFT JOIN e USING (run_id) GROUP BY run_id
"""

ERROR_SLICES_SQL = f"""
WITH j AS (
  SELECT p.run_id, p.reading_id, p.y_true, p.y_pred, m.meter_id, m.ghi, {K_SQL_EXPR} AS k,
    make_timestamp(m.year, m.month, m.day, m.hour, m.minute, 0) AS ts
  FROM power_predictions p LEFT JOIN meter_readings m USING (reading_id) WHERE p.y_pred IS NOT NULL
), s AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE abs(ghi - lag(ghi) OVER w)::DOUBLE END AS step
  FROM j WINDOW w AS (PARTITION BY run_id, meter_id ORDER BY ts, reading_id)
), q AS (
  SELECT run_id, {quantile_sql('ghi', '1 / 3')} AS g1, {quantile_sql('ghi', '2 / 3')} AS g2,
    {quantile_sql('step', '0.9')} AS s9 FROM s GROUP BY run_id
)
SELECT run_id, avg(abs(y_true - y_pred)) AS mae_all,
  avg(abs(y_true - y_pred)) FILTER (WHERE ghi <= g1) AS mae_low_ghi,
  avg(abs(y_true - y_pred)) FILTER (WHERE ghi > g2) AS mae_high_ghi,
  avg(abs(y_true - y_pred)) FILTER (WHERE step > s9) AS mae_rapid,
  avg(abs(y_true - y_pred)) FILTER (WHERE k < 0.4) AS mae_cloudy,
  avg(abs(y_true - y_pred)) FILTER (WHERE k >= 0.85) AS mae_clear
FROM s JOIN q USING (run_id) GROUP BY run_id
"""

RESIDUAL_SERIES_SQL = """
SELECT run_id, meter_id, pos::INT AS pos, reading_id, y_true, y_pred, y_true - y_pred AS residual FROM (
  SELECT p.*, m.meter_id, row_number() OVER (PARTITION BY p.run_id, m.meter_id
    ORDER BY make_timestamp(m.year, m.month, m.day, m.hour, m.minute, 0), p.reading_id) AS pos
  FROM power_predictions p LEFT JOIN meter_readings m USING (reading_id)
) WHERE pos <= 55
"""

LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY score, experiment_id, model, dataset, seed, logged_at, parameters)::INT AS rank,
  experiment_id, model, dataset, seed, score
FROM (SELECT DISTINCT * FROM experiment_log WHERE metric = 'rmse')
ORDER BY score, experiment_id, model, dataset, seed, logged_at, parameters LIMIT 10
"""

BEST_MODEL_SQL = """
WITH pm AS (SELECT * FROM (VALUES ('problem1', 'balanced_accuracy', false), ('problem2', 'rmse', true),
  ('problem3', 'reconstruction_mse', true), ('problem4', 'balanced_accuracy', false), ('problem5', 'rmse', true))
  t(problem, metric, lower)),
m AS (SELECT l.problem, dataset, model, avg(score) AS mean, any_value(lower) AS lower
      FROM (SELECT DISTINCT * FROM experiment_log) l JOIN pm USING (problem, metric) GROUP BY ALL)
SELECT problem, dataset, model AS best_model, mean AS best_mean, models FROM (
  SELECT *, row_number() OVER (PARTITION BY problem, dataset ORDER BY CASE WHEN lower THEN mean ELSE -mean END, model) AS r,
    count(*) OVER (PARTITION BY problem, dataset) AS models FROM m
) WHERE r = 1
"""

REPRESENTATION_COMPARISON_SQL = """
SELECT dataset, model AS representation,
  avg(score) FILTER (WHERE metric = 'explained_variance') AS explained_variance,
  avg(score) FILTER (WHERE metric = 'reconstruction_mse') AS reconstruction_mse,
  avg(score) FILTER (WHERE metric = 'balanced_accuracy') AS balanced_accuracy,
  avg(score) FILTER (WHERE metric = 'rmse') AS rmse
FROM (SELECT DISTINCT * FROM experiment_log WHERE problem = 'problem3') GROUP BY dataset, model
"""

_LE = """le AS (
  SELECT dataset, fraction, metric,
    avg(score) FILTER (WHERE model = 'logistic_regression') AS sup_mean,
    stddev_samp(score) FILTER (WHERE model = 'logistic_regression') AS sup_std,
    avg(score) FILTER (WHERE model = 'self_training') AS ssl_mean,
    stddev_samp(score) FILTER (WHERE model = 'self_training') AS ssl_std
  FROM (SELECT *, json_extract_string(parameters, '$.label_fraction')::DOUBLE AS fraction
        FROM (SELECT DISTINCT * FROM experiment_log WHERE problem = 'problem4'))
  WHERE fraction IS NOT NULL AND metric IN ('macro_f1', 'balanced_accuracy')
    AND model IN ('logistic_regression', 'self_training')
  GROUP BY dataset, fraction, metric
)"""

LABEL_EFFICIENCY_SQL = f"WITH {_LE} SELECT *, ssl_mean - sup_mean AS gain FROM le"

LABEL_EFFICIENCY_AUC_SQL = f"""
WITH {_LE},
a AS (SELECT dataset, metric, (fraction - lag(fraction) OVER w) * (sup_mean + lag(sup_mean) OVER w) / 2 AS x
      FROM le WHERE sup_mean IS NOT NULL WINDOW w AS (PARTITION BY dataset, metric ORDER BY fraction)),
b AS (SELECT dataset, metric, (fraction - lag(fraction) OVER w) * (ssl_mean + lag(ssl_mean) OVER w) / 2 AS x
      FROM le WHERE ssl_mean IS NOT NULL WINDOW w AS (PARTITION BY dataset, metric ORDER BY fraction)),
sa AS (SELECT dataset, metric, coalesce(sum(x), 0.0) AS sup_auc FROM a GROUP BY ALL),
sb AS (SELECT dataset, metric, coalesce(sum(x), 0.0) AS ssl_auc FROM b GROUP BY ALL)
SELECT k.dataset, k.metric, sup_auc, ssl_auc, ssl_auc > sup_auc AS ssl_better
FROM (SELECT DISTINCT dataset, metric FROM le) k LEFT JOIN sa USING (dataset, metric) LEFT JOIN sb USING (dataset, metric)
"""

PSEUDO_LABEL_AUDIT_SQL = """
SELECT run_id, pseudo_round, count(*) AS n, count(true_label) AS checked,
  CASE WHEN count(true_label) > 0 THEN count(*) FILTER (WHERE pred_label = true_label) / count(true_label) END AS accuracy,
  count(*) FILTER (WHERE pred_label = 'Clear') AS n_clear, count(*) FILTER (WHERE pred_label = 'Partly Cloudy') AS n_partly,
  count(*) FILTER (WHERE pred_label = 'Overcast') AS n_overcast, avg(confidence) AS mean_confidence
FROM class_predictions WHERE pseudo_round >= 1 GROUP BY run_id, pseudo_round
"""

TRANSFER_GAIN_SQL = """
WITH r AS (SELECT *, json_extract_string(parameters, '$.k')::BIGINT AS k
           FROM (SELECT DISTINCT * FROM experiment_log WHERE problem = 'problem5' AND metric = 'rmse')),
s AS (SELECT dataset, k, seed, avg(score) FILTER (WHERE model = 'few_shot') AS few,
        avg(score) FILTER (WHERE model = 'fine_tuned') AS tuned
      FROM r WHERE k IS NOT NULL GROUP BY ALL HAVING few IS NOT NULL AND tuned IS NOT NULL),
c AS (SELECT dataset, k, avg(few) AS few, avg(tuned) AS tuned FROM s GROUP BY ALL)
SELECT dataset, k, seed, few, tuned, few - tuned AS gain, CASE WHEN few <> 0 THEN 100 * (few - tuned) / few END AS gain_pct FROM s
UNION ALL
SELECT dataset, k, NULL, few, tuned, few - tuned, CASE WHEN few <> 0 THEN 100 * (few - tuned) / few END FROM c
UNION ALL
SELECT dataset, 0, NULL, NULL, avg(score), NULL, NULL FROM r WHERE model = 'zero_shot' GROUP BY dataset
"""

RESULTS_LOG_DEDUPE_SQL = """
SELECT experiment_id, metric, logged_at, model, dataset, seed, score FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, metric ORDER BY logged_at, score, parameters) AS r
  FROM experiment_log) WHERE r = 1
"""

RESULTS_APPEND_SQL = """
SELECT coalesce(experiment_id, problem || '_' || dataset || '_' || model || '_seed' || seed::VARCHAR || '_'
  || strftime(logged_at, '%Y%m%dT%H%M%SZ')) AS experiment_id, * EXCLUDE (experiment_id)
FROM experiment_log
"""
