"""Hand-computed cases for the operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.functions.expressions import clear_sky_index, cyclical_time_columns, sky_condition
from helioframe.operators import features as fe
from helioframe.operators import linear as lin
from helioframe.operators import metrics as mt
from helioframe.operators import quality, splits
from helioframe.operators.ordering import series_positions, shift
from helioframe.sources import results_log as rl


def _series(spark, values, meter=1, start=dt.datetime(2020, 1, 1, 10, 0), step_min=30, ids=None):
    rows = []
    for i, v in enumerate(values):
        ts = start + dt.timedelta(minutes=step_min * i)
        rows.append((ids[i] if ids else i + 1, meter, ts, v))
    return spark.createDataFrame(rows, "reading_id long, meter_id long, ts timestamp_ntz, output_power double")


def test_interpolation_fills_midpoint_and_edges(spark):
    df = _series(spark, [None, 10.0, 20.0, None, 40.0, 50.0, None])
    out = {r.reading_id: (r.output_power, r.was_filled)
           for r in quality.interpolate_missing(df).collect()}
    assert out[4] == (30.0, True)
    assert out[1] == (10.0, True) and out[7] == (50.0, True)
    assert out[2] == (10.0, False)


def test_interpolation_across_days_and_all_missing(spark):
    # Readings far apart in time still interpolate by position.
    df = _series(spark, [0.0, None, None, 30.0], step_min=60 * 20)
    got = sorted((r.reading_id, r.output_power) for r in quality.interpolate_missing(df).collect())
    assert got == [(1, 0.0), (2, 10.0), (3, 20.0), (4, 30.0)]
    empty = _series(spark, [None, None], meter=2)
    assert all(r.output_power is None for r in quality.interpolate_missing(empty).collect())


def test_positions_follow_time_then_id_not_row_order(spark):
    # Rows listed out of time order; the tie at one time is broken by id.
    rows = [(5, 1, dt.datetime(2020, 1, 2, 10), 5.0), (3, 1, dt.datetime(2020, 1, 1, 10), 50.0),
            (4, 1, dt.datetime(2020, 1, 1, 10), 0.0), (9, 2, dt.datetime(2020, 1, 1, 9), 1.0)]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, ts timestamp_ntz, output_power double")
    placed = {r.reading_id: (r.pos, r.series_n) for r in series_positions(df).collect()}
    assert placed == {3: (1, 3), 4: (2, 3), 5: (3, 3), 9: (1, 1)}
    lagged = {r.reading_id: r.output_power_lag1 for r in shift(series_positions(df), "output_power", [1]).collect()}
    assert lagged == {3: None, 4: 50.0, 5: 0.0, 9: None}


def test_positions_match_a_plain_window_after_repartition(spark):
    rng = np.random.default_rng(7)
    rows = [(int(i), int(rng.integers(0, 4)), dt.datetime(2020, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 500))),
             float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, ts timestamp_ntz, output_power double")
    from pyspark.sql import Window
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("meter_id").orderBy("ts", "reading_id")))
    want = {r.reading_id: r.p for r in plain.collect()}
    got = {r.reading_id: r.pos for r in series_positions(df.repartition(7)).collect()}
    assert got == want


def test_clear_sky_index_and_labels(spark):
    df = spark.createDataFrame([(400, 500), (100, 0), (0, 200), (340, 400), (160, 400), (-5, 100), (None, 100)],
                               "ghi long, clearsky_ghi long")
    got = [(r.k, r.label) for r in df.select(clear_sky_index().alias("k")).withColumn(
        "label", sky_condition("k")).collect()]
    assert got[0] == (0.8, "Partly Cloudy") and got[1] == (None, None) and got[2] == (0.0, "Overcast")
    assert got[3] == (0.85, "Clear") and got[4] == (0.4, "Partly Cloudy")
    assert got[5] == (-0.05, "Overcast") and got[6] == (None, None)


def test_day_of_year_wraps_around(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 12),), (dt.datetime(2020, 1, 1, 12),)], "ts timestamp_ntz")
    c = cyclical_time_columns()
    a, b = df.select(c["doy_sin"], c["doy_cos"]).collect()
    assert math.dist(a, b) < 0.1


def test_split_rejects_bad_fractions(spark):
    df = _series(spark, [1.0, 2.0])
    for frac in (0.0, 1.0, 1.5):
        with pytest.raises(ValueError):
            splits.chronological_split(df, frac)


def test_split_is_ordered_and_exact(spark):
    df = _series(spark, [float(i) for i in range(90)])
    out = splits.chronological_split(df, 0.7).collect()
    train = [r for r in out if r.split == "train"]
    assert len(train) == int(90 * 0.7)
    assert max(r.ts for r in train) < min(r.ts for r in out if r.split == "test")


def test_scaler_fits_on_training_rows_only(spark):
    rows = [(i, 1, "train", float(i)) for i in range(5)] + [(10 + i, 1, "test", 1000.0 + i) for i in range(3)]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, split string, temperature double")
    stats = fe.fit_scaler(df.filter("split = 'train'"), ["temperature"]).first()
    assert stats.temperature_mean == 2.0
    assert math.isclose(stats.temperature_std, math.sqrt(2.0))
    changed = df.withColumn("temperature", F.when(F.col("split") == "test", F.lit(-7.0)).otherwise(F.col("temperature")))
    a = {r.reading_id: r.temperature_z for r in fe.standard_scale(df, ["temperature"]).collect() if r.reading_id < 10}
    b = {r.reading_id: r.temperature_z for r in fe.standard_scale(changed, ["temperature"]).collect() if r.reading_id < 10}
    assert a == b


def test_one_hot_unseen_value_is_all_zero(spark):
    rows = [(1, 1, "train", 0), (2, 1, "train", 0), (3, 1, "train", 1), (4, 1, "train", 1),
            (5, 1, "test", 0), (6, 1, "test", 1), (7, 1, "test", 9)]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, split string, cloud_type long")
    vocab = fe.fit_vocabulary(df.filter("split = 'train'"))
    got = {(r.reading_id, r.code): r.value for r in fe.one_hot_long(df, vocab).collect()}
    assert got[(7, 0)] == 0.0 and got[(7, 1)] == 0.0 and got[(5, 0)] == 1.0


def test_target_scaler_round_trip(spark):
    df = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate([10, 20, 30, 40, 50])],
                               "reading_id long, meter_id long, output_power double")
    out = fe.scale_target(df, fe.fit_target_scaler(df)).collect()
    assert all(math.isclose(r.y_back, r.output_power) for r in out)


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([("a", 10.0, 12.0), ("a", 20.0, 18.0), ("a", 30.0, 30.0), ("a", 40.0, 44.0),
                                ("b", 0.0, 0.0), ("b", 10.0, 8.0), ("c", 5.0, 5.0), ("c", 5.0, None)],
                               "run string, y_true double, y_pred double")
    got = {r.run: r for r in mt.regression_metrics(df, ["run"]).collect()}
    assert math.isclose(got["a"].rmse, math.sqrt(6)) and math.isclose(got["a"].mae, 2.0)
    assert math.isclose(got["b"].nrmse, math.sqrt(2) / 10)
    assert got["c"].r2 == 1.0 and got["c"].skipped == 1 and got["c"].nrmse is None


def test_classification_metrics_by_hand(spark):
    df = spark.createDataFrame([("r", "A", "A"), ("r", "A", "B"), ("r", "B", "B"), ("r", "B", "B"),
                                ("s", "A", "C"), ("s", None, "A")], "run_id string, true_label string, pred_label string")
    got = {r.run_id: r for r in mt.classification_metrics(df, ["run_id"]).collect()}
    assert got["r"].accuracy == 0.75 and got["r"].n == 4
    # Class C is predicted but never true: it enters the macro average, not the balanced one.
    assert got["s"].balanced_accuracy == 0.0 and got["s"].macro_recall == 0.0


def test_seed_aggregate_population_deviation(spark):
    rows = [("m", "rmse", dt.datetime(2020, 1, d), f"e{d}", float(v)) for d, v in [(1, 10), (2, 20), (3, 30)]]
    df = spark.createDataFrame(rows, "model string, metric string, logged_at timestamp_ntz, experiment_id string, score double")
    r = mt.seed_aggregate(df, ["model", "metric"]).first()
    assert r.mean == 20.0 and math.isclose(r.std, 8.16496580927726) and r.values == [10.0, 20.0, 30.0]


def test_labeled_subset_is_exact_and_partition_free(spark):
    df = _series(spark, [1.0] * 95).withColumn("split", F.lit("train"))
    a = splits.labeled_subset(df, 0.1, 42)
    b = splits.labeled_subset(df.repartition(5), 0.1, 42)
    la = {r.reading_id for r in a.collect() if r.part == "labeled"}
    lb = {r.reading_id for r in b.collect() if r.part == "labeled"}
    assert len(la) == round(0.1 * 95) and la == lb
    other = {r.reading_id for r in splits.labeled_subset(df, 0.1, 7).collect() if r.part == "labeled"}
    assert other != la


def test_rows_are_not_sent_to_all_tasks_to_be_placed(spark):
    df = _series(spark, [1.0] * 30)
    for placed in (series_positions(df), splits.few_shot_samples(df, [5], 3)):
        joins = placed._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [meter_id" in joins and "BuildLeft" not in joins


def test_few_shot_samples_of_all_sizes_come_from_one_ranking(spark):
    df = _series(spark, [1.0] * 30).unionByName(_series(spark, [1.0] * 12, meter=2, ids=range(31, 43)))
    found = splits.few_shot_samples(df, [5, 20], 3)
    for k in (5, 20):
        own = splits.few_shot_sample(df, k, 3)[0]
        assert {tuple(r) for r in found.filter(F.col("k") == k).select(own.columns).collect()} == {tuple(r) for r in own.collect()}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("row_number") == 1


def test_few_shot_sample_exact_and_short_meters(spark):
    df = _series(spark, [1.0] * 30).unionByName(_series(spark, [2.0] * 5, meter=2, ids=list(range(100, 105))))
    sample, short = splits.few_shot_sample(df, 10, 3)
    counts = {r.meter_id: r["count"] for r in sample.groupBy("meter_id").count().collect()}
    assert counts == {1: 10}
    assert [(r.meter_id, r.available) for r in short.collect()] == [(2, 5)]


def test_stratified_subset_quotas(spark):
    labels = ["Clear"] * 50 + ["Overcast"] * 30 + ["Partly Cloudy"] * 20
    df = _series(spark, [1.0] * 100).withColumn("label", F.element_at(
        F.array(*[F.lit(x) for x in labels]), F.col("reading_id").cast("int")))
    out = splits.stratified_subset(df, 0.1, 42).filter("labeled").groupBy("label").count().collect()
    assert {r.label: r["count"] for r in out} == {"Clear": 5, "Overcast": 3, "Partly Cloudy": 2}


def test_duplicate_counts_treat_nulls_equal(spark):
    df = spark.createDataFrame([("s", 1, None), ("s", 1, None), ("s", 2, 2)], "source_name string, a long, b long")
    rows = {r.source_name: r for r in quality.duplicate_counts(df, ["source_name", "a", "b"], ["a"]).collect()}
    assert rows["s"].dup_all == 1 and rows["s"].dup_time == 1 and rows["*"].rows == 3


def test_invalid_value_counts(spark):
    df = spark.createDataFrame([("s", 100, 200), ("s", -5, 200), ("s", 300, 300), ("s", 1000, 300)],
                               "source_name string, ghi long, clearsky_ghi long")
    r = quality.invalid_value_counts(df).first()
    assert r.neg_ghi == 1 and r.excess_ghi == 1


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.1] + [0, 10, 1]
    y = x @ [1.0, -2.0, 0.5] + 3 + rng.normal(scale=0.01, size=200)
    rows = [(1, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "g long, a double, b double, c double, y double")
    for alpha in (0.0, 1.0, 10.0):
        model = lin.fit_linear(df, ["a", "b", "c"], "y", ["g"], alpha).first()
        m, s = x.mean(0), x.std(0)
        z = (x - m) / s
        zc, yc = z - z.mean(0), y - y.mean()
        w = np.linalg.solve(zc.T @ zc + alpha * np.eye(3), zc.T @ yc)
        assert np.allclose(model.weights, w, atol=1e-8)
        pred = lin.predict_linear(df, spark.createDataFrame([model]), ["a", "b", "c"], ["g"]).select("y_pred")
        want = y.mean() + (z - z.mean(0)) @ w
        assert np.allclose([r.y_pred for r in pred.collect()], want, atol=1e-6)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([(1, *map(float, r)) for r in x], "g long, a double, b double, c double")
    scale = lin.scaling_stats(df, ["a", "b", "c"], ["g"])
    got = lin.fit_pca(df, ["a", "b", "c"], ["g"], scale).first()
    z = (x - x.mean(0)) / x.std(0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    assert np.allclose(got.eigenvalues, vals, atol=1e-9)
    comps = np.array(got.components)
    assert np.allclose(comps @ comps.T, np.eye(3), atol=1e-9)
    assert all(c[np.argmax(np.abs(c))] > 0 for c in comps)


def test_results_log_refuses_missing_scores_and_stale_headers(spark, tmp_path):
    log = str(tmp_path / "log")
    rl.create_log(spark, log)
    good = rl.records_frame(spark, [{"problem": "problem2", "model": "ridge", "dataset": "d", "seed": 42,
                                     "metric": "rmse", "score": 1.5, "logged_at": dt.datetime(2025, 1, 2, 3, 4, 5)}])
    stored = rl.append_results(spark, good, log).collect()
    assert stored[0].experiment_id == "problem2_d_ridge_seed42_20250102T030405Z"
    bad = rl.records_frame(spark, [{"problem": "p", "model": "m", "dataset": "d", "seed": 1, "metric": "rmse"}])
    with pytest.raises(rl.ResultsLogError):
        rl.append_results(spark, bad, log)
    assert rl.read_log(spark, log).count() == 1
    stale = str(tmp_path / "stale")
    spark.createDataFrame([("x", 1.0)], "experiment_id string, score double").write.parquet(stale)
    with pytest.raises(rl.ResultsLogError):
        rl.append_results(spark, good, stale)


def test_leaderboard_direction(spark):
    from helioframe.plans.evaluation import top_results
    rows = []
    for name, rmse, bal in [("a", 5.0, 0.5), ("b", 1.0, 0.9), ("c", 3.0, 0.7)]:
        rows += [rl.records_frame(spark, [{"experiment_id": name, "metric": "rmse", "score": rmse, "model": name},
                                          {"experiment_id": name, "metric": "balanced_accuracy", "score": bal,
                                           "model": name}])]
    log = rows[0].unionByName(rows[1]).unionByName(rows[2])
    assert [r.experiment_id for r in top_results(log, "rmse").collect()] == ["b", "c", "a"]
    assert [r.experiment_id for r in top_results(log, "balanced_accuracy").collect()] == ["b", "c", "a"]
    with pytest.raises(ValueError):
        top_results(log, "bogus")


def test_results_log_starts_in_an_empty_folder(spark, tmp_path):
    from helioframe.sources import results_log as rl
    folder = tmp_path / "log"
    folder.mkdir()
    row = {"problem": "problem2", "model": "ridge", "dataset": "x_6yr", "source_city": "x", "seed": 42, "metric": "rmse", "score": 1.0}
    assert rl.append_results(spark, rl.records_frame(spark, [row]), str(folder)).count() == 1
    assert rl.read_log(spark, str(folder)).count() == 1


def test_positions_keep_rows_without_a_valid_time(spark):
    from helioframe.operators.ordering import series_positions
    rows = spark.createDataFrame([(1, 1, "2020-01-01 10:00:00"), (1, 2, None)], "meter_id long, reading_id long, ts string")
    got = series_positions(rows.withColumn("ts", rows["ts"].cast("timestamp"))).orderBy("pos").collect()
    assert [(r["reading_id"], r["pos"], r["series_n"]) for r in got] == [(1, 1, 2), (2, 2, 2)]


def test_upsert_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    from helioframe.streaming.upsert import readings_upsert
    stored = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    stored.repartition(3).write.parquet(f"{tmp_path}/meter_readings.parquet")
    assert readings_upsert(spark, str(tmp_path)).count() == readings_upsert(spark, small_dir).count() > 0


def test_results_log_shows_finished_appends_once(spark, tmp_path):
    log = str(tmp_path / "log")
    row = {"problem": "problem2", "model": "ridge", "dataset": "d", "seed": 42, "metric": "rmse", "logged_at": dt.datetime(2025, 1, 2)}
    first = rl.records_frame(spark, [{**row, "score": 1.0}, {**row, "score": 1.0}])
    assert rl.append_results(spark, first, log, run="monday").count() == 2
    # A job repeated after a failure finds its rows there; one that stopped while writing has left an unfinished folder.
    assert rl.append_results(spark, first, log, run="monday").count() == 2
    first.write.parquet(f"{log}/runs/_unfinished")
    second = rl.append_results(spark, rl.records_frame(spark, [{**row, "score": 2.0}]), log)
    assert [r.score for r in second.collect()] == [2.0]
    assert sorted(r.score for r in rl.read_log(spark, log).collect()) == [1.0, 1.0, 2.0]
    with pytest.raises(rl.ResultsLogError):
        rl.append_results(spark, rl.records_frame(spark, [{**row, "score": float("nan")}]), log)
    assert rl.read_log(spark, log).count() == 3
