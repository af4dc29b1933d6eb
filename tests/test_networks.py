"""Networks trained in batches, their history, and the windows that recurrent ones read."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.operators import features as fe
from helioframe.operators import groups
from helioframe.operators import network as nn


@pytest.fixture(scope="module")
def waves(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(-2, 2, (1200, 2))
    rows = [(k % 2, v.tolist(), [float(np.sin(2 * v[0]) * (1 if k % 2 else -1) + v[1] ** 2)], "val" if k % 6 > 3 else "fit") for k, v in enumerate(x)]
    return spark.createDataFrame(rows, "g long, x array<double>, y array<double>, role string")


def test_batches_learn_what_one_step_an_epoch_cannot(waves):
    weights, history = nn.train(waves, nn.NetSpec([2, 32, 32, 1]), "g", max_epochs=60, lr=3e-3)
    losses = history.groupBy("g").agg(F.min("val_loss").alias("loss"), F.max("epoch").alias("epochs"), F.count("*").alias("n")).collect()
    assert len(weights) == 2 and all(r.loss < 0.1 and r.n == r.epochs for r in losses)
    # The kept weights are those of the epoch with the lowest validation loss.
    preds = nn.predict(waves.filter("role = 'val'"), nn.NetSpec([2, 32, 32, 1]), weights, "g")
    found = preds.groupBy("g").agg(F.avg(F.pow(F.col("out")[0] - F.col("y")[0], 2)).alias("loss")).collect()
    assert {r.g: round(r.loss, 9) for r in found} == {int(r.g): round(r.loss, 9) for r in losses}


def test_training_is_repeatable(waves):
    spec = nn.NetSpec([2, 8, 8, 1], dropout=0.2)
    first, second = (nn.train(w, spec, "g", max_epochs=3)[0] for w in (waves, waves.repartition(7)))
    assert all(np.array_equal(first[g], second[g]) for g in first)


def test_groups_too_large_for_a_task_train_over_all_partitions(waves, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_ROWS", 100)
    weights, history = nn.train(waves.repartition(5), nn.NetSpec([2, 8, 1]), "g", max_epochs=12, lr=0.05)
    losses = defaultdict(list)
    for r in history.orderBy("epoch").collect():
        losses[r.g].append(r.fit_loss)
    assert len(weights) == 2 and all(len(v) == 12 and v[-1] < v[0] / 2 for v in losses.values())


def test_weights_stay_in_a_table(waves, monkeypatch):
    spec = nn.NetSpec([2, 4, 1])
    monkeypatch.setattr(type(waves), "toPandas", lambda self: pytest.fail("weights reached the driver"))
    weights, _ = nn.train(waves, spec, "g", max_epochs=2)
    found = nn.predict(waves.filter("role = 'val'"), spec, weights, "g").filter("g = 1").first()
    expected = nn.output(spec, weights["1"], np.array([found.x]))[0]
    assert weights.table.columns == ["g", "weights"] and np.allclose(found.out, expected)


def test_scoring_sends_no_table_to_all_tasks(waves):
    spec = nn.NetSpec([2, 4, 1])
    weights, _ = nn.train(waves, spec, "g", max_epochs=1)
    for preds in (nn.predict(waves, spec, weights, "g"), nn.predict_each(waves, spec, weights, "g")):
        assert "broadcast" not in preds._jdf.queryExecution().toString().lower()


def test_a_row_meets_all_networks_of_its_group(waves):
    spec = nn.NetSpec([2, 4, 1])
    cells = waves.withColumn("cell", F.explode(F.array(F.concat("g", F.lit(":a")), F.concat("g", F.lit(":b")))))
    weights, _ = nn.train(cells, spec, "cell", max_epochs=2)
    test = waves.filter("role = 'val'").withColumn("input", F.col("x"))
    found = nn.predict_each(test, spec, weights, "g").collect()
    assert len(found) == 2 * test.count() and {(r.g, r.cell) for r in found} == {(0, "0:a"), (0, "0:b"), (1, "1:a"), (1, "1:b")}
    own = {g: weights[g] for g in weights}
    assert all(np.allclose(r.out, nn.output(spec, own[r.cell], np.array([r.input]))[0]) for r in found[::50])


def test_groups_can_share_a_start(waves):
    spec = nn.NetSpec([2, 4, 1])
    first = nn._flat(spec.init(3, "any"))
    weights, _ = nn.train(waves, spec, "g", max_epochs=2, patience=None, start=lambda g: first, frozen_layers=lambda g: [0] if g == "1" else [])
    assert np.array_equal(weights["1"][:12], first[:12]) and not np.array_equal(weights["0"][:12], first[:12])


def test_windows_cross_blocks_but_not_the_split(spark, monkeypatch):
    monkeypatch.setattr(fe, "WINDOW_BLOCK", 7)
    rows = [(100 * m + p, m, "train" if p <= 30 else "test", p, 30, float(p), p * 2.0) for m in (1, 2) for p in range(1, 46)]
    frame = spark.createDataFrame(rows, "reading_id long, meter_id long, split string, pos long, cut long, a double, output_power double")
    found = {r.reading_id: r for r in fe.sequence_windows(frame, ["a", "output_power"], k=5).collect()}
    expected = {i: [[q, 2.0 * q] for q in range(p - 5, p)] for i, _, _, p, *_ in rows if 5 < p <= 30 or p > 35}
    assert {i: r.features for i, r in found.items()} == expected
    assert all(r.target == 2.0 * (i % 100) for i, r in found.items())


def test_training_history_ends_ten_epochs_after_its_best(spark, mid_dir, tmp_path):
    from helioframe.plans.neural import training_history
    readings = spark.read.parquet(f"{mid_dir}/meter_readings.parquet")
    meters = [r[0] for r in readings.select("meter_id").distinct().orderBy("meter_id").limit(2).collect()]
    readings.filter(F.col("meter_id").isin(meters)).write.parquet(f"{tmp_path}/meter_readings.parquet")
    runs = defaultdict(list)
    for r in training_history(spark, str(tmp_path)).orderBy("epoch").collect():
        runs[r.meter_id, r.seed].append(r)
    assert {m for m, _ in runs} == {*meters} and {s for _, s in runs} == {42, 123, 2026}
    for epochs in runs.values():
        losses = [r.val_loss for r in epochs]
        best = losses.index(min(losses)) + 1
        assert [r.epoch for r in epochs] == [*range(1, len(epochs) + 1)] and len(epochs) == min(100, best + 10)
        assert [r.epoch for r in epochs if r.is_best] == [best] and min(losses) < epochs[0].constant_loss


def test_recurrent_gradients_match_finite_differences_and_keep_single_precision():
    rng = np.random.default_rng(1)
    spec = nn.GruSpec(steps=4, features=3, hidden=5)
    x, y = rng.normal(size=(7, 12)), rng.normal(size=(7, 1))
    flat = np.concatenate([p.ravel() + rng.normal(size=p.size) * 0.1 for p in spec.init(1, "a")])
    slope = nn._gradient(spec, flat, x, y, (), None)
    steps = np.eye(len(flat)) * 1e-6
    expected = [(nn._loss(spec, flat + s, x, y) - nn._loss(spec, flat - s, x, y)) / 2e-6 for s in steps]
    assert np.allclose(slope, expected, atol=1e-6)
    single = nn._gradient(spec, flat, x.astype("f4"), y.astype("f4"), (), None)
    assert single.dtype == np.float32 and np.allclose(single, slope, atol=1e-3)
