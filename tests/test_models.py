"""Iterative models and graphs against brute-force NumPy versions, on frames built here."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from helioframe.operators import groups
from helioframe.operators import network as nn
from helioframe.plans import trees
from helioframe.plans.classification import spread_labels, spread_labels_by_group
from helioframe.streaming import upsert

CLASSES = ["Clear", "Partly Cloudy", "Overcast"]


def _labelled(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), *map(float, x), CLASSES[int((x[0] + rng.normal() > 0) + (x[1] > 1))]) for g, x in zip(rng.integers(0, 3, 600), rng.normal(size=(600, 2)))]
    return spark.createDataFrame(rows, "g long, a double, b double, label string")


def test_labels_spread_in_tasks_as_over_all_partitions(spark, monkeypatch):
    rng = np.random.default_rng(8)
    edges = [(g * 100 + int(a), g * 100 + int(b)) for g in range(3) for a, b in rng.integers(0, 40, (60, 2)) if a != b]
    seeds = [(g * 100 + i, g, CLASSES[i % 3] if i % 7 == 0 else None) for g in range(3) for i in range(42)]
    edges, seeds = spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame(seeds, "id long, g long, label string")
    whole = {tuple(r) for r in spread_labels(spark, edges, seeds.drop("g")).collect()}
    assert {tuple(r) for r in spread_labels_by_group(spark, edges, seeds, "g").collect()} == whole
    monkeypatch.setattr(groups, "GROUP_ROWS", 10)
    assert {tuple(r) for r in spread_labels_by_group(spark, edges, seeds, "g").collect()} == whole


def test_label_spreading_matches_matrix_iteration(spark):
    edges = [(0, 1), (1, 2), (2, 3), (3, 0), (1, 3)]
    seeds = [(0, "Clear"), (1, None), (2, "Overcast"), (3, None), (4, None)]
    out = {r.id: r.label for r in spread_labels(
        spark, spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame(seeds, "id long, label string"), rounds=30).collect()}
    a = np.zeros((5, 5))
    for s, d in edges:
        a[s, d] = a[d, s] = 1
    deg = a.sum(1)
    inv = np.where(deg > 0, 1 / np.sqrt(np.where(deg > 0, deg, 1)), 0)
    s_mat = inv[:, None] * a * inv[None, :]
    y = np.zeros((5, 3))
    y[0, 0] = y[2, 2] = 1
    f = y.copy()
    for _ in range(30):
        f = 0.2 * s_mat @ f + 0.8 * y
    names = sorted(range(3), key=lambda i: CLASSES[i])
    for node in range(5):
        if f[node].max() == 0:
            assert out[node] is None
        else:
            best = max(names, key=lambda i: (f[node, i], -names.index(i)))
            assert out[node] == CLASSES[best]


def _numeric_grad(spec, params, x, y, eps=1e-6):
    flat = nn._flat(params)
    grads = np.zeros_like(flat)
    for i in range(len(flat)):
        for sign in (1, -1):
            trial = flat.copy()
            trial[i] += sign * eps
            acts, _ = nn.forward(spec, nn._unflat(spec, trial), x)
            loss, _ = nn._loss_grad(spec, acts[-1], y)
            grads[i] += sign * loss / (2 * eps)
    return grads


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20, 3))
    for spec, y in [(nn.NetSpec([3, 5, 4, 2], "mse", linear_layers=[1]), rng.normal(size=(20, 2))),
                    (nn.NetSpec([3, 5, 4, 3], "xent"), rng.integers(0, 3, size=(20, 1)).astype(float))]:
        params = spec.init(1, "g")
        acts, masks = nn.forward(spec, params, x)
        _, gout = nn._loss_grad(spec, acts[-1], y)
        got = nn._flat(nn.backward(spec, params, acts, masks, gout))
        assert np.allclose(got, _numeric_grad(spec, params, x, y), atol=1e-5)


def test_network_learns_a_planted_signal(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    y = x @ [1.0, -2.0, 0.5] + rng.normal(scale=0.01, size=300)
    rows = [(1, [float(v) for v in xi], [float(yi)], "fit" if i < 240 else "val") for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "g long, x array<double>, y array<double>, role string")
    spec = nn.NetSpec([3, 16, 16, 1], "mse")
    _, hist = nn.train(df, spec, "g", 42, lr=1e-2, max_epochs=60, patience=10)
    losses = [r.val_loss for r in hist.orderBy("epoch").collect()]
    assert losses[-1] < 0.2 * losses[0]


def test_frozen_layer_stays_fixed(spark):
    rows = [(1, [float(i), 1.0], [float(i)], "fit") for i in range(20)]
    df = spark.createDataFrame(rows, "g long, x array<double>, y array<double>, role string")
    spec = nn.NetSpec([2, 4, 1], "mse")
    start = nn._flat(spec.init(3, "1"))
    tuned, _ = nn.train(df, spec, "g", 3, max_epochs=5, patience=None, start={"1": start}, frozen_layers=[0])
    first = 2 * 4 + 4
    assert np.allclose(tuned["1"][:first], start[:first]) and not np.allclose(tuned["1"], start)


def test_streaming_merge_survives_a_stop(spark, tmp_path):
    # Made-up readings: four copies of two keys spread over three arrival files.
    base = dict(source_name="Site 5hr-daily '20-'20 #1", site_id=7, year=2020, month=1, day=2, minute=0,
                dhi=1, dni=1, ghi=1, clearsky_dhi=1, clearsky_dni=1, clearsky_ghi=1, cloud_type=0, dew_point=1.0,
                solar_zenith_angle=1.0, surface_albedo=0.1, wind_speed=1.0, precipitable_water=1.0,
                wind_direction=1.0, relative_humidity=50.0, temperature=10.0, pressure=900, output_power=1.0)
    from helioframe.sources.ingest import RAW_READINGS_SCHEMA
    names = [f.name for f in RAW_READINGS_SCHEMA.fields]

    def rows(specs):
        out = []
        for rid, meter, hour, arrived, ghi in specs:
            r = dict(base, reading_id=rid, meter_id=meter, hour=hour, ghi=ghi, ingested_at=arrived)
            out.append(tuple(r[n] for n in names))
        return spark.createDataFrame(out, RAW_READINGS_SCHEMA)

    t = dt.datetime
    files = [rows([(1, 1, 10, t(2020, 1, 3), 100), (2, 1, 11, t(2020, 1, 3), 200)]),
             rows([(3, 1, 10, t(2020, 1, 2), 111)]),
             rows([(4, 1, 10, t(2020, 2, 1), 122), (5, 2, 10, t(2020, 1, 5), 300)])]
    src = str(tmp_path / "arrivals")
    os.makedirs(src)
    files[0].coalesce(1).write.parquet(f"{src}/part0")
    target = str(tmp_path / "current")
    stream = lambda: upsert.readings_stream(spark, src, files_per_trigger=1)
    upsert.run_upsert(spark, stream().filter(F.lit(True)), target)
    for i in (1, 2):
        files[i].coalesce(1).write.parquet(f"{src}/part{i}")
    merged = {(r.meter_id, r.ts.hour): r for r in upsert.run_upsert(spark, stream(), target).collect()}
    again = {(r.meter_id, r.ts.hour): r for r in upsert.run_upsert(spark, stream(), target).collect()}
    assert merged == again
    first = merged[(1, 10)]
    assert (first.reading_id, first.ghi, first.n_copies) == (3, 111, 3)
    assert first.last_ingested_at == t(2020, 2, 1)
    assert len(merged) == 3


def test_power_forest_learns_from_all_rows(spark, monkeypatch):
    fitted = []
    build = trees.regressor

    def watched(*args, **params):
        estimator = build(*args, **params)
        fit = estimator.fit
        estimator.fit = lambda train: fitted.append(fit(train)) or fitted[-1]
        return estimator
    monkeypatch.setattr(trees, "regressor", watched)
    monkeypatch.setattr(groups, "GROUP_ROWS", 5_000)
    rng = np.random.default_rng(4)
    rows = [(k, 1, "test" if k % 10 == 0 else "train", *map(float, rng.random(4))) for k in range(8_000)]
    rows = spark.createDataFrame(rows, "reading_id long, meter_id long, split string, output_power double, a double, b double, c double")
    assert trees.power_scores(rows, ["a", "b", "c"], "random_forest", [1], trees=2).count() == 1
    # A bootstrap of 7,200 rows holds about 4,550 different ones, and each gets nearly a leaf of its own.
    assert all(tree.numNodes > 7_000 for tree in fitted[0].trees)


def test_meter_without_training_rows_has_no_probabilities(spark, small_dir, tmp_path):
    from helioframe.plans.classification import logistic_regression
    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    meter = readings.agg(F.min("meter_id")).first()[0]
    known = readings.filter((F.col("meter_id") == meter) & F.col("output_power").isNotNull() & (F.col("clearsky_ghi") > 0) & F.col("ghi").isNotNull())
    lone = known.na.drop().limit(1).withColumns({"meter_id": F.lit(-1).cast("long"), "reading_id": F.lit(-1).cast("long")})
    readings.filter(F.col("meter_id") == meter).unionByName(lone).write.parquet(f"{tmp_path}/meter_readings.parquet")
    got = logistic_regression(spark, str(tmp_path)).collect()
    assert got and all(r.reading_id != -1 and abs(r.p_clear + r.p_partly + r.p_overcast - 1) < 1e-9 for r in got)
