"""Trees, forests and boosting against plain versions that look at one node and one cut at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.operators import groups
from helioframe.plans.trees import predictions


def _plain_tree(x, y, depth=99):
    """Leaf means of a tree grown by trying every cut; inputs and cuts are tried in order."""
    spread = lambda v: ((v - v.mean(0)) ** 2).sum()
    if depth == 0 or spread(y) < 1e-9:
        return lambda q: y.mean(0)
    best = (np.inf,)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for low, high in zip(values, values[1:]):
            left = x[:, f] <= low
            cost = spread(y[left]) + spread(y[~left])
            if cost < best[0] - 1e-9:
                best = (cost, f, (low + high) / 2, left)
    if best[0] == np.inf:
        return lambda q: y.mean(0)
    _, f, cut, left = best
    below, above = _plain_tree(x[left], y[left], depth - 1), _plain_tree(x[~left], y[~left], depth - 1)
    return lambda q: below(q) if q[f] <= cut else above(q)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.normal(size=90), rng.integers(0, 4, 90), rng.normal(size=90), np.ones(90)])
    y = 2 * x[:, 0] + x[:, 1] * (x[:, 2] > 0) + rng.normal(size=90) * 0.2
    return x, y, np.column_stack([rng.normal(size=40), rng.integers(0, 5, 40), rng.normal(size=40), np.ones(40)])


def test_meters_too_large_for_a_task_are_fitted_on_any_target(spark, monkeypatch):
    monkeypatch.setattr(groups, "GROUP_ROWS", 100)
    rows = [(k, k % 2, "test" if k % 5 == 0 else "train", k % 7.0, k % 7.0 * (1 + k % 2)) for k in range(400)]
    frame = spark.createDataFrame(rows, "reading_id long, meter_id long, split string, a double, output double")
    found = predictions(frame, ["a"], "output", "gradient_boosting", [42], stages=5, rate=1.0).collect()
    assert len(found) == 80 and all(abs(r.y_pred - r.output) < 0.01 for r in found)


def test_fits_keep_their_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 40 as g", "id")
    fitted = groups.fitted_by(rows, "g").applyInPandas(lambda pdf: pdf.head(1), "g long, id long")
    used = fitted.select(F.spark_partition_id().alias("task")).distinct().count()
    assert used > 15 and fitted.count() == 40
