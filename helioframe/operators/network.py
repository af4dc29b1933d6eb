"""Small networks, one per group of rows, trained side by side.

A group whose rows fit in a task is trained there in small shuffled batches with
Adam. Larger groups are trained together, one pass over the distributed rows per
epoch: every partition adds up the gradient of its rows, the sums are added up
in two steps, and the driver moves the weights. Training stops after ``patience``
epochs without a strictly lower validation loss and keeps the best weights. These
stay in a table of one row per group, which meets the rows to score in the tasks;
the driver holds only those of the few large groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.operators import groups
from helioframe.operators.groups import fitted_by, large_groups
from helioframe.session import materialize, ship_package


class Weights(Mapping):
    """The weights of every group as a table (g, weights); single ones can be looked up by the group's name."""

    def __init__(self, table: DataFrame):
        self.table = table

    def __getitem__(self, group: str) -> np.ndarray:
        row = self.table.filter(F.col("g") == group).first()
        if row is None:
            raise KeyError(group)
        return np.asarray(row["weights"])

    def __iter__(self) -> Iterator[str]:
        return (r["g"] for r in self.table.select("g").toLocalIterator())

    def __len__(self) -> int:
        return self.table.count()


@dataclass
class NetSpec:
    """Layer widths from input to output, hidden activation and loss ('mse' or 'xent')."""
    sizes: list[int]
    loss: str = "mse"
    dropout: float = 0.0
    linear_layers: list[int] = field(default_factory=list)
    precision: str = "f8"

    def init(self, seed: int, group: str) -> list[np.ndarray]:
        rng = np.random.default_rng([seed, zlib.crc32(group.encode())])
        params = []
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            bound = np.sqrt(6.0 / (a + b))
            params += [rng.uniform(-bound, bound, size=(a, b)), np.zeros(b)]
        return params


def _flat(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def _unflat(spec, flat: np.ndarray) -> list[np.ndarray]:
    if hasattr(spec, "unflat"):
        return spec.unflat(flat)
    out, i = [], 0
    for a, b in zip(spec.sizes[:-1], spec.sizes[1:]):
        out.append(flat[i:i + a * b].reshape(a, b))
        i += a * b
        out.append(flat[i:i + b])
        i += b
    return out


def forward(spec, params: list[np.ndarray], x: np.ndarray, rng=None):
    """Activations of every layer; ReLU between layers except those listed as linear."""
    if hasattr(spec, "unflat"):
        out, state = spec.forward(params, x)
        return [x, out], state
    acts, masks = [x], []
    h = x
    layers = len(spec.sizes) - 1
    for li in range(layers):
        z = h @ params[2 * li] + params[2 * li + 1]
        if li < layers - 1:
            h = z if li in spec.linear_layers else np.maximum(z, 0.0)
            if rng is not None and spec.dropout > 0 and li == 0:
                m = (rng.random(h.shape) >= spec.dropout) / (1.0 - spec.dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
        else:
            h = z
        acts.append(h)
    return acts, masks


def _loss_grad(spec: NetSpec, out: np.ndarray, y: np.ndarray):
    if spec.loss == "mse":
        diff = out - y
        return float((diff ** 2).sum()), 2.0 * diff
    z = out - out.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    idx = y.astype(int).ravel()
    loss = float(-np.log(np.clip(p[np.arange(len(idx)), idx], 1e-300, None)).sum())
    p[np.arange(len(idx)), idx] -= 1.0
    return loss, p


def backward(spec, params, acts, masks, grad_out):
    if hasattr(spec, "unflat"):
        return spec.backward(params, masks, grad_out)
    grads = [None] * len(params)
    g = grad_out
    layers = len(spec.sizes) - 1
    for li in reversed(range(layers)):
        grads[2 * li] = acts[li].T @ g
        grads[2 * li + 1] = g.sum(axis=0)
        if li > 0:
            g = g @ params[2 * li].T
            if masks[li - 1] is not None:
                g = g * masks[li - 1]
            if (li - 1) not in spec.linear_layers:
                g = g * (acts[li] > 0)
    return grads


def _targets(spec: NetSpec, pdf: pd.DataFrame) -> np.ndarray:
    y = np.stack(pdf["y"].to_numpy()).astype(float)
    return y.reshape(len(pdf), -1)


_PARTIAL = T.StructType([T.StructField("g", T.StringType()), T.StructField("grad", T.ArrayType(T.DoubleType())),
                         T.StructField("fit_loss", T.DoubleType()), T.StructField("fit_n", T.DoubleType()),
                         T.StructField("val_loss", T.DoubleType()), T.StructField("val_n", T.DoubleType())])
_TOTAL = _PARTIAL


def _adam(grad, m, v, step, b1=0.9, b2=0.999, eps=1e-8):
    """Updates the moments in place and returns the direction to move the weights in."""
    m += (1 - b1) * (grad - m)
    v += (1 - b2) * (grad * grad - v)
    return m / (1 - b1 ** step) / (np.sqrt(v / (1 - b2 ** step)) + eps)


def _gradient(spec, flat: np.ndarray, x, y, frozen: Sequence[int], rng) -> np.ndarray:
    params = _unflat(spec, flat.astype(x.dtype, copy=False))
    acts, masks = forward(spec, params, x, rng)
    grads = backward(spec, params, acts, masks, _loss_grad(spec, acts[-1], y)[1])
    for i in frozen:
        grads[2 * i], grads[2 * i + 1] = np.zeros_like(grads[2 * i]), np.zeros_like(grads[2 * i + 1])
    return _flat(grads)


# Input values that a network is given at a time when it only has to be scored; more would leave the processor's cache.
SCORED_VALUES = 1 << 17


def _loss(spec, flat: np.ndarray, x, y) -> float:
    params, many = _unflat(spec, flat.astype(x.dtype, copy=False)), max(1, SCORED_VALUES // x.shape[1])
    return sum(_loss_grad(spec, forward(spec, params, x[at:at + many])[0][-1], y[at:at + many])[0] for at in range(0, len(x), many))


_HISTORY = "g string, epoch int, fit_loss double, val_loss double"


def output(spec, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    return forward(spec, _unflat(spec, flat), x)[0][-1]


def train_arrays(spec, name: str, x: np.ndarray, y: np.ndarray, fit: np.ndarray, seed: int, lr: float = 1e-3, batch: int = 64, max_epochs: int = 100,
                 patience: int | None = 10, start: np.ndarray | None = None, frozen: Sequence[int] = ()) -> list[list]:
    """Trains one network in shuffled batches of the ``fit`` rows; the others decide when to stop.

    Returns epoch, loss on either part and the weights, which are None but in the row of the epoch kept.
    """
    (x, y), (vx, vy) = (x[fit], y[fit]), (x[~fit], y[~fit])
    flat = np.array(start if start is not None else _flat(spec.init(seed, name)), float)
    m, v, step = np.zeros_like(flat), np.zeros_like(flat), 0
    rows, best, since = [], np.inf, 0
    rng = np.random.default_rng([seed, zlib.crc32(name.encode())])
    for epoch in range(1, max_epochs + 1):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            part, step = order[at:at + batch], step + 1
            flat -= lr * _adam(_gradient(spec, flat, x[part], y[part], frozen, rng) / len(part), m, v, step)
        fit_loss = _loss(spec, flat, x, y) / max(len(x), 1)
        val_loss = _loss(spec, flat, vx, vy) / len(vx) if len(vx) else fit_loss
        rows.append([epoch, fit_loss, val_loss, None])
        since += 1
        if patience is None or val_loss < best or epoch == 1:
            best, since, kept, weights = val_loss, 0, epoch, flat.copy()
        elif since >= patience:
            break
    rows[kept - 1][-1] = weights
    return rows


def _train_in_task(spec, seed: int, lr: float, batch: int, max_epochs: int, patience: int | None, start: Callable, frozen: Callable):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["g"].iloc[0]
        pdf = pdf.sort_values("order", kind="stable")
        x, y = (a.astype(spec.precision) for a in (np.stack(pdf["x"].to_numpy()), _targets(spec, pdf)))
        rows = train_arrays(spec, g, x, y, pdf["role"].to_numpy() == "fit", seed, lr, batch, max_epochs, patience, start(g), frozen(g))
        return pd.DataFrame([[g, *row] for row in rows], columns=["g", "epoch", "fit_loss", "val_loss", "weights"])
    return run


_PARTIAL = "g string, grad array<double>, fit_loss double, fit_n double, val_loss double, val_n double"
_SUMS = ["fit_loss", "fit_n", "val_loss", "val_n"]


def _epoch_partials(bc, spec, epoch: int, seed: int, frozen: Callable):
    """Gradient and losses of every group over one partition."""
    def run(batches):
        weights, totals = bc.value, {}
        for b, pdf in enumerate(batches):
            for g, part in pdf.groupby("g", sort=False):
                if g not in weights:
                    continue
                flat, x, y = np.asarray(weights[g]), np.stack(part["x"].to_numpy()).astype(float), _targets(spec, part)
                fit = part["role"].to_numpy() == "fit"
                total = totals.setdefault(g, {"grad": np.zeros(len(flat)), **dict.fromkeys(_SUMS, 0.0)})
                if fit.any():
                    rng = np.random.default_rng([seed, epoch, b, zlib.crc32(g.encode())])
                    total["grad"] += _gradient(spec, flat, x[fit], y[fit], frozen(g), rng)
                for name, which in (("fit", fit), ("val", ~fit)):
                    total[f"{name}_loss"] += _loss(spec, flat, x[which], y[which])
                    total[f"{name}_n"] += float(which.sum())
        yield pd.DataFrame([{"g": g, **total} for g, total in totals.items()], columns=["g", "grad", *_SUMS])
    return run


def _sum_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([{"g": pdf["g"].iloc[0], "grad": np.sum(np.stack(pdf["grad"].to_numpy()), axis=0), **pdf[_SUMS].sum()}])


def _train_spread(data: DataFrame, spec, groups: list[str], seed: int, lr: float, max_epochs: int, patience: int | None,
                  start: Callable, frozen: Callable) -> tuple[dict, list[tuple]]:
    """Full-batch Adam for groups that no task can hold: one Spark job per epoch moves all of them."""
    spark = data.sparkSession
    first = {g: start(g) for g in groups}
    weights = {g: np.array(_flat(spec.init(seed, g)) if w is None else w, float) for g, w in first.items()}
    moments = {g: (np.zeros_like(w), np.zeros_like(w)) for g, w in weights.items()}
    best, history, active = {g: (np.inf, 0, w.copy()) for g, w in weights.items()}, [], set(groups)
    for epoch in range(1, max_epochs + 1):
        if not active:
            break
        bc = spark.sparkContext.broadcast({g: weights[g] for g in active})
        parts = data.mapInPandas(_epoch_partials(bc, spec, epoch, seed, frozen), _PARTIAL)
        # Partitions are added up in lots first, so that no task gathers them all.
        lots = parts.withColumn("lot", F.spark_partition_id() % 64).groupBy("g", "lot").applyInPandas(_sum_partials, _PARTIAL)
        totals = lots.groupBy("g").applyInPandas(_sum_partials, _PARTIAL).toPandas()
        bc.unpersist()
        for t in totals.to_dict("records"):
            g, n = t["g"], max(t["fit_n"], 1.0)
            val = t["val_loss"] / t["val_n"] if t["val_n"] else t["fit_loss"] / n
            history.append((g, epoch, t["fit_loss"] / n, val))
            if val < best[g][0]:
                best[g] = (val, epoch, weights[g].copy())
            elif patience is not None and epoch - best[g][1] >= patience:
                active.discard(g)
            weights[g] = weights[g] - lr * _adam(np.asarray(t["grad"]) / n, *moments[g], epoch)
    return {g: best[g][2] if patience is not None else weights[g] for g in groups}, history


def train(rows: DataFrame, spec: NetSpec, group: str = "g", seed: int = 42, lr: float = 1e-3,
          max_epochs: int = 100, patience: int | None = 10, start: Mapping | Callable | None = None,
          frozen_layers: Sequence[int] | Callable = (), batch: int = 64) -> tuple[Weights, DataFrame]:
    """One network per group, fitted with Adam on rows with columns (group, x array, y array, role).

    ``role`` is 'fit' for rows that drive the gradient and 'val' for rows
    that only measure the loss used for early stopping. ``start`` gives
    initial weights and ``frozen_layers`` the layers kept fixed; either may be a
    function of the group's name, so that many groups can share a few starts. Returns
    the best weights per group (the last with ``patience`` None) and the loss history
    (group, epoch, mean fit and val loss after it).
    """
    spark = rows.sparkSession
    ship_package(spark)
    # Batches are drawn from rows in an order of their own, so that a repeated task draws the same.
    order = F.xxhash64("x", "y", "role")
    data = materialize(spark, rows.select(F.col(group).cast("string").alias("g"), "x", "y", "role", order.alias("order")), "network_rows")
    large = large_groups(data, "g")
    start = start if callable(start) else dict(start or {}).get
    frozen = frozen_layers if callable(frozen_layers) else lambda g: frozen_layers
    fitted = fitted_by(data.filter(~F.col("g").isin(large)), "g").applyInPandas(
        _train_in_task(spec, seed, lr, batch, max_epochs, patience, start, frozen), f"{_HISTORY}, weights array<double>")
    fitted = materialize(spark, fitted, "network_history")
    weights, history = fitted.filter("weights is not null").select("g", "weights"), fitted.drop("weights")
    if large:
        more, losses = _train_spread(data.filter(F.col("g").isin(large)), spec, large, seed, lr, max_epochs, patience, start, frozen)
        weights = weights.unionByName(spark.createDataFrame([(g, w.tolist()) for g, w in more.items()], "g string, weights array<double>"))
        history = history.unionByName(spark.createDataFrame(losses, _HISTORY))
    return Weights(weights), history


def predict(rows: DataFrame, spec: NetSpec, weights: Weights, group: str, out_col: str = "out",
            layer: int | None = None) -> DataFrame:
    """Adds the network output (or the activations of ``layer``) as an array column; null without a network."""
    return _scored(rows, spec, weights.table.withColumn("owner", F.col("g")), F.col(group), out_col, layer).drop("_network")


def predict_each(rows: DataFrame, spec: NetSpec, weights: Weights, group: str) -> DataFrame:
    """Output ``out`` of all networks of a row's group: those named by the group, a colon and more.

    Returns a row for every row and network, with the network's name as ``cell`` and without the inputs.
    """
    owned = weights.table.withColumn("owner", F.substring_index("g", ":", 1))
    return _scored(rows, spec, owned, F.col(group), "out", None, ["x", "y"]).filter("_network is not null").withColumnRenamed("_network", "cell")


def _scored(rows: DataFrame, spec: NetSpec, owned: DataFrame, owner: Column, out_col: str, layer: int | None, unwanted: Sequence[str] = ()) -> DataFrame:
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name not in unwanted]
    schema = T.StructType([*kept, T.StructField("_network", T.StringType()), T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    names = [f.name for f in kept]

    def run(data: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(models):
            return data[names].assign(_network=None, **{out_col: None})
        x, parts = np.stack(data["x"].to_numpy()).astype(float), []
        for g, flat in zip(models["g"], models["weights"]):
            acts, _ = forward(spec, _unflat(spec, np.asarray(flat)), x)
            parts.append(data[names].assign(_network=g, **{out_col: [*acts[layer if layer is not None else -1]]}))
        return pd.concat(parts)

    # A large group's rows are dealt out over tasks that each get a copy of its networks.
    rows = rows.withColumn("_owner", owner.cast("string"))
    sizes = rows.groupBy("_owner").count().filter(F.col("_owner").isNotNull() & (F.col("count") > groups.GROUP_ROWS)).collect()
    parts = F.create_map(*[F.lit(v) for r in sizes for v in (r["_owner"], -(-r["count"] // groups.GROUP_ROWS))])

    def blocks(name: str) -> Column:
        return F.coalesce(F.try_element_at(parts, F.col(name)), F.lit(1)).cast("int") if sizes else F.lit(1)

    data = rows.withColumn("_block", F.pmod(F.xxhash64("x"), blocks("_owner")).cast("int"))
    copies = owned.select(F.col("owner").alias("_owner"), "g", "weights", F.explode(F.sequence(F.lit(0), blocks("owner") - 1)).alias("_block"))
    return data.groupBy("_owner", "_block").cogroup(copies.groupBy("_owner", "_block")).applyInPandas(run, schema)


@dataclass
class GruSpec:
    """One-layer GRU over ``steps`` inputs of ``features`` values, then a linear output.

    Inputs are flattened windows (steps × features, oldest first); the last
    hidden state feeds one output unit. Gate order is reset, update, new.
    Gradients are taken in single precision, which halves their time; weights
    and their moments keep double precision.
    """
    steps: int
    features: int
    hidden: int = 32
    loss: str = "mse"
    dropout: float = 0.0
    precision: str = "f4"

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        f, h = self.features, self.hidden
        return [(f, 3 * h), (h, 3 * h), (3 * h,), (3 * h,), (h, 1), (1,)]

    def init(self, seed: int, group: str) -> list[np.ndarray]:
        rng = np.random.default_rng([seed, zlib.crc32(group.encode())])
        bound = 1.0 / np.sqrt(self.hidden)
        return [rng.uniform(-bound, bound, size=s) for s in self.shapes]

    def unflat(self, flat: np.ndarray) -> list[np.ndarray]:
        out, i = [], 0
        for s in self.shapes:
            size = int(np.prod(s))
            out.append(flat[i:i + size].reshape(s))
            i += size
        return out

    def forward(self, params, x: np.ndarray):
        wx, wh, bx, bh, wo, bo = params
        size, two = self.hidden, 2 * self.hidden
        # Rows stand side by side, so that every gate is one stretch of memory.
        seq = np.ascontiguousarray(x.reshape(len(x), self.steps, self.features).transpose(1, 2, 0))
        gates = wx.T @ seq
        gates += np.concatenate([bx[:two] + bh[:two], bx[two:]])[:, None]
        h, kept = np.zeros((self.steps + 1, size, len(x)), gates.dtype), np.empty((self.steps, size, len(x)), gates.dtype)
        turned, bias = np.ascontiguousarray(wh.T), bh[two:, None]
        for t in range(self.steps):
            held, gate, n = turned @ h[t], gates[t, :two], gates[t, two:]
            gate += held[:two]
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            np.add(held[two:], bias, out=kept[t])
            n += np.multiply(gate[:size], kept[t], out=held[two:])
            np.tanh(n, out=n)
            np.subtract(h[t], n, out=h[t + 1])
            h[t + 1] *= gate[size:]
            h[t + 1] += n
        return h[-1].T @ wo + bo, (seq, h, gates, kept)

    def backward(self, params, state, grad_out):
        wh, wo = params[1], params[4]
        seq, h, gates, kept = state
        size, two = self.hidden, 2 * self.hidden
        r, z, new = gates[:, :size], gates[:, size:two], gates[:, two:]
        # How the next state follows what enters each gate from the state before, for all steps at once.
        back = np.empty_like(gates)
        by_new = (1 - z) * (1 - new * new)
        np.multiply(by_new, r, out=back[:, two:])
        np.multiply(back[:, two:] * kept, 1 - r, out=back[:, :size])
        np.multiply((h[:-1] - new) * z, 1 - z, out=back[:, size:two])
        dh = wo @ grad_out.T
        for t in reversed(range(self.steps)):
            by_new[t] *= dh
            own = back[t].reshape(3, size, -1)
            own *= dh
            dh *= z[t]
            dh += wh @ back[t]
        by_state = (h[:-1] @ back.swapaxes(1, 2)).sum(0)
        held = back.sum((0, 2))
        back[:, two:] = by_new
        return [(seq @ back.swapaxes(1, 2)).sum(0), by_state, np.append(held[:two], by_new.sum((0, 2))), held, h[-1] @ grad_out, grad_out.sum(0)]
