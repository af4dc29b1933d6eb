"""Toxicity scores from a linear classifier over character n-grams.

A document is the set of byte 4- and 5-grams of its lower-cased text, hashed to
BUCKETS. The n-grams that separate the two labels best are weighted by their
naive Bayes log-count ratio, and an L2-penalised logistic regression is fitted
on these scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.llm import text
from helioframe.llm.tables import join_small, read_table, ready_workers
from helioframe.session import materialize

SAMPLE_ROWS = 6_000
FEATURES = 512
BUCKETS = 1 << 20
_SIZES = (4, 5)
_LOWER = np.arange(256, dtype="u8")
_LOWER[65:91] += 32


@dataclass
class ToxicityModel:
    """Weight of each chosen n-gram bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a slice of texts, of the ``wanted`` buckets only."""
    data, offsets = text.buffer_of(texts)
    data, rows, found = _LOWER[data], len(offsets) - 1, []
    for size in _SIZES:
        count = max(len(data) - size + 1, 0)
        gram = np.full(count, size, "u8")
        for k in range(size):
            gram = gram << np.uint64(8) | data[k:k + count]
        bucket = (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype("i8")
        at = np.arange(count) if wanted is None else np.flatnonzero(wanted[bucket])
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[row + 1]
        found.append((row[inside] << 20) | bucket[at[inside]])
    found = np.unique(np.concatenate(found)) if rows else np.zeros(0, "i8")
    return found >> 20, found & (BUCKETS - 1)


def fit_model(parts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> ToxicityModel:
    """Fits the classifier to parts of (number of buckets of each row, all buckets) and one label per row."""
    n, positive = len(toxic), toxic.sum()
    with_label, total, row = np.zeros(BUCKETS, "i8"), np.zeros(BUCKETS, "i8"), 0
    for sizes, buckets in parts:
        marked = np.repeat(toxic[row:row + len(sizes)] == 1, sizes)
        with_label += np.bincount(buckets[marked], minlength=BUCKETS)
        total += np.bincount(buckets, minlength=BUCKETS)
        row += len(sizes)
    rate, other = (with_label + 1) / (positive + 2), (total - with_label + 1) / (n - positive + 2)
    spread = (total + 1) / (n + 2)
    score = np.abs(rate - other) / np.sqrt(spread * (1 - spread) + 1e-12)
    score[total < 3] = 0
    chosen = np.sort(np.argsort(-score, kind="stable")[:FEATURES])
    chosen = chosen[score[chosen] > 0]
    ratio = np.log(rate / other)[chosen]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen) + 1))
    x[:, -1] = 1
    row = 0
    for sizes, buckets in parts:
        at = np.flatnonzero(column[buckets] >= 0)
        found = column[buckets[at]]
        x[row + np.searchsorted(np.cumsum(sizes), at, "right"), found] = ratio[found]
        row += len(sizes)
    penalty = np.ones(len(chosen) + 1)
    penalty[-1] = 1e-3
    w = np.zeros(len(chosen) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
        w -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(chosen, w[:-1] * ratio, float(w[-1]))


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, toxic = [], []
    for batch in batches:
        for part in text.slices(batch):
            row, bucket = _grams(part.column("text"))
            parts.append((np.bincount(row, minlength=part.num_rows), bucket.astype("i4")))
            toxic += part.column("toxic").to_pylist()
    model = fit_model(parts, np.array(toxic, "i8"))
    yield pa.RecordBatch.from_arrays([pa.array([model.buckets.tolist()], pa.list_(pa.int64())), pa.array(
        [model.weights.tolist()], pa.list_(pa.float64())), pa.array([model.intercept])], ["buckets", "weights", "intercept"])


def train_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits the classifier to labelled texts; ``labels`` holds doc_id and toxic (0 or 1).

    About ``sample_rows`` labelled rows, drawn by a hash of their id, are used, so that
    one task can hold them; rows with a null label or text are not. Without any
    labelled text every document scores one half.
    """
    ready_workers(spark)
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).filter("toxic in (0, 1)")
    share = sample_rows / max(labels.count(), 1)
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    labels = materialize(spark, labels.dropDuplicates(["doc_id"]), "label-sample")
    texts = join_small(docs.select("doc_id", "text"), labels, "doc_id", "inner").filter("text is not null")
    fitted = texts.select("text", "toxic").repartition(1).mapInArrow(
        _fit_task, "buckets array<long>, weights array<double>, intercept double").collect()
    if not fitted:
        return ToxicityModel(np.zeros(0, "i8"), np.zeros(0), 0.0)
    return ToxicityModel(np.array(fitted[0]["buckets"], "i8"), np.array(fitted[0]["weights"]), fitted[0]["intercept"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to every row; null and empty texts get the score of no n-gram."""
    table = np.zeros(BUCKETS, "f8")
    table[model.buckets] = model.weights
    wanted = table != 0

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            out = []
            for part in text.slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                row, bucket = _grams(part.column("text"), wanted)
                logit = model.intercept + np.bincount(row, table[bucket], part.num_rows)
                out.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.array(np.concatenate([*out, np.zeros(0)]))
    return docs.withColumn("toxicity", score("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without a fifth of the labels that is held out to judge it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(spark, docs, read_table(spark, folder, "labels").filter(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                              (score >= 0.5).cast("int").alias("predicted"))
