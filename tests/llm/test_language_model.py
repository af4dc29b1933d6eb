"""The class-based language model against plain counting, and its probabilities against their laws.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm import language_model

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (904, "a " * 3000), (905, "long" * 5000), (906, "ÀB àb"), (900, None), (901, "twice")]


def _grammar_texts(seed: int, many: int) -> list[str]:
    """Sentences in which kinds of words follow each other in a fixed order."""
    rng = random.Random(seed)
    kinds = [[f"{kind}{k}" for k in range(40)] for kind in ("The", "red", "dog", "runs")]
    return [" ".join(rng.choice(kinds[k % 4]) for k in range(rng.randint(8, 60))) for _ in range(many)]


@pytest.mark.parametrize("known", [1 << 20, 64])
def test_scores_match_plain_counts(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
    rows = [*enumerate(_grammar_texts(3, 300)), *ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumns({"row": F.lit("x"), "rare": F.lit(1), "n": F.lit(2), "score": F.lit(3)})
    learn = F.col("doc_id") % 5 != 1
    # bytes.lower() changes A to Z alone, as the operator does.
    tokens = [(k, [*(t or "").encode().lower().split(), None]) for k, t in rows]
    counts = Counter(w for k, words in tokens if k % 5 != 1 for w in words)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((k, len(words), sum(counts[w] > 0 for w in words), total,
                       round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words), 6)) for k, words in tokens)
    found = language_model.score_texts(spark, docs, learn).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    if known > 64:
        # Held-out sentences are far likelier once the order of kinds is known: each word is one of 40, not of 160.
        unseen = [r for r in found if not r["learn"] and r["doc_id"] < 300]
        gain = sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen)
        assert gain > 0.3


def test_exchange_finds_kinds_of_words():
    rng = np.random.default_rng(1)
    kind = np.append([0, 1], rng.integers(0, 3, 120) + 2)
    pairs = np.where((kind[:, None] - 1) % 3 == (kind[None, :] - 2) % 3, rng.integers(5, 9, (122, 122)), 0)
    pairs[:2], pairs[:, :2] = 0, 0
    own, table = language_model.exchange(pairs)
    assert table.sum() == pairs.sum()
    # No class mixes words of different kinds.
    assert all(len(set(kind[own == c])) == 1 for c in set(own))


def test_class_probabilities_add_up():
    rng = np.random.default_rng(2)
    triples = rng.integers(0, 3, (6, 6, 6)) * (rng.random((6, 6, 6)) < 0.3)
    used = np.array([True, True, True, True, True, False])
    triples[..., 5], triples[5], triples[:, 5] = 0, 0, 0
    assert np.allclose((10 ** language_model.class_probabilities(triples, used)).sum(-1), 1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(spark, docs, F.lit(False)).collect()}
    assert (found[1]["n_tokens"], found[1]["n_known"], found[1]["train_tokens"], found[1]["base_score"]) == (3, 0, 0, 0)
    assert math.isfinite(found[1]["score"]) and found[2]["n_tokens"] == 1
    assert language_model.score_texts(spark, docs.limit(0), F.lit(True)).count() == 0
