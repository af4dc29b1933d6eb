"""Near duplicates hidden in a large family of pages made from one template. All pages are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from helioframe.llm import near_duplicates
from helioframe.llm.shingles import parities


def _pages(many: int, seed: int) -> list[str]:
    """Pages that share most of a template and fill its gaps with words of their own; every tenth is a near copy of the one before."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    template, pool, pages = [word() for _ in range(100)], [word() for _ in range(3000)], []
    gaps = rng.sample(range(2, 98), 9)
    for k in range(many):
        page = list(pages[-1] if k % 10 == 9 else template)
        for gap in (rng.sample(gaps, 5) if k % 10 == 9 else gaps):
            page[gap] = rng.choice(pool)
        pages.append(page)
    return [" ".join(page) for page in pages]


@pytest.fixture(scope="module")
def family(spark):
    """The pages, the number of their links and the group of each, found by comparing all pairs."""
    pages = _pages(4400, 12)
    sets = [{*zip(p.split(), p.split()[1:])} for p in pages]
    number = {s: k for k, s in enumerate({s for shingles in sets for s in shingles})}
    holders = [[] for _ in number]
    for k, shingles in enumerate(sets):
        for s in shingles:
            holders[number[s]].append(k)
    holders, sizes = [np.array(h) for h in holders], np.array([len(s) for s in sets])
    group, links = np.arange(len(pages)), 0
    for k, shingles in enumerate(sets):
        common = np.bincount(np.concatenate([holders[number[s]] for s in shingles]), minlength=len(pages))
        near = np.flatnonzero(100 * common >= 80 * (sizes[k] + sizes - common))
        links += len(near) - 1
        group[np.isin(group, group[near])] = group[near].min()
    docs = spark.createDataFrame([*enumerate(pages)], "doc_id long, text string").repartition(6)
    return docs, links // 2, group.tolist()


# The second case looks at the nearest rows alone and leaves other links to the join on rare shingles.
@pytest.mark.parametrize("passes", [near_duplicates.PASSES, ((near_duplicates.ORDERS, 1),)])
def test_no_link_is_lost_in_a_crowded_region(spark, family, monkeypatch, passes):
    monkeypatch.setattr(near_duplicates, "PASSES", passes)
    docs, links, group = family
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(spark, docs, words=2).collect()}
    assert [found[k] for k in range(len(group))] == group
    # The family holds many links, but is far from being one group.
    assert links >= 300 and len(set(group)) > 3000


@pytest.mark.parametrize("own, alike", [(86, False), (45, True)])
def test_sketches_of_families_rule_out_sets_just_short_of_alike(own, alike):
    rng, may = np.random.default_rng(9), []
    for _ in range(50):
        values = rng.integers(0, 1 << 63, 450 + own, dtype="u8")
        both = np.concatenate([values[:450], values[own:]])
        sketch = parities(both, np.array([0, 450, 900]), near_duplicates.FAMILY_BITS).view("u8")
        may.append(near_duplicates._may_be_alike(np.array([450]), np.array([450]), sketch[:1], sketch[1:], 80)[0])
    assert sum(may) == 50 if alike else sum(may) < 5
