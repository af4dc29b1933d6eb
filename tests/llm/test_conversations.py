"""The conversation trie against sets of prefixes. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from helioframe.llm import conversations as C


def _nodes(turns: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        for k in range(len(turns[c]) + 1):
            members[turns[c][:k]].append(c)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        words = len((prefix[-1][1]).encode().split()) if prefix else 0
        saved[prefix] = sum(saved[p] for p in below) + (len(members[prefix]) - 1) * words
        if prefix:
            children[prefix[:-1]].append(prefix)
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in members[p] if turns[c] == p).encode()).hexdigest()
    return {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p], digest(p)) for p in members}


def _rows() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for c in range(3, 130):
        for turn in range(rng.randint(1, 6)):
            rows.append((c, turn, ["user", "assistant"][turn % 2], rng.choice(["hello there", "yes", "no\tthanks a lot", ""])))
    # Null turn numbers, roles and texts, a number given twice, a repeated row, and a conversation of one turn that an absent opening replaces.
    rows += [(5, None, "user", "first"), (6, 9, None, None), (7, 2, "user", "twice b"), (7, 2, "user", "twice a"), (8, 0, "user", "yes"), (8, 0, "user", "yes")]
    return rows + [(c, 0, "user", "only") for c in range(200, 220) if c != 200]


def test_trie_matches_sets_of_prefixes(spark):
    rows, own = _rows(), defaultdict(list)
    for c, turn, role, value in rows:
        own[c].append(((turn is not None, turn or 0), role or "", value or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    whole = {c: tuple(own.get(c - c % 20, [])[:taken[c]] + turns[taken[c]:]) for c, turns in own.items()}
    assert () in whole.values()
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn long, role string, text string")
    table = table.repartition(5).withColumns({"depth": F.lit("x"), "x": F.lit(1), "n_convs": F.lit(2)})
    found = C.prefix_trie(spark, C.with_openings(C.conversation_turns(table))).collect()
    assert len(found) == len({*map(tuple, found)}) and {*map(tuple, found)} == _nodes(whole)


def test_many_copies_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(C, "_RUN_IDS", 7)
    ids = spark.range(5000).select(F.lit(1).cast("long").alias("x"), F.lit(2).cast("long").alias("y"), F.col("id").alias("conv_id"))
    found = C.end_digests(ids.repartition(9)).collect()
    assert [tuple(r) for r in found] == [(1, 2, hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest())]


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.prefix_trie(spark, C.with_openings(C.conversation_turns(nothing))).count() == 0
