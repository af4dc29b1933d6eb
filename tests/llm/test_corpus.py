"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, addresses, numbers and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm import (fingerprints, licenses, lines, near_duplicates, packing, passages, personal_data, sentence_pieces,
                            shingles, toxicity)

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (904, "a " * 3000), (905, "long" * 5000), (906, "one\ntwo\n\none\ntwo")]


def _made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [rng.choices(words, k=rng.randint(5, 160)) for _ in range(60)]
    shared = rng.choices(words, k=70)
    for k in range(0, 60, 7):
        texts[k] = texts[k][:20] + shared + texts[k][20:]
    for k in range(10):
        copy = list(texts[k])
        for _ in range(len(copy) // 25):
            copy[rng.randrange(len(copy))] = "changed"
        texts += [copy, list(texts[k])]
    joined = [(k, "".join(w + rng.choice("   \n") for w in t)) for k, t in enumerate(texts)]
    return joined + ODD


@pytest.fixture(scope="module")
def rows():
    return _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns of other meaning share names that the operators use inside.
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return frame.withColumns({"runs": F.lit("x"), "symbol": F.lit(1), "signature": F.lit(2.0)})


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_passages_match_a_plain_search(spark, docs, rows):
    owner, expected = {}, {}
    for doc_id, value in sorted(rows):
        words = (value or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if owner.setdefault(tuple(words[k:k + 50]), doc_id) < doc_id:
                gone[k:k + 50] = [True] * 50
        expected[doc_id] = (len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = passages.remove_repeated_passages(spark, docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["kept"]) for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 500


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    sets = {}
    for doc_id, value in rows:
        words = (value or "").lower().encode().split()
        sets[doc_id] = {tuple(words[k:k + 2]) for k in range(max(len(words) - 1, min(len(words), 1)))}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark, docs, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert len(set(group.values())) <= len(group) - 12


def test_personal_data_is_learnt_from_all_documents(spark, monkeypatch):
    # Made-up keys and addresses.
    rows = [(k, f"password: x{k % 7}y{k % 5}Z{k % 3}w mail a{k % 9}@b.example order{k % 8}items and page{k % 4}of") for k in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    learnt, keep = [], personal_data.materialize
    monkeypatch.setattr(personal_data, "materialize", lambda *a: learnt.append(keep(*a)) or learnt[-1])
    assert personal_data.train_personal_data(spark, docs) is not None
    # Every text has four proposals, and texts that look alike share a row.
    assert learnt[0].agg({"weight": "sum"}).first()[0] == 4 * len(rows) and learnt[0].count() < 200


def test_redaction_of_a_corpus_learns_from_all_documents(spark, monkeypatch):
    import corpus_pipeline
    # Made-up keys.
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('secret=ab', id % 7, 'Zq', id % 5, 'w then page', id % 4, 'of') text", "'en' lang", "'made up' source", "40L n_chars")
    learnt, keep = [], personal_data.materialize
    monkeypatch.setattr(personal_data, "materialize", lambda *a: learnt.append(keep(*a)) or learnt[-1])
    assert corpus_pipeline.redact_personal_data(spark, docs, "").count() == 30_000
    assert learnt[0].agg({"weight": "sum"}).first()[0] == 2 * 30_000


def test_packing_restores_every_document(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, expected = Tokenizer.from_file(path), {}
    for doc_id, value in rows:
        ids = encoder.encode(value or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        expected |= {(doc_id, k): (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    found = packing.pack_documents(spark, docs, path, capacity=64).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == expected
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for slots in places.values():
        slots.sort()
        assert slots[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(slots, slots[1:])) and sum(slots[-1]) <= 64
    assert len(places) <= 1.02 * sum(r["length"] for r in found) / 64 + 1


def test_pieces_and_spans_round_trip(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentence_pieces.PieceEncoder(path).processor
    for r in sentence_pieces.encode_documents(spark, docs, path).collect():
        value = dict(rows)[r["doc_id"]] or ""
        assert r["ids"] == encoder.encode(value) and r["decoded"] == encoder.decode(r["ids"])
        source, start = value.encode(), 0
        for piece, end in zip(r["ids"], r["ends"]):
            shown = encoder.id_to_piece(piece).replace("▁", " ").encode()
            assert encoder.is_byte(piece) or shown.lstrip() == source[start:end].lstrip()
            start = end
        assert start == len(source)


def test_character_map_takes_the_longest_prefix():
    # A trie for "a" -> "x" and "ab" -> "yz", laid out by hand: units hold label, offset and leaf mark.
    units = [0] * 1024
    units[0] = 256 << 10
    a = 256 ^ 97
    units[a] = 97 | 1 << 8 | (a ^ 512) << 10
    units[512] = 1 << 31
    b = 512 ^ 98
    units[b] = 98 | 1 << 8 | (b ^ 768) << 10
    units[768] = 1 << 31 | 2
    data = np.array(units, "<u4").tobytes()
    found = sentence_pieces.CharacterMap(len(data).to_bytes(4, "little") + data + b"x\0yz\0")
    assert [found.longest(b"cabac", k) for k in range(5)] == [None, (2, b"yz"), None, (1, b"x"), None]


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [(k, " ".join(rng.choices(words, k=40) + ["grumblefoo"] * (k % 5 == 0))) for k in range(400)] + ODD
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(900, 1), (201, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(spark, docs, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == (k % 5 == 0) for k in range(202, 400))
    empty = toxicity.train_toxicity(spark, docs, labels.limit(0))
    assert {r["toxicity"] for r in toxicity.score_toxicity(docs, empty).collect()} == {0.5}


def test_repeated_line_blocks_go_once(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choices("abcdefghijklmnop", k=8))
    block = [line() for _ in range(40)]
    texts = {k: "\n".join([line() for _ in range(k % 4)] + block + [line() for _ in range(3)]) for k in range(8)}
    docs = spark.createDataFrame([*texts.items(), *ODD], "doc_id long, text string")
    got = {r["doc_id"]: r["lines"] for r in lines.remove_repeated_lines(spark, docs).collect()}
    assert got[0]["kept"] == texts[0] and all(got[k]["kept"] == v for k, v in ODD if k != 906)
    for k in range(1, 8):
        left = got[k]["kept"].split("\n")
        assert len(set(left) & set(block)) <= 12 and set(texts[k].split("\n")) - set(block) <= set(left)
        assert got[k]["n_lines"] - got[k]["n_removed"] == len(left)


def test_short_line_blocks_go_wherever_they_stand(spark):
    rng = random.Random(11)
    def line():
        return " ".join(rng.choices(["sun", "é👍", "rain", "wind", "cloud"], k=9))
    blocks = [[line() for _ in range(2 + k % 4)] for k in range(40)]
    texts = []
    for k in range(120):
        gap = "\n" * (1 + k % 2)
        texts.append(gap.join([line() for _ in range(1 + k % 5)] + blocks[k % 40] + [line() for _ in range(k % 3)]))
    texts += ["same\nsame\nsame", "same\nsame\nsame\nsame\nsame", "alone\n" + blocks[0][0], "\n\nx\ny\n\nx\ny\n"]
    # Two texts under one id are cut each by its own repeats.
    rows = [*enumerate(texts), (200, "\n".join(["p", "q", *blocks[1]])), (200, "r\ns\nt\nu\nv\nw")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    seen, expected = {}, Counter()
    for doc_id, value in rows:
        found = [x for x in value.split("\n") if x]
        gone = set()
        for at, pair in enumerate(zip(found, found[1:])):
            first = seen.setdefault(pair, (doc_id, at))
            if first not in ((doc_id, at), (doc_id, at - 1)):
                gone |= {at, at + 1}
        expected[doc_id, tuple(x for at, x in enumerate(found) if at not in gone), len(gone)] += 1
    got = lines.remove_repeated_lines(spark, docs).select("doc_id", "lines.*").collect()
    assert Counter((r["doc_id"], tuple(x for x in r["kept"].split("\n") if x), r["n_removed"]) for r in got) == expected


def test_fingerprints_follow_edits(spark, docs, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spark, docs).collect()}
    values = {k: v or "" for k, v in rows}
    order = sorted(values, reverse=True)
    for k, following in zip(order, order[1:] + order[:1]):
        cut = len(values[k]) // 3
        edited = values[k][:len(values[k]) - cut] + values[following][:cut]
        assert got[k]["n_chars"] == len(values[k])
        assert (got[k]["near_edited"] == 1) or edited != values[k]
        if values[k] == values[following]:
            assert got[k]["fingerprint"] == got[following]["fingerprint"] and got[k]["near_next"] == 1


def test_personal_data_is_found_and_redacted(spark):
    texts = ["a@b.c_d@e.f", "é👍 x@y.zz and +1 (275) 555-5927", "card 4111 1111 1111 1111.", "1.2.3.4.5.6.7.8", "999.1.1.1", "4" * 30, None, "", "9" * 9000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, None).withColumn("clean", personal_data.redacted(F.col("text"), F.col("found")))
    got = {r["doc_id"]: (r["spans"], r["clean"]) for r in found.select("doc_id", personal_data.as_text(F.col("found")).alias("spans"), "clean").collect()}
    assert got[0] == ("email:0:5,email:5:11", "[EMAIL][EMAIL]")
    assert got[1] == ("email:3:9,phone:14:31", "é👍 [EMAIL] and [PHONE]")
    assert got[2] == ("card:5:24", "card [CARD].")
    assert got[3] == ("ip:0:7,ip:8:15", "[IP].[IP]")
    assert all(got[k] == ("", texts[k]) for k in range(4, 9))


def test_licences_survive_edits(spark):
    texts = ["x RELEASED under the\nMIT license. y", licenses.NOTICES["MIT grant"].replace("free of charge", "at no charge"), None, "", "the MIT man"]
    got = licenses.find_licenses(spark, spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["license"]) for r in got) == {(0, "MIT"): 1, (1, "MIT grant"): 1}
    assert texts[0][got[0]["start"]:got[0]["end"]] == "RELEASED under the\nMIT license" and 0.8 < got[1]["coverage"] < 1


def test_whole_licences_and_short_notices_are_named(spark):
    known = licenses.known_notices()
    names = [name for name in known if name.endswith(" text")]
    # Every ninth word is left out, and a sentence stands before and after.
    texts = ["Some words first. " + " ".join(w for k, w in enumerate(known[name].split()) if k % 9 != 4) + " And more." for name in names]
    short = {"Released under MIT License.": ["MIT"], "Released under the new License": [], "licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
             "Released under the MIT License. Released under MIT License.": ["MIT", "MIT"], "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0 identifier"],
             "licensed under GNU Lesser General Public License version 3": ["LGPL-3.0"]}
    docs = spark.createDataFrame([*enumerate([*texts, *short])], "doc_id long, text string")
    got = defaultdict(list)
    for r in licenses.find_licenses(spark, docs).collect():
        got[r["doc_id"]].append(r["license"])
    assert [name for k, name in enumerate(names) if name not in got[k]] == []
    assert [got[len(names) + k] for k in range(len(short))] == [*short.values()]


def test_set_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 40, size).astype("u8")) for size in (0, 1, 90, 2000)]
    sets += [sets[2][10:], np.union1d(sets[3][:-5], sets[1])]
    bits = shingles.parities(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])))
    for k, left in enumerate(sets):
        for m, right in enumerate(sets):
            apart = int(np.bitwise_count(bits[k] ^ bits[m]).sum())
            assert apart <= len(np.setxor1d(left, right)) and (k != m or apart == 0)
    assert np.bitwise_count(bits[2] ^ bits[4]).sum() > 0
