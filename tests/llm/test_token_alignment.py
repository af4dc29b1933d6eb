"""Alignment of two tokenizers against a plain walk over both. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm import token_alignment

TEXTS = [None, "", " ", "x", "Hello, world!", "<|endoftext|> and <s> </s> <unk>", "mark ▁ here", "tab\tand\n\nlines\r\n", "é👍🏽 漢字かな", "a" * 3000,
         "\x00\x01 odd", "word " * 2000, "Hello, world!", "naïve coöperation — “quoted” 1234567890"]


def _plain(value, left, left_bytes, right):
    """Ids of both tokenizers by the byte at which they end."""
    source, ends = b" " + value.encode(), []
    shown = lambda k: bytes([int(right.id_to_piece(k)[1:-1], 16)]) if right.is_byte(k) else right.id_to_piece(k).replace("▁", " ").encode()
    for ids, spell in ((left.encode(source.decode(), add_special_tokens=False).ids, left_bytes), (right.encode(value), shown)):
        at, found = 0, []
        for k in ids:
            at += len(spell(k))
            found.append((at, k))
        if b"".join(map(spell, ids)) != source:
            return [], []
        ends.append(found)
    return ends


@pytest.mark.parametrize("known", [1 << 21, 8])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, known):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_alignment, "KNOWN_PAIRS", known)
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    left, right = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    left.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    left_bytes = lambda k: bytes(letters[c] for c in left.id_to_token(k))
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("abc déf, 漢1\n ", k=rng.randint(1, 90))) for _ in range(60)]
    # Two rows share an id.
    rows = [*enumerate(texts), (3, "other text")]

    walked = [(k, *(_plain(v, left, left_bytes, right) if v else ([], []))) for k, v in rows]
    links = lambda a, b: [(x, dict(b)[end]) for end, x in a if end in dict(b)]
    counts = Counter(pair for _, a, b in walked for pair in links(a, b))
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = Counter()
    for k, a, b in walked:
        shared, start, groups = sorted({e for e, _ in a} & {e for e, _ in b}), 0, []
        for end in shared:
            groups.append("|".join(",".join(str(x) for e, x in side if start < e <= end) for side in (a, b)))
            start = end
        found = [counts[pair] for pair in links(a, b)]
        expected[k, len(a), len(b), len(groups), len(found), sum(counts[p] == highest[p[1]] for p in links(a, b)), sum(found),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumns({"row": F.lit("x"), "pairs": F.lit(1), "n": F.lit(2)})
    assert Counter(tuple(r) for r in token_alignment.align_tokenizers(spark, docs, *paths).collect()) == expected
    assert token_alignment.align_tokenizers(spark, docs.limit(0), *paths).count() == 0


def test_long_groups_converge():
    # Tokens of three bytes, shifted by one: nothing ends together before the last byte.
    found = token_alignment.align(np.append(np.full(999, 3), 1), np.append([1], np.full(999, 3)))
    assert set(found.left) == {0} == set(found.right) and found.left_links.tolist() == [999] == found.right_links.tolist()
