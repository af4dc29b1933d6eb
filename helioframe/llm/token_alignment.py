"""Alignment of two tokenizers over the same texts.

Both cut the same bytes, one after a leading space that the other adds by itself.
Tokens that overlap belong together: each points to the farthest token to its right
that overlaps it, and following pointers in doubled steps takes every token of a
group to the group's last one at once. Groups are thus the smallest passages that
both tokenizers cut alike.

Where tokens of both end together, they are linked. How often two ids are linked in
the whole corpus tells which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from helioframe.llm import text
from helioframe.llm.counting import common_keys, count_keys, places_of
from helioframe.llm.packing import ByteBpe
from helioframe.llm.sentence_pieces import SPACE
from helioframe.llm.tables import read_table, ready_workers
from helioframe.session import materialize

KNOWN_PAIRS = 1 << 21


@dataclass
class Groups:
    """Group number of every token on either side, and the tokens of both that end together."""

    left: np.ndarray
    right: np.ndarray
    left_links: np.ndarray
    right_links: np.ndarray


def align(left_sizes: np.ndarray, right_sizes: np.ndarray) -> Groups:
    """Groups two cuts of the same bytes, given the sizes of their tokens."""
    many = len(left_sizes)
    ends = np.concatenate([np.cumsum(left_sizes), np.cumsum(right_sizes)])
    at_byte = np.repeat(np.arange(many), left_sizes), np.repeat(np.arange(many, len(ends)), right_sizes)
    # The farthest token of the other side that overlaps a token holds its last byte.
    farthest = np.concatenate([at_byte[1][ends[:many] - 1], at_byte[0][ends[many:] - 1]])
    own = np.arange(len(ends))
    ahead = ends[farthest] > ends
    together = ends[farthest] == ends
    step = np.where(ahead | together & (own >= many), farthest, own)
    while True:
        further = step[step]
        if np.array_equal(further, step):
            break
        step = further
    last = step[:many] == own[:many]
    number = np.cumsum(last) - 1
    linked = np.flatnonzero(together[many:])
    return Groups(number[step[:many]], number[step[many:]], farthest[many + linked], linked)


class _Pair:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.left, self.right = ByteBpe(bytes_path), SentencePieceProcessor(model_file=pieces_path)
        self.left_sizes, pieces = self.left.sizes(), range(self.right.vocab_size())
        self._bytes = [bytes([int(self.right.id_to_piece(k)[1:-1], 16)]) if self.right.is_byte(k)
                       else self.right.id_to_piece(k).replace(SPACE, " ").encode() for k in pieces]
        self.right_sizes = np.array([*map(len, self._bytes)])
        # Every id in decimals, followed by one of the three marks between ids.
        self.shown = [f"{k}{mark}" for k in range(max(len(self.left_sizes), len(pieces))) for mark in ",|;"]

    def encode(self, value: str | None) -> tuple[np.ndarray, np.ndarray]:
        if value:
            right = self.right.encode(value)
            if b"".join(map(self._bytes.__getitem__, right)) == b" " + value.encode():
                return self.left.encode_plain(" " + value).astype("i8"), np.array(right, "i8")
        return np.zeros(0, "i8"), np.zeros(0, "i8")


def _aligned_rows(bytes_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _Pair(bytes_path, pieces_path)
        for batch in batches:
            for part in text.slices(batch):
                yield _align_texts(pair, part)
    return run


def _align_texts(pair: _Pair, part: pa.RecordBatch) -> pa.RecordBatch:
    left, right = zip(*(pair.encode(value.as_py()) for value in part.column("text")))
    firsts = [np.append(0, np.cumsum([len(ids) for ids in side])) for side in (left, right)]
    left, right = np.concatenate(left), np.concatenate(right)
    found = align(pair.left_sizes[left], pair.right_sizes[right])

    # Ids of all texts in one row: a group's left ids, then its right ones.
    groups = found.left[-1] + 1 if len(left) else 0
    before = [np.append(0, np.cumsum(np.bincount(side, minlength=groups))) for side in (found.left, found.right)]
    shown = np.empty(len(left) + len(right), "i8")
    marks = [np.where(np.arange(len(side)) + 1 == counts[1:][side], k + 1, 0) for k, (side, counts) in enumerate(zip((found.left, found.right), before))]
    shown[np.arange(len(left)) + before[1][found.left]] = left * 3 + marks[0]
    shown[np.arange(len(right)) + before[0][found.right + 1]] = right * 3 + marks[1]
    digests, first = [], firsts[0] + firsts[1]
    for start, end in zip(first[:-1], first[1:]):
        ids = "".join(map(pair.shown.__getitem__, shown[start:end].tolist()))
        digests.append(hashlib.sha256(ids[:-1].encode()).hexdigest() if ids else "")

    pairs = left[found.left_links] * len(pair.right_sizes) + right[found.right_links]
    links = np.searchsorted(found.right_links, firsts[1])
    group_ends = np.append(0, found.left + 1)[firsts[0]]
    columns = [pa.array([pairs[a:b].tobytes() for a, b in zip(links[:-1], links[1:])], pa.binary()), part.column("doc_id"),
               *(pa.array(np.diff(x).astype("i8")) for x in (*firsts, group_ends, links)), pa.array(digests, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")])


_ALIGNED = "pairs binary, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text.buffer_of(column.cast(pa.large_binary()).view(pa.large_string()))
    return data.view("i8"), offsets // 8


def _summed(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = known.value
        n, best = np.append(n, 0), np.append(best, 0)
        for batch in batches:
            for part in text.slices(batch, "pairs"):
                pairs, first = _pairs(part.column("pairs"))
                at = places_of(keys, pairs)
                sums = [np.diff(np.append(0, np.cumsum(v[at]))[first]) for v in (n, best)]
                rare = at < 0
                rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[first], "i4"), pa.array(pairs[rare]))
                yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, sums), rest], ["row", "count_sum", "n_best", "rest"])
    return run


def align_tokenizers(spark: SparkSession, docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Aligns the tokens of a byte-level BPE file (a) and a SentencePiece model (b) over all texts.

    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links (tokens of a
    and b that end together), n_best (links in which the a id is the one most often linked to
    the b id, ties included), count_sum (for every link, how often its two ids are linked in all
    texts) and groups_sha256 (of the ids, as ``a1,a2|b1;a3|b2,b3``). Special tokens' strings are
    ordinary text. Null and empty texts, and texts that the pieces don't spell byte for byte,
    have no tokens and an empty digest.
    """
    ready_workers(spark)
    rows = docs.select("doc_id", "text").mapInArrow(_aligned_rows(bytes_path, pieces_path), _ALIGNED)
    rows = materialize(spark, rows.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = count_keys(rows.select("pairs"), lambda part: _pairs(part.column("pairs"))[0])
    right_id = F.col("key") % SentencePieceProcessor(model_file=pieces_path).vocab_size()
    counts = materialize(spark, counts.withColumn("b", right_id), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = materialize(spark, counts.join(highest, "b").select("key", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "best-pairs")

    known = common_keys(counts, KNOWN_PAIRS).sort_by("key")
    known = spark.sparkContext.broadcast([np.asarray(known[c]) for c in ("key", "n", "best")])
    sums = rows.select("pairs", "row").mapInArrow(_summed(known), "row long, count_sum long, n_best long, rest array<long>")
    sums = materialize(spark, sums, "pair-sums")
    # Pairs that are not among the commonest are looked up by a join.
    rest = sums.select("row", F.explode("rest").alias("key")).join(counts, "key")
    rest = rest.groupBy("row").agg(F.sum("n").alias("more"), F.sum("best").alias("more_best"))
    rows = rows.drop("pairs").join(sums.drop("rest"), "row").join(rest, "row", "left")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                       (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokenizer over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark, read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                            os.path.join(tokenizers, "piece_bpe_32k.model"))
