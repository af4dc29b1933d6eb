"""Packing of documents into training sequences of fixed length.

Only the histogram of piece lengths is planned, on the driver: best fit over
counts, longest pieces first, which costs the same for a thousand documents as
for a trillion. Documents then take the planned slots by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from helioframe.llm import text
from helioframe.llm.tables import read_table, ready_workers
from helioframe.session import materialize

SALT_ROWS = 2_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Token ids of a byte-level BPE tokenizer file, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Printable bytes stand for themselves, the others for the code points from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, value: str) -> bytes:
        return self._encoding.encode_to_numpy(value, allowed_special="all", disallowed_special=()).tobytes()

    def encode_plain(self, value: str) -> np.ndarray:
        """Ids of a text in which special tokens are ordinary text."""
        return self._encoding.encode_to_numpy(value, allowed_special=set(), disallowed_special=())

    def sizes(self) -> np.ndarray:
        """Bytes of every token."""
        return np.array([len(self._encoding.decode_single_token_bytes(k)) for k in range(self._encoding.n_vocab)])


def _piece_rows(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteBpe(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text.slices(batch):
                rows = []
                for row, value in enumerate(part.column("text")):
                    ids = encoder.encode(value.as_py() or "") + end
                    size = len(ids) // 4
                    cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                    rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row, *columns = (pa.array(c, t) for c, t in zip(zip(*rows), ("i4", "i4", "i8", "i8", "i8")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), *columns],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit plan for ``counts[length]`` pieces of every length.

    Each row (length, first rank, first sequence, offset) places the pieces of
    that length from that rank on, one in each consecutive sequence. Sequences
    of equal free space are planned together, so the plan's size depends on the
    number of different lengths, not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, opened = [], 0

    def keep(space: int, first: int, many: int) -> None:
        if space and many:
            if not free.get(space):
                insort(sizes, space)
            free.setdefault(space, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                space = sizes[at]
                first, many = free[space].pop()
                if not free[space]:
                    sizes.pop(at)
            else:
                space, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = min(space // length, left)
            used = min(many, left // each)
            for k in range(each):
                plan.append((length, rank, first, capacity - space + k * length))
                rank += used
            left -= used * each
            keep(space - each * length, first, used)
            keep(space, first + used, many - used)
    return np.array(plan, "i8").reshape(-1, 4)


def _take_slots(plan: np.ndarray):
    keys = plan[:, 0] << 44 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = np.asarray(batch.column("rank"))
            slot = plan[np.searchsorted(keys, np.asarray(batch.column("length")) << 44 | rank, "right") - 1]
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*kept, "sequence_id", "offset"])
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Packs the token ids of all documents into as few sequences as best fit allows.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. A document is
    its ids followed by ``end_id``; null and empty texts are that id alone. Only
    longer documents are cut, into pieces of ``capacity`` ids, the first of
    which may be shorter. Returns one row per piece: doc_id, piece, start (ids of
    the document before it), length, ids_crc32 (of its ids as little-endian
    32-bit integers), sequence_id and offset (its place there, without gaps).
    Rows with a null or repeated id are packed like any other.
    """
    ready_workers(spark)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(spark, docs.select("doc_id", "text").mapInArrow(_piece_rows(tokenizer, capacity, end_id), schema), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Pieces of one length may be a large part of all rows: they are ranked in salted shares.
    shares = -(-max(counts.values(), default=1) // SALT_ROWS)
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = pieces.groupBy("length", "share").count().select(
        "length", "share", (F.sum("count").over(W.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    own = F.row_number().over(W.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("own", own).join(before, ["length", "share"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank"))
    return ranked.mapInArrow(_take_slots(plan), schema + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, read_table(spark, folder, "documents"), tokenizer)
