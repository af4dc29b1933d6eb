"""Removal of long word passages that an earlier document already holds.

Repeats are found by recompression. Every document starts as its sequence of
words and is rewritten in rounds: a run of equal symbols, or a pair whose left
symbol falls in the round's left half of the alphabet and whose right symbol
falls in the right half, becomes one symbol. A symbol's name depends on the
words it stands for alone, and so does the decision to merge it, so equal
passages get equal symbols inside, wherever they stand.

Each window of ``width`` words is represented by its highest symbol that the
window alone determines, the leftmost of them. Neighbouring windows mostly share
that symbol, so a corpus is described by one row for every dozen of words or so:
(symbol, name of the text that its windows cover). Spark groups these rows:

* a symbol seen in one document only holds no repeat;
* where covered texts are equal too, all their windows repeat at once;
* what is left (edges of copied passages) is compared window by window, once for
  each distinct covered text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.llm import text
from helioframe.llm.tables import join_small, read_table, ready_workers
from helioframe.session import materialize

_ROUNDS = 24


def window_symbols(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share a representative symbol.

    ``words`` are the word names of several documents, which begin at ``first``.
    Returns first and last window start of every run and the symbol's name.
    """
    n = len(words)
    starts = np.zeros(n + width + 1, bool)
    longs = np.flatnonzero(np.diff(first) >= width)
    edge = np.zeros(n + width + 2, "i8")
    edge[first[longs]] += 1
    edge[first[longs + 1] - width + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edge[:n]))
    sequence = text.Sequence(words)
    bounds = np.arange(n + 1)
    fixed = np.zeros(n + 1, bool)
    fixed[first] = True
    low, high = bounds, bounds
    levels = []
    for level in range(_ROUNDS):
        names = sequence.names(bounds[:-1], bounds[1:])
        left, right = low[:-1], high[1:]
        known = np.flatnonzero(right - left <= width)
        if not len(known):
            break
        levels.append((left[known], right[known], names[known]))
        half = (names >> np.uint64(level + 8)) & np.uint64(1)
        merged = np.zeros(len(bounds), bool)
        merged[1:-1] = (names[:-1] == names[1:]) | (half[:-1] < half[1:])
        merged &= ~fixed
        # A boundary stays because of the symbols on both of its sides; at a document's edge
        # nothing inside any window tells that it is one.
        low = np.where(fixed, bounds - 1, np.concatenate((bounds[:1], low[:-1])))[~merged]
        high = np.where(fixed, bounds + 1, np.concatenate((high[1:], bounds[-1:])))[~merged]
        bounds, fixed = bounds[~merged], fixed[~merged]
    symbol = np.zeros(len(starts), "u8")
    place = np.full(len(starts), -1, "i8")
    todo = np.arange(len(starts))
    for left, right, names in reversed(levels):
        before = np.cumsum(np.bincount(left + 1, minlength=n + 2))
        at = before[starts[todo]]
        fits = at < len(left)
        at[~fits] = 0
        fits &= right[at] <= starts[todo] + width
        symbol[todo[fits]] = names[at[fits]]
        place[todo[fits]] = left[at[fits]]
        todo = todo[~fits]
        if not len(todo):
            break
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (symbol[1:] != symbol[:-1]) | (place[1:] != place[:-1])
    new[np.searchsorted(starts, first[longs])] = True
    at = np.flatnonzero(new)
    return starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts[at], symbol[at]


def _symbol_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                found = text.pieces(part.column("text"))
                begin, end, symbol = window_symbols(found.names, found.first, width)
                row = np.searchsorted(found.first, begin, "right") - 1
                covered = text.Sequence(found.names).names(begin, end + width)
                shift = found.first[row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(symbol.view("i8")), pa.array(covered.view("i8")), part.column("doc_id").take(pa.array(row)),
                    pa.array((begin - shift << 32) | (end - shift))], ["symbol", "covered", "doc_id", "windows"])
    return run


def _window_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                found = text.pieces(part.column("text"))
                sequence = text.Sequence(found.names)
                runs = part.column("runs")
                row = np.repeat(np.arange(part.num_rows), np.asarray(pc.list_value_length(runs)))
                runs = runs.flatten()
                span = np.asarray(runs.field("windows"))
                begin, size = span >> 32, (span & 0xFFFFFFFF) - (span >> 32) + 1
                which = np.repeat(np.arange(len(size)), size)
                start = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
                at = start + found.first[row[which]]
                yield pa.RecordBatch.from_arrays([
                    runs.field("symbol").take(pa.array(which)), pa.array(sequence.names(at, at + width).view("i8")),
                    part.column("doc_id").take(pa.array(row[which])), pa.array((start << 32) | start)],
                    ["symbol", "covered", "doc_id", "windows"])
    return run


def repeated_windows(spark: SparkSession, docs: DataFrame, width: int = 50) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller id.

    Returns one row (doc_id, runs) per document that has any; a run holds the
    first and last window start, counted in words, in the upper and lower 32 bits.
    """
    ready_workers(spark)
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    schema = "symbol long, covered long, doc_id long, windows long"
    rows = docs.mapInArrow(_symbol_rows(width), schema)
    shared = (rows.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                         F.min("covered").alias("one"), F.max("covered").alias("other"))
              .filter("least < most").select("symbol", "least", (F.col("one") != F.col("other")).alias("mixed")))
    shared = materialize(spark, rows.join(shared, "symbol"), "shared-symbols")
    mixed = shared.filter("mixed")
    texts = mixed.groupBy("symbol", "covered").agg(F.min("doc_id").alias("owner"))
    mixed = materialize(spark, mixed.join(texts, ["symbol", "covered"]), "covered-texts")
    copies = mixed.filter("doc_id > owner")
    runs = materialize(spark, mixed.filter("doc_id = owner").groupBy("doc_id")
                       .agg(F.collect_list(F.struct("symbol", "windows")).alias("runs")), "edge-runs")
    windows = materialize(spark, join_small(docs, runs, "doc_id", "inner", width=20)
                          .mapInArrow(_window_rows(width), schema), "edge-windows")
    owners = windows.groupBy("symbol", "covered").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    edges = windows.join(owners.filter("least < most").drop("most"), ["symbol", "covered"]).filter("doc_id > least")
    found = (shared.filter("not mixed and doc_id > least").select("doc_id", "windows")
             .unionAll(copies.select("doc_id", "windows")).unionAll(edges.select("doc_id", "windows")))
    return materialize(spark, found.groupBy("doc_id").agg(F.collect_list("windows").alias("runs")), "repeated-windows")


def _without(width: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                counts, removed, kept_texts, digests = [], [], [], []
                for value, spans in zip(part.column("text"), part.column("runs")):
                    words = (value.as_py() or "").encode().split()
                    counts.append(len(words))
                    if spans.is_valid:
                        spans = np.asarray(spans.values)
                        cover = np.zeros(len(words) + 1, "i8")
                        np.add.at(cover, spans >> 32, 1)
                        np.add.at(cover, (spans & 0xFFFFFFFF) + width, -1)
                        words = list(compress(words, (np.cumsum(cover[:-1]) == 0).tolist()))
                    removed.append(counts[-1] - len(words))
                    kept = b" ".join(words)
                    digests.append(hashlib.sha256(kept).hexdigest())
                    kept_texts.append(kept.decode() if with_text else None)
                columns = [part.column("doc_id"), pa.array(counts, "i8"), pa.array(removed, "i8"), pa.array(digests, pa.string())]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns, names = columns + [pa.array(kept_texts, pa.string())], names + ["kept"]
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """Drops every word inside a ``width``-word window that starts in a document with a smaller id.

    Words are runs of bytes other than ASCII white space. Windows are judged on
    the given texts, not on what is left of them. Returns doc_id, n_words,
    n_removed, kept_sha256 and, with ``with_text``, the kept words joined by one
    space; one row per input row. Null and empty texts have no words. Rows
    without an id are returned unchanged and hide no other row's words. Rows
    that repeat an id count as one document: none removes words of another,
    and all lose what an earlier document holds.
    """
    ready_workers(spark)
    runs = repeated_windows(spark, docs, width)
    rows = join_small(docs.select("doc_id", "text"), runs, "doc_id", width=8).select("doc_id", "text", "runs")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return rows.mapInArrow(_without(width, with_text), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 50 words seen in earlier ones are gone."""
    return remove_repeated_passages(spark, read_table(spark, folder, "documents"), with_text=False)
