"""Counts of 64-bit keys over a corpus, and the part of them that every task may hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from helioframe.llm import text

_TALLY_ROWS = 1 << 21


class Tally:
    """Counts keys within a task, and hands the counts on whenever they fill the memory set aside for them."""

    def __init__(self):
        self._keys, self._counts, self._size = [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(keys.view("i8"), return_counts=True)
        self._keys.append(found)
        self._counts.append(counts)
        self._size += len(found)
        if self._size > _TALLY_ROWS:
            self._merge()
            if self._size > _TALLY_ROWS // 2:
                yield from self.rest()

    def _merge(self) -> None:
        found, place = np.unique(np.concatenate(self._keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate(self._counts), len(found)).astype("i8")
        self._keys, self._counts, self._size = [found], [counts], len(found)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self._size:
            self._merge()
            yield pa.RecordBatch.from_arrays([pa.array(self._keys[0]), pa.array(self._counts[0])], ["key", "n"])
        self._keys, self._counts, self._size = [], [], 0


def count_keys(rows: DataFrame, keys) -> DataFrame:
    """How often each key occurs: key, n. ``keys`` gives the keys of a batch of rows, whose first column is the long one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for part in text.slices(batch, batch.schema.names[0]):
                yield from tally.add(keys(part))
        yield from tally.rest()
    return rows.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def common_keys(counts: DataFrame, most: int, least: int = 1) -> pa.Table:
    """The keys counted ``least`` times or more; if these are over ``most``, ``least`` is doubled until they are not.

    Tasks can hold these rows at any size of the corpus. The others are left to a join.
    """
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    while sum(many for size, many in sizes.items() if 2 ** size >= least) > most:
        least *= 2
    return counts.filter(F.col("n") >= least).toArrow()


def places_of(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among the sorted ``keys``; -1 where it doesn't."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
