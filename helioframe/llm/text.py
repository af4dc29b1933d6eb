"""Vectorised words and lines of Arrow text columns.

Texts stay in their Arrow buffer: NumPy finds the words (or lines) of many
documents at once and gives each a 64-bit name that depends on its bytes
alone, so equal words have equal names in every task and no dictionary has to
be exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORD_BREAKS = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, "u8"), np.ones(1, "u8")]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all of their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype="u8"))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def _tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, "u8")
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Sequence:
    """Names for any span of a sequence of 64-bit values, equal for equal content."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, "u8")
        np.cumsum(values * _tables(len(values) + 1)[0][:len(values)], out=self._sums[1:])

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _tables(len(self._sums))[1][start])


@dataclass
class Pieces:
    """Words or lines of some documents: piece i is bytes start[i] to end[i]; those of document d
    are pieces first[d] to first[d + 1]."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of bounded text size; a longer text comes alone."""
    sizes = batch.column(column)
    ends = np.cumsum(np.asarray(pc.binary_length(sizes).fill_null(0)), dtype="i8")
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins; null texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], "i8" if wide else "i4")[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype("i8")
    data = texts.buffers()[2]
    data = np.frombuffer(data, "u1")[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, "u1")
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, breaks: bytes = WORD_BREAKS, lower: bool = False) -> Pieces:
    """Finds and names the maximal runs of bytes other than ``breaks`` in every text.

    With ``lower``, A to Z count as a to z.
    """
    data, offsets = buffer_of(texts)
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    inside = ~is_break[data]
    before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    before[1:] = ~inside
    after[:-1] = ~inside
    before[offsets], after[offsets] = True, True
    start = np.flatnonzero(inside & before[:-1])
    end = np.flatnonzero(inside & after[1:]) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    names = Sequence(values[data]).names(start, end)
    return Pieces(names, start, end, np.searchsorted(start, offsets))
