"""Word shingle sets and their MinHash signatures, for many documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from helioframe.llm import text

SKETCH_BITS = 256


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` consecutive words, A to Z lower-cased.

    A text with fewer words has its whole sequence as its only shingle, one
    without words has none. Returns all sets, sorted, one after the other, and
    the offsets at which they begin.
    """
    found = text.pieces(texts, lower=True)
    counts = np.diff(found.first)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(sizes))
    row = np.repeat(np.arange(len(counts)), sizes)
    start = found.first[row] + np.arange(len(row)) - offsets[row]
    names = text.Sequence(found.names).names(start, np.minimum(start + words, found.first[row + 1]))
    sets = [np.unique(names[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*sets, np.zeros(0, "u8")]), np.append(0, np.cumsum([len(s) for s in sets], dtype="i8"))


def signatures(values: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """16 bits of the smallest value of every set under each of ``hashes`` orders; 0 for empty sets."""
    out = np.zeros((len(offsets) - 1, hashes), "u2")
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        factors = text.mix(np.arange(1, hashes + 1, dtype="u8")) | np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(values * factor, offsets[full])
            out[full, k] = text.mix(least) >> np.uint64(48)
    return out


def parities(values: np.ndarray, offsets: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """``bits`` bits for every set: whether an odd number of its values falls on each.

    Two sketches differ in no more bits than their sets differ in values.
    """
    rows = len(offsets) - 1
    place = np.repeat(np.arange(rows), np.diff(offsets)) * bits + (values % np.uint64(bits)).astype("i8")
    return np.packbits(np.bincount(place, minlength=rows * bits).reshape(rows, bits) & 1, axis=1)
