"""Licence texts and notices inside documents, complete or edited.

Runs of up to three words of all notices form an inverted index. They are so short
that a notice of which enough words are left keeps at least one of them. Runs of a
document that are in the index point at a notice and at where it would begin; there,
an alignment of words tells how much of the notice is present, and where.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from helioframe.llm import text
from helioframe.llm.tables import read_table, ready_workers

#: Notices by which texts and programs commonly state their licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License as published by the Free Software Foundation",
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0 name": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0 name": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-SA-4.0 name": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "Apache": "Released under the Apache License",
    "BSD": "Released under the BSD License",
    "ISC": "Released under the ISC License",
    "GPL": "Released under the GPL License",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "LGPL grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                  "Public License as published by the Free Software Foundation",
    "AGPL grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                  "Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
_SHORT = 20
_REACH = 8
_ONE = 1 << 40
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())


def _words(texts: list[str]) -> text.Pieces:
    return text.pieces(pa.array(texts, pa.string()), _BREAKS, lower=True)


def known_notices() -> dict[str, str]:
    """All notices, the identifiers of licences, and their whole texts (named "... text")."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # These texts differ from their sisters mostly by name; the one that shares more words with a document names it.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    texts["CC-BY-4.0"] = texts["CC-BY-SA-4.0"].replace("-ShareAlike", "")
    texts["CC-BY-NC-4.0"] = texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")
    return {**NOTICES, **{f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in texts},
            **{f"{name} text": value for name, value in texts.items()}}


def _missing(size: int, coverage: float) -> int:
    """Most words that a notice of ``size`` words may lack."""
    return int(size * (1 - coverage) + 1e-9)


def build_index(notices: dict[str, str], coverage: float) -> tuple[list[np.ndarray], dict[int, tuple[np.ndarray, ...]]]:
    """Words of all notices; for each length of runs, their names (sorted), each with notice and position.

    However the words that may be missing are spread, a run of the chosen length is left between them.
    """
    found = _words([*notices.values()])
    words = [found.names[a:b] for a, b in zip(found.first, found.first[1:])]
    rows: dict[int, list] = {}
    for k, sequence in enumerate(words):
        n, gone = len(sequence), _missing(len(sequence), coverage)
        if n:
            size = max(1, min(2 if n <= _SHORT else 3, -(-(n - gone) // (gone + 1))))
            start = np.arange(n - size + 1)
            rows.setdefault(size, []).append((text.Sequence(sequence).names(start, start + size), np.full(len(start), k), start))
    index = {}
    for size, parts in rows.items():
        keys, owner, place = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(keys, kind="stable")
        index[size] = keys[order], owner[order], place[order]
    return words, index


def align(notice: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order in ``words``; first and last word matched."""
    # best[j] is for the first j words: the count, and in the lower bits the latest start that reaches it.
    best = np.arange(len(words) + 1)
    for word in notice:
        at = np.flatnonzero(words == word)
        if len(at):
            best[at + 1] = np.maximum(best[at + 1], best[at] + _ONE)
            np.maximum.accumulate(best, out=best)
    count = int(best[-1]) // _ONE
    end = int(np.searchsorted(best, count * _ONE))
    return count, int(best[end]) % _ONE, end - 1


def _occurrences(notice: np.ndarray, names: np.ndarray, words: np.ndarray, shifts: np.ndarray, coverage: float) -> set[tuple[int, int, int]]:
    """Matches (count, first and last word) of a notice that would begin near one of the sorted ``shifts``."""
    size, found, done = len(notice), set(), None
    least = size - _missing(size, coverage)
    if np.isin(notice, words).sum() < least:
        return found
    reach = max(_REACH, size - least)
    step = 0 if size <= _SHORT else reach
    for shift in shifts.tolist():
        if done is not None and shift <= done:
            continue
        done = shift + step
        todo = [(max(shift - reach, 0), min(done + size + reach, len(words)))]
        while todo:
            low, high = todo.pop()
            near = words[low:high]
            if high - low < least or np.isin(notice, near).sum() < least:
                continue
            count, first, last = align(notice, near)
            if count >= least:
                if np.isin(names, near[first:last + 1]).all():
                    found.add((count, low + first, low + last))
                todo += [(low, low + first), (low + last + 1, high)]
    return found


def _longest(matches: list[tuple]) -> list[tuple]:
    """Of matches that overlap in a document, the one with most words; their word counts are dropped."""
    kept: list[tuple] = []
    for doc, name, count, share, start, end in sorted(matches, key=lambda m: (m[0], -m[2], -m[3], m[4])):
        if not any(k[0] == doc and k[3] < end and k[4] > start for k in reversed(kept)):
            kept.append((doc, name, share, start, end))
    return kept


def _matches(notices: dict[str, str], coverage: float):
    names = [*notices]
    templates, index = build_index(notices, coverage)
    own = _words(["".join(c if c.isalpha() else " " for c in name) for name in names])
    # A short notice without the licence's own name would be any licence's.
    own = [np.intersect1d(own.names[a:b], t) if len(t) <= _SHORT else t[:0] for a, b, t in zip(own.first, own.first[1:], templates)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                found = text.pieces(part.column("text"), _BREAKS, lower=True)
                offsets = text.buffer_of(part.column("text"))[1]
                sequence, start = text.Sequence(found.names), np.arange(len(found.names))
                row = np.searchsorted(found.first, start, "right") - 1
                hits = [np.zeros((3, 0), "i8")]
                for size, (keys, owner, place) in index.items():
                    runs = sequence.names(start, np.minimum(start + size, found.first[row + 1]))
                    left, right = np.searchsorted(keys, runs), np.searchsorted(keys, runs, "right")
                    at = np.repeat(start, right - left)
                    k = np.arange(len(at)) - np.repeat(np.cumsum(right - left) - right, right - left)
                    hits.append(np.stack((row[at], owner[k], at - found.first[row[at]] - place[k])))
                hits = np.unique(np.concatenate(hits, axis=1), axis=1)
                cuts = np.flatnonzero(np.any(np.diff(hits[:2], axis=1), axis=0)) + 1
                out = []
                for doc, k, shifts in (group for group in np.split(hits, cuts, axis=1) if group.size):
                    doc, k = int(doc[0]), int(k[0])
                    base = found.first[doc]
                    for count, first, last in _occurrences(templates[k], own[k], found.names[base:found.first[doc + 1]], shifts, coverage):
                        out.append((doc, names[k], count, count / len(templates[k]),
                                    found.start[base + first] - offsets[doc], found.end[base + last] - offsets[doc]))
                doc, *columns = zip(*_longest(out)) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc, "i8")), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), "f8", "i8", "i8")))],
                    ["doc_id", "license", "coverage", "start", "end"])
    return run


def find_licenses(spark: SparkSession, docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """Finds every notice and licence text of which at least the share ``coverage`` of words is present, in order.

    Case and punctuation do not count. Returns one row per match: doc_id, license
    (the notice's name), coverage, and start and end in bytes of the text. In
    a short notice the words of the licence's name must be among those present. Null
    and empty texts match nothing; repeated rows match alike.
    """
    ready_workers(spark)
    schema = "doc_id long, license string, coverage double, start long, end long"
    return docs.select("doc_id", "text").mapInArrow(_matches(known_notices() if notices is None else notices, coverage), schema)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark, read_table(spark, folder, "documents"))
