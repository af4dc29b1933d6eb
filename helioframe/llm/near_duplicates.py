"""Groups of near-duplicate documents, found with an LSH forest.

A document is its set of word shingles. Its MinHash signature is read in
several orders; sorted by each order, similar documents stand close together,
the closer the longer the prefix that they share. Neighbours that share at
least ``MIN_DEPTH`` values become candidates. In a crowded region the
nearest rows are those with the longest common prefix, so the depth at which
documents meet adapts to how many are alike. A parity sketch of each set then
proves most unlike candidates wrong, and the rest are confirmed on full sets.

Large families of pages made from one template crowd a region with documents that are
almost, but not quite, alike, and hide those that are. Documents with neighbours out of
reach are therefore also joined on their rarest shingles, which finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.llm import text
from helioframe.llm.components import connected
from helioframe.llm.counting import common_keys, count_keys, places_of
from helioframe.llm.shingles import SKETCH_BITS, parities, shingle_sets, signatures
from helioframe.llm.tables import join_small, read_table, ready_workers
from helioframe.session import materialize

ORDERS = 24
MIN_DEPTH = 4
#: Number of orders and of neighbours on either side that each pass looks at.
PASSES = ((8, 1), (ORDERS, 16))
#: Shingles of crowded regions whose counts every task may hold.
KNOWN_SHINGLES = 1 << 20


def _signature_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                values, offsets = shingle_sets(part.column("text"), words)
                sketches = parities(values, offsets)
                signed = signatures(values, offsets, ORDERS * MIN_DEPTH)
                names = text.Sequence(values).names(offsets[:-1], offsets[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(names.view("i8")),
                     pa.array([row.tobytes() for row in signed], pa.binary()), pa.array([row.tobytes() for row in sketches], pa.binary())],
                    ["doc_id", "n_shingles", "set_name", "signature", "sketch"])
    return run


def _orders(orders: int):
    """One row for every document and order: the first MIN_DEPTH values, the next as many, the id and its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "i8").reshape(-1, ORDERS)
            for k in range(orders):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(signed), k, "i4")), pa.array(signed[:, k]), pa.array(signed[:, (k + 1) % ORDERS]),
                     *(batch.column(c) for c in ("doc_id", "component", "n_shingles", "sketch"))],
                    ["tree", "prefix", "deeper", "doc_id", "component", "n_shingles", "sketch"])
    return run


def _may_be_alike(size, other_size, sketch, other_sketch, percent: int) -> np.ndarray:
    """False where sizes or sketches prove that less than ``percent`` of the union is common."""
    total = size + other_size
    apart = np.maximum(np.bitwise_count(sketch ^ other_sketch).sum(axis=1, dtype="i8"), np.abs(size - other_size))
    # At most (total - apart) / 2 shingles are common, and at least (total + apart) / 2 are in the union.
    return 100 * (total - apart) >= percent * (total + apart)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "u8").reshape(-1, SKETCH_BITS // 64)


def _neighbours(reach: int, percent: int):
    """Pairs of rows of different groups, at most ``reach`` apart in sorted order, that share tree and prefix.

    Pairs whose sizes or sketches rule out that they are alike are left out. A row that may share
    its prefix with rows farther away, or in another partition, is returned too, with a null b.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = 2 * reach + 2
        tail = [np.zeros(0, "i8")] * 5 + [np.zeros((0, SKETCH_BITS // 64), "u8")]
        begun = False

        def crowded(ids):
            return pa.RecordBatch.from_arrays([pa.array(ids, "i8"), pa.nulls(len(ids), "i8")], ["a", "b"])

        def same_as(rows, at):
            return rows[2][(rows[0] == rows[0][at]) & (rows[1] == rows[1][at])]

        for batch in batches:
            if not batch.num_rows:
                continue
            new = [np.asarray(batch.column(c)).astype("i8") for c in ("tree", "prefix", "doc_id", "component", "n_shingles")]
            new.append(_sketches(batch.column("sketch")))
            tree, prefix, ids, group, size, sketch = rows = [np.concatenate(x) for x in zip(tail, new)]
            seen = len(tail[0])
            if not begun:
                yield crowded(same_as([x[:kept] for x in rows], 0))
                begun = True
            for gap in range(1, min(reach + 1, len(ids) - 1) + 1):
                left = np.arange(max(0, seen - gap), len(ids) - gap)
                left = left[(tree[left] == tree[left + gap]) & (prefix[left] == prefix[left + gap])]
                if gap > reach:
                    yield crowded(np.unique(np.concatenate([ids[left], ids[left + gap]])))
                    continue
                left = left[group[left] != group[left + gap]]
                right = left + gap
                may = _may_be_alike(size[left], size[right], sketch[left], sketch[right], percent)
                left, right = ids[left[may]], ids[right[may]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])
            tail = [x[-kept:] for x in rows]
        if begun:
            yield crowded(same_as(tail, -1))
    return run


# Members of a family differ in few shingles, so it takes longer sketches to tell those just short of alike.
FAMILY_BITS = 2 * SKETCH_BITS
_SKETCH_PARTS = [f"sketch_{k}" for k in range(FAMILY_BITS // 64)]


def _rarest_shingles(words: int, percent: int, counts):
    """The rarest shingles of every document, of which two documents that are alike share one.

    A pair has at least 2p / (1 + p) of the smaller set in common and p of the larger one, so
    one common shingle is among the rarest of either: those marked ``few`` if the document is the
    smaller one, all that are returned if it is the larger one. ``rest`` counts the shingles
    from this one on, in an order that all documents share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = counts.value
        n = np.append(n, 0)
        for batch in batches:
            for part in text.slices(batch):
                values, offsets = shingle_sets(part.column("text"), words)
                values, sizes = values.view("i8"), np.diff(offsets)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((values, n[places_of(keys, values)], doc))
                place, size = np.arange(len(values)) - offsets[doc], sizes[doc]
                first = place <= size + -percent * size // 100
                few = place <= size + -2 * percent * size // (100 + percent)
                own, sketches = doc[first], parities(values.view("u8"), offsets, FAMILY_BITS).view("i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[order[first]]), pa.array(few[first]), pa.array((size - place)[first]), *(part.column(c).take(pa.array(own)) for c in ("doc_id", "component", "n_shingles")),
                     *(pa.array(bits[own]) for bits in sketches.T)],
                    ["shingle", "few", "rest", "doc_id", "component", "n_shingles", *_SKETCH_PARTS])
    return run


def _crowded_pairs(spark: SparkSession, docs: DataFrame, crowded: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of different groups that share one of their rarest shingles, among documents of crowded regions."""
    texts = materialize(spark, join_small(docs, crowded, "doc_id", "inner"), "crowded-texts")
    counts = materialize(spark, count_keys(texts.select("text"), lambda part: shingle_sets(part.column("text"), words)[0]), "shingle-counts")
    known = common_keys(counts, KNOWN_SHINGLES, 2).sort_by("key")
    known = spark.sparkContext.broadcast([np.asarray(known[c]) for c in ("key", "n")])
    rare = texts.mapInArrow(_rarest_shingles(words, percent, known), "shingle long, few boolean, rest long, doc_id long, component long, n_shingles long, "
                             + ", ".join(f"{c} long" for c in _SKETCH_PARTS))
    rare = materialize(spark, rare, "rarest-shingles")
    # A shingle links nothing if one group has it to itself; in families of copies most are like that.
    useful = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("few").alias("few"))
    rare = rare.join(useful.filter("low < high and few").select("shingle"), "shingle", "left_semi")
    small, large = rare.filter("few").alias("s"), rare.alias("l")
    size, other = F.col("s.n_shingles"), F.col("l.n_shingles")
    bits = sum(F.bit_count(F.col(f"s.{c}").bitwiseXOR(F.col(f"l.{c}"))) for c in _SKETCH_PARTS)
    total, apart = size + other, F.greatest(bits.cast("long"), other - size)
    # The sketches rule pairs out within the join, as _may_be_alike does, so that few leave it. At the first shingle
    # that two documents share, the rest of either still holds all they have in common; at later ones it need not.
    rest = F.least("s.rest", "l.rest")
    pairs = small.join(large, (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.component") != F.col("l.component"))
                       & (size <= other) & (100 * (total - apart) >= percent * (total + apart))
                       & ((100 + percent) * rest >= percent * total))
    return pairs.select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct()


def _set_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                values, offsets = shingle_sets(part.column("text"), words)
                sets = pa.ListArray.from_arrays(pa.array(offsets, "i4"), pa.array(values.view("i8")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])
    return run


def _near_pairs(spark: SparkSession, grouped: DataFrame, orders: int, reach: int, percent: int) -> DataFrame:
    """Pairs (a, b) of neighbours in different groups, and with a null b the documents that have neighbours out of reach."""
    order = ["tree", "prefix", "deeper", "doc_id"]
    ordered = grouped.select("signature", "doc_id", "component", "n_shingles", "sketch").mapInArrow(
        _orders(orders), "tree int, prefix long, deeper long, doc_id long, component long, n_shingles long, sketch binary")
    pairs = ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(reach, percent), "a long, b long")
    return materialize(spark, pairs.distinct(), "candidates")


def _links(spark: SparkSession, docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets of shingles are alike."""
    ids = materialize(spark, pairs.select("a").unionAll(pairs.select("b")).distinct().toDF("doc_id"), "candidate-ids")
    sets = join_small(docs, ids, "doc_id", "inner").select("doc_id", "text").mapInArrow(
        _set_rows(words), "doc_id long, shingles array<long>")
    sets = materialize(spark, sets.groupBy("doc_id").agg(F.min("shingles").alias("shingles")), "shingle-sets")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    alike = 100 * common >= percent * (F.size("left") + F.size("right") - common)
    return materialize(spark, both.filter(alike).select("a", "b"), "near-links")


def _grouped(spark: SparkSession, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Adds ``component``: the smallest id that links lead to, or the row's own."""
    groups = connected(spark, links).toDF("doc_id", "component")
    return join_small(classes, groups, "doc_id").withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Assigns every document to its group of near duplicates.

    Documents whose sets of distinct ``words``-word shingles (A to Z lower-cased)
    overlap by at least ``percent`` of their union are linked. A text of fewer
    words has its whole sequence as one shingle; null texts and texts without
    words link with nothing. Returns per row doc_id, n_shingles, component_id (the
    smallest id reachable by links, itself included) and kept (doc_id =
    component_id). Rows that repeat an id count as one document; rows without an
    id link with nothing and are kept.

    Equal sets are joined first, so a large group of copies is one document to
    the search. The first of the PASSES link nearest neighbours, which joins most
    of a large group of near copies; later ones look farther, but only between
    the groups found so far. Documents that still have neighbours out of reach are
    then joined on their rarest shingles.
    """
    ready_workers(spark)
    docs = docs.select("doc_id", "text")
    rows = materialize(spark, docs.mapInArrow(
        _signature_rows(words), "doc_id long, n_shingles long, set_name long, signature binary, sketch binary"), "signatures")
    classes = (rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_name", "n_shingles")
               .agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("first")))
    classes = materialize(spark, classes.select("set_name", "n_shingles", "first.*"), "classes")
    links, grouped = None, classes.withColumn("component", F.col("doc_id"))
    for orders, reach in PASSES:
        near = _near_pairs(spark, grouped, orders, reach, percent)
        found = _links(spark, docs, near.filter("b is not null"), words, percent)
        links = links.unionAll(found) if links else found
        grouped = _grouped(spark, classes, links)
    crowded = near.filter("b is null").select(F.col("a").alias("doc_id"))
    crowded = materialize(spark, grouped.join(crowded, "doc_id", "left_semi").select("doc_id", "component", "n_shingles", "sketch"), "crowded")
    pairs = materialize(spark, _crowded_pairs(spark, docs, crowded, words, percent), "crowded-pairs")
    grouped = _grouped(spark, classes, links.unionAll(_links(spark, docs, pairs, words, percent)))
    classes = grouped.select("set_name", "n_shingles", F.col("component").alias("component_id"))
    result = rows.select("doc_id", "n_shingles", "set_name").join(classes, ["set_name", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"), words=2)
