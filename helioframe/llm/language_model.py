"""Perplexity of texts under a class-based n-gram model, learned from the corpus itself.

Words fall into classes by the company they keep. The commonest words are exchanged
between classes until the classes explain best which word follows which; every
other frequent word then joins the class that explains its neighbours best. What
is left, words seen a few times or never, forms a class of its own. A word's
probability is that of its class after the classes of the two words before it,
times its share of the class.

Spark counts; the driver holds tables of fixed size only: CORE_WORDS squared counts
of neighbours, CLASSES cubed counts of classes, and at most KNOWN_WORDS words. Rarer
words, however many there are, stay in Spark and are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from helioframe.llm import text
from helioframe.llm.counting import common_keys, count_keys, places_of
from helioframe.llm.tables import read_table, ready_workers
from helioframe.session import materialize

CLASSES = 64
CORE_WORDS = 2048
KNOWN_WORDS = 1 << 20
RARE_BELOW = 4
ROUNDS = 12
_END, _RARE = 0, 1
_END_NAME = np.uint64(1)


def _word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts, each text followed by its end, and the places where texts begin."""
    found = text.pieces(texts, lower=True)
    return np.insert(found.names, found.first[1:], _END_NAME), found.first + np.arange(len(found.first))


@dataclass
class Words:
    """The frequent words: number k + 2 is the k-th of them by count. 0 is the end of a text, 1 any other word."""

    names: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Words:
        ends = counts.filter(F.col("key") == int(_END_NAME)).first()
        words = counts.filter(F.col("key") != int(_END_NAME))
        found = common_keys(words, KNOWN_WORDS, RARE_BELOW)
        names, n = np.asarray(found["key"]), np.asarray(found["n"])
        order = np.lexsort((names, -n))
        by_name = np.argsort(names[order])
        return cls(names[order][by_name], by_name + 2, np.concatenate([[ends["n"] if ends else 0, 0], n[order]]))

    def number(self, names: np.ndarray) -> np.ndarray:
        names = names.view("i8")
        at = places_of(self.names, names)
        out = np.append(self.numbers, _RARE).astype("i4")[at]
        out[names == int(_END_NAME)] = _END
        return out


def _numbered(words):
    """Replaces texts by the numbers of their words, and keeps the names of those without a number of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                names, first = _word_names(part.column("text"))
                numbers = words.value.number(names)
                rare = numbers == _RARE
                ends = np.append(0, np.cumsum(rare))[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()), part.column("doc_id"),
                     part.column("learn"), pa.ListArray.from_arrays(pa.array(ends, "i4"), pa.array(names[rare].view("i8")))],
                    ["numbers", "doc_id", "learn", "rare"])
    return run


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts of a batch, and the places where texts begin."""
    data, offsets = text.buffer_of(column.cast(pa.large_binary()).view(pa.large_string()))
    return data.view("i4"), offsets // 4


def _earlier(values: np.ndarray, first: np.ndarray, steps: int) -> np.ndarray:
    """The value so many places before, or the end of a text where the text has just begun."""
    out = np.full(len(values), _END, values.dtype)
    out[steps:] = values[:-steps]
    for k in range(steps):
        out[np.minimum(first[:-1] + k, first[1:] - 1)] = _END
    return out


def _core_pairs(part: pa.RecordBatch) -> np.ndarray:
    numbers, first = _sequences(part.column("numbers"))
    core = np.where(numbers < CORE_WORDS, numbers, _RARE).astype("i8")
    return _earlier(core, first, 1) * CORE_WORDS + core


def _neighbour_classes(classes):
    """For every frequent word outside the core, the classes before and after each of its places."""
    def keys(part: pa.RecordBatch) -> np.ndarray:
        numbers, first = _sequences(part.column("numbers"))
        own = classes.value[np.where(numbers < CORE_WORDS, numbers, _RARE)].astype("i8")
        after = np.append(own[1:], _END)
        word = numbers >= CORE_WORDS
        place = numbers[word].astype("i8") * 2 * CLASSES
        return np.concatenate([place + after[word], place + CLASSES + _earlier(own, first, 1)[word]])
    return keys


def _class_triples(classes):
    def keys(part: pa.RecordBatch) -> np.ndarray:
        numbers, first = _sequences(part.column("numbers"))
        own = classes.value[numbers].astype("i8")
        return (_earlier(own, first, 2) * CLASSES + _earlier(own, first, 1)) * CLASSES + own
    return keys


def best_classes(after: np.ndarray, before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word raises the likelihood of its neighbours most.

    ``after`` and ``before`` hold, per word, how often each class follows and
    precedes it; ``table`` how often each class follows each.
    """
    pairs = np.log(table + 0.1)
    gains = after @ pairs.T + before @ pairs
    gains -= after.sum(1)[:, None] * (np.log(table.sum(1) + 1) + np.log(table.sum(0) + 1))
    gains[:, [_END, _RARE]] = -np.inf
    return gains.argmax(1)


def exchange(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of words of which ``pairs`` tells how often each follows each, and the same table of classes.

    In every round half of the words may change to a better class, so that
    neighbours don't swap places for ever.
    """
    own = np.arange(len(pairs)) % (CLASSES - 2) + 2
    own[:2] = _END, _RARE
    for turn in range(ROUNDS + 1):
        member = np.eye(CLASSES)[own]
        after, before = pairs @ member, pairs.T @ member
        table = member.T @ after
        if turn < ROUNDS:
            free = np.arange(2 + turn % 2, len(own), 2)
            own[free] = best_classes(after[free], before[free], table)
    return own, table


def _placed(table):
    """Picks the class of each word from its sorted rows; a word's rows may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, "i8"), np.zeros(0, "i8")

        def done(keys, counts):
            words, place = np.unique(keys // (2 * CLASSES), return_inverse=True)
            seen = np.bincount(place * 2 * CLASSES + keys % (2 * CLASSES), counts, len(words) * 2 * CLASSES).reshape(-1, 2, CLASSES)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(best_classes(seen[:, 0], seen[:, 1], table.value))], ["word", "class"])

        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch.column("key"))])
            counts = np.concatenate([counts, np.asarray(batch.column("n"))])
            if len(keys):
                cut = np.searchsorted(keys, keys[-1] // (2 * CLASSES) * 2 * CLASSES)
                if cut:
                    yield done(keys[:cut], counts[:cut])
                keys, counts = keys[cut:], counts[cut:]
        if len(keys):
            yield done(keys, counts)
    return run


def _table(counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    found = counts.toArrow()
    out = np.zeros(int(np.prod(shape)))
    out[np.asarray(found["key"])] = np.asarray(found["n"])
    return out.reshape(shape)


def class_probabilities(triples: np.ndarray, used: np.ndarray) -> np.ndarray:
    """log10 probability of every class after every two classes.

    What was counted after two classes is eked out by what was counted after the
    last of them, and that by the classes' own shares, in proportion to the number
    of different classes seen there (Witten and Bell). Classes that hold no word
    (``used`` is false) get none.
    """
    singles = triples.sum((0, 1)) + 0.5 * used
    lower = singles / singles.sum()
    for counts in (triples.sum(0), triples):
        kinds = np.maximum((counts > 0).sum(-1, keepdims=True), 1)
        lower = (counts + kinds * lower) / (counts.sum(-1, keepdims=True) + kinds)
    return np.log10(np.maximum(lower, 1e-300))


@dataclass
class ClassModel:
    classes: np.ndarray
    chances: np.ndarray
    in_class: np.ndarray
    in_all: np.ndarray


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for part in text.slices(batch, "numbers"):
                numbers, first = _sequences(part.column("numbers"))
                if not part.num_rows:
                    continue
                kind = own.classes[numbers].astype("i8")
                chance = own.chances[_earlier(kind, first, 2), _earlier(kind, first, 1), kind] + own.in_class[numbers]
                sums = [np.add.reduceat(v, first[:-1]) for v in (chance, own.in_all[numbers], (numbers != _RARE).astype("i8"))]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in ("row", "doc_id", "learn")), pa.array(np.diff(first)), *map(pa.array, sums)],
                                                 ["row", "doc_id", "learn", "n_tokens", "score", "base_score", "n_known"])
    return run


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """log10 probability of every text, under the class model and under plain word frequencies.

    Both learn from the rows where ``learn`` is true. Tokens are a text's words, A to Z
    lower-cased, and one end; null and empty texts are that end alone. Returns one
    row per input row: doc_id, learn, n_tokens, n_known (tokens seen while learning),
    train_tokens, base_score (every token by its own frequency) and score. Either
    divided by -n_tokens is the log10 perplexity. Repeated ids are scored row by
    row; where nothing is learned, all words are equally unknown.
    """
    ready_workers(spark)
    docs = docs.select("text", "doc_id", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = materialize(spark, count_keys(docs.filter("learn").select("text"), lambda part: _word_names(part.column("text"))[0]), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = Words.of(counts)
    send = spark.sparkContext.broadcast
    numbered = docs.mapInArrow(_numbered(send(words)), "numbers binary, doc_id long, learn boolean, rare array<long>")
    numbered = materialize(spark, numbered.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    learned = numbered.filter("learn").select("numbers")

    size = min(CORE_WORDS, len(words.counts))
    core, table = exchange(_table(count_keys(learned, _core_pairs), (CORE_WORDS, CORE_WORDS))[:size, :size])
    classes = np.full(len(words.counts), _RARE, "u1")
    classes[:size] = core
    if len(classes) > size:
        seen = count_keys(learned, _neighbour_classes(send(core)))
        seen = seen.repartition(F.shiftright("key", 7)).sortWithinPartitions("key")
        placed = seen.mapInArrow(_placed(send(table)), "word long, class long").toArrow()
        classes[np.asarray(placed["word"])] = np.asarray(placed["class"])

    # Words without a number share their class's probability by their own counts, and one unseen word counts as half.
    rare_total, rare_kinds = total - words.counts.sum(), kinds - np.count_nonzero(words.counts)
    in_class = np.log10(np.maximum(words.counts, 1) / np.maximum(np.bincount(classes, words.counts, CLASSES)[classes], 1))
    in_class[_RARE] = -np.log10(rare_total + 0.5 * (rare_kinds + 1))
    in_all = np.log10(words.counts + 0.5)
    in_all[_RARE] = 0
    triples = _table(count_keys(learned, _class_triples(send(classes))), (CLASSES,) * 3)
    model = ClassModel(classes, class_probabilities(triples, np.bincount(classes, minlength=CLASSES) > 0),
                       in_class, in_all - np.log10(total + 0.5 * (kinds + 1)))
    scores = numbered.drop("rare").mapInArrow(
        _scored(send(model)), "row long, doc_id long, learn boolean, n_tokens long, score double, base_score double, n_known long")

    rare = numbered.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    unseen_end = F.lit(0 if words.counts[_END] else 1)
    return scores.join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("n_known") - unseen_end + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has not seen every fifth of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(spark, read_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")
