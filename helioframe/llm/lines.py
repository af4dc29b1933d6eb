"""Removal of blocks of lines that the corpus already holds.

A block of two or more lines stands earlier in the corpus exactly when each two
neighbouring lines of it do. So every two neighbouring lines are named by a rolling
hash, names are grouped across documents, and those that occur more than once are
compared by their bytes. Blocks of any length are found whole, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.llm import text
from helioframe.llm.tables import join_small, read_table, ready_workers
from helioframe.session import materialize


def _pair_rows(with_text: bool):
    """One row for every two neighbouring lines of a text; empty lines do not count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch):
                found = text.pieces(part.column("text"), b"\n")
                inside = np.ones(len(found.names) + 1, bool)
                inside[found.first] = False
                start = np.flatnonzero(inside[1:len(found.names)])
                row = np.searchsorted(found.first, start, "right") - 1
                names = text.Sequence(found.names).names(start, start + 2)
                columns = [pa.array(names.view("i8"))]
                if with_text:
                    data, owner = text.buffer_of(part.column("text"))[0], pa.array(row)
                    # Each line reaches to the next one, so what is cut off are line ends.
                    ends = pa.array(np.append(found.start, len(data)), "i8")
                    lines = pa.LargeStringArray.from_buffers(len(found.names), ends.buffers()[1], pa.py_buffer(data))
                    lines = pc.utf8_rtrim(lines, "\n")
                    pairs = pc.binary_join_element_wise(lines.take(pa.array(start)), lines.take(pa.array(start + 1)), pa.scalar("\n", pa.large_string()))
                    columns += [part.column("doc_id").take(owner), part.column("text_key").take(owner),
                                pa.array(start - found.first[row]), pairs.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "text_key", "line", "pair"][:len(columns)])
    return run


def repeated_pairs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Two neighbouring lines that stand earlier in the corpus too: one row (doc_id, text_key, pairs) per text.

    ``pairs`` lists the first line of each. The first occurrence, by doc_id,
    text_key and line, is not listed, nor is one that overlaps it.
    """
    ready_workers(spark)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").filter("doc_id is not null and text is not null")
    names = docs.select("text").mapInArrow(_pair_rows(False), "name long").groupBy("name").count().filter("count > 1").select("name")
    names = materialize(spark, names, "repeated-names")
    schema = "name long, doc_id long, text_key long, line long, pair string"
    pairs = materialize(spark, join_small(docs.mapInArrow(_pair_rows(True), schema), names, "name", "inner"), "repeated-pairs")
    # Grouping by the lines themselves compares their bytes, so equal names alone remove nothing.
    first = pairs.groupBy("name", "pair").agg(F.min(F.struct("doc_id", "text_key", "line")).alias("first")).select("name", "first.*")
    # In a run of equal lines the next pair has the same name and shares a line with the first.
    first = materialize(spark, first.withColumn("line", F.explode(F.array("line", F.col("line") + 1))), "first-pairs")
    copies = join_small(pairs.drop("pair"), first, ["doc_id", "text_key", "line", "name"], "left_anti")
    return materialize(spark, copies.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("pairs")), "repeated-lines")


def _cut(texts: pd.Series, pairs: pd.Series) -> pd.DataFrame:
    rows = []
    for value, starts in zip(texts, pairs):
        found = [k for k, line in enumerate(value.split("\n")) if line] if value else []
        if starts is None or not found:
            rows.append((value, len(found), 0))
            continue
        lines, gone = value.split("\n"), np.zeros(len(found), bool)
        gone[starts] = gone[starts + 1] = True
        dropped = {found[k] for k in np.flatnonzero(gone)}
        rows.append(("\n".join(line for k, line in enumerate(lines) if k not in dropped), len(found), len(dropped)))
    return pd.DataFrame(rows, columns=["kept", "n_lines", "n_removed"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Takes every block of two or more lines out of the corpus but where it stands first.

    Returns all rows and columns of ``docs`` with a struct ``lines``: kept (the
    text that is left), n_lines (not empty) and n_removed. Texts without
    repeats, null and empty ones included, stay as they are. Rows that repeat an
    id and a text are cut alike; rows without an id are left alone.
    """
    pairs = repeated_pairs(spark, docs).toDF("doc_id", "repeated_text", "repeated_pairs")
    rows = join_small(docs.withColumn("repeated_text", F.xxhash64("text")), pairs, ["doc_id", "repeated_text"], width=4)
    cut = F.pandas_udf(_cut, "kept string, n_lines long, n_removed long")
    return rows.withColumn("lines", cut("text", "repeated_pairs")).drop("repeated_text", "repeated_pairs")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without line blocks seen before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(spark, docs).select("doc_id", "lines.n_lines", "lines.n_removed", F.col("lines.kept").alias("text"))
