"""Cleaning of a document corpus for language-model training, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet and hands it to the next stage. All stages but the last
keep the columns doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.llm.lines import remove_repeated_lines
from helioframe.llm.near_duplicates import near_duplicate_groups
from helioframe.llm.packing import pack_documents
from helioframe.llm.personal_data import find_personal_data, redacted, train_personal_data
from helioframe.llm.tables import read_table
from helioframe.llm.toxicity import score_toxicity, train_toxicity
from helioframe.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, trained on the folder's labels, finds toxic."""
    model = train_toxicity(spark, docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes line blocks that an earlier document holds, and documents of which nothing is left."""
    cut = remove_repeated_lines(spark, docs).filter("lines.n_removed = 0 or lines.n_removed < lines.n_lines")
    return _with_text(cut, F.col("lines.kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    dropped = near_duplicate_groups(spark, docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    found = find_personal_data(docs, train_personal_data(spark, docs))
    return _with_text(found, redacted(F.col("text"), F.col("found")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
