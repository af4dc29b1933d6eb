"""Document fingerprints from the content words that follow common words.

Running text is full of articles, prepositions and auxiliaries, while menus,
headers and other boilerplate hardly have any. Each such common word anchors a
signature: the chain of up to CHAIN content words after it. Symbols that stand
alone, such as the bars of a table, anchor signatures too. The set of a
text's signatures is its fingerprint, and two texts are as alike as their sets
overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from helioframe.llm.tables import join_small, read_table
from helioframe.session import materialize

CHAIN = 3
#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les pas pour que qui sur un une "
    "al con del el las los no para por se su una y"
).split()
_BY_LETTER = {word[0]: [w[1:] for w in sorted({*ANCHORS}, reverse=True) if w[0] == word[0]] for word in ANCHORS}
_ANCHOR = rf"(?<!\S)(?:{'|'.join(f'{a}(?:{"|".join(rest)})' for a, rest in _BY_LETTER.items())}|(?=[^\s\p{{L}}\p{{N}}]))[^\s\p{{L}}\p{{N}}]*+(?:\s++|$)"
_BUCKET_IDS = 2_048


def signatures(value: Column) -> Column:
    """Sorted distinct signatures of a text, as 32-bit hashes.

    A text without any chain after a common word is one signature as a whole;
    the empty text has none.
    """
    def chains(parts: Column) -> Column:
        found = F.transform(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(2))),
                            lambda part: F.rtrim(F.substring_index(part, " ", CHAIN)))
        return F.filter(found, lambda chain: chain != "")

    def names(found: Column) -> Column:
        found = F.when(F.size(found) > 0, found).when(value != "", F.array(value)).otherwise(F.array().cast("array<string>"))
        return F.array_sort(F.array_distinct(F.transform(found, lambda chain: F.hash(chain))))
    return _once(_once(F.split(F.lower(value), _ANCHOR), chains), names)


def _once(value: Column, use) -> Column:
    """Evaluates ``value`` once for an expression that refers to it several times."""
    return F.transform(F.array(value), use)[0]


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    common = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)


def as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(spark: SparkSession, docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next``: a struct of ``columns`` of the row with the next lower doc_id; after the lowest, the highest.

    Ids are ordered within ranges, and the first row of each range is joined to
    the range above it, so no task orders the whole table. Rows that share an id
    follow each other; rows without an id come last.
    """
    bucket = F.coalesce(F.floor(F.col("doc_id") / _BUCKET_IDS), F.lit(-1 << 62))
    docs = docs.withColumn("bucket", bucket)
    heads = docs.groupBy("bucket").agg(F.coalesce(F.max("doc_id"), F.lit(-1)).alias("doc_id"))
    order = W.orderBy(F.desc("bucket"))
    above = F.coalesce(F.lag("bucket").over(order), F.first("last").over(order))
    heads = heads.withColumn("last", F.min("bucket").over(W.partitionBy(F.lit(0))))
    heads = materialize(spark, heads.select("doc_id", above.alias("above"), F.lit(True).alias("head")), "range-heads")
    first = join_small(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))), heads, "doc_id", "inner")
    first = first.groupBy(F.col("above").alias("bucket")).agg(F.first(F.struct(*columns)).alias("first"))
    own = F.lead(F.struct(*columns)).over(W.partitionBy("bucket").orderBy(F.desc("doc_id")))
    return (docs.withColumn("own", own).join(first, "bucket", "left")
            .withColumn("next", F.coalesce("own", "first")).drop("own", "first", "bucket"))


def fingerprint_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, and how alike they are.

    The edited copy has its last third (rounded down, in code points) replaced by
    the start of the next document, by descending doc_id. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness to the edited copy and to the next document). Null texts count as
    empty; a single document follows itself.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(spark, docs.withColumn("signatures", signatures(F.col("text"))), ["text", "signatures"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next.text", F.lit(1), cut))
    docs = docs.select("doc_id", size.cast("long").alias("n_chars"), "signatures", "next.signatures", edited.alias("edited")).toDF(
        "doc_id", "n_chars", "own", "following", "edited")
    docs = docs.select("doc_id", "n_chars", "own", "following", F.sha2("edited", 256).alias("edited_sha256"),
                       signatures(F.col("edited")).alias("changed"))
    return docs.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they bear an edit to its last third."""
    return fingerprint_edits(spark, read_table(spark, folder, "documents"))
