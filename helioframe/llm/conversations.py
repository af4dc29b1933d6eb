"""Prefix trie of conversations: which turns they share, and what sharing saves.

The trie is peeled from the deepest level that conversations share. At every level those that
end there meet the nodes that survive from the level below with their last turn
stripped; both are grouped by the turns that are left. This one grouping finds the
level's nodes and adds up what their subtrees hold.

A prefix is known by 128 bits combined from its turns, so no level handles texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from helioframe.llm.tables import read_table, ready_workers
from helioframe.session import materialize, run_folder

_PREFIX = ["x", "y"]
_NO_TURNS = hashlib.sha256(b"").hexdigest()
_RUN_IDS = 1 << 14


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation in order, without their texts: conv_id, place (from 1), a, b and words.

    Turns come in the order of their number, null first. Turns that share a number
    come in the order of role and text (told by the first 64 characters, then by a
    hash). ``a`` and ``b`` are hashes of role and text, where null counts as empty.
    Rows without a conversation are left out.
    """
    role, value = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(value, 1, 64).alias("start"), F.xxhash64(role, value).alias("a"),
        F.xxhash64(value, role, F.lit(1)).alias("b"), F.regexp_count(value, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "a", "b")
    return turns.select("conv_id", F.row_number().over(order).alias("place"), "a", "b", "words")


def with_openings(turns: DataFrame, family: int = 20, longest: int = 4) -> DataFrame:
    """Gives every conversation the opening of the first one of its family.

    A family is ``family`` consecutive ids. Conversation c takes crc32(c) mod ``longest``
    turns from the family's first conversation (fewer where it has fewer, none where
    it is absent) in place of as many of its own. Returns the turns of all
    conversations, and one row of place 0 for each, so that none is lost without turns.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % longest
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    own = turns.filter(F.col("place") > taken).select("conv_id", F.lit(1).alias("part"), "place", "a", "b", "words")
    everyone = turns.filter("place = 1").select("conv_id", taken.alias("taken"), first.alias("first"))
    openings = turns.filter((F.col("place") < longest) & (F.col("conv_id") == first)).withColumnRenamed("conv_id", "first")
    openings = everyone.join(openings, "first").filter("place <= taken").select("conv_id", F.lit(0).alias("part"), "place", "a", "b", "words")
    roots = everyone.select("conv_id", F.lit(-1).alias("part"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("a"),
                            F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("words"))
    order = W.partitionBy("conv_id").orderBy("part", "place")
    return roots.unionAll(openings).unionAll(own).select("conv_id", (F.row_number().over(order) - 1).alias("place"), "a", "b", "words")


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring ids of one prefix into runs of bounded length."""
    for batch in batches:
        x, y, ids = (np.asarray(batch.column(n)) for n in (*_PREFIX, "conv_id"))
        if len(x):
            new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
            since = np.arange(len(x)) - np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
            cuts = np.flatnonzero(since % _RUN_IDS == 0)
            runs = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(x)])]
            yield pa.RecordBatch.from_arrays([pa.array(v[cuts]) for v in (x, y, ids)] + [pa.array(runs)], [*_PREFIX, "least", "ids"])


def _run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the runs of each prefix, which come one after the other and may span batches."""
    name, digest = None, None

    def done(found):
        x, y, digests = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(x, "i8"), pa.array(y, "i8"), pa.array(digests)], [*_PREFIX, "ends_sha256"])

    for batch in batches:
        found = []
        for x, y, ids in zip(*(batch.column(n).to_pylist() for n in (*_PREFIX, "ids"))):
            if (x, y) == name:
                digest.update(b",")
            else:
                if name:
                    found.append((*name, digest.hexdigest()))
                name, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        if found:
            yield done(found)
    if name:
        yield done([(*name, digest.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each prefix, joined by commas.

    Ids are sorted across tasks and joined in runs there, so that a prefix at which
    very many conversations end costs its last task a few rows.
    """
    runs = ends.repartitionByRange(*_PREFIX, "conv_id").sortWithinPartitions(*_PREFIX, "conv_id")
    runs = runs.mapInArrow(_id_runs, "x long, y long, least long, ids string")
    runs = runs.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "least")
    return runs.mapInArrow(_run_digests, "x long, y long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Nodes of the trie of all conversations' prefixes.

    ``turns`` has one row per turn (conv_id, place from 1, a, b, words) and one of place 0
    per conversation. Returns per node: conv_id (the smallest conversation that starts
    so), depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves
    (childless nodes in its subtree), saved_tokens (words that need not be stored or
    computed again, over the subtree) and ends_sha256 of the conversations that end
    here. There is one round for every turn that conversations share. No
    conversations give no nodes.
    """
    ready_workers(spark)
    order = W.partitionBy("conv_id").orderBy("place")
    name = [F.xxhash64("a", "b", "place").alias("hx"), F.xxhash64("b", "place", "a").alias("hy")]
    turns = turns.select("*", *name).select(
        "conv_id", F.col("place").alias("depth"), "words", "hx", "hy", F.lead("place").over(order).isNull().alias("last"),
        *(F.expr(f"bit_xor(h{c}) over (partition by conv_id order by place)").alias(c) for c in _PREFIX))
    turns = materialize(spark, turns.sortWithinPartitions("depth"), "conversation-prefixes")
    if turns.isEmpty():
        return spark.createDataFrame([], NODES)
    parent = [F.col(c).bitwiseXOR(F.col(f"h{c}")).alias(f"parent_{c}") for c in _PREFIX]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    # Beyond the deepest shared turn each conversation is alone, and its nodes need no merging.
    shared = turns.groupBy(*_PREFIX).agg(F.count("*").alias("n"), F.any_value("depth").alias("depth")).filter("n > 1")
    deepest = shared.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    folder = run_folder(spark, "conversation-trie")
    paths = [f"{folder}/alone"]
    turns.filter(F.col("depth") > deepest).select(
        *_PREFIX, *parent, "conv_id", "depth", one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens")).write.parquet(paths[0])
    below = turns.filter((F.col("depth") == deepest) & ~F.col("last")).select(
        "conv_id", one.alias("n_convs"), one.alias("n_leaves"), none.alias("saved_tokens"))

    for depth in range(deepest, -1, -1):
        here = turns.filter(F.col("depth") == depth).join(below, "conv_id", "left").filter("last or n_convs is not null")
        nodes = here.select("*", *parent).groupBy(*_PREFIX).agg(
            *(F.any_value(f"parent_{c}").alias(f"parent_{c}") for c in _PREFIX), F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"),
            F.sum(F.coalesce("n_convs", one)).alias("n_convs"), F.count("n_convs").alias("n_children"), F.coalesce(F.sum("n_leaves"), one).alias("n_leaves"),
            F.coalesce(F.sum("saved_tokens"), none).alias("saved_tokens"), F.any_value("words").alias("words"))
        paths.append(f"{folder}/{depth}")
        nodes.withColumn("saved_tokens", F.expr("saved_tokens + (n_convs - 1) * words")).drop("words").write.parquet(paths[-1])
        below = spark.read.schema(_SURVIVING).parquet(paths[-1])

    nodes = spark.read.parquet(*paths)
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    ends = end_digests(turns.filter("last").select(*_PREFIX, "conv_id"))
    nodes = nodes.join(parents, ["parent_x", "parent_y"], "left").join(ends, _PREFIX, "left")
    return nodes.withColumns({"ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_TURNS)), "depth": F.col("depth").cast("long")}).select(
        *(column.split()[0] for column in NODES.split(", ")))


_SURVIVING = "conv_id long, n_convs long, n_leaves long, saved_tokens long"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix trie of all conversations, where families of twenty begin with turns of their first one."""
    turns = materialize(spark, conversation_turns(read_table(spark, folder, "conversations")), "conversation-turns")
    return prefix_trie(spark, with_openings(turns))
