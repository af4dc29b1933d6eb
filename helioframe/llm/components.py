"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.session import materialize


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Component of every node of an undirected link table (a, b).

    Returns one row (node, component) per linked node; the component is its
    smallest node. In each round every node moves to the neighbour of lowest
    random rank (or stays), which shrinks the graph by a constant factor
    whatever its shape; the moves are then followed back. A node with very many
    links costs no more than its links: minima are combined before the shuffle.
    """
    links = links.select("a", "b").filter("a <> b")
    links = materialize(spark, links.unionAll(links.select("b", "a")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        rank = F.xxhash64("b", F.lit(len(moves)))
        least = links.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("least"))
        own = F.struct(F.xxhash64("a", F.lit(len(moves))).alias("rank"), F.col("a").alias("b"))
        moves.append(materialize(spark, least.select("a", F.least("least", own)["b"].alias("to")), "moves"))
        left, right = moves[-1].withColumnRenamed("to", "a_to"), moves[-1].toDF("b", "b_to")
        links = materialize(spark, links.join(left, "a").join(right, "b").filter("a_to <> b_to")
                            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = moves.pop().toDF("node", "root")
    while moves:
        step = moves.pop().toDF("node", "to")
        ends = step.join(ends.toDF("to", "root"), "to", "left").select("node", F.coalesce("root", "to").alias("root"))
        ends = materialize(spark, ends, "roots")
    least = ends.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(spark, ends.join(least, "root").select("node", "component"), "components")
