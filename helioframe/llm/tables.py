"""Joins and table steps shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from helioframe.session import ship_package

BROADCAST_ROWS = 400_000
BATCH_BYTES = 4 << 20


def ready_workers(spark: SparkSession) -> None:
    """Lets Python workers import this package, and hands them texts in batches of bounded size.

    Batches are otherwise cut by rows alone, and some texts are very long.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def join_small(rows: DataFrame, side: DataFrame, key: str | list[str], how: str = "left", width: int = 1) -> DataFrame:
    """Joins a stored table whose size follows the data, sparing ``rows`` a shuffle while it may.

    ``side`` is counted first (it must be cheap to count). Up to
    BROADCAST_ROWS / ``width`` rows it is broadcast; beyond that both sides are
    shuffled by the key, with the same result.
    """
    if side.count() * width <= BROADCAST_ROWS:
        side = F.broadcast(side)
    else:
        side = side.hint("merge")
    return rows.join(side, key, how)
