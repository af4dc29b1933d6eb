"""Groups of rows that fit in one task, and those that don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, functions as F

# Rows that a task may hold at once. A meter reading every half hour of daylight reaches this after sixty years.
GROUP_ROWS = 250_000


def large_groups(rows: DataFrame, group: str) -> list:
    """Groups with more than GROUP_ROWS rows. They are few: each holds as many rows as a task at least."""
    sizes = rows.groupBy(group).count().filter(F.col("count") > GROUP_ROWS)
    return sorted(r[0] for r in sizes.select(group).collect())


def fitted_by(rows: DataFrame, *keys: str) -> GroupedData:
    """Groups rows for functions that take long for the size of their input, such as fits of models.

    Adaptive execution joins small partitions until they hold enough bytes, which
    leaves such work to a few tasks. A number of partitions that is asked for stays.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys).groupBy(*keys)
