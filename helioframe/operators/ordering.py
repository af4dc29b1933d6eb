"""Positions inside a time series, computed without one task per series.

A series is one meter's readings ordered by reading time, then reading id.
A plain window over the whole series would send every row of a meter to one
task; a meter holding a third of the table would then hold up the job.
Instead rows are numbered inside (series, day) blocks, the small per-block
count table is prefix-summed, and the offsets are joined back. Shifts and
gap filling then work on positions with equi-joins and per-block windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("meter_id",)
ORDER = ("ts", "reading_id")


def _block(ts: str = "ts"):
    """The row's day; rows whose date parts form no valid time share a block after all others."""
    return F.coalesce(F.to_date(F.col(ts)), F.lit("9999-12-31").cast("date"))


def series_positions(df: DataFrame, series: Sequence[str] = SERIES, order: Sequence[str] = ORDER,
                     pos: str = "pos", size: str = "series_n") -> DataFrame:
    """Adds the 1-based position of each row in its series and the series size."""
    series = list(series)
    in_block = Window.partitionBy(*series, "_blk").orderBy(*order)
    numbered = (df.withColumn("_blk", _block(order[0]))
                  .withColumn("_r", F.row_number().over(in_block)))
    counts = numbered.groupBy(*series, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    before = (Window.partitionBy(*series).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts
               .withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
               .withColumn(size, F.sum("_c").over(Window.partitionBy(*series)))
               .drop("_c"))
    # Both sides are dealt out and sorted by block already. Without the hint Spark may send all rows to
    # every task by way of its driver, as it takes their size from the compressed file.
    return (numbered.join(offsets.hint("merge"), [*series, "_blk"])
            .withColumn(pos, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_off", "_r", "_blk"))


def shift(df: DataFrame, value: str, offsets: Sequence[int], series: Sequence[str] = SERIES,
          pos: str = "pos", name: str = "{value}_lag{n}") -> DataFrame:
    """Adds ``value`` from the row ``n`` positions earlier, for each n in offsets.

    The rows are copied forward by each offset and matched on (series,
    position): one shuffle of a narrow table, no whole-series task.
    """
    series = list(series)
    offsets = list(offsets)
    moved = (df.select(*series, pos, value)
               .withColumn("_n", F.explode(F.array(*[F.lit(n) for n in offsets])))
               .withColumn(pos, F.col(pos) + F.col("_n")))
    wide = moved.groupBy(*series, pos).agg(*[
        F.max(F.when(F.col("_n") == n, F.col(value))).alias(name.format(value=value, n=n))
        for n in offsets])
    return df.join(wide, [*series, pos], "left")


def interpolate_by_position(df: DataFrame, value: str, series: Sequence[str] = SERIES,
                            order: Sequence[str] = ORDER, pos: str = "pos",
                            filled: str | None = None, flag: str | None = None) -> DataFrame:
    """Fills NULLs of ``value`` linearly in position between the nearest known values.

    Leading gaps take the first known value and trailing gaps the last; a
    series with no known value stays NULL. Neighbours are found inside each
    (series, day) block with windows, and across blocks from a per-block
    summary of first and last known values, so no task holds a series.
    ``df`` must carry positions from :func:`series_positions`.
    """
    series = list(series)
    filled = filled or value
    v = F.col(value)
    known = F.when(v.isNotNull(), F.struct(F.col(pos).alias("p"), v.alias("v")))
    blk = Window.partitionBy(*series, "_blk").orderBy(*order)
    with_blk = (df.withColumn("_blk", _block(order[0]))
                  .withColumn("_known", known)
                  .withColumn("_prev_in", F.last("_known", ignorenulls=True).over(
                      blk.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("_next_in", F.first("_known", ignorenulls=True).over(
                      blk.rowsBetween(0, Window.unboundedFollowing))))
    edges = with_blk.groupBy(*series, "_blk").agg(
        F.min("_known").alias("_first_k"), F.max("_known").alias("_last_k"))
    across = Window.partitionBy(*series).orderBy("_blk")
    edges = (edges
             .withColumn("_prev_out", F.last("_last_k", ignorenulls=True).over(
                 across.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_next_out", F.first("_first_k", ignorenulls=True).over(
                 across.rowsBetween(1, Window.unboundedFollowing)))
             .select(*series, "_blk", "_prev_out", "_next_out"))
    out = with_blk.join(edges, [*series, "_blk"])
    a = F.coalesce(F.col("_prev_in"), F.col("_prev_out"))
    b = F.coalesce(F.col("_next_in"), F.col("_next_out"))
    p = F.col(pos).cast("double")
    line = a["v"] + (b["v"] - a["v"]) * (p - a["p"]) / (b["p"] - a["p"]).cast("double")
    fill = (F.when(v.isNotNull(), v)
             .when(a.isNotNull() & b.isNotNull(), line)
             .when(a.isNotNull(), a["v"])
             .when(b.isNotNull(), b["v"]))
    cols = {filled: fill}
    if flag:
        cols[flag] = v.isNull() & fill.isNotNull()
    return (out.withColumns(cols)
            .drop("_blk", "_known", "_prev_in", "_next_in", "_prev_out", "_next_out"))
