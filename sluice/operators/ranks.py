"""Exact order statistics of a column, however many rows and values it has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """The values at these places, from 1, when ``column`` is sorted ascending; None beyond its end.

    Rows are first counted by value.  The counts are dealt over ranges of
    values and checkpointed, which pins the ranges; each range then only needs
    the number of rows before it.  No task sees more than its own range, and
    one number per range and the result reach the driver.  NULLs are left out.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranged = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = dict(ranged.groupBy("range").agg(F.sum("rows")).collect())
    before, total = [], 0
    for part in sorted(sizes):
        before.append((part, total))
        total += sizes[part]
    offsets = df.sparkSession.createDataFrame(before, "range int, before long")
    so_far = F.sum("rows").over(Window.partitionBy("range").orderBy("value")) + F.col("before")
    reached = ranged.join(offsets, "range").withColumn("so_far", so_far)
    return list(reached.agg(*[F.min(F.when(F.col("so_far") >= rank, F.col("value"))) for rank in ranks]).first())
