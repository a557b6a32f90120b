"""Gap-free surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead, rows are range-partitioned on the full sort order and
sorted within each range.  A row's position inside its range comes from
``monotonically_increasing_id`` (which counts rows per partition in
iteration order), and a reliable checkpoint pins ranges and positions:
range bounds are sampled, so an unpinned plan could place a row
elsewhere on re-evaluation.  Each range then counts its rows, a running
total over that small table gives its offset, and a row's key is its
range offset plus its position.  Keys are exactly 1..N under any
partitioning; only the per-range counts (one number per range) are
aggregated a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gap_free_key_counted(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    n_buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``out``: 1..N in ``order`` (sort-order Columns), as ``bigint``; also return N.

    ``order`` should cover every column so that ties are broken the same
    way on every run.  One row count per range reaches the driver (at most
    ``n_buckets`` numbers), which gives the offsets and N without another
    pass over the rows.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = F.spark_partition_id()
    # Range bounds are sampled from the input before it is written, so keep
    # the input for that one pass instead of computing its joins twice.
    # Losing an executor only recomputes the lost blocks.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            kept.repartitionByRange(n_buckets, *order)
            .sortWithinPartitions(*order)
            .withColumn("_bucket", part)
            .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
            .checkpoint(eager=True)
        )
    finally:
        kept.unpersist()
    sizes = sorted(
        (r["_bucket"], r["_rows"])
        for r in ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).collect()
    )
    offsets, total = [], 0
    for bucket, rows in sizes:
        offsets.append((bucket, total))
        total += rows
    table = spark.createDataFrame(offsets, "_bucket int, _offset long")
    # One row per range: the broadcast is bounded by n_buckets, not by the data.
    keyed = (
        ranged.join(F.broadcast(table), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )
    return keyed, total


def gap_free_key(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: 1..N in ``order`` (sort-order Columns), as ``bigint``."""
    return gap_free_key_counted(df, order, out, n_buckets)[0]
