"""Read the raw extract tables and the delivery's text lines from a folder.

A folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Raw tables are read with their fixed layout, never an inferred one, so a
type drift in the source fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import EXTRACT_BY_TABLE, EXTRACT_LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A table that arrives in splits for a quarter of the cores or more is
    left alone: shuffling all of it would cost more than it gains.  A file
    written as one row group is read by one task, which would then run
    every narrow step after it alone; one shuffle lets all cores share
    that work.  Rows are hashed on all their columns rather than dealt
    round-robin: that is just as even, and deterministic on a retry
    without the local sort a round-robin repartition needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *df.columns)
    return df


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw extract table, e.g. ``crm_cust_info``, with its fixed schema."""
    extract = EXTRACT_BY_TABLE[table]
    return spark.read.schema(extract.schema).parquet(table_path(folder, table))


def read_lines(spark: SparkSession, folder: str, name: str = "extract_lines") -> DataFrame:
    """A delivery's text lines."""
    return spark.read.schema(EXTRACT_LINES).parquet(table_path(folder, name))


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw tables keyed by name.

    The sales lines, which feed the longest narrow pipeline (cleansing
    and both key lookups), are spread over the cluster's cores when the
    scan arrives in few splits.
    """
    tables = {name: read_raw(spark, folder, name) for name in EXTRACT_BY_TABLE}
    tables["crm_sales_details"] = spread(tables["crm_sales_details"])
    return tables
