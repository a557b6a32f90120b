"""Apply a later delivery to the cleansed tables without reloading everything.

Raw history
    Every raw row ever delivered is kept in ``history/<raw table>``,
    partitioned by ``_batch`` (the delivery file, or ``extract`` for the
    initial full extract).  Writing a batch replaces only its own
    partition, so re-applying a delivery never duplicates rows, and a run
    stopped before its commit leaves no partial batch behind.

Customers (merge)
    Only customer ids present in the delivery are recomputed, from their
    full raw history; every other cleansed row is kept as it was.  The
    result equals cleansing the union of all raw rows.

Products (re-close validity)
    A delivered version can change the end date of every version of its
    key, and the cleansed table no longer holds the raw key, so the
    cleansed products are rebuilt from the raw history: one window over
    the version table, which is dimension-sized.

Sales (exactly-once append)
    The cleansed sales table is partitioned by ``_batch``.  A delivery
    file is applied at most once: files whose partition already exists
    are skipped, the rest are cleansed and written in one job.  The
    partition list is the record of applied files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import silver as S
from sluice.schemas import CUSTOMERS, PRODUCTS, SALES, Extract
from sluice.sources.extracts import check_reject_limit, parse_extract, rejected_lines
from sluice.sources.tables import read_lines, read_raw
from sluice.sources.warehouse import Warehouse

HISTORY, SILVER, QUARANTINE = "history", "silver", "quarantine"
BATCH = "_batch"
#: Batch name of the initial full extract.
INITIAL = "extract"


def delivery_rows(lines: DataFrame, extract: Extract) -> DataFrame:
    """Accepted delivery rows tagged with their file as the batch."""
    return parse_extract(lines, extract, keep=("source_file",)).withColumnRenamed("source_file", BATCH)


def quarantine_delivery(wh: Warehouse, lines: DataFrame, extract: Extract) -> None:
    """Keep the delivery's rejected lines, one partition per file.

    A file with more rejects than tolerated raises before any other table changes.
    """
    rejects = rejected_lines(lines, extract).withColumn(BATCH, F.col("source_file"))
    wh.append_batches(rejects, QUARANTINE, f"delivery_{extract.table}", BATCH)
    check_reject_limit(rejects, extract.table)


def start_history(wh: Warehouse, raw: DataFrame, extract: Extract) -> None:
    """Replace the raw history of ``extract`` with an initial full extract."""
    wh.replace(raw.withColumn(BATCH, F.lit(INITIAL)), HISTORY, extract.table, partition_by=[BATCH])


def add_to_history(wh: Warehouse, rows: DataFrame, extract: Extract) -> None:
    wh.append_batches(rows, HISTORY, extract.table, BATCH)


def history(wh: Warehouse, extract: Extract) -> DataFrame:
    return wh.read(HISTORY, extract.table).select(*extract.names)


# -- customers -------------------------------------------------------------


def start_customers(wh: Warehouse, raw: DataFrame, load_ts: dt.datetime = S.LOAD_TS) -> None:
    start_history(wh, raw, CUSTOMERS)
    wh.replace(S.cleanse_customers(raw, load_ts), SILVER, CUSTOMERS.table)


def upsert_customers(wh: Warehouse, lines: DataFrame, load_ts: dt.datetime = S.LOAD_TS) -> None:
    """Merge a delivery's customer rows into the cleansed customer table."""
    quarantine_delivery(wh, lines, CUSTOMERS)
    add_to_history(wh, delivery_rows(lines, CUSTOMERS), CUSTOMERS)
    touched = (
        delivery_rows(lines, CUSTOMERS).where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    )
    ids = touched.withColumnRenamed("cst_id", "_tid")
    recomputed = S.cleanse_customers(history(wh, CUSTOMERS).join(ids, F.col("cst_id") == F.col("_tid"), "left_semi"), load_ts)
    kept = wh.read(SILVER, CUSTOMERS.table).join(ids, F.col("cst_id") == F.col("_tid"), "left_anti")
    wh.replace(kept.unionByName(recomputed), SILVER, CUSTOMERS.table)


# -- products ----------------------------------------------------------------


def start_products(wh: Warehouse, raw: DataFrame, load_ts: dt.datetime = S.LOAD_TS) -> None:
    start_history(wh, raw, PRODUCTS)
    wh.replace(S.cleanse_products(raw, load_ts), SILVER, PRODUCTS.table)


def upsert_products(wh: Warehouse, lines: DataFrame, load_ts: dt.datetime = S.LOAD_TS) -> None:
    """Add a delivery's product versions and re-close validity over the whole history."""
    quarantine_delivery(wh, lines, PRODUCTS)
    add_to_history(wh, delivery_rows(lines, PRODUCTS), PRODUCTS)
    wh.replace(S.cleanse_products(history(wh, PRODUCTS), load_ts), SILVER, PRODUCTS.table)


# -- sales -------------------------------------------------------------------


def start_sales(wh: Warehouse, raw: DataFrame) -> None:
    """Replace the cleansed sales table with the cleansed initial extract."""
    base = S.cleanse_sales(raw.withColumn(BATCH, F.lit(INITIAL)), keep=(BATCH,))
    wh.replace(base, SILVER, SALES.table, partition_by=[BATCH])


def applied_batches(wh: Warehouse) -> DataFrame:
    """Delivery files already in the cleansed sales table (one row each)."""
    return wh.read(SILVER, SALES.table).select(BATCH).distinct()


def append_sales(wh: Warehouse, lines: DataFrame) -> int:
    """Append the delivery files not applied yet; returns the rows written."""
    quarantine_delivery(wh, lines, SALES)
    applied = applied_batches(wh).withColumnRenamed(BATCH, "_applied")
    pending = delivery_rows(lines, SALES).join(applied, F.col(BATCH) == F.col("_applied"), "left_anti")
    return wh.append_batches(S.cleanse_sales(pending, keep=(BATCH,)), SILVER, SALES.table, BATCH)


def cleansed_sales(wh: Warehouse) -> DataFrame:
    return wh.read(SILVER, SALES.table).select(*S.SALES.names)


# -- folder-level queries: earlier extract plus the folder's delivery ----------


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    from sluice.sources.warehouse import default_root

    return Warehouse(spark, f"{default_root(spark)}/{name}")


def upsert_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed customers of the earlier extract, merged with the delivery."""
    wh = _warehouse(spark, "incremental-customers")
    start_customers(wh, read_raw(spark, folder, CUSTOMERS.table))
    upsert_customers(wh, read_lines(spark, folder))
    return wh.read(SILVER, CUSTOMERS.table)


def upsert_silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed products of the earlier extract plus the delivery's versions."""
    wh = _warehouse(spark, "incremental-products")
    start_products(wh, read_raw(spark, folder, PRODUCTS.table))
    upsert_products(wh, read_lines(spark, folder))
    return wh.read(SILVER, PRODUCTS.table)


def append_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales of the earlier extract with the delivery's lines appended once."""
    wh = _warehouse(spark, "incremental-sales")
    start_sales(wh, read_raw(spark, folder, SALES.table))
    append_sales(wh, read_lines(spark, folder))
    return cleansed_sales(wh)
