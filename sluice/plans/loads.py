"""Warehouse loads: raw, cleansed and star-schema layers, with load reports.

The tables of one load change together: all are written first, then one
switch makes them the current ones.  Loads run table by table in a fixed
order and stop at the first failure, raising it; every table then keeps its
previous content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans import gold as G
from sluice.plans import silver as S
from sluice.schemas import EXTRACTS, Extract
from sluice.sources.extracts import accepted, check_reject_limit, parsed_lines, rejected
from sluice.sources.files import count_files, lines_from_files
from sluice.sources.tables import read_all_raw, read_lines, read_raw
from sluice.sources.warehouse import Warehouse, WriteResult, report_frame

BRONZE, SILVER, GOLD, QUARANTINE = "bronze", "silver", "gold", "quarantine"

GOLD_REPORT = T.StructType(
    [
        T.StructField("layer", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
    ]
)


def load_extract(wh: Warehouse, lines: DataFrame, extract: Extract) -> tuple[WriteResult, int]:
    """Refresh one raw table from the lines of its files; also return how many lines were rejected.

    Lines are parsed once.  Rejected ones are quarantined first and stay there
    to be looked at, even if one of the files then has too many of them and
    the load raises.
    """
    parsed = parsed_lines(lines, extract).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = wh.replace(rejected(parsed), QUARANTINE, extract.table, at_once=True)
        check_reject_limit(wh.read(QUARANTINE, extract.table), extract.table)
        return wh.replace(accepted(parsed, extract), BRONZE, extract.table), bad.n_rows
    finally:
        parsed.unpersist()


def load_bronze_tables(wh: Warehouse, lines: DataFrame) -> list[WriteResult]:
    """Refresh the six raw tables from a delivery's lines, in load order."""
    with wh.together():
        return [load_extract(wh, lines, extract)[0] for extract in EXTRACTS]


class MissingFiles(RuntimeError):
    """A delivery has no file for one of the raw tables."""


class FilesLoaded(NamedTuple):
    """What a load from files did for one raw table."""

    table_name: str
    n_files: int
    n_rows: int
    n_rejected: int


def load_bronze_files(wh: Warehouse, source_dir: str) -> list[FilesLoaded]:
    """Refresh the raw tables from extract files (``<source_dir>/source_*/<name>*``).

    A table without files, or a file with too many rejected lines, raises
    and leaves every raw table as it was.
    """
    results = []
    with wh.together():
        for extract in EXTRACTS:
            pattern = f"{extract.file_prefix}*"
            n_files = count_files(wh.spark, f"{source_dir.rstrip('/')}/{pattern}")
            if not n_files:
                raise MissingFiles(f"{extract.table}: no file matches {pattern}")
            loaded, n_rejected = load_extract(wh, lines_from_files(wh.spark, source_dir, pattern), extract)
            results.append(FilesLoaded(extract.table, n_files, loaded.n_rows, n_rejected))
    return results


def files_report(spark: SparkSession, results: list[FilesLoaded]) -> DataFrame:
    return spark.createDataFrame(results, "table_name string, n_files long, n_rows long, n_rejected long")


def read_layer(wh: Warehouse, layer: str) -> dict[str, DataFrame]:
    return {e.table: wh.read(layer, e.table) for e in EXTRACTS}


def load_silver_tables(
    wh: Warehouse,
    raw: dict[str, DataFrame],
    as_of: dt.date = S.AS_OF,
    load_ts: dt.datetime = S.LOAD_TS,
) -> list[WriteResult]:
    """Refresh the six cleansed tables from raw DataFrames, in load order.

    Text over the length limit stops the load, and all tables keep their
    previous content.
    """
    cleansed = S.cleanse_all(raw, as_of, load_ts)
    with wh.together():
        return [wh.replace(df, SILVER, table) for table, df in cleansed.items()]


def publish_star(wh: Warehouse, silver: dict[str, DataFrame]) -> list[WriteResult]:
    """Publish both dimensions, then the fact built from the published dimensions."""
    dim_c = G.build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dim_p = G.build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    with wh.together():
        rc = wh.publish(dim_c, "dim_customers")
        rp = wh.publish(dim_p, "dim_products")
        fact = G.build_fact_sales(
            silver["crm_sales_details"],
            wh.read(GOLD, "dim_products"),
            wh.read(GOLD, "dim_customers"),
            n_products=rp.n_rows,
            n_customers=rc.n_rows,
        )
        rf = wh.publish(fact, "fact_sales")
    return [rc, rp, rf]


def gold_report(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    return spark.createDataFrame([(r.layer, r.table, int(r.n_rows)) for r in results], GOLD_REPORT)


def refresh(wh: Warehouse, lines: DataFrame, as_of: dt.date = S.AS_OF, load_ts: dt.datetime = S.LOAD_TS) -> DataFrame:
    """Raw, cleansed and star layers from one delivery; 15 report rows.

    Each stage reads what the previous one stored, so the star comes from
    one cleansed snapshot.  A failure raises, stops later stages and leaves
    the tables of all layers as they were before the run.
    """
    with wh.together():
        bronze = load_bronze_tables(wh, lines)
        silver = load_silver_tables(wh, read_layer(wh, BRONZE), as_of, load_ts)
        gold = publish_star(wh, read_layer(wh, SILVER))
    spark = wh.spark
    head = report_frame(spark, bronze + silver)
    tail = report_frame(spark, gold, with_seconds=False)
    return head.unionByName(tail)


# -- folder-level queries -----------------------------------------------------


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the raw tables of the session's warehouse from a folder's extract_lines."""
    wh = Warehouse(spark)
    return report_frame(spark, load_bronze_tables(wh, read_lines(spark, folder)))


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the cleansed tables of the session's warehouse from a folder's raw tables."""
    wh = Warehouse(spark)
    return report_frame(spark, load_silver_tables(wh, read_all_raw(spark, folder)))


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema built from a folder's raw tables, cleansed once."""
    wh = Warehouse(spark)
    silver = S.cleanse_all(read_all_raw(spark, folder))
    return gold_report(spark, publish_star(wh, silver))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole warehouse from a folder's extract_lines."""
    return refresh(Warehouse(spark), read_lines(spark, folder))


def _store_cleansed(spark: SparkSession, folder: str, table: str, cleanse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    wh = Warehouse(spark)
    wh.replace(cleanse(read_raw(spark, folder, table)), SILVER, table)
    return wh.read(SILVER, table)


def store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the cleansed customer table and return its rows; the next five do so for theirs."""
    return _store_cleansed(spark, folder, "crm_cust_info", S.cleanse_customers)


def store_products(spark: SparkSession, folder: str) -> DataFrame:
    return _store_cleansed(spark, folder, "crm_prd_info", S.cleanse_products)


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _store_cleansed(spark, folder, "crm_sales_details", S.cleanse_sales)


def store_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _store_cleansed(spark, folder, "erp_cust_az12", S.cleanse_demographics)


def store_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _store_cleansed(spark, folder, "erp_loc_a101", S.cleanse_locations)


def store_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _store_cleansed(spark, folder, "erp_px_cat_g1v2", S.cleanse_categories)


def publish_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension alone and return it; a stored fact keeps the keys of its own run."""
    wh = Warehouse(spark)
    wh.publish(G.dim_customers(spark, folder), "dim_customers")
    return wh.read(GOLD, "dim_customers")


def publish_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product dimension alone and return it; a stored fact keeps the keys of its own run."""
    wh = Warehouse(spark)
    wh.publish(G.dim_products(spark, folder), "dim_products")
    return wh.read(GOLD, "dim_products")


def publish_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimension of all product versions and return it."""
    wh = Warehouse(spark)
    products, categories = S.silver_products(spark, folder), S.silver_categories(spark, folder)
    wh.publish(G.build_dim_products_history(products, categories), "dim_products_history")
    return wh.read(GOLD, "dim_products_history")


def publish_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales fact with the dimensions that its keys refer to, and return the fact."""
    wh = Warehouse(spark)
    publish_star(wh, S.cleanse_all(read_all_raw(spark, folder)))
    return wh.read(GOLD, "fact_sales")


def report_seconds_free(report: DataFrame) -> DataFrame:
    """A load report without its timing column, for comparisons."""
    return report.drop("seconds").withColumn("n_rows", F.col("n_rows").cast("long"))
