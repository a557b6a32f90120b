"""Cleansed (silver) layer: one job per raw table.

Each ``cleanse_*`` job maps one raw DataFrame to one cleansed DataFrame and
ends by conforming to the cleansed schema, which rejects over-long text.
Only customers and products shuffle (once each, for their window); the
other four are map-only projections.

The folder-level functions of the same names as the tables read raw
Parquet tables from a folder and return the cleansed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.dates import int_to_date, null_after, truncate_to_date
from sluice.functions.measures import repaired_amount, repaired_price
from sluice.functions.text import (
    decode,
    key_part,
    match_key,
    merge_synonyms,
    remove_chars,
    standardize,
    strip_prefix,
    strip_spaces,
)
from sluice.operators.cleanse import conform, drop_null_keys, stamp_load_time
from sluice.operators.windows import close_validity, keep_latest
from sluice.sources.tables import read_raw

#: Reference date and load time of the delivered extracts.  Production
#: runs pass the real clock; the defaults make reruns reproducible.
AS_OF = dt.date(2027, 1, 1)
LOAD_TS = dt.datetime(2027, 1, 1, 0, 0, 0)

# Code tables of the source systems, as (code -> label).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings, as label -> accepted spellings.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# ERP country aliases, as canonical name -> codes.
COUNTRY_ALIASES = {"Germany": ["DE"], "United States": ["US", "USA"]}
# ERP customer ids carry this system prefix.
ERP_ID_PREFIX = "NAS"

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
    ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D), ("dwh_create_time", _TS),
)
PRODUCTS = _schema(
    ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
    ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_time", _TS),
)
SALES = _schema(
    ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _D),
    ("sls_ship_dt", _D), ("sls_due_dt", _D), ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
)
DEMOGRAPHICS = _schema(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_time", _TS))
LOCATIONS = _schema(("cid", _S), ("cntry", _S), ("dwh_create_time", _TS))
CATEGORIES = _schema(
    ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_time", _TS)
)

def customer_recency() -> list:
    """Recency order of raw customer rows.

    Newest date first, undated last, then the remaining raw columns
    ascending (NULLs first, by code point), so the kept row never depends
    on partitioning.
    """
    return [
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
    ]


def cleanse_customers(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Newest row per customer id, with trimmed names and decoded codes."""
    latest = keep_latest(drop_null_keys(raw, ["cst_id"]), ["cst_id"], customer_recency())
    out = latest.select(
        "cst_id",
        "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", GENDER).alias("cst_gndr"),
        "cst_create_date",
    )
    return conform(stamp_load_time(out, load_ts), CUSTOMERS)


def split_product_key(key: str) -> tuple[Column, Column]:
    """``cat_id`` and ``prd_key`` from a raw product key: category, separator, product number."""
    category = F.replace(key_part(key, 1, 5), F.lit("-"), F.lit("_"))
    return category.alias("cat_id"), key_part(key, 7).alias("prd_key")


def cleanse_products(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """All product versions with split key, defaulted cost, decoded line and rebuilt validity.

    Versions group by the full raw key (before it is split), compared
    ignoring case and trailing spaces; the window runs before the split.
    """
    closed = close_validity(
        raw, match_key("prd_key"), "prd_start_dt", ["prd_id"], "_end"
    )
    out = closed.select(
        "prd_id",
        *split_product_key("prd_key"),
        strip_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )
    return conform(stamp_load_time(out, load_ts), PRODUCTS)


def cleanse_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All sales lines with trimmed order numbers, real dates and repaired measures.

    Amount and price are both derived from the raw row in one projection.
    ``keep`` names extra columns carried along unchanged at the end.
    """
    a, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = raw.select(
        strip_spaces("sls_ord_num").alias("sls_ord_num"),
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount(a, q, p).alias("sls_sales"),
        F.col(q).alias("sls_quantity"),
        repaired_price(a, q, p).alias("sls_price"),
        *keep,
    )
    return conform(out, SALES, keep=keep)


def cleanse_demographics(
    raw: DataFrame, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """Conformed customer number, future birth dates nulled, gender standardized."""
    out = raw.select(
        strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        merge_synonyms("gen", ERP_GENDER).alias("gen"),
    )
    return conform(stamp_load_time(out, load_ts), DEMOGRAPHICS)


def cleanse_locations(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Customer number without dashes; country codes and blanks standardized."""
    out = raw.select(
        remove_chars("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY_ALIASES).alias("cntry"),
    )
    return conform(stamp_load_time(out, load_ts), LOCATIONS)


def cleanse_categories(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Category lookup with every column trimmed."""
    out = raw.select(*[strip_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])
    return conform(stamp_load_time(out, load_ts), CATEGORIES)


def cleanse_all(
    raw: dict[str, DataFrame], as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> dict[str, DataFrame]:
    """The six cleansed tables, keyed by their raw table's name, in load order."""
    return {
        "crm_cust_info": cleanse_customers(raw["crm_cust_info"], load_ts),
        "crm_prd_info": cleanse_products(raw["crm_prd_info"], load_ts),
        "crm_sales_details": cleanse_sales(raw["crm_sales_details"]),
        "erp_cust_az12": cleanse_demographics(raw["erp_cust_az12"], as_of, load_ts),
        "erp_loc_a101": cleanse_locations(raw["erp_loc_a101"], load_ts),
        "erp_px_cat_g1v2": cleanse_categories(raw["erp_px_cat_g1v2"], load_ts),
    }


# -- folder-level queries: raw Parquet tables in, cleansed rows out ---------


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_customers(read_raw(spark, folder, "crm_cust_info"))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_products(read_raw(spark, folder, "crm_prd_info"))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_sales(read_raw(spark, folder, "crm_sales_details"))


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_demographics(read_raw(spark, folder, "erp_cust_az12"))


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_locations(read_raw(spark, folder, "erp_loc_a101"))


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_categories(read_raw(spark, folder, "erp_px_cat_g1v2"))
