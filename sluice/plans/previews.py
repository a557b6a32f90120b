"""Previews: a cleansing or modelling rule's output beside its input, for review.

These are the inspection queries a developer runs while tuning the rules;
each is a composition of the warehouse's own operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import int_to_date
from sluice.operators.windows import rank_versions
from sluice.plans import gold as G
from sluice.plans import silver as S
from sluice.sources.tables import read_raw


def latest_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """The newest raw row per customer id with its rank.

    NULL ids form one group, so exactly one NULL-id row is shown; the
    cleansed table drops NULL ids before ranking.
    """
    ranked = rank_versions(raw_customers, ["cst_id"], S.customer_recency(), "version_rank")
    return ranked.where(F.col("version_rank") == 1)


def sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw yyyyMMdd integers beside the dates they convert to."""
    return raw_sales.select(
        "sls_ord_num",
        "sls_order_dt",
        int_to_date("sls_order_dt").alias("order_date"),
        "sls_ship_dt",
        int_to_date("sls_ship_dt").alias("ship_date"),
        "sls_due_dt",
        int_to_date("sls_due_dt").alias("due_date"),
    )


def product_key_split(raw_products: DataFrame) -> DataFrame:
    """Raw product versions with the category id and product number that their key holds."""
    key, *others = [F.col(c) for c in raw_products.columns if c != "prd_id"]
    category_id, number = S.split_product_key("prd_key")
    return raw_products.select("prd_id", key, category_id, number.alias("prd_key_cleaned"), *others)


def preview_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return latest_customer_rows(read_raw(spark, folder, "crm_cust_info"))


def preview_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows before numbering."""
    s = G.Star(spark, folder).silver
    return G.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def preview_current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current product versions with their category, before numbering."""
    s = G.Star(spark, folder).silver
    return G.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def preview_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sales_dates(read_raw(spark, folder, "crm_sales_details"))


def preview_product_key_split(spark: SparkSession, folder: str) -> DataFrame:
    return product_key_split(read_raw(spark, folder, "crm_prd_info"))
