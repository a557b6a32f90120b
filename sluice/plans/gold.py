"""Star schema (gold): customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys after their joins.
The fact resolves natural keys to surrogate keys with left joins: a sale
with no dimension match keeps a NULL key, and a repeated match repeats
the line.  The current product version is used whatever the order date.

Join strategy: a dimension is broadcast only when its row count, known
from its numbering, is within :data:`sluice.operators.joins.BROADCAST_MAX_ROWS`; beyond
that the fact shuffles on the key and hot keys (a best seller, a large
reseller) are salted over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import UNKNOWN, match_key
from sluice.operators.cleanse import current_rows
from sluice.operators.joins import enrich, lookup_join, value_join
from sluice.operators.keys import gap_free_key_counted
from sluice.plans import silver as S
from sluice.sources.tables import read_all_raw

CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]


def merged_gender(crm: str, erp: str):
    """CRM gender unless unknown; then the ERP gender; then unknown."""
    return F.coalesce(F.nullif(F.col(crm), F.lit(UNKNOWN)), F.col(erp), F.lit(UNKNOWN))


def customers_enriched(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers left-joined to ERP demographics and locations on the customer number."""
    return enrich(
        customers,
        [
            (demographics.select("cid", "bdate", "gen"), "cst_key", "cid"),
            (locations.select("cid", "cntry"), "cst_key", "cid"),
        ],
    )


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension before numbering."""
    j = customers_enriched(customers, demographics, locations)
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        merged_gender("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers_counted(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> tuple[DataFrame, int]:
    """Customer dimension and its row count."""
    rows = customer_rows(customers, demographics, locations)
    keyed, n = gap_free_key_counted(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS], "customer_key")
    return keyed.select("customer_key", *CUSTOMER_COLUMNS), n


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, keyed 1..N by customer id, then every other column."""
    return build_dim_customers_counted(customers, demographics, locations)[0]


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions with their category and the end of their validity."""
    j = enrich(products, [(categories.select("id", "cat", "subcat", "maintenance"), "cat_id", "id")])
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before numbering."""
    return product_versions(current_rows(products, "prd_end_dt"), categories).drop("end_date")


PRODUCT_ORDER = ["start_date", "product_number"] + [
    c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number")
]


def build_dim_products_counted(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """Product dimension and its row count."""
    rows = product_rows(products, categories)
    keyed, n = gap_free_key_counted(rows, [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER], "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS), n


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension, keyed 1..N by start date, product number, then the rest."""
    return build_dim_products_counted(products, categories)[0]


def build_dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """All product versions, keyed 1..N by start date, product number, then the rest.

    A version is in force from its start through its end, and current while
    it has no end.
    """
    rows = product_versions(products, categories)
    order = [F.col(c).asc_nulls_first() for c in [*PRODUCT_ORDER, "end_date"]]
    keyed = gap_free_key_counted(rows, order, "product_version_key")[0]
    return keyed.select("product_version_key", *PRODUCT_COLUMNS, "end_date")


def build_fact_sales(
    sales: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    n_products: int | None = None,
    n_customers: int | None = None,
) -> DataFrame:
    """Sales lines keyed to both dimensions.

    ``n_products`` / ``n_customers`` are the dimensions' row counts when
    known (for instance from their publishing write); only the two key
    columns of each dimension take part in the joins.
    """
    prod = dim_products.select(match_key("product_number").alias("_pn"), "product_key")
    cust = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    if n_products is None:
        j = lookup_join(lines, prod, "_pk", "_pn")
    else:
        j = value_join(lines, prod, "_pk", "_pn", "product_key", n_products, ["sls_ord_num", "sls_cust_id"])
    if n_customers is None:
        j = lookup_join(j, cust, "sls_cust_id", "_cid")
    else:
        spread_by = ["sls_ord_num", "product_key"]
        j = value_join(j, cust, "sls_cust_id", "_cid", "customer_key", n_customers, spread_by, counted=lines)
    return j.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


class Star:
    """The star schema built from one cleansed snapshot of a raw folder."""

    def __init__(self, spark: SparkSession, folder: str, raw: dict[str, DataFrame] | None = None):
        self.raw = raw if raw is not None else read_all_raw(spark, folder)
        self.silver = S.cleanse_all(self.raw)
        self._dim_customers = None
        self._dim_products = None
        self._fact = None
        self.n_customers: int | None = None
        self.n_products: int | None = None

    @property
    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers, self.n_customers = build_dim_customers_counted(
                s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]
            )
        return self._dim_customers

    @property
    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            s = self.silver
            self._dim_products, self.n_products = build_dim_products_counted(
                s["crm_prd_info"], s["erp_px_cat_g1v2"]
            )
        return self._dim_products

    @property
    def fact_sales(self) -> DataFrame:
        if self._fact is None:
            dim_products, dim_customers = self.dim_products, self.dim_customers
            self._fact = build_fact_sales(
                self.silver["crm_sales_details"],
                dim_products,
                dim_customers,
                n_products=self.n_products,
                n_customers=self.n_customers,
            )
        return self._fact


# -- folder-level queries -----------------------------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Star(spark, folder).fact_sales
