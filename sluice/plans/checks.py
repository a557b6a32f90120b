"""Data-quality checks and value profiles over raw, cleansed and star data.

Each check returns the rows a person should inspect; an empty result means
the check passed.  :func:`check_suite` runs them all and reports counts.
Checks over raw tables read those tables directly; checks that need the
cleansed or star data build them from the same raw snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import match_key
from sluice.operators import quality as Q
from sluice.operators.cleanse import current_rows
from sluice.operators.joins import enrich, lookup_join, missing_references, orphan_rows
from sluice.operators.windows import rank_versions
from sluice.plans import gold as G
from sluice.plans import silver as S
from sluice.sources.tables import read_all_raw, read_raw

#: Birth dates before this are implausible.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)


def row_rules() -> dict[str, dict[str, Column]]:
    """By raw table, the checks that look at one row at a time, and what they report."""
    return {
        "crm_cust_info": {
            "check_padded_first_names": Q.is_padded("cst_firstname"),
            "check_padded_last_names": Q.is_padded("cst_lastname"),
        },
        "crm_prd_info": {
            "check_padded_product_names": Q.is_padded("prd_nm"),
            "check_bad_product_costs": Q.is_out_of_range("prd_cost", low=0, flag_null=True),
            "check_product_end_before_start": Q.is_reversed(("prd_start_dt", "prd_end_dt")),
        },
        "crm_sales_details": {
            "check_padded_order_numbers": Q.is_padded("sls_ord_num"),
            "check_bad_order_date_ints": F.col("sls_order_dt") <= 0,
            "check_sales_date_order": Q.is_reversed(("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")),
        },
        "erp_px_cat_g1v2": {"check_padded_category_fields": Q.is_padded("cat", "subcat", "maintenance")},
    }


def reported(raw: DataFrame, check: str) -> DataFrame:
    """Raw rows that a row-level check reports."""
    return raw.where(next(rules[check] for rules in row_rules().values() if check in rules))


# -- raw customers ----------------------------------------------------------


def customer_id_repeats(raw_customers: DataFrame) -> DataFrame:
    return Q.key_violations(raw_customers, "cst_id")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Every raw row of each repeated customer id, ranked newest first."""
    repeated = (
        Q.repeated_keys(raw_customers.where(F.col("cst_id").isNotNull()), ["cst_id"])
        .select("cst_id")
    )
    rows = raw_customers.join(repeated, "cst_id", "left_semi")
    return rank_versions(rows, ["cst_id"], S.customer_recency(), "version_rank", strategy="auto")


def padded_first_names(raw_customers: DataFrame) -> DataFrame:
    return reported(raw_customers, "check_padded_first_names").select("cst_firstname")


def padded_last_names(raw_customers: DataFrame) -> DataFrame:
    return reported(raw_customers, "check_padded_last_names").select("cst_lastname")


# -- raw products -------------------------------------------------------------


def product_id_repeats(raw_products: DataFrame) -> DataFrame:
    return Q.key_violations(raw_products, "prd_id")


def padded_product_names(raw_products: DataFrame) -> DataFrame:
    return reported(raw_products, "check_padded_product_names").select("prd_nm")


def bad_product_costs(raw_products: DataFrame) -> DataFrame:
    return reported(raw_products, "check_bad_product_costs").select("prd_cost")


def product_end_before_start(raw_products: DataFrame) -> DataFrame:
    return reported(raw_products, "check_product_end_before_start")


# -- raw sales ----------------------------------------------------------------


def padded_order_numbers(raw_sales: DataFrame) -> DataFrame:
    return reported(raw_sales, "check_padded_order_numbers")


def sales_unknown_products(raw_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Raw sales whose product number is NOT IN the cleansed product keys (all versions)."""
    return missing_references(
        raw_sales, match_key("sls_prd_key"), silver_products, match_key("prd_key")
    )


def sales_unknown_customers(raw_sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Raw sales whose customer id is NOT IN the cleansed customer ids."""
    return missing_references(raw_sales, F.col("sls_cust_id"), silver_customers, F.col("cst_id"))


def bad_order_date_ints(raw_sales: DataFrame) -> DataFrame:
    return reported(raw_sales, "check_bad_order_date_ints").select("sls_order_dt")


def sales_date_order(raw_sales: DataFrame) -> DataFrame:
    return reported(raw_sales, "check_sales_date_order")


def sales_amount_mismatch(sales: DataFrame) -> DataFrame:
    return Q.amount_violations(sales, "sls_sales", "sls_quantity", "sls_price")


# -- raw ERP ------------------------------------------------------------------


def implausible_birthdates(raw_demographics: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    return raw_demographics.where(Q.is_out_of_range("bdate", EARLIEST_BIRTHDATE, as_of)).select("bdate").distinct()


def padded_category_fields(raw_categories: DataFrame) -> DataFrame:
    return reported(raw_categories, "check_padded_category_fields")


# -- cleansed and star --------------------------------------------------------


def customer_join_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids that the ERP joins would put on more than one row.

    The rows are counted, not built: each side's matches per customer
    number multiply, and a side without any leaves the customer's row.
    """
    counted = customers.select("cst_id", match_key("cst_key").alias("_k"))
    for side, n in ((demographics, "n_demographics"), (locations, "n_locations")):
        matches = side.groupBy(match_key("cid").alias("_m")).agg(F.count(F.lit(1)).alias(n))
        counted = lookup_join(counted, matches, "_k", "_m")
    n_rows = F.coalesce("n_demographics", F.lit(1)) * F.coalesce("n_locations", F.lit(1))
    return counted.groupBy("cst_id").agg(F.sum(n_rows).alias("n_rows")).where(F.col("n_rows") > 1)


def current_product_repeats(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers with more than one current row after the category join."""
    joined = enrich(
        current_rows(products, "prd_end_dt"),
        [(categories.select("id", "cat"), "cat_id", "id")],
    )
    return (
        joined.groupBy(match_key("prd_key").alias("_g"))
        .agg(F.min("prd_key").alias("prd_key"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select("prd_key", "n_rows")
    )


def facts_without_product(fact: DataFrame, dim_products: DataFrame, n_products: int | None = None) -> DataFrame:
    return orphan_rows(fact, "product_key", dim_products, "product_key", n_products).select(*G.FACT_COLUMNS)


def facts_without_customer(fact: DataFrame, dim_customers: DataFrame, n_customers: int | None = None) -> DataFrame:
    return orphan_rows(fact, "customer_key", dim_customers, "customer_key", n_customers).select(*G.FACT_COLUMNS)


def repaired_sales_mismatch(silver_sales: DataFrame) -> DataFrame:
    return Q.amount_violations(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def customers_without_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed customers lacking a demographics row, a location row, or both."""
    cust = customers.select("cst_id", "cst_key", match_key("cst_key").alias("_k"))
    demo = demographics.select(match_key("cid").alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    loc = locations.select(match_key("cid").alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
    with_demo = lookup_join(cust, demo.withColumn("_d", F.lit(True)), "_k", "_dk")
    flagged = (
        lookup_join(with_demo, loc.withColumn("_l", F.lit(True)), "_k", "_lk")
        .select(
            "cst_id",
            "cst_key",
            F.coalesce(F.col("_d"), F.lit(False)).alias("has_demographics"),
            F.coalesce(F.col("_l"), F.lit(False)).alias("has_location"),
        )
    )
    return flagged.where(~F.col("has_demographics") | ~F.col("has_location"))


def gender_sources(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of CRM and ERP gender that occur together; each customer number meets each ERP gender once."""
    genders = demographics.select(match_key("cid").alias("_m"), "gen").distinct()
    joined = lookup_join(customers.select("cst_gndr", match_key("cst_key").alias("_k")), genders, "_k", "_m")
    return Q.value_combinations(joined, ["cst_gndr", "gen"])


def gender_merge(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    pairs = gender_sources(customers, demographics)
    return pairs.select("cst_gndr", "gen", G.merged_gender("cst_gndr", "gen").alias("new_gen"))


# -- the suite ----------------------------------------------------------------

SUITE_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("passed", T.BooleanType(), True),
    ]
)


def checks_over_rows(star: G.Star, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The checks that compare rows, by name, over one raw snapshot and the layers built from it."""
    s = star.silver
    c, p, sl = raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"]
    return {
        "check_customer_id_repeats": customer_id_repeats(c),
        "check_product_id_repeats": product_id_repeats(p),
        "check_sales_unknown_products": sales_unknown_products(sl, s["crm_prd_info"]),
        "check_sales_unknown_customers": sales_unknown_customers(sl, s["crm_cust_info"]),
        "check_sales_amount_mismatch": sales_amount_mismatch(sl),
        "check_implausible_birthdates": implausible_birthdates(raw["erp_cust_az12"]),
        "check_customer_join_fanout": customer_join_fanout(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]
        ),
        "check_current_product_repeats": current_product_repeats(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "check_facts_without_product": facts_without_product(star.fact_sales, star.dim_products, star.n_products),
        "check_facts_without_customer": facts_without_customer(star.fact_sales, star.dim_customers, star.n_customers),
    }


def check_suite(spark: SparkSession, checks: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """One row per check: its name, how many rows it returns, and whether that is zero.

    The row-level checks of a raw table are counted together in one scan.
    Each of the others contributes a tagged partial count.
    """
    rules = row_rules()
    parts = [
        df.select(F.lit(name).alias("check_name")).groupBy("check_name").agg(F.count(F.lit(1)).alias("n_rows"))
        for name, df in checks.items()
    ]
    parts += [Q.count_violations(raw[table], own) for table, own in rules.items()]
    counted = reduce(DataFrame.unionByName, parts)
    every = [*checks, *(name for own in rules.values() for name in own)]
    names = spark.createDataFrame([(n,) for n in every], "check_name string")
    return (
        names.join(counted, "check_name", "left")
        .select(
            "check_name",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            (F.coalesce(F.col("n_rows"), F.lit(0)) == 0).alias("passed"),
        )
    )


# -- folder-level queries -----------------------------------------------------


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw(spark, folder, table)


def check_customer_id_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return customer_id_repeats(_raw(spark, folder, "crm_cust_info"))


def check_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(_raw(spark, folder, "crm_cust_info"))


def check_padded_first_names(spark: SparkSession, folder: str) -> DataFrame:
    return padded_first_names(_raw(spark, folder, "crm_cust_info"))


def check_padded_last_names(spark: SparkSession, folder: str) -> DataFrame:
    return padded_last_names(_raw(spark, folder, "crm_cust_info"))


def check_product_id_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return product_id_repeats(_raw(spark, folder, "crm_prd_info"))


def check_padded_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return padded_product_names(_raw(spark, folder, "crm_prd_info"))


def check_bad_product_costs(spark: SparkSession, folder: str) -> DataFrame:
    return bad_product_costs(_raw(spark, folder, "crm_prd_info"))


def check_product_end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    return product_end_before_start(_raw(spark, folder, "crm_prd_info"))


def check_padded_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return padded_order_numbers(_raw(spark, folder, "crm_sales_details"))


def check_sales_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales_unknown_products(_raw(spark, folder, "crm_sales_details"), S.silver_products(spark, folder))


def check_sales_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales_unknown_customers(_raw(spark, folder, "crm_sales_details"), S.silver_customers(spark, folder))


def check_bad_order_date_ints(spark: SparkSession, folder: str) -> DataFrame:
    return bad_order_date_ints(_raw(spark, folder, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return sales_date_order(_raw(spark, folder, "crm_sales_details"))


def check_sales_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return sales_amount_mismatch(_raw(spark, folder, "crm_sales_details"))


def check_repaired_sales_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_sales_mismatch(S.silver_sales(spark, folder))


def check_implausible_birthdates(spark: SparkSession, folder: str) -> DataFrame:
    return implausible_birthdates(_raw(spark, folder, "erp_cust_az12"))


def check_padded_category_fields(spark: SparkSession, folder: str) -> DataFrame:
    return padded_category_fields(_raw(spark, folder, "erp_px_cat_g1v2"))


def _silver_customer_sides(spark: SparkSession, folder: str):
    return (
        S.silver_customers(spark, folder),
        S.silver_demographics(spark, folder),
        S.silver_locations(spark, folder),
    )


def check_customer_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return customer_join_fanout(*_silver_customer_sides(spark, folder))


def check_current_product_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return current_product_repeats(S.silver_products(spark, folder), S.silver_categories(spark, folder))


def check_facts_without_product(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return facts_without_product(star.fact_sales, star.dim_products, star.n_products)


def check_facts_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return facts_without_customer(star.fact_sales, star.dim_customers, star.n_customers)


def check_customers_without_erp(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_erp(*_silver_customer_sides(spark, folder))


def profile_gender_sources(spark: SparkSession, folder: str) -> DataFrame:
    return gender_sources(*_silver_customer_sides(spark, folder)[:2]).orderBy(
        F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()
    )


def profile_gender_merge(spark: SparkSession, folder: str) -> DataFrame:
    return gender_merge(*_silver_customer_sides(spark, folder)[:2])


def profile_categories(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "erp_px_cat_g1v2"), "cat")


def profile_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "erp_px_cat_g1v2"), "subcat")


def profile_maintenance_flags(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "erp_px_cat_g1v2"), "maintenance")


def profile_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "crm_prd_info"), "prd_line")


def profile_erp_genders(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "erp_cust_az12"), "gen")


def profile_countries(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_values(_raw(spark, folder, "erp_loc_a101"), "cntry").orderBy(
        F.col("cntry").asc_nulls_first()
    )


def quality_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_all_raw(spark, folder)
    star = G.Star(spark, folder, raw)
    return check_suite(spark, checks_over_rows(star, raw), raw)


def sales_before_product_start(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Cleansed sales lines ordered before the first version of their product started.

    Product numbers match ignoring case and trailing spaces, over every
    version under any category prefix.  Lines without an order date or
    without any version are not reported.  The earliest start per number
    is a partial aggregate, joined back as a size-checked lookup.
    """
    first = silver_products.groupBy(match_key("prd_key").alias("_fk")).agg(
        F.min("prd_start_dt").alias("first_version_start")
    )
    lines = silver_sales.withColumn("_k", match_key("sls_prd_key"))
    joined = lookup_join(lines, first, "_k", "_fk")
    return joined.where(F.col("sls_order_dt") < F.col("first_version_start")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "first_version_start"
    )


def check_sales_before_product_start(spark: SparkSession, folder: str) -> DataFrame:
    return sales_before_product_start(S.silver_sales(spark, folder), S.silver_products(spark, folder))
