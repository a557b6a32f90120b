"""Business reports over the star schema, plus estimate-based summaries.

Every report aggregates with Spark's partial (map-side) aggregation, so a
hot customer or best-selling product contributes one partial row per
task before the shuffle.  Windows run only over already-aggregated,
small tables (months, categories), or keep a bounded top-k per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import month_start
from sluice.functions.text import match_key
from sluice.operators.joins import hot_keys, lookup_join, shuffle_tasks
from sluice.plans import gold as G
from sluice.sources.tables import read_raw

#: Relative standard error of the distinct-customer estimate (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Accuracy parameter of the quantile estimate: rank error is n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Share of sales lines above which a product number counts as heavy.
HEAVY_SHARE = 0.01
#: Sales lines for each task that counts a product's orders and customers.
LINES_PER_TASK = 500_000


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


def customer_report(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per_key = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("n_orders"),
            F.count_distinct("product_key").alias("n_products"),
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dim = dim_customers.select("customer_key", "customer_number")
    return per_key.join(dim, "customer_key").select(
        "customer_key", "customer_number", "n_orders", "n_products", "total_sales",
        "total_quantity", "first_order_date", "last_order_date",
    )


def product_report(fact: DataFrame, dim_products: DataFrame, n_lines: int = 0) -> DataFrame:
    """Orders, customers, sales and sale dates of every product that was sold.

    Almost every line has another order and customer, so counting those before
    the lines move would only fill the memory.  Lines are dealt by product
    first, over more tasks where ``n_lines`` says that they are many.  Products
    with more lines than a task's share are counted apart, by all tasks.
    """
    sold = fact.where(F.col("product_key").isNotNull())
    hot = list(hot_keys(sold, "product_key"))
    tasks = max(shuffle_tasks(fact), math.ceil(n_lines / LINES_PER_TASK))
    dealt = sold.where(~F.col("product_key").isin(hot)).repartition(tasks, "product_key")

    def is_first(column: str):
        """True on one of the product's lines with this value, if it isn't NULL."""
        place = F.row_number().over(Window.partitionBy("product_key", column).orderBy(column))
        return F.when((place == 1) & F.col(column).isNotNull(), True)

    marked = dealt.withColumn("_order", is_first("order_number")).withColumn("_customer", is_first("customer_key"))
    per_key = _product_totals(marked, F.count("_order"), F.count("_customer"))
    if hot:
        lines = sold.where(F.col("product_key").isin(hot))
        per_key = per_key.union(_product_totals(lines, F.count_distinct("order_number"), F.count_distinct("customer_key")))
    dim = dim_products.select("product_key", "product_number", "category")
    return per_key.join(dim, "product_key").select(
        "product_key", "product_number", "category", "n_orders", "n_customers", "total_sales",
        "total_quantity", "avg_price", "first_sale_date", "last_sale_date",
    )


def _product_totals(sold: DataFrame, n_orders: Column, n_customers: Column) -> DataFrame:
    return sold.groupBy("product_key").agg(
        n_orders.alias("n_orders"),
        n_customers.alias("n_customers"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
            F.count_distinct("order_number").alias("n_orders"),
            F.count_distinct("customer_key").alias("n_customers"),
        )
    )


def running_total(fact: DataFrame) -> DataFrame:
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(_sum_long("sales_amount").alias("monthly_sales"))
    )
    # One row per calendar month: the unpartitioned window sees a small table.
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month",
        "monthly_sales",
        F.sum("monthly_sales").over(upto).cast("long").alias("running_sales"),
    )


def _sales_by_category(fact: DataFrame, dim_products: DataFrame, *by) -> DataFrame:
    """``category, *by, total_sales`` of fact rows: summed by product first, so that few rows take the category."""
    sums = fact.groupBy("product_key", *by).agg(_sum_long("sales_amount").alias("total_sales"))
    kept = [c for c in sums.columns if c not in ("product_key", "total_sales")]
    return _with_category(sums, dim_products).groupBy("category", *kept).agg(F.sum("total_sales").alias("total_sales"))


def _with_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows with their product's category (NULL when unknown), by a size-checked lookup."""
    dim = dim_products.select(F.col("product_key").alias("_pk"), F.col("category"))
    return lookup_join(fact, dim, "product_key", "_pk")


def category_by_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    yearly = _sales_by_category(dated, dim_products, F.year("order_date").alias("order_year"))
    # One row per category and year: a window finds the year before without computing the sales twice.
    year_before = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    return yearly.select("category", "order_year", "total_sales", F.first("total_sales").over(year_before).alias("prior_year_sales"))


def category_share(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    per_cat = _sales_by_category(fact.where(F.col("sales_amount").isNotNull()), dim_products)
    # One row per category: the unpartitioned window sees a small table.
    everything = Window.partitionBy()
    return per_cat.select(
        "category",
        "total_sales",
        (F.col("total_sales") / F.sum("total_sales").over(everything)).alias("share"),
    )


def country_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    dim = dim_customers.select(F.col("customer_key").alias("_ck"), "country", F.lit(True).alias("_hit"))
    return (
        lookup_join(fact.where(F.col("customer_key").isNotNull()), dim, "customer_key", "_ck")
        .where(F.col("_hit"))
        .groupBy("country")
        .agg(
            F.count_distinct("customer_key").alias("n_customers"),
            _sum_long("sales_amount").alias("total_sales"),
            _sum_long("quantity").alias("total_quantity"),
        )
    )


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 3) -> DataFrame:
    totals = (
        fact.where(F.col("product_key").isNotNull() & F.col("sales_amount").isNotNull())
        .groupBy("product_key")
        .agg(_sum_long("sales_amount").alias("total_sales"))
    )
    dim = dim_products.select("product_key", "product_number", "category")
    ranked = totals.join(dim, "product_key").withColumn(
        "sales_rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
        ),
    )
    # Filtering on the rank lets Spark keep only k rows per category per task.
    return ranked.where(F.col("sales_rank") <= k).select(
        "category", "sales_rank", "product_key", "product_number", "total_sales"
    )


def order_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _sum_long("quantity").alias("total_quantity"),
        _sum_long("sales_amount").alias("total_sales"),
        F.min("order_date").alias("order_date"),
        F.count_distinct("customer_key").alias("n_customers"),
    )


def lead_times(fact: DataFrame) -> DataFrame:
    shipped = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    return shipped.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.count(F.when(F.col("due_date") < F.col("shipping_date"), 1)).alias("n_shipped_late"),
    )


def cohorts(fact: DataFrame) -> DataFrame:
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    # A customer has a row a month at most, so windows find the first month without computing the sales twice.
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    per_month = (
        active.select("month", cohort.alias("cohort_month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "months_since", "n_customers", size.alias("cohort_size"))


def layer_reconciliation(raw_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    def stage(df: DataFrame, name: str, amount: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            _sum_long(amount).alias("total_sales"),
            F.count(F.when(F.col(amount).isNull(), 1)).alias("n_null_sales"),
        ).select(F.lit(name).alias("stage"), "n_rows", "total_sales", "n_null_sales")

    return (
        stage(raw_sales, "raw", "sls_sales")
        .unionByName(stage(silver_sales, "cleansed", "sls_sales"))
        .unionByName(stage(fact, "fact", "sales_amount"))
    )


def customers_by_month_estimate(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.approx_count_distinct("customer_key", rsd).cast("double").alias("n_customers_est"),
        )
    )


def sales_quantiles_by_category(
    fact: DataFrame, dim_products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return (
        _with_category(fact.where(F.col("sales_amount").isNotNull()), dim_products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "category",
            "n_values",
            F.get("_q", 0).cast("int").alias("p50"),
            F.get("_q", 1).cast("int").alias("p90"),
        )
    )


def heavy_products(raw_sales: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Product numbers on at least ``share`` of the sales lines.

    Counting is a hash aggregation with a map-side combine, so the hot
    product ships one partial count per task; the line total is a scalar
    subquery over the same scan.
    """
    total = raw_sales.select(F.count(F.lit(1))).scalar()
    counts = (
        raw_sales.where(F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key")
        .agg(F.count(F.lit(1)).alias("est_lines"))
    )
    return counts.where(F.col("est_lines") >= F.lit(share) * total).select(
        "sls_prd_key", "est_lines", (F.col("est_lines") / total).alias("est_share")
    )


# -- folder-level queries -----------------------------------------------------


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return customer_report(star.fact_sales, star.dim_customers)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    n_lines = read_raw(spark, folder, "crm_sales_details").count()  # stated by the table's files
    return product_report(star.fact_sales, star.dim_products, n_lines)


def sales_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend(G.Star(spark, folder).fact_sales)


def sales_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return running_total(G.Star(spark, folder).fact_sales)


def sales_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return category_by_year(star.fact_sales, star.dim_products)


def sales_category_share(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return category_share(star.fact_sales, star.dim_products)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return country_sales(star.fact_sales, star.dim_customers)


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return top_products(star.fact_sales, star.dim_products)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return order_summary(G.Star(spark, folder).fact_sales)


def ship_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return lead_times(G.Star(spark, folder).fact_sales)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts(G.Star(spark, folder).fact_sales)


def sales_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return layer_reconciliation(
        star.raw["crm_sales_details"], star.silver["crm_sales_details"], star.fact_sales
    )


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_month_estimate(G.Star(spark, folder).fact_sales)


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    return sales_quantiles_by_category(star.fact_sales, star.dim_products)


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_products(read_raw(spark, folder, "crm_sales_details"))


# -- product versions in force ----------------------------------------------------


def with_version_in_force(sales: DataFrame, products: DataFrame, n_versions: int | None = None) -> DataFrame:
    """Cleansed sales lines with the product version in force on their order date.

    A version is in force from its start through its end date (open when
    the end is NULL).  Product numbers match ignoring case and trailing
    spaces; a number current under two category prefixes matches twice.
    Lines without an order date or a version in force keep NULL version
    columns.  The versions are a size-checked lookup keyed by product
    number, with the date range as an extra join condition; ``n_versions``
    is their number where it is known.
    """
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    versions = products.select(
        match_key("prd_key").alias("_vk"),
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_start_dt").alias("version_start"),
        F.col("prd_end_dt").alias("_version_end"),
        F.col("prd_cost").alias("version_cost"),
    )

    def in_force(left: DataFrame, right: DataFrame):
        d = left["sls_order_dt"]
        return (d >= right["version_start"]) & (right["_version_end"].isNull() | (d <= right["_version_end"]))

    joined = lookup_join(lines, versions, "_pk", "_vk", right_rows=n_versions, extra=in_force, spread_by=["sls_ord_num", "sls_cust_id"])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        "product_id",
        "category_id",
        "version_start",
        "version_cost",
    )


def margin_by_month(lines: DataFrame) -> DataFrame:
    """Monthly sales against the cost of the product versions in force.

    Lines with a cost, quantity and amount count towards costed sales and
    cost; the others are counted as uncosted.
    """
    costed = (
        F.col("version_cost").isNotNull() & F.col("quantity").isNotNull() & F.col("sales_amount").isNotNull()
    )
    cost = F.col("quantity").cast("long") * F.col("version_cost").cast("long")
    monthly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(~costed, 1)).alias("n_uncosted_lines"),
            F.sum(F.when(costed, F.col("sales_amount").cast("long"))).alias("costed_sales"),
            F.sum(F.when(costed, cost)).alias("total_cost"),
        )
    )
    return monthly.withColumn("margin", F.col("costed_sales") - F.col("total_cost"))


def sales_with_product_version(spark: SparkSession, folder: str) -> DataFrame:
    star = G.Star(spark, folder)
    # Cleansing keeps every product version, and the raw table's files state their number of rows.
    n_versions = star.raw["crm_prd_info"].count()
    return with_version_in_force(star.silver["crm_sales_details"], star.silver["crm_prd_info"], n_versions)


def report_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return margin_by_month(sales_with_product_version(spark, folder))
