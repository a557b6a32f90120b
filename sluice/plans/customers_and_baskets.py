"""Customer segments and products that are bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.joins import BROADCAST_MAX_ROWS
from sluice.operators.ranks import values_at_ranks
from sluice.plans import gold as G
from sluice.plans import silver as S

#: Scores of a segment run from 1 to this.
SCORES = 5

#: Products of one order that a task pairs with as many others.
BASKET_PART = 500


def customer_segments(fact: DataFrame, dim_customers: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Recency, frequency and amount of every buying customer's purchases, each with a score from 1 to 5.

    A score is ``1 + floor(5 * w / N)`` for a customer with ``w`` of the ``N``
    customers strictly worse, so equal values always score equally.  It is 1
    plus the number of cut values that the customer's own exceeds, and the cut
    values are exact order statistics.
    """
    bought = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    # Lines of one order first become one row, so that no distinct count copies the lines.
    orders = bought.groupBy("customer_key", "order_number").agg(
        F.max("order_date").alias("last_date"), F.sum(F.col("sales_amount").cast("long")).alias("amount")
    )
    buyers = (
        orders.groupBy("customer_key")
        .agg(F.max("last_date").alias("last_date"), F.count("order_number").alias("n_orders"), F.sum("amount").alias("amount"))
        .join(dim_customers.select("customer_key", "customer_number"), "customer_key")
        .select(
            "customer_key",
            "customer_number",
            F.date_diff(F.lit(as_of), "last_date").alias("recency_days"),
            "n_orders",
            F.coalesce("amount", F.lit(0)).cast("long").alias("total_sales"),
        )
        .checkpoint()
    )
    n = buyers.count()
    ranks = [-(-n * k // SCORES) for k in range(1, SCORES)]

    def score(goodness: Column) -> Column:
        cuts = values_at_ranks(buyers.select(goodness.alias("goodness")), "goodness", ranks)
        return sum((F.when(goodness > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(1)).cast("int")

    return buyers.select(
        "*",
        score(-F.col("recency_days")).alias("recency_score"),
        score(F.col("n_orders")).alias("frequency_score"),
        score(F.col("total_sales")).alias("monetary_score"),
    )


def baskets(sales: DataFrame) -> DataFrame:
    """``order_number, product``: the different products of each order."""
    items = sales.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product"))
    # Dealt by order before repeats go, so that an order's products already lie together when they are paired.
    return items.where("order_number IS NOT NULL AND product IS NOT NULL").repartition("order_number").distinct()


def bought_together(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """How often each pair of products shares a basket, and how far that exceeds chance.

    Products of one basket meet where the basket lies.  One with more than
    ``part`` products is cut into parts instead, and each two of its parts are
    paired by a task of their own, so that one huge order doesn't hold up a
    single task.
    """
    items = items.checkpoint()
    sizes = items.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    wide = sizes.where("parts > 1")
    usual = items.join(sizes.where("parts = 1"), "order_number", "left_semi")
    usual = usual.withColumnRenamed("product", "product_a").join(usual.withColumnRenamed("product", "product_b"), "order_number")
    dealt = items.join(wide, "order_number")
    own, every = F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    a = dealt.select("order_number", F.col("product").alias("product_a"), own.alias("part_a"), every.alias("part_b"))
    b = dealt.select("order_number", F.col("product").alias("product_b"), every.alias("part_a"), own.alias("part_b"))
    cut = a.join(b, ["order_number", "part_a", "part_b"])
    pairs = usual.select("product_a", "product_b").union(cut.select("product_a", "product_b")).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))

    n_baskets = sizes.count()
    sold = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    n_sold = sold.count()
    # There are far more pairs than products, so pairs stay where they are if the products fit every executor.
    lookup = F.broadcast(sold) if n_sold <= BROADCAST_MAX_ROWS else sold
    named = together.join(lookup.toDF("product_a", "orders_a"), "product_a").join(lookup.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("n_orders").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.select("product_a", "product_b", "n_orders", "orders_a", "orders_b", lift.alias("lift"))


def report_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every buying customer scored by recency, frequency and amount."""
    star = G.Star(spark, folder)
    return customer_segments(star.fact_sales, star.dim_customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that share an order."""
    return bought_together(baskets(S.silver_sales(spark, folder)))
