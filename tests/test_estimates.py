"""Estimates stay within their stated error against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sluice.plans import gold as G
from sluice.plans import reports as R
from sluice.sources.tables import read_raw


def test_distinct_customers_within_five_percent(spark, sf001):
    fact = G.Star(spark, sf001).fact_sales
    est = {r["order_month"]: r for r in R.customers_by_month_estimate(fact).collect()}
    exact = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("d"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["m"]]
        assert e["n_lines"] == r["n"]
        assert abs(e["n_customers_est"] - r["d"]) <= 0.05 * r["d"]


def test_quantiles_within_rank_error(spark, sf001):
    star = G.Star(spark, sf001)
    got = R.sales_quantiles_by_category(star.fact_sales, star.dim_products).collect()
    amounts = (
        R._with_category(star.fact_sales.where(F.col("sales_amount").isNotNull()), star.dim_products)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("sales_amount")).alias("v"))
        .collect()
    )
    values = {r["category"]: r["v"] for r in amounts}
    for r in got:
        v = values[r["category"]]
        n = len(v)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert positions, f"{col} is not a value of the category"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_products_threshold(spark, sf001):
    raw = read_raw(spark, sf001, "crm_sales_details")
    n = raw.count()
    got = {r["sls_prd_key"]: r["est_lines"] for r in R.heavy_products(raw).collect()}
    exact = {
        r["sls_prd_key"]: r["c"]
        for r in raw.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= 0.001 * n
