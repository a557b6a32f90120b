"""Invariants of the cleansed and star layers, and the single-rule steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.text import match_key
from sluice.operators import cleanse as C
from sluice.plans import gold as G
from sluice.plans import silver as S


def test_cleansed_customer_ids_are_unique(spark, sf001):
    c = S.silver_customers(spark, sf001)
    assert c.count() == c.select("cst_id").distinct().count()
    assert c.where(F.col("cst_id").isNull()).count() == 0


def test_each_raw_product_key_has_one_open_version(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_prd_info.parquet")
    groups = raw.select(match_key("prd_key").alias("g")).distinct().count()
    closed = S.cleanse_products(raw)
    assert closed.where(F.col("prd_end_dt").isNull()).count() == groups


def test_fact_has_one_row_per_sales_line_without_fanout(spark, sf001):
    star = G.Star(spark, sf001)
    dims_repeat = (
        star.dim_products.groupBy(match_key("product_number")).count().where("count > 1").count()
        + star.dim_customers.groupBy("customer_id").count().where("count > 1").count()
    )
    fact, sales = star.fact_sales.count(), star.silver["crm_sales_details"].count()
    if dims_repeat == 0:
        assert fact == sales
    else:
        assert fact > sales


def test_dimension_keys_run_one_to_n(spark, sf001):
    star = G.Star(spark, sf001)
    for df, key in ((star.dim_customers, "customer_key"), (star.dim_products, "product_key")):
        n = df.count()
        r = df.agg(F.min(key), F.max(key), F.countDistinct(key)).first()
        assert tuple(r) == (1, n, n)


def test_single_rule_steps(spark):
    df = spark.createDataFrame(
        [("AB-CD-X1", None, " s ", "NASx", "a-b", dt.date(2030, 1, 1), "n/a", "Male", 40, 4, -10, 20240230)],
        "k string, cost int, code string, id string, loc string, bd date, g1 string, g2 string, "
        "a int, q int, p int, d int",
    )
    out = (
        df.transform(lambda d: C.split_key(d, "k", "cat"))
        .transform(lambda d: C.fill_default(d, "cost", 0))
        .transform(lambda d: C.decode_codes(d, "code", {"S": "Single"}))
        .transform(lambda d: C.strip_id_prefix(d, "id", "NAS"))
        .transform(lambda d: C.remove_characters(d, "loc", "-"))
        .transform(lambda d: C.null_future_dates(d, "bd", dt.date(2027, 1, 1)))
        .transform(lambda d: C.prefer_source(d, "g1", "g2", "g"))
        .transform(lambda d: C.repair_measures(d, "a", "q", "p"))
        .transform(lambda d: C.int_columns_to_dates(d, ["d"]))
        .first()
    )
    assert (out["cat"], out["k"], out["cost"], out["code"]) == ("AB_CD", "X1", 0, "Single")
    assert (out["id"], out["loc"], out["bd"], out["g"]) == ("x", "ab", None, "Male")
    assert (out["a"], out["p"], out["d"]) == (40, 10, None)
