"""Physical plans: built-in expressions only, bounded top-k, pushed-down scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import joins
from sluice.plans import checks, customers_and_baskets, gold, reports, silver
from sluice.sources.tables import read_raw

PLANNED = {
    "silver_customers": silver.silver_customers,
    "silver_sales": silver.silver_sales,
    "fact_sales": gold.fact_sales,
    "customer_history": checks.check_customer_history,
    "check_sales_unknown_products": checks.check_sales_unknown_products,
    "quality_check_suite": checks.quality_check_suite,
    "report_customers": reports.report_customers,
    "top_products_by_category": reports.top_products_by_category,
    "cohort_retention": reports.cohort_retention,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(PLANNED[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_newest_customer_row_keeps_one_row_per_task_before_the_shuffle(spark, sf0001):
    plan = _plan(silver.silver_customers(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2


def test_top_products_limits_rows_per_category_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.top_products_by_category(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_fact_uses_checked_broadcasts_of_two_key_columns(spark, sf0001):
    plan = _plan(gold.fact_sales(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_raw_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(checks.check_bad_order_date_ints(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sls_order_dt), LessThanOrEqual(sls_order_dt,0)]" in plan
    assert "ReadSchema: struct<sls_order_dt:int>" in plan


def test_row_level_checks_share_a_scan(spark, sf0001):
    for table, rules in checks.row_rules().items():
        plan = _plan(checks.Q.count_violations(read_raw(spark, sf0001, table), rules))
        assert plan.count("FileScan") == 1


@pytest.fixture
def unsized(spark):
    """Spark broadcasts nothing on its own, as with tables too large for that."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_product_versions_are_broadcast_by_their_known_number(spark, sf0001, unsized):
    assert "SortMergeJoin" not in _plan(reports.sales_with_product_version(spark, sf0001))


def test_facts_stay_in_place_to_find_those_without_product(spark, sf0001, unsized):
    assert "SortMergeJoin" not in _plan(checks.check_facts_without_product(spark, sf0001))


def test_pairs_of_products_stay_in_place_to_take_their_totals(spark, unsized):
    items = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o2", "a")], "order_number string, product string")
    assert _plan(customers_and_baskets.bought_together(items)).count("BroadcastHashJoin") == 2


def test_category_report_computes_the_sales_once(spark):
    year = F.make_date(F.lit(2020) + F.col("id") % 3, F.lit(5), F.lit(1))
    fact = spark.range(12).select((F.col("id") % 2).alias("product_key"), year.alias("order_date"), F.col("id").alias("sales_amount"))
    dims = spark.createDataFrame([(0, "x"), (1, None)], "product_key long, category string")
    report = reports.category_by_year(fact.where("NOT (product_key = 1 AND order_date = '2021-05-01')"), dims)
    assert _plan(report).count("Range (") == 1
    assert {tuple(r) for r in report.collect()} == {
        ("x", 2020, 6, None), ("x", 2021, 14, 6), ("x", 2022, 10, 14), (None, 2020, 12, None), (None, 2022, 16, None),
    }


def test_large_dimensions_move_only_the_columns_that_are_read(spark, sf0001):
    star = gold.Star(spark, sf0001)
    sales = star.silver["crm_sales_details"]
    fact = gold.build_fact_sales(sales, star.dim_products, star.dim_customers, n_products=10**9, n_customers=10**9)
    assert "sls_price" not in fact.select("order_date")._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_lines_are_not_sorted_to_meet_a_large_dimension(spark, sf0001, unsized, monkeypatch):
    star = gold.Star(spark, sf0001)
    sales = star.silver["crm_sales_details"]
    sized = star.dim_products, star.dim_customers, star.n_products, 10**9
    plan = _plan(gold.build_fact_sales(sales, *sized))
    assert "ShuffledHashJoin" not in plan and "SortMergeJoin" not in plan  # ids close together: lines stay in place
    monkeypatch.setattr(joins, "PACKED_ROW", 10**9)  # as with ids too far apart to be packed
    plan = _plan(gold.build_fact_sales(sales, *sized))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_cohorts_compute_the_sales_once(spark):
    month = F.make_date(F.lit(2020), F.lit(1) + F.col("id") % 4, F.lit(9))
    fact = spark.range(10).select((F.col("id") % 3).alias("customer_key"), month.alias("order_date"))
    report = reports.cohorts(fact.where("NOT (customer_key = 1 AND order_date < '2020-02-01')"))
    assert _plan(report).count("Range (") == 1
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert {tuple(r) for r in report.collect()} == {
        (jan, 0, 2, 2), (jan, 1, 2, 2), (jan, 2, 2, 2), (jan, 3, 1, 2), (feb, 0, 1, 1), (feb, 2, 1, 1),
    }


def test_product_report_moves_each_line_once(spark):
    """Counting different orders and customers in one aggregation would copy every line for each of the two."""
    day = F.make_date(F.lit(2020), F.lit(1) + F.col("id") % 4, F.lit(9))
    rows = spark.range(240).select(
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("o"), F.col("id") % 50)).alias("order_number"),
        (F.col("id") % 12).alias("product_key"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 9).alias("customer_key"),
        day.alias("order_date"), *[F.col("id").cast("int").alias(c) for c in ("sales_amount", "quantity", "price")],
    )
    dims = spark.range(13).select(F.col("id").alias("product_key"), F.lit("n").alias("product_number"), F.lit("c").alias("category"))
    one_is_hot = rows.withColumn("product_key", F.when(F.col("sales_amount") % 3 > 0, 3).when(F.col("sales_amount") % 11 > 0, F.col("product_key")))
    assert "Expand" not in _plan(reports.product_report(rows, dims))
    for fact in (rows, one_is_hot):
        lines = [r for r in fact.collect() if r["product_key"] is not None]
        got = {r["product_key"]: r for r in reports.product_report(fact, dims).collect()}
        assert set(got) == {r["product_key"] for r in lines}
        for key, r in got.items():
            own = [x for x in lines if x["product_key"] == key]
            assert r["n_orders"] == len({x["order_number"] for x in own} - {None})
            assert r["n_customers"] == len({x["customer_key"] for x in own} - {None})
            assert r["total_sales"] == sum(x["sales_amount"] for x in own)
            assert r["avg_price"] == pytest.approx(sum(x["price"] for x in own) / len(own))
            assert (r["first_sale_date"], r["last_sale_date"]) == (min(x["order_date"] for x in own), max(x["order_date"] for x in own))


def test_lead_times_are_computed_in_methods_that_java_compiles(spark, sf0001):
    """Methods of over 8,000 bytes are interpreted, which takes several times as long."""
    star = gold.Star(spark, sf0001)
    sales = star.silver["crm_sales_details"]
    fact = gold.build_fact_sales(sales, star.dim_products, star.dim_customers, n_products=star.n_products, n_customers=10**9)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        code = reports.lead_times(fact)._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
