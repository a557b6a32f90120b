"""The shuffled, salted join path gives the same rows as a broadcast join."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import joins as J
from sluice.plans import gold as G
from tests.compare import _key


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_salted_join_equals_plain_join(spark):
    # One key holds most of the left rows; the right side repeats a key and misses others.
    left = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("k"),
        "id",
    ).union(spark.createDataFrame([(None, -1)], "k string, id long"))
    right = spark.createDataFrame(
        [("HOT", 1), ("K3", 2), ("K3", 3), ("K7", 4)], "rk string, v int"
    )
    hot = J.hot_keys(left, "k")
    assert list(hot) == ["HOT"] and hot["HOT"] > 1
    salted = J.salted_left_join(left, right, "k", "rk", hot)
    plain = left.join(right, left["k"] == right["rk"], "left").drop("rk")
    assert _rows(salted.select("k", "id", "v")) == _rows(plain.select("k", "id", "v"))


def test_fact_without_broadcast_equals_fact_with_it(spark, sf0001):
    star = G.Star(spark, sf0001)
    expected = _rows(star.fact_sales)
    sales = star.silver["crm_sales_details"]
    # Dimension sizes above the broadcast bound force the shuffled, salted joins.
    shuffled = G.build_fact_sales(sales, star.dim_products, star.dim_customers, n_products=10**9, n_customers=10**9)
    plan = shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert _rows(shuffled) == expected


def test_a_key_with_one_row_in_200_is_spread_where_tasks_are_many(spark):
    left = spark.range(0, 20000).select(F.when(F.col("id") % 200 == 0, -1).otherwise(F.col("id")).alias("k"), "id")
    right = spark.createDataFrame([(-1, "often"), (7, "once")], "rk long, v string")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        hot = J.hot_keys(left, "k")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert hot == {-1: 5}
    salted = J.salted_left_join(left, right, "k", "rk", hot)
    assert _rows(salted) == _rows(left.join(right, left["k"] == right["rk"], "left").drop("rk"))


def test_no_job_runs_to_choose_a_join(spark):
    left, right = spark.createDataFrame([("a",)], "k string"), spark.createDataFrame([("a", 1)], "rk string, v int")
    spark.sparkContext.setJobGroup("choose", "planning")
    J.lookup_join(left, right, "k", "rk")
    J.orphan_rows(left, "k", right, "rk")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("choose")


def test_version_join_without_broadcast_equals_broadcast(spark, sf0001):
    from sluice.functions.text import match_key
    from sluice.plans import reports as R

    star = G.Star(spark, sf0001)
    sales, products = star.silver["crm_sales_details"], star.silver["crm_prd_info"]
    expected = _rows(R.with_version_in_force(sales, products))
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    versions = products.select(match_key("prd_key").alias("_vk"), "prd_id", "prd_start_dt", "prd_end_dt")

    def in_force(left, right):
        d = left["sls_order_dt"]
        return (d >= right["prd_start_dt"]) & (right["prd_end_dt"].isNull() | (d <= right["prd_end_dt"]))

    # A row count above the bound forces the shuffled, salted route.
    shuffled = J.lookup_join(lines, versions, "_pk", "_vk", right_rows=10**9, extra=in_force)
    got = _rows(shuffled.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id"))
    want = sorted(((r[0], r[1], r[2], r[3], r[4], r[5]) for r in expected), key=_key)
    assert got == want


def test_null_probe_keys_are_spread_but_never_match(spark):
    left = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 100).cast("string")).alias("k"), "id"
    )
    right = spark.createDataFrame([(str(i), i) for i in range(0, 100, 7)], "rk string, v long")
    salted = J.salted_left_join(left, right, "k", "rk", hot={})
    plain = left.join(right, left["k"] == right["rk"], "left").drop("rk")
    assert _rows(salted) == _rows(plain)


def test_lines_stay_in_place_where_no_customer_key_is_read(spark, monkeypatch):
    """Repeated keys still multiply the lines, also those whose value is NULL."""
    monkeypatch.setattr(J, "BROADCAST_MAX_ROWS", 5)
    left = spark.createDataFrame([(k, n) for n, k in enumerate([1, 1, 2, 3, 4, None, 9] * 20)], "k long, n long")
    right = spark.createDataFrame([(1, 10), (2, 20), (2, None), (3, None), (4, 40), (None, 50)], "rk long, v long")
    joined = J.value_join(left, right, "k", "rk", "v", right_rows=6, spread_by=["n"])
    plain = left.join(right, left["k"] == right["rk"], "left").drop("rk")
    assert _rows(joined.select("k", "n", "v")) == _rows(plain)
    assert _rows(joined.select("n")) == _rows(plain.select("n"))
    assert "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" not in joined.select("n")._jdf.queryExecution().optimizedPlan().toString()


def test_neighbouring_keys_are_packed_and_no_line_moves(spark, monkeypatch):
    """Keys below zero, at both ends of a block, repeated, missing or with a NULL value are found as by a plain join."""
    monkeypatch.setattr(J, "BROADCAST_MAX_ROWS", 60)
    known = [k for k in range(-130, 200) if k % 7]
    right = spark.createDataFrame(
        [(k, 5_000_000_000 + 3 * k) for k in known] + [(63, 1_000_000_000 + 5 * 10**9), (64, None), (70, None), (None, 5_000_000_000)],
        "rk long, v long",
    )
    left = spark.createDataFrame([(k, n) for n, k in enumerate([None, *range(-200, 300), 2**62, -(2**63)])], "k long, n long")
    joined = J.value_join(left, right, "k", "rk", "v", right_rows=right.count(), spread_by=["n"])
    plain = left.join(right, left["k"] == right["rk"], "left").drop("rk")
    assert _rows(joined.select("k", "n", "v")) == _rows(plain)
    assert "_salt" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_held" not in joined.select("n")._jdf.queryExecution().optimizedPlan().toString()
