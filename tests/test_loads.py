"""Loads write whole tables, survive failures and give the same result twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import loads as L
from sluice.plans import silver as S
from sluice.schemas import EXTRACTS, SALES
from sluice.sources.extracts import TooManyRejects, all_rejected_lines, parse_extract
from sluice.sources.tables import read_all_raw, read_lines
from sluice.sources.warehouse import Warehouse
from tests.compare import _key


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_rows_and_rejects_account_for_every_line(spark, sf001):
    lines = read_lines(spark, sf001)
    data = lines.where(F.col("line_no") != 1).count()
    accepted = sum(parse_extract(lines, e).count() for e in EXTRACTS)
    rejects = all_rejected_lines(lines)
    assert accepted + rejects.count() == data
    assert rejects.select("line_id").distinct().count() == rejects.count()
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_refresh_twice_gives_the_same_tables(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "refresh-twice"))
    lines = read_lines(spark, sf0001)
    first = ordered(L.report_seconds_free(L.refresh(wh, lines)))
    fact = ordered(wh.read("gold", "fact_sales"))
    second = ordered(L.report_seconds_free(L.refresh(wh, lines)))
    assert first == second
    assert len(first) == 15
    assert ordered(wh.read("gold", "fact_sales")) == fact
    # Every fact key refers to the published dimensions.
    dims = wh.read("gold", "dim_products").select("product_key")
    assert wh.read("gold", "fact_sales").where(F.col("product_key").isNotNull()).join(
        dims, "product_key", "left_anti"
    ).count() == 0


def test_failed_load_keeps_previous_table(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "failing-load"))
    raw = read_all_raw(spark, sf0001)
    L.load_silver_tables(wh, raw)
    before = ordered(wh.read("silver", "crm_cust_info"))
    # A made-up first name longer than the 50-character limit fails the load.
    long_name = "x" * 51
    bad = dict(raw)
    bad["crm_cust_info"] = raw["crm_cust_info"].withColumn("cst_firstname", F.lit(long_name))
    with pytest.raises(Exception):
        L.load_silver_tables(wh, bad)
    assert ordered(wh.read("silver", "crm_cust_info")) == before


def test_too_many_rejects_stops_the_load(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "reject-limit"))
    lines = read_lines(spark, sf0001)
    L.load_bronze_tables(wh, lines)
    sales_before = wh.read("bronze", SALES.table).count()
    # Made-up broken lines: eleven sales lines with a wrong field count in one file.
    extra = spark.createDataFrame(
        [(10_000_000 + i, "source_crm/sales_details_999.csv", i + 2, "broken,line\r") for i in range(11)],
        "line_id long, source_file string, line_no int, line string",
    )
    with pytest.raises(TooManyRejects):
        L.load_bronze_tables(wh, lines.unionByName(extra))
    assert wh.read("bronze", SALES.table).count() == sales_before


def test_silver_load_report_counts(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "silver-report"))
    raw = read_all_raw(spark, sf0001)
    results = L.load_silver_tables(wh, raw)
    expected = {t: df.count() for t, df in S.cleanse_all(raw).items()}
    assert {r.table: r.n_rows for r in results} == expected
