"""Deliveries applied incrementally and streamed equal their batch definitions."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sluice.plans import incremental as I
from sluice.plans.reference_sql import reference_sql
from sluice.sources.tables import read_lines, read_raw
from sluice.sources.warehouse import Warehouse
from sluice.streaming import sales as ST
from tests.compare import _key, assert_same, duck

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "name", ["upsert_silver_customers", "upsert_silver_products", "append_silver_sales"]
)
def test_incremental_matches_reference(spark, sf001, con, name):
    assert_same(getattr(I, name)(spark, sf001), con, SQL[name])


@pytest.mark.parametrize("name", ["stream_bronze_sales", "stream_daily_sales", "stream_load_counts"])
def test_stream_matches_reference(spark, sf001, con, name):
    assert_same(getattr(ST, name)(spark, sf001), con, SQL[name])


def test_reapplying_a_delivery_changes_nothing(spark, sf0001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "reapply"))
    lines = read_lines(spark, sf0001)
    I.start_customers(wh, read_raw(spark, sf0001, "crm_cust_info"))
    I.start_sales(wh, read_raw(spark, sf0001, "crm_sales_details"))
    I.upsert_customers(wh, lines)
    I.append_sales(wh, lines)
    customers = sorted((tuple(r) for r in wh.read("silver", "crm_cust_info").collect()), key=_key)
    sales = wh.read("silver", "crm_sales_details").count()
    I.upsert_customers(wh, lines)
    assert I.append_sales(wh, lines) == 0
    assert sorted((tuple(r) for r in wh.read("silver", "crm_cust_info").collect()), key=_key) == customers
    assert wh.read("silver", "crm_sales_details").count() == sales


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    # The delivery arrives as one Parquet file per source file: half of them,
    # a stop, then the rest and a restart from the same checkpoint.
    src = os.path.join(scratch, "arrivals")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf0001, "extract_lines.parquet"))
    files = sorted(set(table.column("source_file").to_pylist()))
    home = os.path.join(scratch, "restart-home")

    def arrive(names):
        for f in names:
            part = table.filter(pc.equal(table.column("source_file"), f))
            pq.write_table(part, os.path.join(src, f"extract_lines_{files.index(f):03d}.parquet"))

    def run():
        for q in ST.start_bronze_sales(ST.line_stream(spark, src, max_files=1), home):
            q.awaitTermination()

    arrive(files[: len(files) // 2])
    run()
    arrive(files[len(files) // 2 :])
    run()
    run()
    got = spark.read.parquet(os.path.join(home, "rows"))
    assert_same(got, duck(sf0001), SQL["stream_bronze_sales"])


def test_daily_totals_stream_restart(spark, sf0001, scratch):
    # The delivery's lines arrive in two halves (by line id); the stream stops
    # after the first half and restarts from its checkpoint for the second.
    src = os.path.join(scratch, "daily-arrivals")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf0001, "extract_lines.parquet"))
    ids = table.column("line_id")
    middle = sorted(ids.to_pylist())[len(ids) // 2]
    home = os.path.join(scratch, "daily-home")
    wh = Warehouse(spark, home)

    def run():
        ST.start_daily_sales(ST.line_stream(spark, src, max_files=1), wh, home).awaitTermination()

    pq.write_table(table.filter(pc.less(ids, middle)), os.path.join(src, "extract_lines_000.parquet"))
    run()
    first = wh.read("streams", "daily_sales").count()
    pq.write_table(table.filter(pc.greater_equal(ids, middle)), os.path.join(src, "extract_lines_001.parquet"))
    run()
    assert first > 0
    assert_same(wh.read("streams", "daily_sales"), duck(sf0001), SQL["stream_daily_sales"])
