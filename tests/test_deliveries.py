"""Deliveries applied, stopped, repeated and withdrawn give the tables of one load over all their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sluice.plans import silver as S
from sluice.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from sluice.sources.extracts import parse_extract
from sluice.sources.tables import read_lines, read_raw
from sluice.sources.warehouse import Warehouse
from sluice.streaming import sales as ST
from tests.compare import _key, rows_of_spark


def in_order(df):
    return sorted(rows_of_spark(df)[1], key=_key)


def all_rows(spark, folder, extract, *deliveries):
    rows = read_raw(spark, folder, extract.table)
    for lines in deliveries:
        rows = rows.unionByName(parse_extract(lines, extract))
    return rows


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    first, second = (read_lines(spark, sf0001, name) for name in ("extract_lines", "next_extract_lines"))
    return first, second, second.join(first.select("source_file").distinct(), "source_file", "left_anti")


def check_cleansed(spark, folder, tables, *deliveries):
    """Tables equal those cleansed from all rows at once, and ERP rows are the last delivered of their key."""
    for extract, cleanse in ((CUSTOMERS, S.cleanse_customers), (PRODUCTS, S.cleanse_products), (SALES, S.cleanse_sales)):
        expected = cleanse(all_rows(spark, folder, extract, *deliveries))
        assert in_order(tables.wh.read("silver", extract.table)) == in_order(expected)
    rows = rows_of_spark(S.silver_locations(spark, folder))[1]
    for lines in deliveries:
        new = rows_of_spark(S.cleanse_locations(parse_extract(lines, LOCATIONS)))[1]
        keys = {r[0].rstrip(" ").upper() for r in new if r[0] is not None}
        rows = [r for r in rows if r[0] is None or r[0].rstrip(" ").upper() not in keys] + new
    assert in_order(tables.wh.read("silver", LOCATIONS.table)) == sorted(rows, key=_key)


@pytest.mark.parametrize("customers_first", [False, True])
def test_streamed_sales_find_their_customers_in_any_order(spark, sf0001, tmp_path, lines, customers_first):
    first, second, new_in_second = lines
    raw = read_raw(spark, sf0001, CUSTOMERS.table)
    is_sale = F.col("source_file").startswith(SALES.file_prefix)
    parts = [both.where(is_sale if i % 2 == customers_first else ~is_sale) for i in range(2) for both in (second, first)]
    home, wh = f"{tmp_path}/home", Warehouse(spark, f"{tmp_path}/home")
    # One file arrives at a time, and the stream stops and starts again in between.
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/arriving/part-{i}.parquet")
        stream = ST.start_sales_with_customer(ST.line_stream(spark, f"{tmp_path}/arriving/*.parquet", max_files=1), wh, home)
        stream.awaitTermination()
        assert stream.exception() is None
    ST.store_batch(wh, first)  # as if a batch were run again
    newest = S.cleanse_customers(all_rows(spark, sf0001, CUSTOMERS, first, second))
    numbers = {r["cst_id"]: r["cst_key"] for r in newest.collect()}
    accepted = parse_extract(first, SALES).unionByName(parse_extract(new_in_second, SALES))
    expected = [(*r[:3], numbers.get(r[2]), *r[3:]) for r in rows_of_spark(S.cleanse_sales(accepted))[1]]
    assert in_order(ST.sales_with_customer(wh, raw)) == sorted(expected, key=_key)
    assert ST.quarantined_lines(wh).where(is_sale).count() > 0
