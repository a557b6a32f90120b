"""Loads that fail keep the old table; streams read tables stored as one file or as a folder of parts."""

from __future__ import annotations

import pytest

from sluice.functions.measures import repaired_amount, repaired_price
from sluice.operators.quality import amount_violations
from sluice.plans import gold, incremental, loads, silver
from sluice.schemas import EXTRACT_LINES, SALES
from sluice.sources.extracts import TooManyRejects
from sluice.sources.tables import read_lines
from sluice.sources.warehouse import Warehouse
from sluice.streaming import sales as ST
from tests.compare import _key, rows_of_spark


def in_order(df):
    return sorted(rows_of_spark(df)[1], key=_key)


def test_failed_switch_keeps_the_old_table(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    wh.replace(spark.range(3), "silver", "t")
    monkeypatch.setattr(Warehouse, "_rename", lambda self, fs, source, target: False)
    with pytest.raises(RuntimeError):
        wh.replace(spark.range(9), "silver", "t")
    assert wh.read("silver", "t").count() == 3


@pytest.mark.parametrize("fails", ["cleanse_all", "build_fact_sales"])
def test_failed_refresh_keeps_all_layers(spark, sf0001, tmp_path, monkeypatch, fails):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    tables = [("bronze", "crm_cust_info"), ("silver", "crm_cust_info"), ("gold", "dim_customers")]
    for layer, name in tables:
        wh.replace(spark.range(3), layer, name)

    def stop(*args, **kwargs):
        raise ValueError("stopped by the test")

    monkeypatch.setattr(loads.S if fails == "cleanse_all" else loads.G, fails, stop)
    with pytest.raises(ValueError, match="stopped by the test"):
        loads.refresh(wh, read_lines(spark, sf0001))
    assert [wh.read(*table).count() for table in tables] == [3, 3, 3]


def test_stored_tables_read_back_after_two_runs(spark, sf0001):
    for store, rows, layer, name in [
        (loads.store_customers, silver.silver_customers, "silver", "crm_cust_info"),
        (loads.store_categories, silver.silver_categories, "silver", "erp_px_cat_g1v2"),
        (loads.publish_products, gold.dim_products, "gold", "dim_products"),
    ]:
        expected = in_order(rows(spark, sf0001))
        first, second = store(spark, sf0001), store(spark, sf0001)
        assert in_order(first) == in_order(second) == expected
        assert in_order(Warehouse(spark).read(layer, name)) == expected
    assert spark.newSession().table("dim_products").count() == second.count()


def test_stream_of_a_folder_of_parts(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    # A file that holds only a header, made up for the test.
    header = spark.createDataFrame([(-1, "source_crm/sales_details_900.csv", 1, "sls_ord_num\r")], EXTRACT_LINES)
    lines.unionByName(header).repartition(3).write.parquet(f"{tmp_path}/extract_lines.parquet")
    single = {r[0]: r for r in rows_of_spark(ST.stream_load_counts(spark, sf0001))[1]}
    parts = {r[0]: r for r in rows_of_spark(ST.stream_load_counts(spark, str(tmp_path)))[1]}
    assert parts.pop("source_crm/sales_details_900.csv")[1:4] == (0, 0, 0)
    assert parts == single
    assert ST.stream_bronze_sales(spark, str(tmp_path)).count() == ST.stream_bronze_sales(spark, sf0001).count() > 0


def test_amounts_beyond_int_are_reported(spark):
    row = spark.createDataFrame([(100, 100_000, 100_000)], "sls_sales int, sls_quantity int, sls_price int")
    assert amount_violations(row, "sls_sales", "sls_quantity", "sls_price").count() == 1


def test_amounts_that_do_not_fit_are_missing(spark):
    rows = [(None, 100_000, 100_000, None), (5, 100_000, 100_000, None), (-(2**31), -1, None, None), (None, 2, -(2**31), None), (7, 7, 1, 7)]
    df = spark.createDataFrame([r[:3] for r in rows], "a int, q int, p int")
    got = df.select(repaired_amount("a", "q", "p"), repaired_price("a", "q", "p")).collect()
    assert [r[0] for r in got] == [None, None, None, None, 7]
    assert [r[1] for r in got] == [100_000, 100_000, None, None, 1]


def test_delivery_with_too_many_bad_lines_changes_nothing(spark, sf0001, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    incremental.start_sales(wh, spark.read.schema(SALES.schema).parquet(f"{sf0001}/crm_sales_details.parquet"))
    before = incremental.cleansed_sales(wh).count()
    # Deliberately corrupted lines, made up for the test.
    bad = [(i, "source_crm/sales_details_901.csv", i + 2, "not,a,sale") for i in range(11)]
    with pytest.raises(TooManyRejects):
        incremental.append_sales(wh, spark.createDataFrame(bad, EXTRACT_LINES))
    assert incremental.cleansed_sales(wh).count() == before
    assert wh.read("quarantine", f"delivery_{SALES.table}").count() == 11
