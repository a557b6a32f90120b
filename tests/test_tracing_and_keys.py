"""Delivered lines traced to the tables they reach, and keys that outlast deliveries."""

from __future__ import annotations

from collections import Counter

import pytest

from sluice.plans import silver as S
from sluice.plans.tracing import trace
from sluice.schemas import CUSTOMERS, EXTRACT_LINES, EXTRACTS, PRODUCTS
from sluice.sources.extracts import parse_extract
from sluice.sources.tables import read_lines


def test_traced_lines_add_up_to_the_tables(spark, sf0001):
    lines = read_lines(spark, sf0001)
    traced = trace(lines).collect()
    assert len({r["line_id"] for r in traced}) == len(traced)
    n = Counter((r["table_name"], r["last_layer"]) for r in traced)
    for extract in EXTRACTS:
        accepted = sum(k for (table, layer), k in n.items() if table == extract.table and layer != "rejected")
        assert accepted == parse_extract(lines, extract).count()
    assert n[CUSTOMERS.table, "gold"] == S.cleanse_customers(parse_extract(lines, CUSTOMERS)).count()
    products = S.cleanse_products(parse_extract(lines, PRODUCTS))
    assert n[PRODUCTS.table, "gold"] == products.where("prd_end_dt IS NULL").count()


def test_first_of_equal_lines_gets_further(spark):
    # Made-up extract lines.
    customers, products = f"{CUSTOMERS.file_prefix}_1.csv", f"{PRODUCTS.file_prefix}_1.csv"
    customer = lambda i, day="2026-01-01": f"{i},CX1,Ann,Lee,S,F,{day}"
    product = "5,AA-BB-P1,Bolt,3,M,2020-01-01 00:00:00,"
    texts = [(customers, customer(1)), (customers, customer(1)), (customers, customer("")), (customers, customer(1, "2025-01-01")),
             (products, product), (products, product), (products, "not a product")]
    rows = [(i, file, i + 2, text) for i, (file, text) in enumerate(texts)]
    got = {r["line_id"]: r["last_layer"] for r in trace(spark.createDataFrame(rows, EXTRACT_LINES)).collect()}
    assert got == {0: "gold", 1: "bronze", 2: "bronze", 3: "bronze", 4: "gold", 5: "silver", 6: "rejected"}
