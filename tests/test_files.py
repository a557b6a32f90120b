"""Extract files on disk load exactly like the same lines from a table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.plans import loads as L
from sluice.schemas import EXTRACTS
from sluice.sources.extracts import TooManyRejects, parse_extract
from sluice.sources.files import lines_from_files
from sluice.sources.tables import read_lines
from sluice.sources.warehouse import Warehouse
from tests.compare import _key


def _write_files(sf_dir: str, out: str) -> None:
    table = pq.read_table(os.path.join(sf_dir, "extract_lines.parquet")).to_pylist()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in table:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = os.path.join(out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        text = "\n".join(line for _, line in sorted(rows))
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)  # no final line end, as some deliveries have


def test_files_give_the_same_rows_as_lines(spark, sf0001, scratch):
    out = os.path.join(scratch, "delivery-files")
    _write_files(sf0001, out)
    from_files = lines_from_files(spark, out)
    from_table = read_lines(spark, sf0001)
    a = from_files.select("source_file", "line_no", "line")
    b = from_table.select("source_file", "line_no", "line")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for e in EXTRACTS:
        x = sorted((tuple(r) for r in parse_extract(from_files, e).collect()), key=_key)
        y = sorted((tuple(r) for r in parse_extract(from_table, e).collect()), key=_key)
        assert x == y, e.table


def test_line_numbers_survive_split_files(spark, scratch):
    out = os.path.join(scratch, "big-file")
    os.makedirs(os.path.join(out, "source_crm"))
    path = os.path.join(out, "source_crm", "sales_details_000.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(f"line {i:07d}" for i in range(1, 200_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        got = lines_from_files(spark, out)
        assert got.rdd.getNumPartitions() > 1
        wrong = got.where(F.rtrim(F.col("line"), F.lit("\r")) != F.format_string("line %07d", F.col("line_no"))).count()
        assert wrong == 0
        assert got.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write(folder, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_load_from_files_at_any_split_size(spark, sf0001, scratch):
    out = os.path.join(scratch, "delivery-files-2")
    _write_files(sf0001, out)
    # Invented rows: a carriage return inside a name, and a line that ends in two of them.
    _write(out, "source_crm/cust_info_900.csv", "header\r\n1,CX1,An\rna,B,S,F,2020-01-01\r\n2,CX2,Ed,B,S,F,2020-01-01\r\r\n\n")
    wh = Warehouse(spark, os.path.join(scratch, "from-files"))
    results = []
    for size in ("700", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            results.append(L.load_bronze_files(wh, out))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        customers = {r["cst_id"]: r for r in wh.read("bronze", "crm_cust_info").where("cst_id < 10").collect()}
        assert customers.keys() == {1} and customers[1]["cst_firstname"] == "An\rna"
        bad = wh.read("quarantine", "crm_cust_info").where(F.col("source_file").endswith("_900.csv"))
        assert sorted(tuple(r) for r in bad.select("line_no", "line").collect()) == [(3, "2,CX2,Ed,B,S,F,2020-01-01\r\r"), (4, "")]
    assert results[0] == results[1]
    lines = read_lines(spark, sf0001)
    for loaded, extract in zip(results[0], EXTRACTS):
        own = lines.where(F.col("source_file").startswith(extract.file_prefix))
        more = (1, 3) if extract.table == "crm_cust_info" else (0, 0)
        assert loaded.n_files == own.select("source_file").distinct().count() + more[0]
        assert loaded.n_rows + loaded.n_rejected == own.where("line_no <> 1").count() + more[1]


def test_a_file_with_too_many_bad_lines_leaves_them_to_look_at(spark, sf0001, scratch):
    out = os.path.join(scratch, "delivery-files-3")
    _write_files(sf0001, out)
    wh = Warehouse(spark, os.path.join(scratch, "from-bad-files"))
    L.load_bronze_files(wh, out)
    before = wh.read("bronze", "crm_sales_details").count()
    # Deliberately corrupted lines, made up for the test.
    _write(out, "source_crm/sales_details_900.csv", "header\n" + "not a sale\n" * 11)
    with pytest.raises(TooManyRejects):
        L.load_bronze_files(wh, out)
    assert wh.read("bronze", "crm_sales_details").count() == before
    assert wh.read("quarantine", "crm_sales_details").where("line = 'not a sale'").count() == 11


def test_a_table_without_files_fails_the_load(spark, scratch):
    out = os.path.join(scratch, "delivery-files-4")
    _write(out, "source_crm/cust_info.csv", "header\n")
    with pytest.raises(L.MissingFiles, match="crm_prd_info"):
        L.load_bronze_files(Warehouse(spark, os.path.join(scratch, "from-few-files")), out)
