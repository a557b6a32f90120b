"""Hand-written cases for the cleansing, comparison and check rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.dates import int_to_date
from sluice.functions.measures import repaired_amount, repaired_price
from sluice.functions.text import match_key, strip_prefix
from sluice.operators.joins import enrich, missing_references, orphan_rows
from sluice.operators.keys import gap_free_key
from sluice.operators.quality import distinct_values, key_violations
from sluice.plans import silver as S


def test_text_keys_ignore_case_and_trailing_spaces_only(spark):
    left = spark.createDataFrame([("ab1 ",), (" AB1",)], "k string")
    right = spark.createDataFrame([("AB1", 1)], "id string, v int")
    out = enrich(left, [(right, "k", "id")]).orderBy("k").collect()
    assert [(r["k"], r["v"]) for r in out] == [(" AB1", None), ("ab1 ", 1)]


@pytest.mark.parametrize(
    "parents, expected",
    [([1], {2}), ([1, None], set()), ([], {None, 1, 2})],
)
def test_not_in_rules(spark, parents, expected):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(p,) for p in parents], "k int")
    got = missing_references(child, F.col("k"), parent, F.col("k"))
    assert {r["k"] for r in got.collect()} == expected


def test_orphans_include_null_keys(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    got = orphan_rows(fact, "k", dim, "k").collect()
    assert sorted((r["k"] is None, r["k"] or 0) for r in got) == [(False, 2), (True, 0)]


@pytest.mark.parametrize(
    "a, q, p, sales, price",
    [
        (None, 4, 10, 40, 10),
        (0, 4, 10, 40, 10),
        (-40, 4, 10, 40, 10),
        (47, 4, 10, 40, 10),
        (42, 4, None, 42, 10),
        (60, 4, -10, 40, 15),
        (40, 4, 0, 0, 10),
        (40, 0, None, 40, None),
        (None, 4, None, None, None),
        (-42, 4, None, None, -10),
    ],
)
def test_measure_repairs_read_raw_values(spark, a, q, p, sales, price):
    df = spark.createDataFrame([(a, q, p)], "a int, q int, p int")
    r = df.select(repaired_amount("a", "q", "p").alias("s"), repaired_price("a", "q", "p").alias("p")).first()
    assert (r["s"], r["p"]) == (sales, price)


def test_int_dates(spark):
    vals = [20240229, 20230229, 20231301, -1234567, 0, None, 1234, 2023121, 20231231]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = [r[0] for r in df.select(int_to_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, dt.date(2023, 12, 31)]
    with pytest.raises(Exception):
        spark.createDataFrame([(20231301,)], "v int").select(int_to_date("v", strict=True)).collect()


def test_strip_prefix_removes_one_prefix(spark):
    df = spark.createDataFrame([("NASNAS1",), ("XNAS1",), (None,), ("nas7",)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c", "NAS")).collect()] == ["NAS1", "XNAS1", None, "7"]


def test_future_birth_dates_become_null(spark):
    raw = spark.createDataFrame(
        [("A", S.AS_OF, "f"), ("B", S.AS_OF + dt.timedelta(days=1), " male "), ("C", dt.date(1900, 1, 1), None)],
        "cid string, bdate date, gen string",
    )
    got = {r["cid"]: (r["bdate"], r["gen"]) for r in S.cleanse_demographics(raw).collect()}
    assert got == {"A": (S.AS_OF, "Female"), "B": (None, "Male"), "C": (dt.date(1900, 1, 1), "n/a")}


def test_same_start_versions_close_by_id(spark):
    raw = spark.createDataFrame(
        [
            (2, "AB-CD-X1", "n", 1, "M", dt.datetime(2020, 1, 1), None),
            (1, "ab-cd-x1 ", "n", 1, "M", dt.datetime(2020, 1, 1), None),
            (3, "XY-CD-X1", "n", 1, "M", dt.datetime(2021, 1, 1), None),
        ],
        "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    got = {r["prd_id"]: r["prd_end_dt"] for r in S.cleanse_products(raw).collect()}
    # The lower id ends the day before the shared start; the other key stays open.
    assert got == {1: dt.date(2019, 12, 31), 2: None, 3: None}


def test_customer_ties_pick_the_same_winner_under_any_partitioning(spark):
    rows = [
        (1, "K2", "b", "x", "S", "F", dt.date(2020, 1, 1)),
        (1, "K1", "a", "x", "M", "M", dt.date(2020, 1, 1)),
        (1, "K0", "z", "x", "M", "M", None),
        (None, "K9", "n", "x", "M", "M", dt.date(2025, 1, 1)),
    ]
    schema = (
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    )
    for parts in (1, 3):
        raw = spark.createDataFrame(rows, schema).repartition(parts)
        out = S.cleanse_customers(raw).collect()
        assert [(r["cst_id"], r["cst_key"], r["cst_marital_status"]) for r in out] == [(1, "K1", "Married")]


def test_gap_free_keys_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7 % 13).alias("b"), "id")
    for buckets in (1, 4, 11):
        keyed = gap_free_key(df, [F.col("a").asc(), F.col("b").asc(), F.col("id").asc()], "k", n_buckets=buckets)
        got = [(r["a"], r["b"], r["id"], r["k"]) for r in keyed.collect()]
        got.sort(key=lambda t: t[3])
        assert [t[3] for t in got] == list(range(1, 5001))
        assert [t[:3] for t in got] == sorted(t[:3] for t in got)


def test_key_violations_report_a_single_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = sorted((r["k"] is None, r["k"] or 0, r["n_rows"]) for r in key_violations(df, "k").collect())
    assert got == [(False, 1, 2), (True, 0, 1)]


def test_profiles_group_pad_and_case_insensitively(spark):
    df = spark.createDataFrame([("R ",), ("r",), (" R",), ("",), (" ",), (None,)], "v string")
    got = sorted((r["v"] is None, r["v"] or "") for r in distinct_values(df, "v").collect())
    assert got == [(False, ""), (False, " R"), (False, "R "), (True, "")]


def test_match_key_keeps_leading_spaces(spark):
    df = spark.createDataFrame([(" ab ",)], "v string")
    assert df.select(match_key("v")).first()[0] == " AB"


def test_padding_sides(spark):
    from sluice.operators.quality import padded_values

    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "v string")
    assert sorted(r["v"] for r in padded_values(df, ["v"]).collect()) == [" a"]
    assert sorted(r["v"] for r in padded_values(df, ["v"], side="both").collect()) == [" a", "a "]


def test_validity_by_position_equals_window(spark, sf001):
    from sluice.functions.text import match_key
    from sluice.operators.windows import close_validity
    from sluice.sources.tables import read_raw

    raw = read_raw(spark, sf001, "crm_prd_info")
    # A made-up hot group: many versions with a NULL key next to the real ones.
    hot = spark.range(0, 3000).select(
        (F.col("id") + 10**9).alias("prd_id"),
        F.lit(None).cast("string").alias("prd_key"),
        F.lit("n").alias("prd_nm"),
        F.lit(1).alias("prd_cost"),
        F.lit("M").alias("prd_line"),
        F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(id % 700, 0, 0, 0)").alias("prd_start_dt"),
        F.lit(None).cast("timestamp_ntz").alias("prd_end_dt"),
    )
    both = raw.unionByName(hot)
    args = (both, match_key("prd_key"), "prd_start_dt", ["prd_id"], "end")
    by_window = close_validity(*args, strategy="window")
    by_position = close_validity(*args, strategy="position")
    cols = ["prd_id", "prd_key", "prd_start_dt", "end"]
    a = by_window.select(cols).exceptAll(by_position.select(cols)).count()
    b = by_position.select(cols).exceptAll(by_window.select(cols)).count()
    assert (a, b) == (0, 0)
    assert by_position.count() == both.count()


def test_rank_by_position_equals_window(spark, sf001):
    from sluice.operators.windows import rank_versions
    from sluice.sources.tables import read_raw

    raw = read_raw(spark, sf001, "crm_cust_info")
    # A made-up hot customer id with many undated and dated rows.
    hot = spark.range(0, 2000).select(
        F.lit(77).cast("long").alias("cst_id"),
        F.concat(F.lit("K"), (F.col("id") % 13).cast("string")).alias("cst_key"),
        F.lit("n").alias("cst_firstname"),
        F.lit("x").alias("cst_lastname"),
        F.lit("S").alias("cst_marital_status"),
        F.lit("F").alias("cst_gndr"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.expr("date_add(date'2020-01-01', cast(id % 300 as int))")).alias("cst_create_date"),
    )
    rows = raw.unionByName(hot)
    by_window = rank_versions(rows, ["cst_id"], S.customer_recency(), "r", strategy="window")
    by_position = rank_versions(rows, ["cst_id"], S.customer_recency(), "r", strategy="position")
    # Identical rows may swap ranks, so compare each (row, rank) multiset.
    assert by_window.exceptAll(by_position).count() == 0
    assert by_position.exceptAll(by_window).count() == 0


def test_load_stamp_ignores_time_zones(spark):
    from sluice.operators.cleanse import stamp_load_time

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = stamp_load_time(spark.range(1), dt.datetime(2027, 1, 1, 0, 0, 0)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["dwh_create_time"] == dt.datetime(2027, 1, 1, 0, 0, 0)


def test_year_zero_is_not_a_date(spark):
    from sluice.schemas import DEMOGRAPHICS
    from sluice.sources.extracts import parse_extract, rejected_lines

    lines = spark.createDataFrame(
        [
            (1, "source_erp/CUST_AZ12_000.csv", 1, "CID,BDATE,GEN"),
            (2, "source_erp/CUST_AZ12_000.csv", 2, "A,0000-01-01,F"),
            (3, "source_erp/CUST_AZ12_000.csv", 3, "B,0001-01-01,F"),
        ],
        "line_id long, source_file string, line_no int, line string",
    )
    assert [r["cid"] for r in parse_extract(lines, DEMOGRAPHICS).collect()] == ["B"]
    assert [r["line_id"] for r in rejected_lines(lines, DEMOGRAPHICS).collect()] == [2]


def test_rows_of_one_key(spark):
    from sluice.operators.quality import rows_for_key

    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string")
    assert [tuple(r) for r in rows_for_key(df, "k", 1).collect()] == [(1, "a"), (1, "a")]
