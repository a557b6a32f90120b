"""Accounts of one person against a comparison of all pairs, and predictions against what then happened.

All names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.groups import linked_groups
from sluice.plans import predictions as P
from sluice.plans.same_person import same_person

ACCOUNT = "customer_id long, first_name string, last_name string, birthdate string, country string"


def groups_of(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_linked_groups(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    links = [*zip(chain, chain[1:]), *((rng.randint(0, 300), rng.randint(0, 300)) for _ in range(150)), (7, 7), (7, 7)]
    got = {r["node"]: r["root"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in groups_of(links).items() if x != r}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_accounts_of_one_person(spark):
    rng = random.Random(6)
    word = lambda: rng.choice([None, *("".join(rng.choice("abÉé ") for _ in range(rng.randint(0, 4))) for _ in range(12))])
    rows = [(rng.randint(-60, 60), word(), word(), rng.choice([None, "1990-01-01", "1990-01-01", "1985-05-05"]), "x") for _ in range(150)]
    named = [(i, f"{f} {l}".lower(), b) for i, f, l, b, _ in rows if None not in (f, l, b)]
    links = [(i, j) for i, a, x in named for j, b, y in named if x == y and one_edit(a, b)]
    root = groups_of(links)
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    got = same_person(spark.createDataFrame(rows + rows[:20], ACCOUNT))
    assert sorted(map(tuple, got.collect())) == sorted((i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1)
    assert same_person(spark.createDataFrame([], ACCOUNT)).isEmpty()


def test_returning_customers_are_told_apart(spark, sf001):
    rows = P.predict_returning_customers(spark, sf001).collect()
    past = [r for r in rows if r["as_of"] == dt.date(2026, 10, 1)]
    yes, no = ([r["probability"] for r in past if r["returned"] is v] for v in (True, False))
    assert len(yes) + len(no) == len(past)
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.75 * len(yes) * len(no)
    assert abs(sum(yes + no) / len(past) - len(yes) / len(past)) <= 0.05
    assert all(r["returned"] is None and 0 <= r["probability"] <= 1 for r in rows if r not in past)


def test_chance_depends_on_the_past_alone(spark):
    rng = random.Random(7)
    days = [(c, dt.date(2025, 1, 1) + dt.timedelta(rng.randint(0, 700))) for c in range(40) for _ in range(c % 9)]
    as_of = dt.date(2026, 10, 1)
    df = spark.createDataFrame(days, "customer_id long, day date")
    chances = lambda d: {r["customer_id"]: pytest.approx(r["probability"]) for r in P.returning_customers(d, as_of).collect()}
    assert chances(df) == chances(df.where(F.col("day") < F.lit(as_of)))
    assert set(chances(df)) == {c for c, d in days if d < as_of}
    new = spark.createDataFrame([(1, dt.date(2026, 9, 1))], "customer_id long, day date")
    assert [tuple(r) for r in P.returning_customers(new, as_of).collect()] == [(as_of, 1, False, 0.5)]


def test_more_lines_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "LINES_PER_TASK", 10)
    day = F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 7).cast("int"))
    sales = spark.range(200).select(F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("customer_id"), day.alias("day"))
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long")
    days = P.buying_days(sales, customers)
    assert days.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, days.collect())) == [(c, dt.date(2026, 1, 1 + d)) for c in (1, 2) for d in range(7)]


def test_chances_are_plain_column_expressions(spark):
    days = [(c, dt.date(2025, 1 + m, 1)) for c in range(20) for m in range(c % 12)]
    chances = P.returning_customers(spark.createDataFrame(days, "customer_id long, day date"), dt.date(2026, 1, 1))
    assert "UDF" not in chances._jdf.queryExecution().executedPlan().toString()


def test_demand_forecast_beats_last_year(spark, sf001):
    rows = P.forecast_product_demand(spark, sf001).collect()
    units = {(r["product_number"], r["order_month"]): r["units"] for r in P.monthly_units(P.S.silver_sales(spark, sf001)).collect()}
    assert all(r["forecast"] >= 0 for r in rows)
    assert len(rows) == sum(12 * len({p for p, m in units if m.year < year}) for year in (2026, 2027))
    past = [r for r in rows if r["order_month"].year == 2026]
    assert all(r["units"] == units.get((r["product_number"], r["order_month"]), 0) for r in past)
    last_year = lambda r: units.get((r["product_number"], r["order_month"].replace(year=2025)), 0)
    error = sum((r["forecast"] - r["units"]) ** 2 for r in past)
    assert error <= 0.75 * sum((last_year(r) - r["units"]) ** 2 for r in past)


def test_new_products_are_averaged_since_their_first_sale(spark):
    sold = [("a", dt.date(2025, 11, 1), 6), ("b", dt.date(2020, 1, 1), 24), ("c", dt.date(2026, 1, 1), 5), ("d", dt.date(2025, 12, 1), -3)]
    got = P.expected_units(spark.createDataFrame(sold, "product_number string, order_month date, units long"), 2026).collect()
    assert {r["product_number"]: r["mean_1"] for r in got} == {"a": 3.0, "b": 0.0, "d": 0.0}
