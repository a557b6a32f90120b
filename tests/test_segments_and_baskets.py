"""Order statistics, baskets, column profiles and unknown keys against plain Python, on small invented rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sluice.operators.joins import missing_references
from sluice.operators.ranks import values_at_ranks
from sluice.plans.customers_and_baskets import bought_together, customer_segments
from sluice.plans.profiles import profile_columns
from sluice.schemas import EXTRACTS


def test_values_at_ranks(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 0, 7, rng.randint(-50, 50)]) for _ in range(500)]
    real = sorted(v for v in values if v is not None)
    ranks = [1, 2, 100, len(real), len(real) + 1]
    got = values_at_ranks(spark.createDataFrame([(v,) for v in values], "v int"), "v", ranks)
    assert got == [real[r - 1] if r <= len(real) else None for r in ranks]
    assert values_at_ranks(spark.createDataFrame([], "v int"), "v", [1]) == [None]


def test_equal_customers_score_equally(spark):
    rng = random.Random(2)
    fact = [(f"o{i % 70}", rng.choice([None, *range(1, 14)]), rng.choice([None, f"2026-0{rng.randint(1, 9)}-01"]), rng.choice([None, 5, 9])) for i in range(150)]
    df = spark.createDataFrame(fact, "order_number string, customer_key long, order_date string, sales_amount int")
    dims = spark.createDataFrame([(k, f"CX{k}") for k in range(1, 20)], "customer_key long, customer_number string")
    got = customer_segments(df.withColumn("order_date", F.col("order_date").cast("date")), dims).collect()
    assert {r["customer_key"] for r in got} == {k for _, k, day, _ in fact if k and day}
    for column, score, sign in (("recency_days", "recency_score", -1), ("n_orders", "frequency_score", 1), ("total_sales", "monetary_score", 1)):
        for r in got:
            worse = sum(sign * other[column] < sign * r[column] for other in got)
            assert r[score] == 1 + 5 * worse // len(got)


@pytest.mark.parametrize("part", [3, 1000])
def test_pairs_of_wide_and_narrow_baskets(spark, part):
    rng = random.Random(3)
    orders = {f"o{i}": {f"p{rng.randint(0, 25):02d}" for _ in range(rng.choice([1, 2, 5, 40]))} for i in range(40)}
    items = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_number string, product string")
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    sold = Counter(p for ps in orders.values() for p in ps)
    got = {(r[0], r[1]): tuple(r)[2:] for r in bought_together(items, part).collect()}
    assert got == {(a, b): (n, sold[a], sold[b], pytest.approx(n * 40 / (sold[a] * sold[b]))) for (a, b), n in together.items()}
    assert bought_together(items.limit(0), part).count() == 0


def test_profile_of_empty_tables_has_every_column(spark):
    profile = profile_columns({e.table: spark.createDataFrame([], e.schema) for e in EXTRACTS}).collect()
    assert len(profile) == 32 and all(tuple(r)[2:] == (0, 0, 0, None, None) for r in profile)


def test_profile_scans_each_table_once(spark, sf0001):
    from sluice.plans.profiles import profile_raw_columns

    plan = profile_raw_columns(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(EXTRACTS)


@pytest.mark.parametrize(("parents", "reported"), [([], {None, 1, 2}), ([1], {2}), ([1, None], set()), ([None], set())])
def test_keys_not_in_the_parent(spark, parents, reported):
    child = spark.createDataFrame([(None,), (1,), (2,)], "k int")
    parent = spark.createDataFrame([(p,) for p in parents], "p int")
    assert {r[0] for r in missing_references(child, F.col("k"), parent, F.col("p")).collect()} == reported
