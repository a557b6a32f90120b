"""Data-quality operators: each returns the rows a person should look at.

A predicate that evaluates to NULL reports nothing, as a SQL WHERE would.
Aggregations use Spark's partial (map-side) aggregation, so a key that
holds a large share of the rows still ships one partial count per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.measures import breaks_amount_rule
from sluice.functions.text import differs_from_trimmed, has_leading_spaces, match_key


def key_violations(df: DataFrame, key: str, out: str = "n_rows") -> DataFrame:
    """Key values on more than one row, plus NULL if it occurs at all."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where((F.col(out) > 1) | F.col(key).isNull())


def repeated_keys(df: DataFrame, keys: Sequence[str], out: str = "n_rows") -> DataFrame:
    """Key values on more than one row (a lone NULL key is not reported)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A text column's domain under pad- and case-insensitive equality.

    Each group is shown as its smallest raw value by code point; NULL is a
    group of its own.
    """
    return df.groupBy(match_key(F.col(col)).alias("_g")).agg(F.min(col).alias(col)).select(col)


def value_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULLs count as equal."""
    return df.select(*cols).distinct()


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def is_padded(*cols: str, side: str = "leading") -> Column:
    """Whether any column carries padding.

    ``side="leading"`` tests for a space in front, as a pad-ignoring
    comparison with the trimmed value does; ``side="both"`` for trailing
    spaces too.
    """
    return any_of({"leading": has_leading_spaces, "both": differs_from_trimmed}[side](c) for c in cols)


def is_out_of_range(
    col: str, low=None, high=None, flag_null: bool = False, low_inclusive: bool = True, high_inclusive: bool = True
) -> Column:
    """Whether a value lies outside the allowed bounds (or is NULL, if flagged)."""
    c = F.col(col)
    tests = [F.lit(False)]
    if low is not None:
        tests.append((c < F.lit(low)) if low_inclusive else (c <= F.lit(low)))
    if high is not None:
        tests.append((c > F.lit(high)) if high_inclusive else (c >= F.lit(high)))
    if flag_null:
        tests.append(c.isNull())
    return any_of(tests)


def is_reversed(*pairs: tuple[str, str]) -> Column:
    """Whether any (earlier, later) pair is the wrong way round."""
    return any_of(F.col(earlier) > F.col(later) for earlier, later in pairs)


def padded_values(df: DataFrame, cols: Sequence[str], side: str = "leading") -> DataFrame:
    """Rows where any listed column carries padding."""
    return df.where(is_padded(*cols, side=side))


def rows_for_key(df: DataFrame, col: str, value) -> DataFrame:
    """Drill down to one key's rows."""
    return df.where(F.col(col) == F.lit(value))


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``check_name, n_rows``: the rows that each rule reports, all counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n_rows")) for name in rules])))


def amount_violations(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples breaking amount = quantity * price > 0."""
    return df.where(breaks_amount_rule(amount, qty, price)).select(amount, qty, price).distinct()
