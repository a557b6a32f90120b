"""Repairs of sales measures.

Both repairs read the raw amount, quantity and price of the same row, so
apply them in one ``select`` rather than chaining ``withColumn`` calls,
which would feed one repaired value into the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.util import as_col


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """quantity * |price| when the amount is NULL, not positive or wrong.

    A comparison with NULL is not true, so an amount that cannot be
    checked stays as it is.  A product too large for the column gives NULL,
    which the checks report, instead of ending the load.
    """
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected.try_cast("int")).otherwise(a)


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """raw amount / quantity, truncated toward zero, when the price is NULL or not positive.

    A zero or NULL quantity gives NULL instead of a division error.
    """
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    return F.when(p.isNull() | (p <= 0), truncating_div(a, q).try_cast("int")).otherwise(p)


def truncating_div(a: Column | str, q: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", as_col(a), F.nullif(as_col(q), F.lit(0)))


def breaks_amount_rule(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """True when amount != quantity * signed price, or any value is NULL or not positive."""
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    return (
        a.isNull()
        | q.isNull()
        | p.isNull()
        | (a <= 0)
        | (q <= 0)
        | (p <= 0)
        | (a != q.cast("long") * p)
    )
