"""Date expressions for raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.util import as_col

#: Days of each month in a leap year.
MONTH_LENGTHS = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    NULL, 0, a value whose decimal text is not 8 characters long (a minus
    sign counts) and an impossible date such as 20231301 or 20230229 all
    give NULL.  With ``strict=True`` an impossible 8-character value
    raises instead.

    The value is split arithmetically and checked against the length of its
    month, so no text formatting or parsing runs per row.  The expression is
    kept short: Java never compiles a method of over 8,000 bytes, and a report
    reads several dates in one.
    """
    v = as_col(c)
    year = F.call_function("div", v, F.lit(10000))
    month = F.call_function("div", v % 10000, F.lit(100)).cast("int")
    day = v % 100
    eight_digits = v.between(10_000_000, 99_999_999)
    longest = F.get(F.array(*[F.lit(n) for n in MONTH_LENGTHS]), month - 1)  # NULL for an impossible month
    # 29 February is only there in years divisible by 4, but not by 100 unless by 400.
    is_leap_day = lambda years: v % (10_000 * years) == 229
    missing_leap_day = is_leap_day(1) & (~is_leap_day(4) | (is_leap_day(100) & ~is_leap_day(400)))
    valid = (day >= 1) & (day <= longest) & ~missing_leap_day
    parsed = F.when(valid, F.make_date(year, month, day))
    if strict:
        bad = F.raise_error(F.concat(F.lit("impossible yyyyMMdd date: "), v.cast("string")))
        return F.when(eight_digits, F.when(valid, parsed).otherwise(bad.cast("date")))
    return F.when(eight_digits, parsed)


def truncate_to_date(c: Column | str) -> Column:
    """Drop the time of day."""
    return as_col(c).cast("date")


def null_after(c: Column | str, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; earlier dates stay however old."""
    c = as_col(c)
    return F.when(c <= F.lit(as_of), c)


def month_start(c: Column | str) -> Column:
    """First day of the value's calendar month."""
    return F.trunc(as_col(c), "month")
