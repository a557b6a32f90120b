"""Expressions that turn one comma-separated extract line into typed fields.

The extracts use no quoting: every comma splits, quotes are ordinary
characters, an empty field is NULL and other text is kept exactly.  Each
parser returns a pair ``(value, error)``: ``error`` is a short reason when
the field is malformed and NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.util import as_col

#: Longest text a raw column may hold.
MAX_TEXT = 50

# Whole-field patterns.  \z anchors at the very end, so a field that ends in a
# line terminator never passes as a number or date.  Calendar dates run from
# year 0001, so year 0000 is rejected.
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def without_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the end of the line, if present."""
    c = as_col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields, keeping empty ones at the end."""
    return F.split(as_col(line), ",", -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based) as text; empty gives NULL."""
    return F.nullif(F.get(fields, i), F.lit(""))


def parse_text(raw: Column, name: str, max_len: int = MAX_TEXT) -> tuple[Column, Column]:
    err = F.when(F.length(raw) > max_len, F.lit(f"{name}: text over {max_len} characters"))
    return raw, err


def parse_integer(raw: Column, name: str, spark_type: str) -> tuple[Column, Column]:
    """Optional minus and decimal digits that fit ``spark_type`` (int or bigint)."""
    shaped = raw.rlike(_INTEGER)
    value = F.when(shaped, raw.try_cast(spark_type))
    err = F.when(
        raw.isNotNull() & (~shaped | value.isNull()),
        F.lit(f"{name}: not a {spark_type} integer"),
    )
    return value, err


def parse_date(raw: Column, name: str) -> tuple[Column, Column]:
    """A real date written yyyy-MM-dd."""
    value = F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    err = F.when(raw.isNotNull() & value.isNull(), F.lit(f"{name}: not a yyyy-MM-dd date"))
    return value, err


def parse_timestamp(raw: Column, name: str) -> tuple[Column, Column]:
    """yyyy-MM-dd (midnight) or yyyy-MM-dd HH:mm:ss, as a timestamp without zone."""
    day = F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    full = F.when(
        raw.rlike(_TIMESTAMP),
        F.try_make_timestamp_ntz(
            F.regexp_extract(raw, _TIMESTAMP, 1).cast("int"),
            F.regexp_extract(raw, _TIMESTAMP, 2).cast("int"),
            F.regexp_extract(raw, _TIMESTAMP, 3).cast("int"),
            F.regexp_extract(raw, _TIMESTAMP, 4).cast("int"),
            F.regexp_extract(raw, _TIMESTAMP, 5).cast("int"),
            F.regexp_extract(raw, _TIMESTAMP, 6).cast("int"),
        ),
    )
    value = F.coalesce(day.cast("timestamp_ntz"), full)
    err = F.when(
        raw.isNotNull() & value.isNull(),
        F.lit(f"{name}: not a yyyy-MM-dd[ HH:mm:ss] timestamp"),
    )
    return value, err
