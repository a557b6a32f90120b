"""Table-level cleansing steps: each takes and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.dates import int_to_date, null_after, truncate_to_date
from sluice.functions.measures import repaired_amount, repaired_price
from sluice.functions.parsing import MAX_TEXT
from sluice.functions.text import (
    UNKNOWN,
    decode,
    key_part,
    merge_synonyms,
    remove_chars,
    standardize,
    strip_prefix,
    strip_spaces,
)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces at both ends of each listed column."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def stamp_load_time(df: DataFrame, load_ts: dt.datetime, col: str = "dwh_create_time") -> DataFrame:
    """Add the load timestamp (without time zone).

    The literal is built from its text, so neither the Python process's
    nor the session's time zone can shift the stamped wall-clock time.
    """
    text = load_ts.replace(tzinfo=None).isoformat(sep=" ")
    return df.withColumn(col, F.lit(text).cast("timestamp_ntz"))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions."""
    return df.where(F.col(end_col).isNull())


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and order columns under new names: ``{new: old}``."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def conform(
    df: DataFrame, schema: T.StructType, max_len: int = MAX_TEXT, keep: Sequence[str] = ()
) -> DataFrame:
    """Fit ``df`` to ``schema``: column order, casts, and a text length limit.

    Text longer than ``max_len`` raises, failing the write that evaluates
    it rather than silently truncating.  ``keep`` names extra columns
    carried along unchanged after the schema's columns.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            c = F.when(
                F.length(c) > max_len,
                F.raise_error(F.lit(f"{f.name}: value longer than {max_len} characters")).cast("string"),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)


# -- single-rule steps, usable with DataFrame.transform ----------------------------


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN) -> DataFrame:
    """Replace a code column by its label (stripped, case-insensitive lookup)."""
    return df.withColumn(col, decode(col, mapping, default))


def merge_spellings(
    df: DataFrame, col: str, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> DataFrame:
    """Map several spellings of a value to one label."""
    return df.withColumn(col, merge_synonyms(col, groups, default))


def standardize_values(
    df: DataFrame, col: str, aliases: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> DataFrame:
    """Canonical names for known aliases; blanks become ``blank``; others pass through stripped."""
    return df.withColumn(col, standardize(col, aliases, blank))


def split_key(df: DataFrame, col: str, prefix_out: str, prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Split a composite key: characters 1..prefix_len (``-`` read as ``_``) and the rest.

    The rest (from ``rest_from``) replaces ``col``; it is empty when the
    key is shorter and NULL when the key is NULL.
    """
    return df.withColumns(
        {
            prefix_out: F.replace(key_part(col, 1, prefix_len), F.lit("-"), F.lit("_")),
            col: key_part(col, rest_from),
        }
    )


def fill_default(df: DataFrame, col: str, value) -> DataFrame:
    """Replace NULL by ``value``; other values (negative ones too) stay."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def truncate_to_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day from each listed column."""
    return df.withColumns({c: truncate_to_date(c) for c in cols})


def int_columns_to_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Read ``yyyyMMdd`` integer columns as dates (see :func:`int_to_date`)."""
    return df.withColumns({c: int_to_date(c, strict) for c in cols})


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price together, both from the raw row."""
    return df.withColumns(
        {amount: repaired_amount(amount, qty, price), price: repaired_price(amount, qty, price)}
    )


def strip_id_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (any letter case)."""
    return df.withColumn(col, strip_prefix(col, prefix))


def remove_characters(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Delete every occurrence of each character in ``chars``."""
    return df.withColumn(col, remove_chars(col, chars))


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """NULL for dates after ``as_of``; old dates stay."""
    return df.withColumn(col, null_after(col, as_of))


def prefer_source(df: DataFrame, first: str, second: str, out: str, unknown: str = UNKNOWN) -> DataFrame:
    """``first`` unless it is unknown or NULL; then ``second``; then ``unknown``."""
    return df.withColumn(out, F.coalesce(F.nullif(F.col(first), F.lit(unknown)), F.col(second), F.lit(unknown)))
