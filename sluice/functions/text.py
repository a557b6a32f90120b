"""Text expressions shared by the cleansing rules and the checks.

Source systems compare text the way a case-insensitive, pad-ignoring
collation does: 'ab1 ' equals 'AB1', but ' AB1' does not.  Spark compares
bytes, so every join, grouping or lookup on text goes through
:func:`match_key`, and stored values stay as they came.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.util import as_col

#: Value written for an unknown or missing code.
UNKNOWN = "n/a"


def match_key(c: Column | str) -> Column:
    """Comparison key: equal ignoring letter case and trailing spaces.

    Leading spaces still count.  NULL stays NULL, so NULL never matches.
    """
    return F.upper(F.rtrim(as_col(c)))


def strip_spaces(c: Column | str) -> Column:
    """Remove space characters at both ends; tabs and inner spaces stay."""
    return F.trim(as_col(c))


def has_leading_spaces(c: Column | str) -> Column:
    """True when the value starts with a space.

    Mirrors a pad-ignoring comparison of the value with its trimmed form:
    trailing spaces alone compare equal, so only leading ones count.
    NULL gives NULL, which a filter treats as false.
    """
    c = as_col(c)
    return F.rtrim(c) != F.trim(c)


def differs_from_trimmed(c: Column | str) -> Column:
    """True when the value has spaces at either end."""
    c = as_col(c)
    return c != F.trim(c)


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Look up a code after stripping spaces and ignoring case.

    ``mapping`` keys are upper-case codes.  NULL or an unknown code gives
    ``default``.
    """
    code = F.upper(F.trim(as_col(c)))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def merge_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> Column:
    """Map several spellings to one label, e.g. F or FEMALE to Female."""
    flat = {spelling.upper(): label for label, spellings in groups.items() for spelling in spellings}
    return decode(c, flat, default)


def standardize(
    c: Column | str, aliases: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> Column:
    """Replace known aliases by a canonical value; keep anything else.

    The value is stripped of spaces at both ends first.  Aliases are
    compared ignoring case.  An empty or NULL value gives ``blank``; any
    other value passes through stripped, with its own case.
    """
    t = F.trim(as_col(c))
    key = F.upper(t)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for canonical, spellings in aliases.items():
        out = out.when(key.isin([s.upper() for s in spellings]), F.lit(canonical))
    return out.otherwise(t)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched ignoring case."""
    c = as_col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
        F.substring(c, n + 1, 2**31 - 1),
    ).otherwise(c)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(as_col(c), chars, "")


def key_part(c: Column | str, start: int, length: int | None = None) -> Column:
    """Characters from 1-based ``start``; empty past the end, NULL if NULL."""
    return F.substring(as_col(c), start, length if length is not None else 2**31 - 1)
