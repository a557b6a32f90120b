"""The line parser agrees with a plain-Python statement of the rules on generated lines."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.schemas import PRODUCTS, SALES
from sluice.sources.extracts import parse_extract, rejected_lines
from tests.compare import _key

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _value(field: str | None, kind: str):
    """(ok, value) for one field under the extract rules."""
    if field is None:
        return True, None
    if kind == "text":
        return len(field) <= 50, field
    if kind in INT_RANGE:
        if not re.fullmatch(r"-?[0-9]+", field, flags=re.ASCII):
            return False, None
        v = int(field)
        lo, hi = INT_RANGE[kind]
        return lo <= v <= hi, v
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", field, flags=re.ASCII)
    if not m or (kind == "date" and m.group(4) is not None):
        return False, None
    try:
        day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return False, None
    if kind == "date":
        return True, day
    if m.group(4) is None:
        return True, dt.datetime(day.year, day.month, day.day)
    h, mi, s = int(m.group(4)), int(m.group(5)), int(m.group(6))
    if h > 23 or mi > 59 or s > 59:
        return False, None
    return True, dt.datetime(day.year, day.month, day.day, h, mi, s)


def brute_force(line: str, extract) -> tuple | None:
    """Typed row for an accepted line, None for a rejected one."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if len(fields) != len(extract.columns):
        return None
    row = []
    for raw, (_, kind) in zip(fields, extract.columns):
        ok, value = _value(raw if raw != "" else None, kind)
        if not ok:
            return None
        row.append(value)
    return tuple(row)


_int_like = st.one_of(
    st.integers(-(2**31), 2**31 - 1).map(str),
    st.integers(-(2**64), 2**64).map(str),
    st.sampled_from(["", "+5", " 5", "5 ", "1e3", "-0", "007", "٣", "12\r", "--1", "0x1F", "9" * 30]),
)
_date_like = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["", "2023-02-29", "2024-02-29", "2023-13-01", "2023-1-05", "20230105", "0000-01-01", "2023-04-31"]),
)
_time_like = st.one_of(
    st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31)).map(
        lambda t: t.replace(microsecond=0).isoformat(sep=" ")
    ),
    _date_like,
    st.sampled_from(["2023-01-01 24:00:00", "2023-01-01 23:59:60", "2023-01-01 7:05:00", "2023-01-01T10:00:00"]),
)
# Made-up text fields, including quotes, padding and over-long values.
_text_like = st.one_of(
    st.text(alphabet=st.characters(blacklist_characters=",\r\n"), max_size=55),
    st.sampled_from(['"quoted"', " padded ", "x" * 50, "y" * 51, "Österreich"]),
)
_KIND = {"text": _text_like, "int": _int_like, "bigint": _int_like, "date": _date_like, "timestamp": _time_like}


def _line(extract):
    fields = st.tuples(*[_KIND[k] for _, k in extract.columns]).map(lambda fs: ",".join(fs))
    broken = st.one_of(fields, fields.map(lambda s: s + ",extra"), fields.map(lambda s: s.rsplit(",", 1)[0]))
    return st.tuples(broken, st.booleans()).map(lambda t: t[0] + ("\r" if t[1] else ""))


def _check(spark, extract, lines):
    rows = [(i + 2, f"{extract.file_prefix}_000.csv", i + 2, line) for i, line in enumerate(lines)]
    rows.append((1, f"{extract.file_prefix}_000.csv", 1, "header"))
    df = spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string")
    got = sorted((tuple(r) for r in parse_extract(df, extract).collect()), key=_key)
    expected_rows = [brute_force(line, extract) for line in lines]
    want = sorted((r for r in expected_rows if r is not None), key=_key)
    assert got == want
    rejected = sorted(r["line_id"] for r in rejected_lines(df, extract).collect())
    assert rejected == [i + 2 for i, r in enumerate(expected_rows) if r is None]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(_line(SALES), min_size=20, max_size=120))
def test_sales_lines(spark, lines):
    _check(spark, SALES, lines)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(_line(PRODUCTS), min_size=20, max_size=120))
def test_product_lines(spark, lines):
    _check(spark, PRODUCTS, lines)


def _int_date_reference(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    s = str(v)
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    values=st.lists(
        st.one_of(
            st.none(),
            st.integers(-(2**31), 2**31 - 1),
            st.integers(10_000_000, 99_999_999),
            st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(
                lambda d: int(d.strftime("%Y%m%d"))
            ),
        ),
        min_size=50,
        max_size=300,
    )
)
def test_int_dates_match_the_calendar(spark, values):
    from sluice.functions.dates import int_to_date

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r["i"]: r["d"] for r in df.select("i", int_to_date("v").alias("d")).collect()}
    assert [got[i] for i in range(len(values))] == [_int_date_reference(v) for v in values]
