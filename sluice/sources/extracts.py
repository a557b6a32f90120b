"""Parse raw extract lines into typed rows and quarantined rejects.

A delivery arrives as text lines (``extract_lines``: line_id, source_file,
line_no, line).  Each extract's files share a name prefix.  Line 1 of every
file is a header.  Parsing is a narrow, map-only projection over the lines:
no shuffle, no Python, and the prefix filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import parsing as P
from sluice.schemas import EXTRACTS, Extract

#: A file with more rejected lines than this fails its load.
MAX_REJECTS_PER_FILE = 10

_PARSERS = {
    "text": lambda raw, name: P.parse_text(raw, name),
    "int": lambda raw, name: P.parse_integer(raw, name, "int"),
    "bigint": lambda raw, name: P.parse_integer(raw, name, "bigint"),
    "date": P.parse_date,
    "timestamp": P.parse_timestamp,
}


def lines_of(lines: DataFrame, extract: Extract) -> DataFrame:
    """Data lines (header excluded) of the files that belong to ``extract``."""
    return lines.where(
        F.col("source_file").startswith(extract.file_prefix) & (F.col("line_no") != 1)
    )


def _typed_fields(fields: Column, extract: Extract) -> tuple[list[Column], Column]:
    """Typed values of one line's ``fields`` and the reason it is rejected (or NULL)."""
    n = len(extract.columns)
    values: list[Column] = []
    errors: list[Column] = []
    for i, (name, kind) in enumerate(extract.columns):
        value, err = _PARSERS[kind](P.field(fields, i), name)
        values.append(value.alias(name))
        errors.append(err)
    count_error = F.when(
        F.size(fields) != n,
        F.format_string(f"expected {n} fields, found %d", F.size(fields)),
    )
    return values, F.coalesce(count_error, *errors)


def _fields_of_line() -> Column:
    return P.split_fields(P.without_trailing_cr(F.col("line")))


def parsed_lines(lines: DataFrame, extract: Extract) -> DataFrame:
    """Data lines with typed fields and a ``reason`` (NULL when accepted).

    The typed row is emitted through ``inline`` of a one-element array.
    A filter on the generator's output is not pushed below it, so the
    split line is computed once per line; a plain projection would let
    the optimizer push ``reason`` filters down and inline the split into
    every field test.
    """
    values, reason = _typed_fields(F.col("_fields"), extract)
    row = F.struct(
        F.col("line_id"), F.col("source_file"), F.col("line_no"), F.col("line"), reason.alias("reason"), *values
    )
    return (
        lines_of(lines, extract)
        .select("line_id", "source_file", "line_no", "line", _fields_of_line().alias("_fields"))
        .select(F.inline(F.array(row)))
    )


def extract_of_file() -> Column:
    """Name of the raw table whose extract a line's file belongs to (NULL if none)."""
    out = None
    for e in EXTRACTS:
        cond = F.col("source_file").startswith(e.file_prefix)
        out = F.when(cond, F.lit(e.table)) if out is None else out.when(cond, F.lit(e.table))
    return out


def reject_reason_any() -> Column:
    """Why a data line is rejected under its own extract's layout (NULL when accepted).

    Lines are matched to an extract by file-name prefix in one projection,
    so a mixed stream of all six extracts is checked in a single pass.
    Expects a ``_fields`` column holding the split line.
    """
    out = None
    for e in EXTRACTS:
        _, reason = _typed_fields(F.col("_fields"), e)
        cond = F.col("source_file").startswith(e.file_prefix)
        out = F.when(cond, reason) if out is None else out.when(cond, reason)
    return out


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their split fields in ``_fields``."""
    return lines.withColumn("_fields", _fields_of_line())


def accepted(parsed: DataFrame, extract: Extract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the accepted lines among parsed ones."""
    return parsed.where(F.col("reason").isNull()).select(*extract.names, *keep)


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected lines among parsed ones, with a short reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "line", "reason")


def parse_extract(lines: DataFrame, extract: Extract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of every accepted line, in file column order, repeats kept.

    ``keep`` names line columns (such as ``source_file``) to carry along
    after the typed columns.
    """
    return accepted(parsed_lines(lines, extract), extract, keep)


def rejected_lines(lines: DataFrame, extract: Extract) -> DataFrame:
    """Every data line of ``extract`` that fails its layout, with a short reason."""
    return rejected(parsed_lines(lines, extract))


def all_rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines of all six extracts."""
    out = None
    for extract in EXTRACTS:
        part = rejected_lines(lines, extract)
        out = part if out is None else out.unionByName(part)
    return out


def rejects_per_file(rejects: DataFrame) -> DataFrame:
    """Reject count per source file."""
    return rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rejected"))


def files_over_limit(rejects: DataFrame, limit: int = MAX_REJECTS_PER_FILE) -> list[tuple[str, int]]:
    """Files whose reject count exceeds ``limit``.

    Only offending files reach the driver, and at most 100 of them are
    named; a delivery of any size yields a bounded list.
    """
    rows = (
        rejects_per_file(rejects)
        .where(F.col("n_rejected") > limit)
        .orderBy("source_file")
        .limit(100)
        .collect()
    )
    return [(r["source_file"], int(r["n_rejected"])) for r in rows]


class TooManyRejects(RuntimeError):
    """A delivered file holds more bad lines than a load tolerates."""


def check_reject_limit(rejects: DataFrame, table: str, limit: int = MAX_REJECTS_PER_FILE) -> None:
    bad = files_over_limit(rejects, limit)
    if bad:
        listing = ", ".join(f"{f} ({n})" for f, n in bad)
        raise TooManyRejects(f"{table}: more than {limit} rejected lines in {listing}")
