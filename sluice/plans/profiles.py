"""Profile every column of the raw tables in one scan per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.schemas import EXTRACTS, Extract
from sluice.sources.tables import read_raw


def value_of(name: str, kind: str) -> Column:
    """A column's name, its value as text, and a number that comes first in its order (0 for all but numbers).

    Texts, and dates and times written out in full, are in order as they are.
    """
    value = F.col(name)
    number = value.cast("long") if kind in ("int", "bigint") else F.lit(0).cast("long")
    return F.struct(F.lit(name).alias("column_name"), number.alias("number"), value.cast("string").alias("text"))


def column_values(raw: DataFrame, extract: Extract) -> DataFrame:
    """``table_name, column_name, number, text``: one row for each row and column of a raw table."""
    values = F.array(*[value_of(name, kind) for name, kind in extract.columns])
    return raw.select(F.lit(extract.table).alias("table_name"), F.inline(values))


def profile_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing and distinct values, and smallest and largest value of every column.

    Columns become rows, which are counted by value and then by column.  A
    value that fills a column is one row per task in the first shuffle, and
    exact distinct counts need no list of values anywhere.  A table without
    rows still has a row for each of its columns.
    """
    extracts = [e for e in EXTRACTS if e.table in raw]
    values = reduce(DataFrame.unionByName, [column_values(raw[e.table], e) for e in extracts])
    counted = values.groupBy("table_name", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(F.col("text").isNotNull(), F.struct("number", "text"))
    columns = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n"))).alias("n_nulls"),
        F.count("text").alias("n_distinct"),
        F.min(present)["text"].alias("smallest"),
        F.max(present)["text"].alias("largest"),
    )
    names = [(e.table, name, kind == "timestamp") for e in extracts for name, kind in e.columns]
    every = columns.sparkSession.createDataFrame(names, "table_name string, column_name string, is_time boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    whole_seconds = lambda c, out: F.when(F.col("is_time"), F.substring(c, 1, 19)).otherwise(F.col(c)).alias(out)
    return every.join(columns, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", count("n_rows"), count("n_nulls"), count("n_distinct"),
        whole_seconds("smallest", "min_value"), whole_seconds("largest", "max_value"),
    )


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of all columns of the six raw tables."""
    return profile_columns({e.table: read_raw(spark, folder, e.table) for e in EXTRACTS})
