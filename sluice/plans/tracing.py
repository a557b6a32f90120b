"""Tell for every delivered line how far it gets in the warehouse, and so why a row is missing from a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import match_key, remove_chars, strip_prefix, strip_spaces
from sluice.operators.windows import close_validity, rank_versions
from sluice.plans import silver as S
from sluice.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, EXTRACTS, LOCATIONS, PRODUCTS, SALES
from sluice.sources.extracts import accepted, parsed_lines
from sluice.sources.tables import read_lines

LINE = ("line_id", "source_file", "line_no")


def reaches(rows: DataFrame, key: Column, others: DataFrame, other_key: Column) -> DataFrame:
    """``rows`` with ``further``: whether a row of ``others`` has the same key, as text keys match."""
    known = others.select(match_key(other_key).alias("_known")).where("_known IS NOT NULL").distinct()
    return rows.join(known, match_key(key) == F.col("_known"), "left").withColumn("further", F.col("_known").isNotNull())


def trace(lines: DataFrame) -> DataFrame:
    """The last layer that each data line of a delivery reaches: rejected, bronze, silver or gold.

    A line's row is followed through the same ranking and validity rules that
    make the tables.  Where only some of several equal rows get further, those
    of the first lines do.
    """
    parsed = {e.table: parsed_lines(lines, e) for e in EXTRACTS}
    rows = {e.table: accepted(parsed[e.table], e, LINE) for e in EXTRACTS}

    ranked = rank_versions(
        rows[CUSTOMERS.table].where("cst_id IS NOT NULL"), ["cst_id"], [*S.customer_recency(), F.col("line_id")], "rank"
    )
    kept = ranked.where("rank = 1")
    # The last of equal versions stays open, so the first line has to come last.
    versions = close_validity(
        rows[PRODUCTS.table].withColumn("_turn", -F.col("line_id")), match_key("prd_key"), "prd_start_dt", ["prd_id", "_turn"], "end"
    )
    current = versions.where("end IS NULL").select(S.split_product_key("prd_key")[0])

    gold, silver, bronze = F.lit("gold"), F.lit("silver"), F.lit("bronze")
    further = F.when(F.col("further"), gold).otherwise(silver)
    number = F.col("cst_key")
    reached = {
        CUSTOMERS.table: [(kept, gold), (ranked.where("rank > 1").unionByName(rows[CUSTOMERS.table].where("cst_id IS NULL"), True), bronze)],
        PRODUCTS.table: [(versions, F.when(F.col("end").isNull(), gold).otherwise(silver))],
        SALES.table: [(rows[SALES.table], gold)],
        DEMOGRAPHICS.table: [(reaches(rows[DEMOGRAPHICS.table], strip_prefix("cid", S.ERP_ID_PREFIX), kept, number), further)],
        LOCATIONS.table: [(reaches(rows[LOCATIONS.table], remove_chars("cid", "-"), kept, number), further)],
        CATEGORIES.table: [(reaches(rows[CATEGORIES.table], strip_spaces("id"), current, F.col("cat_id")), further)],
    }
    out = None
    for table, parts in reached.items():
        for df, layer in [(parsed[table].where("reason IS NOT NULL"), F.lit("rejected")), *parts]:
            part = df.select(*LINE, F.lit(table).alias("table_name"), layer.alias("last_layer"))
            out = part if out is None else out.unionByName(part)
    return out


def trace_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How far each line of the folder's delivery gets."""
    return trace(read_lines(spark, folder))
