"""Raw (bronze) layer: typed copies of the delivered extracts.

A delivery is a table of text lines.  Each ``parse_*`` step keeps the
lines of one extract's files, skips headers and splits fields with the
extract's fixed layout; lines that do not fit go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, Extract
from sluice.sources.extracts import all_rejected_lines, check_reject_limit, parse_extract, rejected_lines
from sluice.sources.tables import read_lines


def parse_checked(lines: DataFrame, extract: Extract) -> DataFrame:
    """Accepted rows of ``extract``; raises if any of its files has too many rejects."""
    check_reject_limit(rejected_lines(lines, extract), extract.table)
    return parse_extract(lines, extract)


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw customer rows parsed from the delivery's customer files."""
    return parse_checked(read_lines(spark, folder), CUSTOMERS)


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw product versions parsed from the delivery's product files."""
    return parse_checked(read_lines(spark, folder), PRODUCTS)


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw sales lines parsed from the delivery's sales files."""
    return parse_checked(read_lines(spark, folder), SALES)


def bronze_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw ERP demographics parsed from the delivery."""
    return parse_checked(read_lines(spark, folder), DEMOGRAPHICS)


def bronze_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw ERP locations parsed from the delivery."""
    return parse_checked(read_lines(spark, folder), LOCATIONS)


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw category lookup rows parsed from the delivery."""
    return parse_checked(read_lines(spark, folder), CATEGORIES)


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line a raw load rejects, with file, line number and reason."""
    return all_rejected_lines(read_lines(spark, folder))
