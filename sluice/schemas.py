"""Fixed layouts of the six source extracts and of the warehouse tables.

Columns bind by position, are all nullable, and are never inferred.  Raw
text is at most 50 characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SPARK_TYPES = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Extract:
    """One source extract: its raw table, file-name prefix and column layout."""

    table: str
    file_prefix: str
    columns: tuple[tuple[str, str], ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


CUSTOMERS = Extract(
    "crm_cust_info",
    "source_crm/cust_info",
    (
        ("cst_id", "bigint"),
        ("cst_key", "text"),
        ("cst_firstname", "text"),
        ("cst_lastname", "text"),
        ("cst_marital_status", "text"),
        ("cst_gndr", "text"),
        ("cst_create_date", "date"),
    ),
)

PRODUCTS = Extract(
    "crm_prd_info",
    "source_crm/prd_info",
    (
        ("prd_id", "bigint"),
        ("prd_key", "text"),
        ("prd_nm", "text"),
        ("prd_cost", "int"),
        ("prd_line", "text"),
        ("prd_start_dt", "timestamp"),
        ("prd_end_dt", "timestamp"),
    ),
)

SALES = Extract(
    "crm_sales_details",
    "source_crm/sales_details",
    (
        ("sls_ord_num", "text"),
        ("sls_prd_key", "text"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"),
        ("sls_ship_dt", "int"),
        ("sls_due_dt", "int"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ),
)

DEMOGRAPHICS = Extract(
    "erp_cust_az12",
    "source_erp/CUST_AZ12",
    (("cid", "text"), ("bdate", "date"), ("gen", "text")),
)

LOCATIONS = Extract(
    "erp_loc_a101",
    "source_erp/LOC_A101",
    (("cid", "text"), ("cntry", "text")),
)

CATEGORIES = Extract(
    "erp_px_cat_g1v2",
    "source_erp/PX_CAT_G1V2",
    (("id", "text"), ("cat", "text"), ("subcat", "text"), ("maintenance", "text")),
)

#: The six extracts in load order.
EXTRACTS: tuple[Extract, ...] = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

EXTRACT_BY_TABLE = {e.table: e for e in EXTRACTS}

#: Raw text lines of a delivery: one row per line of each extract file.
EXTRACT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: Lines a raw load rejected, with the reason.
REJECTS = T.StructType(list(EXTRACT_LINES.fields) + [T.StructField("reason", T.StringType(), True)])

#: One row per table written by a load.
LOAD_REPORT = T.StructType(
    [
        T.StructField("layer", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("seconds", T.DoubleType(), True),
    ]
)
