"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
    "erp_px_cat_g1v2", "extract_lines",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"memory_limit": "2GB", "threads": 2})
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_sql(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    if srows != drows:
        sset, dset = set(srows), set(drows)
        only_s = [r for r in srows if r not in dset][:5]
        only_d = [r for r in drows if r not in sset][:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} reference rows; "
            f"only spark: {only_s}; only reference: {only_d}"
        )
    return len(srows)
