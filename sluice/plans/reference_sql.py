"""Reference SQL (DuckDB dialect) for queries whose result is fixed.

Each statement reads the raw tables, registered as views under their own
names (``crm_cust_info``, ``extract_lines`` ...), and states independently
what the Spark query returns.  The tests run both and compare.  Spelled
out where DuckDB differs from Spark: NULL placement in ORDER BY, ``//``
for truncating integer division, and the length guard on yyyyMMdd dates.
"""

from __future__ import annotations

from sluice.schemas import EXTRACTS, Extract

# -- shared pieces --------------------------------------------------------------

LOAD_TS_SQL = "TIMESTAMP '2027-01-01 00:00:00'"
AS_OF_SQL = "DATE '2027-01-01'"


def _mk(c: str) -> str:
    """Comparison key: equal ignoring case and trailing spaces."""
    return f"upper(rtrim({c}))"


def _int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_CUSTOMERS = f"""
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
  CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, {LOAD_TS_SQL} AS dwh_create_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
  ) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
"""

SILVER_PRODUCTS = f"""
SELECT prd_id,
  replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  substring(prd_key, 7) AS prd_key,
  trim(prd_nm) AS prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (
    PARTITION BY {_mk('prd_key')} ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST
  ) AS DATE) - 1 AS prd_end_dt,
  {LOAD_TS_SQL} AS dwh_create_time
FROM crm_prd_info
"""

SILVER_SALES = f"""
SELECT trim(sls_ord_num) AS sls_ord_num, sls_prd_key, sls_cust_id,
  {_int_date('sls_order_dt')} AS sls_order_dt,
  {_int_date('sls_ship_dt')} AS sls_ship_dt,
  {_int_date('sls_due_dt')} AS sls_due_dt,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
    THEN TRY_CAST(abs(CAST(sls_price AS BIGINT)) * sls_quantity AS INTEGER) ELSE sls_sales END AS sls_sales,
  sls_quantity,
  CASE WHEN sls_price IS NULL OR sls_price <= 0
    THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate <= {AS_OF_SQL} THEN bdate END AS bdate,
  CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
  {LOAD_TS_SQL} AS dwh_create_time
FROM erp_cust_az12
"""

SILVER_LOCATIONS = f"""
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
       WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
       ELSE trim(cntry) END AS cntry,
  {LOAD_TS_SQL} AS dwh_create_time
FROM erp_loc_a101
"""

SILVER_CATEGORIES = f"""
SELECT trim(id) AS id, trim(cat) AS cat, trim(subcat) AS subcat, trim(maintenance) AS maintenance,
  {LOAD_TS_SQL} AS dwh_create_time
FROM erp_px_cat_g1v2
"""

CUSTOMERS_ENRICHED = f"""
SELECT c.*, d.bdate, d.gen, l.cntry
FROM ({SILVER_CUSTOMERS}) c
LEFT JOIN ({SILVER_DEMOGRAPHICS}) d ON {_mk('c.cst_key')} = {_mk('d.cid')}
LEFT JOIN ({SILVER_LOCATIONS}) l ON {_mk('c.cst_key')} = {_mk('l.cid')}
"""

DIM_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
    first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
    gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
FROM (
  SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
    cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate,
    cst_create_date AS create_date
  FROM ({CUSTOMERS_ENRICHED}) e
) j
"""

CURRENT_PRODUCTS_WITH_CATEGORY = f"""
SELECT p.*, c.cat, c.subcat, c.maintenance
FROM ({SILVER_PRODUCTS}) p
LEFT JOIN ({SILVER_CATEGORIES}) c ON {_mk('p.cat_id')} = {_mk('c.id')}
WHERE p.prd_end_dt IS NULL
"""

DIM_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST)
    AS BIGINT) AS product_key, *
FROM (
  SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
    cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
    prd_start_dt AS start_date
  FROM ({CURRENT_PRODUCTS_WITH_CATEGORY}) j
) j
"""

FACT_SALES = f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
  s.sls_quantity AS quantity, s.sls_price AS price
FROM ({SILVER_SALES}) s
LEFT JOIN ({DIM_PRODUCTS}) p ON {_mk('s.sls_prd_key')} = {_mk('p.product_number')}
LEFT JOIN ({DIM_CUSTOMERS}) c ON s.sls_cust_id = c.customer_id
"""

PREVIEW_PRODUCT_KEY_SPLIT = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key_cleaned,
  prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM crm_prd_info
"""

DIM_PRODUCTS_HISTORY = f"""
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, end_date NULLS FIRST)
    AS BIGINT) AS product_version_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM ({SILVER_PRODUCTS}) p LEFT JOIN ({SILVER_CATEGORIES}) c ON {_mk('p.cat_id')} = {_mk('c.id')}
) j
"""

# -- checks -------------------------------------------------------------------

CHECK_CUSTOMER_ID_REPEATS = """
SELECT cst_id, count(*) AS n_rows FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

CUSTOMER_HISTORY = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
  CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS INTEGER) AS version_rank
FROM crm_cust_info
WHERE cst_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)
"""

CHECK_PADDED_FIRST_NAMES = "SELECT cst_firstname FROM crm_cust_info WHERE rtrim(cst_firstname) <> trim(cst_firstname)"
CHECK_PADDED_LAST_NAMES = "SELECT cst_lastname FROM crm_cust_info WHERE rtrim(cst_lastname) <> trim(cst_lastname)"

CHECK_PRODUCT_ID_REPEATS = """
SELECT prd_id, count(*) AS n_rows FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_PADDED_PRODUCT_NAMES = "SELECT prd_nm FROM crm_prd_info WHERE rtrim(prd_nm) <> trim(prd_nm)"
CHECK_BAD_PRODUCT_COSTS = "SELECT prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"
CHECK_PRODUCT_END_BEFORE_START = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"
CHECK_PADDED_ORDER_NUMBERS = "SELECT * FROM crm_sales_details WHERE rtrim(sls_ord_num) <> trim(sls_ord_num)"

CHECK_SALES_UNKNOWN_PRODUCTS = f"""
SELECT * FROM crm_sales_details
WHERE {_mk('sls_prd_key')} NOT IN (SELECT {_mk('prd_key')} FROM ({SILVER_PRODUCTS}) p)
"""

CHECK_SALES_UNKNOWN_CUSTOMERS = f"""
SELECT * FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_id FROM ({SILVER_CUSTOMERS}) c)
"""

CHECK_BAD_ORDER_DATE_INTS = "SELECT sls_order_dt FROM crm_sales_details WHERE sls_order_dt <= 0"
CHECK_SALES_DATE_ORDER = (
    "SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)

_AMOUNT_RULE = """
sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
OR sls_sales <> sls_quantity * sls_price
"""

CHECK_SALES_AMOUNT_MISMATCH = (
    f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_AMOUNT_RULE}"
)
CHECK_REPAIRED_SALES_MISMATCH = (
    f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ({SILVER_SALES}) s WHERE {_AMOUNT_RULE}"
)

CHECK_IMPLAUSIBLE_BIRTHDATES = f"""
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_SQL}
"""

CHECK_PADDED_CATEGORY_FIELDS = """
SELECT * FROM erp_px_cat_g1v2
WHERE rtrim(cat) <> trim(cat) OR rtrim(subcat) <> trim(subcat) OR rtrim(maintenance) <> trim(maintenance)
"""

CHECK_CUSTOMER_JOIN_FANOUT = f"""
SELECT cst_id, count(*) AS n_rows FROM ({CUSTOMERS_ENRICHED}) e GROUP BY cst_id HAVING count(*) > 1
"""

CHECK_CURRENT_PRODUCT_REPEATS = f"""
SELECT min(prd_key) AS prd_key, count(*) AS n_rows FROM ({CURRENT_PRODUCTS_WITH_CATEGORY}) j
GROUP BY {_mk('prd_key')} HAVING count(*) > 1
"""

CHECK_FACTS_WITHOUT_PRODUCT = f"""
SELECT * FROM ({FACT_SALES}) f
WHERE f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM ({DIM_PRODUCTS}) d)
"""

CHECK_FACTS_WITHOUT_CUSTOMER = f"""
SELECT * FROM ({FACT_SALES}) f
WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM ({DIM_CUSTOMERS}) d)
"""

CUSTOMERS_WITHOUT_ERP = f"""
SELECT cst_id, cst_key, has_demographics, has_location FROM (
  SELECT c.cst_id, c.cst_key,
    EXISTS (SELECT 1 FROM ({SILVER_DEMOGRAPHICS}) d WHERE {_mk('d.cid')} = {_mk('c.cst_key')}) AS has_demographics,
    EXISTS (SELECT 1 FROM ({SILVER_LOCATIONS}) l WHERE {_mk('l.cid')} = {_mk('c.cst_key')}) AS has_location
  FROM ({SILVER_CUSTOMERS}) c
) t
WHERE NOT has_demographics OR NOT has_location
"""

PROFILE_GENDER_SOURCES = f"""
SELECT DISTINCT cst_gndr, gen FROM ({CUSTOMERS_ENRICHED}) e ORDER BY cst_gndr NULLS FIRST, gen NULLS FIRST
"""

PROFILE_GENDER_MERGE = f"""
SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS new_gen
FROM (SELECT DISTINCT cst_gndr, gen FROM ({CUSTOMERS_ENRICHED}) e) p
"""


def _profile(table: str, col: str, ordered: bool = False) -> str:
    sql = f"SELECT min({col}) AS {col} FROM {table} GROUP BY {_mk(col)}"
    if ordered:
        sql = f"SELECT {col} FROM ({sql}) p ORDER BY {col} NULLS FIRST"
    return sql


PROFILE_CATEGORIES = _profile("erp_px_cat_g1v2", "cat")
PROFILE_SUBCATEGORIES = _profile("erp_px_cat_g1v2", "subcat")
PROFILE_MAINTENANCE_FLAGS = _profile("erp_px_cat_g1v2", "maintenance")
PROFILE_PRODUCT_LINES = _profile("crm_prd_info", "prd_line")
PROFILE_ERP_GENDERS = _profile("erp_cust_az12", "gen")
PROFILE_COUNTRIES = _profile("erp_loc_a101", "cntry", ordered=True)

# -- reports ------------------------------------------------------------------

REPORT_CUSTOMERS = f"""
SELECT f.customer_key, d.customer_number, count(DISTINCT f.order_number) AS n_orders,
  count(DISTINCT f.product_key) AS n_products, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, min(f.order_date) AS first_order_date,
  max(f.order_date) AS last_order_date
FROM ({FACT_SALES}) f JOIN ({DIM_CUSTOMERS}) d ON f.customer_key = d.customer_key
GROUP BY f.customer_key, d.customer_number
"""

REPORT_PRODUCTS = f"""
SELECT f.product_key, d.product_number, d.category, count(DISTINCT f.order_number) AS n_orders,
  count(DISTINCT f.customer_key) AS n_customers, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, avg(f.price) AS avg_price,
  min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date
FROM ({FACT_SALES}) f JOIN ({DIM_PRODUCTS}) d ON f.product_key = d.product_key
GROUP BY f.product_key, d.product_number, d.category
"""

SALES_TREND_MONTHLY = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS n_orders,
  count(DISTINCT customer_key) AS n_customers
FROM ({FACT_SALES}) f WHERE order_date IS NOT NULL GROUP BY 1
"""

SALES_RUNNING_TOTAL = f"""
SELECT order_month, monthly_sales,
  CAST(sum(monthly_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_sales
FROM (
  SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS monthly_sales
  FROM ({FACT_SALES}) f WHERE order_date IS NOT NULL GROUP BY 1
) m
"""

_FACT_WITH_CATEGORY = f"""
SELECT f.*, d.category FROM ({FACT_SALES}) f LEFT JOIN ({DIM_PRODUCTS}) d ON f.product_key = d.product_key
"""

SALES_BY_CATEGORY_YEAR = f"""
WITH y AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM ({_FACT_WITH_CATEGORY}) f WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.order_year, a.total_sales, b.total_sales AS prior_year_sales
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

CATEGORY_SHARE = f"""
SELECT category, total_sales, total_sales / sum(total_sales) OVER () AS share
FROM (
  SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM ({_FACT_WITH_CATEGORY}) f WHERE sales_amount IS NOT NULL GROUP BY 1
) c
"""

SALES_BY_COUNTRY = f"""
SELECT d.country, count(DISTINCT f.customer_key) AS n_customers, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM ({FACT_SALES}) f JOIN ({DIM_CUSTOMERS}) d ON f.customer_key = d.customer_key
GROUP BY d.country
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_key, product_number, total_sales FROM (
  SELECT d.category, t.product_key, d.product_number, t.total_sales,
    row_number() OVER (PARTITION BY d.category ORDER BY t.total_sales DESC, t.product_key ASC) AS sales_rank
  FROM (
    SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM ({FACT_SALES}) f
    WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 1
  ) t JOIN ({DIM_PRODUCTS}) d ON t.product_key = d.product_key
) r WHERE sales_rank <= 3
"""

ORDER_TOTALS = f"""
SELECT order_number, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS order_date,
  count(DISTINCT customer_key) AS n_customers
FROM ({FACT_SALES}) f GROUP BY order_number
"""

SHIP_LEAD_TIMES = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_lines,
  avg(shipping_date - order_date) AS avg_days, CAST(max(shipping_date - order_date) AS INTEGER) AS max_days,
  count(*) FILTER (WHERE due_date < shipping_date) AS n_shipped_late
FROM ({FACT_SALES}) f WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH a AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month
  FROM ({FACT_SALES}) f WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY 1
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1
)
SELECT c.cohort_month,
  CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
  count(*) AS n_customers, s.cohort_size
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month)
GROUP BY 1, 2, 4
"""

SALES_LAYER_RECONCILIATION = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  count(*) FILTER (WHERE sls_sales IS NULL) AS n_null_sales FROM crm_sales_details
UNION ALL
SELECT 'cleansed', count(*), CAST(sum(sls_sales) AS BIGINT), count(*) FILTER (WHERE sls_sales IS NULL)
FROM ({SILVER_SALES}) s
UNION ALL
SELECT 'fact', count(*), CAST(sum(sales_amount) AS BIGINT), count(*) FILTER (WHERE sales_amount IS NULL)
FROM ({FACT_SALES}) f
"""

SALES_WITH_PRODUCT_VERSION = f"""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
  s.sls_quantity AS quantity, s.sls_sales AS sales_amount, p.prd_id AS product_id, p.cat_id AS category_id,
  p.prd_start_dt AS version_start, p.prd_cost AS version_cost
FROM ({SILVER_SALES}) s
LEFT JOIN ({SILVER_PRODUCTS}) p
  ON {_mk('s.sls_prd_key')} = {_mk('p.prd_key')}
 AND s.sls_order_dt >= p.prd_start_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""

REPORT_MARGIN_MONTHLY = f"""
SELECT order_month, n_lines, n_uncosted_lines, costed_sales, total_cost, costed_sales - total_cost AS margin
FROM (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_lines,
    count(*) FILTER (WHERE NOT (version_cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL))
      AS n_uncosted_lines,
    CAST(sum(sales_amount) FILTER (WHERE version_cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL) AS BIGINT)
      AS costed_sales,
    CAST(sum(CAST(quantity AS BIGINT) * version_cost) FILTER (WHERE version_cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL) AS BIGINT)
      AS total_cost
  FROM ({SALES_WITH_PRODUCT_VERSION}) v WHERE order_date IS NOT NULL GROUP BY 1
) m
"""

CHECK_SALES_BEFORE_PRODUCT_START = f"""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, f.first_version_start
FROM ({SILVER_SALES}) s
JOIN (SELECT {_mk('prd_key')} AS k, min(prd_start_dt) AS first_version_start FROM ({SILVER_PRODUCTS}) p GROUP BY 1) f
  ON {_mk('s.sls_prd_key')} = f.k
WHERE s.sls_order_dt < f.first_version_start
"""

# -- raw layer from extract lines ----------------------------------------------

_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}


def _field_sql(i: int, kind: str) -> tuple[str, str]:
    """(value, is_bad) SQL for field ``i`` (1-based) of the split line ``f``."""
    raw = f"nullif(f[{i}], '')"
    if kind == "text":
        return raw, f"length({raw}) > 50"
    if kind in _SQL_TYPES:
        value = f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {_SQL_TYPES[kind]}) END"
        return value, f"({raw} IS NOT NULL AND {value} IS NULL)"
    if kind == "date":
        value = (
            f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND NOT starts_with({raw}, '0000') THEN TRY_CAST({raw} AS DATE) END"
        )
        return value, f"({raw} IS NOT NULL AND {value} IS NULL)"
    day = (
        f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({raw}, '0000') "
        f"THEN CAST(TRY_CAST({raw} AS DATE) AS TIMESTAMP) END"
    )
    full = (
        f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"AND NOT starts_with({raw}, '0000') THEN TRY_CAST({raw} AS TIMESTAMP) END"
    )
    value = f"coalesce({day}, {full})"
    return value, f"({raw} IS NOT NULL AND {value} IS NULL)"


def _parsed_sql(e: Extract) -> str:
    values, bads = [], []
    for i, (name, kind) in enumerate(e.columns, start=1):
        v, b = _field_sql(i, kind)
        values.append(f"{v} AS {name}")
        bads.append(f"coalesce({b}, false)")
    n = len(e.columns)
    bad = f"len(f) <> {n} OR " + " OR ".join(bads)
    return f"""
SELECT line_id, source_file, line_no, line, ({bad}) AS is_bad, {', '.join(values)}
FROM (
  SELECT *, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM extract_lines WHERE starts_with(source_file, '{e.file_prefix}') AND line_no <> 1
) t
"""


def _bronze_rows(e: Extract) -> str:
    return f"SELECT {', '.join(e.names)} FROM ({_parsed_sql(e)}) p WHERE NOT is_bad"


BRONZE_ROWS = {e.table: _bronze_rows(e) for e in EXTRACTS}

BRONZE_REJECT_LINES = " UNION ALL ".join(
    f"SELECT line_id, source_file, line_no, line FROM ({_parsed_sql(e)}) p WHERE is_bad" for e in EXTRACTS
)

# -- previews -------------------------------------------------------------------

PREVIEW_LATEST_CUSTOMERS = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS INTEGER) AS version_rank
  FROM crm_cust_info
) t WHERE version_rank = 1
"""

PREVIEW_CUSTOMER_DIMENSION = DIM_CUSTOMERS[DIM_CUSTOMERS.index("FROM (") + len("FROM (") : DIM_CUSTOMERS.rindex(") j")]

PREVIEW_CURRENT_PRODUCTS = DIM_PRODUCTS[DIM_PRODUCTS.index("FROM (") + len("FROM (") : DIM_PRODUCTS.rindex(") j")]

PREVIEW_SALES_DATES = f"""
SELECT sls_ord_num, sls_order_dt, {_int_date('sls_order_dt')} AS order_date,
  sls_ship_dt, {_int_date('sls_ship_dt')} AS ship_date, sls_due_dt, {_int_date('sls_due_dt')} AS due_date
FROM crm_sales_details
"""

# -- a delivery applied to the earlier extract ------------------------------------


def _over_union(sql: str, table: str) -> str:
    """``sql`` reading the earlier extract plus the delivery's parsed rows."""
    union = f"SELECT * FROM {table} UNION ALL {BRONZE_ROWS[table]}"
    return sql.replace(f"FROM {table}", f"FROM ({union}) u", 1)


UPSERT_SILVER_CUSTOMERS = _over_union(SILVER_CUSTOMERS, "crm_cust_info")
UPSERT_SILVER_PRODUCTS = _over_union(SILVER_PRODUCTS, "crm_prd_info")
APPEND_SILVER_SALES = _over_union(SILVER_SALES, "crm_sales_details")

# -- streams (final state once every line is read) ------------------------------

STREAM_DAILY_SALES = f"""
SELECT sls_order_dt AS order_date, count(*) AS n_lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({SILVER_SALES.replace("FROM crm_sales_details", f"FROM ({BRONZE_ROWS['crm_sales_details']}) b", 1)}) s
WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

STREAM_LOAD_COUNTS = "SELECT source_file, n_lines, n_lines - n_rejected AS n_accepted, n_rejected, " \
    "n_rejected > 10 AS over_limit FROM (" + " UNION ALL ".join(
        f"SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE is_bad) AS n_rejected "
        f"FROM ({_parsed_sql(e)}) p GROUP BY source_file"
        for e in EXTRACTS
    ) + ") c"

# -- the suite ------------------------------------------------------------------

SUITE_CHECKS = {
    "check_customer_id_repeats": CHECK_CUSTOMER_ID_REPEATS,
    "check_padded_first_names": CHECK_PADDED_FIRST_NAMES,
    "check_padded_last_names": CHECK_PADDED_LAST_NAMES,
    "check_product_id_repeats": CHECK_PRODUCT_ID_REPEATS,
    "check_padded_product_names": CHECK_PADDED_PRODUCT_NAMES,
    "check_bad_product_costs": CHECK_BAD_PRODUCT_COSTS,
    "check_product_end_before_start": CHECK_PRODUCT_END_BEFORE_START,
    "check_padded_order_numbers": CHECK_PADDED_ORDER_NUMBERS,
    "check_sales_unknown_products": CHECK_SALES_UNKNOWN_PRODUCTS,
    "check_sales_unknown_customers": CHECK_SALES_UNKNOWN_CUSTOMERS,
    "check_bad_order_date_ints": CHECK_BAD_ORDER_DATE_INTS,
    "check_sales_date_order": CHECK_SALES_DATE_ORDER,
    "check_sales_amount_mismatch": CHECK_SALES_AMOUNT_MISMATCH,
    "check_implausible_birthdates": CHECK_IMPLAUSIBLE_BIRTHDATES,
    "check_padded_category_fields": CHECK_PADDED_CATEGORY_FIELDS,
    "check_customer_join_fanout": CHECK_CUSTOMER_JOIN_FANOUT,
    "check_current_product_repeats": CHECK_CURRENT_PRODUCT_REPEATS,
    "check_facts_without_product": CHECK_FACTS_WITHOUT_PRODUCT,
    "check_facts_without_customer": CHECK_FACTS_WITHOUT_CUSTOMER,
}

QUALITY_CHECK_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) = 0 AS passed FROM ({sql}) q"
    for name, sql in SUITE_CHECKS.items()
)


# -- segments, baskets and column profiles --------------------------------------

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (
  SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM ({SILVER_SALES}) s
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), sold AS (SELECT p, count(*) AS n FROM items GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM items) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p JOIN sold x ON x.p = a.p JOIN sold y ON y.p = b.p
GROUP BY a.p, b.p
"""

REPORT_CUSTOMER_RFM = f"""
WITH buyers AS (
  SELECT f.customer_key, any_value(c.customer_number) AS customer_number,
    CAST({AS_OF_SQL} - max(f.order_date) AS INTEGER) AS recency_days,
    count(DISTINCT f.order_number) AS n_orders, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
  FROM ({FACT_SALES}) f JOIN ({DIM_CUSTOMERS}) c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY f.customer_key
)
SELECT *,
  CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY n_orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY total_sales) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
"""


def _column_sql(table: str, name: str, kind: str) -> str:
    text = "strftime({}, '%Y-%m-%d %H:%M:%S')" if kind == "timestamp" else "CAST({} AS VARCHAR)"
    low, high = text.format(f"min({name})"), text.format(f"max({name})")
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_nulls, "
        f"count(DISTINCT {name}) AS n_distinct, {low} AS min_value, {high} AS max_value FROM {table}"
    )


PROFILE_RAW_COLUMNS = " UNION ALL ".join(_column_sql(e.table, name, kind) for e in EXTRACTS for name, kind in e.columns)


def reference_sql() -> dict[str, str]:
    """Reference statements by query name."""
    out = {
        "silver_customers": SILVER_CUSTOMERS,
        "silver_products": SILVER_PRODUCTS,
        "silver_sales": SILVER_SALES,
        "silver_demographics": SILVER_DEMOGRAPHICS,
        "silver_locations": SILVER_LOCATIONS,
        "silver_categories": SILVER_CATEGORIES,
        "dim_customers": DIM_CUSTOMERS,
        "dim_products": DIM_PRODUCTS,
        "fact_sales": FACT_SALES,
        "customer_history": CUSTOMER_HISTORY,
        "check_repaired_sales_mismatch": CHECK_REPAIRED_SALES_MISMATCH,
        "customers_without_erp": CUSTOMERS_WITHOUT_ERP,
        "profile_gender_sources": PROFILE_GENDER_SOURCES,
        "profile_gender_merge": PROFILE_GENDER_MERGE,
        "profile_categories": PROFILE_CATEGORIES,
        "profile_subcategories": PROFILE_SUBCATEGORIES,
        "profile_maintenance_flags": PROFILE_MAINTENANCE_FLAGS,
        "profile_product_lines": PROFILE_PRODUCT_LINES,
        "profile_erp_genders": PROFILE_ERP_GENDERS,
        "profile_countries": PROFILE_COUNTRIES,
        "quality_check_suite": QUALITY_CHECK_SUITE,
        "report_customers": REPORT_CUSTOMERS,
        "report_products": REPORT_PRODUCTS,
        "sales_trend_monthly": SALES_TREND_MONTHLY,
        "sales_running_total": SALES_RUNNING_TOTAL,
        "sales_by_category_year": SALES_BY_CATEGORY_YEAR,
        "category_share": CATEGORY_SHARE,
        "sales_by_country": SALES_BY_COUNTRY,
        "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY,
        "order_totals": ORDER_TOTALS,
        "ship_lead_times": SHIP_LEAD_TIMES,
        "cohort_retention": COHORT_RETENTION,
        "sales_layer_reconciliation": SALES_LAYER_RECONCILIATION,
        "bronze_customers": BRONZE_ROWS["crm_cust_info"],
        "bronze_products": BRONZE_ROWS["crm_prd_info"],
        "bronze_sales": BRONZE_ROWS["crm_sales_details"],
        "bronze_demographics": BRONZE_ROWS["erp_cust_az12"],
        "bronze_locations": BRONZE_ROWS["erp_loc_a101"],
        "bronze_categories": BRONZE_ROWS["erp_px_cat_g1v2"],
        "upsert_silver_customers": UPSERT_SILVER_CUSTOMERS,
        "upsert_silver_products": UPSERT_SILVER_PRODUCTS,
        "append_silver_sales": APPEND_SILVER_SALES,
        "stream_bronze_sales": BRONZE_ROWS["crm_sales_details"],
        "stream_daily_sales": STREAM_DAILY_SALES,
        "stream_load_counts": STREAM_LOAD_COUNTS,
        "preview_latest_customers": PREVIEW_LATEST_CUSTOMERS,
        "preview_customer_dimension": PREVIEW_CUSTOMER_DIMENSION,
        "preview_current_products": PREVIEW_CURRENT_PRODUCTS,
        "preview_sales_dates": PREVIEW_SALES_DATES,
        "preview_product_key_split": PREVIEW_PRODUCT_KEY_SPLIT,
        "dim_products_history": DIM_PRODUCTS_HISTORY,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "report_customer_rfm": REPORT_CUSTOMER_RFM,
        "profile_raw_columns": PROFILE_RAW_COLUMNS,
        "sales_with_product_version": SALES_WITH_PRODUCT_VERSION,
        "report_margin_monthly": REPORT_MARGIN_MONTHLY,
        "check_sales_before_product_start": CHECK_SALES_BEFORE_PRODUCT_START,
    }
    out.update(SUITE_CHECKS)
    return out
