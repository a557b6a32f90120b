"""Each query with a fixed answer equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sluice.plans import bronze, checks, customers_and_baskets, gold, loads, previews, profiles, reports, silver
from sluice.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

QUERIES = {
    "silver_customers": silver.silver_customers,
    "silver_products": silver.silver_products,
    "silver_sales": silver.silver_sales,
    "silver_demographics": silver.silver_demographics,
    "silver_locations": silver.silver_locations,
    "silver_categories": silver.silver_categories,
    "dim_customers": gold.dim_customers,
    "dim_products": gold.dim_products,
    "fact_sales": gold.fact_sales,
    "bronze_customers": bronze.bronze_customers,
    "bronze_products": bronze.bronze_products,
    "bronze_sales": bronze.bronze_sales,
    "bronze_demographics": bronze.bronze_demographics,
    "bronze_locations": bronze.bronze_locations,
    "bronze_categories": bronze.bronze_categories,
    "check_customer_id_repeats": checks.check_customer_id_repeats,
    "customer_history": checks.check_customer_history,
    "check_padded_first_names": checks.check_padded_first_names,
    "check_padded_last_names": checks.check_padded_last_names,
    "check_product_id_repeats": checks.check_product_id_repeats,
    "check_padded_product_names": checks.check_padded_product_names,
    "check_bad_product_costs": checks.check_bad_product_costs,
    "check_product_end_before_start": checks.check_product_end_before_start,
    "check_padded_order_numbers": checks.check_padded_order_numbers,
    "check_sales_unknown_products": checks.check_sales_unknown_products,
    "check_sales_unknown_customers": checks.check_sales_unknown_customers,
    "check_bad_order_date_ints": checks.check_bad_order_date_ints,
    "check_sales_date_order": checks.check_sales_date_order,
    "check_sales_amount_mismatch": checks.check_sales_amount_mismatch,
    "check_repaired_sales_mismatch": checks.check_repaired_sales_mismatch,
    "check_implausible_birthdates": checks.check_implausible_birthdates,
    "check_padded_category_fields": checks.check_padded_category_fields,
    "check_customer_join_fanout": checks.check_customer_join_fanout,
    "check_current_product_repeats": checks.check_current_product_repeats,
    "check_facts_without_product": checks.check_facts_without_product,
    "check_facts_without_customer": checks.check_facts_without_customer,
    "customers_without_erp": checks.check_customers_without_erp,
    "profile_gender_sources": checks.profile_gender_sources,
    "profile_gender_merge": checks.profile_gender_merge,
    "profile_categories": checks.profile_categories,
    "profile_subcategories": checks.profile_subcategories,
    "profile_maintenance_flags": checks.profile_maintenance_flags,
    "profile_product_lines": checks.profile_product_lines,
    "profile_erp_genders": checks.profile_erp_genders,
    "profile_countries": checks.profile_countries,
    "quality_check_suite": checks.quality_check_suite,
    "report_customers": reports.report_customers,
    "report_products": reports.report_products,
    "sales_trend_monthly": reports.sales_trend_monthly,
    "sales_running_total": reports.sales_running_total,
    "sales_by_category_year": reports.sales_by_category_year,
    "category_share": reports.sales_category_share,
    "sales_by_country": reports.sales_by_country,
    "top_products_by_category": reports.top_products_by_category,
    "order_totals": reports.order_totals,
    "ship_lead_times": reports.ship_lead_times,
    "cohort_retention": reports.cohort_retention,
    "sales_layer_reconciliation": reports.sales_layer_reconciliation,
    "preview_latest_customers": previews.preview_latest_customers,
    "preview_customer_dimension": previews.preview_customer_dimension,
    "preview_current_products": previews.preview_current_products,
    "preview_sales_dates": previews.preview_sales_dates,
    "preview_product_key_split": previews.preview_product_key_split,
    "dim_products_history": loads.publish_products_history,
    "products_bought_together": customers_and_baskets.products_bought_together,
    "report_customer_rfm": customers_and_baskets.report_customer_rfm,
    "profile_raw_columns": profiles.profile_raw_columns,
    "sales_with_product_version": reports.sales_with_product_version,
    "report_margin_monthly": reports.report_margin_monthly,
    "check_sales_before_product_start": checks.check_sales_before_product_start,
}

ORDERED = {"profile_countries", "profile_gender_sources"}

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, sf001, con, name):
    assert_same(QUERIES[name](spark, sf001), con, SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name",
    [
        "dim_customers", "fact_sales", "silver_customers", "check_current_product_repeats", "dim_products_history",
        "products_bought_together", "report_customer_rfm", "profile_raw_columns", "check_sales_unknown_products",
    ],
)
def test_odd_tables_match_reference(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(QUERIES[name](spark, odd), duck(odd), SQL[name])
