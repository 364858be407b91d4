"""Star schema and reports against independent DuckDB statements."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from tierforge.plans import gold, pipeline, reports

CASES = [
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    (reports.monthly_sales, reports.MONTHLY_SALES_SQL),
    (reports.category_performance, reports.CATEGORY_PERFORMANCE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.sales_by_country, reports.SALES_BY_COUNTRY_SQL),
    (reports.monthly_category_sales, reports.MONTHLY_CATEGORY_SALES_SQL),
    (reports.monthly_country_sales, reports.MONTHLY_COUNTRY_SALES_SQL),
    (reports.customer_sales_summary, reports.CUSTOMER_SALES_SUMMARY_SQL),
    (reports.order_totals, reports.ORDER_TOTALS_SQL),
    (reports.gender_distribution, reports.GENDER_DISTRIBUTION_SQL),
    (reports.country_distribution, reports.COUNTRY_DISTRIBUTION_SQL),
    (reports.category_hierarchy, reports.CATEGORY_HIERARCHY_SQL),
    (reports.distinct_marital_status, reports.DISTINCT_MARITAL_STATUS_SQL),
    (reports.distinct_erp_gender, reports.DISTINCT_ERP_GENDER_SQL),
    (reports.customer_age_bands, reports.CUSTOMER_AGE_BANDS_SQL),
    (reports.shipping_performance, reports.SHIPPING_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


def test_surrogate_keys_are_one_to_n(spark, sf001):
    dc = gold.dim_customers(spark, sf001)
    keys = sorted(r[0] for r in dc.select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_monthly_sales_in_time_order(spark, sf001):
    rows = reports.monthly_sales(spark, sf001).collect()
    assert rows[0]["year"] is None
    years = [(r["year"], r["month"]) for r in rows[1:]]
    assert years == sorted(years)


def test_a_held_report_survives_a_rebuild(spark, sf0001):
    held = reports.monthly_sales(spark, sf0001)
    pipeline.full_refresh(spark, sf0001).collect()
    assert_same_rows(held, duck(sf0001), reports.MONTHLY_SALES_SQL)


def test_gold_names_stay_views_of_the_current_star(spark, sf0001):
    pipeline.publish_gold_views(spark, sf0001)
    reports.top_customers(spark, sf0001).collect()
    pipeline.load_silver_layer(spark, sf0001)
    reports.monthly_sales(spark, sf0001).collect()
    assert spark.catalog.getTable("gold.fact_sales").tableType == "VIEW"
    assert_same_rows(spark.table("gold.dim_customers"), duck(sf0001), gold.DIM_CUSTOMERS_SQL)
