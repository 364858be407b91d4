"""Silver models against independent DuckDB statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, duck
from tierforge.plans import silver

CASES = [
    ("crm_cust_info", silver.SILVER_CUSTOMERS_SQL),
    ("crm_prd_info", silver.SILVER_PRODUCTS_SQL),
    ("crm_sales_details", silver.SILVER_SALES_SQL),
    ("erp_cust_az12", silver.SILVER_DEMOGRAPHICS_SQL),
    ("erp_loc_a101", silver.SILVER_LOCATIONS_SQL),
    ("erp_px_cat_g1v2", silver.SILVER_CATEGORIES_SQL),
]


@pytest.mark.parametrize("table,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql(spark, sf001, table, sql):
    assert_same_rows(silver.silver_rows(spark, sf001, table), duck(sf001), sql)


@pytest.mark.parametrize("table,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql_on_odd_rows(spark, odd_dir, table, sql):
    assert_same_rows(silver.silver_rows(spark, odd_dir, table), duck(odd_dir), sql)


def test_dedupe_rejects_match_sql(spark, odd_dir):
    assert_same_rows(silver.customer_dedupe_rejects(spark, odd_dir), duck(odd_dir),
                     silver.CUSTOMER_DEDUPE_REJECTS_SQL)


def test_rejects_plus_kept_is_input(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_cust_info.parquet")
    kept = silver.silver_rows(spark, sf001, "crm_cust_info")
    rejects = silver.customer_dedupe_rejects(spark, sf001)
    assert kept.count() + rejects.count() == raw.count()


def test_build_writes_and_rerun_is_identical(spark, sf0001):
    first = sorted(silver.build_silver_customers(spark, sf0001).collect())
    second = sorted(silver.build_silver_customers(spark, sf0001).collect())
    assert first == second and len(first) > 0
