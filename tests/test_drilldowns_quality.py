"""Row-level lists and quality suites against independent DuckDB statements."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from tierforge.plans import drilldowns as dd
from tierforge.plans import pipeline, quality

CASES = [
    (dd.untrimmed_name_rows, dd.UNTRIMMED_NAME_ROWS_SQL),
    (dd.inverted_interval_rows, dd.INVERTED_INTERVAL_ROWS_SQL),
    (dd.sales_mismatch_rows, dd.SALES_MISMATCH_ROWS_SQL),
    (dd.future_birthdate_rows, dd.FUTURE_BIRTHDATE_ROWS_SQL),
    (dd.sales_date_order_rows, dd.SALES_DATE_ORDER_ROWS_SQL),
    (dd.order_date_range_rows, dd.ORDER_DATE_RANGE_ROWS_SQL),
    (dd.incomplete_country_customers, dd.INCOMPLETE_COUNTRY_CUSTOMERS_SQL),
    (dd.orphan_sales_rows, dd.ORPHAN_SALES_ROWS_SQL),
    (dd.customer_fanout_rows, dd.CUSTOMER_FANOUT_ROWS_SQL),
    (dd.product_number_collisions, dd.PRODUCT_NUMBER_COLLISIONS_SQL),
    (dd.unmatched_product_categories, dd.UNMATCHED_PRODUCT_CATEGORIES_SQL),
    (dd.duplicate_customer_ids, dd.DUPLICATE_CUSTOMER_IDS_SQL),
    (dd.duplicate_dimension_keys, dd.DUPLICATE_DIMENSION_KEYS_SQL),
    (dd.country_standardization_map, dd.COUNTRY_STANDARDIZATION_MAP_SQL),
    (quality.check_silver_customers, quality.CHECK_SILVER_CUSTOMERS_SQL),
    (quality.check_silver_products, quality.CHECK_SILVER_PRODUCTS_SQL),
    (quality.check_silver_sales, quality.CHECK_SILVER_SALES_SQL),
    (quality.check_silver_erp, quality.CHECK_SILVER_ERP_SQL),
    (quality.check_gold_customers, quality.CHECK_GOLD_CUSTOMERS_SQL),
    (quality.check_gold_products, quality.CHECK_GOLD_PRODUCTS_SQL),
    (quality.check_gold_fact, quality.CHECK_GOLD_FACT_SQL),
    (pipeline.check_silver_quality, quality.CHECK_SILVER_QUALITY_SQL),
    (pipeline.check_gold_quality, quality.CHECK_GOLD_QUALITY_SQL),
    (pipeline.quality_summary, quality.QUALITY_SUMMARY_SQL),
    (pipeline.full_refresh, quality.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


def test_reasons_for_order_dates(spark):
    raw = spark.createDataFrame([(n,) for n in (None, 0, 2024, 20241301, 18991231, 20240131)], "sls_order_dt int")
    found = dd.order_date_range_rows_of(raw.selectExpr("'SO1' AS sls_ord_num", "sls_order_dt")).collect()
    assert {r.raw_order_dt: r.reason for r in found} == {
        None: "missing", 0: "zero", 2024: "bad_length", 20241301: "not_a_date", 18991231: "out_of_range"}


def test_suites_have_expected_severities(spark, sf001):
    silver_rows = pipeline.check_silver_quality(spark, sf001).collect()
    gold_rows = pipeline.check_gold_quality(spark, sf001).collect()
    def count(rows, sev):
        return sum(1 for r in rows if r["severity"] == sev)
    assert (len(silver_rows), count(silver_rows, "FAIL"), count(silver_rows, "WARN"),
            count(silver_rows, "INFO")) == (18, 16, 1, 1)
    assert (len(gold_rows), count(gold_rows, "FAIL"), count(gold_rows, "WARN"),
            count(gold_rows, "INFO")) == (18, 11, 4, 3)


def test_suites_report_checks_in_order(spark, sf001):
    silver_ids = [r.check_id for r in pipeline.check_silver_quality(spark, sf001).collect()]
    gold_ids = [r.check_id for r in pipeline.check_gold_quality(spark, sf001).collect()]
    assert tuple(silver_ids) == quality.SILVER_CHECK_IDS
    assert tuple(gold_ids) == quality.GOLD_CHECK_IDS
    refresh = [r.check_id for r in pipeline.full_refresh(spark, sf001).collect()]
    assert tuple(refresh) == quality.SILVER_CHECK_IDS + quality.GOLD_CHECK_IDS
