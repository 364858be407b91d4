"""Data-quality suites over silver and gold.

Checks are declared as data (``operators.checks``) and compiled into one fused
aggregation per table plus one group-by per uniqueness check. The suites read
written tables: ``check_silver_quality`` the silver tables a load has just
written, ``check_gold_quality`` the star published in the catalog.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions import GENDER_DOMAIN, MARITAL_DOMAIN, PRODUCT_LINE_DOMAIN, outside_domain
from tierforge.functions.amounts import amount_broken
from tierforge.functions.dates import ORDER_DATE_MAX, ORDER_DATE_MIN
from tierforge.functions.text import is_blank, norm, starts_with_space
from tierforge.operators.checks import (
    FAIL, INFO, WARN, MetricCheck, RepeatedKeyCheck, RowCheck, RowCountCheck, ValueCheck, run_checks,
    summarize, union_results, unmatched_rows)
from tierforge.plans import gold, layers, silver
from tierforge.plans.common import run_as_of

# Check ids of each suite, in report order.
SILVER_CHECK_IDS = (
    "dq_customer_id_unique", "dq_customer_id_present", "dq_names_trimmed", "dq_marital_domain",
    "dq_crm_gender_domain", "dq_product_id_unique", "dq_product_name_trimmed", "dq_product_cost",
    "dq_product_line_domain", "dq_product_interval", "dq_sales_date_order", "dq_sales_arithmetic",
    "dq_order_date_range", "dq_erp_gender_domain", "dq_future_birthdate", "dq_country_patterns",
    "dq_category_trimmed", "dq_maintenance_cardinality")
GOLD_CHECK_IDS = (
    "dq_dim_customer_key_unique", "dq_dim_customer_id_unique", "dq_dim_gender_domain",
    "dq_dim_country_complete", "dq_dim_customer_required", "dq_dim_customer_count",
    "dq_dim_product_key_unique", "dq_dim_product_id_unique", "dq_dim_category_complete",
    "dq_dim_cost", "dq_dim_product_required", "dq_dim_product_count", "dq_fact_product_orphans",
    "dq_fact_customer_orphans", "dq_fact_ship_order", "dq_fact_due_order", "dq_fact_arithmetic",
    "dq_fact_count")


def in_report_order(results: DataFrame) -> DataFrame:
    """Silver checks, then gold checks, each in report order."""
    ids = F.array(*[F.lit(i) for i in SILVER_CHECK_IDS + GOLD_CHECK_IDS])
    return results.orderBy(F.array_position(ids, F.col("check_id")))


# Spellings the country check warns about (aliases and their canonical forms alike).
COUNTRY_PATTERNS = ("DE", "GERMANY", "USA", "US", "UNITED STATES")


def _any(*preds):
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def customer_checks():
    return [
        RepeatedKeyCheck("dq_customer_id_unique", FAIL, ("cst_id",)),
        RowCheck("dq_customer_id_present", FAIL, F.col("cst_id").isNull()),
        RowCheck("dq_names_trimmed", FAIL,
                 _any(starts_with_space("cst_firstname"), starts_with_space("cst_lastname"))),
        RowCheck("dq_marital_domain", FAIL, outside_domain("cst_marital_status", MARITAL_DOMAIN)),
        RowCheck("dq_crm_gender_domain", FAIL, outside_domain("cst_gndr", GENDER_DOMAIN)),
    ]


def product_checks():
    return [
        RepeatedKeyCheck("dq_product_id_unique", FAIL, ("prd_id",)),
        RowCheck("dq_product_name_trimmed", FAIL, starts_with_space("prd_nm")),
        RowCheck("dq_product_cost", FAIL, F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
        RowCheck("dq_product_line_domain", FAIL, outside_domain("prd_line", PRODUCT_LINE_DOMAIN)),
        RowCheck("dq_product_interval", FAIL, F.col("prd_start_dt") > F.col("prd_end_dt")),
    ]


def sales_checks():
    order = F.col("sls_order_dt")
    return [
        RowCheck("dq_sales_date_order", FAIL,
                 F.coalesce(order > F.col("sls_ship_dt"), F.lit(False))
                 | F.coalesce(order > F.col("sls_due_dt"), F.lit(False))),
        RowCheck("dq_sales_arithmetic", FAIL,
                 amount_broken("sls_sales", "sls_quantity", "sls_price")),
        RowCheck("dq_order_date_range", FAIL,
                 order.isNull() | (order < F.lit(ORDER_DATE_MIN)) | (order > F.lit(ORDER_DATE_MAX))),
    ]


def demographic_checks(as_of: _dt.datetime):
    return [
        RowCheck("dq_erp_gender_domain", FAIL, outside_domain("gen", GENDER_DOMAIN)),
        RowCheck("dq_future_birthdate", FAIL, F.col("bdate") > F.lit(as_of.date())),
    ]


def location_checks():
    # Deliberately also counts the clean values Germany and United States.
    return [RowCheck("dq_country_patterns", WARN,
                     norm("cntry").isin(*COUNTRY_PATTERNS) | is_blank("cntry"))]


def category_checks():
    return [
        RowCheck("dq_category_trimmed", FAIL,
                 _any(F.coalesce(starts_with_space("cat"), F.lit(False)),
                      F.coalesce(starts_with_space("subcat"), F.lit(False)),
                      F.coalesce(starts_with_space("maintenance"), F.lit(False)))),
        MetricCheck("dq_maintenance_cardinality", INFO, F.count_distinct("maintenance")),
    ]


def dim_customer_checks():
    return [
        RepeatedKeyCheck("dq_dim_customer_key_unique", FAIL, ("customer_key",)),
        RepeatedKeyCheck("dq_dim_customer_id_unique", FAIL, ("customer_id",)),
        RowCheck("dq_dim_gender_domain", FAIL, outside_domain("gender", GENDER_DOMAIN)),
        RowCheck("dq_dim_country_complete", WARN,
                 F.col("country").isNull() | (F.col("country") == "Unknown")),
        RowCheck("dq_dim_customer_required", FAIL,
                 _any(F.col("customer_id").isNull(), F.col("first_name").isNull(),
                      F.col("last_name").isNull())),
        RowCountCheck("dq_dim_customer_count", INFO),
    ]


def dim_product_checks():
    return [
        RepeatedKeyCheck("dq_dim_product_key_unique", FAIL, ("product_key",)),
        RepeatedKeyCheck("dq_dim_product_id_unique", FAIL, ("product_id",)),
        RowCheck("dq_dim_category_complete", WARN,
                 F.col("category").isNull() | F.col("subcategory").isNull()),
        RowCheck("dq_dim_cost", FAIL, F.col("cost").isNull() | (F.col("cost") < 0)),
        RowCheck("dq_dim_product_required", FAIL,
                 _any(F.col("product_id").isNull(), F.col("product_name").isNull(),
                      F.col("product_number").isNull())),
        RowCountCheck("dq_dim_product_count", INFO),
    ]


def fact_checks(dim_products: DataFrame, dim_customers: DataFrame, fact: DataFrame):
    order = F.col("order_date")
    return [
        ValueCheck("dq_fact_product_orphans", FAIL,
                   unmatched_rows(fact, "product_key", dim_products.select("product_key"))),
        ValueCheck("dq_fact_customer_orphans", FAIL,
                   unmatched_rows(fact, "customer_key", dim_customers.select("customer_key"))),
        RowCheck("dq_fact_ship_order", WARN, order > F.col("shipping_date")),
        RowCheck("dq_fact_due_order", WARN, order > F.col("due_date")),
        RowCheck("dq_fact_arithmetic", FAIL, amount_broken("sales_amount", "quantity", "price")),
        RowCountCheck("dq_fact_count", INFO),
    ]


# Suites over given tables ------------------------------------------------


def silver_suite(tables: dict[str, DataFrame], as_of: _dt.datetime) -> dict[str, DataFrame]:
    return {
        "customers": run_checks(tables["crm_cust_info"], "crm_cust_info", customer_checks()),
        "products": run_checks(tables["crm_prd_info"], "crm_prd_info", product_checks()),
        "sales": run_checks(tables["crm_sales_details"], "crm_sales_details", sales_checks()),
        "erp": erp_results(tables, as_of),
    }


def erp_results(tables: dict[str, DataFrame], as_of: _dt.datetime) -> DataFrame:
    return union_results([
        run_checks(tables["erp_cust_az12"], "erp_cust_az12", demographic_checks(as_of)),
        run_checks(tables["erp_loc_a101"], "erp_loc_a101", location_checks()),
        run_checks(tables["erp_px_cat_g1v2"], "erp_px_cat_g1v2", category_checks())])


def gold_suite(star: gold.Star) -> dict[str, DataFrame]:
    fact = star.fact_sales
    return {
        "customers": run_checks(star.dim_customers, "dim_customers", dim_customer_checks()),
        "products": run_checks(star.dim_products, "dim_products", dim_product_checks()),
        "fact": run_checks(fact, "fact_sales",
                           fact_checks(star.dim_products, star.dim_customers, fact)),
    }


def silver_results(tables: dict[str, DataFrame], as_of: _dt.datetime) -> DataFrame:
    s = silver_suite(tables, as_of)
    return union_results([s["customers"], s["products"], s["sales"], s["erp"]])


def gold_results(star: gold.Star) -> DataFrame:
    g = gold_suite(star)
    return union_results([g["customers"], g["products"], g["fact"]])


# Jobs over a raw extract ---------------------------------------------------


def check_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five checks on silver customers."""
    return run_checks(silver.silver_rows(spark, source_dir, "crm_cust_info"), "crm_cust_info",
                      customer_checks())


def check_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five checks on silver product versions."""
    return run_checks(silver.silver_rows(spark, source_dir, "crm_prd_info"), "crm_prd_info",
                      product_checks())


def check_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three checks on silver sales lines."""
    return run_checks(silver.silver_rows(spark, source_dir, "crm_sales_details"),
                      "crm_sales_details", sales_checks())


def check_silver_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five checks on silver ERP demographics, locations and categories."""
    rows = {k: silver.silver_rows(spark, source_dir, k)
            for k in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    return erp_results(rows, run_as_of(spark, None))


def check_gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six checks on the customer dimension."""
    return run_checks(layers.current_star(spark, source_dir).dim_customers, "dim_customers",
                      dim_customer_checks())


def check_gold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six checks on the product dimension."""
    return run_checks(layers.current_star(spark, source_dir).dim_products, "dim_products",
                      dim_product_checks())


def check_gold_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six checks on the sales fact."""
    return gold_suite(layers.current_star(spark, source_dir))["fact"]


def suite_summary(silver_checks: DataFrame, gold_checks: DataFrame) -> DataFrame:
    """One verdict row per suite: total of FAIL counts and whether it is 0."""
    return summarize(silver_checks).select(F.lit("silver").alias("layer"), "*").unionByName(
        summarize(gold_checks).select(F.lit("gold").alias("layer"), "*"))


# DuckDB statements of what the suites return (see ``gold.STAR_CTES``). Each
# check is one SELECT of (check_id, table_name, severity, observed).

def _checks_sql(rows: list[tuple[str, str, str, str]], ctes: str = "") -> str:
    parts = [f"SELECT '{cid}' AS check_id, '{table}' AS table_name, '{sev}' AS severity, "
             f"CAST(({expr}) AS BIGINT) AS observed" for cid, table, sev, expr in rows]
    body = "\nUNION ALL\n".join(parts)
    inner = f"SELECT *, CASE WHEN severity = 'INFO' THEN 'INFO' WHEN observed = 0 THEN 'PASS' " \
            f"ELSE severity END AS status FROM ({body})"
    return f"WITH {ctes} {inner}" if ctes else inner


_CUSTOMER_CHECKS = [
    ("dq_customer_id_unique", "crm_cust_info", "FAIL",
     "SELECT count(*) FROM (SELECT cst_id FROM sc GROUP BY cst_id HAVING count(*) > 1)"),
    ("dq_customer_id_present", "crm_cust_info", "FAIL",
     "SELECT count(*) FROM sc WHERE cst_id IS NULL"),
    ("dq_names_trimmed", "crm_cust_info", "FAIL",
     "SELECT count(*) FROM sc WHERE starts_with(cst_firstname, ' ') OR starts_with(cst_lastname, ' ')"),
    ("dq_marital_domain", "crm_cust_info", "FAIL",
     "SELECT count(*) FROM sc WHERE cst_marital_status NOT IN ('Married', 'Single', 'Unknown')"),
    ("dq_crm_gender_domain", "crm_cust_info", "FAIL",
     "SELECT count(*) FROM sc WHERE cst_gndr NOT IN ('Male', 'Female', 'Unknown')"),
]
_PRODUCT_CHECKS = [
    ("dq_product_id_unique", "crm_prd_info", "FAIL",
     "SELECT count(*) FROM (SELECT prd_id FROM sp GROUP BY prd_id HAVING count(*) > 1)"),
    ("dq_product_name_trimmed", "crm_prd_info", "FAIL",
     "SELECT count(*) FROM sp WHERE starts_with(prd_nm, ' ')"),
    ("dq_product_cost", "crm_prd_info", "FAIL",
     "SELECT count(*) FROM sp WHERE prd_cost IS NULL OR prd_cost < 0"),
    ("dq_product_line_domain", "crm_prd_info", "FAIL",
     "SELECT count(*) FROM sp WHERE prd_line NOT IN ('Road', 'Mountain', 'Sport', 'Touring', 'Unknown')"),
    ("dq_product_interval", "crm_prd_info", "FAIL",
     "SELECT count(*) FROM sp WHERE prd_start_dt > prd_end_dt"),
]
_SALES_CHECKS = [
    ("dq_sales_date_order", "crm_sales_details", "FAIL",
     "SELECT count(*) FROM ss WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    ("dq_sales_arithmetic", "crm_sales_details", "FAIL",
     "SELECT count(*) FROM ss WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL "
     "OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 "
     "OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price"),
    ("dq_order_date_range", "crm_sales_details", "FAIL",
     "SELECT count(*) FROM ss WHERE sls_order_dt IS NULL OR sls_order_dt < DATE '1900-01-01' "
     "OR sls_order_dt > DATE '2050-01-01'"),
]
_ERP_CHECKS = [
    ("dq_erp_gender_domain", "erp_cust_az12", "FAIL",
     "SELECT count(*) FROM sd WHERE gen NOT IN ('Male', 'Female', 'Unknown')"),
    ("dq_future_birthdate", "erp_cust_az12", "FAIL",
     "SELECT count(*) FROM sd WHERE bdate > DATE '2026-01-01'"),
    ("dq_country_patterns", "erp_loc_a101", "WARN",
     "SELECT count(*) FROM sl WHERE upper(trim(cntry, ' ')) IN ('DE', 'GERMANY', 'USA', 'US', "
     "'UNITED STATES') OR cntry IS NULL OR trim(cntry, ' ') = ''"),
    ("dq_category_trimmed", "erp_px_cat_g1v2", "FAIL",
     "SELECT count(*) FROM sg WHERE starts_with(cat, ' ') OR starts_with(subcat, ' ') "
     "OR starts_with(maintenance, ' ')"),
    ("dq_maintenance_cardinality", "erp_px_cat_g1v2", "INFO",
     "SELECT count(DISTINCT maintenance) FROM sg"),
]
_DIM_CUSTOMER_CHECKS = [
    ("dq_dim_customer_key_unique", "dim_customers", "FAIL",
     "SELECT count(*) FROM (SELECT customer_key FROM dc GROUP BY 1 HAVING count(*) > 1)"),
    ("dq_dim_customer_id_unique", "dim_customers", "FAIL",
     "SELECT count(*) FROM (SELECT customer_id FROM dc GROUP BY 1 HAVING count(*) > 1)"),
    ("dq_dim_gender_domain", "dim_customers", "FAIL",
     "SELECT count(*) FROM dc WHERE gender NOT IN ('Male', 'Female', 'Unknown')"),
    ("dq_dim_country_complete", "dim_customers", "WARN",
     "SELECT count(*) FROM dc WHERE country IS NULL OR country = 'Unknown'"),
    ("dq_dim_customer_required", "dim_customers", "FAIL",
     "SELECT count(*) FROM dc WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL"),
    ("dq_dim_customer_count", "dim_customers", "INFO", "SELECT count(*) FROM dc"),
]
_DIM_PRODUCT_CHECKS = [
    ("dq_dim_product_key_unique", "dim_products", "FAIL",
     "SELECT count(*) FROM (SELECT product_key FROM dp GROUP BY 1 HAVING count(*) > 1)"),
    ("dq_dim_product_id_unique", "dim_products", "FAIL",
     "SELECT count(*) FROM (SELECT product_id FROM dp GROUP BY 1 HAVING count(*) > 1)"),
    ("dq_dim_category_complete", "dim_products", "WARN",
     "SELECT count(*) FROM dp WHERE category IS NULL OR subcategory IS NULL"),
    ("dq_dim_cost", "dim_products", "FAIL", "SELECT count(*) FROM dp WHERE cost IS NULL OR cost < 0"),
    ("dq_dim_product_required", "dim_products", "FAIL",
     "SELECT count(*) FROM dp WHERE product_id IS NULL OR product_name IS NULL "
     "OR product_number IS NULL"),
    ("dq_dim_product_count", "dim_products", "INFO", "SELECT count(*) FROM dp"),
]
_FACT_CHECKS = [
    ("dq_fact_product_orphans", "fact_sales", "FAIL",
     "SELECT count(*) FROM fs WHERE product_key IS NULL "
     "OR product_key NOT IN (SELECT product_key FROM dp)"),
    ("dq_fact_customer_orphans", "fact_sales", "FAIL",
     "SELECT count(*) FROM fs WHERE customer_key IS NULL "
     "OR customer_key NOT IN (SELECT customer_key FROM dc)"),
    ("dq_fact_ship_order", "fact_sales", "WARN",
     "SELECT count(*) FROM fs WHERE order_date > shipping_date"),
    ("dq_fact_due_order", "fact_sales", "WARN", "SELECT count(*) FROM fs WHERE order_date > due_date"),
    ("dq_fact_arithmetic", "fact_sales", "FAIL",
     "SELECT count(*) FROM fs WHERE sales_amount IS NULL OR quantity IS NULL OR price IS NULL "
     "OR sales_amount <= 0 OR quantity <= 0 OR price <= 0 "
     "OR sales_amount <> CAST(quantity AS BIGINT) * price"),
    ("dq_fact_count", "fact_sales", "INFO", "SELECT count(*) FROM fs"),
]

CHECK_SILVER_CUSTOMERS_SQL = _checks_sql(_CUSTOMER_CHECKS, gold.STAR_CTES)
CHECK_SILVER_PRODUCTS_SQL = _checks_sql(_PRODUCT_CHECKS, gold.STAR_CTES)
CHECK_SILVER_SALES_SQL = _checks_sql(_SALES_CHECKS, gold.STAR_CTES)
CHECK_SILVER_ERP_SQL = _checks_sql(_ERP_CHECKS, gold.STAR_CTES)
CHECK_GOLD_CUSTOMERS_SQL = _checks_sql(_DIM_CUSTOMER_CHECKS, gold.STAR_CTES)
CHECK_GOLD_PRODUCTS_SQL = _checks_sql(_DIM_PRODUCT_CHECKS, gold.STAR_CTES)
CHECK_GOLD_FACT_SQL = _checks_sql(_FACT_CHECKS, gold.STAR_CTES)
CHECK_SILVER_QUALITY_SQL = _checks_sql(
    _CUSTOMER_CHECKS + _PRODUCT_CHECKS + _SALES_CHECKS + _ERP_CHECKS, gold.STAR_CTES)
CHECK_GOLD_QUALITY_SQL = _checks_sql(
    _DIM_CUSTOMER_CHECKS + _DIM_PRODUCT_CHECKS + _FACT_CHECKS, gold.STAR_CTES)
QUALITY_SUMMARY_SQL = f"""
SELECT 'silver' AS layer, CAST(coalesce(sum(observed) FILTER (WHERE status = 'FAIL'), 0) AS BIGINT)
         AS total_issues,
       coalesce(sum(observed) FILTER (WHERE status = 'FAIL'), 0) = 0 AS passed
FROM ({CHECK_SILVER_QUALITY_SQL})
UNION ALL
SELECT 'gold', CAST(coalesce(sum(observed) FILTER (WHERE status = 'FAIL'), 0) AS BIGINT),
       coalesce(sum(observed) FILTER (WHERE status = 'FAIL'), 0) = 0
FROM ({CHECK_GOLD_QUALITY_SQL})
"""
FULL_REFRESH_SQL = f"""
SELECT 'silver' AS layer, * FROM ({CHECK_SILVER_QUALITY_SQL})
UNION ALL
SELECT 'gold' AS layer, * FROM ({CHECK_GOLD_QUALITY_SQL})
"""
