"""Silver layer: cleansed, deduplicated and versioned copies of the six feeds.

Each ``*_rows`` function is a pure DataFrame transformation of a bronze table;
each ``build_*`` job reads the raw extract, applies it, overwrites the silver
table in the warehouse and returns the written table. Every silver row carries
``dwh_create_date``, the run's business date, so a rerun writes identical rows.

Only two models shuffle: customers (newest record per id) and products (end
date from the next version of the same raw key). The rest are single
projections that stay inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions import (
    CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, int_to_date, map_codes,
    null_after, remove_chars, repair_price, repair_sales, split_product_key,
    standardize_country, start_of_day, strip_prefix, trim_spaces)
from tierforge.functions.dates import day_before
from tierforge.operators.dedupe import latest_per_key, superseded_rows
from tierforge.operators.ordering import next_in_group, scratch_scope
from tierforge.plans.common import bronze, run_as_of, ts_literal
from tierforge.sources.tables import Warehouse

AUDIT_COL = "dwh_create_date"

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_order() -> list[Column]:
    """Newest record first (NULL dates last), then the smallest attribute tuple, NULL first."""
    return ([F.col("cst_create_date").desc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK])


def cleanse_customers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Column rules of silver customers: names trimmed, codes decoded.

    ``keep`` names extra columns passed through in front (e.g. line metadata).
    """
    return df.select(
        *keep, "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date")


def silver_customers_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per non-NULL cst_id: the newest record, cleansed."""
    kept = latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_order())
    return cleanse_customers(kept).withColumn(AUDIT_COL, ts_literal(as_of))


def customer_rejects_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the silver load drops: NULL ids, then every non-kept record per id."""
    null_ids = raw.where(F.col("cst_id").isNull()).withColumn("reason", F.lit("null_id"))
    superseded = superseded_rows(raw, ["cst_id"], customer_order()).withColumn(
        "reason", F.lit("superseded"))
    return null_ids.unionByName(superseded)


def cleanse_products(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Column rules of silver products, except the derived end date."""
    cat_id, number = split_product_key("prd_key")
    return df.select(
        *keep, "prd_id", cat_id.alias("cat_id"), number.alias("prd_key"),
        F.col("prd_key").alias("raw_prd_key"), "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        start_of_day("prd_start_dt").alias("prd_start_dt"),
        F.col("prd_start_dt").alias("raw_start_dt"))


def with_end_dates(products: DataFrame) -> DataFrame:
    """prd_end_dt = the day before the next version's start, per raw key.

    Versions of one raw key (NULL keys form one group) are ordered by raw
    start, then prd_id, then the other columns so that the order is total.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ("raw_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line")]
    nxt = next_in_group(products, ["raw_prd_key"], order, "raw_start_dt", "__next_start")
    return nxt.withColumn("prd_end_dt", day_before("__next_start")).drop("__next_start")


def silver_products_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per raw version: key split, codes decoded, end date from the next version."""
    products = with_end_dates(cleanse_products(raw))
    return products.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt", ts_literal(as_of).alias(AUDIT_COL))


def cleanse_sales(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Column rules of silver sales (dates parsed, amount and price repaired)."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return df.select(
        *keep, "sls_ord_num", "sls_prd_key", "sls_cust_id",
        int_to_date("sls_order_dt", guard=True).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", guard=False).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", guard=False).alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales"),
        F.col(q).alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"))


def silver_sales_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return cleanse_sales(raw).withColumn(AUDIT_COL, ts_literal(as_of))


def cleanse_demographics(df: DataFrame, as_of: _dt.datetime,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        *keep, strip_prefix("cid", "NA", 3).alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"))


def silver_demographics_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return cleanse_demographics(raw, as_of).withColumn(AUDIT_COL, ts_literal(as_of))


def cleanse_locations(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keep, remove_chars("cid", "-").alias("cid"),
                     standardize_country("cntry").alias("cntry"))


def silver_locations_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return cleanse_locations(raw).withColumn(AUDIT_COL, ts_literal(as_of))


def silver_categories_rows(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return raw.select("id", "cat", "subcat", "maintenance", ts_literal(as_of).alias(AUDIT_COL))


# Silver model per bronze table.
SILVER_MODELS = {
    "crm_cust_info": silver_customers_rows,
    "crm_prd_info": silver_products_rows,
    "crm_sales_details": silver_sales_rows,
    "erp_cust_az12": silver_demographics_rows,
    "erp_loc_a101": silver_locations_rows,
    "erp_px_cat_g1v2": silver_categories_rows,
}


def silver_rows(spark: SparkSession, source_dir: str, table: str,
                as_of: _dt.datetime | None = None) -> DataFrame:
    """The silver rows of one bronze table of the extract (not written)."""
    return SILVER_MODELS[table](bronze(spark, source_dir, table), run_as_of(spark, as_of))


def silver_tables(spark: SparkSession, source_dir: str,
                  as_of: _dt.datetime | None = None) -> dict[str, DataFrame]:
    return {t: silver_rows(spark, source_dir, t, as_of) for t in SILVER_MODELS}


def _build(spark: SparkSession, source_dir: str, table: str,
           as_of: _dt.datetime | None) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    with scratch_scope(spark):
        written = wh.overwrite(silver_rows(spark, source_dir, table, as_of), "silver", table)
    if as_of is not None:  # other jobs build their tables with the session's date again
        wh.mark_built("silver", "")
    wh.register("silver", table)
    return written


def build_silver_customers(spark: SparkSession, source_dir: str,
                           as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver customers (one row per customer id, newest record) and returns it."""
    return _build(spark, source_dir, "crm_cust_info", as_of)


def build_silver_products(spark: SparkSession, source_dir: str,
                          as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver product versions with derived end dates and returns them."""
    return _build(spark, source_dir, "crm_prd_info", as_of)


def build_silver_sales(spark: SparkSession, source_dir: str,
                       as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver sales lines (dates parsed, amounts repaired) and returns them."""
    return _build(spark, source_dir, "crm_sales_details", as_of)


def build_silver_demographics(spark: SparkSession, source_dir: str,
                              as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver ERP demographics and returns them."""
    return _build(spark, source_dir, "erp_cust_az12", as_of)


def build_silver_locations(spark: SparkSession, source_dir: str,
                           as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver ERP customer countries and returns them."""
    return _build(spark, source_dir, "erp_loc_a101", as_of)


def build_silver_categories(spark: SparkSession, source_dir: str,
                            as_of: _dt.datetime | None = None) -> DataFrame:
    """Writes silver product categories and returns them."""
    return _build(spark, source_dir, "erp_px_cat_g1v2", as_of)


def customer_dedupe_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of raw customer rows the silver load drops, with the reason."""
    return customer_rejects_rows(bronze(spark, source_dir, "crm_cust_info"))


# DuckDB statements of what the silver models return, over the bronze tables
# registered under their own names. Tests compare the models with them.

AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"

def customers_cleansed_sql(source: str, keep: str = "") -> str:
    """Column rules of silver customers over a relation with the bronze columns."""
    return f"""
SELECT {keep} cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'Unknown' END AS cst_gndr,
       cst_create_date
FROM {source}"""


SILVER_CUSTOMERS_SQL = f"""
SELECT *, {AS_OF_SQL} AS dwh_create_date FROM ({customers_cleansed_sql('''(
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                    cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1''')})
"""

PRODUCT_LINE_SQL = """CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
            WHEN 'S' THEN 'Sport' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END"""

def silver_products_sql(source: str) -> str:
    """Silver product versions over a relation with the bronze product columns."""
    return f"""
SELECT prd_id,
       replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
       substr(raw_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       {PRODUCT_LINE_SQL} AS prd_line,
       CAST(CAST(raw_start AS DATE) AS TIMESTAMP) AS prd_start_dt,
       CAST(CAST(lead(raw_start) OVER (
              PARTITION BY raw_key
              ORDER BY raw_start ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                       coalesce(prd_cost, 0) ASC NULLS FIRST, {PRODUCT_LINE_SQL} ASC NULLS FIRST)
            AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS prd_end_dt,
       {AS_OF_SQL} AS dwh_create_date
FROM (SELECT *, prd_key AS raw_key, prd_start_dt AS raw_start FROM {source})
"""


SILVER_PRODUCTS_SQL = silver_products_sql("crm_prd_info")

def sales_cleansed_sql(source: str, keep: str = "") -> str:
    """Column rules of silver sales over a relation with the bronze sales columns."""
    return f"""
SELECT {keep} sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
            THEN CAST(abs(CAST(sls_quantity AS BIGINT)) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
            ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price < 1
            THEN CAST(CAST(sls_sales AS BIGINT) // nullif(abs(CAST(sls_quantity AS BIGINT)), 0)
                      AS INTEGER)
            ELSE sls_price END AS sls_price
FROM {source}"""


SILVER_SALES_SQL = f"""
SELECT *, {AS_OF_SQL} AS dwh_create_date FROM ({sales_cleansed_sql("crm_sales_details")})
"""

def demographics_cleansed_sql(source: str, keep: str = "") -> str:
    """Column rules of silver demographics over a relation with the bronze columns."""
    return f"""
SELECT {keep} CASE WHEN starts_with(upper(trim(cid, ' ')), 'NA') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS gen
FROM {source}"""


SILVER_DEMOGRAPHICS_SQL = f"""
SELECT *, {AS_OF_SQL} AS dwh_create_date FROM ({demographics_cleansed_sql("erp_cust_az12")})
"""

PROPER_CASE_SQL = """array_to_string(list_transform(range(1, length(rtrim(cntry, ' ')) + 1),
        lambda i: CASE WHEN i = 1 OR substr(lower(rtrim(cntry, ' ')), i - 1, 1) IN (' ', '-', '.', '''', '(')
                       THEN upper(substr(lower(rtrim(cntry, ' ')), i, 1))
                       ELSE substr(lower(rtrim(cntry, ' ')), i, 1) END), '')"""

COUNTRY_SQL = f"""CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            ELSE {PROPER_CASE_SQL} END"""

def locations_cleansed_sql(source: str, keep: str = "") -> str:
    """Column rules of silver locations over a relation with the bronze columns."""
    return f"SELECT {keep} replace(cid, '-', '') AS cid, {COUNTRY_SQL} AS cntry FROM {source}"


SILVER_LOCATIONS_SQL = f"""
SELECT *, {AS_OF_SQL} AS dwh_create_date FROM ({locations_cleansed_sql("erp_loc_a101")})
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

CUSTOMER_DEDUPE_REJECTS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CASE WHEN cst_id IS NULL THEN 'null_id' ELSE 'superseded' END AS reason
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                    cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info)
WHERE cst_id IS NULL OR rn > 1
"""
