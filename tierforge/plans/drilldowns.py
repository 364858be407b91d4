"""Row-level lists behind the quality checks, for finding and fixing source rows.

Each list reuses the predicate of its check, so a list and its count agree.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions import int_to_date, key_norm, line_amount, standardize_country
from tierforge.functions.dates import ORDER_DATE_MAX, ORDER_DATE_MIN
from tierforge.functions.text import starts_with_space
from tierforge.operators.aggregates import duplicates
from tierforge.plans import gold, layers, silver
from tierforge.plans.common import bronze, run_as_of, union_all


def untrimmed_name_rows_of(raw_customers: DataFrame) -> DataFrame:
    pred = starts_with_space("cst_firstname") | starts_with_space("cst_lastname")
    return raw_customers.where(F.coalesce(pred, F.lit(False))).select(
        "cst_id", "cst_firstname", "cst_lastname")


def inverted_interval_rows_of(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_start_dt") > F.col("prd_end_dt"))


def sales_mismatch_rows_of(sales: DataFrame) -> DataFrame:
    calc = line_amount("sls_quantity", "sls_price")
    return (sales.where(F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
                        & F.col("sls_price").isNotNull()
                        & (F.col("sls_sales").cast("long") != calc))
            .select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    calc.alias("calculated_sales")))


def future_birthdate_rows_of(raw_demographics: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return raw_demographics.where(F.col("bdate") > F.lit(as_of.date())).select("cid", "bdate")


def sales_date_order_rows_of(sales: DataFrame) -> DataFrame:
    ship = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
    due = F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    return (sales.where(ship | due)
            .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                    ship.alias("ship_before_order"), due.alias("due_before_order")))


def order_date_range_rows_of(raw_sales: DataFrame) -> DataFrame:
    """Raw lines whose cleansed order date is NULL or outside the accepted range."""
    raw = F.col("raw_order_dt")
    cleansed = F.col("sls_order_dt")
    outside = (cleansed < F.lit(ORDER_DATE_MIN)) | (cleansed > F.lit(ORDER_DATE_MAX))
    reason = (F.when(raw.isNull(), "missing")
              .when(raw == 0, "zero")
              .when(F.length(raw.cast("string")) != 8, "bad_length")
              .when(cleansed.isNull(), "not_a_date")
              .otherwise("out_of_range"))
    paired = raw_sales.select("sls_ord_num", F.col("sls_order_dt").alias("raw_order_dt"),
                              int_to_date("sls_order_dt", guard=True).alias("sls_order_dt"))
    return (paired.where(cleansed.isNull() | F.coalesce(outside, F.lit(False)))
            .withColumn("reason", reason))


def incomplete_country_rows_of(dim_customers: DataFrame) -> DataFrame:
    return (dim_customers.where(F.col("country").isNull() | (F.col("country") == "Unknown"))
            .select("customer_key", "customer_id", "customer_number", "country"))


def orphan_sales_rows_of(sales: DataFrame, dim_products: DataFrame,
                         dim_customers: DataFrame) -> DataFrame:
    """Fact lines with a NULL product or customer key, with the natural keys that failed."""
    looked_up = gold.fact_lookup(sales, dim_products, dim_customers)
    no_product = F.col("product_key").isNull()
    no_customer = F.col("customer_key").isNull()
    missing = (F.when(no_product & no_customer, "both")
               .when(no_product, "product").otherwise("customer"))
    return (looked_up.where(no_product | no_customer)
            .select(F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
                    missing.alias("missing")))


def customer_fanout_rows_of(dim_customers: DataFrame, demographics: DataFrame,
                            locations: DataFrame) -> DataFrame:
    dims = (dim_customers.groupBy("customer_id", "customer_number")
            .agg(F.count(F.lit(1)).cast("long").alias("dim_rows"))
            .where(F.col("dim_rows") > 1))
    d = demographics.groupBy(key_norm("cid").alias("__k")).agg(
        F.count(F.lit(1)).cast("long").alias("demographic_rows"))
    loc = locations.groupBy(key_norm("cid").alias("__k")).agg(
        F.count(F.lit(1)).cast("long").alias("location_rows"))
    k = key_norm("customer_number")
    return (dims.join(d, k == d["__k"], "left").drop("__k")
            .join(loc, k == loc["__k"], "left").drop("__k")
            .select("customer_id", "customer_number", "dim_rows",
                    F.coalesce("demographic_rows", F.lit(0)).cast("long").alias("demographic_rows"),
                    F.coalesce("location_rows", F.lit(0)).cast("long").alias("location_rows")))


def product_number_collisions_of(products: DataFrame) -> DataFrame:
    current = products.where(F.col("prd_end_dt").isNull() & F.col("prd_key").isNotNull())
    return (current.groupBy(F.col("prd_key").alias("product_number"))
            .agg(F.count(F.lit(1)).cast("long").alias("current_versions"),
                 F.count_distinct("cat_id").cast("long").alias("raw_keys"))
            .where(F.col("current_versions") > 1))


def unmatched_product_categories_of(dim_products: DataFrame) -> DataFrame:
    return (dim_products.where(F.col("category").isNull() & F.col("subcategory").isNull())
            .groupBy("category_id").agg(F.count(F.lit(1)).cast("long").alias("product_count")))


def duplicate_dimension_keys_of(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    parts = []
    for name, df in (("customer_key", dim_customers), ("customer_id", dim_customers),
                     ("product_key", dim_products), ("product_id", dim_products)):
        parts.append(duplicates(df, [name]).select(
            F.lit(name).alias("key_name"), F.col(name).cast("long").alias("key_value"),
            F.col("cnt").cast("long")))
    return union_all(parts)


def country_standardization_map_of(raw_locations: DataFrame) -> DataFrame:
    return (raw_locations.groupBy(F.col("cntry").alias("raw_cntry"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select("raw_cntry", standardize_country("raw_cntry").alias("cntry"), "rows"))


# Jobs over a raw extract ---------------------------------------------------


def untrimmed_name_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows whose first or last name starts with a space."""
    return untrimmed_name_rows_of(bronze(spark, source_dir, "crm_cust_info"))


def inverted_interval_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions that end before they start."""
    return inverted_interval_rows_of(silver.silver_rows(spark, source_dir, "crm_prd_info"))


def sales_mismatch_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines whose amount still differs from quantity times price."""
    return sales_mismatch_rows_of(silver.silver_rows(spark, source_dir, "crm_sales_details"))


def future_birthdate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP demographic rows with a birth date after the run date."""
    return future_birthdate_rows_of(bronze(spark, source_dir, "erp_cust_az12"),
                                    run_as_of(spark, None))


def sales_date_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines ordered after they shipped or fell due."""
    return sales_date_order_rows_of(silver.silver_rows(spark, source_dir, "crm_sales_details"))


def order_date_range_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose order date is missing, malformed or out of range."""
    return order_date_range_rows_of(bronze(spark, source_dir, "crm_sales_details"))


def incomplete_country_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows with no usable country."""
    return incomplete_country_rows_of(layers.current_star(spark, source_dir).dim_customers)


def orphan_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose product or customer found no dimension row."""
    star = layers.current_star(spark, source_dir)
    sales = layers.current_silver(spark, source_dir).tables()["crm_sales_details"]
    return orphan_sales_rows_of(sales, star.dim_products, star.dim_customers)


def customer_fanout_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers multiplied in the dimension by repeated ERP records."""
    dc = layers.current_star(spark, source_dir).dim_customers
    return customer_fanout_rows_of(dc, silver.silver_rows(spark, source_dir, "erp_cust_az12"),
                                   silver.silver_rows(spark, source_dir, "erp_loc_a101"))


def product_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with several current versions under different category prefixes."""
    return product_number_collisions_of(silver.silver_rows(spark, source_dir, "crm_prd_info"))


def unmatched_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids of current products that have no category row."""
    return unmatched_product_categories_of(layers.current_star(spark, source_dir).dim_products)


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids occurring more than once, with their counts."""
    return duplicates(bronze(spark, source_dir, "crm_cust_info"), ["cst_id"]).select(
        "cst_id", F.col("cnt").cast("long"))


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate and natural key values repeated in the two dimensions."""
    return duplicate_dimension_keys_of(layers.current_star(spark, source_dir).dim_customers,
                                       layers.current_star(spark, source_dir).dim_products)


def country_standardization_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw country spelling, what it becomes and how many rows carry it."""
    return country_standardization_map_of(bronze(spark, source_dir, "erp_loc_a101"))


# DuckDB statements of what the lists return (see ``gold.STAR_CTES``).

_W = f"WITH {gold.STAR_CTES}"

UNTRIMMED_NAME_ROWS_SQL = """
SELECT cst_id, cst_firstname, cst_lastname FROM crm_cust_info
WHERE starts_with(cst_firstname, ' ') OR starts_with(cst_lastname, ' ')
"""

INVERTED_INTERVAL_ROWS_SQL = f"""
SELECT * FROM ({silver.SILVER_PRODUCTS_SQL}) WHERE prd_start_dt > prd_end_dt
"""

SALES_MISMATCH_ROWS_SQL = f"""
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CAST(sls_quantity AS BIGINT) * sls_price AS calculated_sales
FROM ({silver.SILVER_SALES_SQL})
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price
"""

FUTURE_BIRTHDATE_ROWS_SQL = """
SELECT cid, bdate FROM erp_cust_az12 WHERE bdate > DATE '2026-01-01'
"""

SALES_DATE_ORDER_ROWS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       coalesce(sls_order_dt > sls_ship_dt, false) AS ship_before_order,
       coalesce(sls_order_dt > sls_due_dt, false) AS due_before_order
FROM ({silver.SILVER_SALES_SQL})
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

ORDER_DATE_RANGE_ROWS_SQL = """
SELECT sls_ord_num, raw_order_dt, sls_order_dt,
       CASE WHEN raw_order_dt IS NULL THEN 'missing'
            WHEN raw_order_dt = 0 THEN 'zero'
            WHEN length(CAST(raw_order_dt AS VARCHAR)) <> 8 THEN 'bad_length'
            WHEN sls_order_dt IS NULL THEN 'not_a_date'
            ELSE 'out_of_range' END AS reason
FROM (
  SELECT sls_ord_num, sls_order_dt AS raw_order_dt,
         CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END
           AS sls_order_dt
  FROM crm_sales_details)
WHERE sls_order_dt IS NULL OR sls_order_dt < DATE '1900-01-01' OR sls_order_dt > DATE '2050-01-01'
"""

INCOMPLETE_COUNTRY_CUSTOMERS_SQL = f"""{_W}
SELECT customer_key, customer_id, customer_number, country FROM dc
WHERE country IS NULL OR country = 'Unknown'
"""

ORPHAN_SALES_ROWS_SQL = f"""{_W}
SELECT sls_ord_num AS order_number, sls_prd_key, sls_cust_id,
       CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
            WHEN product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM fl WHERE product_key IS NULL OR customer_key IS NULL
"""

CUSTOMER_FANOUT_ROWS_SQL = f"""{_W}
SELECT g.customer_id, g.customer_number, g.dim_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS demographic_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS location_rows
FROM (SELECT customer_id, customer_number, CAST(count(*) AS BIGINT) AS dim_rows
      FROM dc GROUP BY 1, 2 HAVING count(*) > 1) g
LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM sd GROUP BY 1) d
  ON d.k = upper(rtrim(g.customer_number, ' '))
LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM sl GROUP BY 1) l
  ON l.k = upper(rtrim(g.customer_number, ' '))
"""

PRODUCT_NUMBER_COLLISIONS_SQL = f"""
SELECT prd_key AS product_number, CAST(count(*) AS BIGINT) AS current_versions,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS raw_keys
FROM ({silver.SILVER_PRODUCTS_SQL})
WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL
GROUP BY prd_key HAVING count(*) > 1
"""

UNMATCHED_PRODUCT_CATEGORIES_SQL = f"""{_W}
SELECT category_id, CAST(count(*) AS BIGINT) AS product_count FROM dp
WHERE category IS NULL AND subcategory IS NULL GROUP BY category_id
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cst_id, CAST(count(*) AS BIGINT) AS cnt FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1
"""

DUPLICATE_DIMENSION_KEYS_SQL = f"""{_W}
SELECT 'customer_key' AS key_name, CAST(customer_key AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS cnt
  FROM dc GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'customer_id', CAST(customer_id AS BIGINT), CAST(count(*) AS BIGINT)
  FROM dc GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product_key', CAST(product_key AS BIGINT), CAST(count(*) AS BIGINT)
  FROM dp GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'product_id', CAST(product_id AS BIGINT), CAST(count(*) AS BIGINT)
  FROM dp GROUP BY product_id HAVING count(*) > 1
"""

COUNTRY_STANDARDIZATION_MAP_SQL = f"""
SELECT raw_cntry, cntry, rows FROM (
  SELECT cntry AS raw_cntry, {silver.COUNTRY_SQL} AS cntry, CAST(count(*) AS BIGINT) AS rows
  FROM erp_loc_a101 GROUP BY cntry)
"""
