"""Sales reports on the star and value distributions of the cleansed tables.

Reports that join the fact to a dimension first aggregate the fact per
surrogate key (partial aggregation happens map-side), then join the
aggregated rows - one per key - to the dimension, then aggregate again by the
report's groups. The join input is bounded by the number of keys, not by the
number of sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.aggregates import distinct_values, value_counts
from tierforge.plans import gold, layers, silver
from tierforge.plans.common import run_as_of

TOP_N = 10


def _per_key(fact: DataFrame, key: str, extra_groups=()) -> DataFrame:
    return (fact.where(F.col(key).isNotNull())
            .groupBy(key, *extra_groups)
            .agg(F.count(F.lit(1)).alias("__lines"),
                 F.sum("sales_amount").alias("__sales"),
                 F.sum("quantity").alias("__qty")))


def top_customers_rows(fact: DataFrame, dim_customers: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n (first_name, last_name) groups with the largest total sales."""
    per_key = _per_key(fact, "customer_key")
    named = per_key.join(dim_customers.select("customer_key", "first_name", "last_name"),
                         "customer_key")
    groups = named.groupBy("first_name", "last_name").agg(F.sum("__sales").alias("total_spent"))
    top = groups.orderBy(F.col("total_spent").desc_nulls_last(),
                         F.col("first_name").asc_nulls_first(),
                         F.col("last_name").asc_nulls_first()).limit(n)
    return top.select(F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
                      "total_spent")


def monthly_sales_rows(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("sales_amount").alias("monthly_sales"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()))


def category_performance_rows(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    per_key = _per_key(fact, "product_key")
    joined = per_key.join(dim_products.select("product_key", "category", "subcategory"),
                          "product_key")
    return (joined.groupBy("category", "subcategory")
            .agg(F.sum("__lines").cast("long").alias("transaction_count"),
                 F.sum("__sales").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(),
                     F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first()))


def top_products_rows(fact: DataFrame, dim_products: DataFrame, n: int = TOP_N) -> DataFrame:
    per_key = _per_key(fact, "product_key")
    joined = per_key.join(dim_products.select("product_key", "product_name"), "product_key")
    groups = joined.groupBy("product_name").agg(
        F.sum("__lines").cast("long").alias("transaction_count"),
        F.sum("__sales").alias("total_sales"),
        F.sum("__qty").alias("total_quantity"))
    return groups.orderBy(F.col("total_sales").desc_nulls_last(),
                          F.col("product_name").asc_nulls_first()).limit(n)


def sales_by_country_rows(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per_key = _per_key(fact, "customer_key")
    joined = per_key.join(dim_customers.select("customer_key", "country"), "customer_key")
    return (joined.groupBy("country")
            .agg(F.sum("__lines").cast("long").alias("transaction_count"),
                 F.sum("__sales").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_first()))


def monthly_category_sales_rows(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    ym = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    per_key = _per_key(fact, "product_key", ym)
    joined = per_key.join(dim_products.select("product_key", "category"), "product_key")
    return (joined.groupBy("year", "month", "category")
            .agg(F.sum("__lines").cast("long").alias("transaction_count"),
                 F.sum("__sales").alias("total_sales"))
            .orderBy(*[F.col(c).asc_nulls_first() for c in ("year", "month", "category")]))


def monthly_country_sales_rows(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    ym = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    per_key = _per_key(fact, "customer_key", ym)
    joined = per_key.join(dim_customers.select("customer_key", "country"), "customer_key")
    return (joined.groupBy("year", "month", "country")
            .agg(F.sum("__lines").cast("long").alias("transaction_count"),
                 F.sum("__sales").alias("total_sales"))
            .orderBy(*[F.col(c).asc_nulls_first() for c in ("year", "month", "country")]))


def customer_sales_summary_rows(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
            .agg(F.count_distinct("order_number").cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum("sales_amount").alias("total_sales"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def order_totals_rows(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("sls_ord_num")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_distinct("sls_prd_key").cast("long").alias("products"),
                 F.sum("sls_quantity").alias("total_quantity"),
                 F.sum("sls_sales").alias("total_sales")))


def category_hierarchy_rows(dim_products: DataFrame) -> DataFrame:
    return (dim_products.groupBy("category", "subcategory")
            .agg(F.count(F.lit(1)).cast("long").alias("product_count"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first()))


# Upper bounds (exclusive) of the age bands, in years at the run date.
AGE_BANDS = ((18, "0-17"), (30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74"))
OLDEST_BAND = "75+"


def age_band(birthdate, as_of) -> "F.Column":
    """Age band at ``as_of`` from a birth date; 'Unknown' without one."""
    years = F.floor(F.months_between(F.lit(as_of.date()), birthdate) / 12)
    expr = F.when(birthdate.isNull(), F.lit("Unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(years < upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def customer_age_band_rows(fact: DataFrame, dim_customers: DataFrame, as_of) -> DataFrame:
    """Customers, sales lines and sales per age band (fan-out rows count as customers)."""
    per_key = _per_key(fact, "customer_key")
    customers = dim_customers.select("customer_key", age_band(F.col("birthdate"), as_of)
                                     .alias("age_band"))
    joined = customers.join(per_key, "customer_key", "left")
    return (joined.groupBy("age_band")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.coalesce(F.sum("__lines"), F.lit(0)).cast("long").alias("transaction_count"),
                 F.sum("__sales").alias("total_sales"))
            .orderBy("age_band"))


def shipping_performance_rows(fact: DataFrame) -> DataFrame:
    """Per month of order date: lines, shipped lines, days to ship, lines shipped after due."""
    days = F.datediff("shipping_date", "order_date")
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count("shipping_date").cast("long").alias("shipped_lines"),
                 F.avg(days).alias("avg_days_to_ship"),
                 F.max(days).alias("max_days_to_ship"),
                 F.count_if(F.col("shipping_date") > F.col("due_date")).cast("long")
                 .alias("shipped_after_due"))
            .orderBy("year", "month"))


# Jobs over a raw extract ---------------------------------------------------


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customer names with the highest total sales."""
    star = layers.current_star(spark, source_dir)
    return top_customers_rows(star.fact_sales, star.dim_customers)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per calendar month of order date."""
    return monthly_sales_rows(layers.current_star(spark, source_dir).fact_sales)


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and sales per product category and subcategory, largest first."""
    star = layers.current_star(spark, source_dir)
    return category_performance_rows(star.fact_sales, star.dim_products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product names with the highest total sales."""
    star = layers.current_star(spark, source_dir)
    return top_products_rows(star.fact_sales, star.dim_products)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and sales per customer country, largest first."""
    star = layers.current_star(spark, source_dir)
    return sales_by_country_rows(star.fact_sales, star.dim_customers)


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and sales per month of order date and product category."""
    star = layers.current_star(spark, source_dir)
    return monthly_category_sales_rows(star.fact_sales, star.dim_products)


def monthly_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and sales per month of order date and customer country."""
    star = layers.current_star(spark, source_dir)
    return monthly_country_sales_rows(star.fact_sales, star.dim_customers)


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer dimension row: orders, lines, sales and first and last order date."""
    return customer_sales_summary_rows(layers.current_star(spark, source_dir).fact_sales)


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, sales lines and sales per age band at the run date."""
    star = layers.current_star(spark, source_dir)
    return customer_age_band_rows(star.fact_sales, star.dim_customers, run_as_of(spark, None))


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-ship days and late shipments per month of order date."""
    return shipping_performance_rows(layers.current_star(spark, source_dir).fact_sales)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order number: lines, distinct products, units and cleansed sales."""
    return order_totals_rows(silver.silver_rows(spark, source_dir, "crm_sales_details"))


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per gender, largest first."""
    return value_counts(layers.current_star(spark, source_dir).dim_customers, "gender")


def country_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver location rows per standardized country, largest first."""
    return value_counts(silver.silver_rows(spark, source_dir, "erp_loc_a101"), "cntry")


def category_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category and subcategory, in name order."""
    return category_hierarchy_rows(layers.current_star(spark, source_dir).dim_products)


def distinct_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marital status values present in silver customers."""
    return distinct_values(silver.silver_rows(spark, source_dir, "crm_cust_info"),
                           "cst_marital_status")


def distinct_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender values present in silver ERP demographics."""
    return distinct_values(silver.silver_rows(spark, source_dir, "erp_cust_az12"), "gen")


# DuckDB statements of what the reports return (see ``gold.STAR_CTES``).

_W = f"WITH {gold.STAR_CTES}"

TOP_CUSTOMERS_SQL = f"""{_W}
SELECT first_name || ' ' || last_name AS customer_name, total_spent FROM (
  SELECT c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_spent
  FROM fs f JOIN dc c ON f.customer_key = c.customer_key
  GROUP BY c.first_name, c.last_name
  ORDER BY total_spent DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST
  LIMIT 10)
"""

MONTHLY_SALES_SQL = f"""{_W}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS monthly_sales
FROM fs GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

CATEGORY_PERFORMANCE_SQL = f"""{_W}
SELECT p.category, p.subcategory, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fs f JOIN dp p ON f.product_key = p.product_key
GROUP BY 1, 2 ORDER BY total_sales DESC NULLS LAST
"""

TOP_PRODUCTS_SQL = f"""{_W}
SELECT p.product_name, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fs f JOIN dp p ON f.product_key = p.product_key
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
"""

SALES_BY_COUNTRY_SQL = f"""{_W}
SELECT c.country, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fs f JOIN dc c ON f.customer_key = c.customer_key
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST
"""

MONTHLY_CATEGORY_SALES_SQL = f"""{_W}
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       p.category, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fs f JOIN dp p ON f.product_key = p.product_key
GROUP BY 1, 2, 3
"""

MONTHLY_COUNTRY_SALES_SQL = f"""{_W}
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       c.country, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fs f JOIN dc c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""{_W}
SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fs WHERE customer_key IS NOT NULL GROUP BY customer_key
"""

ORDER_TOTALS_SQL = f"""
SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT sls_prd_key) AS BIGINT) AS products,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM ({silver.SILVER_SALES_SQL}) GROUP BY sls_ord_num
"""

GENDER_DISTRIBUTION_SQL = f"""{_W}
SELECT gender, CAST(count(*) AS BIGINT) AS cnt FROM dc GROUP BY gender ORDER BY cnt DESC
"""

COUNTRY_DISTRIBUTION_SQL = f"""
SELECT cntry, CAST(count(*) AS BIGINT) AS cnt FROM ({silver.SILVER_LOCATIONS_SQL})
GROUP BY cntry ORDER BY cnt DESC
"""

CATEGORY_HIERARCHY_SQL = f"""{_W}
SELECT category, subcategory, CAST(count(*) AS BIGINT) AS product_count
FROM dp GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

DISTINCT_MARITAL_STATUS_SQL = f"""
SELECT DISTINCT cst_marital_status FROM ({silver.SILVER_CUSTOMERS_SQL})
"""

DISTINCT_ERP_GENDER_SQL = f"""
SELECT DISTINCT gen FROM ({silver.SILVER_DEMOGRAPHICS_SQL})
"""

CUSTOMER_AGE_BANDS_SQL = f"""{_W}
SELECT age_band, CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS transaction_count, CAST(sum(s) AS BIGINT) AS total_sales
FROM (
  SELECT c.customer_key,
         CASE WHEN c.birthdate IS NULL THEN 'Unknown'
              WHEN date_sub('year', c.birthdate, DATE '2026-01-01') < 18 THEN '0-17'
              WHEN date_sub('year', c.birthdate, DATE '2026-01-01') < 30 THEN '18-29'
              WHEN date_sub('year', c.birthdate, DATE '2026-01-01') < 45 THEN '30-44'
              WHEN date_sub('year', c.birthdate, DATE '2026-01-01') < 60 THEN '45-59'
              WHEN date_sub('year', c.birthdate, DATE '2026-01-01') < 75 THEN '60-74'
              ELSE '75+' END AS age_band,
         f.n, f.s
  FROM dc c
  LEFT JOIN (SELECT customer_key, count(*) AS n, sum(sales_amount) AS s FROM fs
             WHERE customer_key IS NOT NULL GROUP BY customer_key) f
    ON f.customer_key = c.customer_key)
GROUP BY age_band ORDER BY age_band
"""

SHIPPING_PERFORMANCE_SQL = f"""{_W}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(shipping_date) AS BIGINT) AS shipped_lines,
       avg(date_diff('day', order_date, shipping_date)) AS avg_days_to_ship,
       CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE shipping_date > due_date) AS BIGINT) AS shipped_after_due
FROM fs WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
