"""Sales totals for finance: every level of subtotal, reconciled with the raw amounts, and as they stood after each delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions import key_norm
from tierforge.operators.joins import lookup
from tierforge.operators.ordering import materialize
from tierforge.plans import gold, silver
from tierforge.plans.common import bronze
from tierforge.plans.deliveries import SALES_WITH_DELIVERIES_SQL, sales_with_deliveries_rows
from tierforge.plans.layers import current_star
from tierforge.streaming.feed_stream import stream_sales_append

# The columns of the sales cube and the flags of their subtotals.
CUBE_LEVELS = {"year": "all_years", "category": "all_categories", "country": "all_countries"}


def _month(day: str) -> list[Column]:
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def _or_zero(value: str) -> Column:
    return F.coalesce(F.col(value).cast("long"), F.lit(0))


# Subtotals ---------------------------------------------------------------------


def _subtotal(summed_over: list[str]) -> int:
    """``grouping_id()`` of the cube's subtotals over these columns."""
    levels = list(CUBE_LEVELS)
    return sum(1 << (len(levels) - 1 - levels.index(level)) for level in summed_over)


def distinct_parts(rows: DataFrame, value: str) -> DataFrame:
    """Distinct counts of ``value`` in every subtotal of the cube, as parts that add up.

    In each subtotal a value counts at the first of its rows and nowhere else. So column
    ``<value>_<id>`` summed over the rows of a subtotal with that ``grouping_id()`` is its
    distinct count, and no row is copied for any subtotal. The orders that start with each
    level in turn put the rows of every subtotal next to each other.
    """
    levels = list(CUBE_LEVELS)
    found = rows.where(F.col(value).isNotNull()).select(value, *levels).distinct()
    for start in range(len(levels)):
        order = levels[start:] + levels[:start]
        by_order = Window.partitionBy(value).orderBy(*order)
        firsts = {_subtotal(order[n:]): ~F.struct(*order[:n]).eqNullSafe(F.lag(F.struct(*order[:n])).over(by_order))
                  for n in range(1, len(order))}
        if start == 0:
            firsts |= {_subtotal(levels): F.row_number().over(by_order) == 1, _subtotal([]): F.lit(True)}
        found = found.withColumns({f"{value}_{subtotal}": first for subtotal, first in firsts.items()})
    return found.groupBy(*levels).agg(*[
        F.count_if(name).alias(name) for name in found.columns if name not in (value, *levels)])


def sales_cube_rows(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Lines, orders, customers and sales by year, category and country, and for every subtotal over them.

    Everything is first reduced to one row per combination, distinct counts too
    (``distinct_parts``); only these few rows go through the cube.
    """
    levels = list(CUBE_LEVELS)
    lines = fact.select(F.year("order_date").alias("year"), "order_number", "product_key", "customer_key", "sales_amount")
    named = materialize(
        lookup(lines.join(dim_products.select("product_key", "category"), "product_key", "left").drop("product_key"),
               dim_customers.select("customer_key", "customer_id", "country"), "customer_key")
        .select(*levels, "order_number", "customer_id", "sales_amount"))
    sums = named.groupBy(*levels).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("total_sales"))
    parts = [sums, distinct_parts(named, "order_number"), distinct_parts(named, "customer_id")]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def distinct(value: str) -> Column:
        subtotals = range(2 ** len(levels))
        return F.coalesce(*[F.when(F.grouping_id() == n, F.sum(f"{value}_{n}")) for n in subtotals], F.lit(0)).cast("long")

    return cells.cube(*levels).agg(
        *[(F.grouping(level) == 1).alias(flag) for level, flag in CUBE_LEVELS.items()],
        F.sum("lines").alias("lines"), distinct("order_number").alias("orders"), distinct("customer_id").alias("customers"),
        F.sum("total_sales").alias("total_sales"))


# Reconciliation ------------------------------------------------------------------


def reconciliation_rows(raw_sales: DataFrame, fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """How the raw sales of each month become those of the star.

    What repeated lines add is worked out from the dimensions, by the number of rows
    that each line finds there, and not as the difference of the totals. So
    silver_total + fanout_total = fact_total shows that the star lost no line.
    """
    def repeated(dim: DataFrame, key: Column, name: str) -> DataFrame:
        return dim.groupBy(key.alias(f"{name}_key")).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)

    products = repeated(dim_products, key_norm("product_number"), "products")
    customers = repeated(dim_customers, F.col("customer_id"), "customers")
    lines = (silver.cleanse_sales(raw_sales.withColumn("raw", F.col("sls_sales")), keep=("raw",))
             .join(products, key_norm("sls_prd_key") == F.col("products_key"), "left")
             .join(customers, F.col("sls_cust_id") == F.col("customers_key"), "left"))
    copies = F.coalesce("products", F.lit(1)) * F.coalesce("customers", F.lit(1)) - 1
    repair = _or_zero("sls_sales") - _or_zero("raw")
    unlinked = F.col("product_key").isNull() | F.col("customer_key").isNull()
    of_lines = {
        "raw_total": _or_zero("raw"), "missing_repair": F.when(F.col("raw").isNull(), repair),
        "nonpositive_repair": F.when(F.col("raw") <= 0, repair), "mismatch_repair": F.when(F.col("raw") > 0, repair),
        "silver_total": _or_zero("sls_sales"), "fanout_total": _or_zero("sls_sales") * copies}
    of_fact = {"fact_total": _or_zero("sales_amount"), "unlinked_total": F.when(unlinked, _or_zero("sales_amount"))}
    names = [*of_lines, *of_fact]

    def totals(rows: DataFrame, day: str, found: dict[str, Column]) -> DataFrame:
        return rows.groupBy(*_month(day)).agg(*[
            F.coalesce(F.sum(found.get(name, F.lit(0))), F.lit(0)).cast("long").alias(name) for name in names])

    return (totals(lines, "sls_order_dt", of_lines).unionByName(totals(fact, "order_date", of_fact))
            .groupBy("year", "month").agg(*[F.sum(name).alias(name) for name in names]))


# Restated months -----------------------------------------------------------------


def restated_sales_rows(sales: DataFrame) -> DataFrame:
    """Sales of each month as known at the start and after each delivery that added lines to it.

    ``sales`` has ``delivered_at``, NULL for lines known from the start. The running
    sum goes over one row per month and delivery.
    """
    known = (sales.groupBy(*_month("sls_order_dt"), F.col("delivered_at").alias("known_at"))
             .agg(F.count(F.lit(1)).alias("new_lines"), F.sum(_or_zero("sls_sales")).alias("new_sales")))
    so_far = (Window.partitionBy("year", "month").orderBy(F.col("known_at").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.withColumn("total_sales", F.sum("new_sales").over(so_far))


# Jobs over a raw extract -----------------------------------------------------------


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, orders and customers by year, category and country at every level of subtotal."""
    star = current_star(spark, source_dir)
    return sales_cube_rows(star.fact_sales, star.dim_products, star.dim_customers)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, the steps from the raw sales total to the total in the star."""
    star = current_star(spark, source_dir)
    return reconciliation_rows(bronze(spark, source_dir, "crm_sales_details"), star.fact_sales, star.dim_products,
                               star.dim_customers)


def restated_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sales of each month grew as later deliveries arrived; takes in new deliveries first."""
    return restated_sales_rows(sales_with_deliveries_rows(
        silver.silver_rows(spark, source_dir, "crm_sales_details"), stream_sales_append(spark, source_dir)))


# DuckDB statements of what these jobs return, over the bronze tables and
# ``feed_lines`` registered under their own names.

SALES_CUBE_SQL = f"""WITH {gold.STAR_CTES}
SELECT y AS year, category, country, grouping(y) = 1 AS all_years, grouping(category) = 1 AS all_categories,
       grouping(country) = 1 AS all_countries, count(*) AS lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS y, p.category, c.country, f.order_number, c.customer_id, f.sales_amount
      FROM fs f LEFT JOIN dp p ON p.product_key = f.product_key LEFT JOIN dc c ON c.customer_key = f.customer_key)
GROUP BY CUBE (y, category, country)
"""

_RAW_AND_CLEANSED_SQL = silver.sales_cleansed_sql("(SELECT *, sls_sales AS raw FROM crm_sales_details)", keep="raw,")

SALES_RECONCILIATION_SQL = f"""WITH {gold.STAR_CTES},
l AS (SELECT sls_order_dt AS d, raw, coalesce(raw, 0) AS r, coalesce(sls_sales, 0) AS s FROM ({_RAW_AND_CLEANSED_SQL})),
a AS (SELECT year(d) AS y, month(d) AS m, sum(r) AS raw_total, sum(CASE WHEN raw IS NULL THEN s ELSE 0 END) AS missing,
             sum(CASE WHEN raw <= 0 THEN s - r ELSE 0 END) AS nonpositive, sum(CASE WHEN raw > 0 THEN s - r ELSE 0 END) AS mismatch,
             sum(s) AS silver_total
      FROM l GROUP BY 1, 2),
b AS (SELECT year(order_date) AS y, month(order_date) AS m, sum(coalesce(sales_amount, 0)) AS fact_total,
             sum(CASE WHEN product_key IS NULL OR customer_key IS NULL THEN coalesce(sales_amount, 0) ELSE 0 END) AS unlinked
      FROM fs GROUP BY 1, 2)
SELECT CAST(a.y AS INTEGER) AS year, CAST(a.m AS INTEGER) AS month, CAST(raw_total AS BIGINT) AS raw_total,
       CAST(missing AS BIGINT) AS missing_repair, CAST(nonpositive AS BIGINT) AS nonpositive_repair,
       CAST(mismatch AS BIGINT) AS mismatch_repair, CAST(silver_total AS BIGINT) AS silver_total,
       CAST(fact_total - silver_total AS BIGINT) AS fanout_total, CAST(fact_total AS BIGINT) AS fact_total,
       CAST(unlinked AS BIGINT) AS unlinked_total
FROM a JOIN b ON a.y IS NOT DISTINCT FROM b.y AND a.m IS NOT DISTINCT FROM b.m
"""

RESTATED_MONTHLY_SALES_SQL = f"""
SELECT year, month, known_at, new_lines, CAST(new_sales AS BIGINT) AS new_sales,
       CAST(sum(new_sales) OVER (PARTITION BY year, month ORDER BY known_at NULLS FIRST) AS BIGINT) AS total_sales
FROM (SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, CAST(month(sls_order_dt) AS INTEGER) AS month,
             delivered_at AS known_at, count(*) AS new_lines, sum(coalesce(sls_sales, 0)) AS new_sales
      FROM ({SALES_WITH_DELIVERIES_SQL}) GROUP BY 1, 2, 3)
"""
