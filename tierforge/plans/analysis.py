"""Customer and product analyses on the cleansed sales lines.

Each analysis first reduces the lines to what it needs (one row per product
and day, per customer and month, ...), so a best-seller or a trade account is
small before it meets another table, and before any shuffle but the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tierforge.functions import key_norm
from tierforge.functions.codes import UNKNOWN
from tierforge.functions.dates import ORDER_DATE_MAX, ORDER_DATE_MIN
from tierforge.operators.ordering import materialize, running_totals, scratch_scope
from tierforge.plans import silver
from tierforge.plans.common import bronze, run_as_of, union_all

# Products of one order that meet in one task when pairs are formed.
BASKET_BLOCK = 1000
SCORES = 5
# Share of all sales that better-selling products hold: below the first limit is class A, below the second B.
ABC_LIMITS = (("A", 80), ("B", 95))
ABC_LAST = "C"


# Products bought together ------------------------------------------------------


def product_pair_rows(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that share an order, with their lift.

    Orders are reduced to distinct products. An order of more than ``block``
    products is cut into blocks, and every two of its blocks meet under a key of
    their own, so that no order is one task and no pair is left out. Pairs
    are counted before they are shuffled.
    """
    baskets = (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
               .select(F.col("sls_ord_num").alias("order"), key_norm("sls_prd_key").alias("product")).distinct())
    large = (baskets.groupBy("order").count().where(F.col("count") > block)
             .select("order", F.ceil(F.col("count") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (baskets.join(large, "order", "left")
              .select("order", "product", blocks.alias("blocks"), F.pmod(F.hash("product"), blocks).alias("own")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = placed.select("order", F.col("own").alias("block_a"), others.alias("block_b"), F.col("product").alias("product_a"))
    right = placed.select("order", others.alias("block_a"), F.col("own").alias("block_b"), F.col("product").alias("product_b"))
    pairs = (left.join(right, ["order", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    n = baskets.agg(F.count_distinct("order").alias("n")).scalar()
    lift = F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# Margin ------------------------------------------------------------------------


def product_margin_rows(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per month and product, costed by the version valid on the order date.

    Lines are added up per product and day first. Of product versions with the
    same first and last day only the one that counts is kept, and versions that no
    day falls into are dropped, so a product has fewer versions than days.
    """
    quantity = F.abs(F.col("sls_quantity").cast("long"))
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = (sales.groupBy(key_norm("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"),
                 F.count_if(whole).alias("whole_lines"), F.sum(F.when(whole, F.col("sls_sales"))).alias("whole_sales"),
                 F.sum(F.when(whole, quantity)).alias("units")))
    first, last = F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date")
    versions = (products.where(F.col("prd_key").isNotNull() & first.isNotNull() & (last.isNull() | (first <= last)))
                .groupBy(key_norm("prd_key").alias("key"), first.alias("first"), last.alias("last"))
                .agg(F.max(F.struct("prd_id", "prd_cost")).alias("version")))
    valid = ((F.col("product_number") == F.col("key")) & (F.col("day") >= F.col("first"))
             & (F.col("last").isNull() | (F.col("day") <= F.col("last"))))
    cost = (days.select("product_number", "day").join(versions, valid)
            .groupBy("product_number", "day")
            .agg(F.max(F.struct("first", "version"))["version"]["prd_cost"].alias("cost"))
            .where(F.col("cost") > 0))
    costed = F.col("cost").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return (days.join(cost, ["product_number", "day"], "left")
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "product_number")
            .agg(total(F.col("lines")).alias("lines"), total(F.col("sales")).alias("total_sales"),
                 total(F.when(costed, F.col("whole_lines"))).alias("costed_lines"),
                 total(F.when(costed, F.col("whole_sales"))).alias("costed_sales"),
                 total(F.when(costed, F.col("units") * F.col("cost"))).alias("total_cost"))
            .withColumn("margin", F.col("costed_sales") - F.col("total_cost")))


# Customers ---------------------------------------------------------------------


def known_customer_sales(per_customer: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """The rows of ``per_customer`` whose sls_cust_id is a customer (every non-NULL raw id is one in silver)."""
    ids = raw_customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("sls_cust_id"))
    return per_customer.join(ids, "sls_cust_id", "left_semi")


def dated_sales(sales: DataFrame) -> DataFrame:
    """Sales lines with a plausible order date."""
    return sales.where(F.col("sls_order_dt").between(F.lit(ORDER_DATE_MIN), F.lit(ORDER_DATE_MAX)))


def rfm_rows(sales: DataFrame, raw_customers: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and value of each customer's orders, each scored from 1 to ``SCORES``.

    A score rises with every fifth of the customers that are strictly worse, so
    only the values at which it rises are looked up: customers are counted per
    distinct value and the counts added up from the worst value on.
    """
    customers = known_customer_sales(
        dated_sales(sales).groupBy("sls_cust_id").agg(
            F.max("sls_order_dt").alias("latest"), F.count_distinct("sls_ord_num").alias("orders"),
            F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("total_sales")), raw_customers)
    customers = materialize(customers.select(
        F.col("sls_cust_id").alias("cst_id"), F.datediff(F.lit(as_of.date()), "latest").alias("recency_days"),
        "orders", "total_sales"))
    measures = {"recency_score": -F.col("recency_days").cast("long"), "frequency_score": F.col("orders"),
                "monetary_score": F.col("total_sales")}
    n = customers.count()
    values = customers.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), value.alias("value")) for k, value in enumerate(measures.values())])).alias("v"))
    with scratch_scope(customers.sparkSession):
        counted = running_totals(values.groupBy("v.measure", "v.value").count(), [F.col("measure"), F.col("value")],
                                 {"so_far": "count"})
        reached = SCORES * (F.col("so_far") - F.col("measure") * n)
        # The score is above k for values beyond the one at which k fifths of the customers are reached.
        limits = {row["measure"]: row for row in counted.groupBy("measure").agg(*[
            F.min(F.when(reached >= k * n, F.col("value"))).alias(f"above_{k}") for k in range(1, SCORES)]).collect()}
    scores = []
    for k, (name, value) in enumerate(measures.items()):
        score = F.lit(1)
        for step in range(1, SCORES):
            score = score + F.when(value > F.lit(limits[k][f"above_{step}"] if limits else None), 1).otherwise(0)
        scores.append(score.alias(name))
    return customers.select("*", *scores)


def cohort_rows(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month."""
    months = known_customer_sales(
        dated_sales(sales).groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum("sls_sales").alias("sales")), raw_customers)
    # A customer has at most one row per month here, and a cohort one per later month.
    first = F.min("month").over(Window.partitionBy("sls_cust_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_customers", size)
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales"))


def source_conflict_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers for whom the sources name different genders, birth dates or countries.

    The distinct values of the ERP records are collected per customer number
    and attribute before they meet the customers, so records never multiply.
    """
    def stacked(df: DataFrame, attribute: str, value: str) -> DataFrame:
        return df.select(key_norm("cid").alias("number"), F.lit(attribute).alias("attribute"),
                         F.trim(F.col(value).cast("string")).alias("value"))

    def known(value: Column) -> Column:
        return value.isNotNull() & (value != UNKNOWN)

    erp = union_all([stacked(demographics, "gender", "gen"), stacked(demographics, "birthdate", "bdate"),
                     stacked(locations, "country", "cntry")])
    values = (erp.where(F.col("number").isNotNull() & known(F.col("value")))
              .groupBy("number", "attribute").agg(F.collect_set("value").alias("found")))
    gender = F.trim("cst_gndr")
    own = F.when((F.col("attribute") == "gender") & known(gender), F.array(gender)).otherwise(F.array().cast("array<string>"))
    return (customers.select("cst_id", key_norm("cst_key").alias("number"), "cst_gndr").join(values, "number")
            .select("cst_id", "attribute", F.sort_array(F.array_union("found", own)).alias("known_values"))
            .where(F.size("known_values") > 1))


# Product classes ---------------------------------------------------------------


def abc_class_rows(sales: DataFrame) -> DataFrame:
    """Every product sold with its rank by sales and its class.

    Products are counted per distinct total and added up from the highest total
    on, so products with equal totals share rank and class.
    """
    products = (sales.where(F.col("sls_prd_key").isNotNull()).groupBy(key_norm("sls_prd_key").alias("product_number"))
                .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("total_sales")))
    products = materialize(products)
    levels = products.groupBy("total_sales").agg(F.count(F.lit(1)).alias("n"), F.sum("total_sales").alias("sales"))
    levels = running_totals(levels, [F.col("total_sales").desc()], {"n_so_far": "n", "sales_so_far": "sales"})
    whole = products.agg(F.coalesce(F.sum("total_sales"), F.lit(0))).first()[0]
    above = F.col("sales_so_far") - F.col("sales")
    label = F.lit(ABC_LAST)
    for name, percent in reversed(ABC_LIMITS):
        label = F.when((F.lit(whole) == 0) | (100 * above.cast("decimal(38,0)") < percent * F.lit(whole).cast("decimal(38,0)")),
                       name).otherwise(label)
    share = above / F.lit(whole) if whole else F.lit(0.0)
    levels = levels.select("total_sales", (F.col("n_so_far") - F.col("n") + 1).alias("sales_rank"),
                           share.alias("share_above"), label.alias("abc_class"))
    return products.join(levels, "total_sales").select("product_number", "total_sales", "sales_rank", "share_above", "abc_class")


# Jobs over a raw extract ---------------------------------------------------------


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_rows(spark, source_dir, "crm_sales_details")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products found in the same order, for cross-selling."""
    return product_pair_rows(_sales(spark, source_dir))


def monthly_product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per product and month, at the cost valid when each line was ordered."""
    return product_margin_rows(_sales(spark, source_dir), silver.silver_rows(spark, source_dir, "crm_prd_info"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer ordered."""
    return rfm_rows(_sales(spark, source_dir), bronze(spark, source_dir, "crm_cust_info"), run_as_of(spark, None))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers that order again in later months, with their sales."""
    return cohort_rows(_sales(spark, source_dir), bronze(spark, source_dir, "crm_cust_info"))


def customer_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP records contradict each other, for data stewards to settle."""
    return source_conflict_rows(*(silver.silver_rows(spark, source_dir, table)
                                  for table in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class A, B or C of every product sold, by its place in total sales."""
    return abc_class_rows(_sales(spark, source_dir))


# DuckDB statements of what the analyses return, over the bronze tables registered
# under their own names.

_LINES_SQL = f"""
SELECT *, upper(rtrim(sls_prd_key, ' ')) AS product FROM ({silver.SILVER_SALES_SQL})"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT sls_ord_num AS o, product AS p FROM ({_LINES_SQL})
           WHERE sls_ord_num IS NOT NULL AND product IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(sx.n) AS orders_a,
       any_value(sy.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM b) / (CAST(any_value(sx.n) AS DOUBLE) * any_value(sy.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN s sx ON sx.p = x.p JOIN s sy ON sy.p = y.p
GROUP BY x.p, y.p
"""

MONTHLY_PRODUCT_MARGIN_SQL = f"""
WITH l AS (SELECT *, row_number() OVER () AS line FROM ({_LINES_SQL})),
v AS (
  SELECT l.line, p.prd_cost
  FROM l JOIN ({silver.SILVER_PRODUCTS_SQL}) p
    ON upper(rtrim(p.prd_key, ' ')) = l.product AND l.sls_order_dt >= CAST(p.prd_start_dt AS DATE)
       AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= CAST(p.prd_end_dt AS DATE))
  QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST,
                             p.prd_cost DESC) = 1)
SELECT year, month, product_number, lines, total_sales, costed_lines, costed_sales, total_cost,
       costed_sales - total_cost AS margin
FROM (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, CAST(month(sls_order_dt) AS INTEGER) AS month,
         product AS product_number, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
         count(*) FILTER (WHERE costed) AS costed_lines,
         CAST(coalesce(sum(sls_sales) FILTER (WHERE costed), 0) AS BIGINT) AS costed_sales,
         CAST(coalesce(sum(abs(CAST(sls_quantity AS BIGINT)) * prd_cost) FILTER (WHERE costed), 0) AS BIGINT) AS total_cost
  FROM (SELECT l.*, v.prd_cost,
               coalesce(v.prd_cost > 0 AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL, false) AS costed
        FROM l LEFT JOIN v ON v.line = l.line)
  GROUP BY 1, 2, 3)
"""

_CUSTOMER_LINES_SQL = f"""
SELECT * FROM ({silver.SILVER_SALES_SQL})
WHERE sls_cust_id IN (SELECT cst_id FROM ({silver.SILVER_CUSTOMERS_SQL}))
  AND sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT sls_cust_id AS cst_id, CAST(DATE '2026-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
         count(DISTINCT sls_ord_num) AS orders, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
  FROM ({_CUSTOMER_LINES_SQL}) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT *, date_trunc('month', sls_order_dt) AS m FROM ({_CUSTOMER_LINES_SQL})),
f AS (SELECT sls_cust_id, min(m) AS cohort FROM l GROUP BY 1),
n AS (SELECT cohort, count(*) AS customers FROM f GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, l.m) AS INTEGER) AS months_since,
       any_value(n.customers) AS cohort_customers, count(DISTINCT l.sls_cust_id) AS active_customers,
       count(DISTINCT l.sls_cust_id) / any_value(n.customers) AS retention, CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM l JOIN f ON f.sls_cust_id = l.sls_cust_id JOIN n ON n.cohort = f.cohort GROUP BY 1, 2
"""

CUSTOMER_SOURCE_CONFLICTS_SQL = f"""
WITH c AS (SELECT cst_id, cst_gndr, upper(rtrim(cst_key, ' ')) AS k FROM ({silver.SILVER_CUSTOMERS_SQL})),
v AS (
  SELECT cst_id, 'gender' AS attribute, cst_gndr AS value FROM c
  UNION ALL SELECT cst_id, 'gender', gen FROM c JOIN ({silver.SILVER_DEMOGRAPHICS_SQL}) d ON upper(rtrim(d.cid, ' ')) = k
  UNION ALL SELECT cst_id, 'birthdate', strftime(bdate, '%Y-%m-%d')
            FROM c JOIN ({silver.SILVER_DEMOGRAPHICS_SQL}) d ON upper(rtrim(d.cid, ' ')) = k
  UNION ALL SELECT cst_id, 'country', cntry FROM c JOIN ({silver.SILVER_LOCATIONS_SQL}) l ON upper(rtrim(l.cid, ' ')) = k)
SELECT cst_id, attribute, list_sort(list(DISTINCT trim(value, ' '))) AS known_values
FROM v WHERE value IS NOT NULL AND trim(value, ' ') <> 'Unknown'
GROUP BY 1, 2 HAVING count(DISTINCT trim(value, ' ')) > 1
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH p AS (SELECT product, coalesce(sum(sls_sales), 0) AS t FROM ({_LINES_SQL}) WHERE product IS NOT NULL GROUP BY 1),
r AS (SELECT *, (SELECT coalesce(sum(t), 0) FROM p b WHERE b.t > p.t) AS above, (SELECT sum(t) FROM p) AS whole FROM p)
SELECT product AS product_number, CAST(t AS BIGINT) AS total_sales, rank() OVER (ORDER BY t DESC) AS sales_rank,
       CASE WHEN whole = 0 THEN 0.0 ELSE CAST(above AS DOUBLE) / whole END AS share_above,
       CASE WHEN whole = 0 OR 100 * above < 80 * whole THEN 'A' WHEN 100 * above < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
