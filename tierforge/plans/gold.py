"""Gold layer: customer and product dimensions and the sales fact.

Dimensions are numbered 1..N by ``sequence_key`` (range partition, checkpoint,
broadcast partition offsets), never by a single-partition window. The fact
looks both surrogate keys up in two-column key maps; a customer that holds a large
share of the lines is spread over several tasks. Unmatched lines keep a NULL key;
repeated dimension rows multiply lines, as the source data dictates.

String join keys compare upper-cased with trailing spaces ignored
(``key_norm``), as the source system's collation does.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions import key_norm, prefer
from tierforge.operators.joins import lookup
from tierforge.operators.ordering import sequence_key
from tierforge.plans import silver
from tierforge.schemas import GOLD

DIM_CUSTOMER_COLS = GOLD["dim_customers"].fieldNames()
DIM_PRODUCT_COLS = GOLD["dim_products"].fieldNames()


def _asc(cols: list[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def dim_customers_rows(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender fallback and country."""
    d = demographics.select(key_norm("cid").alias("__d_key"), "bdate",
                            F.col("gen").alias("__erp_gen"))
    loc = locations.select(key_norm("cid").alias("__l_key"), "cntry")
    c = customers.withColumn("__c_key", key_norm("cst_key"))
    # All three grow with the customers: none is broadcast, however small its compressed files are.
    joined = (c.join(d.hint("merge"), F.col("__c_key") == F.col("__d_key"), "left")
              .join(loc.hint("merge"), F.col("__c_key") == F.col("__l_key"), "left"))
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "__erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    order = _asc(["customer_id", "customer_number", "first_name", "last_name", "country",
                  "marital_status", "gender", "birthdate", "create_date"])
    return sequence_key(rows, order, "customer_key").select(*DIM_CUSTOMER_COLS)


def dim_products_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current version of each raw product key with category names."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(key_norm("id").alias("__cat_key"), "cat", "subcat", "maintenance")
    joined = current.join(cats, key_norm("cat_id") == F.col("__cat_key"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    order = _asc(["start_date", "product_number", "product_id", "product_name", "category_id",
                  "category", "subcategory", "maintenance", "cost", "product_line"])
    return sequence_key(rows, order, "product_key").select(*DIM_PRODUCT_COLS)


def fact_lookup(sales: DataFrame, dim_products: DataFrame,
                dim_customers: DataFrame) -> DataFrame:
    """Silver sales columns plus ``product_key`` and ``customer_key``."""
    p = dim_products.select(key_norm("product_number").alias("__p_key"), "product_key")
    c = dim_customers.select(F.col("customer_id").alias("sls_cust_id"), "customer_key")
    s = sales.withColumn("__s_pkey", key_norm("sls_prd_key"))
    with_product = s.join(p, F.col("__s_pkey") == F.col("__p_key"), "left").drop("__s_pkey", "__p_key")
    return lookup(with_product, c, "sls_cust_id")


def fact_sales_rows(sales: DataFrame, dim_products: DataFrame,
                    dim_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every silver sales line with both surrogate keys looked up; ``keep`` names more of its columns."""
    return fact_lookup(sales, dim_products, dim_customers).select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *keep)


@dataclass
class Star:
    """One snapshot of the star: keys in the fact match these dimensions."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def star_from_silver(tables: dict[str, DataFrame]) -> Star:
    """Builds the star from silver tables keyed by bronze name."""
    dc = dim_customers_rows(tables["crm_cust_info"], tables["erp_cust_az12"],
                            tables["erp_loc_a101"])
    dp = dim_products_rows(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])
    fact = fact_sales_rows(tables["crm_sales_details"], dp, dc)
    return Star(dc, dp, fact)


def star_from_source(spark: SparkSession, source_dir: str,
                     as_of: _dt.datetime | None = None) -> Star:
    """The star computed from the raw extract (silver kept in memory, not written)."""
    return star_from_silver(silver.silver_tables(spark, source_dir, as_of))


def customer_dimension_only(spark: SparkSession, source_dir: str) -> DataFrame:
    t = {k: silver.silver_rows(spark, source_dir, k)
         for k in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")}
    return dim_customers_rows(t["crm_cust_info"], t["erp_cust_az12"], t["erp_loc_a101"])


def product_dimension_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_products_rows(silver.silver_rows(spark, source_dir, "crm_prd_info"),
                             silver.silver_rows(spark, source_dir, "erp_px_cat_g1v2"))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension of the extract, numbered 1..N."""
    return customer_dimension_only(spark, source_dir)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (current versions) of the extract, numbered 1..N."""
    return product_dimension_only(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact of the extract with surrogate keys from the same snapshot."""
    return star_from_source(spark, source_dir).fact_sales


# DuckDB statements of what the star returns, over the bronze tables
# registered under their own names. ``STAR_CTES`` names every layer so that
# report statements can build on it.

def star_ctes(customers: str, products: str, sales: str, demographics: str, locations: str, categories: str) -> str:
    """The star over six silver statements."""
    return f"""
sc AS ({customers}),
sp AS ({products}),
ss AS ({sales}),
sd AS ({demographics}),
sl AS ({locations}),
sg AS ({categories}),
dc AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'Unknown'), d.gen, 'Unknown') AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM sc c
    LEFT JOIN sd d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN sl l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))),
dp AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
           category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
           cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM sp p LEFT JOIN sg g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
    WHERE p.prd_end_dt IS NULL)),
fl AS (
  SELECT s.*, p.product_key, c.customer_key
  FROM ss s
  LEFT JOIN dp p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
  LEFT JOIN dc c ON c.customer_id = s.sls_cust_id),
fs AS (
  SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
         sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
         sls_quantity AS quantity, sls_price AS price
  FROM fl)
"""


STAR_CTES = star_ctes(silver.SILVER_CUSTOMERS_SQL, silver.SILVER_PRODUCTS_SQL, silver.SILVER_SALES_SQL,
                      silver.SILVER_DEMOGRAPHICS_SQL, silver.SILVER_LOCATIONS_SQL, silver.SILVER_CATEGORIES_SQL)

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dc"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dp"
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fs"
