"""Declared layouts of the bronze, silver and gold tables and of the CSV feeds.

Schemas are fixed here and never inferred. Text columns hold at most
``TEXT_LIMIT`` characters in bronze, as the source system declares them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT_LIMIT = 50

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

BRONZE_TABLES = list(BRONZE)

SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
        ("dwh_create_date", _TS)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS), ("dwh_create_date", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I), ("dwh_create_date", _TS)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _schema(
        ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TS)),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S),
        ("first_name", _S), ("last_name", _S), ("country", _S), ("marital_status", _S),
        ("gender", _S), ("birthdate", _D), ("create_date", _D)),
    "dim_products": _schema(
        ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("category_id", _S), ("category", _S), ("subcategory", _S), ("maintenance", _S),
        ("cost", _I), ("product_line", _S), ("start_date", _TS)),
    "fact_sales": _schema(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L),
        ("order_date", _D), ("shipping_date", _D), ("due_date", _D),
        ("sales_amount", _I), ("quantity", _I), ("price", _I)),
}

@dataclass(frozen=True)
class Feed:
    """One delivered CSV feed: its file-name stem, bronze table and source system."""

    name: str
    table: str
    source_system: str

    @property
    def schema(self) -> T.StructType:
        return BRONZE[self.table]


# The six feeds in load order: the three CRM feeds, then the three ERP feeds.
FEEDS = [
    Feed("cust_info", "crm_cust_info", "crm"),
    Feed("prd_info", "crm_prd_info", "crm"),
    Feed("sales_details", "crm_sales_details", "crm"),
    Feed("CUST_AZ12", "erp_cust_az12", "erp"),
    Feed("LOC_A101", "erp_loc_a101", "erp"),
    Feed("PX_CAT_G1V2", "erp_px_cat_g1v2", "erp"),
]

FEED_BY_NAME = {f.name: f for f in FEEDS}
FEED_BY_TABLE = {f.table: f for f in FEEDS}


def source_system(table: str) -> str:
    return FEED_BY_TABLE[table].source_system
