"""Sales totals for finance against DuckDB statements and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, canon_rows, duck
from tierforge.plans import finance as fin
from tierforge.schemas import BRONZE

CASES = [
    (fin.sales_cube, fin.SALES_CUBE_SQL),
    (fin.sales_reconciliation, fin.SALES_RECONCILIATION_SQL),
    (fin.restated_monthly_sales, fin.RESTATED_MONTHLY_SALES_SQL),
]
JAN, FEB = dt.date(2025, 1, 10), dt.date(2025, 2, 10)
FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int"
PRODUCTS = "product_key long, product_number string, category string"
CUSTOMERS = "customer_key long, customer_id long, country string"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, fn, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, source_dir), duck(source_dir), sql)


def found(df):
    return canon_rows(df.collect())


def test_cube_counts_anew_at_each_level(spark):
    # Customer 7 has two dimension rows in two countries; order "1" spans both and two categories.
    fact = spark.createDataFrame([("1", 1, 1, JAN, 10), ("1", 2, 2, JAN, 20), ("2", None, 1, None, None), (None, 1, None, JAN, 5)], FACT)
    products = spark.createDataFrame([(1, "A", "Bikes"), (2, "B", None)], PRODUCTS)
    customers = spark.createDataFrame([(1, 7, "Peru"), (2, 7, "Chad")], CUSTOMERS)
    cube = {tuple(row)[:6]: tuple(row)[6:] for row in fin.sales_cube_rows(fact, products, customers).collect()}
    assert cube[None, None, None, True, True, True] == (4, 2, 1, 35)
    assert cube[2025, None, None, False, True, True] == (3, 1, 1, 35)
    assert cube[None, None, None, False, True, True] == (1, 1, 1, None)  # lines without an order date
    assert cube[None, None, None, True, False, True] == (2, 2, 1, 20)  # no category, or no product at all
    assert cube[None, "Bikes", None, True, False, False] == (1, 0, 0, 5)
    assert cube[2025, "Bikes", "Peru", False, False, False] == (1, 1, 1, 10)
    assert found(fin.sales_cube_rows(fact.limit(0), products, customers)) == []


def test_cube_copies_no_orders_or_customers_for_subtotals(spark):
    fact, products, customers = (spark.createDataFrame([], schema) for schema in (FACT, PRODUCTS, CUSTOMERS))
    plan = fin.sales_cube_rows(fact, products, customers)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any(f"{name}#" in line for line in copied for name in ("order_number", "customer_id"))


def test_reconciliation_explains_every_difference(spark):
    names = BRONZE["crm_sales_details"].fieldNames()
    raw = spark.createDataFrame([
        tuple(dict(sls_prd_key=product, sls_cust_id=customer, sls_order_dt=day, sls_sales=amount, sls_quantity=quantity,
                   sls_price=price).get(name) for name in names)
        for product, customer, day, amount, quantity, price in [
            ("a ", 7, 20250110, None, 2, 5), ("A", 8, 20250110, -3, 1, 4), ("B", 7, 20250111, 9, 1, 10), ("B", 8, 20250111, 6, 2, 3),
            ("C", 9, 0, 0, None, 3), (None, None, 0, 8, None, 3)]], BRONZE["crm_sales_details"])
    products = spark.createDataFrame([(1, "A", "x"), (2, "a", "x"), (3, "B", "x")], PRODUCTS)
    customers = spark.createDataFrame([(1, 7, "x"), (2, 7, "x"), (3, 7, "x"), (4, 8, "x")], CUSTOMERS)
    # Cleansed amounts 10, 4, 10, 6, NULL and 8, in 6, 2, 3, 1, 1 and 1 rows of the star.
    fact = spark.createDataFrame(
        [("o", 1, 1, JAN, 10)] * 6 + [("o", 1, 4, JAN, 4)] * 2 + [("o", 3, 1, JAN, 10)] * 3 + [("o", 3, 4, JAN, 6)]
        + [("o", None, None, None, None), ("o", None, None, None, 8)], FACT)
    assert found(fin.reconciliation_rows(raw, fact, products, customers)) == canon_rows([
        (2025, 1, 12, 10, 7, 1, 30, 50 + 4 + 20, 104, 0), (None, None, 8, 0, 0, 0, 8, 0, 8, 8)])


def test_months_grow_with_deliveries(spark):
    first, second = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
    sales = spark.createDataFrame(
        [(JAN, 10, None), (JAN, 10, None), (JAN, None, second), (JAN, 5, first), (FEB, 7, second), (None, 1, first)],
        "sls_order_dt date, sls_sales int, delivered_at timestamp_ntz")
    assert found(fin.restated_sales_rows(sales)) == canon_rows([
        (2025, 1, None, 2, 20, 20), (2025, 1, first, 1, 5, 25), (2025, 1, second, 1, 0, 25), (2025, 2, second, 1, 7, 7),
        (None, None, first, 1, 1, 1)])
