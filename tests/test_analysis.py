"""Customer and product analyses against DuckDB statements and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, canon_rows, duck
from tierforge.plans import analysis as an
from tierforge.schemas import BRONZE, SILVER

CASES = [
    (an.products_bought_together, an.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (an.monthly_product_margin, an.MONTHLY_PRODUCT_MARGIN_SQL),
    (an.customer_rfm_scores, an.CUSTOMER_RFM_SCORES_SQL),
    (an.customer_cohort_retention, an.CUSTOMER_COHORT_RETENTION_SQL),
    (an.customer_source_conflicts, an.CUSTOMER_SOURCE_CONFLICTS_SQL),
    (an.product_abc_classes, an.PRODUCT_ABC_CLASSES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


def rows(spark, schema, *values, columns=None):
    """A table of ``schema`` with the given columns filled and the others NULL."""
    names = columns or schema.fieldNames()
    made = [tuple(dict(zip(names, value)).get(field) for field in schema.fieldNames()) for value in values]
    return spark.createDataFrame(made, schema)


def sales(spark, *lines):
    """Made-up cleansed lines: order, product, customer, order date, amount, quantity."""
    return rows(spark, SILVER["crm_sales_details"], *lines,
                columns=["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity"])


def customers(spark, *ids):
    return rows(spark, BRONZE["crm_cust_info"], *[(i,) for i in ids], columns=["cst_id"])


def found(df):
    return canon_rows(df.collect())


JAN, FEB, MAR = dt.date(2025, 1, 10), dt.date(2025, 2, 10), dt.date(2025, 3, 31)


def test_pairs_within_orders(spark):
    lines = sales(spark, ("1", "a ", 1), ("1", "A", 1), ("1", "B", 1), ("2", "A", 1), ("2", "b", 1), ("2", "C", 1),
                  ("3", "C", 1), (None, "A", 1), (None, "D", 1), ("4", None, 1), ("5", "D", 1))
    want = [("A", "B", 2, 2, 2, 2 * 4 / 4), ("A", "C", 1, 2, 2, 4 / 4), ("B", "C", 1, 2, 2, 4 / 4)]
    assert found(an.product_pair_rows(lines)) == want
    # Orders cut into blocks of two products give the same pairs.
    assert found(an.product_pair_rows(lines, block=1)) == want
    assert found(an.product_pair_rows(lines.limit(0))) == []


def test_a_large_order_gives_every_pair(spark):
    lines = sales(spark, *[("1", f"P{k:03}", 1) for k in range(60)] * 2)
    pairs = an.product_pair_rows(lines, block=7).collect()
    assert len({(r.product_a, r.product_b) for r in pairs}) == len(pairs) == 60 * 59 // 2
    assert {r.orders_together for r in pairs} == {1}


def test_margin_uses_the_version_of_the_day(spark):
    def day(n, month=1):
        return dt.datetime(2025, month, n)

    products = rows(
        spark, SILVER["crm_prd_info"],
        (1, "p1", 5, day(1), day(9)), (2, "P1 ", 7, day(10), None), (3, "P1", 8, day(10), None), (3, "P1", 8, day(10), None),
        (9, "P1", 99, day(20), day(19)),  # valid on no day
        (4, "P2", 0, day(1), None), (5, "P3", 6, None, None), (6, None, 6, day(1), None),
        columns=["prd_id", "prd_key", "prd_cost", "prd_start_dt", "prd_end_dt"])
    lines = sales(spark, ("1", "P1", 1, dt.date(2025, 1, 9), 20, 2), ("1", "p1 ", 1, JAN, 20, -2), ("1", "p1 ", 1, JAN, 20, -2),
                  ("1", "P1", 1, JAN, None, 2), ("2", "P1", 1, None, 30, 1), ("2", "P2", 1, JAN, 10, 1),
                  ("2", "P3", 1, JAN, 10, 1), ("2", None, 1, JAN, 10, 1), ("3", "P1", 1, FEB, None, None))
    assert found(an.product_margin_rows(lines, products)) == canon_rows([
        (2025, 1, "P1", 4, 60, 3, 60, 10 + 16 + 16, 60 - 42), (None, None, "P1", 1, 30, 0, 0, 0, 0),
        (2025, 1, "P2", 1, 10, 0, 0, 0, 0), (2025, 1, "P3", 1, 10, 0, 0, 0, 0), (2025, 1, None, 1, 10, 0, 0, 0, 0),
        (2025, 2, "P1", 1, 0, 0, 0, 0, 0)])


def test_rfm_scores_share_ties(spark):
    # Five customers: the later the better, two with equal totals; customer 9 is unknown.
    lines = sales(spark, *[(f"o{c}", "A", c, dt.date(2025, 1, c), amount) for c, amount in
                           ((1, 10), (2, 10), (3, 30), (4, None), (5, 50))],
                  ("o5", "B", 5, JAN, 1), (None, "B", 4, JAN, 1), ("x", "B", 3, JAN, 0), ("y", "B", 1, dt.date(2060, 1, 1), 5),
                  ("y", "B", 9, JAN, 5), ("y", "B", None, JAN, 5), ("y", "B", 1, None, 5))
    result = an.rfm_rows(lines, customers(spark, 1, 1, 2, 3, 4, 5, 6, None), dt.datetime(2026, 1, 1))
    assert found(result) == [
        (1, 365, 1, 10, 1, 1, 2), (2, 364, 1, 10, 2, 1, 2), (3, 356, 2, 30, 3, 5, 4),
        (4, 356, 1, 1, 3, 1, 1), (5, 356, 1, 51, 3, 1, 5)]
    assert found(an.rfm_rows(lines.limit(0), customers(spark, 1), dt.datetime(2026, 1, 1))) == []


def test_cohorts_follow_customers(spark):
    lines = sales(spark, ("1", "A", 1, JAN, 10), ("1", "A", 1, JAN, 10), ("2", "A", 2, JAN, None), ("3", "A", 1, MAR, None),
                  ("4", "A", 3, FEB, 5), ("5", "A", 3, MAR, 7), ("6", "A", 8, JAN, 7), ("7", "A", 3, dt.date(1899, 1, 1), 7))
    first = dt.date(2025, 1, 1)
    assert found(an.cohort_rows(lines, customers(spark, 1, 2, 3, 3, None))) == canon_rows([
        (first, 0, 2, 2, 1.0, 20), (first, 2, 2, 1, 0.5, None), (dt.date(2025, 2, 1), 0, 1, 1, 1.0, 5),
        (dt.date(2025, 2, 1), 1, 1, 1, 1.0, 7)])


def test_conflicts_between_sources(spark):
    people = rows(spark, SILVER["crm_cust_info"], (1, "k1", "Male"), (2, "K2 ", "Female"), (3, "K3", "Unknown"), (4, None, "Male"),
                  columns=["cst_id", "cst_key", "cst_gndr"])
    born = dt.date(1990, 5, 1)
    demographics = rows(spark, SILVER["erp_cust_az12"], ("K1", born, "Female"), ("K1", born, "Female"), ("K2", None, "Female"),
                        ("K3", born, "Male"), ("k3", dt.date(1980, 1, 2), "Unknown"), (None, born, "Female"),
                        columns=["cid", "bdate", "gen"])
    locations = rows(spark, SILVER["erp_loc_a101"], ("K2", "Peru"), ("K2", " Peru "), ("K2", "Chad"), ("K3", None), ("K3", "Unknown"),
                     ("K3", "Peru"), columns=["cid", "cntry"])
    result = an.source_conflict_rows(people, demographics, locations).collect()
    assert sorted(map(tuple, result)) == [
        (1, "gender", ["Female", "Male"]), (2, "country", ["Chad", "Peru"]), (3, "birthdate", ["1980-01-02", "1990-05-01"])]


def test_classes_by_exact_share(spark):
    lines = sales(spark, ("1", "a", 1, JAN, 80), ("1", "B", 1, JAN, 10), ("1", "C ", 1, JAN, 5), ("1", "D", 1, JAN, 5),
                  ("1", "E", 1, JAN, None), ("1", None, 1, JAN, 100))
    assert found(an.abc_class_rows(lines)) == [
        ("A", 80, 1, 0.0, "A"), ("B", 10, 2, 0.8, "B"), ("C", 5, 3, 0.9, "B"), ("D", 5, 3, 0.9, "B"), ("E", 0, 5, 1.0, "C")]
    nothing = sales(spark, ("1", "A", 1, JAN, 0), ("1", "B", 1, JAN, None))
    assert found(an.abc_class_rows(nothing)) == [("A", 0, 1, 0.0, "A"), ("B", 0, 1, 0.0, "A")]
    assert found(an.abc_class_rows(lines.limit(0))) == []
