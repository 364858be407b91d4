"""Column rules on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest

from tierforge.functions import (
    CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, int_to_date, map_codes, prefer,
    proper_case, remove_chars, repair_price, repair_sales, split_product_key,
    standardize_country, start_of_day, strip_prefix, trim_spaces)
from tierforge.functions.dates import null_after

# (sales, quantity, price) -> (repaired sales, repaired price)
REPAIRS = [
    ((50, 5, 10), (50, 10)), ((60, 5, 10), (50, 10)), ((None, 5, 10), (50, 10)),
    ((0, 5, 10), (50, 10)), ((-50, 5, 10), (50, 10)), ((100, 5, None), (100, 20)),
    ((50, 5, -10), (50, 10)), ((60, 5, -10), (50, 12)), ((50, 5, 0), (0, 10)),
    ((10, 3, None), (10, 3)), ((-7, 2, None), (None, -3)), ((50, 0, None), (50, None)),
    ((None, 5, None), (None, None)), ((50, -5, 10), (50, 10)), ((50, None, 10), (50, 10)),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p").alias("s"),
                    repair_price("s", "q", "p").alias("p")).collect()
    assert [(r["s"], r["p"]) for r in got] == [r[1] for r in REPAIRS]


@pytest.mark.parametrize("value,expected", [
    ("  Ada ", "Ada"), ("\tAda", "\tAda"), (None, None), ("", "")])
def test_trim_keeps_tabs(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(trim_spaces("v")).first()[0] == expected


@pytest.mark.parametrize("mapping,value,expected", [
    (MARITAL_STATUS, " m", "Married"), (MARITAL_STATUS, "s ", "Single"),
    (MARITAL_STATUS, "X", "Unknown"), (MARITAL_STATUS, None, "Unknown"),
    (CRM_GENDER, "f ", "Female"), (CRM_GENDER, "Male", "Unknown"),
    (PRODUCT_LINE, "S ", "Sport"), (PRODUCT_LINE, "r", "Road"), (PRODUCT_LINE, None, "Unknown"),
    (ERP_GENDER, "female ", "Female"), (ERP_GENDER, "Male", "Male"), (ERP_GENDER, "  ", "Unknown"),
])
def test_code_maps(spark, mapping, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(map_codes("v", mapping)).first()[0] == expected


@pytest.mark.parametrize("key,cat,number", [
    ("AB-CD-EF-12", "AB_CD", "EF-12"), ("AB-CD", "AB_CD", ""), (None, None, None)])
def test_split_product_key(spark, key, cat, number):
    df = spark.createDataFrame([(key,)], "k string")
    c, n = split_product_key("k")
    assert tuple(df.select(c, n).first()) == (cat, number)


@pytest.mark.parametrize("value,expected", [
    ("NASAW1", "AW1"), ("na-AW1", "AW1"), ("AW1", "AW1"), ("NA123", "23"), (" NASAW1", "SAW1"),
    ("nasKC1", "KC1")])
def test_strip_prefix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(strip_prefix("v", "NA", 3)).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("usa ", "United States"), ("  ", "Unknown"), (None, "Unknown"), ("UK", "Uk"),
    (" germany", "Germany"), ("congo (kinshasa)", "Congo (Kinshasa)"),
    ("timor-leste", "Timor-Leste"), ("cote d'ivoire", "Cote D'Ivoire"), ("st. lucia", "St. Lucia"),
    ("  new zealand", "  New Zealand")])
def test_standardize_country(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(standardize_country("v")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("korea (south)  ", "Korea (South)"), ("a/b u.k.", "A/b U.K."), ("", ""), (None, None)])
def test_proper_case(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(proper_case("v")).first()[0] == expected


@pytest.mark.parametrize("value,guard,expected", [
    (20240229, True, dt.date(2024, 2, 29)), (0, True, None), (12345, True, None),
    (None, True, None), (18991231, True, dt.date(1899, 12, 31)), (None, False, None),
    (20241301, True, None)])
def test_int_to_date(spark, value, guard, expected):
    df = spark.createDataFrame([(value,)], "v int")
    assert df.select(int_to_date("v", guard)).first()[0] == expected


def test_other_rules(spark):
    df = spark.createDataFrame(
        [("A-B-1", dt.datetime(2024, 3, 1, 13, 45), dt.date(2026, 1, 1), dt.date(2026, 1, 2))],
        "c string, ts timestamp_ntz, d1 date, d2 date")
    row = df.select(remove_chars("c", "-"), start_of_day("ts"),
                    null_after("d1", dt.datetime(2026, 1, 1)),
                    null_after("d2", dt.datetime(2026, 1, 1))).first()
    assert tuple(row) == ("AB1", dt.datetime(2024, 3, 1), dt.date(2026, 1, 1), None)


@pytest.mark.parametrize("crm,erp,expected", [
    ("Male", "Female", "Male"), ("Unknown", "Female", "Female"), ("Unknown", None, "Unknown")])
def test_gender_fallback(spark, crm, erp, expected):
    df = spark.createDataFrame([(crm, erp)], "a string, b string")
    assert df.select(prefer("a", "b")).first()[0] == expected


def test_no_python_udf_in_silver_plans(spark, sf001):
    from tierforge.plans import silver
    for table in silver.SILVER_MODELS:
        plan = silver.silver_rows(spark, sf001, table)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

