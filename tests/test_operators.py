"""Operators against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparison import canon_rows
from tierforge.operators.checks import FAIL, INFO, WARN, MetricCheck, RepeatedKeyCheck, RowCheck, run_checks
from tierforge.operators.dedupe import latest_per_key, superseded_rows
from tierforge.operators.joins import lookup, orphans
from tierforge.operators.ordering import materialize, next_in_group, running_totals, scratch_scope, sequence_key
from tierforge.operators.profile import approx_column_distincts, column_profile
from tierforge.plans import gold, pipeline, quality, silver
from tierforge.plans.common import run_concurrently
from tierforge.schemas import SILVER

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from("abc")),
              st.integers(-3, 3)),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_sequence_key_matches_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(parts)
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    got = sequence_key(df, order, "k").collect()
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()
    assert sorted(r["k"] for r in got) == list(range(1, len(rows) + 1))
    assert canon_rows(got) == canon_rows(want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_next_in_group_matches_lead(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(parts)
    order = [F.col("c").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = next_in_group(df, ["a"], order, "c", "n").collect()
    want = df.withColumn("n", F.lead("c").over(Window.partitionBy("a").orderBy(*order))).collect()
    assert canon_rows(got) == canon_rows(want)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.integers(-5, 50), max_size=40), parts=st.integers(1, 6))
def test_running_totals_match_a_window(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(parts)
    got = running_totals(df, [F.col("v").desc(), F.col("id")], {"total": "v"}).collect()
    want = df.withColumn("total", F.sum("v").over(Window.orderBy(F.desc("v"), "id").rowsBetween(Window.unboundedPreceding, 0)))
    assert canon_rows(got) == canon_rows(want.collect())


def test_a_finished_job_keeps_the_scratch_data_of_others(spark):
    opened, written = Event(), Event()

    def other() -> int:
        opened.wait()
        kept = materialize(spark.range(7))
        written.set()
        closed.wait()
        return kept.count()

    closed = Event()
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(other)
        with scratch_scope(spark):
            run_concurrently({"a": lambda: materialize(spark.range(3)), "b": lambda: materialize(spark.range(3))})
            opened.set()
            written.wait()
        closed.set()
        assert result.result() == 7


def test_dedupe_keeps_newest_and_lists_the_rest(spark):
    # Made-up customer rows: one id with two dates and a NULL date, an exact
    # repeat of the newest row, a tie on date, and a NULL id.
    rows = [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2020, 2, 1)), (1, "c", None),
            (1, "b", dt.date(2020, 2, 1)), (2, "z", dt.date(2021, 1, 1)),
            (2, "y", dt.date(2021, 1, 1)), (None, "n", None)]
    df = spark.createDataFrame(rows, "id long, v string, d date")
    order = [F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first()]
    kept = latest_per_key(df.where("id is not null"), ["id"], order).collect()
    assert sorted((r.id, r.v) for r in kept) == [(1, "b"), (2, "y")]
    lost = superseded_rows(df, ["id"], order).collect()
    assert sorted((r.id, r.v) for r in lost) == [(1, "a"), (1, "b"), (1, "c"), (2, "z")]


def test_a_dominant_key_is_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        many = spark.range(0, 400_000, 1, 8).select(
            F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("key"), F.sha1(F.col("id").cast("string")).alias("v"))
        joined = many.join(spark.range(1000).withColumnRenamed("id", "key"), "key", "left")
        assert joined.agg(F.count("v")).first()[0] == 400_000
        executed = joined.groupBy(F.length("v")).count()
        executed.collect()
        assert "skew=true" in executed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "p long")
    assert sorted(r.k or 0 for r in orphans(child, parent, child["k"], parent["p"]).collect()) == [0, 2]


def test_checks_fire_and_pass(spark):
    df = spark.createDataFrame([(1, "a"), (1, " b"), (None, "c"), (None, None)], "id long, s string")
    checks = [RepeatedKeyCheck("dup", FAIL, ("id",)),
              RowCheck("lead_space", WARN, F.substring("s", 1, 1) == " "),
              RowCheck("never", FAIL, F.col("s") == "zzz"),
              MetricCheck("rows", INFO, F.count(F.lit(1)))]
    got = {r.check_id: (r.observed, r.status) for r in run_checks(df, "t", checks).collect()}
    assert got == {"dup": (2, "FAIL"), "lead_space": (1, "WARN"), "never": (0, "PASS"),
                   "rows": (4, "INFO")}
    empty = spark.createDataFrame([], "id long, s string")
    got = {r.check_id: (r.observed, r.status) for r in run_checks(empty, "t", checks).collect()}
    assert got == {"dup": (0, "PASS"), "lead_space": (0, "PASS"), "never": (0, "PASS"),
                   "rows": (0, "INFO")}


def test_every_gold_check_can_fire(spark, sf001):
    # Damaged dimensions: every 25th row repeated, every 30th with gender 'X',
    # no product name and a negative cost.
    star = gold.star_from_source(spark, sf001)
    dc = star.dim_customers
    dc = dc.unionByName(dc.where(F.col("customer_key") % 25 == 0)).withColumn(
        "gender", F.when(F.col("customer_key") % 30 == 0, "X").otherwise(F.col("gender")))
    dp = star.dim_products
    dp = dp.unionByName(dp.where(F.col("product_key") % 25 == 0)).withColumn(
        "product_name", F.when(F.col("product_key") % 30 == 0, None).otherwise(F.col("product_name"))
    ).withColumn("cost", F.when(F.col("product_key") % 30 == 0, -1).otherwise(F.col("cost")))
    results = quality.gold_results(gold.Star(dc, dp, star.fact_sales)).collect()
    firing = {r.check_id for r in results if r.observed > 0}
    assert {r.check_id for r in results} - firing == set()


def test_every_silver_check_can_fire(spark, sf001):
    # Raw tables stand in for silver, so the cleansing rules do not hide faults.
    raw = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in silver.SILVER_MODELS}
    tables = silver.silver_tables(spark, sf001)
    customers = raw["crm_cust_info"]
    products = tables["crm_prd_info"]
    products = products.unionByName(products.limit(3)).withColumn(
        "prd_nm", F.concat(F.lit(" "), "prd_nm")).withColumn("prd_line", F.lit("X"))
    demographics = raw["erp_cust_az12"]
    categories = tables["erp_px_cat_g1v2"]
    damaged = {"crm_cust_info": customers, "crm_prd_info": products,
               "crm_sales_details": tables["crm_sales_details"],
               "erp_cust_az12": demographics, "erp_loc_a101": tables["erp_loc_a101"],
               "erp_px_cat_g1v2": categories}
    results = quality.silver_results(damaged, dt.datetime(2026, 1, 1)).collect()
    assert len(results) == 18
    assert {r.check_id for r in results if r.observed == 0} == set()


def test_approx_distincts_within_five_percent(spark, sf001):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in silver.SILVER_MODELS}
    exact = {(r.table_name, r.column_name): r.distinct_count
             for r in column_profile(tables).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in approx_column_distincts(tables).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
    assert pipeline.approx_column_distincts(spark, sf001).count() == len(exact)


def test_customer_dedupe_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/crm_cust_info.parquet").where("cst_id is not null")
    once = latest_per_key(raw, ["cst_id"], silver.customer_order())
    twice = latest_per_key(once, ["cst_id"], silver.customer_order())
    assert canon_rows(twice.collect()) == canon_rows(once.collect())
    assert once.count() == raw.select("cst_id").distinct().count()


def test_each_raw_product_key_has_one_open_version(spark, odd_dir):
    # A version without a start date takes NULL as its successor's start too,
    # so only keys whose versions all have a start date are held to one open version.
    raw = spark.read.parquet(f"{odd_dir}/crm_prd_info.parquet")
    versions = silver.with_end_dates(silver.cleanse_products(raw))
    per_key = versions.groupBy("raw_prd_key").agg(
        F.count_if(F.col("prd_end_dt").isNull()).alias("open"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("raw_start_dt").isNull()).alias("undated"))
    assert per_key.where("undated = 0 AND open != 1").count() == 0
    assert per_key.agg(F.sum("n")).first()[0] == raw.count()


def test_lookup_is_a_left_join(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, v string")
    table = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key long, name string")
    assert canon_rows(lookup(rows, table, "key").select("key", "v", "name").collect()) == canon_rows(
        [(1, v, name) for v in "aab" for name in "xy"] + [(2, "c", None), (None, "d", None)])


def test_no_task_gets_all_sales_of_a_customer(spark):
    sales = spark.range(0, 20_000, 1, 4).select(
        F.col("id").cast("string").alias("sls_ord_num"), F.lit("A").alias("sls_prd_key"), F.lit(7).cast("long").alias("sls_cust_id"))
    products = spark.createDataFrame([(1, "A")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 7)], "customer_key long, customer_id long")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = gold.fact_lookup(sales, products, customers).groupBy(F.spark_partition_id(), "customer_key").count().collect()
    finally:
        spark.conf.set(limit, before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(row["count"] for row in tasks) == 20_000 and {row["customer_key"] for row in tasks} == {1}
    assert max(row["count"] for row in tasks) < 12_000


def test_customer_tables_are_not_broadcast(spark, monkeypatch):
    # Small enough here to be broadcast by size: so would be large tables that compress well.
    joined = []
    monkeypatch.setattr(gold, "sequence_key", lambda rows, order, name: joined.append(rows) or rows.withColumn(name, F.lit(1)))
    customers, demographics, locations = (spark.createDataFrame([], SILVER[name]) for name in (
        "crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
    gold.dim_customers_rows(customers, demographics, locations)
    assert "Broadcast" not in joined[0]._jdf.queryExecution().sparkPlan().toString()
