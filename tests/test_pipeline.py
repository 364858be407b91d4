"""Warehouse runs: published objects, run log, stable keys, freshness and reruns."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from comparison import assert_same_rows, canon_rows, duck
from tierforge.plans import deliveries, gold, pipeline, reports
from tierforge.schemas import FEEDS
from tierforge.sources.tables import Warehouse

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2", "feed_lines"]


def test_runs_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(pipeline.load_silver_layer(spark, sf001), con, pipeline.LOAD_SILVER_LAYER_SQL)
    assert_same_rows(pipeline.build_gold_star(spark, sf001), con, pipeline.BUILD_GOLD_STAR_SQL)
    assert_same_rows(pipeline.layer_row_counts(spark, sf001), con, pipeline.LAYER_ROW_COUNTS_SQL)
    assert_same_rows(pipeline.bronze_conformance(spark, sf001), con, pipeline.BRONZE_CONFORMANCE_SQL)
    assert_same_rows(pipeline.column_profile(spark, sf001), con, pipeline.COLUMN_PROFILE_SQL)


def test_published_star_is_queryable_by_sql(spark, sf001):
    con = duck(sf001)
    spark.sql("DROP NAMESPACE IF EXISTS gold CASCADE")  # views that other jobs of the session have published
    pipeline.build_gold_star(spark, sf001)
    assert_same_rows(spark.sql("SELECT * FROM gold.dim_customers"), con, gold.DIM_CUSTOMERS_SQL)
    assert_same_rows(spark.sql("SELECT * FROM gold.fact_sales"), con, gold.FACT_SALES_SQL)
    views = {r.view_name: r.row_count for r in pipeline.publish_gold_views(spark, sf001).collect()}
    assert views == {r[0]: r[1] for r in con.execute(pipeline.BUILD_GOLD_STAR_SQL).fetchall()}
    assert_same_rows(spark.sql("SELECT * FROM gold.dim_products"), con, gold.DIM_PRODUCTS_SQL)
    assert_same_rows(spark.sql("SELECT * FROM gold.fact_sales"), con, gold.FACT_SALES_SQL)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables("gold")}
    assert kinds == {"dim_customers": "VIEW", "dim_products": "VIEW", "fact_sales": "VIEW"}


def test_run_log(spark, sf0001):
    rows = pipeline.load_run_audit(spark, sf0001).collect()
    assert [r.table_name for r in rows] == ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                                            "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    assert {r.source_system for r in rows[:3]} == {"crm"} and {r.source_system for r in rows[3:]} == {"erp"}
    assert all(r.status == "OK" and r.error is None and r.seconds >= 0 and r.layer == "silver"
               for r in rows)
    counts = {r.table_name: r.row_count for r in pipeline.load_silver_layer(spark, sf0001).collect()}
    assert counts == {r.table_name: r.rows for r in rows}


def test_full_refresh_twice_is_identical(spark, sf0001):
    first = canon_rows(pipeline.full_refresh(spark, sf0001).collect())
    second = canon_rows(pipeline.full_refresh(spark, sf0001).collect())
    assert first == second and len(first) == 36


def test_csv_files_become_a_checked_star(spark):
    # Made-up feeds: one customer who bought one product twice, once with a wrong amount.
    folder = tempfile.mkdtemp(prefix="feeds-")
    feeds = {
        "cust_info": "1,KC0000000001, Ann,Lee,M,F,2024-01-01",
        "prd_info": "5,AA-BB-P1,Bolt,3,R,2020-01-01,",
        "sales_details": "SO1,P1,1,20250101,20250103,20250105,6,2,3\nSO2,P1,1,20250201,20250203,20250205,7,2,3",
        "CUST_AZ12": "NASKC0000000001,1990-05-01,Female",
        "LOC_A101": "KC-0000000001,DE",
        "PX_CAT_G1V2": "AA_BB,Parts,Bolts,Yes",
    }
    for feed in FEEDS:
        with open(os.path.join(folder, f"{feed.name}.csv"), "w") as file:
            file.write(",".join(feed.schema.fieldNames()) + "\n" + feeds[feed.name] + "\n")
    extract = os.path.join(tempfile.mkdtemp(prefix="extract-"), "new")
    checks = pipeline.refresh_from_files(spark, folder, extract).collect()
    assert len(checks) == 36
    assert [tuple(r) for r in spark.sql(
        "SELECT order_number, sales_amount FROM gold.fact_sales ORDER BY order_number").collect()] == [("SO1", 6), ("SO2", 6)]
    customer = spark.sql("SELECT first_name, country, gender FROM gold.dim_customers").collect()
    assert [tuple(r) for r in customer] == [("Ann", "Germany", "Female")]
    assert spark.table("bronze.crm_sales_details").count() == 2


def _copy_extract(source: str) -> str:
    target = tempfile.mkdtemp(prefix="extract-")
    for t in TABLES:
        shutil.copyfile(os.path.join(source, f"{t}.parquet"), os.path.join(target, f"{t}.parquet"))
    return target


def test_reports_follow_a_changed_extract(spark, sf0001):
    extract = _copy_extract(sf0001)
    pipeline.build_gold_star(spark, extract)
    before = reports.monthly_sales(spark, extract).collect()
    # Half of the sales lines are removed from the extract after the build.
    sales = pq.read_table(os.path.join(extract, "crm_sales_details.parquet"))
    pq.write_table(sales.slice(0, sales.num_rows // 2),
                   os.path.join(extract, "crm_sales_details.parquet"))
    after = reports.monthly_sales(spark, extract)
    assert canon_rows(after.collect()) != canon_rows(before)
    assert_same_rows(after, duck(extract), reports.MONTHLY_SALES_SQL)


def test_gold_names_follow_a_silver_reload(spark, sf0001):
    extract = _copy_extract(sf0001)
    pipeline.publish_gold_views(spark, extract)
    sales = pq.read_table(os.path.join(extract, "crm_sales_details.parquet"))
    pq.write_table(sales.slice(0, 10), os.path.join(extract, "crm_sales_details.parquet"))
    pipeline.load_silver_layer(spark, extract)
    assert_same_rows(spark.table("gold.fact_sales"), duck(extract), gold.FACT_SALES_SQL)


def test_dimension_keys_survive_a_broken_first_build(spark, sf0001):
    extract = _copy_extract(sf0001)
    warehouse = Warehouse.for_source(spark, extract)
    # A build that broke off leaves a version without the mark of a finished one.
    os.makedirs(os.path.join(warehouse.path("gold", "key_registry").removeprefix("file:"), "version-0", "_temporary"))
    assert not warehouse.exists("gold", "key_registry")
    assert deliveries.incremental_dimension_keys(spark, extract).count() > 0
    assert warehouse.exists("gold", "key_registry")


def test_dimension_keys_stay_fixed(spark, sf0001):
    extract = _copy_extract(sf0001)
    first = {(r.dimension, r.natural_key): r.surrogate_key
             for r in deliveries.incremental_dimension_keys(spark, extract).collect()}
    again = {(r.dimension, r.natural_key): r.surrogate_key
             for r in deliveries.incremental_dimension_keys(spark, extract).collect()}
    assert first == again
    for dim in ("customer", "product"):
        keys = sorted(v for (d, _), v in first.items() if d == dim)
        assert keys == list(range(1, len(keys) + 1))
    # A later extract without the first deliveries keeps every assigned key.
    lines = pq.read_table(os.path.join(extract, "feed_lines.parquet"))
    days = sorted(set(lines.column("delivered_at").to_pylist()))
    keep = [d != days[0] for d in lines.column("delivered_at").to_pylist()]
    pq.write_table(lines.filter(keep), os.path.join(extract, "feed_lines.parquet"))
    later = {(r.dimension, r.natural_key): r.surrogate_key
             for r in deliveries.incremental_dimension_keys(spark, extract).collect()}
    assert all(later[k] == v for k, v in first.items())
