"""Delivery-feed jobs against independent DuckDB statements, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparison import canon_rows
from tierforge.plans import deliveries as dv
from tierforge.plans import pipeline
from tierforge.schemas import FEED_BY_TABLE, FEEDS
from tierforge.sources.feeds import MAX_BAD_LINES, classify_lines
from tierforge.sources.tables import Warehouse


def test_reruns_change_nothing(spark, sf0001):
    first = canon_rows(dv.apply_deliveries(spark, sf0001).collect())
    second = canon_rows(dv.apply_deliveries(spark, sf0001).collect())
    assert first == second
    loads = canon_rows(dv.load_bronze_feeds(spark, sf0001).collect())
    again = canon_rows(dv.load_bronze_feeds(spark, sf0001).collect())
    assert loads == again


def _split_by_delivery(source: str, target: str) -> list[str]:
    """Writes feed_lines as one parquet file per delivery; returns the file names in order."""
    table = pq.read_table(os.path.join(source, "feed_lines.parquet"))
    days = sorted(set(table.column("delivered_at").to_pylist()))
    names = []
    for i, day in enumerate(days):
        mask = [d == day for d in table.column("delivered_at").to_pylist()]
        names.append(f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), os.path.join(target, names[-1]))
    return names


def _deliver(folder: str, part: int, path: str, lines: list[str], first_id: int, header: bool = True) -> None:
    """Adds made-up lines of one delivered file to the feed lines, delivered on day ``part`` of the month."""
    os.makedirs(folder, exist_ok=True)
    lines = ["header\r", *lines] if header else lines
    first = 1 if header else 2
    pq.write_table(pa.table({
        "line_id": pa.array(range(first_id, first_id + len(lines)), pa.int64()),
        "delivered_at": pa.array([dt.datetime(2025, 10, part)] * len(lines), pa.timestamp("us")),
        "file_path": [path] * len(lines),
        "line_no": pa.array(range(first, first + len(lines)), pa.int32()),
        "line": lines}), os.path.join(folder, f"part-{part}.parquet"))


def test_erp_rows_are_appended_once(spark):
    source = tempfile.mkdtemp(prefix="erp-append-")
    folder = os.path.join(source, "feed_lines.parquet")
    _deliver(folder, 1, "incoming/2025-10-01/erp/LOC_A101_0.csv", ["KC-1,DE", "KC-1,DE", ",", "KC-2"], 100)
    first = [(101, "erp_loc_a101", "KC1", "Germany"), (102, "erp_loc_a101", "KC1", "Germany"), (103, "erp_loc_a101", None, "Unknown")]

    def rows():
        return sorted((r.line_id, r.table_name, r.id, r.cntry or r.gen or r.cat) for r in dv.delivered_erp_rows(spark, source).collect())

    assert rows() == first
    assert rows() == first
    _deliver(folder, 2, "incoming/2025-10-02/erp/CUST_AZ12_0.csv", ["NASKC1,2040-01-01, f"], 200)
    _deliver(folder, 3, "incoming/2025-10-03/erp/PX_CAT_G1V2_0.csv", ["A_B,Tools,Saws,Yes", *["bad"] * 11], 300)
    assert rows() == [*first, (201, "erp_cust_az12", "KC1", "Female")]


def test_loaded_rows_appear_in_the_bronze_tables(spark, sf0001):
    for _ in range(2):
        loads = dv.load_bronze_feeds(spark, sf0001).collect()
        for feed in FEEDS:
            given = spark.read.parquet(f"{sf0001}/{feed.table}.parquet").count()
            table = spark.table(f"bronze.{feed.table}")
            assert table.count() == given + sum(r.rows_loaded for r in loads if r.feed == feed.name)
            assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in feed.schema]


def test_published_star_holds_every_key_of_its_fact(spark, sf0001):
    first = canon_rows(dv.star_with_deliveries(spark, sf0001).collect())
    for key, table in (("customer_key", "dim_customers"), ("product_key", "dim_products")):
        fact = spark.table("gold.latest_fact_sales").where(f"{key} IS NOT NULL")
        assert fact.count() > 0
        assert fact.join(spark.table(f"gold.latest_{table}"), key, "left_anti").isEmpty()
    dv.apply_deliveries(spark, sf0001)
    assert spark.table("silver.latest_crm_sales_details").count() == dv.sales_with_deliveries(spark, sf0001).count()
    assert canon_rows(dv.star_with_deliveries(spark, sf0001).collect()) == first


def test_refresh_from_files_loads_what_it_can(spark):
    # Made-up files: the first sales file is refused, the second loads, four feeds are missing.
    source = tempfile.mkdtemp(prefix="refresh-files-")
    folder = os.path.join(source, "feed_lines.parquet")
    sale = "SO1,P1,1,20250101,20250103,20250105,6,2,3\r"
    _deliver(folder, 1, "incoming/2025-10-01/crm/sales_details_0.csv", [sale, *["bad\r"] * 11], 100)
    _deliver(folder, 2, "incoming/2025-10-02/crm/sales_details_0.csv", [sale, sale], 200)
    _deliver(folder, 3, "incoming/2025-10-03/crm/cust_info_0.csv", ["1,KC1, Ann,Lee,M,F,2024-01-01\r"], 300)
    checks = [canon_rows(pipeline.refresh_from_delivered_files(spark, source).collect()) for _ in range(2)]
    assert checks[0] == checks[1] and len(checks[0]) == 36
    assert {f.table: spark.table(f"bronze.{f.table}").count() for f in FEEDS} == {
        "crm_cust_info": 1, "crm_prd_info": 0, "crm_sales_details": 2, "erp_cust_az12": 0, "erp_loc_a101": 0, "erp_px_cat_g1v2": 0}
    assert spark.table("gold.fact_sales").where("customer_key = 1 AND product_key IS NULL").count() == 2
    warehouse = Warehouse(spark, f"{Warehouse.for_source(spark, source).root}/from_files")
    refused = warehouse.read("audit", "refused_files").collect()
    assert [(r.file_path, r.error) for r in refused] == [
        ("incoming/2025-10-01/crm/sales_details_0.csv", "11 bad lines exceed the limit of 10")]


def test_lines_recovered_from_refused_files_and_quotes(spark):
    feed = FEED_BY_TABLE["erp_loc_a101"].name  # made-up lines of two columns
    long = "x" * 50
    quoted = {'a,"b, c"\r': ["a", "b, c"], '"a","say ""hi"", b"': ["a", 'say "hi", b'], f'"{long}",""': [long, None],
              f'a,"{long}"': ["a", long]}
    bad = ['a,"b, c', 'a,"b, c"d', 'a,b"c,d"', 'a,"b",c', f'"{long}x",b', 'a,"' + '""' * 60000 + '"', "a,b,c"]
    refused = ["a,b", 'a"b,"c"', "a,b", "a,"]
    lines = [f"/in/{feed}_1.csv\t{text}" for text in [*quoted, *bad[:4]]]
    lines += [f"/in/{feed}_2.csv\t{text}" for text in [*refused, *bad, *["a"] * MAX_BAD_LINES]]
    day = dt.datetime(2025, 3, 1)
    made = spark.createDataFrame([(i, day, *line.split("\t"), i + 2) for i, line in enumerate(lines)],
                                 "line_id long, delivered_at timestamp_ntz, file_path string, line string, line_no int")
    got = {r.line_id: (r.cause, r.field_values) for r in dv.recovered_line_rows(classify_lines(made)).collect()}
    want = {i: ("quoted_field", values) for i, values in enumerate(quoted.values())}
    want |= {8 + i: ("refused_file", values) for i, values in enumerate([["a", "b"], ['a"b', '"c"'], ["a", "b"], ["a", None]])}
    assert got == want


def test_recovered_lines_show_once_in_bronze(spark, sf0001):
    loaded = {r.feed: r.n for r in dv.load_bronze_feeds(spark, sf0001).groupBy("feed").agg({"rows_loaded": "sum"}).toDF("feed", "n").collect()}
    dv.recover_rejected_lines(spark, sf0001)
    recovered = {r.feed: r["count"] for r in dv.recover_rejected_lines(spark, sf0001).groupBy("feed").count().collect()}
    assert recovered
    for feed in FEEDS:
        given = spark.read.parquet(f"{sf0001}/{feed.table}.parquet").count()
        assert spark.table(f"bronze.{feed.table}").count() == given + loaded.get(feed.name, 0) + recovered.get(feed.name, 0)
