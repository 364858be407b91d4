"""Warehouse runs: load silver, build and publish gold, check, refresh, profile.

A run writes only its own tables under the warehouse root and registers them
in the catalog namespaces ``bronze``, ``silver`` and ``gold``. Every write is
an overwrite, so a rerun over the same extract gives identical tables. The
silver load stops at the first failing table and rethrows the error after
recording it in the run log (``audit/load_runs``).
"""

from __future__ import annotations

import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.operators.aggregates import row_counts
from tierforge.operators.profile import approx_column_distincts as _approx
from tierforge.operators.profile import column_profile as _profile
from tierforge.operators.profile import text_conformance
from tierforge.plans import gold, quality, silver
from tierforge.plans.layers import (
    GOLD_TABLES, SilverLoad, current_silver, current_star, load_silver, publish_star, reload_silver, rules_digest,
    run_silver_load)
from tierforge.plans.common import bronze, run_as_of, run_concurrently, union_all
from tierforge.schemas import BRONZE, BRONZE_TABLES, FEEDS, TEXT_LIMIT, Feed
from tierforge.sources.csv import read_feed
from tierforge.sources.feeds import of_accepted_files, refused_files, typed_rows
from tierforge.sources.tables import Warehouse, read_source, source_fingerprint
from tierforge.streaming.feed_stream import delivered_lines


def load_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds silver from the extract; one row per table with the rows written."""
    load = reload_silver(spark, source_dir)
    return load.audit_frame().select("table_name", "rows").withColumnRenamed(
        "rows", "row_count")


def load_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run log of a silver load: rows, duration, status and error per table."""
    load = reload_silver(spark, source_dir)
    return load.audit_frame().drop("run_id")


def build_gold_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and publishes the star from current silver; one row per gold table with its size."""
    return row_counts(publish_star(spark, current_silver(spark, source_dir)).tables())


def _record_suite(wh: Warehouse, layer: str, results: DataFrame) -> DataFrame:
    """Keeps a suite's results and its verdict in the audit area; returns the results."""
    written = wh.overwrite(results, "audit", f"{layer}_checks")
    verdict = quality.summarize(written).select(F.lit(layer).alias("layer"), "*")
    wh.overwrite(verdict, "audit", f"{layer}_verdict")
    return quality.in_report_order(written)


def check_silver_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the eighteen silver checks on the written silver tables (loaded if stale).

    The results and the verdict (passed only if the FAIL checks add up to 0)
    are kept in ``audit/silver_checks`` and ``audit/silver_verdict``.
    """
    load = current_silver(spark, source_dir)
    results = quality.silver_results(load.tables(), run_as_of(spark, None))
    return _record_suite(load.warehouse, "silver", results)


def check_gold_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the eighteen gold checks on the published star (built if stale).

    The results and the verdict are kept in ``audit/gold_checks`` and
    ``audit/gold_verdict``.
    """
    star = current_star(spark, source_dir)
    results = quality.gold_results(star)
    return _record_suite(Warehouse.for_source(spark, source_dir), "gold", results)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per suite: total of failing-check counts and whether the suite passed."""
    load = current_silver(spark, source_dir)
    star = current_star(spark, source_dir)
    return quality.suite_summary(quality.silver_results(load.tables(), run_as_of(spark, None)),
                                 quality.gold_results(star))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets up the layers, rebuilds silver, publishes the star and runs both suites.

    The silver suite runs while the star is built (both only read silver);
    the gold suite runs on the published star. Returns the 36 check rows with
    their layer; they are also kept in ``audit/check_results``.
    """
    return _finish_refresh(spark, run_silver_load(spark, source_dir))


def _finish_refresh(spark: SparkSession, load: SilverLoad) -> DataFrame:
    wh = load.warehouse
    silver_checks = quality.silver_results(load.tables(), run_as_of(spark, None)).select(
        F.lit("silver").alias("layer"), "*")
    done = run_concurrently({
        "star": lambda: publish_star(spark, load),
        "silver": lambda: wh.overwrite(silver_checks, "audit", "silver_refresh_checks"),
    })
    gold_checks = quality.gold_results(done["star"]).select(
        F.lit("gold").alias("layer"), "*")
    written = wh.overwrite(union_all([done["silver"], gold_checks]), "audit", "check_results")
    return quality.in_report_order(written)


def refresh_from_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the delivered files alone to a checked star; returns the check rows like ``full_refresh``.

    The extract's own tables play no part. Each bronze table holds the good lines of its
    feed's files. A refused file adds nothing and is listed with its error in
    ``audit/refused_files``; later files still load, and a feed without good lines
    gives an empty table. The tables have a warehouse of their own, ``from_files``.
    """
    wh = Warehouse(spark, f"{Warehouse.for_source(spark, source_dir).root}/from_files")
    lines = delivered_lines(spark, source_dir)
    good = of_accepted_files(lines)

    def write(feed: Feed) -> DataFrame:
        return wh.overwrite(typed_rows(good, feed), "bronze", feed.table)

    tables = run_concurrently({
        "refused": lambda: wh.overwrite(refused_files(lines), "audit", "refused_files"),
        **{feed.table: partial(write, feed) for feed in FEEDS}})
    for feed in FEEDS:
        wh.register("bronze", feed.table)
    as_of = run_as_of(spark, None)
    fingerprint = source_fingerprint(spark, source_dir, ["feed_lines"], extra=f"rules={rules_digest()};as_of={as_of}")
    return _finish_refresh(spark, load_silver(wh, tables.__getitem__, as_of, fingerprint))


def load_bronze_from_files(spark: SparkSession, feed_dir: str, extract_dir: str,
                           max_errors: int = 10) -> DataFrame:
    """Turns the feed files under ``feed_dir`` into a new extract, CRM first, then ERP.

    The rows of each feed's ``<feed>*.csv`` files become ``<table>.parquet`` in
    ``extract_dir``, which every other job can read, and the view
    ``bronze.<table>``. A table that is there already is an error. The load stops
    at the first refused file and rethrows the error after logging it. Returns the
    run log: table, rows, seconds, status, error.
    """
    warehouse = Warehouse.for_source(spark, extract_dir)
    warehouse.create_namespaces()
    audit, error = [], None
    for feed in FEEDS:
        started = time.monotonic()
        path = f"{extract_dir.rstrip('/')}/{feed.table}.parquet"
        try:
            obs = Observation(f"bronze_{feed.table}_{uuid.uuid4().hex}")
            rows = read_feed(spark, feed_dir, feed, max_errors)
            rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            spark.sql(f"CREATE OR REPLACE VIEW bronze.{feed.table} AS SELECT * FROM parquet.`{path}`")
            audit.append(("bronze", feed.source_system, feed.table, int(obs.get["rows"]),
                          time.monotonic() - started, "OK", None))
        except Exception as exc:
            audit.append(("bronze", feed.source_system, feed.table, None,
                          time.monotonic() - started, "FAILED", str(exc)))
            error = exc
            break
    log = spark.createDataFrame(audit, BRONZE_AUDIT_SCHEMA)
    warehouse.append(log, "audit", "bronze_runs")
    if error:
        raise error
    return log


def refresh_from_files(spark: SparkSession, feed_dir: str, extract_dir: str,
                       max_errors: int = 10) -> DataFrame:
    """From a folder of CSV feed files to a checked star; returns the check rows like ``full_refresh``.

    ``extract_dir`` is a new folder for the typed feeds.
    """
    load_bronze_from_files(spark, feed_dir, extract_dir, max_errors)
    return full_refresh(spark, extract_dir)


BRONZE_AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six bronze tables and of their silver models."""
    bronze_counts = row_counts({t: bronze(spark, source_dir, t) for t in BRONZE_TABLES})
    silver_counts = row_counts(current_silver(spark, source_dir).tables())
    return (bronze_counts.select(F.lit("bronze").alias("layer"), "table_name", "row_count")
            .unionByName(silver_counts.select(F.lit("silver").alias("layer"), "table_name",
                                              "row_count")))


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t) for t in BRONZE_TABLES}


def bronze_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per given table: rows, rows with text over the length limit, PASS or FAIL."""
    return text_conformance(_raw_tables(spark, source_dir), TEXT_LIMIT)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every raw feed: rows, NULLs and exact distinct values."""
    return _profile(_raw_tables(spark, source_dir))


def approx_column_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every raw feed: HyperLogLog++ estimate of distinct values."""
    return _approx(_raw_tables(spark, source_dir))


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposes the current star as SQL views in ``gold``; one row per view with its size.

    The views are the same that every other job defines when it builds the star, so
    they stay in place and always show the last build. A silver load renews them.
    """
    current_star(spark, source_dir)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM gold.{name}"
        for name in GOLD_TABLES))


# DuckDB statements of what the runs and profiles return, over the bronze
# tables registered under their own names.

def _silver_counts_sql() -> str:
    models = {
        "crm_cust_info": silver.SILVER_CUSTOMERS_SQL,
        "crm_prd_info": silver.SILVER_PRODUCTS_SQL,
        "crm_sales_details": silver.SILVER_SALES_SQL,
        "erp_cust_az12": silver.SILVER_DEMOGRAPHICS_SQL,
        "erp_loc_a101": silver.SILVER_LOCATIONS_SQL,
        "erp_px_cat_g1v2": silver.SILVER_CATEGORIES_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for t, sql in models.items())


LOAD_SILVER_LAYER_SQL = _silver_counts_sql()

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
     f"FROM {t}" for t in BRONZE_TABLES]
    + [f"SELECT 'silver', table_name, row_count FROM ({LOAD_SILVER_LAYER_SQL})"])

BUILD_GOLD_STAR_SQL = f"""WITH {gold.STAR_CTES}
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dc
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dp
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fs
"""


def _text_columns(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if f.dataType.simpleString() == "string"]


BRONZE_CONFORMANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {' OR '.join(f'length({c}) > {TEXT_LIMIT}'
                                                for c in _text_columns(t))}) AS BIGINT)
         AS too_long_rows,
       CASE WHEN count(*) FILTER (WHERE {' OR '.join(f'length({c}) > {TEXT_LIMIT}'
                                                     for c in _text_columns(t))}) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM {t}""" for t in BRONZE_TABLES)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
    for t in BRONZE_TABLES for c in BRONZE[t].fieldNames())
