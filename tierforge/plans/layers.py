"""Building the silver and gold layers of a warehouse, and knowing when they are current.

``run_silver_load`` rebuilds the six silver tables and logs each table;
``publish_star`` writes the star from written silver tables and registers it.
Both record a fingerprint of the extract they were built from, so
``current_silver`` and ``current_star`` return the written tables when they
are current and rebuild them only when the extract (or the business date)
has changed. Reports and checks read the star this way instead of
recomputing it.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.plans import gold, silver
from tierforge.operators.ordering import scratch_scope
from tierforge.plans.common import bronze, run_as_of, run_concurrently
from tierforge.schemas import BRONZE_TABLES, source_system
from tierforge.sources.tables import Warehouse, source_fingerprint


# Raise this whenever a rule changes what silver or gold tables hold.
RULES_VERSION = "2"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def rules_digest() -> str:
    """Names the version of the cleansing rules: tables built by other rules are never current."""
    return RULES_VERSION


def extract_fingerprint(spark: SparkSession, source_dir: str,
                        as_of: _dt.datetime | None = None) -> str:
    """Identifies the extract, business date and code a warehouse's layers are built from."""
    stamp = run_as_of(spark, as_of).isoformat()
    return source_fingerprint(spark, source_dir, BRONZE_TABLES,
                              extra=f"rules={rules_digest()};as_of={stamp}")


class SilverLoad:
    """Result of one silver load: the written tables and the run log rows."""

    def __init__(self, warehouse: Warehouse, run_id: str, audit: list[tuple],
                 fingerprint: str = ""):
        self.warehouse = warehouse
        self.run_id = run_id
        self.audit = audit
        self.fingerprint = fingerprint

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.warehouse.read("silver", t) for t in BRONZE_TABLES}

    def audit_frame(self) -> DataFrame:
        return self.warehouse.spark.createDataFrame(self.audit, AUDIT_SCHEMA)


def run_silver_load(spark: SparkSession, source_dir: str,
                    as_of: _dt.datetime | None = None) -> SilverLoad:
    """Rebuilds the six silver tables of an extract."""
    stamp = run_as_of(spark, as_of)
    return load_silver(Warehouse.for_source(spark, source_dir), lambda table: bronze(spark, source_dir, table),
                       stamp, extract_fingerprint(spark, source_dir, stamp))


def load_silver(wh: Warehouse, read: Callable[[str], DataFrame], stamp: _dt.datetime, fingerprint: str) -> SilverLoad:
    """Rebuilds the six silver tables from the bronze tables that ``read`` returns, CRM first,
    then ERP; logs each table."""
    spark = wh.spark
    wh.create_namespaces()
    run_id = uuid.uuid4().hex
    audit: list[tuple] = []
    wh.mark_built("silver", "")
    if not wh.is_current("gold", fingerprint):
        wh.mark_built("gold", "")
    try:
        for table in BRONZE_TABLES:
            started = time.monotonic()
            try:
                with scratch_scope(spark):
                    rows = silver.SILVER_MODELS[table](read(table), stamp)
                    obs = Observation(f"silver_{table}_{run_id}")
                    wh.overwrite(rows.observe(obs, F.count(F.lit(1)).alias("rows")),
                                 "silver", table)
                written = int(obs.get["rows"])
                wh.register("silver", table)
                audit.append((run_id, "silver", source_system(table), table, written,
                              time.monotonic() - started, "OK", None))
            except Exception as exc:
                audit.append((run_id, "silver", source_system(table), table, None,
                              time.monotonic() - started, "FAILED", str(exc)))
                raise
    finally:
        if audit:
            wh.append(spark.createDataFrame(audit, AUDIT_SCHEMA), "audit", "load_runs")
    wh.mark_built("silver", fingerprint)
    return SilverLoad(wh, run_id, audit, fingerprint)


def reload_silver(spark: SparkSession, source_dir: str) -> SilverLoad:
    """Rebuilds silver, and the star too if one is published that no longer matches, so that
    the names in ``gold`` always show what silver holds."""
    load = run_silver_load(spark, source_dir)
    wh = load.warehouse
    if wh.exists("gold", "fact_sales") and not wh.is_current("gold", load.fingerprint):
        publish_star(spark, load)
    return load


def current_silver(spark: SparkSession, source_dir: str) -> SilverLoad:
    """The warehouse's silver tables, loaded first unless already built from this extract."""
    wh = Warehouse.for_source(spark, source_dir)
    fingerprint = extract_fingerprint(spark, source_dir)
    if wh.is_current("silver", fingerprint):
        for table in BRONZE_TABLES:
            wh.register("silver", table)
        return SilverLoad(wh, "", [], fingerprint)
    return run_silver_load(spark, source_dir)


def publish_star(spark: SparkSession, load: SilverLoad) -> gold.Star:
    """Builds the star from written silver tables, writes and registers it."""
    wh = load.warehouse
    wh.mark_built("gold", "")
    star = write_star(wh, load.tables())
    wh.mark_built("gold", load.fingerprint)
    return star


def write_star(wh: Warehouse, t: dict[str, DataFrame], prefix: str = "", keep: tuple[str, ...] = ()) -> gold.Star:
    """Writes the star of six silver tables and registers it under ``prefix`` and its names.

    Dimensions are written first; the fact is then built from the written
    dimensions, so its keys always match the published ones. ``keep`` names columns
    of the sales lines that the fact has besides its own.
    """
    with scratch_scope(wh.spark):
        dims = run_concurrently({
            "dim_customers": lambda: wh.overwrite(gold.dim_customers_rows(
                t["crm_cust_info"], t["erp_cust_az12"], t["erp_loc_a101"]), "gold", f"{prefix}dim_customers"),
            "dim_products": lambda: wh.overwrite(gold.dim_products_rows(
                t["crm_prd_info"], t["erp_px_cat_g1v2"]), "gold", f"{prefix}dim_products"),
        })
        dc, dp = dims["dim_customers"], dims["dim_products"]
        fact = wh.overwrite(gold.fact_sales_rows(t["crm_sales_details"], dp, dc, keep), "gold", f"{prefix}fact_sales")
    for name in GOLD_TABLES:
        wh.register("gold", f"{prefix}{name}")
    return gold.Star(dc, dp, fact)


def current_star(spark: SparkSession, source_dir: str) -> gold.Star:
    """The published star, built first unless already built from this extract."""
    wh = Warehouse.for_source(spark, source_dir)
    fingerprint = extract_fingerprint(spark, source_dir)
    if not wh.is_current("gold", fingerprint):
        publish_star(spark, current_silver(spark, source_dir))
    else:
        for name in GOLD_TABLES:
            wh.register("gold", name)
    return gold.Star(*(wh.read("gold", name) for name in GOLD_TABLES))
