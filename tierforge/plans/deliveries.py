"""Delivered CSV files: validation, bronze loading and incremental merges into silver.

Deliveries arrive as raw text lines (``feed_lines``: one row per file line).
Every line is classified against its feed's bronze schema
(``sources.feeds``). A file with more than ``MAX_BAD_LINES`` bad lines is
refused as a whole. The jobs that load or merge take each new line in once
(``streaming.feed_stream``) and go on from the lines taken in.

Merges are computed set-wise, not file by file: the winning row per key is the
last one in delivery order, picked with a ``row_number() == 1`` window that
Spark limits map-side, so a hot key never gathers in one task. A restart or a
rerun applies each file exactly once.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.operators.dedupe import latest_per_key
from tierforge.operators.joins import lookup
from tierforge.operators.ordering import scratch_scope, sequence_key
from tierforge.plans import gold, quality, silver
from tierforge.plans.common import bronze, run_as_of, run_concurrently, ts_literal, union_all
from tierforge.plans.layers import current_silver, extract_fingerprint, rules_digest, write_star
from tierforge.schemas import BRONZE, BRONZE_TABLES, FEED_BY_NAME, FEED_BY_TABLE, FEEDS
from tierforge.sources.feeds import (
    MAX_BAD_LINES, classify_lines, codes_of_feed, earliest_copies, fault_reason, fields, file_bad_counts, of_accepted_files,
    quoted_fields, refusal, refused_files, typed_rows, typed_sql)
from tierforge.sources.tables import Warehouse, read_source, source_fingerprint
from tierforge.streaming.feed_stream import LINES_SCHEMA, delivered_lines, delivered_lines_path, run_sales_stream

LATE_DAYS = 30
LINE_META = ("line_id", "delivered_at", "file_path", "line_no")

CUSTOMER_ATTRS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
CUSTOMER_COLS = ("cst_id", *CUSTOMER_ATTRS, "cst_create_date")

# Silver and gold tables with the deliveries merged in have the usual names behind this prefix.
LATEST = "latest_"
# Bronze table of the lines that loads left behind and that are good all the same.
RECOVERED = "recovered_lines"


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "feed_lines")


def _feed_rank() -> Column:
    rank = F.create_map(*[x for i, f in enumerate(FEEDS) for x in (F.lit(f.name), F.lit(i))])
    return rank[F.col("feed")]


# Line status, rejects and the bronze load ------------------------------------


def feed_line_status_rows(feed_lines: DataFrame) -> DataFrame:
    return classify_lines(feed_lines).select("line_id", "file_path", "feed", "line_no", "status")


def feed_reject_rows(feed_lines: DataFrame) -> DataFrame:
    return (classify_lines(feed_lines).where(F.col("status") == "bad")
            .select("line_id", "delivered_at", "file_path", "line_no", "line", "reason"))


def file_outcomes(classified: DataFrame) -> DataFrame:
    """Every file with the status that the bronze load gives it.

    The first refused file, in order of delivery and feed, is FAILED and every later
    file is SKIPPED.
    """
    files = file_bad_counts(classified).withColumn("place", F.struct("delivered_at", _feed_rank().alias("feed"), "file_path"))
    error = refusal(F.col("bad_lines"))
    stop = files.where(error.isNotNull()).agg(F.min("place")).scalar()
    status = F.when(F.col("place") > stop, "SKIPPED").when(F.col("place") == stop, "FAILED").otherwise("LOADED")
    return (files.withColumn("status", status)
            .withColumn("rows_loaded", F.when(F.col("status") == "LOADED", F.col("ok_lines")).otherwise(0))
            .withColumn("rows_rejected", F.when(F.col("status") != "SKIPPED", F.col("bad_lines")))
            .withColumn("error", F.when(F.col("status") == "FAILED", error))
            .drop("place"))


def accepted_rows(classified: DataFrame, feed_name: str) -> DataFrame:
    """Typed rows of the ok lines of accepted files of one feed, with line metadata."""
    lines = classified.where(F.col("feed") == feed_name)
    return typed_rows(of_accepted_files(lines), FEED_BY_NAME[feed_name], extra=list(LINE_META))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the ok lines of each loaded file to its feed's bronze table.

    New lines are taken in once. The view ``bronze.<table>`` shows the extract's rows
    and those of the loaded files, which ``audit/feed_loads`` names with the outcome
    of every file; so no run can load a file twice.
    """
    wh = Warehouse.for_source(spark, source_dir)
    lines = delivered_lines_path(spark, source_dir)
    outcomes = wh.overwrite(file_outcomes(spark.read.parquet(lines)), "audit", "feed_loads")
    publish_bronze(wh, source_dir, lines)
    return (outcomes.orderBy("delivered_at", _feed_rank(), "file_path")
            .select("file_path", "feed", "delivered_at", "rows_loaded", "rows_rejected", "status"))


def publish_bronze(wh: Warehouse, source_dir: str, lines: str) -> None:
    """Makes ``bronze.<table>`` show the extract's rows, those of loaded files, and recovered ones.

    Loaded files have few bad lines, and recovered lines are bad or of other files, so
    no line shows twice. ``lines`` is the folder of the delivered lines.
    """
    for feed in FEEDS:
        own = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in feed.schema)
        parts = [f"SELECT {own} FROM parquet.`{source_dir.rstrip('/')}/{feed.table}.parquet`"]
        if wh.exists("audit", "feed_loads"):
            parts.append(f"""
                SELECT {typed_sql(feed)} FROM parquet.`{lines}`
                WHERE feed = '{feed.name}' AND status = 'ok' AND file_path IN (
                    SELECT file_path FROM parquet.`{wh.current_path('audit', 'feed_loads')}` WHERE status = 'LOADED')""")
        if wh.exists("bronze", RECOVERED):
            parts.append(f"SELECT {typed_sql(feed, 'field_values')} FROM parquet.`{wh.current_path('bronze', RECOVERED)}`"
                         f" WHERE feed = '{feed.name}'")
        wh.register_query("bronze", feed.table, " UNION ALL ".join(parts))


# Recovered lines ----------------------------------------------------------------


def recovered_line_rows(lines: DataFrame) -> DataFrame:
    """Good lines that a bronze load leaves behind, with their fields as text.

    These are the good lines of refused files, and bad lines of any file that are good
    once double quotes may enclose fields. Re-sent lines are kept.
    """
    refused = refused_files(lines).select("file_path").distinct()
    good = (lines.where(F.col("reason").isNull()).join(refused, "file_path", "left_semi")
            .select("*", F.lit("refused_file").alias("cause"), fields(F.col("text")).alias("found")))
    quoted = (lines.where(F.col("reason").isNotNull() & F.contains("text", F.lit('"')))
              .select("*", F.lit("quoted_field").alias("cause"), quoted_fields(F.col("text")).alias("found"))
              .where(F.col("found").isNotNull() & fault_reason(F.col("found"), codes_of_feed(F.col("feed"))).isNull()))
    values = F.transform("found", lambda v: F.when(v != "", v))
    return good.unionByName(quoted).select("line_id", "delivered_at", "file_path", "feed", "cause", values.alias("field_values"))


def recover_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adds the good lines that bronze loads left behind to ``bronze.<table>`` and returns them.

    Lines that stay bad are kept in ``bronze/unrecovered_lines``. Each run finds all
    recovered lines anew and replaces the last run's, so none is added twice.
    """
    wh = Warehouse.for_source(spark, source_dir)
    path = delivered_lines_path(spark, source_dir)
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    recovered = wh.overwrite(recovered_line_rows(lines), "bronze", RECOVERED)
    bad = lines.where(F.col("reason").isNotNull()).join(recovered.select("line_id"), "line_id", "left_anti")
    wh.overwrite(bad.select("line_id", "delivered_at", "file_path", "line_no", "line", "reason"), "bronze", "unrecovered_lines")
    publish_bronze(wh, source_dir, path)
    return recovered


# Re-sent lines ---------------------------------------------------------------


def first_occurrences(lines: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """Per group: line_id of the earliest line (earliest delivered_at, then smallest line_id).

    A grouped aggregation, combined map-side: a text repeated a million times
    reaches the shuffle once per map task.
    """
    return lines.groupBy(*group).agg(
        F.min_by("line_id", F.struct("delivered_at", "line_id")).alias("first_line_id"),
        F.count("*").alias("lines"))


def resent_line_rows(feed_lines: DataFrame) -> DataFrame:
    """Data lines whose text repeats an earlier line of the same feed."""
    lines = classify_lines(feed_lines).select("line_id", "delivered_at", "file_path", "feed", "text")
    firsts = first_occurrences(lines, ("feed", "text")).where("lines > 1").select(
        F.col("feed").alias("__f"), F.col("text").alias("__t"), "first_line_id")
    joined = lines.join(firsts, (F.col("feed") == F.col("__f")) & (F.col("text") == F.col("__t")))
    return (joined.where(F.col("line_id") != F.col("first_line_id"))
            .select("line_id", "file_path", "feed", "first_line_id"))


# Sales lines -----------------------------------------------------------------


def delivered_sales_rows(feed_lines: DataFrame,
                         keep: tuple[str, ...] = ("line_id", "delivered_at")) -> DataFrame:
    """Accepted delivered sales lines, re-sent copies dropped, cleansed.

    A line is kept when no earlier kept sales line (earlier delivered_at, or
    the same delivery and a smaller line_id) has the same text. Late lines
    are kept however old their order date.
    """
    lines = classify_lines(feed_lines).where(F.col("feed") == "sales_details")
    typed = typed_rows(earliest_copies(of_accepted_files(lines)), FEED_BY_NAME["sales_details"], extra=list(keep))
    return silver.cleanse_sales(typed, keep=keep)


def late_sales_rows(delivered_sales: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    delivered_day = F.col("delivered_at").cast("date")
    late = F.datediff(delivered_day, F.col("sls_order_dt"))
    return (delivered_sales.where(F.col("sls_order_dt").isNotNull() & (late > days))
            .select("line_id", "delivered_at", "sls_ord_num", "sls_order_dt",
                    late.cast("int").alias("days_late")))


# Customers -------------------------------------------------------------------


def delivered_customers(classified: DataFrame) -> DataFrame:
    """Accepted delivered customer rows, cleansed, NULL ids dropped, with line metadata."""
    rows = accepted_rows(classified, "cust_info").where(F.col("cst_id").isNotNull())
    return silver.cleanse_customers(rows, keep=LINE_META)


def _delivery_order() -> list[Column]:
    """Latest delivery first, then the later file and the higher line number."""
    return [F.col("delivered_at").desc_nulls_last(), F.col("file_path").desc_nulls_last(),
            F.col("line_no").desc_nulls_last()]


def applied_customers_rows(snapshot: DataFrame, delivered: DataFrame) -> DataFrame:
    """Silver customers with every delivered row applied in delivery order."""
    base = snapshot.select(*CUSTOMER_COLS,
                           F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
                           F.lit(None).cast("string").alias("file_path"),
                           F.lit(None).cast("int").alias("line_no"))
    merged = base.unionByName(delivered.select(*CUSTOMER_COLS, "delivered_at", "file_path",
                                               "line_no"))
    winners = latest_per_key(merged, ["cst_id"], _delivery_order())
    return winners.select(*CUSTOMER_COLS, F.col("delivered_at").alias("last_delivery"))


def customer_history_rows(snapshot: DataFrame, delivered: DataFrame) -> DataFrame:
    """SCD2 versions per customer: a new version whenever a tracked attribute changes.

    States are the snapshot row, then one delivered row per delivery. After
    that reduction a customer has at most one state per delivery, so the
    per-customer windows below are bounded by the number of deliveries.
    """
    per_delivery = latest_per_key(delivered, ["cst_id", "delivered_at"],
                                  [F.col("file_path").desc(), F.col("line_no").desc()])
    states = (snapshot.select(*CUSTOMER_COLS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
              .unionByName(per_delivery.select(*CUSTOMER_COLS,
                                               F.col("delivered_at").alias("valid_from"))))
    by_time = Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = F.lit(False)
    for a in CUSTOMER_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(by_time))
    first = F.row_number().over(by_time) == 1
    versions = states.withColumn("__opens", first | changed).where(F.col("__opens"))
    by_version = Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first())
    valid_to = F.lead("valid_from").over(by_version)
    return (versions.select(
        "cst_id", F.row_number().over(by_version).cast("int").alias("version"), *CUSTOMER_ATTRS,
        "valid_from", valid_to.alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull()))


def change_feed_rows(history: DataFrame) -> DataFrame:
    return (history.where(F.col("valid_from").isNotNull())
            .select("cst_id", F.col("valid_from").alias("changed_at"),
                    F.when(F.col("version") == 1, "insert").otherwise("update").alias(
                        "change_type")))


# Products ----------------------------------------------------------------------


def merged_product_rows(raw_products: DataFrame, delivered: DataFrame) -> DataFrame:
    """Raw product versions with delivered versions upserted by prd_id.

    A delivered prd_id replaces every snapshot row with that id; among
    deliveries the latest wins, then the highest line number. Delivered rows
    with a NULL prd_id are all added.
    """
    cols = raw_products.columns
    with_id = delivered.where(F.col("prd_id").isNotNull())
    latest = latest_per_key(with_id, ["prd_id"], [F.col(c).desc_nulls_last() for c in
                                                  ("delivered_at", "line_no", "file_path")])
    kept_snapshot = raw_products.join(latest.select("prd_id"), "prd_id", "left_anti")
    return (kept_snapshot.select(*cols)
            .unionByName(latest.select(*cols))
            .unionByName(delivered.where(F.col("prd_id").isNull()).select(*cols)))


# Jobs over a raw extract --------------------------------------------------------


def feed_line_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered data line, classified 'ok' or 'bad' under its feed's schema."""
    return feed_line_status_rows(read_feed_lines(spark, source_dir))


def feed_reject_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quarantine of bad delivered lines (raw text kept) and returns it."""
    wh = Warehouse.for_source(spark, source_dir)
    return wh.overwrite(feed_reject_rows(read_feed_lines(spark, source_dir)),
                        "bronze", "feed_rejects")


def load_bronze_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads delivered files into bronze, stopping at the first refused file."""
    return load_bronze(spark, source_dir)


def resent_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines that repeat an earlier line of the same feed."""
    return resent_line_rows(read_feed_lines(spark, source_dir))


def late_delivered_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales lines whose order date lies over 30 days before the delivery."""
    return late_sales_rows(delivered_sales_rows(read_feed_lines(spark, source_dir)))


def sales_with_deliveries_rows(snapshot_sales: DataFrame, delivered_sales: DataFrame) -> DataFrame:
    """Silver sales of the snapshot and kept delivered lines, with where each came from."""
    cols = [c for c in snapshot_sales.columns if c != silver.AUDIT_COL]
    base = snapshot_sales.select(*cols, F.lit("snapshot").alias("source"),
                                 F.lit(None).cast("timestamp_ntz").alias("delivered_at"))
    delivered = delivered_sales.select(*cols, F.lit("delivery").alias("source"), "delivered_at")
    return base.unionByName(delivered)


def sales_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cleansed sales lines: the snapshot's and the delivered ones kept after re-sends."""
    return sales_with_deliveries_rows(
        silver.silver_rows(spark, source_dir, "crm_sales_details"),
        delivered_sales_rows(read_feed_lines(spark, source_dir)))


def _customer_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    snapshot = silver.silver_rows(spark, source_dir, "crm_cust_info")
    classified = classify_lines(read_feed_lines(spark, source_dir))
    return snapshot, delivered_customers(classified)


# Silver and the star with all deliveries merged in --------------------------------


def erp_line_rows(lines: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Cleansed rows of the good lines of the three ERP feeds, one column set for all."""
    keep = ("line_id", "delivered_at", "file_path")

    def typed(table: str) -> DataFrame:
        return typed_rows(lines, FEED_BY_TABLE[table], extra=list(keep))

    cleansed = {
        "erp_cust_az12": silver.cleanse_demographics(typed("erp_cust_az12"), as_of, keep).withColumnRenamed("cid", "id"),
        "erp_loc_a101": silver.cleanse_locations(typed("erp_loc_a101"), keep).withColumnRenamed("cid", "id"),
        "erp_px_cat_g1v2": typed("erp_px_cat_g1v2"),
    }
    values = {"id": "string", "bdate": "date", "gen": "string", "cntry": "string", "cat": "string", "subcat": "string",
              "maintenance": "string"}
    return union_all([rows.select(*keep, F.lit(table).alias("table_name"), *[
        F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in values.items()])
        for table, rows in cleansed.items()])


def delivered_erp_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends new delivered ERP rows to silver, cleansed; returns all of them with their source file.

    Rows are keyed by line, so a rerun, or a run after one that broke off, adds only
    the lines that are missing. Files that turn out to have too many bad lines
    are left out when the table is read.
    """
    wh = Warehouse.for_source(spark, source_dir)
    as_of = run_as_of(spark, None)
    table = f"delivered_erp_{rules_digest()}_{as_of:%Y%m%d%H%M%S}"
    lines = delivered_lines(spark, source_dir).where(F.col("feed").isin([f.name for f in FEEDS if f.source_system == "erp"]))
    accepted = of_accepted_files(lines)
    rows = erp_line_rows(accepted, as_of)

    def written() -> DataFrame:
        return spark.read.schema(rows.schema).parquet(wh.path("silver", table))

    new = rows.join(written().select("line_id"), "line_id", "left_anti") if wh.exists("silver", table) else rows
    wh.append(new.select(*rows.columns), "silver", table)
    return written().join(accepted.select("line_id"), "line_id", "left_semi").select(*rows.columns)


def apply_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the delivered files into silver; returns the merged customers.

    ``silver.latest_<table>`` shows each silver table with the deliveries merged in:
    customers and product versions upserted, sales (re-sent lines dropped) and ERP
    rows appended. ``audit/applied_files`` lists applied and refused files.
    Re-applying gives the same tables.
    """
    return _merged_silver(spark, source_dir)["crm_cust_info"].select(*CUSTOMER_COLS, "last_delivery")


def _merged_silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Writes and registers the silver tables with the deliveries merged in; returns them by bronze name."""
    wh = Warehouse.for_source(spark, source_dir)
    as_of = run_as_of(spark, None)
    stamp = ts_literal(as_of).alias(silver.AUDIT_COL)
    snapshot = current_silver(spark, source_dir).tables()
    lines = delivered_lines(spark, source_dir)
    customers = applied_customers_rows(snapshot["crm_cust_info"], delivered_customers(lines)).select("*", stamp)
    sales = run_sales_stream(spark, source_dir, wh)
    erp = delivered_erp_rows(spark, source_dir)
    added = {"crm_sales_details": sales.select("*", stamp), **{
        table: erp.where(F.col("table_name") == table).withColumnRenamed("id", BRONZE[table].fieldNames()[0]).select("*", stamp)
        for table in BRONZE_TABLES if table.startswith("erp_")}}
    files = file_bad_counts(lines).withColumn("applied", F.col("bad_lines") <= MAX_BAD_LINES)

    def append(table: str) -> DataFrame:
        columns = [*snapshot[table].columns, "delivered_at"]
        new = wh.overwrite(added[table].select(*columns), "silver", f"delivered_{table}")
        both = [f"SELECT {', '.join(snapshot[table].columns)}, {at} FROM parquet.`{wh.current_path('silver', name)}`"
                for name, at in ((table, "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at"), (f"delivered_{table}", "delivered_at"))]
        wh.register_query("silver", f"{LATEST}{table}", " UNION ALL ".join(both))
        return snapshot[table].withColumn("delivered_at", F.lit(None).cast("timestamp_ntz")).unionByName(new)

    with scratch_scope(spark):
        products = applied_products(spark, source_dir, lines, as_of)
        merged = run_concurrently({
            "crm_cust_info": lambda: wh.overwrite(customers, "silver", f"{LATEST}crm_cust_info"),
            "crm_prd_info": lambda: wh.overwrite(products, "silver", f"{LATEST}crm_prd_info"),
            "files": lambda: wh.overwrite(files, "audit", "applied_files"),
            **{table: partial(append, table) for table in added}})
    for table in ("crm_cust_info", "crm_prd_info"):
        wh.register("silver", f"{LATEST}{table}")
    return {table: merged[table] for table in BRONZE_TABLES}


def star_with_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the star over silver with all deliveries merged in; returns its fact with natural keys.

    The star is published as ``gold.latest_dim_customers``, ``gold.latest_dim_products``
    and ``gold.latest_fact_sales``, and kept until the extract or the deliveries change.
    """
    wh = Warehouse.for_source(spark, source_dir)
    fingerprint = source_fingerprint(spark, source_dir, ["feed_lines"], extra=extract_fingerprint(spark, source_dir))
    if not wh.is_current("latest", fingerprint):
        wh.mark_built("latest", "")
        write_star(wh, _merged_silver(spark, source_dir), prefix=LATEST, keep=("delivered_at",))
        wh.mark_built("latest", fingerprint)
    customers, products, fact = (spark.table(wh.register("gold", f"{LATEST}{name}"))
                                 for name in ("dim_customers", "dim_products", "fact_sales"))
    return (lookup(fact, customers.select("customer_key", "customer_id", "country"), "customer_key")
            .join(products.select("product_key", "product_id", "category"), "product_key", "left")
            .select("order_number", "customer_id", "country", "product_id", "category", "order_date", "shipping_date",
                    "due_date", "sales_amount", "quantity", "price", "delivered_at"))


def applied_products(spark: SparkSession, source_dir: str, classified: DataFrame,
                     as_of: _dt.datetime) -> DataFrame:
    delivered = accepted_rows(classified, "prd_info")
    merged = merged_product_rows(bronze(spark, source_dir, "crm_prd_info"), delivered)
    return silver.silver_products_rows(merged, as_of)


def apply_product_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes silver product versions with the delivered versions merged in."""
    wh = Warehouse.for_source(spark, source_dir)
    with scratch_scope(spark):
        rows = applied_products(spark, source_dir, delivered_lines(spark, source_dir), run_as_of(spark, None))
        return wh.overwrite(rows, "silver", f"{LATEST}crm_prd_info")


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the versioned customer history (SCD type 2) and returns it."""
    wh = Warehouse.for_source(spark, source_dir)
    snapshot, delivered = _customer_inputs(spark, source_dir)
    return wh.overwrite(customer_history_rows(snapshot, delivered), "silver", "customer_history")


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One event per delivered insert or attribute change of a customer."""
    snapshot, delivered = _customer_inputs(spark, source_dir)
    return change_feed_rows(customer_history_rows(snapshot, delivered))


# Stable surrogate keys -------------------------------------------------------------


def key_registry_rows(existing: DataFrame | None, snapshot_keys: DataFrame,
                      delivered_keys: DataFrame, dimension: str) -> DataFrame:
    """Keeps assigned keys and numbers new natural keys after the largest one.

    ``snapshot_keys``: natural_key, rank_order columns; ``delivered_keys``:
    natural_key, first_seen. Existing assignments never change.
    """
    if existing is None:
        base = sequence_key(snapshot_keys, [F.col("__order").asc_nulls_first(),
                                            F.col("natural_key").asc_nulls_first()],
                            "surrogate_key").select(
            F.lit(dimension).alias("dimension"), "natural_key", "surrogate_key",
            F.lit(None).cast("timestamp_ntz").alias("assigned_at"))
    else:
        base = existing.where(F.col("dimension") == dimension)
    top = base.agg(F.max("surrogate_key")).first()[0] or 0
    # Natural keys that the snapshot gained since count as seen before any delivery.
    seen = delivered_keys.unionByName(snapshot_keys.select(
        "natural_key", F.lit(None).cast("timestamp_ntz").alias("first_seen")))
    new = (seen.join(base.select("natural_key"), "natural_key", "left_anti")
           .where("natural_key IS NOT NULL").groupBy("natural_key").agg(F.min("first_seen").alias("assigned_at")))
    numbered = sequence_key(new, [F.col("assigned_at").asc_nulls_first(),
                                  F.col("natural_key").asc_nulls_first()], "__n")
    added = numbered.select(F.lit(dimension).alias("dimension"), "natural_key",
                            (F.col("__n") + F.lit(top)).cast("long").alias("surrogate_key"),
                            "assigned_at")
    return base.unionByName(added)


def incremental_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product surrogate keys that stay fixed as deliveries arrive.

    Keys already in the registry (``gold/key_registry``) are kept; natural keys
    first seen in a delivery get the next numbers, in order of first delivery.
    Customers are keyed by cst_id, products by their raw product key.
    """
    wh = Warehouse.for_source(spark, source_dir)
    existing = wh.read("gold", "key_registry") if wh.exists("gold", "key_registry") else None
    classified = delivered_lines(spark, source_dir)
    cust_snapshot = silver.silver_rows(spark, source_dir, "crm_cust_info").select(
        F.col("cst_id").cast("string").alias("natural_key"), F.col("cst_id").alias("__order"))
    cust_delivered = delivered_customers(classified).select(
        F.col("cst_id").cast("string").alias("natural_key"), F.col("delivered_at").alias("first_seen"))
    prd_raw = bronze(spark, source_dir, "crm_prd_info").where(F.col("prd_key").isNotNull())
    prd_snapshot = prd_raw.groupBy(F.col("prd_key").alias("natural_key")).agg(
        F.min("prd_start_dt").alias("__order"))
    prd_delivered = accepted_rows(classified, "prd_info").where(F.col("prd_key").isNotNull()).select(
        F.col("prd_key").alias("natural_key"), F.col("delivered_at").alias("first_seen"))
    with scratch_scope(spark):
        customers = key_registry_rows(existing, cust_snapshot, cust_delivered, "customer")
        products = key_registry_rows(existing, prd_snapshot, prd_delivered, "product")
        return wh.overwrite(customers.unionByName(products), "gold", "key_registry")


# DuckDB statements of what the delivery jobs return, over ``feed_lines`` and
# the bronze tables registered under their own names.

def _type_list_sql() -> str:
    from tierforge.sources.feeds import type_codes
    whens = " ".join(
        f"WHEN '{f.name}' THEN [{', '.join(repr(c) for c in type_codes(f))}]" for f in FEEDS)
    return f"CASE feed {whens} END"


_FIELD_FAULT_SQL = """CASE
    WHEN f[i] IS NULL OR f[i] = '' THEN NULL
    WHEN t[i] = 'bigint' THEN CASE WHEN regexp_full_match(f[i], '-?[0-9]+')
                                     AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL THEN NULL ELSE 'type' END
    WHEN t[i] = 'int' THEN CASE WHEN regexp_full_match(f[i], '-?[0-9]+')
                                  AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL THEN NULL ELSE 'type' END
    WHEN t[i] = 'date' THEN CASE WHEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(f[i], '%Y-%m-%d') IS NOT NULL THEN NULL ELSE 'type' END
    WHEN t[i] = 'timestamp' THEN CASE
        WHEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(f[i], '%Y-%m-%d') IS NOT NULL THEN NULL
        WHEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(f[i], '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN NULL
        ELSE 'type' END
    ELSE CASE WHEN length(f[i]) <= 50 THEN NULL ELSE 'too_long' END END"""

CLASSIFIED_LINES_SQL = f"""
SELECT line_id, delivered_at, file_path, feed, line_no, line, text, f,
       CASE WHEN len(f) <> len(t) THEN 'field_count'
            ELSE list_filter(list_transform(range(1, len(t) + 1), lambda i: {_FIELD_FAULT_SQL}),
                             lambda x: x IS NOT NULL)[1] END AS reason
FROM (
  SELECT *, string_split(text, ',') AS f, {_type_list_sql()} AS t
  FROM (
    SELECT line_id, delivered_at, file_path, line_no, line,
           regexp_extract(file_path, '([^/]+)_[0-9]+\\.csv$', 1) AS feed,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM feed_lines)
  WHERE line_no <> 1 AND text <> ''
    AND feed IN ({', '.join(repr(f.name) for f in FEEDS)}))
"""

FEED_LINE_STATUS_SQL = f"""
SELECT line_id, file_path, feed, line_no,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status
FROM ({CLASSIFIED_LINES_SQL})
"""

FEED_REJECT_LINES_SQL = f"""
SELECT line_id, delivered_at, file_path, line_no, line, reason
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

# Bad lines split anew with double quotes around fields; ``joined`` differs from the line if a quote is not closed.
_QUOTED_LINES_SQL = """
SELECT * EXCLUDE (f), list_transform(found, lambda x: CASE WHEN starts_with(x, ',"')
         THEN replace(substr(x, 3, length(x) - 3), '""', '"') ELSE substr(x, 2) END) AS f
FROM (SELECT *, regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",][^,]*|)') AS found FROM ({bad}))
WHERE array_to_string(found, '') = ',' || text
"""

RECOVER_REJECTED_LINES_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
r AS (
  SELECT *, 'refused_file' AS cause FROM c
  WHERE reason IS NULL AND file_path IN (SELECT file_path FROM c WHERE reason IS NOT NULL GROUP BY file_path
                                         HAVING count(*) > {MAX_BAD_LINES})
  UNION ALL BY NAME
  SELECT *, 'quoted_field' AS cause FROM (
    SELECT *, {_type_list_sql()} AS t FROM ({_QUOTED_LINES_SQL.format(bad="SELECT * FROM c WHERE reason IS NOT NULL")}))
  WHERE len(f) = len(t) AND len(list_filter(list_transform(range(1, len(t) + 1), lambda i: {_FIELD_FAULT_SQL}),
                                            lambda x: x IS NOT NULL)) = 0)
SELECT line_id, delivered_at, file_path, feed, cause, list_transform(f, lambda x: nullif(x, '')) AS field_values FROM r
"""

_FEED_ORDER_SQL = "CASE feed " + " ".join(
    f"WHEN '{f.name}' THEN {i}" for i, f in enumerate(FEEDS)) + " END"

LOAD_BRONZE_FEEDS_SQL = f"""
SELECT file_path, feed, delivered_at,
       CAST(CASE WHEN status = 'LOADED' THEN ok_lines ELSE 0 END AS BIGINT) AS rows_loaded,
       CAST(CASE WHEN status = 'SKIPPED' THEN NULL ELSE bad_lines END AS BIGINT) AS rows_rejected,
       status
FROM (
  SELECT *, CASE WHEN coalesce(max(CAST(bad_lines > {MAX_BAD_LINES} AS INTEGER)) OVER (
                   ORDER BY delivered_at, {_FEED_ORDER_SQL}, file_path
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 THEN 'SKIPPED'
                 WHEN bad_lines > {MAX_BAD_LINES} THEN 'FAILED' ELSE 'LOADED' END AS status
  FROM (
    SELECT file_path, feed, delivered_at,
           count(*) FILTER (WHERE reason IS NULL) AS ok_lines,
           count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
    FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_path, feed, delivered_at))
"""

RESENT_DELIVERY_LINES_SQL = f"""
SELECT line_id, file_path, feed, first_line_id FROM (
  SELECT *, first_value(line_id) OVER (PARTITION BY feed, text ORDER BY delivered_at, line_id)
              AS first_line_id
  FROM ({CLASSIFIED_LINES_SQL}))
WHERE line_id <> first_line_id
"""

# Ok lines of files with at most the allowed number of bad lines.
ACCEPTED_LINES_SQL = f"""
SELECT c.* FROM ({CLASSIFIED_LINES_SQL}) c
WHERE c.reason IS NULL AND c.file_path IN (
  SELECT file_path FROM ({CLASSIFIED_LINES_SQL})
  GROUP BY file_path HAVING count(*) FILTER (WHERE reason IS NOT NULL) <= {MAX_BAD_LINES})
"""

_TYPED_SALES_SQL = f"""
SELECT line_id, delivered_at, file_path, line_no,
       nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
       CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
       CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
       CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
       CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
       CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
       CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
       CAST(nullif(f[9], '') AS INTEGER) AS sls_price
FROM (
  SELECT * FROM ({ACCEPTED_LINES_SQL}) WHERE feed = 'sales_details'
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY delivered_at, line_id) = 1)
"""

STREAM_SALES_APPEND_SQL = silver.sales_cleansed_sql(f"({_TYPED_SALES_SQL})",
                                                    keep="line_id, delivered_at,")

LATE_DELIVERED_SALES_SQL = f"""
SELECT line_id, delivered_at, sls_ord_num, sls_order_dt,
       CAST(date_diff('day', sls_order_dt, CAST(delivered_at AS DATE)) AS INTEGER) AS days_late
FROM ({STREAM_SALES_APPEND_SQL})
WHERE sls_order_dt IS NOT NULL AND date_diff('day', sls_order_dt, CAST(delivered_at AS DATE)) > {LATE_DAYS}
"""

_TYPED_CUSTOMERS_SQL = f"""
SELECT line_id, delivered_at, file_path, line_no,
       CAST(nullif(f[1], '') AS BIGINT) AS cst_id, nullif(f[2], '') AS cst_key,
       nullif(f[3], '') AS cst_firstname, nullif(f[4], '') AS cst_lastname,
       nullif(f[5], '') AS cst_marital_status, nullif(f[6], '') AS cst_gndr,
       CAST(nullif(f[7], '') AS DATE) AS cst_create_date
FROM ({ACCEPTED_LINES_SQL}) WHERE feed = 'cust_info'
"""

DELIVERED_CUSTOMERS_SQL = silver.customers_cleansed_sql(
    f"({_TYPED_CUSTOMERS_SQL}) WHERE cst_id IS NOT NULL", keep="delivered_at, file_path, line_no,")

APPLY_DELIVERIES_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date, delivered_at AS last_delivery
FROM (
  SELECT * FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
           cst_create_date, CAST(NULL AS TIMESTAMP) AS delivered_at, CAST(NULL AS VARCHAR) AS file_path,
           CAST(NULL AS INTEGER) AS line_no
    FROM ({silver.SILVER_CUSTOMERS_SQL})
    UNION ALL
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
           cst_create_date, delivered_at, file_path, line_no
    FROM ({DELIVERED_CUSTOMERS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY delivered_at DESC NULLS LAST,
                             file_path DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH states AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         CAST(NULL AS TIMESTAMP) AS valid_from
  FROM ({silver.SILVER_CUSTOMERS_SQL})
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         delivered_at AS valid_from
  FROM ({DELIVERED_CUSTOMERS_SQL})
  QUALIFY row_number() OVER (PARTITION BY cst_id, delivered_at
                             ORDER BY file_path DESC, line_no DESC) = 1),
flagged AS (
  SELECT *, row_number() OVER w = 1
            OR cst_key IS DISTINCT FROM lag(cst_key) OVER w
            OR cst_firstname IS DISTINCT FROM lag(cst_firstname) OVER w
            OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER w
            OR cst_marital_status IS DISTINCT FROM lag(cst_marital_status) OVER w
            OR cst_gndr IS DISTINCT FROM lag(cst_gndr) OVER w AS opens
  FROM states
  WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from ASC NULLS FIRST))
SELECT cst_id,
       CAST(row_number() OVER (PARTITION BY cst_id ORDER BY valid_from ASC NULLS FIRST) AS INTEGER)
         AS version,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, valid_from,
       lead(valid_from) OVER (PARTITION BY cst_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY cst_id ORDER BY valid_from ASC NULLS FIRST) IS NULL
         AS is_current
FROM flagged WHERE opens
"""

CUSTOMER_CHANGE_FEED_SQL = f"""
SELECT cst_id, valid_from AS changed_at,
       CASE WHEN version = 1 THEN 'insert' ELSE 'update' END AS change_type
FROM ({CUSTOMER_HISTORY_SCD2_SQL}) WHERE valid_from IS NOT NULL
"""

_TYPED_PRODUCTS_SQL = f"""
SELECT delivered_at, file_path, line_no,
       CAST(nullif(f[1], '') AS BIGINT) AS prd_id, nullif(f[2], '') AS prd_key,
       nullif(f[3], '') AS prd_nm, CAST(nullif(f[4], '') AS INTEGER) AS prd_cost,
       nullif(f[5], '') AS prd_line, CAST(nullif(f[6], '') AS TIMESTAMP) AS prd_start_dt,
       CAST(nullif(f[7], '') AS TIMESTAMP) AS prd_end_dt
FROM ({ACCEPTED_LINES_SQL}) WHERE feed = 'prd_info'
"""

_PRODUCT_COLS = "prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt"

MERGED_PRODUCTS_SQL = f"""
SELECT {_PRODUCT_COLS} FROM crm_prd_info
WHERE prd_id IS NULL OR prd_id NOT IN (SELECT prd_id FROM ({_TYPED_PRODUCTS_SQL})
                                       WHERE prd_id IS NOT NULL)
UNION ALL
SELECT {_PRODUCT_COLS} FROM ({_TYPED_PRODUCTS_SQL}) WHERE prd_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY delivered_at DESC, line_no DESC,
                           file_path DESC) = 1
UNION ALL
SELECT {_PRODUCT_COLS} FROM ({_TYPED_PRODUCTS_SQL}) WHERE prd_id IS NULL
"""

APPLY_PRODUCT_DELIVERIES_SQL = silver.silver_products_sql(f"({MERGED_PRODUCTS_SQL})")

SALES_WITH_DELIVERIES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, 'snapshot' AS source, CAST(NULL AS TIMESTAMP) AS delivered_at
FROM ({silver.SILVER_SALES_SQL})
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, 'delivery', delivered_at
FROM ({STREAM_SALES_APPEND_SQL})
"""

def _typed_lines_sql(table: str) -> str:
    """Accepted lines of one feed with the bronze columns and line_id, delivered_at and file_path."""
    columns = ", ".join(f"CAST(nullif(f[{i}], '') AS {f.dataType.simpleString().replace('_ntz', '')}) AS {f.name}"
                        for i, f in enumerate(BRONZE[table], 1))
    return (f"SELECT line_id, delivered_at, file_path, {columns} FROM ({ACCEPTED_LINES_SQL})"
            f" WHERE feed = '{FEED_BY_TABLE[table].name}'")


_LINE_SQL = "line_id, delivered_at, file_path,"

DELIVERED_ERP_ROWS_SQL = f"""
SELECT {_LINE_SQL} 'erp_cust_az12' AS table_name, cid AS id, bdate, gen, NULL AS cntry, NULL AS cat, NULL AS subcat,
       NULL AS maintenance
FROM ({silver.demographics_cleansed_sql(f"({_typed_lines_sql('erp_cust_az12')})", _LINE_SQL)})
UNION ALL
SELECT {_LINE_SQL} 'erp_loc_a101', cid, NULL, NULL, cntry, NULL, NULL, NULL
FROM ({silver.locations_cleansed_sql(f"({_typed_lines_sql('erp_loc_a101')})", _LINE_SQL)})
UNION ALL
SELECT {_LINE_SQL} 'erp_px_cat_g1v2', id, NULL, NULL, NULL, cat, subcat, maintenance
FROM ({_typed_lines_sql('erp_px_cat_g1v2')})
"""

_LATEST_CTES = gold.star_ctes(
    APPLY_DELIVERIES_SQL, APPLY_PRODUCT_DELIVERIES_SQL, SALES_WITH_DELIVERIES_SQL,
    f"SELECT cid, bdate, gen FROM ({silver.SILVER_DEMOGRAPHICS_SQL})"
    f" UNION ALL SELECT id, bdate, gen FROM ({DELIVERED_ERP_ROWS_SQL}) WHERE table_name = 'erp_cust_az12'",
    f"SELECT cid, cntry FROM ({silver.SILVER_LOCATIONS_SQL})"
    f" UNION ALL SELECT id, cntry FROM ({DELIVERED_ERP_ROWS_SQL}) WHERE table_name = 'erp_loc_a101'",
    f"SELECT id, cat, subcat, maintenance FROM ({silver.SILVER_CATEGORIES_SQL})"
    f" UNION ALL SELECT id, cat, subcat, maintenance FROM ({DELIVERED_ERP_ROWS_SQL}) WHERE table_name = 'erp_px_cat_g1v2'")

STAR_WITH_DELIVERIES_SQL = f"""WITH {_LATEST_CTES}
SELECT f.sls_ord_num AS order_number, c.customer_id, c.country, p.product_id, p.category, f.sls_order_dt AS order_date,
       f.sls_ship_dt AS shipping_date, f.sls_due_dt AS due_date, f.sls_sales AS sales_amount, f.sls_quantity AS quantity,
       f.sls_price AS price, f.delivered_at
FROM fl f LEFT JOIN dc c ON c.customer_key = f.customer_key LEFT JOIN dp p ON p.product_key = f.product_key
"""

REFRESH_FROM_DELIVERED_FILES_SQL = f"""
WITH {', '.join(f'{table} AS ({_typed_lines_sql(table)})' for table in BRONZE_TABLES)}
SELECT * FROM ({quality.FULL_REFRESH_SQL})
"""
