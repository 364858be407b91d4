"""Command line: run one warehouse job over an extract folder and print its result.

    python -m tierforge full_refresh /data/extract
    python -m tierforge top_customers /data/extract --rows 10
    python -m tierforge load_silver_layer /data/extract --as-of "2026-01-01 00:00:00"
"""

from __future__ import annotations

import argparse
import sys

from tierforge.config import AS_OF_CONF, WAREHOUSE_CONF
from tierforge.plans import deliveries, drilldowns, pipeline, quality, reports, silver
from tierforge.session import build_session
from tierforge.streaming import feed_stream

JOBS = {
    "load_bronze_feeds": deliveries.load_bronze_feeds,
    "load_silver_layer": pipeline.load_silver_layer,
    "load_run_audit": pipeline.load_run_audit,
    "build_gold_star": pipeline.build_gold_star,
    "publish_gold_views": pipeline.publish_gold_views,
    "full_refresh": pipeline.full_refresh,
    "check_silver_quality": pipeline.check_silver_quality,
    "check_gold_quality": pipeline.check_gold_quality,
    "quality_summary": pipeline.quality_summary,
    "apply_deliveries": deliveries.apply_deliveries,
    "customer_history_scd2": deliveries.customer_history_scd2,
    "incremental_dimension_keys": deliveries.incremental_dimension_keys,
    "stream_sales_append": feed_stream.stream_sales_append,
    "top_customers": reports.top_customers,
    "monthly_sales": reports.monthly_sales,
    "category_performance": reports.category_performance,
    "top_products": reports.top_products,
    "sales_by_country": reports.sales_by_country,
    "column_profile": pipeline.column_profile,
    "bronze_conformance": pipeline.bronze_conformance,
    "feed_reject_lines": deliveries.feed_reject_lines,
    "orphan_sales_rows": drilldowns.orphan_sales_rows,
    "check_silver_products": quality.check_silver_products,
    "silver_customers": silver.build_silver_customers,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tierforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("extract_dir", help="folder holding the extract tables as <name>.parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--as-of", help="business date, e.g. '2026-01-01 00:00:00'")
    parser.add_argument("--warehouse", help="warehouse root folder")
    args = parser.parse_args(argv)
    settings = {}
    if args.as_of:
        settings[AS_OF_CONF] = args.as_of
    if args.warehouse:
        settings[WAREHOUSE_CONF] = args.warehouse
    spark = build_session("tierforge", settings=settings)
    JOBS[args.job](spark, args.extract_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
