"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from tierforge.plans import deliveries, gold, quality, reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_dedupe_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(silver.silver_rows(spark, sf001, "crm_cust_info"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_star_has_no_cross_or_python_steps(spark, sf001):
    star = gold.star_from_source(spark, sf001)
    plans = [_plan(star.fact_sales), _plan(star.dim_customers), _plan(star.dim_products),
             _plan(reports.top_customers_rows(star.fact_sales, star.dim_customers)),
             _plan(quality.gold_results(star))]
    for plan in plans:
        for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                          "ArrowEvalPython"):
            assert forbidden not in plan


def test_single_partition_steps_only_see_aggregates(spark, sf001):
    # A global window would show as an unaggregated single-partition exchange
    # feeding a Window; the ordered keys only sum one row per partition.
    star = gold.star_from_source(spark, sf001)
    plan = _plan(star.dim_customers)
    for block in plan.split("Exchange SinglePartition")[1:]:
        head = block.split("+-", 2)[1] if "+-" in block else block
        assert "HashAggregate" in head or "Aggregate" in head


def test_header_filter_reaches_the_scan(spark, sf001):
    plan = _plan(deliveries.feed_line_status(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), IsNotNull(line), Not(EqualTo(line_no,1))" in plan


def test_reports_pre_aggregate_before_joining(spark, sf001):
    # The fact is aggregated per product key below the join with the dimension,
    # and again by category above it.
    star = gold.star_from_source(spark, sf001)
    report = reports.category_performance_rows(star.fact_sales, star.dim_products)
    optimized = report._jdf.queryExecution().optimizedPlan().toString()
    lines = optimized.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    assert any("Aggregate" in line for line in lines[:join_at])
    assert any("Aggregate [product_key" in line for line in lines[join_at:])
