"""Data-quality checks as data, compiled into a few fused aggregations.

Three kinds of check exist:

- ``RowCheck``: counts rows matching a predicate (a NULL predicate is false).
- ``RepeatedKeyCheck``: counts key values that occur in more than one row
  (NULL is one value).
- ``MetricCheck``: reports an aggregate, such as a row or distinct count.

All row and metric checks of one table run in a single aggregation; each
repeated-key check is one map-side-combined group-by. Only the counts reach
the driver. ``status`` is PASS when ``observed`` is 0, otherwise the severity;
INFO checks always report INFO. A failing check never raises.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL, WARN, INFO = "FAIL", "WARN", "INFO"


@dataclass(frozen=True)
class RowCheck:
    check_id: str
    severity: str
    predicate: Column


@dataclass(frozen=True)
class RepeatedKeyCheck:
    check_id: str
    severity: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class MetricCheck:
    check_id: str
    severity: str
    metric: Column


@dataclass(frozen=True)
class ValueCheck:
    """Reports a count computed by its own small DataFrame (one row, one column)."""

    check_id: str
    severity: str
    value: DataFrame


@dataclass(frozen=True)
class RowCountCheck:
    """Reports the number of rows."""

    check_id: str
    severity: str


Check = RowCheck | RepeatedKeyCheck | MetricCheck | RowCountCheck | ValueCheck


def status(observed: Column, severity: Column) -> Column:
    return (F.when(severity == INFO, F.lit(INFO))
            .when(observed == 0, F.lit("PASS"))
            .otherwise(severity))


def _stacked(wide: DataFrame, ids: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{cid}', `{cid}`" for cid in ids)
    return wide.selectExpr(f"stack({len(ids)}, {pairs}) as (check_id, observed)")


def _count_if(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluates ``checks`` over ``df``; one result row per check, in the given order.

    Columns: check_id, table_name, severity, observed (BIGINT), status.

    The first repeated-key check carries the row checks and the row count: one
    group-by on its key counts rows and predicate hits per key (combined
    map-side), and a second, tiny aggregation adds them up. Other repeated-key
    checks get their own group-by; other metrics one plain aggregation.
    """
    order = {c.check_id: i for i, c in enumerate(checks)}
    key_checks = [c for c in checks if isinstance(c, RepeatedKeyCheck)]
    row_like = [c for c in checks if isinstance(c, (RowCheck, RowCountCheck))]
    metrics = [c for c in checks if isinstance(c, MetricCheck)]
    parts: list[DataFrame] = []
    if key_checks:
        first, rest = key_checks[0], key_checks[1:]
        rows = [c for c in row_like if isinstance(c, RowCheck)]
        per_key = df.groupBy(*first.keys).agg(
            F.count(F.lit(1)).alias("__n"),
            *[_count_if(c.predicate).alias(c.check_id) for c in rows])
        totals = [F.count_if(F.col("__n") > 1).cast("long").alias(first.check_id)]
        totals += [F.coalesce(F.sum(c.check_id), F.lit(0)).cast("long").alias(c.check_id)
                   for c in rows]
        totals += [F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias(c.check_id)
                   for c in row_like if isinstance(c, RowCountCheck)]
        parts.append(_stacked(per_key.agg(*totals),
                              [first.check_id] + [c.check_id for c in row_like]))
        row_like = []
    else:
        rest = []
    plain = row_like + metrics
    if plain:
        aggs = []
        for c in plain:
            if isinstance(c, RowCheck):
                expr = _count_if(c.predicate)
            elif isinstance(c, RowCountCheck):
                expr = F.count(F.lit(1))
            else:
                expr = c.metric
            aggs.append(expr.cast("long").alias(c.check_id))
        parts.append(_stacked(df.agg(*aggs), [c.check_id for c in plain]))
    for c in rest:
        repeated = (df.groupBy(*c.keys).agg(F.count(F.lit(1)).alias("__n"))
                    .agg(F.count_if(F.col("__n") > 1).cast("long").alias("observed")))
        parts.append(repeated.select(F.lit(c.check_id).alias("check_id"), "observed"))
    for c in checks:
        if isinstance(c, ValueCheck):
            parts.append(c.value.select(F.lit(c.check_id).alias("check_id"),
                                        F.col(c.value.columns[0]).cast("long").alias("observed")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    severity = F.create_map(*[x for c in checks for x in (F.lit(c.check_id), F.lit(c.severity))])
    rank = F.create_map(*[x for c in checks for x in (F.lit(c.check_id), F.lit(order[c.check_id]))])
    return (combined
            .select("check_id", F.lit(table_name).alias("table_name"),
                    severity[F.col("check_id")].alias("severity"),
                    F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
                    rank[F.col("check_id")].alias("__order"))
            .withColumn("status", status(F.col("observed"), F.col("severity")))
            .orderBy("__order").drop("__order"))


def unmatched_rows(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """One-value frame: rows of ``df`` whose ``key`` is NULL or absent from ``parent_keys``.

    Rows are first counted per key value (combined map-side, so a key held by
    a third of the rows arrives as one row per task); only the per-key counts
    meet the parent keys in an anti join.
    """
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    ref = parent_keys.select(F.col(parent_keys.columns[0]).alias("__r")).distinct()
    missing = per_key.join(ref, per_key["__k"] == ref["__r"], "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("observed"))


def union_results(results: Sequence[DataFrame]) -> DataFrame:
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def summarize(results: DataFrame) -> DataFrame:
    """Total of the observed counts of FAIL-status checks, and whether it is 0."""
    total = F.coalesce(F.sum(F.when(F.col("status") == FAIL, F.col("observed"))), F.lit(0)).cast("long")
    return results.agg(total.alias("total_issues")).withColumn(
        "passed", F.col("total_issues") == 0)
