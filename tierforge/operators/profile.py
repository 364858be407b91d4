"""Column profiles and layout conformance of whole tables.

Each table is profiled in one aggregation over all its columns, then turned
into one row per column with ``stack``. Exact distinct counts let Spark plan
one expand plus a two-level aggregation (map-side combined); approximate
distinct counts use HyperLogLog++ sketches, which merge across partitions and
need no shuffle of values at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.functions.text import max_text_length


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(wide: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    per_column = ", ".join(
        f"'{c}', " + ", ".join(f"`{m}__{c}`" for m in metrics) for c in columns)
    names = ", ".join(["column_name", *metrics])
    return wide.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(columns)}, {per_column}) as ({names})")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, row_count, null_count, distinct_count (exact, non-NULL)."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        aggs = []
        for c in cols:
            aggs += [F.count(F.lit(1)).alias(f"row_count__{c}"),
                     F.count_if(F.col(c).isNull()).cast("long").alias(f"null_count__{c}"),
                     F.count_distinct(F.col(c)).cast("long").alias(f"distinct_count__{c}")]
        wide = df.agg(*aggs)
        parts.append(_stack(wide, table, cols, ["row_count", "null_count", "distinct_count"]))
    return _union(parts)


def approx_column_distincts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """table_name, column_name, approx_distinct (DOUBLE), from HyperLogLog++ sketches."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).cast("double")
                        .alias(f"approx_distinct__{c}") for c in cols])
        parts.append(_stack(wide, table, cols, ["approx_distinct"]))
    return _union(parts)


def text_conformance(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """table_name, row_count, too_long_rows (any text longer than ``limit`` characters), status."""
    parts = []
    for table, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        too_long = (F.count_if(max_text_length(text_cols) > limit) if text_cols
                    else F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                            too_long.cast("long").alias("too_long_rows"))
                     .select(F.lit(table).alias("table_name"), "row_count", "too_long_rows"))
    out = _union(parts)
    return out.withColumn("status", F.when(F.col("too_long_rows") == 0, "PASS").otherwise("FAIL"))
