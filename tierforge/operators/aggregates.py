"""Grouped counts, duplicates, distinct values and table row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, count_name: str = "cnt") -> DataFrame:
    """Rows per value (NULL is one value), largest first, ties by value."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first()))


def duplicates(df: DataFrame, keys: Sequence[str], count_name: str = "cnt") -> DataFrame:
    """Key values occurring in more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, compared exactly."""
    return df.select(column).distinct()


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count, as one UNION ALL."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(name).alias(name_col), F.col(count_col).cast("long"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
