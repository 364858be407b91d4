"""Orphan detection and lookups in tables that grow with the data.

Other joins are plain equi-joins: adaptive execution splits a key that holds a large
share of the rows, and broadcasts a side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "__part"
_PARTS = 8  # tasks that share the rows of one key


def orphans(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column) -> DataFrame:
    """Child rows whose key matches no parent row; NULL keys are orphans."""
    return child.join(parent, child_key == parent_key, "left_anti")


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with a table that is too large to send to every task.

    The planner would judge the table by its compressed files and could broadcast one
    that is many times larger in memory, so the join is always a shuffled one. The rows of a
    key are dealt over several tasks by a hash of the whole row, with a copy of the
    table's rows for each, so a key with a large share of the rows does not
    meet in one task.
    """
    dealt = rows.withColumn(_PART, F.pmod(F.xxhash64(*rows.columns), F.lit(_PARTS)))
    copies = table.withColumn(_PART, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long"))))
    return dealt.join(copies.hint("merge"), [key, _PART], "left").drop(_PART)
