"""Keep the newest row per key, and list the rows that lose.

``latest_per_key`` is a ``row_number() == 1`` window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task forwards at
most one row per key: a key holding a third of the table costs no more than
any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
_N = "__n"
_KEPT = "__kept"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order``. ``order`` should be total."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def superseded_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row with a non-NULL key other than the single kept one per key.

    Exact repeats of the kept row are returned as many times as they repeat,
    less the one kept. Rows are first counted per distinct value (map-side
    combined), then matched to the kept row, so no key is ever gathered into
    one task however often it repeats.
    """
    cols = df.columns
    present = df.where(_all_not_null(keys))
    kept = latest_per_key(present, keys, order)
    counted = present.groupBy(*cols).agg(F.count(F.lit(1)).alias(_N))
    kept_marked = kept.select(*[F.col(c).alias(f"__k_{c}") for c in cols]).withColumn(_KEPT, F.lit(1))
    cond = [counted[c].eqNullSafe(kept_marked[f"__k_{c}"]) for c in cols]
    joined = counted.join(kept_marked, cond, "left")
    losers = F.col(_N) - F.coalesce(F.col(_KEPT), F.lit(0)).cast("long")
    return (joined.where(losers > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), losers)))
            .select(*cols))


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
