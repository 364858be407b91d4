"""Gap-free ordered numbering and next-row lookups without a global window.

A window with no ``PARTITION BY`` sends every row through one task. Instead,
``sequence_key`` range-partitions on the full order, sorts each partition,
tags each row with its partition and position, and cuts lineage with a
reliable checkpoint (range bounds are sampled and could differ between two
evaluations). The partition sizes - one row per partition - are summed into
offsets and broadcast back. Every step is parallel and no task holds more than
one range partition.

``next_in_group`` builds on it: once rows carry their global position ``g``,
the next row of the same group is row ``g + 1`` when it has the same group
values, found by an equi-join on a unique key (no skew whatever the groups).

``running_totals`` adds columns up over a whole table in the same way: within
each range partition first, then over one sum per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir

_MID = "__mid"
_PID = "__pid"
_N = "__n"
_OFFSET = "__offset"
_POS_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


# The folders written in the innermost open scope of the running job. Threads that a
# job starts through ``plans.common.run_concurrently`` belong to its scope.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Deletes, on exit, the scratch folders that ``materialize`` wrote inside the scope.

    Use it around a job whose final tables are written before the scope ends;
    DataFrames still reading the scratch data must not outlive it. Other jobs of
    the same process keep their folders.
    """
    created: list[str] = []
    outer = _scope.set(created)
    try:
        yield
    finally:
        _scope.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in created:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)


def materialize(df: DataFrame) -> DataFrame:
    """Writes the rows as Parquet under the session's checkpoint folder and reads them back.

    Cuts lineage like ``checkpoint()``, in one job instead of two, on the
    shared storage the cluster names for checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tierforge-{uuid.uuid4().hex}"
    df.write.parquet(path)
    created = _scope.get()
    if created is not None:
        created.append(path)
    return spark.read.parquet(path)


def sequence_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name`` = 1..N (BIGINT) following ``order``; ``order`` should be total."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn(_MID, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(_PID, F.shiftright(F.col(_MID), _POS_BITS))
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    # One row per partition: the running sum runs over a handful of rows.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    position = F.col(_MID).bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    numbered = (tagged.join(F.broadcast(offsets), _PID)
                .withColumn(name, (F.col(_OFFSET) + position + F.lit(1)).cast("long")))
    return numbered.drop(_MID, _PID, _OFFSET)


def running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, str]) -> DataFrame:
    """Adds, for each ``name: value`` of ``totals``, the sum of ``value`` over all rows up to
    and including this one in ``order``; ``order`` should be total, values not NULL."""
    ranged = materialize(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()))
    sums = ranged.groupBy(_PID).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    # One row per partition: the running sum runs over a handful of rows.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_PID, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__before_{name}")
                                  for name in totals])
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = {name: F.sum(value).over(within) + F.col(f"__before_{name}") for name, value in totals.items()}
    return (ranged.join(F.broadcast(offsets), _PID).withColumns(added)
            .drop(_PID, *[f"__before_{name}" for name in totals]))


def next_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  value: str, name: str) -> DataFrame:
    """Adds ``name`` = ``value`` of the next row of the same group in ``order``
    (NULL for the last row). NULL group values form one group."""
    g = "__g"
    full_order = [F.col(c).asc_nulls_first() for c in group] + list(order)
    seq = sequence_key(df, full_order, g)
    following = seq.select((F.col(g) - 1).alias(g),
                           *[F.col(c).alias(f"__next_{c}") for c in group],
                           F.col(value).alias(name))
    joined = seq.join(following, g, "left")
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"__next_{c}"))
    return (joined.withColumn(name, F.when(same, F.col(name)))
            .drop(g, *[f"__next_{c}" for c in group]))
