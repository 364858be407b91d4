"""Spark settings the warehouse jobs are designed around, and a session builder.

The jobs leave join strategies and partition counts to the planner and to
adaptive query execution; these settings make sure it is on and can split
skewed join partitions and coalesce small shuffle partitions at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Re-plan at stage boundaries from real sizes: coalesce small shuffle
    # partitions, split skewed join partitions, switch joins to broadcast when
    # a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits that fit comfortably in an executor core's memory.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Dates and times are zone-less in this warehouse; keep session maths in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(app_name: str = "tierforge", master: str | None = None,
                  settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_SETTINGS`` plus ``settings`` (which win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
