"""Helpers shared by the warehouse plans."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import as_of as _configured_as_of
from tierforge.schemas import BRONZE
from tierforge.sources.tables import read_source


def ts_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_as_of(spark: SparkSession, as_of: _dt.datetime | None) -> _dt.datetime:
    return as_of if as_of is not None else _configured_as_of(spark)


def bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw extract table fitted to its declared bronze layout."""
    return read_source(spark, source_dir, table, BRONZE[table])


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


R = TypeVar("R")


def run_concurrently(jobs: dict[str, Callable[[], R]]) -> dict[str, R]:
    """Runs independent Spark actions from a few driver threads and returns their results.

    Spark schedules jobs submitted from several threads side by side, so
    independent table writes share the cluster instead of queueing. The first
    error is raised after every job has finished. The jobs run in the caller's
    context, so scratch data they write belongs to the caller's scope.
    """
    from concurrent.futures import ThreadPoolExecutor
    from contextvars import copy_context

    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(len(jobs), 6)) as pool:
        futures = {name: pool.submit(copy_context().run, job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
