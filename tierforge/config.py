"""Run settings: business date, warehouse root and checkpoint folder.

Everything here is read from the Spark session, so that a cluster names its
shared storage once (``spark.sql.warehouse.dir``, ``spark.checkpoint.dir``) and
every job follows it.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

# Business date of the extract. Future-date rules and the silver audit stamp
# use it, so a rerun over the same extract gives the same rows.
AS_OF_CONF = "spark.tierforge.asOf"
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Root folder of the warehouse tables; defaults to <spark.sql.warehouse.dir>/tierforge.
WAREHOUSE_CONF = "spark.tierforge.warehouseDir"

def as_of(spark: SparkSession) -> _dt.datetime:
    """The run's business date and time (``spark.tierforge.asOf``)."""
    raw = spark.conf.get(AS_OF_CONF, None)
    if not raw:
        return DEFAULT_AS_OF
    return _dt.datetime.fromisoformat(raw)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables, on the storage the session names."""
    raw = spark.conf.get(WAREHOUSE_CONF, None)
    if raw:
        return raw.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/tierforge"


def warehouse_for_source(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for one raw extract.

    Extracts kept in different folders get separate warehouses, so loading one
    never overwrites tables built from another.
    """
    path = source_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path)) or "source"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{name}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used when set. Only when nothing
    is set does this pick a folder under the warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for data between two steps of a job, on the shared checkpoint storage."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
