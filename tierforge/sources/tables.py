"""Reading raw extracts and reading/writing warehouse tables.

A warehouse is a root folder with one sub-folder per layer (``bronze``,
``silver``, ``gold``, plus ``audit`` for run logs). ``register`` makes tables
queryable by name, as views in the namespaces ``bronze``, ``silver`` and ``gold``.

A table that is built as a whole gets a new version folder with every build,
and its newest finished version is the current one. Nothing is ever overwritten
or deleted, so whoever holds an older version, in this process or another, can
read it to the end. Old versions can expire by a rule of the storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierforge.config import warehouse_for_source
from tierforge.schemas import GOLD, SILVER

LAYERS = ("bronze", "silver", "gold")
_VERSION = "version-"
_SCHEMAS = {"silver": SILVER, "gold": GOLD}

# Catalog tables this process pointed at a folder, per session: (session, name) -> folder.
_REGISTERED: dict[tuple[int, str], str] = {}


def read_source(spark: SparkSession, source_dir: str, table: str,
                schema: T.StructType | None = None) -> DataFrame:
    """One raw extract table, ``<source_dir>/<table>.parquet``, optionally fitted to ``schema``."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns, in order, cast to the declared types.

    A missing column is an error (unlike ``DataFrame.to``, which fills it with NULL).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Table locations of one warehouse and the operations on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(spark, warehouse_for_source(spark, source_dir))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        """True once the table has a finished version, or finished appends."""
        return self._finished(layer, table) is not None

    def _finished(self, layer: str, table: str) -> str | None:
        folder, fs = self._hadoop_path(layer, table)
        if not fs.exists(folder):
            return None
        names = sorted((f.getPath().getName() for f in fs.listStatus(folder)
                        if f.getPath().getName().startswith(_VERSION)), reverse=True)
        for name in [*(f"{table}/{version}" for version in names), table]:
            finished, _ = self._hadoop_path(layer, f"{name}/_SUCCESS")
            if fs.exists(finished):
                return self.path(layer, name)
        return None

    def current_path(self, layer: str, table: str) -> str:
        """The newest finished version, or the table's own folder if it has no versions."""
        return self._finished(layer, table) or self.path(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        schema = _SCHEMAS.get(layer, {}).get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.current_path(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Makes ``df`` the table's current version and returns it as written."""
        path = self.path(layer, f"{table}/{_VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.mode("append").parquet(self.path(layer, table))

    def _hadoop_path(self, layer: str, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def mark_built(self, layer: str, fingerprint: str) -> None:
        """Records which inputs the layer's tables were last built from ('' while rebuilding).

        The marker is one small text file, written through the cluster file system.
        """
        path, fs = self._hadoop_path(layer, "_BUILT_FROM")
        out = fs.create(path, True)
        try:
            out.writeBytes(fingerprint)  # a hex digest: plain ASCII
        finally:
            out.close()

    def built_from(self, layer: str) -> str | None:
        path, fs = self._hadoop_path(layer, "_BUILT_FROM")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "US-ASCII")
        finally:
            stream.close()

    def is_current(self, layer: str, fingerprint: str) -> bool:
        """True when the layer was completely built from inputs with this fingerprint."""
        return bool(fingerprint) and self.built_from(layer) == fingerprint

    def create_namespaces(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")

    def register(self, layer: str, table: str) -> str:
        """Makes ``layer.table`` a view of this warehouse's current version."""
        name = f"{layer}.{table}"
        location = self.current_path(layer, table)
        key = (id(self.spark), name)
        if _REGISTERED.get(key) == location and self.spark.catalog.tableExists(name):
            return name
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        drop_external_table(self.spark, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
        _REGISTERED[key] = location
        return name

    def register_query(self, layer: str, table: str, query: str) -> str:
        """Makes ``layer.table`` a view of a SQL query."""
        name = f"{layer}.{table}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        drop_external_table(self.spark, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        _REGISTERED.pop((id(self.spark), name), None)
        return name


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drops the catalog's external table called ``name``, if any (never the data files)."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "EXTERNAL":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    elif kind != "VIEW":
        raise ValueError(f"{name} is a {kind} table; refusing to replace it")


def source_fingerprint(spark: SparkSession, source_dir: str, tables: list[str],
                       extra: str = "") -> str:
    """Digest of the files behind the given extract tables (path, size, modification time).

    Tables built from an extract record it, so a later job can tell whether
    they are current without reading any data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = [extra]
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|"
                           f"{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()
