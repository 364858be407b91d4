"""Random order over any number of rows by a two-pass external shuffle.

The first pass scatters the rows over buckets that fit in memory, by a seeded
hash of the id and the text. The second shuffles each bucket (Fisher-Yates) and writes it.
Since the rows of each bucket are counted before, every row gets its place in
the whole order in the second pass already, and consecutive places form the
shards, whose row counts differ by at most one.

The same seed gives the same order: buckets are put in order of their ids and
texts before they are shuffled, so a task that runs again after a lost executor
writes the same rows. Copies of a text and rows that share an id, NULL included,
spread over all buckets; only rows with both in common meet in one. A NULL text
has no bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import scratch_path
from tierforge.llm import batches as b
from tierforge.operators.ordering import running_totals, scratch_scope

BUCKET_BYTES = 32 << 20
SHARDS = 8
SEED = 17


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _unused(name: str, docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes all rows in random order to ``path``, a folder ``shard=N`` for each shard, and reads them back.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0; columns of
    these names are replaced.
    """
    docs, spark = docs.drop("shard", "slot"), docs.sparkSession
    bucket, start = _unused("bucket", docs), _unused("start", docs)
    size, n_rows = docs.agg(F.coalesce(F.sum(text_bytes(F.col("text")) + 1), F.lit(0)), F.count("*")).first()
    cuts = n_rows * np.arange(shards + 1) // shards

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        number, first = (part.as_py() for part in key)
        by_id = pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy()
        order = by_id[np.random.default_rng([seed, number]).permutation(len(by_id))]
        place = first + np.arange(len(order))
        shard = np.searchsorted(cuts, place, "right") - 1
        return (rows.drop_columns([bucket, start]).take(pa.array(order))
                .append_column("slot", pa.array(place - cuts[shard]))
                .append_column("shard", pa.array(shard.astype(np.int32))))

    schema = b.with_columns(docs, {"slot": "long", "shard": "int"})
    scattered = docs.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(size // bucket_bytes + 1)))
    with scratch_scope(spark):
        rows = running_totals(scattered.groupBy(bucket).agg(F.count("*").alias("rows")), [F.col(bucket)], {"end": "rows"})
        starts = rows.select(bucket, (F.col("end") - F.col("rows")).alias(start))
        shuffled = (scattered.join(starts, bucket).select(*scattered.columns, start)
                    .groupBy(bucket, start).applyInArrow(shuffle, schema))
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the shuffle puts every document, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, scratch_path(spark, "shards")).select(
        "doc_id", (text_bytes(F.col("text")) + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
