"""Vectors compressed to short codes: each part of a vector becomes the number of the nearest codebook entry.

Components are scaled and rounded down to integers, so codebooks, codes and errors are
the same on every run and on any number of machines. A codebook starts with the parts of the first
vectors by id. In each round every part goes to its nearest entry, ties to the lower number, and every
entry becomes the mean of its parts, rounded down; an entry without parts stays. Tasks
add up their parts, and only these sums, one for each component of the codebooks, reach the driver.

The nearest entry is found with a GNAT (geometric near-neighbour access tree). A node
compares with a few split points and knows, for each of them and each subtree, the range
of distances between them. Where the distance to a split point and the best so far put a subtree out of
reach, it is skipped; distances are widened by more than their rounding error first, and
what may tie is compared in integers.

Vectors that are NULL or hold a NULL or non-finite component take no part. Shorter vectors
count as ending in zeros, and zeros fill up the last part. Scaled components are limited to what
keeps squared distances within 64 bits, far over 100,000 times the scale for usual widths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import batches as b
from tierforge.operators.ordering import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
SPLITS = 4
ROUNDING = 1e-9  # share of a distance, far above the error of its square root


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each other one."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


class Tree:
    """A GNAT over the entries of a codebook. ``ids`` are the entries' numbers."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray):
        chosen = [0]  # split points: each the farthest from those before
        while len(chosen) < min(SPLITS, len(ids)):
            chosen.append(int(distances(entries, entries[chosen]).min(axis=1).argmax()))
            if chosen[-1] in chosen[:-1]:  # all others equal a split point
                chosen[-1] = next(k for k in range(len(ids)) if k not in chosen[:-1])
        self.splits, self.ids = entries[chosen], ids[chosen]
        rest = np.setdiff1d(np.arange(len(ids)), chosen)
        apart = distances(entries[rest], self.splits)
        self.below = []
        for k in range(len(chosen)):
            near = apart.argmin(axis=1) == k
            if near.any():
                reach = np.sqrt(apart[near].astype(float))
                self.below.append((reach.min(axis=0) * (1 - ROUNDING), reach.max(axis=0) * (1 + ROUNDING),
                                   Tree(entries[rest[near]], ids[rest[near]])))

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Puts the squared distance and number of a nearer entry, if any, into ``best`` and ``found`` for ``rows``."""
        apart = distances(points[rows], self.splits)
        for k, entry in enumerate(self.ids):
            nearer = (apart[:, k] < best[rows]) | ((apart[:, k] == best[rows]) & (entry < found[rows]))
            best[rows[nearer]], found[rows[nearer]] = apart[nearer, k], entry
        apart = np.sqrt(apart.astype(float))
        for least, most, tree in self.below:
            radius = np.sqrt(best[rows].astype(float))[:, None] * (1 + ROUNDING)
            within = (apart * (1 - ROUNDING) <= most + radius) & (apart * (1 + ROUNDING) + radius >= least)
            left = within.all(axis=1)
            if left.any():
                tree.search(points, rows[left], best, found)


def nearest(entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each point, and its squared distance."""
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    Tree(entries, np.arange(len(entries))).search(points, np.arange(len(points)), best, found)
    return found, best


def integers(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """The scaled components: vector, part, position in the part."""
    size = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), parts * width))
    matrix[np.arange(matrix.shape[1]) < size[:, None]] = vectors.flatten().to_numpy().astype(float)
    limit = math.isqrt((1 << 60) // matrix.shape[1]) // 2
    return np.clip(np.floor(matrix * scale), -limit, limit).astype(np.int64).reshape(len(vectors), parts, width)


def _updated(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one more round over all vectors."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, object), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = integers(batch.column("embedding"), parts, width, scale)
            for part in range(parts):
                found, _ = nearest(codebooks[part], points[:, part])
                sums = np.zeros((entries, width), np.int64)
                np.add.at(sums, found, points[:, part])
                total[part] += sums
                count[part] += np.bincount(found, minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": count[part, entry],
            "total": pa.array([[int(x) for x in row] for row in total[part, entry]], pa.list_(pa.int64()))})

    sums = vectors.select("embedding").mapInArrow(run, "part int, entry int, n long, total array<long>")
    rows = (sums.select("part", "entry", "n", F.posexplode("total")).groupBy("part", "entry", "pos")
            .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect())
    codebooks = codebooks.copy()
    for row in rows:
        codebooks[row["part"], row["entry"], row["pos"]] = int(row["total"]) // row["n"]
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The code of each vector, and the codebooks: part, entry, position in the part.

    ``vectors`` has ``vec_id`` and ``embedding``. The result has its other columns too, then ``entries``,
    the number of the nearest entry for each part, and ``error``, the squared distance to them.
    """
    finite = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    vectors = vectors.where(finite).drop("entries", "error")
    width = max(-(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts), 1)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    chunks = first.column("embedding").combine_chunks()
    codebooks = integers(chunks, parts, width, scale).transpose(1, 0, 2)
    if not len(first):
        return vectors.select("*", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error")), codebooks
    for _ in range(rounds):
        codebooks = _updated(vectors, codebooks, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = integers(batch.column("embedding"), parts, width, scale)
            found = [nearest(codebooks[part], points[:, part]) for part in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            kept = [batch.column(name) for name in batch.schema.names if name != "embedding"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(sum(error for _, error in found))],
                [*(name for name in batch.schema.names if name != "embedding"), "entries", "error"])

    schema = b.with_columns(vectors.drop("embedding"), {"entries": "array<int>", "error": "long"})
    return vectors.mapInArrow(run, schema), codebooks


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code and error of every vector, with the error of all vectors of its label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, codebooks = compress(vectors)
    codes = materialize(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
