"""Exact top-k search by inner product, with bounds from coarse to fine segment statistics.

Vectors are cut into segments, each described by its mean and its deviation.
Over a segment of length ``l``, two vectors are at least
``l * ((mean - mean')^2 + (deviation - deviation')^2)`` apart (squared), so the
statistics give a lower bound of their distance. As the inner product is
``(|q|^2 + |x|^2 - distance^2) / 2``, a lower bound of the distance is an upper
bound of the score: the inner product of the scaled statistics. Pairs whose
bound cannot reach the best ``k`` found so far drop out after few segments, the
next after more; the rest are computed exactly. Rows stay or drop out for a whole
group of queries, which keeps every step a product of matrices.

Queries and rows are dealt into blocks of bounded size, and every query block meets
every row block in a group of its own, which returns ``k`` rows per query. So the memory
of a task does not depend on the number of vectors. Nothing is broadcast. Components
are rounded down to integers after scaling, so scores are exact and ties are real;
they go to the smaller id.

Vectors that are NULL or hold a NULL or non-finite component take no part.
Shorter vectors count as ending in zeros. Rows with the query's own id are no
candidates, and a repeated id is returned once for each of its rows. If a query's
id is on several rows, equal vectors are one query, and each different vector is a
query of its own with its own ``k`` results and ranks from 1 under that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENTS = (8, 32)
QUERY_BLOCK, ROW_BLOCK = 1 << 13, 1 << 14
AT_ONCE, ROWS_AT_ONCE = 128, 1 << 13  # queries and rows of a group whose bounds are held at once
SCALE = 256


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound the inner product."""
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    columns = [f(part, axis=1) * np.sqrt(part.shape[1]) for part in parts if part.shape[1] for f in (np.mean, np.std)]
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 1))


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and rows, and scores, of the best ``k`` rows of each query."""
    levels = [(statistics(queries, n), statistics(rows, n)) for n in SEGMENTS]
    largest = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    slack = 1e-9 * largest + 1e-6
    if largest >= 2 ** 53:  # floating point would round the scores
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    found = []
    for at in range(0, len(queries), AT_ONCE):
        some, ids = queries[at:at + AT_ONCE], query_ids[at:at + AT_ONCE]
        least = np.full(len(some), -np.inf)  # what a row must score to be among the best of a query
        query = row = score = np.zeros(0, np.int64)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            left = np.arange(start, min(start + ROWS_AT_ONCE, len(rows)))  # rows that may still be among the best of a query
            for of_queries, of_rows in levels:
                bound = of_queries[at:at + AT_ONCE] @ of_rows[left].T
                bound[ids[:, None] == row_ids[left]] = -np.inf
                if start == 0 and len(left) > k:
                    first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                    exact = np.einsum("qd,qkd->qk", some, rows[left[first]]).astype(float)
                    exact[np.isneginf(np.take_along_axis(bound, first, axis=1))] = -np.inf
                    least = np.maximum(least, exact.min(axis=1) - slack)
                left = left[(bound >= least[:, None]).any(axis=0)]
            scores = some @ rows[left].T
            new_query, new_row = np.nonzero((scores >= least[:, None]) & (ids[:, None] != row_ids[left]))
            score = np.concatenate([score, scores[new_query, new_row].astype(np.int64)])
            query, row = np.concatenate([query, new_query]), np.concatenate([row, left[new_row]])
            order = np.lexsort((row_ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == k - 1
            least[query[last]] = np.maximum(least[query[last]], score[last] - slack)
            query, row, score = query[place < k], row[place < k], score[place < k]
        found.append((at + query, row, score))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = vectors["parts"].combine_chunks()
    size = np.diff(parts.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(size, default=0)))
    matrix[np.arange(matrix.shape[1]) < size[:, None]] = parts.flatten().to_numpy()
    return vectors["id"].to_numpy(), matrix


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best other rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    """
    whole = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    vectors = vectors.where(F.col("vec_id").isNotNull() & whole)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("parts")
    rows = vectors.select(F.col("vec_id").alias("id"), parts)
    asked = vectors.where(is_query).select(F.col("vec_id").alias("id"), parts).distinct().withColumn("vector", F.xxhash64("parts"))
    n_rows, n_asked = rows.count() // ROW_BLOCK + 1, asked.count() // QUERY_BLOCK + 1

    def dealt(held: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every group that its block takes part in."""
        block = F.pmod(F.xxhash64("id", F.lit(n_own)), F.lit(n_own)).cast("int").alias(own)  # both sides need equal types
        return (held.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
                .repartition(n_rows * n_asked, "row_block", "query_block").groupBy("row_block", "query_block"))

    def run(queries: pa.Table, held: pa.Table) -> pa.Table:
        (ids, matrix), (row_ids, row_matrix) = _matrix(queries), _matrix(held)
        width = max(matrix.shape[1], row_matrix.shape[1])
        matrix, row_matrix = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, row_matrix))
        if not len(ids):
            return found_schema.empty_table()
        query, row, score = best_rows(matrix, ids, row_matrix, row_ids, k)
        return pa.table([ids[query], queries["vector"].to_numpy()[query], row_ids[row], score], schema=found_schema)

    found_schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vector", "vec_id", "score")])
    found = dealt(asked, "query_block", n_asked, "row_block", n_rows).cogroup(
        dealt(rows, "row_block", n_rows, "query_block", n_asked)).applyInArrow(
        run, "query_id long, vector long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
