"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

Every text is lower-cased (A-Z) and cut into shingles of consecutive words. A
bit of the 64-bit fingerprint is 1 when it is set in more than half of the
shingles' XXH64 hashes, so texts with most shingles in common differ in few
bits. Documents link when their fingerprints differ in at most ``radius`` bits,
and groups are what links connect.

Equal fingerprints are merged first, so a large group of exact copies is one
row from there on. The distinct fingerprints are sorted by population count
and dealt into tiles. Two fingerprints differ in at least as many bits as
their population counts do, so a pair of tiles is skipped when even its nearest
counts are further apart than the radius; every other pair is compared in full
with exclusive-or and bit counts. A tile pair returns a forest of links, at most
one per fingerprint, however many pairs lie within the radius. The comparisons
still grow with the square of the number of distinct fingerprints.

A text with fewer words than a shingle is one shingle; a text without words
(NULL included) has fingerprint zero and links like any other. A row with a NULL
id gets the group of the documents that share its fingerprint, NULL if none do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir
from tierforge.llm import batches as b
from tierforge.llm.components import connected_components
from tierforge.llm.xxh64 import xxh64
from tierforge.operators.ordering import materialize, sequence_key

SHINGLE = 4
RADIUS = 4
HASH_SEED = 42
# Tiles to cut the fingerprints into, as long as a tile has a size that pays: 64 KB to 2 MB with its ids.
TILES, SMALLEST_TILE, LARGEST_TILE = 32, 1 << 12, 1 << 17
BLOCK = 256  # fingerprints of a tile compared with as many at once, to stay in the processor's cache


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text as an unsigned number."""
    data, bounds = b.utf8(texts)
    data = b.LOWER[data]
    words = b.words(data, bounds)
    size = words.end - words.start
    # The words again, each followed by one space: a shingle is then a slice.
    at = np.concatenate([[0], np.cumsum(size + 1)])
    joined = np.full(at[-1], 32, np.uint8)
    spaced = np.ones(at[-1], bool)
    spaced[at[1:] - 1] = False
    joined[spaced] = data[~b.IS_SPACE[data]]
    n_shingles = np.where(words.per_text > 0, np.maximum(words.per_text - shingle + 1, 1), 0)
    text_start = np.cumsum(words.per_text) - words.per_text
    first = np.repeat(text_start - (np.cumsum(n_shingles) - n_shingles), n_shingles) + np.arange(n_shingles.sum())
    last = np.minimum(first + shingle, np.repeat(text_start + words.per_text, n_shingles))
    hashes = xxh64(joined, at[first], at[last] - 1, HASH_SEED)
    return _majorities(hashes, n_shingles)


def _majorities(hashes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Per text, the number whose bits are set in over half of the text's hashes.

    Eight bits are counted at once, each in a byte of its own, over runs of at
    most 255 hashes.
    """
    runs = -(-per_text // 255)
    first_run = np.cumsum(runs) - runs
    ends = np.cumsum(per_text)
    run_start = np.repeat(ends - per_text - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    prints, filled = np.zeros(len(per_text), np.uint64), per_text > 0
    for low in range(8 if len(run_start) else 0):
        bits = (hashes >> np.uint64(low)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(bits, run_start).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(counts, first_run[filled], axis=0, dtype=np.int64)
        most = (2 * ones > per_text[filled, None]).astype(np.uint64)
        prints[filled] |= (most << np.arange(low, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return prints


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a BIGINT) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in b.steps(batches, "text"):
            prints = fingerprints_of(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def _ranges(prints: np.ndarray) -> np.ndarray:
    """Least and most bits set in the low and in the high half, for each block of fingerprints."""
    low = np.bitwise_count(prints.astype(np.uint32)).astype(np.int16)
    halves = np.stack([low, np.bitwise_count(prints).astype(np.int16) - low])
    starts = np.arange(0, len(prints), BLOCK)
    return np.stack([np.minimum.reduceat(halves, starts, axis=1), np.maximum.reduceat(halves, starts, axis=1)])


def forest(one: np.ndarray, two: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs within ``radius`` bits connect between ``one`` and ``two``.

    Returns positions in the two arrays put together, each with a smaller
    position that it is connected to. Blocks are skipped like tiles, by the
    population counts of both halves; for the rest the low halves are compared
    first, and the whole fingerprints where those are near.
    """
    every = np.concatenate([one, two])
    half = every.astype(np.uint32)
    root = np.arange(len(every))
    (low, high), (other_low, other_high) = _ranges(one), _ranges(two)
    gap = np.maximum(low[:, :, None] - other_high[:, None, :], other_low[:, None, :] - high[:, :, None])
    for i, j in np.argwhere(np.maximum(gap, 0).sum(axis=0) <= radius) * BLOCK:
        right = half[len(one) + j:len(one) + j + BLOCK]
        near = np.flatnonzero(np.bitwise_count(half[i:min(i + BLOCK, len(one)), None] ^ right) <= radius)
        left, right = near // len(right) + i, near % len(right) + j + len(one)
        near = np.bitwise_count(every[left] ^ every[right]) <= radius
        _union(root, left[near], right[near])
    while (root[root] != root).any():
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(every)))
    return linked, root[linked]


def _union(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Connects one[k] with two[k] for all k; ``root`` holds a smaller position of the same set, or itself."""
    while len(one):
        one, two = root[one], root[two]
        while (root[one] != one).any() or (root[two] != two).any():
            one, two = root[one], root[two]
        apart = one != two
        one, two = one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int | None = None) -> DataFrame:
    """Links ``src``, ``dst`` between nodes whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once. The links
    connect the same nodes as all pairs within the radius would. ``tile`` is the
    number of fingerprints in a tile; by default it follows their number.
    """
    counted = prints.withColumns({"ones": F.bit_count("fingerprint"),
                                  "low": F.bit_count(F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1)))})
    numbered = sequence_key(counted, [F.col(c) for c in ("ones", "low", "fingerprint")], "place")
    tile = tile or min(max(prints.count() // TILES, SMALLEST_TILE), LARGEST_TILE)
    numbered = numbered.withColumn("tile", F.expr(f"(place - 1) div {tile}"))
    # The last tile with each of the 65 population counts tells where a tile's partners end.
    last = {r["ones"]: r["last"] for r in numbered.groupBy("ones").agg(F.max("tile").alias("last")).collect()}
    if not last:
        return prints.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    reach = F.create_map(*(F.lit(x) for ones in range(65) for x in
                           (ones, max((t for o, t in last.items() if o <= ones + radius), default=0))))
    tiles = numbered.groupBy("tile").agg(
        F.max("ones").alias("most"), F.sort_array(F.collect_list(F.struct("ones", "low", "fingerprint", "node"))).alias("rows"))
    tiles = tiles.select("tile", "most", F.col("rows.fingerprint").alias("prints"), F.col("rows.node").alias("nodes"))
    n_tiles = max(last.values()) + 1
    left = tiles.select(F.explode(F.sequence("tile", reach[F.col("most")])).alias("partner"),
                        F.col("prints").alias("left_prints"), F.col("nodes").alias("left_nodes"))
    pairs = left.repartition(n_tiles, "partner").join(tiles.withColumnRenamed("tile", "partner"), "partner")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, two, nodes, more = (batch.column(c)[k].values.to_numpy(zero_copy_only=False)
                                         for c in ("left_prints", "prints", "left_nodes", "nodes"))
                linked, root = forest(one.view(np.uint64), two.view(np.uint64), radius)
                nodes = np.concatenate([nodes, more])
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root])], ["src", "dst"])

    return (pairs.select("left_prints", "prints", "left_nodes", "nodes")
            .mapInArrow(run, "src long, dst long").where("src <> dst"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document, or
    its own when nothing smaller is near.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = (prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                .checkpoint())
    groups = connected_components(near_links(distinct, radius))
    groups = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id, a NULL id being the last choice.

    Rows are told apart by a key that is written with them, so it makes no
    difference how many share an id or have none.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle, radius)
    ids = rows.select("__row", F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row").alias("order"))
    first = (ids.join(groups.select(F.col("doc_id").alias("__row"), "component_id"), "__row")
             .groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.__row").alias("__row")))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
