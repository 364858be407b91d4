"""The prefix trie of conversations: which starts they share, and what sharing them saves.

A node is a distinct sequence of first turns (role and text). A conversation's path
is a digest of each of its turns in a row, so in the order of paths the
conversations below a node are neighbours. Conversations are range-partitioned and
sorted by path and id; each shard finishes the nodes that lie within it alone.

Only nodes on a path where two shards meet lie in several. These form the skeleton,
the trie of the splitter paths: the depth to which each shard shares its first path with
the shard before is sent to all tasks. Shards return partial aggregates for skeleton nodes,
which are reduced per node and then added up along the skeleton. A start that a third of
all conversations share, or a conversation that is repeated as often, is thus spread over shards.

Turns are ordered by ``turn``, NULL first, and equal ones by digest. A NULL role or text counts
as empty, and rows without ``conv_id`` are left out. A conversation's path takes 16 bytes a turn
in one row. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.config import checkpoint_dir
from tierforge.operators.ordering import materialize

WIDTH = 16  # bytes of a turn's digest
SHARD_TURNS = 1 << 18
IDS_AT_ONCE = 1 << 13  # ids of a skeleton node that are passed on in one row

NODE = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long",
        "saved_tokens": "long", "ends_sha256": "string"}
# Besides nodes, shards return their shares of skeleton nodes (with ``start``) and the ids that end at
# these (with ``piece``). A skeleton node is known by the shard in which it starts and its depth.
PART = NODE | {"chars": "long", "start": "int", "parent_start": "int", "shard": "int", "piece": "int", "ends": "string"}


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(one), len(other)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        same = one[low * WIDTH:middle * WIDTH] == other[low * WIDTH:middle * WIDTH]
        low, high = (middle, high) if same else (low, middle - 1)
    return low


class Skeleton:
    """Where shards meet. Of the shards with rows: the depth shared with the shard before (-1 for the
    first), and the depth that all rows of the shard share."""

    def __init__(self, edges: list[tuple[int, bytes, bytes]]):
        edges = sorted(edges)
        self.place = {shard: k for k, (shard, _, _) in enumerate(edges)}
        self.before = [-1] + [shared_turns(one[2], two[1]) for one, two in zip(edges, edges[1:])] + [-1]
        self.within = [shared_turns(first, last) for _, first, last in edges]

    def starts(self, k: int) -> list[int]:
        """For each depth that shard ``k`` shares with the shard before, the shard where that node starts."""
        depth, found = self.before[k], [0] * (self.before[k] + 1)
        while depth >= 0:
            k -= 1
            further = min(depth, self.within[k], self.before[k])
            found[further + 1:depth + 1] = [k] * (depth - further)
            depth = further
        return found


class Node:
    __slots__ = ("parent", "depth", "chars", "start", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "digest")

    def __init__(self, parent: Node | None, chars: int, start: int | None):
        self.parent, self.chars, self.start = parent, chars, start
        self.depth = parent.depth + 1 if parent else 0
        self.conv_id, self.ends, self.digest = None, [], None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def finish(self) -> None:
        """Adds the node to its parent; a skeleton node without what depends on all of its members."""
        ids = [*self.ends[:1], *([] if self.conv_id is None else [self.conv_id])]
        self.conv_id = min(ids)
        self.n_convs += len(self.ends)
        if self.start is None:
            self.digest, self.ends = hashlib.sha256(",".join(map(str, self.ends)).encode()).hexdigest(), []
            self.n_leaves += not self.n_children
            self.saved += (self.n_convs - 1) * self.chars
        above = self.parent
        if above:
            above.n_convs += self.n_convs
            above.n_leaves += self.n_leaves
            above.saved += self.saved
            above.conv_id = self.conv_id if above.conv_id is None else min(above.conv_id, self.conv_id)


def shard_nodes(rows: Iterable[tuple[bytes, list[int], int]], skeleton: Skeleton, k: int) -> list[Node]:
    """All nodes of the sorted rows of a shard; a row is a path, the characters of each turn and an id."""
    starts = skeleton.starts(k)
    nodes: list[Node] = []
    current: list[Node] = []  # the nodes on the path of the last row
    path = b""
    for turns, chars, conv_id in rows:
        known = 0 if nodes else len(starts)
        shared = shared_turns(path, turns) + 1 if nodes else 0
        while len(current) > shared:
            current.pop().finish()
        for depth in range(shared, len(turns) // WIDTH + 1):
            above = current[-1] if current else None
            node = Node(above, chars[depth - 1] if depth else 0, starts[depth] if depth < known else None)
            if above and depth >= known:
                above.n_children += 1
            nodes.append(node)
            current.append(node)
        current[-1].ends.append(conv_id)
        path = turns
    for node in current[:skeleton.before[k + 1] + 1]:
        node.start = k if node.start is None else node.start
    while current:
        current.pop().finish()
    return nodes


def _parts(nodes: list[Node], shard: int) -> Iterator[tuple]:
    """The rows of ``PART`` for the nodes of a shard."""
    for node in nodes:
        above = node.parent
        above_start = above.start if above else None
        above_id = above.conv_id if above and above_start is None else None
        yield (node.conv_id, node.depth, above_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.digest,
               node.chars, node.start, above_start, shard, None, None)
        for at in range(0, len(node.ends), IDS_AT_ONCE):
            ids = ",".join(map(str, node.ends[at:at + IDS_AT_ONCE]))
            yield (None, node.depth, None, None, None, None, None, None, None, node.start, None, shard, at, ids)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its path and the characters of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    ordered = F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))))
    found = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("turns"))
    return (conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(found, "conv_id", "left")
            .select("conv_id", F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                    F.coalesce("turns.chars", F.array().cast("array<int>")).alias("chars")))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a shard."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column("path")[0].as_py() if first is None else first
            last = batch.column("path")[-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "first": [first], "last": [last]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids that end at each skeleton node, which come in order, node after node."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"start": pa.array([node[0]], pa.int32()), "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for start, depth, ends in zip(*(batch.column(name).to_pylist() for name in ("start", "depth", "ends"))):
            if (start, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (start, depth), hashlib.sha256()
            digest.update(ends.encode())
    if node:
        yield row()


def _skeleton_nodes(shares: DataFrame) -> list[dict]:
    """The skeleton's nodes, from the shards' shares: at most one for each shard and depth that it shares with the next."""
    total = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    rows = shares.groupBy("start", "depth").agg(*total, F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
                                                F.max("parent_start").alias("parent_start")).collect()
    nodes = {(row["start"], row["depth"]): row.asDict() for row in rows}
    # Shards added up all but the skeleton nodes' own leaves and savings, which take the totals.
    late = {key: [int(not node["n_children"]), (node["n_convs"] - 1) * node["chars"]] for key, node in nodes.items()}
    for key in sorted(nodes, key=lambda key: -key[1]):
        node = nodes[key]
        node["n_leaves"] += late[key][0]
        node["saved_tokens"] += late[key][1]
        above = node["parent_start"], node["depth"] - 1
        node["parent_conv_id"] = nodes[above]["conv_id"] if node["depth"] else None
        if node["depth"]:
            late[above] = [one + other for one, other in zip(late[above], late[key])]
    return list(nodes.values())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the trie, from the root without turns at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` has the ids of all
    conversations, if some have no turns; these count for the root. A node is named by its smallest conversation, ``conv_id``, and its
    ``depth``; the root has no ``parent_conv_id``. ``n_convs`` conversations start with the node's turns.
    ``n_leaves`` and ``saved_tokens`` cover its subtree: the nodes without children, and the
    characters of last turns that need not be processed again for a further conversation.
    ``ends_sha256`` is the digest of the rising ids that end at the node, comma-joined.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    turns = turns.where("conv_id IS NOT NULL")
    shards = max(spark.sparkContext.defaultParallelism, turns.count() // shard_turns + 1)
    order = ("path", "conv_id")
    paths = (_paths(turns, turns if conversations is None else conversations)
             .repartitionByRange(shards, *order).sortWithinPartitions(*order).checkpoint())
    skeleton = Skeleton([tuple(row) for row in paths.mapInArrow(_edges, "shard int, first binary, last binary").collect()])
    schema = ", ".join(f"{name} {kind}" for name, kind in PART.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = skeleton.place.get(TaskContext.get().partitionId())
        if k is None:
            return
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("path", "chars", "conv_id"))))
        parts = _parts(shard_nodes(rows, skeleton, k), k)
        types = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]) for name, kind in PART.items()])
        while some := list(islice(parts, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), types)], schema=types)

    parts = materialize(paths.mapInArrow(run, schema))
    split = _skeleton_nodes(parts.where("start IS NOT NULL AND piece IS NULL"))
    nodes = spark.createDataFrame([tuple(node[name] for name in ("start", *list(NODE)[:-1])) for node in split],
                                  "start int, " + ", ".join(f"{name} {kind}" for name, kind in list(NODE.items())[:-1]))
    ends = (parts.where("piece IS NOT NULL").select("start", "depth", "shard", "piece", "ends").repartition("start", "depth")
            .sortWithinPartitions("start", "depth", "shard", "piece").mapInArrow(_digests, "start int, depth long, ends_sha256 string"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    nodes = nodes.join(ends, ["start", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    above = nodes.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    whole = (parts.where("start IS NULL").join(F.broadcast(above), ["parent_start", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return whole.select(*NODE).unionByName(nodes.select(*NODE))
