"""Operators on many rows together against plain Python versions."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tierforge.config import scratch_path
from tierforge.llm import nearest, shards, simhash, tool_calls
from tierforge.llm.components import connected_components


def _groups(nodes, near):
    """The smallest member of each node's group."""
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                one, two = top(a), top(b)
                group[max(one, two)] = min(one, two)
    return {n: top(n) for n in nodes}


def test_components(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 40), (40, 60), (60, 60), (70, None), (5, 4), (5, 4), (81, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, 40: 40, 50: 40, 60: 40, 80: 80, 81: 80}


def test_near_duplicates(docs, texts, none):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    groups = _groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], groups[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = [f"{a} {b} {c} and then {b} {a} {c}" for a, b, c in
             (("river", "stone", "green"), ("boat", "wind", "wall"), ("spring", "owner", "sea"))]
    rows = [(7, texts[0]), (7, texts[1]), (3, texts[1]), *[(None, texts[2])] * 3, (None, texts[0]), (7, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, simhash.distinct_documents(docs).collect()), key=str) == sorted(
        [(7, texts[0]), (3, texts[1]), (None, texts[2])], key=str)


def test_links_across_tiles(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    near = [int(p) ^ sum(1 << int(b) for b in rng.choice(63, 3, replace=False)) for p in np.repeat(prints[:60], 3)]
    values = sorted({*map(int, prints), *near})
    rows = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    found = connected_components(simhash.near_links(rows, 4, tile=40))
    groups = _groups(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    linked = {n: g for n, g in groups.items() if list(groups.values()).count(g) > 1}
    assert {r.node: r.component for r in found.collect()} == linked


def test_shards(spark, docs, texts, none):
    written = shards.write_shards(docs, scratch_path(spark, "test"), 4, bucket_bytes=2000).collect()
    assert sorted((r.doc_id, r.text or "") for r in written) == sorted((i, t or "") for i, t in enumerate(texts))
    slots = [sorted(r.slot for r in written if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shards.write_shards(docs.repartition(5), scratch_path(spark, "test"), 4, bucket_bytes=2000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in written}
    assert shards.write_shards(none, scratch_path(spark, "test")).count() == 0


def test_rows_of_one_id_spread_over_buckets(spark):
    rows = [(None if i % 2 else 7, f"text {i}") for i in range(400)] + [(None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    written = shards.write_shards(docs, scratch_path(spark, "test"), 4, bucket_bytes=500).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in written) == sorted((str(i), str(t)) for i, t in rows)
    assert len({(r.shard, r.slot) for r in written}) == len(rows)
    # Buckets follow one another in the order, so ids that alternate cannot come from one bucket each.
    nulls = [r.doc_id is None for r in sorted(written, key=lambda r: (r.shard, r.slot))]
    assert sum(a != b for a, b in zip(nulls, nulls[1:])) > 100


def test_shards_keep_columns_of_any_name(spark):
    rows = spark.range(50).selectExpr("id AS doc_id", "'t' AS text", "id + 1 AS bucket", "id + 2 AS Start", "id + 3 AS _bucket")
    written = shards.write_shards(rows, scratch_path(spark, "test"), 3, bucket_bytes=20)
    assert written.columns == ["doc_id", "text", "bucket", "Start", "_bucket", "slot", "shard"]
    assert sorted(tuple(r)[:5] for r in written.collect()) == [(i, "t", i + 1, i + 2, i + 3) for i in range(50)]


def test_top_k(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 12)]) for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]  # ties
    odd = [(300, None), (301, [1.0, None]), (302, [math.nan] * 12), (303, [math.inf] * 12), (350, [2.0, 3.0]), (351, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()
    whole = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in table.collect()
             if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = set()
    for i, q in whole:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, x)), j) for j, x in whole if j != i)[:5]
            expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    few = nearest.top_k(table.where("vec_id IN (50, 51)"), F.col("vec_id") == 50, 5).collect()
    assert [(r.query_id, r.vec_id) for r in few] == [(50, 51)]
    assert nearest.top_k(table.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_top_k_over_many_blocks(spark, monkeypatch):
    for name, size in {"QUERY_BLOCK": 3, "ROW_BLOCK": 40, "AT_ONCE": 2, "ROWS_AT_ONCE": 7}.items():
        monkeypatch.setattr(nearest, name, size)
    vectors = np.random.default_rng(5).integers(-2, 3, (100, 4))  # many ties
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") % 10 == 0, 3)
    # A row that holds a whole block makes batches that grow with the number of blocks.
    assert "collect_list" not in found._jdf.queryExecution().toString()
    scores = 256 ** 2 * vectors @ vectors.T
    assert {tuple(r) for r in found.collect()} == {
        (i, rank, j, -score) for i in range(0, 100, 10)
        for rank, (score, j) in enumerate(sorted((-int(scores[i, j]), j) for j in range(100) if j != i)[:3], 1)}
    rows = vectors.astype(float)
    query, row, score = nearest.best_rows(rows, np.arange(100), rows, np.arange(100), 3)
    assert list(zip(query, row, score)) == [(i, j, -s) for i in range(100) for s, j in sorted(
        (-int(vectors[i] @ vectors[j]), j) for j in range(100) if j != i)[:3]]


def test_top_k_of_repeated_query_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), *[(i, [float(i), float(9 - i)]) for i in range(1, 9)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = [(r["rank"], r.vec_id) for r in nearest.top_k(table, F.col("vec_id") == 0, 5).collect()]
    assert sorted(found) == sorted([(k + 1, 8 - k) for k in range(5)] + [(k + 1, 1 + k) for k in range(5)])


def test_tool_calls(spark):
    def call(name, *used):  # made-up calls that name each other's results
        return name, "tool", json.dumps({"x": [{"$ref": u} for u in used]})

    schema = ("conv_id long, turn long, role string, text string,"
              " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    rows = [(1, 0, "assistant", None, [call("a", "b"), call("b", "c"), call("c")], None), (1, 1, "tool", "done", None, "b"),
            (2, 0, "assistant", None, [call("a", "b"), call("b", "a"), call("d", "a")], None),
            (None, 0, "user", "hello", None, None), (None, None, "tool", "lost", None, "q"),
            (3, 0, None, None, [("k", "tool", "{bad")], None), (3, 0, None, None, [("k", "tool", "{bad")], None)]
    found = tool_calls.format_tool_calls(spark.createDataFrame(rows, schema), {"tool": {"type": "object"}}).collect()
    order = {c: [r.call_id for r in sorted(found, key=lambda r: r.position) if r.conv_id == c and r.call_id] for c in (1, 2, 3, None)}
    assert order == {1: ["c", "b", "a"], 2: ["a", "b", "d"], 3: ["k"], None: ["q"]}
    errors = {(r.conv_id, r.call_id): r.error for r in found if r.error}
    assert errors == {(2, "a"): "circular reference", (2, "b"): "circular reference", (None, "q"): "no such call",
                      (3, "k"): "arguments are not JSON"}
    assert json.loads(next(r.entry for r in found if r.call_id == "b" and r.conv_id == 1))["result"] == "done"
    assert tool_calls.format_tool_calls(spark.createDataFrame([], schema), {}).count() == 0


def test_calls_without_an_id_stay(spark):
    schema = ("conv_id long, turn long, role string, text string,"
              " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    nameless = (None, "tool", '{"x": {"$ref": "b"}}')  # made-up calls
    rows = [(1, 0, "assistant", None, [nameless, ("b", "tool", "{}")], None)] * 2
    found = tool_calls.format_tool_calls(spark.createDataFrame(rows, schema), {"tool": {}}).where("entry LIKE '%arguments%'")
    found = sorted(found.collect(), key=lambda r: r.position)
    assert [(r.call_id, r.error) for r in found] == [("b", None), (None, "no id"), (None, "no id")]
    assert json.loads(found[1].entry)["arguments"] == {"x": {"$ref": "b"}}


def test_unsupported_schemas_are_refused(spark):
    for schema in ({"pattern": "a"}, {"properties": {"a": {"minLength": 1}}}, {"items": {"const": 1}}, {"type": ["string", "null"]},
                   {"additionalProperties": {"type": "string"}}):
        with pytest.raises(ValueError):
            tool_calls.require_supported(schema, "tool")
    tool_calls.require_supported({"type": "object", "description": "d", "properties": {"pattern": {"type": "string"}}}, "tool")


def test_schema_violations():
    schema = {"type": "object", "required": ["a"], "additionalProperties": False,
              "properties": {"a": {"type": "integer", "minimum": 1}, "b": {"type": "array", "items": {"enum": ["x"]}}}}
    assert tool_calls.violation({"a": 1, "b": ["x"]}, schema) is None
    for value in ({}, {"a": 0}, {"a": True}, {"a": "1"}, {"a": 1, "b": ["y"]}, {"a": 1, "c": 2}, [1]):
        assert tool_calls.violation(value, schema)
