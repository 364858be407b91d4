"""The prefix trie against a plain dictionary of all starts. Conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tierforge.llm.prefix_trie import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below)

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *subtree(node),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def trie(spark, conversations, **options):
    turns = [(c, n, role, text, "mine") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(row) for row in prefix_trie(table, ids, **options).collect())


@pytest.mark.parametrize("shard_turns", [20, 1000])
def test_equals_a_plain_trie(spark, shard_turns):
    rng = random.Random(shard_turns)
    # Short turns from a small set share many starts; one conversation is repeated a hundred times.
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello", "a\0"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
                     for c in rng.sample(range(-50, 1000), 150)}
    conversations |= {c: [("u", "same"), ("a", "same too")] for c in range(2000, 2100)}
    conversations |= {3000: [("u", "long")] * 300, 3001: [("u", "long")] * 299}
    assert trie(spark, conversations, shard_turns=shard_turns) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 0, "u", "first"), (2, 5, "", ""), (2, 5, "", ""), (None, 0, "u", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = plain_trie({1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", ""), ("", "")]})
    assert sorted(tuple(row) for row in prefix_trie(table).collect()) == want
    assert prefix_trie(table.limit(0)).collect() == []
