"""The conversation trie against a plain one. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie


def plain_trie(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * (len(node[-1][1].encode()) if node else 0)
    out = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
                                    saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(df):
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("block", [200_000, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    nodes = prefix_trie._nodes

    def small_blocks(batches):
        prefix_trie.BLOCK_TURNS = block
        return nodes(b.slice(k, 2) for b in batches for k in range(0, len(b), 2))

    monkeypatch.setattr(prefix_trie, "_nodes", small_blocks)
    draw = random.Random(5)
    words = ["", "hé", "ho", "hum hum"]
    conversations = {c: [("user", draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for c in range(-3, 300)}
    conversations |= {c: [("user", "hé"), ("bot", "ho")] for c in range(1000, 1200)}  # many copies
    conversations[2000] = [("bot", "x")] * 400
    rows = [(c, k, *turn, "extra") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, ids)) == plain_trie(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "a", "b"), (2, 0, "", ""), (2, 1, "a", "b"), (2, 1, "a", "b"), (None, 0, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(prefix_trie.prefix_trie(turns)) == plain_trie({1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b"), ("a", "b")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    only = spark.createDataFrame([(7,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns.limit(0), only)) == plain_trie({7: []})
