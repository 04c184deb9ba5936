"""Figures of shared beginnings against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from dimkeeper.llm.tries import DoubleArray, gather_turns, prefix_nodes


def expected(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    paths = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in conversations if i is not None]
    for i, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        if node:
            children[node[:-1]].append(node)
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i, path in paths if path == node))
        yield (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("shard_turns", [50_000, 7])
def test_nodes_equal_all_beginnings(spark, shard_turns):
    # The chat turns are made up for the test.
    rng, texts = random.Random(4), ["hi", "yes please", "no", "", None, "tell me more"]
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(texts))
    hot = [("user", "hi"), ("assistant", "hello there")]
    rows = [(i, [turn() for _ in range(rng.randint(0, 5))]) for i in range(150)]
    rows += [(i, hot + [turn()] * (i % 3)) for i in range(150, 400)] + [(i, hot) for i in range(5_000, 7_000)]
    rows += [(400, None), (401, hot * 300), (402, hot * 300 + [turn()]), (402, hot), (-3, hot), (None, hot), (403, [("a", "1:b")]), (404, [("a1", "b")])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").withColumns({})
    table = table.selectExpr("*", "'x' as path", "'y' as depth").repartition(6)
    found = prefix_nodes(table, shard_turns=shard_turns).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)
    assert prefix_nodes(table.where("false")).count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "first"), (1, 1, "b", None), (1, 1, "a", "z"), (2, 0, None, "")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ["conv_id"])
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()}
    assert turns == {1: [("a", "first"), ("a", "z"), ("b", None), ("b", "x")], 2: [(None, "")]}


def test_double_array_keeps_every_edge():
    rng, trie, edges, level = np.random.default_rng(1), DoubleArray(), {}, [0]
    for _ in range(4):
        pairs = [(node, turn) for node in sorted(level) for turn in sorted(rng.choice(5_000, rng.integers(1, 40), replace=False))]
        parents, turns = (np.array(side, dtype=np.int64) for side in zip(*pairs))
        trie.add(parents, turns)
        nodes = trie.step(parents, turns).tolist()
        edges |= dict(zip(pairs, nodes))
        level = nodes[:60]
    assert len(set(edges.values())) == len(edges)
    assert all(trie.step(np.array([p]), np.array([t]))[0] == node for (p, t), node in edges.items())
