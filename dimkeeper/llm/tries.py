"""Prefix tries of conversations: which beginnings conversations share.

Conversations with the same turns are first brought together, then sorted, so that
those with a common beginning are neighbours wherever that beginning is common,
and dealt out in ranges.  A task reads its range in shards of bounded size and
packs each into a double-array trie, from which the figures of every node follow.
Only nodes on a shard's first and last conversation can go on in another shard;
these carry a key, by which their figures are added up over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.graph import stored

#: Turns that one trie holds at least, if there are so many, before the next begins.
SHARD_TURNS = 50_000
_IDS_PER_ROW = 512
_DIGEST = 16
_FREE = -1
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, key binary, parent_key binary"
)
_EDGE = "struct<place:int,first:binary,last:binary,words:array<int>>"


class DoubleArray:
    """A trie in two arrays: node ``s`` has a child by turn ``t`` if ``check[base[s] + t]`` is ``s``."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, _FREE, dtype=np.int64)
        self.check[0] = 0  # the root
        self._low = 1  # no slot below is free

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size - len(self.check), len(self.check))
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, _FREE, dtype=np.int64))

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Children for nodes that have none; pairs are distinct and sorted by parent."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for at, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            self._place(parents[at], turns[at : at + size])
        single = starts[sizes == 1]
        free = self._low + np.flatnonzero(self.check[self._low :] == _FREE)
        if len(free) < len(single):
            self._grow(len(self.check) + len(single))
            free = self._low + np.flatnonzero(self.check[self._low :] == _FREE)
        slots = free[: len(single)]
        self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]
        free = np.flatnonzero(self.check[self._low :] == _FREE)
        self._low = self._low + int(free[0]) if len(free) else len(self.check)

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """The first base at which the slots of all children are free."""
        begin, step, offsets = self._low, max(1, (1 << 16) // len(turns)), turns - turns[0]
        while True:
            self._grow(begin + step + int(offsets[-1]) + 1)
            free = begin + np.flatnonzero(self.check[begin : begin + step] == _FREE)
            fits = np.flatnonzero((self.check[free[:, None] + offsets] == _FREE).all(axis=1))
            if len(fits):
                slots = free[fits[0]] + offsets
                self.base[parent], self.check[slots] = slots[0] - turns[0], parent
                return
            begin += step

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of nodes by turns, which must exist."""
        slots = self.base[nodes] + turns
        if (self.check[slots] != nodes).any():
            raise KeyError("no such child")
        return slots


def _dense(paths: list[bytes], depth: np.ndarray) -> np.ndarray:
    """A number per turn of all paths, given in the order in which a level-by-level walk meets them."""
    pairs = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    order = np.lexsort((np.arange(len(pairs)), depth, pairs[:, 1], pairs[:, 0]))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (pairs[order[1:]] != pairs[order[:-1]]).any(axis=1)
    group = np.cumsum(new) - 1
    first = order[new]  # the shallowest, leftmost place of each distinct turn
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.lexsort((first, depth[first]))] = np.arange(len(first))
    found = np.empty(len(order), dtype=np.int64)
    found[order] = rank[group]
    return found


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for i in range(0, len(path), _DIGEST):
        digest.update(path[i : i + _DIGEST])
        keys.append(digest.digest())
    return keys


def _batch(columns: dict[str, list], edge: dict | None = None) -> pa.RecordBatch:
    """Node rows, or one row that tells where a partition begins and ends."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    size = 1 if edge else len(next(iter(columns.values())))
    fields = [f.split() for f in _NODE.split(", ")]
    arrays = [pa.array(columns.get(name, [None] * size), kinds[kind], from_pandas=True) for name, kind in fields]
    kind = pa.struct([("place", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("words", pa.list_(pa.int32()))])
    return pa.RecordBatch.from_arrays([*arrays, pa.array([edge] * size, kind)], [*(name for name, _ in fields), "edge"])


def _counted_twice(last: bytes, words: list[int], first: bytes) -> dict[str, list]:
    """Corrections for what two neighbouring shards both count of the nodes that they share."""
    n = min(len(last), len(first)) // _DIGEST
    a, b = (np.frombuffer(p, dtype=np.uint64, count=2 * n).reshape(-1, 2) for p in (last, first))
    differ = np.flatnonzero((a != b).any(axis=1))
    common = int(differ[0]) if len(differ) else n
    below = np.append(np.cumsum(np.array(words[:common], dtype=np.int64)[::-1])[::-1], 0)
    return {
        "key": _keys(last[: common * _DIGEST]),
        "n_convs": [0] * (common + 1),
        "n_children": [-1] * common + [0],
        "n_leaves": [-int(len(last) == common * _DIGEST)] * (common + 1),
        "saved_tokens": np.concatenate([below[:1], below[:-1]]).tolist() if common else [0],
    }


def _shard(paths: list[bytes], words: list[list[int]], sizes: list[int], ids: list[int], ends: list[str]) -> dict[str, list]:
    """The nodes of sorted, distinct paths; those that other shards may share have a key."""
    n_turns = np.array([len(p) // _DIGEST for p in paths])
    starts = np.cumsum(n_turns) - n_turns
    own = np.repeat(np.arange(len(paths)), n_turns)
    depth = np.arange(n_turns.sum()) - starts[own]
    turns, trie = _dense(paths, depth), DoubleArray()
    node, at = np.zeros(len(turns), dtype=np.int64), np.zeros(len(paths), dtype=np.int64)
    levels = []
    live = np.flatnonzero(n_turns > 0)
    while len(live):
        place = starts[live] + len(levels)
        edges = np.unique(at[live] * (len(turns) + 1) + turns[place])
        parents, by = np.divmod(edges, len(turns) + 1)
        trie.add(parents, by)
        node[place] = at[live] = trie.step(at[live], turns[place])
        levels.append(trie.step(parents, by))
        live = live[n_turns[live] > len(levels)]

    size = len(trie.check)
    every, path = np.concatenate([node, np.zeros(len(paths), dtype=np.int64)]), np.concatenate([own, np.arange(len(paths))])
    n_convs, n_words, least = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(n_convs, every, np.array(sizes)[path])
    np.minimum.at(least, every, np.array(ids)[path])
    n_words[node] = np.array([n for w in words for n in w], dtype=np.int64)
    deep = np.zeros(size, dtype=np.int64)
    n_children = np.zeros(size, dtype=np.int64)
    for d, level in enumerate(levels):
        deep[level] = d + 1
        np.add.at(n_children, trie.check[level], 1)
    leaves, saved = (n_children == 0).astype(np.int64), (n_convs - 1) * n_words
    for level in reversed(levels):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    used = np.concatenate([[0], *levels]).astype(np.int64)
    row = np.zeros(size, dtype=np.int64)
    row[used] = np.arange(len(used))
    keys: list[bytes | None] = [None] * len(used)
    for i in (0, len(paths) - 1):
        on_path = [0, *row[node[starts[i] : starts[i] + n_turns[i]]].tolist()]
        for r, key in zip(on_path, _keys(paths[i])):
            keys[r] = key
    digests: list[str | None] = [None] * len(used)
    for r, digest in zip(row[at].tolist(), ends):
        digests[r] = digest
    parents = row[trie.check[used]]
    above = [None if r == 0 else keys[p] for r, p in enumerate(parents.tolist())]
    return {
        "conv_id": least[used], "depth": deep[used],
        "parent_conv_id": [None if r == 0 or above[r] else i for r, i in enumerate(least[used][parents].tolist())],
        "n_convs": n_convs[used], "n_children": n_children[used], "n_leaves": leaves[used], "saved_tokens": saved[used],
        "ends_sha256": digests, "key": keys, "parent_key": above,
    }


def _nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """All shards of a partition: rows of a path follow each other, with ascending ids."""
    first = last = None
    paths, words, sizes, ids, digests, n_turns = [], [], [], [], [], 0

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal first, last, paths, words, sizes, ids, digests, n_turns
        yield _batch(_shard(paths, words, sizes, ids, [d.hexdigest() for d in digests]))
        if last:
            yield _batch(_counted_twice(*last, paths[0]))
        first, last = paths[0] if first is None else first, (paths[-1], words[-1])
        paths, words, sizes, ids, digests, n_turns = [], [], [], [], [], 0

    for batch in batches:
        for path, n_words, size, low, members in zip(*(c.to_pylist() for c in batch.columns)):
            if paths and path == paths[-1]:
                sizes[-1] += size
                digests[-1].update(f",{members}".encode())
                continue
            if n_turns >= shard_turns:
                yield from finished()
            paths.append(path), words.append(n_words), sizes.append(size), ids.append(low)
            digests.append(hashlib.sha256(members.encode()))
            n_turns += len(n_words) + 1
    if paths:
        yield from finished()
        yield _batch({}, {"place": TaskContext.get().partitionId(), "first": first, "last": last[0], "words": last[1]})


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring partitions both count; one short row per partition comes in."""
    before = None
    for batch in batches:
        for edge in batch.column(0).to_pylist():
            if before:
                yield _batch(_counted_twice(before["last"], before["words"], edge["first"]))
            before = edge


def _path(turns: Column) -> Column:
    """The digests of all turns, one after the other.

    A digest covers the role's length, the role and the text, so that no two
    different turns are written alike.
    """

    def digest(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit(""))))

    return F.unhex(F.coalesce(F.array_join(F.transform(turns, digest), ""), F.lit("")))


def gather_turns(rows: DataFrame, keys: list[str], turn_col: str = "turn") -> DataFrame:
    """Rows of single turns as one row per conversation, with an array ``turns``.

    Turns are in the order of ``turn_col``, null first; those at the same place go by
    role, then text.
    """
    found = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), "role", "text")))
    turns = F.transform(found, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(*keys).agg(turns.alias("turns"))


def prefix_nodes(
    conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``; nulls in it
    count as empty strings, a null array as a conversation without turns.  Ids are
    whole numbers; rows with a null id are left out, rows that share one all count.

    Conversations that begin with a node's turns are its members.  Columns:
    ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id``, that of the node one turn shorter; ``n_convs`` members;
    ``n_children`` nodes one turn longer; ``n_leaves``, nodes without children at or
    below it; ``saved_tokens``, the words that need not be processed again if each
    node at or below it is processed once; ``ends_sha256``, a digest of the ids,
    ascending and joined by commas, of the members that end there.
    """
    words = F.transform(turns_col, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")))
    paths = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _path(F.col(turns_col)).alias("path"),
        F.coalesce(words, F.array().cast("array<int>")).alias("words"),
    )
    copies = paths.groupBy("path", F.floor(F.col("id") / _IDS_PER_ROW).alias("part")).agg(
        F.first("words").alias("words"), F.count("*").alias("size"), F.min("id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("id")), ",").alias("members"),
    )
    ranged = stored(copies, "conversation-paths").repartitionByRange("path").sortWithinPartitions("path", "part")
    ranged = ranged.select("path", "words", "size", "low", "members")
    found = stored(ranged.mapInArrow(partial(_nodes, shard_turns=shard_turns), f"{_NODE}, edge {_EDGE}"), "trie-nodes")
    edges = found.where("edge is not null").select("edge").repartition(1).sortWithinPartitions("edge.place")
    nodes = found.where("edge is null").drop("edge")
    twice = edges.mapInArrow(_between, f"{_NODE}, edge {_EDGE}").drop("edge")
    shared = stored(
        nodes.where("key is not null").unionByName(twice).groupBy("key").agg(
            *(F.min(c).alias(c) for c in ("conv_id", "depth", "ends_sha256", "parent_key")),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        ), "shared-nodes",
    )
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    inner = nodes.where("key is null")
    outer = inner.where("parent_key is not null").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    result = inner.where("parent_key is null").unionByName(
        outer.drop("parent_conv_id").join(names, "parent_key", "left").withColumnRenamed("parent", "parent_conv_id")
    )
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
