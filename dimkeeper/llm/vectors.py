"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations that balance the signs of the coordinates turn vectors into binary
codes.  Codes are cut into short substrings, one hash table each; vectors that
agree in a substring are candidates, and their cosine is computed from the
original vectors.  The substrings grow with the logarithm of the number of
vectors, which keeps tables sparse, and there are as many of them as it takes to
find a pair at the threshold with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.graph import components, stored

TRAINING_VECTORS = 8_000


def learn_rotation(sample: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """Orthogonal matrix that brings the rotated vectors close to their signs."""
    size = sample.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for _ in range(rounds if len(sample) >= size else 0):
        u, _, v = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
        rotation = (u @ v).T
    return rotation


def _substrings(vectors: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """The first ``tables`` substrings of ``bits`` bits of each vector's code, as numbers."""
    signs = np.hstack([vectors @ r > 0 for r in rotations])[:, : bits * tables]
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _coded(distinct: DataFrame, size: int, bits: int, tables: int, seed: int) -> DataFrame:
    """``node``, ``place`` and ``substring`` of every vector of this size."""
    own = distinct.where(F.size("unit") == size).select("node", "unit")
    sample = own.orderBy("node").limit(TRAINING_VECTORS).toPandas()["unit"]
    sample, rng = np.stack(sample.to_list()), np.random.default_rng(seed)
    rotations = [learn_rotation(sample, rng) for _ in range(-(-bits * tables // size))]
    shared = distinct.sparkSession.sparkContext.broadcast(rotations)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _substrings(np.stack(batch["unit"].to_list()), shared.value, bits, tables)
                yield pd.DataFrame({
                    "node": np.repeat(batch["node"].to_numpy(), tables),
                    "place": np.tile(np.arange(tables), len(batch)),
                    "substring": found.ravel(),
                })

    return own.mapInPandas(run, "node long, place int, substring long")


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.9,
    recall: float = 0.99,
    seed: int = 7,
) -> DataFrame:
    """Links between vectors whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id column, ``n_links`` (other rows linked
    directly, exact copies included) and ``component_id`` (the smallest id
    reachable, its own included).  Null, empty and zero vectors and those with
    null or non-finite components link with nothing, nor do vectors of different
    lengths.  A null id is never the smallest.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    largest = F.array_max(F.transform("v", F.abs))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (largest > 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x / largest)))
    rows = stored(rows.select("id", F.transform("v", lambda x: x / length).alias("unit")), "vectors")
    rows = rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    distinct = stored(
        rows.where("node is not null").groupBy("node")
        .agg(F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("first")),
        "distinct-vectors",
    )
    coded = None
    for size, n in distinct.groupBy(F.size("unit").alias("size")).count().orderBy("size").collect():
        bits = min(40, max(8, math.ceil(math.log2(n + 1))))
        agree = (1 - math.acos(least_cosine) / math.pi) ** bits
        tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
        own = _coded(distinct, size, bits, tables, seed).withColumn("size", F.lit(size))
        coded = own if coded is None else coded.union(own)
    if coded is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    coded = stored(coded, "vector-codes")
    other = coded.withColumnRenamed("node", "other")
    pairs = coded.join(other, ["size", "place", "substring"]).where("node < other").select("node", "other").distinct()
    units = distinct.select("node", "unit")
    dot = F.aggregate(F.zip_with("unit", "other_unit", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    links = stored(
        pairs.join(units, "node").join(units.select(F.col("node").alias("other"), F.col("unit").alias("other_unit")), "other")
        .where(dot >= least_cosine).select("node", "other"),
        "vector-links",
    )
    both = links.union(links.select("other", "node"))
    linked = both.join(distinct.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("linked"))
    roots = components(links, "node", "other")
    named = (
        distinct.select("node", "copies", "first").join(linked, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "root").select(
        "node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    found = rows.where("node is not null").select("id", "node").join(stored(named, "vector-groups"), "node")
    alone = rows.where("node is null").select("id", F.lit(0).cast("long"), F.col("id"))
    return found.select("id", "n_links", "component_id").union(alone).withColumnRenamed("id", id_col)
