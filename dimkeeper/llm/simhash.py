"""SimHash near-duplicates.

A text's fingerprint has a bit for every bit that is set in over half of its
shingles' hashes.  To find fingerprints a few bits apart, each is mapped to the
bit counts of its short segments.  The Manhattan distance of two such vectors is
never above the fingerprints' Hamming distance, so fingerprints without a
neighbour in that grid have no near-duplicate and drop out.  The rest is
verified on whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.graph import components, stored

SEGMENT_BITS = 3
MAX_BITS = 2


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42, step: int = 1 << 16) -> int:
    """Fingerprint of one text as an unsigned number; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_per_shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, step):
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(starts[i : i + step], ends[i : i + step])], dtype=">u8"
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": found.view(np.int64)})

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInPandas(run, f"id {kind}, fingerprint long")


def _cells(value: Column) -> Column:
    """The value's cell in the grid of segment bit counts, and all cells one step away.

    Two vectors at a distance of 2 at most have such a cell in common.
    """
    own, steps = F.lit(0).cast("long"), []
    for i, bit in enumerate(range(0, 64, SEGMENT_BITS)):
        size = min(SEGMENT_BITS, 64 - bit)
        count = F.bit_count(F.shiftrightunsigned(value, bit).bitwiseAND(F.lit((1 << size) - 1).cast("long")))
        one = F.lit(1 << (2 * i)).cast("long")
        own = own + count * one
        steps += [(count < size, one), (count > 0, -one)]
    return F.struct(own.alias("own"), F.array(*(F.when(ok, by) for ok, by in steps)).alias("steps"))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links that connect all fingerprints up to two bits apart.

    ``distinct`` holds each ``fingerprint`` once.  Fingerprints that are the same
    but for one bit each meet at a common value; everything that meets there is
    within two bits, at most 65 fingerprints, and is linked to the smallest.
    """
    grid = distinct.select("fingerprint", _cells(F.col("fingerprint")).alias("g"))
    cells = grid.select(
        "fingerprint",
        F.explode(F.concat(F.array(F.lit(0).cast("long")), F.col("g.steps"))).alias("by"),
        F.col("g.own").alias("own"),
    ).where("by is not null").select("fingerprint", (F.col("own") + F.col("by")).alias("cell"))
    shared = (
        cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high").select("cell")
    )
    near = cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    meeting = near.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at")
    )
    return (
        meeting.groupBy("at").agg(F.collect_list("fingerprint").alias("all"))
        .where(F.size("all") > 1)
        .select(F.array_min("all").alias("low"), F.explode("all").alias("fingerprint"))
        .where("low != fingerprint").distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """Groups of texts whose fingerprints are linked at up to two differing bits.

    Returns the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable by links, the text's own id included.  Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    Rows with a null id keep it and never name a component, unless all of it is
    null.  Repeated ids give one row each.
    """
    marked = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    groups = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint-groups")
    roots = components(near_fingerprints(groups.select("fingerprint")), "low", "fingerprint")
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
