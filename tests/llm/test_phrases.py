"""Fingerprints by locally consistent parsing."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import mixed
from dimkeeper.llm.phrases import LANES, fingerprint, likeness, next_level, signatures


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_a_passage_is_cut_alike_wherever_it_stands():
    passage = np.array([ord(c) for c in prose(1, 400)], dtype=np.uint64)
    levels = []
    for before in (0, 1, 2, 7, 50):
        names = mixed(np.concatenate([np.arange(before, dtype=np.uint64) + np.uint64(500), passage]))
        found = []
        for _ in range(4):
            names, _ = next_level(names, np.zeros(len(names), dtype=np.int32))
            found.append(names[8:-8].tolist())
        levels.append(found)
    for shifted in levels[1:]:
        for here, there in zip(levels[0], shifted):
            assert len(set(here) - set(there)) <= 16


def test_likeness_of_texts(spark):
    long = prose(2, 900)
    pairs = [
        (long, long), (long, long[: len(long) * 3 // 4] + prose(3, 200)), (long, prose(4, 900)), (long, "x" + long),
        ("", None), ("", long), ("a", "a"), ("a", "b"), ("aaaa" * 50_000, "aaaa" * 50_000), ("\U0001F600é" * 30, "é\U0001F600" * 30), ("ab", "ba"),
    ]
    table = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "n int, a string, b string, fingerprint string")
    rows = table.select("n", fingerprint(F.col("a")).alias("p"), fingerprint(F.col("b")).alias("q")).withColumn(
        "near", likeness(F.col("p"), F.col("q"))
    ).orderBy("n").collect()
    near = [r.near for r in rows]
    assert near[0] == near[4] == near[6] == near[8] == 1
    assert 0.4 < near[1] < 0.75 and near[2] < 0.1 and near[3] > 0.9
    assert near[5] == near[7] == 0 and near[10] < 1
    assert all(len(r.p) == 2 * LANES for r in rows) and set(rows[4].p) == {"0"}
    assert table.select(likeness(F.lit(None).cast("string"), F.lit("00" * LANES))).first()[0] is None


def test_fingerprint_depends_on_the_text_alone():
    texts = ["", "a", prose(5, 30), "bb", prose(6, 2_000), prose(5, 30)]
    together = signatures(texts)
    assert all((signatures([t])[0] == row).all() for t, row in zip(texts, together))
