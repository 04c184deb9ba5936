"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dimkeeper.llm.search import search

DOCS = "doc_id long, text string, rank string, score string, item string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, best):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    total, size = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 25 + 75 * c.total() * total // max(size, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text)
            )
            scores.append((-score, i is None, i))
        yield from ((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:best], 1) if s)


@pytest.mark.parametrize("block_terms", [200_000, 12])
def test_every_document_is_ranked(spark, block_terms):
    rng = random.Random(2)
    words = ["ta", "lo", "Mi", "ren", "É", "é", "x1", "中文", "\U0001F600", "su"]
    texts = [" ".join(rng.choice(words[: rng.randint(1, 10)]) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts += [texts[0]] * 15 + ["", None, "ta-ta.LO", "talo", " \n", "ren " * 200_000]
    docs = [*enumerate(texts), (None, "su ta"), (0, texts[0])]
    items = [(1, "ta lo ta"), (2, "MI\x00é"), (3, ""), (None, "x1"), (5, None), (6, "absent"), (1, "\U0001F600 中文 su"), (7, "talo")]
    found = search(
        spark.createDataFrame([(i, t, "", "", "") for i, t in docs], DOCS).repartition(5),
        spark.createDataFrame(items, "item_id int, text string"), block_terms=block_terms,
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(docs, items, 10), key=str)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.where("false"), items).count() == 0
    assert search(docs, items.where("false")).count() == 0
