"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window of benchmark words occurs in a document only if its rarest word does,
so that one word is a sufficient prefix for the join.  Documents send the places
of such words with the words around them; position and length bound where the
window can lie, and its words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import Words, blocks, code_points, lower_ascii
from dimkeeper.llm.filters import BitTable, bit_table
from dimkeeper.llm.graph import stored

WINDOW_WORDS = 10
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: list[str]) -> Words:
    codes, starts = code_points(texts)
    codes = lower_ascii(codes)
    inside = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    return Words(codes, starts, inside)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _windows(items: DataFrame, item_id: str, text_col: str, size: int) -> DataFrame:
    """Each different window once, with the items that hold it."""
    words = items.select(
        F.col(item_id).cast("string").alias("item"),
        F.regexp_extract_all(_lower(F.col(text_col)), F.lit(_WORD), F.lit(0)).alias("words"),
    ).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("words"))
        .groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _hashed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["word"].tolist()
            if texts:
                yield pd.DataFrame({"hash": _words(texts).hashes.view(np.int64)})

    return words.mapInPandas(run, "hash long")


def _counts(docs: DataFrame, wanted: BitTable) -> DataFrame:
    """How often each wanted word occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for i, j in blocks(texts):
                words = _words(texts[i:j])
                at = np.flatnonzero(shared.value.has(words.hashes))
                _, first, times = np.unique(words.hashes[at], return_index=True, return_counts=True)
                joined = "\n".join(texts[i:j])
                found = [joined[a:b] for a, b in zip(words.starts[at[first]], words.ends[at[first]])]
                yield pd.DataFrame({"word": found, "n": times.astype(np.int64)})

    found = docs.select("text").mapInPandas(run, "word string, n long")
    return found.groupBy(_lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, wanted: BitTable, size: int) -> DataFrame:
    """One row per document, and one per wanted word with the words around it.

    The row of the document itself has a ``word`` that occurs nowhere.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, rows = batch["text"].tolist(), batch["id"].to_numpy(), batch["row"].to_numpy()
            for i, j in blocks(texts):
                words = _words(texts[i:j])
                own = np.arange(j - i)
                yield pd.DataFrame({
                    "row": rows[i:j], "id": ids[i:j], "n_words": words.counts,
                    "word": [f" {row}" for row in rows[i:j]], "at": -1, "before": 0, "around": None,
                })
                at = np.flatnonzero(shared.value.has(words.hashes))
                if not len(at):
                    continue
                joined = "\n".join(texts[i:j])
                own = words.text[at]
                low = np.maximum(at - size + 1, words.first[own])
                high = np.minimum(at + size, words.first[own] + words.counts[own])
                spell = lambda k: joined[words.starts[k] : words.ends[k]]
                yield pd.DataFrame({
                    "row": rows[i:j][own], "id": ids[i:j][own], "n_words": words.counts[own],
                    "word": [spell(k) for k in at], "at": at - words.first[own], "before": at - low,
                    "around": [[spell(k) for k in range(a, b)] for a, b in zip(low, high)],
                })

    found = docs.mapInPandas(
        run, f"row long, id {kind}, n_words long, word string, at int, before int, around array<string>"
    )
    return found.withColumn("word", _lower(F.col("word"))).withColumn("around", F.transform("around", _lower))


def _covered(spans: Column) -> Column:
    """How many places the spans (start, size) cover, overlaps counted once."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(acc: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(end - F.greatest(span["start"], acc["end"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(end, acc["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), begin, step, lambda acc: acc["n"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    A passage is any ``window_words`` consecutive words of an item, or a whole
    shorter item; items without words have none.  Returns one row per input row:
    the id column, ``n_words``, ``n_hit`` (words inside a passage) and ``items``,
    the sorted ids, as strings, of the items whose passages occur.  Null and
    empty texts have no words.  Items with a null id still mark words as hit.
    """
    chosen = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    windows = stored(_windows(benchmark, item_id_col, item_text_col, window_words), "benchmark-windows")
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    counts = _counts(chosen, bit_table(_hashed(vocabulary), "hash"))
    rarest = (
        windows.select("words", "items", F.posexplode("words").alias("offset", "word"))
        .join(counts, "word")
        .groupBy("words", "items").agg(F.min(F.struct("n", "word", "offset")).alias("rarest"))
        .select("words", "items", "rarest.word", "rarest.offset")
    )
    rarest = stored(rarest, "benchmark-prefixes")
    places = _places(chosen, bit_table(_hashed(rarest.select("word").distinct()), "hash"), window_words)
    in_place = F.expr("offset <= before and slice(around, before - offset + 1, size(words)) = words")
    found = places.join(rarest, "word", "left")
    span = F.when(in_place, F.struct((F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("size")))
    return (
        found.groupBy("row").agg(
            F.first("id").alias(id_col),
            F.max("n_words").alias("n_words"),
            F.collect_set(span).alias("spans"),
            F.collect_set(F.when(in_place, F.col("items"))).alias("items"),
        )
        .select(id_col, "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
