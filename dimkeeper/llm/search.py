"""Ranked lexical search: the best documents for each of a set of items.

There is no index of the documents.  The terms of all items, each between two
blanks, form one Aho-Corasick automaton, which every task gets and runs over
whole texts with all other characters blanked; what it finds are whole terms.  A
first scan counts the documents per term, a second one scores.  Items whose terms
are too many for one automaton are searched in several blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkeeper.llm.arrays import blocks, code_points, lower_ascii, runs
from dimkeeper.llm.graph import stored

BEST = 10
#: Terms of items, repeats within an item not counted, that one automaton holds.
BLOCK_TERMS = 200_000
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PRODUCTS = 1 << 21
_DOCUMENTS, _TERMS = -1, -2  # counters beside those of the terms


class Automaton:
    """The terms of a block of items and which items hold them, how often."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        held: dict[str, dict[int, int]] = {}
        self.rows = np.array([row for row, _ in items], dtype=np.int64)
        for item, (_, terms) in enumerate(items):
            for term in terms:
                times = held.setdefault(term, {})
                times[item] = times.get(item, 0) + 1
        self.words = ahocorasick.Automaton()
        for i, term in enumerate(held):
            self.words.add_word(f" {term} ", i)
        self.words.make_automaton()
        self.bounds = np.cumsum([0, *map(len, held.values())])
        self.items = np.array([i for times in held.values() for i in times], dtype=np.int64)
        self.times = np.array([n for times in held.values() for n in times.values()], dtype=np.int64)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms per text; and text, term and occurrences of each item term in a text."""
        codes, starts = code_points(texts)
        codes = lower_ascii(codes)
        inside = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
        first = np.searchsorted(runs(inside)[0], starts)
        sizes = np.diff(np.append(first, len(runs(inside)[0])))
        blanked = " " + np.where(inside, codes, 32).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        found = np.array(list(self.words.iter(blanked)), dtype=np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, found[:, 0] - 2, side="right") - 1
        pairs, times = np.unique(text * len(self) + found[:, 1], return_counts=True)
        return sizes, pairs // len(self), pairs % len(self), times


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in blocks of bounded size."""
    for batch in batches:
        ids, texts = batch.columns
        texts = [t or "" for t in texts.to_pylist()]
        for i, j in blocks(texts):
            yield ids.slice(i, j - i), texts[i:j]


def _statistics(docs: DataFrame, shared) -> dict[int, int]:
    """Documents per item term, documents with any term, and terms of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        holding, total, terms = np.zeros(len(automaton), dtype=np.int64), 0, 0
        for _, texts in _batches(batches):
            sizes, _, term, _ = automaton.counts(texts)
            holding += np.bincount(term, minlength=len(automaton))
            total, terms = total + int((sizes > 0).sum()), terms + int(sizes.sum())
        some = np.flatnonzero(holding)
        keys = np.concatenate([some, [_DOCUMENTS, _TERMS]])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([holding[some], [total, terms]]))], ["key", "n"])

    counted = docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {row.key: row.n for row in counted.collect()}  # one row per term of the block


def _keep_best(table: pa.Table, best: int) -> pa.Table:
    table = table.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = table["item"].to_numpy()
    return table.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < best))


def _scored(docs: DataFrame, shared, weights: np.ndarray, total: int, terms: int, best: int) -> DataFrame:
    """The best documents per item in each partition."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, kept = shared.value, None
        n_items = len(automaton.rows)
        least = np.ones(n_items, dtype=np.int64)  # score that a document needs to be among the best
        for ids, texts in _batches(batches):
            sizes, text, term, tf = automaton.counts(texts)
            length = 25 + 75 * sizes * total // max(terms, 1)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[text]))
            fan = np.diff(automaton.bounds)[term]
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            work = np.concatenate([[0], np.cumsum(fan)])[edges] + np.arange(len(texts) + 1) * n_items
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(work, work[low] + _PRODUCTS, side="right")) - 1)
                part = slice(edges[low], edges[high])
                size = fan[part]
                at = np.repeat(automaton.bounds[term[part]] - np.cumsum(size) + size, size) + np.arange(size.sum())
                scores = np.zeros((high - low, n_items), dtype=np.int64)
                np.add.at(scores, (np.repeat(text[part] - low, size), automaton.items[at]), np.repeat(gain[part], size) * automaton.times[at])
                doc, item = np.nonzero(scores >= least)
                if len(doc):
                    new = pa.table({"item": item, "score": scores[doc, item], "id": ids.take(pa.array(doc + low))})
                    kept = _keep_best(new if kept is None else pa.concat_tables([kept, new]), best)
                    item, n = np.unique(kept["item"].to_numpy(), return_counts=True)
                    last = np.cumsum(n)[n == best] - 1
                    least[item[n == best]] = kept["score"].to_numpy()[last]
                low = high
        if kept is not None:
            kept = kept.set_column(0, "item", pa.array(automaton.rows[kept["item"].to_numpy()]))
            yield from kept.combine_chunks().to_batches()

    return docs.mapInArrow(run, f"item long, score long, id {kind}")


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    best: int = BEST,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``best`` documents for each item, by how often they hold its terms.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case.  A term counts more the fewer documents hold it, and its repeats in a
    document count less and less, the less so the longer the document is.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``.
    Documents score above 0 or are left out; equal scores go by ascending id,
    null last.  Null texts have no terms; items without terms, or whose terms
    occur nowhere, have no rows.  Every input row counts, so repeated documents
    rank one by one, and items that share an id are ranked separately.
    """
    spark = docs.sparkSession
    lower = F.translate(F.col(item_text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = stored(items.select(
        F.monotonically_increasing_id().alias("row"), F.col(item_id_col).alias("item_id"),
        F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0)).alias("terms"),
    ).where("size(terms) > 0"), "search-items")
    total = asked.agg(F.sum(F.size(F.array_distinct("terms")))).first()[0] or 0
    n_blocks = -(-total // block_terms)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(n_blocks)) == block).select("row", "terms").collect()
        if not rows:
            continue
        automaton = Automaton([(row.row, row.terms) for row in rows])
        shared = spark.sparkContext.broadcast(automaton)
        n = Counter(_statistics(chosen, shared))
        weights = np.array([
            math.floor(1000 * math.log((2 * n[_DOCUMENTS] + 2) / (2 * n[i] + 1))) for i in range(len(automaton))
        ], dtype=np.int64)
        found.append(_scored(chosen, shared, weights, n[_DOCUMENTS], n[_TERMS], best))
    if not found:
        found = [chosen.where("false").selectExpr("0L as item", "0L as score", "id")]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for by in (["item", F.pmod(F.xxhash64("id"), F.lit(64))], ["item"]):  # parts of an item's rows first
        every = every.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= best)
    return every.join(asked.select(F.col("row").alias("item"), "item_id"), "item").select(
        F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"
    )
