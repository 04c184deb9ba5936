"""One function of ``(spark, data_dir)`` per operator, over its whole table.

``data_dir`` holds the Parquet datasets ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark``.  Spans and token lists come back as digests,
so that results of different runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.llm import (
    bpe, decontaminate, html, labelled, lines, pii, quality, search, secrets, simhash, toxicity, vectors,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, core: list[str]) -> DataFrame:
    """Counts per core kind, a digest of the core spans and the list of all spans."""
    of_core = F.filter("spans", lambda s: s["kind"].isin(core))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in core]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(of_core), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    return _span_digest(found, [k.name for k in pii.CORE_KINDS])


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats, up to few words."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents"))


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def _judged(scored: DataFrame, held_out: Column, least: float = 0.3) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(4) == 2
    model = toxicity.train(*labelled.sample(docs, _table(spark, data_dir, "labels"), "toxic", ~held_out))
    return _judged(labelled.score(docs.select("doc_id", "text"), model.scores), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    model = quality.train(*labelled.sample(docs, _table(spark, data_dir, "labels"), "quality", ~held_out))
    return _judged(labelled.score(docs.select("doc_id", "text"), model.scores), held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between near-duplicate embeddings; the smallest id of each group is kept."""
    found = vectors.near_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    docs = _table(spark, data_dir, "documents")
    return _span_digest(secrets.find_secrets(docs, secrets.learn_tagger(docs)), list(secrets.CORE_KINDS))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the terms of each benchmark item."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
