"""Cleans a corpus of documents for training and turns it into tokens.

Each stage takes what the stage before kept, which is written to the shared
state folder in between.  All stages but the last return the columns of
``documents``.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.llm import bpe, decontaminate, labelled, lines, simhash, toxicity
from dimkeeper.llm.graph import stored

MOST_TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below ``MOST_TOXIC`` by a model of the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(*labelled.sample(docs, labels, "toxic", F.lit(True)))
    score = max(docs.columns, key=len) + "_score"  # longer than any column, so it replaces none
    return labelled.score(docs, model.scores, into=score).where(F.col(score) < MOST_TOXIC).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those left without text by it go."""
    found = lines.drop_repeated_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = bpe.read_ranks()
    # Stored in between, as a task that does both at once has two Python workers with an encoder each.
    decoded = bpe.decode(stored(bpe.encode(docs, ranks), "token-ids"), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
