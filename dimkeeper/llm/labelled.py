"""Labelled documents to learn from, and classifiers applied to all documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.columns import with_column

#: Labelled documents a classifier learns from at most, chosen by a hash of the id.
MAX_TRAINING_ROWS = 4_000


def sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    usable: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> tuple[list[str], np.ndarray]:
    """Texts and labels of up to ``max_rows`` labelled documents that are ``usable``.

    Rows with a null label or null id are left out; a null text counts as empty.
    """
    chosen = (
        labels.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toPandas()
    rows = rows.sort_values(["id", "text"], kind="stable")
    return rows["text"].tolist(), rows["label"].to_numpy()


def score(docs: DataFrame, scores: Callable[[Sequence[str]], np.ndarray], text_col: str = "text", into: str = "score") -> DataFrame:
    """Adds the score of every whole text; a null text counts as empty."""
    return with_column(docs, text_col, into, "double", lambda texts: pa.array(scores(texts)), null="")
