"""Sort orders that make "the newest row per key" deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_first(event_time: str, ties: Sequence[str]) -> list[Column]:
    """Newest ``event_time`` first (NULL times last), then ``ties`` ascending with
    NULL after every value.  Spark compares strings by UTF-8 bytes, which is
    code-point order, so the winner never depends on collation or partitioning."""
    return [F.col(event_time).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
