"""Deduplication and staging of source extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkeeper.functions.hashing import hashdiff
from dimkeeper.functions.ordering import latest_first
from dimkeeper.spec import DimSpec


def dedup_latest(src: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order_by`` (Columns with direction).

    ``row_number() == 1`` is planned as a top-1 ``WindowGroupLimit`` on both
    sides of the shuffle, so each map task forwards at most one row per key and
    a key with many copies cannot overload one reducer."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return src.withColumn("_dedup_rn", F.row_number().over(w)).where("_dedup_rn = 1").drop("_dedup_rn")


def dedup_extract(src: DataFrame, spec: DimSpec, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Newest row per key (and per ``batch_cols``, e.g. the extract's ``snapshot_ts``):
    greatest event time, ties to the first by the tie-break columns in code-point
    order with NULL last.  Exact copies collapse."""
    return dedup_latest(src, list(batch_cols) + list(spec.keys), latest_first(spec.event_time, spec.ties))


def stage_source(
    src: DataFrame, spec: DimSpec, as_of=None, batch_col: str | None = None,
    effective_col: str = "effective_from",
) -> DataFrame:
    """Deduplicate, hash and stamp the effective time once, for later steps.

    ``as_of`` stamps one run time; with ``batch_col`` each extract is staged and
    stamped with its own batch time (the run clock)."""
    staged = dedup_extract(src, spec, [batch_col] if batch_col else [])
    if spec.hash_col:
        staged = staged.withColumn(spec.hash_col, hashdiff(spec.tracked))
    if batch_col:
        staged = staged.withColumn(effective_col, F.col(batch_col))
    elif as_of is not None:
        staged = staged.withColumn(effective_col, F.lit(as_of).cast("timestamp_ntz"))
    return staged
