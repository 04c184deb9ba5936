"""Change detection between a dimension and a (deduplicated) source.

Three notions of "changed" exist and they disagree once NULLs appear:

* by hash (``changed_by_hash``): the stored digest differs; NULL and '' hash
  alike, and keys with no current row count as changed;
* by columns (``changed_by_columns``): any tracked value differs, NULL-safely;
* loose (``changed_loose``): a stored value is NULL, or two non-NULL values differ.

The source may carry batch columns (e.g. ``snapshot_ts`` of each extract); the
dimension is matched on the natural key only, so every extract is compared with
the same stored dimension in one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.compare import differs, differs_loose
from dimkeeper.functions.hashing import hashdiff
from dimkeeper.spec import DimSpec


def current_rows(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """Rows flagged current; the flag decides, not ``valid_to``."""
    return dim.where(F.col(spec.current_flag))


def changed_by_hash(dim: DataFrame, src: DataFrame, spec: DimSpec) -> DataFrame:
    """Source rows whose key has no current version, or whose digest differs
    from any current version's stored digest.  Adds the source digest."""
    h = spec.hash_col or "hashdiff"
    s = src if h in src.columns else src.withColumn(h, hashdiff(spec.tracked))
    # Per key: the range of stored digests of its current rows (partial aggregation).
    cur = current_rows(dim, spec).groupBy(*spec.keys).agg(
        F.min(h).alias("_h_min"), F.max(h).alias("_h_max")
    )
    j = s.join(cur, list(spec.keys), "left")
    keep = F.col("_h_min").isNull() | (F.col("_h_min") != F.col(h)) | (F.col("_h_max") != F.col(h))
    return j.where(keep).drop("_h_min", "_h_max")


def _matched(dim: DataFrame, src: DataFrame, spec: DimSpec, cols: Sequence[str]) -> DataFrame:
    t = dim.select(*spec.keys, *[F.col(c).alias(f"_t_{c}") for c in cols])
    return src.join(t, list(spec.keys), "inner")


def changed_by_columns(dim: DataFrame, src: DataFrame, spec: DimSpec) -> DataFrame:
    """Matched source rows where any tracked column differs, NULL-safely."""
    j = _matched(dim, src, spec, spec.tracked)
    cond = differs([(f"_t_{c}", c) for c in spec.tracked])
    return j.where(cond).drop(*[f"_t_{c}" for c in spec.tracked])


def changed_loose(dim: DataFrame, src: DataFrame, spec: DimSpec) -> DataFrame:
    """Matched source rows the loose test calls changed: a stored value is NULL,
    or both values are non-NULL and differ.  'x' to NULL is not a change."""
    j = _matched(dim, src, spec, spec.tracked)
    cond = differs_loose([(f"_t_{c}", c) for c in spec.tracked])
    return j.where(cond).drop(*[f"_t_{c}" for c in spec.tracked])


def new_keys(dim: DataFrame, src: DataFrame, spec: DimSpec) -> DataFrame:
    """Source rows whose key has no row in ``dim`` (pass current rows for Type 2)."""
    return src.join(dim.select(*spec.keys), list(spec.keys), "left_anti")


def missing_keys(
    dim: DataFrame,
    src: DataFrame,
    spec: DimSpec,
    batch_col: str | None = None,
    batches: Sequence[datetime] | None = None,
) -> DataFrame:
    """Current rows whose key is absent from the source.

    With ``batch_col``, every batch (extract) of ``src`` is checked, and a row
    comes out once per batch without its key.  Each key's batches are collected
    (``batches`` is a short list, such as the days of extracts) and only the
    missing ones become rows.  NULL keys are rejected upstream, so ``left_anti``
    matches ``NOT IN`` here."""
    cur = current_rows(dim, spec)
    if batch_col is None:
        return cur.join(src.select(*spec.keys), list(spec.keys), "left_anti")
    if batches is None:
        batches = [r[0] for r in src.select(batch_col).distinct().collect()]
    every = F.array(*[F.lit(b).cast(src.schema[batch_col].dataType) for b in batches])
    seen = src.groupBy(*spec.keys).agg(F.collect_set(batch_col).alias("_seen"))
    missing = F.array_except(every, F.coalesce(F.col("_seen"), F.array_except(every, every)))
    return cur.join(seen, list(spec.keys), "left").withColumn(batch_col, F.explode(missing)).drop("_seen")
