"""Keyed merge: Types 1, 3 and 4 (current-state tables, one row per key).

One left join of the dimension to the deduplicated source updates existing
rows in a single projection; an anti join finds new keys, which get surrogate
keys and are appended.  Inputs that are stored by key (``write_dealt``) are
joined without a shuffle, and the result is dealt out by key again.  Unchanged keys and keys
absent from the source keep their row and their stamp, which is what makes a
rerun of the same extract change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.compare import differs, differs_loose
from dimkeeper.operators.keys import assign_surrogate_keys, max_key
from dimkeeper.spec import DimSpec


def _ts(as_of) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _change_test(spec: DimSpec, compare: str) -> Column:
    pairs = [(f"_t_{c}", f"_s_{c}") for c in spec.tracked]
    if compare == "columns":
        return differs(pairs)
    if compare == "loose":
        return differs_loose(pairs)
    raise ValueError(f"compare must be 'columns' or 'loose', not {compare!r}")


def check_keys(src: DataFrame, spec: DimSpec) -> DataFrame:
    """Reject NULL natural keys lazily: the load fails if any reaches it."""
    bad = F.lit(False)
    for k in spec.keys:
        bad = bad | F.col(k).isNull()
    return src.where(F.when(bad, F.raise_error(F.lit("NULL natural key in source"))).otherwise(F.lit(True)))


def keyed_merge(
    dim: DataFrame,
    src: DataFrame,
    spec: DimSpec,
    as_of,
    compare: str = "columns",
    shift: str = "on_change",
    insert_new: bool = True,
    update_matched: bool = True,
) -> DataFrame:
    """Next state of a one-row-per-key dimension.

    * new keys are inserted with their source values, a new surrogate key and
      ``updated_col = as_of`` (previous-value columns NULL);
    * matched keys whose tracked values differ (``compare``: NULL-safe
      ``columns`` or ``loose``) take the source values of the tracked columns
      and ``as_of``; insert-only columns keep their stored value;
    * Type 3 columns (``spec.previous``): when the column itself changed, its
      old value moves to the previous-value column and the changed-at column
      becomes ``as_of``; with ``shift="any"`` any tracked change moves the old
      value, while the changed-at column still moves only with the column;
    * other keys keep their row unchanged.

    ``src`` must hold one row per key (see ``dedup_extract``)."""
    keys = list(spec.keys)
    attrs = list(spec.attributes)
    src = check_keys(src, spec)
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in attrs]).withColumn("_s_in", F.lit(True))
    out_cols = dim.columns
    t_cols = [c for c in out_cols if c not in keys]
    t = dim.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in t_cols])

    # Existing rows, updated in one projection that reads only old values.
    j = t.join(s, keys, "left")
    matched = F.coalesce(F.col("_s_in"), F.lit(False))
    changed = matched & F.coalesce(_change_test(spec, compare), F.lit(False)) if update_matched else F.lit(False)
    sel = []
    for c in out_cols:
        if c in keys:
            sel.append(F.col(c))
        elif c in spec.tracked:
            sel.append(F.when(changed, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c == spec.updated_col:
            sel.append(F.when(changed, _ts(as_of)).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            sel.append(F.col(f"_t_{c}").alias(c))
    if shift not in ("any", "on_change"):
        raise ValueError(f"shift must be 'on_change' or 'any', not {shift!r}")
    idx = {c: i for i, c in enumerate(out_cols)}
    for col, (prev_col, at_col) in spec.previous.items():
        col_changed = changed & ~F.col(f"_t_{col}").eqNullSafe(F.col(f"_s_{col}"))
        moves = changed if shift == "any" else col_changed
        sel[idx[prev_col]] = F.when(moves, F.col(f"_t_{col}")).otherwise(F.col(f"_t_{prev_col}")).alias(prev_col)
        sel[idx[at_col]] = F.when(col_changed, _ts(as_of)).otherwise(F.col(f"_t_{at_col}")).alias(at_col)
    updated = j.select(*sel)
    if not insert_new:
        return updated

    # New keys: source rows with no stored row.
    new = s.join(t.select(*keys), keys, "left_anti")
    if spec.surrogate_key and spec.surrogate_key in out_cols:
        new = assign_surrogate_keys(new, spec.surrogate_key, keys, max_key(dim, spec.surrogate_key)).repartition(*keys)
    types = {f.name: f.dataType for f in dim.schema.fields}
    nsel = []
    for c in out_cols:
        if c in keys or c == spec.surrogate_key:
            nsel.append(F.col(c))
        elif c in attrs:
            nsel.append(F.col(f"_s_{c}").alias(c))
        elif c == spec.updated_col:
            nsel.append(_ts(as_of).alias(c))
        else:  # previous-value and changed-at columns start empty
            nsel.append(F.lit(None).cast(types[c]).alias(c))
    inserted = new.select(*nsel)
    return updated.unionByName(inserted)


def log_old_values(
    dim: DataFrame,
    src: DataFrame,
    spec: DimSpec,
    as_of,
    changed_by: str = "pipeline",
    changed_at_col: str = "changed_at",
    changed_by_col: str = "changed_by",
) -> DataFrame:
    """Type 4 history rows: the stored (old) tracked values of every matched key
    whose tracked values differ, stamped ``as_of`` and ``changed_by``.  New and
    vanished keys log nothing; a change of an insert-only column logs nothing."""
    keys = list(spec.keys)
    t = dim.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in spec.tracked])
    s = src.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in spec.tracked])
    j = t.join(s, keys, "inner").where(_change_test(spec, "columns"))
    return j.select(
        *keys,
        *[F.col(f"_t_{c}").alias(c) for c in spec.tracked],
        _ts(as_of).alias(changed_at_col),
        F.lit(changed_by).cast("string").alias(changed_by_col),
    )
