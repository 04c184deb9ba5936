"""Type 2: versioned rows with half-open validity windows ``[valid_from, valid_to)``.

Run clock (``version_merge``): the load time ``as_of`` opens and closes
versions.  The current rows are split from closed history, which passes through
untouched.  Current rows and source rows then share one shuffle by key: a current
row stays or closes, a source row becomes the opened version or drops out, and new
versions are numbered, all on the same partitions.

Event clock (``scd2_delta`` / ``scd2_incremental``): the source's ``updated_at``
opens versions, and the load returns only the rows to write, merged on
``(key, valid_from)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkeeper.functions.compare import differs
from dimkeeper.functions.hashing import hashdiff
from dimkeeper.operators.keyed import check_keys
from dimkeeper.operators.keys import BUCKET, assign_surrogate_keys, key_bucket, max_key, running_key
from dimkeeper.spec import DimSpec

DELETE_MODES = ("ignore", "close", "flag", "terminal")


def _ts(v) -> Column:
    return F.lit(v).cast("timestamp_ntz")


def _typed_null(schema: StructType, c: str) -> Column:
    return F.lit(None).cast(schema[c].dataType)


def _prep_source(src: DataFrame, spec: DimSpec) -> DataFrame:
    """Keys plus source values as ``_s_<col>`` and the source digest as ``_s_hash``."""
    s = check_keys(src, spec)
    cols = list(spec.tracked) + [c for c in spec.payload if c not in spec.tracked]
    if spec.event_time in src.columns and spec.event_time not in cols:
        cols.append(spec.event_time)
    return s.select(
        *spec.keys,
        *[c for c in s.columns if c == BUCKET],
        *[F.col(c).alias(f"_s_{c}") for c in cols],
        hashdiff(spec.tracked).alias("_s_hash"),
    )


def _open_rows(rows: DataFrame, dim: DataFrame, spec: DimSpec, valid_from: Column, as_of) -> DataFrame:
    """Open versions in the dimension's layout from source-side columns ``_s_*``."""
    sel = []
    for c in dim.columns:
        if c in spec.keys:
            sel.append(F.col(c))
        elif c == spec.hash_col:
            sel.append(F.col("_s_hash").alias(c))
        elif c == spec.valid_from:
            sel.append(valid_from.alias(c))
        elif c == spec.valid_to:
            sel.append(_typed_null(dim.schema, c).alias(c))
        elif c == spec.current_flag:
            sel.append(F.lit(True).alias(c))
        elif c == spec.created_col:
            sel.append(_ts(as_of).alias(c))
        elif c == spec.surrogate_key:
            sel.append(_typed_null(dim.schema, c).alias(c))
        elif f"_s_{c}" in rows.columns:
            sel.append(F.col(f"_s_{c}").alias(c))
        else:
            sel.append(_typed_null(dim.schema, c).alias(c))
    return rows.select(*sel)


def version_merge(
    dim: DataFrame,
    src: DataFrame,
    spec: DimSpec,
    as_of,
    compare: str = "hash",
    deletes: str = "close",
    mode: str = "merge",
    flag_col: str = "is_deleted",
    deleted_status: tuple[str, str] = ("account_status", "deleted"),
    keep_closed: bool = True,
    key_floor: Column | int | None = None,
    held: DataFrame | None = None,
) -> DataFrame:
    """Next state of a Type 2 dimension on the run clock.

    ``src`` holds one row per key.  A key is *changed* when it has no current
    row or, by ``compare`` ("hash": stored digest vs source digest; "columns":
    tracked values NULL-safely), any current row differs.

    mode="merge": every current row of a changed key closes at ``as_of`` and one
    version opens at ``as_of``.  mode="two_pass": only current rows that differ
    close, and a version opens only for keys left without a current row (this is
    "expire, then insert" run as one plan).

    deletes (keys current in ``dim`` but absent from ``src``):
    "ignore" keeps them open; "close" closes them; "flag" closes them and marks
    the closed row in ``flag_col`` (added, false elsewhere); "terminal" closes
    them and opens a terminal version whose ``deleted_status`` column holds the
    deleted marker, unless the latest current row already holds it.

    New versions get ``created_col = as_of`` and surrogate keys above every
    stored key (or above ``key_floor`` when the caller passes only part of the
    dimension).  ``keep_closed=False`` returns only the rows derived from
    current rows (updated and opened), for stores that append closed history
    instead of rewriting it.  Deletes are only meaningful for full snapshots; pass
    ``deletes="ignore"`` for partial sources.

    ``held`` lists keys that the source has, but without values fit to load: they
    are not in ``src``, and their versions stay as they are."""
    if deletes not in DELETE_MODES:
        raise ValueError(f"deletes must be one of {DELETE_MODES}")
    if mode not in ("merge", "two_pass"):
        raise ValueError("mode must be 'merge' or 'two_pass'")
    keys = list(spec.keys)
    flag, vf, vt = spec.current_flag, spec.valid_from, spec.valid_to
    s = _prep_source(src, spec)
    values = [c for c in s.columns if c not in (*keys, BUCKET)]
    is_cur = F.coalesce(F.col(flag), F.lit(False))
    cur, rest = dim.where(is_cur), dim.where(~is_cur)

    # Both sides go through one shuffle, unless they are stored by bucket; everything below works on its partitions.
    dealt = [BUCKET] if BUCKET in dim.columns and BUCKET in src.columns and held is None else []
    both = cur.select(*keys, *dealt, F.struct(*dim.columns).alias("_row")).unionByName(
        s.select(*keys, *dealt, F.struct(*values).alias("_src")), allowMissingColumns=True
    )
    if held is not None:
        both = both.unionByName(held.select(*keys).distinct().withColumn("_held", F.lit(True)), allowMissingColumns=True)
    if not dealt:
        both = both.withColumn(BUCKET, key_bucket(keys)).repartition(BUCKET)
    by_key = Window.partitionBy(BUCKET, *keys)
    is_row, is_src = F.col("_row").isNotNull(), F.col("_src").isNotNull()
    j = both.withColumn("_new", F.first("_src", ignorenulls=True).over(by_key))
    if compare == "hash":
        row_diff = ~F.col(f"_row.{spec.hash_col}").eqNullSafe(F.col("_new._s_hash"))
    elif compare == "columns":
        row_diff = differs([(f"_row.{c}", f"_new._s_{c}") for c in spec.tracked])
    else:
        raise ValueError("compare must be 'hash' or 'columns'")
    absent = F.col("_new").isNull()
    j = j.withColumn("_differs", is_row & ~absent & row_diff)
    if held is not None:
        j = j.withColumn("_kept", F.max("_held").over(by_key))
        absent = absent & F.col("_kept").isNull()
    if mode == "merge":
        # A key opens a version if any current row differs or there is none; all current rows close.
        j = j.withColumn("_changed", F.max("_differs").over(by_key)).withColumn("_stays", F.max(is_row).over(by_key) & ~F.col("_changed"))
    else:
        j = j.withColumn("_changed", F.col("_differs")).withColumn("_stays", F.max(is_row & ~F.col("_differs")).over(by_key))

    close_absent = F.lit(deletes != "ignore")
    extra = F.lit(False)  # a terminal version besides the row itself
    if deletes == "terminal":
        status, marker = deleted_status
        newest = F.struct(f"_row.{vf}", *([f"_row.{spec.surrogate_key}"] if spec.surrogate_key else []), F.monotonically_increasing_id())
        j = j.withColumn("_at", newest).withColumn("_latest", F.max(F.struct("_at", f"_row.{status}")).over(by_key))
        close_absent = ~F.col(f"_latest.{status}").eqNullSafe(F.lit(marker))
        copies = F.when(absent & close_absent & (F.col("_at") == F.col("_latest._at")), F.array(F.lit(False), F.lit(True)))
        j = j.withColumn("_extra", F.explode(F.coalesce(copies, F.array(F.lit(False)))))
        extra = F.col("_extra")
    j = j.where(is_row | (is_src & ~F.col("_stays"))).withColumn("_opens", is_src | extra).withColumn(
        "_close", ~F.col("_opens") & F.when(absent, close_absent).otherwise(F.col("_changed"))
    )

    def opened(c: str) -> Column:
        """A column of a version that opens now."""
        if c in (*keys, BUCKET):
            return F.col(c)
        fixed = {vf: _ts(as_of), flag: F.lit(True), spec.created_col: _ts(as_of)}
        if c in fixed:
            return fixed[c]
        found = F.col("_src._s_hash") if c == spec.hash_col else F.col(f"_src._s_{c}") if f"_s_{c}" in values else _typed_null(dim.schema, c)
        if deletes == "terminal" and (c in spec.attributes or c in spec.payload or c == spec.hash_col):
            kept = {t: F.lit(marker) if t == status else F.col(f"_row.{t}") for t in spec.tracked}
            last = hashdiff([kept[t] for t in spec.tracked]) if c == spec.hash_col else kept.get(c, F.col(f"_row.{c}"))
            found = F.when(extra, last).otherwise(found)
        return found

    def stored(c: str) -> Column:
        ends = {vt: _ts(as_of), flag: F.lit(False)}
        return F.when(F.col("_close"), ends[c]).otherwise(F.col(f"_row.{c}")) if c in ends else F.col(f"_row.{c}")

    out = {c: F.when(F.col("_opens"), opened(c)).otherwise(stored(c)) for c in dim.columns}
    if spec.surrogate_key in dim.columns:
        floor = key_floor if key_floor is not None else max_key(dim, spec.surrogate_key)
        out[spec.surrogate_key] = F.when(F.col("_opens"), running_key(F.col("_opens"), keys, floor)).otherwise(F.col(f"_row.{spec.surrogate_key}"))
    if deletes == "flag":
        out[flag_col] = F.col("_close") & absent
        rest = rest.withColumn(flag_col, F.lit(False))
    written = j.select(*[v.alias(c) for c, v in out.items()])
    return written if not keep_closed else rest.unionByName(written)


def scd2_expire(dim: DataFrame, src: DataFrame, spec: DimSpec, as_of) -> DataFrame:
    """Pass one of the two-pass load: close current rows whose key is in the
    source and whose stored digest differs from the source digest.  No row is
    added."""
    keys = list(spec.keys)
    s = _prep_source(src, spec).select(*keys, "_s_hash")
    j = dim.join(s, keys, "left")
    close = F.coalesce(F.col(spec.current_flag), F.lit(False)) & F.col("_s_hash").isNotNull() & (
        ~F.col(spec.hash_col).eqNullSafe(F.col("_s_hash"))
    )
    return j.select(
        *[
            F.when(close, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == spec.valid_to
            else F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == spec.current_flag
            else F.col(c)
            for c in dim.columns
        ]
    )


def scd2_insert_open(dim: DataFrame, src: DataFrame, spec: DimSpec, as_of) -> DataFrame:
    """Pass two: open a version for every source key with no current row."""
    keys = list(spec.keys)
    s = _prep_source(src, spec)
    cur = dim.where(F.coalesce(F.col(spec.current_flag), F.lit(False)))
    new = s.join(cur.select(*keys), keys, "left_anti")
    opened = _open_rows(new, dim, spec, _ts(as_of), as_of)
    if spec.surrogate_key and spec.surrogate_key in dim.columns:
        opened = assign_surrogate_keys(
            opened.drop(spec.surrogate_key), spec.surrogate_key, keys, max_key(dim, spec.surrogate_key)
        ).select(*dim.columns)
    return dim.unionByName(opened)


def scd2_soft_delete(dim: DataFrame, present: DataFrame, spec: DimSpec, batch_col: str, batches: Sequence) -> DataFrame:
    """Close current rows of keys missing from a sequence of full snapshots.

    Each current row closes at the first batch (ascending) that lacks its key;
    nothing is inserted, so a returning key stays closed.  Done in one pass:
    per key, the batches it appears in are collected (at most ``len(batches)``
    values) and the first missing one is ``array_min(array_except(all, seen))``."""
    keys = list(spec.keys)
    typ = present.schema[batch_col].dataType
    all_b = F.array_sort(F.array(*[F.lit(b).cast(typ) for b in batches]))
    seen = present.select(*keys, batch_col).distinct().groupBy(*keys).agg(F.collect_set(batch_col).alias("_seen"))
    j = dim.join(seen, keys, "left")
    none_seen = F.array_except(all_b, all_b)  # typed empty array
    first_missing = F.array_min(F.array_except(all_b, F.coalesce(F.col("_seen"), none_seen)))
    close = F.coalesce(F.col(spec.current_flag), F.lit(False)) & first_missing.isNotNull()
    return j.select(
        *[
            F.when(close, first_missing).otherwise(F.col(c)).alias(c) if c == spec.valid_to
            else F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == spec.current_flag
            else F.col(c)
            for c in dim.columns
        ]
    )


def scd2_initial_load(src: DataFrame, spec: DimSpec, layout: StructType) -> DataFrame:
    """Event-clock first load: every source row (one per key) becomes an open,
    current version starting at its own event time."""
    s = _prep_source(src, spec)
    empty = src.sparkSession.createDataFrame([], layout)
    return _open_rows(s, empty, spec, F.col(f"_s_{spec.event_time}"), None)


def scd2_delta(target: DataFrame, src: DataFrame, spec: DimSpec, on_late: str = "ignore") -> DataFrame:
    """Rows an event-clock load must write: for each changed key (no current
    version, or a different digest) whose event time is after its current
    ``valid_from``, the current version closed at the event time plus a new
    version opening there; equal time gives only the new version (it replaces
    the old one on merge); an earlier event time is late: ``on_late="ignore"``
    drops it, ``"error"`` fails the load.  New keys open at their event time."""
    keys = list(spec.keys)
    et = spec.event_time
    s = _prep_source(src, spec).drop("_s_hash")  # made after the join: a digest doesn't compress in the shuffle
    cur = target.where(F.coalesce(F.col(spec.current_flag), F.lit(False)))
    j = s.join(cur, keys, "left").withColumn("_s_hash", hashdiff([f"_s_{c}" for c in spec.tracked]))
    has_cur = F.col(spec.valid_from).isNotNull()
    changed = ~has_cur | ~F.col(spec.hash_col).eqNullSafe(F.col("_s_hash"))
    t_new = F.col(f"_s_{et}")
    late = has_cur & changed & (t_new < F.col(spec.valid_from))
    if on_late == "error":
        j = j.where(F.when(late, F.raise_error(F.lit("late source row; use on_late='ignore' or a backfill"))).otherwise(F.lit(True)))
    elif on_late != "ignore":
        raise ValueError("on_late must be 'ignore' or 'error'")
    j = j.where(changed & ~late)
    expire = j.where(has_cur & (t_new > F.col(spec.valid_from))).select(
        *[
            t_new.alias(c) if c == spec.valid_to
            else F.lit(False).alias(c) if c == spec.current_flag
            else F.col(c)
            for c in target.columns
        ]
    )
    opened = _open_rows(j, target, spec, t_new, None)
    return expire.unionByName(opened)


def merge_by_key(
    dim: DataFrame, delta: DataFrame, unique_key: Sequence[str], on_schema_change: str = "fail"
) -> DataFrame:
    """Upsert whole rows on a (composite) key: a delta row replaces every target
    row with its key, other target rows stay, other delta rows are inserted.

    Fails before touching anything if column names or types differ."""
    if on_schema_change != "fail":
        raise ValueError("only on_schema_change='fail' is supported")
    t = [(f.name, f.dataType.simpleString()) for f in dim.schema.fields]
    d = [(f.name, f.dataType.simpleString()) for f in delta.schema.fields]
    if sorted(t) != sorted(d):
        added = sorted(set(d) - set(t))
        dropped = sorted(set(t) - set(d))
        raise ValueError(f"schema change: delta adds/retypes {added}, drops {dropped}")
    keys = list(unique_key)
    kept = dim.join(delta.select(*keys).distinct(), keys, "left_anti").select(*dim.columns)
    return kept.unionByName(delta.select(*dim.columns))


def require_layout(target: DataFrame, layout: StructType) -> None:
    """Fails if the target's column names or types differ from ``layout``."""
    have = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in layout.fields]
    if sorted(have) != sorted(want):
        raise ValueError(f"schema change: target has {have}, the model has {want}")


def scd2_incremental(
    target: DataFrame | None, src: DataFrame, spec: DimSpec, layout: StructType, on_late: str = "ignore"
) -> DataFrame:
    """Event-clock Type 2 model: the full load when there is no target yet,
    else the target merged with ``scd2_delta`` on ``(key, valid_from)``.
    Fails if the target's column names or types differ from ``layout``."""
    if target is None:
        return scd2_initial_load(src, spec, layout)
    require_layout(target, layout)
    delta = scd2_delta(target, src, spec, on_late)
    return merge_by_key(target, delta, list(spec.keys) + [spec.valid_from])
