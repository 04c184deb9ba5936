"""Timeline rebuild: Type 2 history from dated events.

An event is (key, time, values) or a delete marker.  Per key in time order a
value event that repeats the previous state is dropped, a delete with nothing
open is dropped, and every remaining value event is a version that lasts until
the next remaining event.  Because the result depends only on the set of
events, it does not matter in which order or in how many batches they arrived;
that is what makes late arrivals, backfills and stream restarts exact.

The neighbour lookups use ``with_neighbours``, which splits a hot key's
timeline into time buckets instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.hashing import hashdiff
from dimkeeper.functions.sequence import SLICE, dealt_by_slice, with_neighbours
from dimkeeper.operators.dedup import dedup_latest
from dimkeeper.spec import DimSpec


def versions_from_events(
    events: DataFrame,
    spec: DimSpec,
    time_col: str,
    delete_col: str | None = None,
    bucket: Column | str | bool = True,
    drop_repeats: bool = True,
) -> DataFrame:
    """Versions from events with one row per (key, time).

    With ``drop_repeats`` a value event equal to the state before it is not a
    new version; without, every value event opens a version.

    ``events`` holds keys, ``time_col``, the tracked values and optionally a
    boolean ``delete_col``.  Output: keys, tracked values, digest, valid_from,
    valid_to (next remaining event, NULL for the last), is_current."""
    keys = list(spec.keys)
    h = spec.hash_col or "hashdiff"
    ev = events.withColumn(h, hashdiff(spec.tracked))
    is_del = F.coalesce(F.col(delete_col), F.lit(False)) if delete_col else F.lit(False)
    ev = ev.withColumn("_is_del", is_del)
    ev = with_neighbours(ev, keys, [time_col], [h, "_is_del"], prev="_prev", bucket=bucket)
    prev_open_same = (~F.col("_prev._is_del")) & (F.col("_prev." + h) == F.col(h))
    if drop_repeats:
        keep_value = ~F.col("_is_del") & (F.col("_prev").isNull() | F.col("_prev._is_del") | ~prev_open_same)
    else:
        keep_value = ~F.col("_is_del")
    keep_delete = F.col("_is_del") & F.col("_prev").isNotNull() & ~F.col("_prev._is_del")
    kept = ev.where(keep_value | keep_delete).drop("_prev")
    kept = with_neighbours(kept, keys, [time_col], [time_col], next="_next", bucket=bucket)
    vt = F.col("_next." + time_col)
    return kept.where(~F.col("_is_del")).select(
        *keys,
        *[F.col(c) for c in spec.tracked],
        F.col(h),
        F.col(time_col).alias(spec.valid_from),
        vt.alias(spec.valid_to),
        vt.isNull().alias(spec.current_flag),
    )


def latest_observation(log: DataFrame, spec: DimSpec, time_col: str, seq_col: str) -> DataFrame:
    """One observation per (key, time): the greatest ``seq_col``; exact
    redeliveries (same ``seq_col``) collapse."""
    return dedup_latest(log, list(spec.keys) + [time_col], [F.col(seq_col).desc_nulls_last()])


def scd2_backfill(
    log: DataFrame,
    spec: DimSpec,
    time_col: str = "observed_at",
    seq_col: str = "observation_id",
    bucket: Column | bool = True,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Full Type 2 history of every key from a dated observation log.

    Arrival order, late rows and redeliveries do not change the result.  By default
    the log is shuffled once, and only keys with many rows are sliced (``counted`` is
    passed on to ``dealt_by_slice``)."""
    if bucket is True:
        bucket, counted = SLICE, log if counted is None else counted
        events = log.select(*spec.keys, time_col, seq_col, *spec.tracked)
        dealt = dealt_by_slice(events, spec.keys, time_col, counted, total=counted.count())
        ev = dedup_latest(dealt, [SLICE, time_col], [F.col(seq_col).desc_nulls_last()]).drop(seq_col)
    else:
        ev = latest_observation(log, spec, time_col, seq_col).select(*spec.keys, time_col, *spec.tracked)
    return versions_from_events(ev, spec, time_col, bucket=bucket)


def rebuild_keys(
    history: DataFrame,
    log: DataFrame,
    touched: DataFrame,
    spec: DimSpec,
    time_col: str = "observed_at",
    seq_col: str = "observation_id",
) -> DataFrame:
    """Replace the history of the ``touched`` keys by a rebuild from every
    observation received for them; other keys' rows pass through unchanged.

    ``log`` is every observation received so far (including the new batch)."""
    keys = list(spec.keys)
    t = touched.select(*keys).distinct()
    received = log.join(t.hint("shuffle_hash"), keys, "left_semi")  # holds the keys in memory, and doesn't sort the log
    rebuilt = scd2_backfill(received, spec, time_col, seq_col, counted=log)
    kept = history.join(t, keys, "left_anti").select(*history.columns)
    return kept.unionByName(rebuilt.select(*history.columns))


def scd2_late_arriving(
    dim: DataFrame,
    late: DataFrame,
    spec: DimSpec,
    as_of,
    time_col: str = "observed_at",
    seq_col: str = "observation_id",
) -> DataFrame:
    """Slot late observations into an existing Type 2 history without its log.

    Every stored version stays, with its surrogate key and load stamp.  A late row
    that repeats the state before it adds nothing; one that equals the version
    after it moves that version's start back; any other becomes a version of its
    own, up to the next version or the soft delete that follows it, with a new key
    and ``as_of``.  The version it falls into ends there; all other windows and
    flags stay as stored, defective ones too.  At the instant of a stored version
    the stored one counts.  Without the full log a late row lasts until the next
    stored boundary."""
    from dimkeeper.operators.keys import assign_surrogate_keys, max_key

    keys, h = list(spec.keys), spec.hash_col or "hashdiff"
    vf, vt = spec.valid_from, spec.valid_to
    obs = latest_observation(late, spec, time_col, seq_col)
    touched = obs.select(*keys).distinct()
    old = dim.join(touched, keys, "left_semi")

    # Events per key in order of time: a soft delete (0), a stored version (1), a late row (2).
    at, digest = F.col(time_col), hashdiff(spec.tracked)
    counted = dim.select(*keys).unionByName(late.select(*keys))
    old = dealt_by_slice(old, keys, vf, counted)
    following = with_neighbours(old, keys, [vf, spec.surrogate_key], [vf], next="_n", bucket=SLICE)
    old = old.drop(SLICE)
    gap = (F.col(vt) > F.col(vf)) & (F.col("_n").isNull() | (F.col(vt) < F.col("_n." + vf)))
    deletes = following.where(gap).select(*keys, F.col(vt).alias(time_col), F.lit(0).alias("_kind"))
    stored = old.withColumns({time_col: F.col(vf), "_kind": F.lit(1), "_digest": digest})
    added = (
        obs.select(*keys, time_col, *spec.tracked).join(stored.select(*keys, time_col), keys + [time_col], "left_anti")
        .withColumns({"_kind": F.lit(2), "_digest": digest})
    )
    events = stored.unionByName(added, allowMissingColumns=True).unionByName(deletes, allowMissingColumns=True)
    order, values = [time_col, "_kind", spec.surrogate_key], [time_col, "_kind", "_digest"]
    events = with_neighbours(dealt_by_slice(events, keys, time_col, counted), keys, order, values, prev="_p", bucket=SLICE)
    repeat = (F.col("_kind") == 2) & F.coalesce((F.col("_p._kind") > 0) & (F.col("_p._digest") == F.col("_digest")), F.lit(False))
    events = with_neighbours(events.where(~repeat).drop("_p"), keys, order, values, prev="_p", next="_n", bucket=SLICE)
    same_as = lambda side, kind: F.coalesce(
        (F.col(f"{side}._kind") == kind) & (F.col(f"{side}._digest") == F.col("_digest")), F.lit(False)
    )
    cut = F.coalesce(F.col("_n._kind") == 2, F.lit(False)) & (F.col(vt).isNull() | (F.col(vt) > F.col("_n." + time_col)))
    kept = events.where("_kind = 1").withColumns({
        vf: F.when(same_as("_p", 2), F.col("_p." + time_col)).otherwise(F.col(vf)),
        vt: F.when(cut, F.col("_n." + time_col)).otherwise(F.col(vt)),
        spec.current_flag: F.col(spec.current_flag) & ~cut,
    })
    fresh = events.where((F.col("_kind") == 2) & ~same_as("_n", 1)).withColumns({
        vf: at, vt: F.col("_n." + time_col), h: F.col("_digest"), spec.current_flag: F.col("_n").isNull(),
        spec.created_col: F.lit(as_of).cast("timestamp_ntz"),
    }).select(*[c for c in dim.columns if c != spec.surrogate_key])
    fresh = assign_surrogate_keys(fresh, spec.surrogate_key, keys + [vf], max_key(dim, spec.surrogate_key))
    untouched = dim.join(touched, keys, "left_anti").select(*dim.columns)
    return untouched.unionByName(kept.select(*dim.columns)).unionByName(fresh.select(*dim.columns))


def compact_versions(
    dim: DataFrame, spec: DimSpec, order: Sequence[str] | None = None
) -> DataFrame:
    """Merge runs of adjacent versions with equal values into one version.

    A row continues its predecessor's run when their recomputed digests match
    and the predecessor's ``valid_to`` equals its ``valid_from``.  A run keeps
    its first row's surrogate key, values and ``valid_from`` and its last row's
    ``valid_to`` and flag.  Done with two neighbour passes: mark run starts and
    run ends, then each start takes the end that follows it."""
    keys = list(spec.keys)
    h = spec.hash_col or "hashdiff"
    order = list(order) if order else [spec.valid_from, spec.surrogate_key]
    vf, vt, cf = spec.valid_from, spec.valid_to, spec.current_flag
    d = dim.withColumn(h, hashdiff(spec.tracked))
    d = with_neighbours(d, keys, order, [h, vf, vt], prev="_p", next="_n")
    joins_prev = F.col("_p").isNotNull() & (F.col("_p." + h) == F.col(h)) & (F.col("_p." + vt) == F.col(vf))
    joins_next = F.col("_n").isNotNull() & (F.col("_n." + h) == F.col(h)) & (F.col(vt) == F.col("_n." + vf))
    d = d.withColumn("_start", ~F.coalesce(joins_prev, F.lit(False))).withColumn(
        "_end", ~F.coalesce(joins_next, F.lit(False))
    )
    marked = d.where(F.col("_start") | F.col("_end")).drop("_p", "_n")
    marked = with_neighbours(marked, keys, order, [vt, cf], next="_e")
    starts = marked.where("_start")
    out_cols = [c for c in dim.columns]
    return starts.select(
        *[
            F.when(F.col("_end"), F.col(c)).otherwise(F.col("_e." + c)).alias(c) if c in (vt, cf)
            else F.col(c)
            for c in out_cols
        ]
    )


def repair_versions(dim: DataFrame, spec: DimSpec, into: str = "repaired") -> DataFrame:
    """Cuts overlapping versions so that each key has at most one at any instant.

    A version ends where the next one of its key starts, if not before; gaps
    stay.  Its flag and digest are made to agree with its window and values.
    Column ``into`` is false for the versions set apart, which come as stored:
    those that were never valid, and those that the next version replaces at once."""
    vf, vt, h = spec.valid_from, spec.valid_to, spec.hash_col or "hashdiff"
    never = F.coalesce(F.col(vt) <= F.col(vf), F.lit(False))
    ordered = with_neighbours(dim.where(~never), list(spec.keys), [vf, spec.surrogate_key], [vf], next="_n")
    ordered = ordered.withColumn("_end", F.least(vt, F.col("_n." + vf)))  # the earlier one; NULL only if both are
    kept = F.col("_end").isNull() | (F.col("_end") > F.col(vf))
    mended = {vt: F.col("_end"), spec.current_flag: F.col("_end").isNull(), h: hashdiff(spec.tracked)}
    columns = [F.when(kept, mended[c]).otherwise(F.col(c)).alias(c) if c in mended else F.col(c) for c in dim.columns]
    return ordered.select(*columns, kept.alias(into)).unionByName(dim.where(never).withColumn(into, F.lit(False)))
