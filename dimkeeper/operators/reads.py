"""Reading dimensions: current rows, timelines and point-in-time views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.sequence import with_neighbours
from dimkeeper.operators.asof import sliced
from dimkeeper.operators.dedup import dedup_latest
from dimkeeper.spec import DimSpec


def _ts(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("timestamp_ntz")


def valid_at(spec: DimSpec, ts, prefix: str = "") -> Column:
    """Half-open window test: ``valid_from <= ts < valid_to`` (open when NULL)."""
    vf, vt = F.col(prefix + spec.valid_from), F.col(prefix + spec.valid_to)
    return (vf <= _ts(ts)) & (vt.isNull() | (_ts(ts) < vt))


def scd2_current(dim: DataFrame, spec: DimSpec = DimSpec()) -> DataFrame:
    """Rows flagged current (the flag decides, not ``valid_to``)."""
    return dim.where(F.col(spec.current_flag))


def scd2_as_of(dim: DataFrame, ts, spec: DimSpec = DimSpec()) -> DataFrame:
    """The dimension as it was at ``ts``; ``is_current`` is not consulted, and a
    row closed exactly at ``ts`` is out while its successor is in."""
    return dim.where(valid_at(spec, ts))


def scd2_timeline(dim: DataFrame, spec: DimSpec = DimSpec(), position: str = "version_no") -> DataFrame:
    """Every version with its 1-based position in its key's validity order
    (ties by surrogate key)."""
    order = [spec.valid_from] + ([spec.surrogate_key] if spec.surrogate_key else [])
    return with_neighbours(dim, spec.keys, order, [spec.valid_from], position=position)


def scd2_lookup(
    facts: DataFrame,
    dim: DataFrame,
    spec: DimSpec,
    ts_col: str,
    columns: Sequence[str],
    fact_key: str | None = None,
) -> DataFrame:
    """Attach to each fact row the version valid at its own time ``ts_col``.

    Facts with no version (NULL or unknown key, or earlier than the first version)
    keep one row with NULL version columns.  Both sides meet by key and slice of
    time, so the facts of a key with a long history don't meet all of its versions."""
    key = spec.keys[0] if fact_key is None else fact_key
    d = dim.select(
        F.col(spec.keys[0]).alias("_d_key"),
        F.col(spec.valid_from).alias("_d_vf"),
        F.col(spec.valid_to).alias("_d_vt"),
        *[F.col(c).alias(f"_d_{c}") for c in columns],
    )
    f, d = sliced(facts, d, key, ts_col, "_d_key", "_d_vf", "_d_vt", into="_slice")
    d = d.withColumnRenamed("_slice", "_d_slice")
    t = F.col(ts_col)
    cond = (
        (F.col(key) == F.col("_d_key"))
        & (F.col("_slice") == F.col("_d_slice"))
        & (F.col("_d_vf") <= t)
        & (F.col("_d_vt").isNull() | (t < F.col("_d_vt")))
    )
    j = f.join(d, cond, "left")
    return j.select(*facts.columns, *[F.col(f"_d_{c}").alias(c) for c in columns])


def scd3_transitions(dim: DataFrame, keys: Sequence[str], col: str, prev_col: str, at_col: str) -> DataFrame:
    """Before and after values of each key's last recorded change."""
    return dim.where(F.col(at_col).isNotNull()).select(*keys, prev_col, col, at_col)


def scd4_last_logged(history: DataFrame, keys: Sequence[str], ts, at_col: str = "changed_at",
                     key_col: str = "history_key") -> DataFrame:
    """Latest history row per key with ``at_col <= ts`` (ties: greatest
    ``key_col``).  In an old-value history this is one version stale."""
    h = history.where(F.col(at_col) <= _ts(ts))
    return dedup_latest(h, keys, [F.col(at_col).desc(), F.col(key_col).desc()])


def scd4_as_of(
    current: DataFrame,
    history: DataFrame,
    spec: DimSpec,
    ts,
    at_col: str = "changed_at",
    key_col: str = "history_key",
    source_col: str = "source",
) -> DataFrame:
    """Tracked values at ``ts`` from a current table and its old-value history.

    The earliest history row after ``ts`` (ties: smallest ``key_col``) holds the
    state it replaced, so it wins; without one the current row is still valid.
    Keys only in history are absent; whether a key existed at ``ts`` is unknown."""
    keys = list(spec.keys)
    later = history.where(F.col(at_col) > _ts(ts))
    first = dedup_latest(later, keys, [F.col(at_col).asc(), F.col(key_col).asc()])
    h = first.select(*keys, *[F.col(c).alias(f"_h_{c}") for c in spec.tracked], F.lit(True).alias("_h_in"))
    j = current.select(*keys, *spec.tracked).join(h, keys, "left")
    hit = F.coalesce(F.col("_h_in"), F.lit(False))
    return j.select(
        *keys,
        *[F.when(hit, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) for c in spec.tracked],
        F.when(hit, F.lit("history")).otherwise(F.lit("current")).alias(source_col),
    )


class RetentionError(ValueError):
    """The requested instant is outside the retained snapshots."""


def snapshot_as_of(snapshots: DataFrame, ts, retention_days: int, snap_col: str = "snapshot_ts") -> DataFrame:
    """The retained extract with the greatest ``snap_col <= ts``.

    Refuses (raises ``RetentionError``) when no extract is at or before ``ts``,
    or ``ts`` is older than ``retention_days`` before the latest extract.  Two
    scalars are computed first; the final filter on ``snap_col`` prunes
    partitions when the extracts are stored partitioned by it."""
    row = snapshots.agg(
        F.max(snap_col).alias("latest"),
        F.max(F.when(F.col(snap_col) <= _ts(ts), F.col(snap_col))).alias("chosen"),
    ).first()
    latest, chosen = row["latest"], row["chosen"]
    if chosen is None:
        raise RetentionError(f"no extract at or before {ts}")
    from datetime import timedelta

    if ts < latest - timedelta(days=retention_days):
        raise RetentionError(f"{ts} is older than the {retention_days}-day retention before {latest}")
    return snapshots.where(F.col(snap_col) == _ts(chosen))
