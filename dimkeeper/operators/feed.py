"""Change feeds: the row changes between two states of a table.

An update is a DELETE of the old row plus an INSERT of the new one, both with
``is_update`` true; lone inserts and deletes have ``is_update`` false.
Applying a feed to the old state gives the new state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.compare import differs


def _ts(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("timestamp_ntz")


def change_feed(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    change_ts,
    compare: Sequence[str] | None = None,
    join_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Feed between ``old`` and ``new`` (same columns, one row per key).

    ``compare`` lists the compared columns (default: every non-key column);
    values compare exactly and NULL-safely.  ``change_ts`` is a value or a
    Column of the joined row (e.g. a batch column).  ``join_keys`` adds columns
    to match on besides ``keys`` (a batch id when diffing many pairs at once).
    """
    keys = list(keys)
    jk = keys + list(join_keys or [])
    cols = [c for c in new.columns if c not in jk]
    compare = list(compare) if compare is not None else cols
    o = old.select(*jk, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_o_in"))
    n = new.select(*jk, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_n_in"))
    j = o.join(n, jk, "full_outer")
    o_in = F.coalesce(F.col("_o_in"), F.lit(False))
    n_in = F.coalesce(F.col("_n_in"), F.lit(False))
    upd = o_in & n_in & differs([(f"_o_{c}", f"_n_{c}") for c in compare])
    ts = _ts(change_ts)

    def row(prefix: str, action: str) -> Column:
        return F.struct(
            *[F.col(c).alias(c) for c in jk],
            *[F.col(f"{prefix}{c}").alias(c) for c in cols],
            F.lit(action).alias("action"),
            upd.alias("is_update"),
            ts.alias("change_ts"),
        )

    dels = F.when(o_in & (~n_in | upd), row("_o_", "DELETE"))
    ins = F.when(n_in & (~o_in | upd), row("_n_", "INSERT"))
    out = j.select(F.inline(F.array_compact(F.array(dels, ins))))
    return out.select(*[c for c in new.columns], "action", "is_update", "change_ts")


def pair_with_previous(batches: Sequence) -> dict:
    """Map each batch value to the one before it (sorted ascending)."""
    b = sorted(batches)
    return {b[i]: b[i - 1] for i in range(1, len(b))}


def shift_to_next_batch(df: DataFrame, batch_col: str, batches: Sequence) -> DataFrame:
    """Re-label each row with the batch that follows its own, so that joining on
    the batch column pairs every batch with its predecessor.  The last batch
    has no successor and drops out.  ``batches`` is the short list of batch
    values (one per extract), turned into a literal map."""
    b = sorted(batches)
    typ = df.schema[batch_col].dataType
    pairs = []
    for i in range(len(b) - 1):
        pairs += [F.lit(b[i]).cast(typ), F.lit(b[i + 1]).cast(typ)]
    if not pairs:
        return df.where(F.lit(False))
    nxt = F.try_element_at(F.create_map(*pairs), F.col(batch_col))
    return df.withColumn(batch_col, nxt).where(F.col(batch_col).isNotNull())
