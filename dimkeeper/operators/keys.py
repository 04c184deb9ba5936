"""Surrogate keys for new rows.

Keys must be unique, larger than every key already issued, never change once
given, and not depend on how the data happens to be partitioned.  An
unpartitioned ``row_number()`` would meet that but runs in a single task, and
``monotonically_increasing_id`` depends on the partitioning.  Instead:

* each new row gets a bucket ``pmod(xxhash64(order), buckets)``; the bucket is
  a function of the row's natural key, so it is the same under any layout;
* rows are numbered inside their bucket (a window per bucket, in parallel);
* a bucket's offset is the number of new rows in lower buckets, computed from
  per-bucket counts (at most ``buckets`` rows, so the unpartitioned running sum
  over them and the broadcast of the result are bounded by ``buckets``).

So key = floor + offset(bucket) + row number: dense, unique and reproducible.

``running_key`` numbers rows that are already dealt out by bucket, without counting
them first.  Buckets take turns: the n-th new row of bucket b gets
floor + (n - 1) * buckets + b + 1.  These keys have gaps, but use their rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
#: Buckets of ``running_key``, which also bound how many tasks can share a load.
RUNNING_BUCKETS = 1 << 16
BUCKET = "_key_bucket"


def max_key(df: DataFrame, key_col: str) -> Column:
    """Largest key issued so far (0 for an empty table), as a scalar subquery
    evaluated inside the plan that uses it: no separate job, nothing collected."""
    return F.coalesce(df.select(F.max(key_col)).scalar(), F.lit(0)).cast("bigint")


def assign_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    floor: int | Column,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Give every row of ``rows`` a new key above ``floor`` in column ``key_col``.

    ``order_by`` must identify a row uniquely (the natural key of a load)."""
    order_by = list(order_by)
    base = floor if isinstance(floor, Column) else F.lit(int(floor))
    b = rows.withColumn("_sk_b", F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)))
    counts = b.groupBy("_sk_b").agg(F.count(F.lit(1)).alias("_sk_n"))
    offsets = counts.select(
        "_sk_b",
        F.coalesce(
            F.sum("_sk_n").over(Window.orderBy("_sk_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_sk_off"),
    )
    w = Window.partitionBy("_sk_b").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    numbered = b.withColumn("_sk_r", F.row_number().over(w))
    out = numbered.join(F.broadcast(offsets), "_sk_b").withColumn(
        key_col, (base + F.col("_sk_off") + F.col("_sk_r")).cast("bigint")
    )
    return out.drop("_sk_b", "_sk_r", "_sk_off")


def key_bucket(keys: Sequence[str]) -> Column:
    """The bucket of a natural key, for ``running_key``."""
    return F.pmod(F.xxhash64(*keys), F.lit(RUNNING_BUCKETS))


def running_key(is_new: Column, keys: Sequence[str], floor: int | Column) -> Column:
    """New keys above ``floor`` for rows that are ``is_new``, at most one per natural
    key; rows must have their ``key_bucket`` in column ``BUCKET``."""
    base = floor if isinstance(floor, Column) else F.lit(int(floor))
    before = Window.partitionBy(BUCKET).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum(is_new.cast("bigint")).over(before)
    return (base + (n - 1) * RUNNING_BUCKETS + F.col(BUCKET) + 1).cast("bigint")


def new_customer_keys(dim: DataFrame, src: DataFrame, keys: Sequence[str], key_col: str) -> DataFrame:
    """Distinct natural keys of ``src`` with no row in ``dim``, each with a new key."""
    new = src.select(*keys).distinct().join(dim.select(*keys), list(keys), "left_anti")
    return assign_surrogate_keys(new, key_col, keys, max_key(dim, key_col))
