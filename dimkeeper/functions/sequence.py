"""Previous row, next row and position of each row along its key's timeline.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  When one key holds a large share of the table (an integration account
that logs most observations, say) that task becomes the whole job.  Here the
window runs per ``(key, bucket)`` where the bucket is a coarse slice of the
ordering time, and a small per-bucket summary (first row, last row, row count)
stitches neighbouring buckets back together:

1. window over ``(key, bucket)``: lag, lead and row number inside the bucket;
2. aggregate the same partitions to one summary row per ``(key, bucket)``
   (no extra shuffle: the data is already partitioned that way);
3. a window over the summary per key (one row per bucket, so a few thousand
   rows even for the hottest key) gives the previous bucket's last row, the
   next bucket's first row and the running count of earlier rows;
4. join the summary back on ``(key, bucket)`` and fill the edges.

The result equals the plain window for any bucketing, because buckets are
contiguous, non-overlapping slices of the ordering.

With short timelines the summary is about as large as the rows themselves.
``dealt_by_slice`` slices only the keys that have many rows, and shuffles the rows
once for every step that follows on the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_seq_slice"
#: Column of ``dealt_by_slice``, and the rows up to which a key has a single slice.
SLICE = "_time_slice"
MANY_ROWS = 10_000
#: Rows of a long table that one task gets at most on average, whatever the session's number of shuffle partitions.
TASK_ROWS = 250_000


def dealt_by_slice(
    rows: DataFrame, keys: Sequence[str], time_col: str, counted: DataFrame | None = None,
    piece: Column | None = None, many: int = MANY_ROWS, total: int = 0,
) -> DataFrame:
    """``rows`` with the slice of their key's timeline in column ``SLICE``, dealt out by it.

    A key with more than ``many`` rows has a slice per ``piece`` of time (default: the
    calendar week of ``time_col``), any other key has one.  ``counted`` may name a
    cheaper table with at least the rows of each key, to count those.  With ``total``,
    the number of rows, there are enough tasks for none to hold very many."""
    from dimkeeper.sources.io import write_full

    counted, piece = rows if counted is None else counted, F.to_date(F.date_trunc("week", time_col)) if piece is None else piece
    names = [f"_long{i}" for i in range(len(keys))]
    per_key = counted.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_rows"))
    # Written, so that later steps don't count again; at most one in ``many`` rows.
    long_keys = F.broadcast(write_full(per_key.where(F.col("_rows") > many), name="long-timelines"))
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    part = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.when(F.col("_rows").isNotNull(), piece).alias("slice"))
    sliced, tasks = rows.join(long_keys, same, "left").withColumn(SLICE, part).drop("_rows", *names), total // TASK_ROWS
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")):
        return sliced.repartition(tasks, SLICE)
    return sliced.repartition(SLICE)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    prev: str | None = None,
    next: str | None = None,
    position: str | None = None,
    running: dict[str, str] | None = None,
    bucket: Column | str | None | bool = True,
) -> DataFrame:
    """Add ``prev`` / ``next`` (struct of ``values`` of the neighbouring row, or
    NULL at the ends), ``position`` (1-based int) and ``running`` sums
    (output column -> summed column, up to and including the row) per key,
    ordered by ``order`` ascending.  ``order`` must be a total order within a
    key.

    ``bucket``: a Column that is monotone in ``order`` (default: the calendar
    week of ``order[0]``); ``SLICE`` for rows from ``dealt_by_slice``, which are then
    not shuffled again; ``False`` uses one plain window per key.
    """
    keys, order, values = list(keys), list(order), list(values)
    row = F.struct(*[F.col(c) for c in values])
    ordering = [F.col(c).asc() for c in order]

    if bucket is False or bucket is None:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        out = df
        if prev:
            out = out.withColumn(prev, F.lag(row).over(w))
        if next:
            out = out.withColumn(next, F.lead(row).over(w))
        if position:
            out = out.withColumn(position, F.row_number().over(w))
        for name, col in (running or {}).items():
            out = out.withColumn(name, F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return out

    # Structs compare NULL fields as equal, so one plain key column serves the
    # window, the summary and the join, and the rows are shuffled once.
    if isinstance(bucket, str):
        part, d = bucket, df
    else:
        bcol = F.to_date(F.date_trunc("week", F.col(order[0]))) if bucket is True else bucket
        part = _SLICE
        d = df.withColumn(part, F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)], bcol.alias("slice")))
    w = Window.partitionBy(part).orderBy(*ordering)
    d = d.withColumn("_seq_p", F.lag(row).over(w)).withColumn("_seq_n", F.lead(row).over(w))
    if position:
        d = d.withColumn("_seq_r", F.row_number().over(w))
    running = running or {}
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    for i, col in enumerate(running.values()):
        d = d.withColumn(f"_seq_s{i}", F.sum(col).over(upto))

    okey = F.struct(*[F.col(c) for c in order])
    summary = d.groupBy(part).agg(
        F.min_by(row, okey).alias("_seq_first"),
        F.max_by(row, okey).alias("_seq_last"),
        F.count(F.lit(1)).alias("_seq_cnt"),
        *[F.sum(col).alias(f"_seq_t{i}") for i, col in enumerate(running.values())],
    )
    ws = Window.partitionBy(*[F.col(f"{part}.k{i}") for i in range(len(keys))]).orderBy(F.col(f"{part}.slice").asc())
    summary = summary.select(
        part,
        F.lag("_seq_last").over(ws).alias("_seq_bp"),
        F.lead("_seq_first").over(ws).alias("_seq_bn"),
        F.coalesce(
            F.sum("_seq_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_seq_before"),
        *[
            F.coalesce(F.sum(f"_seq_t{i}").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_seq_b{i}")
            for i in range(len(running))
        ],
    )
    d = d.join(summary, part, "left")
    sel = [F.col(c) for c in df.columns]
    if prev:
        sel.append(F.coalesce(F.col("_seq_p"), F.col("_seq_bp")).alias(prev))
    if next:
        sel.append(F.coalesce(F.col("_seq_n"), F.col("_seq_bn")).alias(next))
    if position:
        sel.append((F.col("_seq_before") + F.col("_seq_r")).cast("int").alias(position))
    for i, name in enumerate(running):
        sel.append((F.col(f"_seq_b{i}") + F.col(f"_seq_s{i}")).alias(name))
    return d.select(*sel)
