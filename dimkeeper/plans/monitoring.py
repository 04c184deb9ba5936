"""Reports on what the daily Type 2 load does to its store, run by run."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.checks import EmptyExtract
from dimkeeper.plans import daily
from dimkeeper.plans.common import SNAP, extract_times, extracts, stage_extracts, staged_at

LOAD = "scd2_daily_load"


def _flags(rows: DataFrame) -> Counter:
    """Number of current rows (True) and others (False)."""
    flag = F.coalesce("is_current", F.lit(False))
    return Counter({r["flag"]: r["count"] for r in rows.groupBy(flag.alias("flag")).count().collect()})


def dimension_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions closed, opened and written by each daily load, and the table's size after it."""
    job = daily.JOBS[LOAD]
    staged, times = daily.staged_extracts(spark, data_dir)
    state = job.start(spark, data_dir)
    counts = _flags(job.output(state))
    current, total, rows = counts[True], sum(counts.values()), []
    for t in times:
        state = job.step(state, staged_at(staged, t), t)
        written = _flags(state[0].run(state[1]))
        opened = sum(written.values()) - current
        current, total = written[True], total + opened
        rows.append((t, written[False], opened, written[False] + opened, total))
    columns = "snapshot_ts timestamp_ntz, versions_closed long, versions_opened long, rows_written long, total_rows long"
    return spark.createDataFrame(rows, columns)


def scd2_empty_extract_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads while every first export fails, then an intended empty extract.

    A refused run raises ``EmptyExtract`` before anything is written; the real
    extract then loads as if nothing had happened."""
    job = daily.JOBS[LOAD]
    snaps = extracts(spark, data_dir)
    raw = {r[SNAP]: r["count"] for r in snaps.groupBy(SNAP).count().collect()}
    staged, times = stage_extracts(snaps), extract_times(snaps)
    none, state, rows = staged.where("false"), job.start(spark, data_dir), []
    current = _flags(job.output(state))[True]

    def load(extract: DataFrame, as_of: datetime, attempt: int, size: int, allow_empty: bool = False) -> None:
        nonlocal state, current
        try:
            state = job.step(state, extract, as_of, allow_empty)
        except EmptyExtract:
            rows.append((as_of, attempt, size, "refused", 0, current))
            return
        written = _flags(state[0].run(state[1]))
        current = written[True]
        rows.append((as_of, attempt, size, "loaded", written[False], current))

    for t in times:
        load(staged_at(none, t), t, 1, 0)
        load(staged_at(staged, t), t, 2, raw[t])
    if times:
        load(staged_at(none, times[-1]), times[-1] + timedelta(days=1), 1, 0, allow_empty=True)
    columns = "as_of timestamp_ntz, attempt int, source_rows long, outcome string, closed_rows long, current_rows long"
    return spark.createDataFrame(rows, columns)
