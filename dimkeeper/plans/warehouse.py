"""Every customer dimension kept as a named table, refreshed from a named source."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.plans.common import SNAP, deal_extracts, dimension, extract_times, stage_extracts, staged_at
from dimkeeper.plans.daily import JOBS
from dimkeeper.sources.catalog import (
    applied_through, ensure_schema, read_named_source, register_source, write_named,
)
from dimkeeper.sources.schemas import CUSTOMER_SNAPSHOTS

SOURCE = "src_customers"
#: The tables that each job keeps.  The last one of a job is written last, so it tells how far the job got.
TARGETS = {
    "scd1_daily_load": ("dim_customer_scd1",),
    "scd2_daily_load": ("dim_customer_scd2",),
    "scd3_daily_load": ("dim_customer_scd3",),
    "scd4_daily_load": ("dim_customer_scd4_history", "dim_customer_scd4_current"),
    "scd2_incremental_model": ("scd2_incremental",),
    "scd2_snapshot_job": ("scd2_dim_customer",),
}


def _stored_tables(spark: SparkSession, names: list[str], logged_col: str = "changed_at") -> list[DataFrame]:
    """The named targets of a job as its last complete refresh left them.

    If a refresh failed between two tables, the first one has rows of extracts that the
    last one lacks; these are left out, as the next refresh logs them again."""
    tables, ends = [spark.read.table(n) for n in names], [applied_through(spark, n) for n in names]
    return [
        t.where(F.col(logged_col) <= F.lit(ends[-1]).cast("timestamp_ntz")) if end != ends[-1] else t
        for t, end in zip(tables, ends)
    ]


def refresh(spark: SparkSession, schema: str, initial: Callable[[str], DataFrame], targets: Mapping[str, tuple[str, ...]] = TARGETS) -> None:
    """Applies the extracts of ``<schema>.src_customers`` to every target in ``schema``.

    A target that exists continues after the last extract it holds; one that doesn't
    starts from the table that ``initial`` returns for the name of its job's stored
    table, or from nothing.  Refreshing again without new extracts changes nothing,
    and a refresh that failed is repeated only for the targets that it didn't reach."""
    snaps = read_named_source(spark, f"{schema}.{SOURCE}", CUSTOMER_SNAPSHOTS)
    times = extract_times(snaps)
    names = {job: [f"{schema}.{t}" for t in tables] for job, tables in targets.items()}
    ends = {job: applied_through(spark, tables[-1]) for job, tables in names.items()}
    first = min((t for t in times for end in ends.values() if end is None or t > end), default=None)
    if first is None:
        return
    staged = stage_extracts(snaps.where(F.col(SNAP) >= F.lit(first).cast("timestamp_ntz")))
    by_bucket = deal_extracts(staged, True)

    def run(job: str) -> None:
        tables, new = names[job], [t for t in times if ends[job] is None or t > ends[job]]
        if not new:
            return
        load, order = JOBS[job], slice(None, None, -1)  # jobs name the current table before its history
        stored = [initial(t) for t in JOBS[job].stored] if ends[job] is None else _stored_tables(spark, tables)[order]
        state = load.begin(spark, *stored)
        for t in new:
            state = load.step(state, staged_at(by_bucket if load.by_bucket else staged, t), t)
        for name, rows in zip(tables, load.kept(state)[order]):
            write_named(rows, name, new[-1])

    with ThreadPoolExecutor(len(names)) as pool:  # the jobs don't depend on each other
        list(pool.map(run, names))


def customers_per_plan(spark: SparkSession, schema: str, tables: list[str]) -> DataFrame:
    """Rows and distinct customers per table and plan, as stored."""
    every = [
        spark.read.table(f"{schema}.{t}").select(F.lit(t).alias("table_name"), "plan_tier", "customer_id") for t in tables
    ]
    both = every[0]
    for more in every[1:]:
        both = both.unionByName(more)
    per_customer = both.groupBy("table_name", "plan_tier", "customer_id").agg(F.count("*").alias("n"))
    return per_customer.groupBy("table_name", "plan_tier").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("customer_id").alias("customers")
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dimensions refreshed from ``src_customers``, and what each holds per plan.

    Each data folder has a schema of its own, so a later refresh of the same folder
    continues from the tables of the one before."""
    schema = f"customers_{crc32(data_dir.rstrip('/').encode()):08x}"
    ensure_schema(spark, schema)
    register_source(spark, f"{schema}.{SOURCE}", f"{data_dir.rstrip('/')}/customer_snapshots.parquet", CUSTOMER_SNAPSHOTS)
    refresh(spark, schema, lambda name: dimension(spark, data_dir, name))
    return customers_per_plan(spark, schema, [t for tables in TARGETS.values() for t in tables])
