"""Daily loads: every extract applied in ``snapshot_ts`` order with
``as_of`` = the extract's time, as a scheduler would run them day by day.

Each load reads the previous state, builds the next one lazily and writes it
to a new location under the checkpoint folder; the next load reads it from
there.  Nothing is ever written over its own input, the plan of one load never
contains the plans of earlier loads, and a failed day can be retried from the
last written state.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimkeeper.operators import scd2 as t2
from dimkeeper.operators.checks import check_idempotent, require_rows
from dimkeeper.operators.keyed import keyed_merge, log_old_values
from dimkeeper.operators.reads import valid_at
from dimkeeper.plans.common import (
    SNAP, deal_extracts, dimension, extract_times, extracts, materialize, materialize_by_key, stage_extracts, staged_at, table,
)
from dimkeeper.plans.loads import CUSTOMER_MODEL, CUSTOMER_SNAPSHOT, tag_pair, with_history_keys
from dimkeeper.sources import io
from dimkeeper.sources.schemas import DIM_HISTORY, DIM_SCD2, DIM_SCD2_MODEL, DIM_SNAPSHOT
from dimkeeper.sources.storage import new_location
from dimkeeper.sources.versions import INITIAL_RUN, DeltaStore, VersionStore
from dimkeeper.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, CUSTOMER_SCD3, CUSTOMER_SCD4


@dataclass(frozen=True)
class DailyJob:
    """A dimension job: the stored tables it continues from, how to turn them
    into its starting state, how to apply one extract, how to present the
    state as one DataFrame, which tables it keeps (one each for
    ``stored``, or the dimension alone), and whether it joins extracts by
    ``key_bucket`` or by key."""

    name: str
    stored: tuple[str, ...]
    begin: Callable[..., object]
    step: Callable[[object, DataFrame, object], object]
    output: Callable[[object], DataFrame] = lambda state: state
    tables: Callable[[object], tuple[DataFrame, ...]] | None = None
    by_bucket: bool = False

    def start(self, spark: SparkSession, data_dir: str):
        """The starting state from the stored tables of ``data_dir``."""
        return self.begin(spark, *(dimension(spark, data_dir, name) for name in self.stored))

    def kept(self, state) -> tuple[DataFrame, ...]:
        return self.tables(state) if self.tables else (self.output(state),)


def _written(fn, name):
    return lambda state, src, t: materialize_by_key(fn(state, src, t), name)


def _scd4_begin(spark: SparkSession, current: DataFrame, hist: DataFrame):
    """Type 4 state: the current table and the location of the history, which
    holds the stored rows (``run_id`` NULL) and one partition per run."""
    loc = new_location(spark, "history")
    hist.withColumn("run_id", F.lit(None).cast("string")).write.partitionBy("run_id").parquet(loc)
    return current, loc


def _history(spark: SparkSession, loc: str) -> DataFrame:
    return io.read_source(spark, loc, StructType(DIM_HISTORY.fields + [StructField("run_id", StringType())]))


def _scd4_step(state, src: DataFrame, t):
    """Log old values (history first, as this run's partition), then write the
    new current table; both derive from the same old current table.  Keys
    are issued above every key outside this run's own partition, so a retry
    reissues the same keys."""
    current, loc = state
    spark = current.sparkSession
    run_id = t.isoformat()
    others = _history(spark, loc).where(F.col("run_id").isNull() | (F.col("run_id") != run_id))
    log = with_history_keys(log_old_values(current, src, CUSTOMER_SCD4, t), others)
    io.append_history(log, loc, run_id)
    new_current = materialize_by_key(keyed_merge(current, src, CUSTOMER_SCD4, t), "current")
    return new_current, loc


def _scd4_tables(state) -> tuple[DataFrame, DataFrame]:
    current, loc = state
    return current, _history(current.sparkSession, loc).drop("run_id")


def _scd4_output(state) -> DataFrame:
    return tag_pair(*_scd4_tables(state))


KEY = "customer_key"


def next_floor(store: VersionStore, run_id: str, floor: int | None) -> int | None:
    if KEY not in store.schema.fieldNames():
        return None
    top = store.run_max(run_id, KEY)
    return max(v for v in (floor, top, 0) if v is not None)


def _store_begin(name: str, layout: StructType):
    """Type 2 state in a ``VersionStore``: the stored dimension, if there is one,
    becomes the initial run.  State: (store, latest run id, largest key issued)."""
    def begin(spark: SparkSession, existing: DataFrame | None = None):
        existing = spark.createDataFrame([], layout) if existing is None else existing
        store = VersionStore(spark, new_location(spark, name), existing.schema)
        store.write_run(INITIAL_RUN, existing)
        return store, INITIAL_RUN, next_floor(store, INITIAL_RUN, None)
    return begin


def _store_step(merge, closes: bool = True):
    """One load against a ``VersionStore``: only current rows are joined with
    the extract; the newly closed and the current rows are written as the
    load's run, and closed history is never rewritten or rescanned (the key
    floor is carried from run to run).  A load that ``closes`` missing keys
    refuses an extract without rows before it writes anything."""
    def step(state, src, t, allow_empty=False):
        store, last, floor = state
        src = require_rows(src, allow_empty or not closes)
        run_id = t.isoformat()
        store.write_run(run_id, merge(store.current(last), src, t, floor))
        return store, run_id, next_floor(store, run_id, floor)
    return step


def _store_output(state) -> DataFrame:
    store, last, _ = state
    return store.table(last)


def _model_begin(spark: SparkSession, existing: DataFrame | None = None):
    """Event-time state: a ``DeltaStore`` and its latest run, None before the first load."""
    store = DeltaStore(spark, new_location(spark, "model"), DIM_SCD2_MODEL, ["customer_id", "valid_from"])
    if existing is None:
        return store, None
    t2.require_layout(existing, DIM_SCD2_MODEL)
    store.write_run(INITIAL_RUN, existing.repartition("customer_id"))
    return store, INITIAL_RUN


def _model_step(state, src: DataFrame, t):
    """The first load writes every source row as an open version, later ones only their delta."""
    store, last = state
    run_id = t.isoformat()
    if last is None:
        store.write_run(run_id, t2.scd2_initial_load(src, CUSTOMER_MODEL, DIM_SCD2_MODEL))
    else:
        store.write_run(run_id, t2.scd2_delta(store.current(last), src, CUSTOMER_MODEL))
    return store, run_id


def _model_output(state) -> DataFrame:
    store, last = state
    return store.table(last)


JOBS: dict[str, DailyJob] = {
    "scd1_daily_load": DailyJob(
        "scd1_daily_load",
        ("dim_customer_current",),
        lambda spark, existing: existing,
        _written(lambda s, src, t: keyed_merge(s, src, CUSTOMER_SCD1, t), "scd1"),
    ),
    "scd1_dedup_daily_load": DailyJob(
        "scd1_dedup_daily_load",
        ("dim_customer_current",),
        lambda spark, existing: existing,
        _written(lambda s, src, t: keyed_merge(s, src, CUSTOMER_SCD1, t, compare="loose"), "scd1-loose"),
    ),
    "scd2_daily_load": DailyJob(
        "scd2_daily_load",
        ("dim_customer_scd2",),
        _store_begin("scd2", DIM_SCD2),
        _store_step(lambda cur, src, t, floor: t2.version_merge(
            cur, src, CUSTOMER_SCD2, t, keep_closed=False, key_floor=floor)),
        _store_output,
        by_bucket=True,
    ),
    "scd2_two_pass_daily_load": DailyJob(
        "scd2_two_pass_daily_load",
        ("dim_customer_scd2",),
        _store_begin("scd2-two-pass", DIM_SCD2),
        _store_step(lambda cur, src, t, floor: t2.version_merge(
            cur, src, CUSTOMER_SCD2, t, mode="two_pass", deletes="ignore", keep_closed=False, key_floor=floor), closes=False),
        _store_output,
        by_bucket=True,
    ),
    "scd2_incremental_model": DailyJob(
        "scd2_incremental_model",
        (),
        _model_begin, _model_step, _model_output,
    ),
    "scd2_snapshot_job": DailyJob(
        "scd2_snapshot_job",
        (),
        _store_begin("snapshot", DIM_SNAPSHOT),
        _store_step(lambda cur, src, t, floor: t2.version_merge(
            cur, src, CUSTOMER_SNAPSHOT, t, compare="columns", keep_closed=False)),
        _store_output,
        by_bucket=True,
    ),
    "scd3_daily_load": DailyJob(
        "scd3_daily_load",
        ("dim_customer_scd3",),
        lambda spark, existing: existing,
        _written(lambda s, src, t: keyed_merge(s, src, CUSTOMER_SCD3, t), "scd3"),
    ),
    "scd3_shift_any_daily_load": DailyJob(
        "scd3_shift_any_daily_load",
        ("dim_customer_scd3",),
        lambda spark, existing: existing,
        _written(lambda s, src, t: keyed_merge(s, src, CUSTOMER_SCD3, t, shift="any"), "scd3-any"),
    ),
    "scd4_daily_load": DailyJob(
        "scd4_daily_load", ("dim_customer_current", "dim_customer_history"), _scd4_begin, _scd4_step, _scd4_output, _scd4_tables
    ),
}


def staged_extracts(spark: SparkSession, data_dir: str, by_bucket: bool = False):
    """The extracts deduplicated once (see ``stage_extracts``) and their times."""
    snaps = extracts(spark, data_dir)
    return stage_extracts(snaps, by_bucket=by_bucket), extract_times(snaps)


def run(spark: SparkSession, data_dir: str, job: DailyJob, staged=None):
    """Apply every extract in order; returns the final state, the last
    extract (deduplicated) and its time."""
    staged, times = staged or staged_extracts(spark, data_dir, job.by_bucket)
    state = job.start(spark, data_dir)
    src = None
    for t in times:
        src = staged_at(staged, t)
        state = job.step(state, src, t)
    return state, src, times[-1]


def scd1_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 dimension after every extract (NULL-safe comparison)."""
    return run(spark, data_dir, JOBS["scd1_daily_load"])[0]


def scd1_dedup_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 dimension after every extract (loose comparison)."""
    return run(spark, data_dir, JOBS["scd1_dedup_daily_load"])[0]


def scd2_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history on the run clock after every extract."""
    return _store_output(run(spark, data_dir, JOBS["scd2_daily_load"])[0])


def scd2_two_pass_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass Type 2 history after every extract; vanished keys stay open."""
    return _store_output(run(spark, data_dir, JOBS["scd2_two_pass_daily_load"])[0])


def scd2_incremental_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-clock Type 2 model built from scratch, then merged delta by delta."""
    return _model_output(run(spark, data_dir, JOBS["scd2_incremental_model"])[0])


def scd2_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-strategy snapshot table after every extract."""
    return _store_output(run(spark, data_dir, JOBS["scd2_snapshot_job"])[0])


def scd3_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 dimension after every extract."""
    return run(spark, data_dir, JOBS["scd3_daily_load"])[0]


def scd3_shift_any_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 dimension after every extract, shifting the prior plan on any change."""
    return run(spark, data_dir, JOBS["scd3_shift_any_daily_load"])[0]


def scd4_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 4 current table and history after every extract, tagged."""
    return _scd4_output(run(spark, data_dir, JOBS["scd4_daily_load"])[0])


def rerun_idempotency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every daily job: reload the last extract one day later and count the
    rows the rerun added or removed (whole rows, with multiplicity)."""
    staged, times = staged_extracts(spark, data_dir)
    by_bucket = deal_extracts(staged, True)

    def checked(job: DailyJob) -> DataFrame:
        state, src, t = run(spark, data_dir, job, (by_bucket if job.by_bucket else staged, times))
        before = job.output(state)  # states are stored, so both can be read as often as needed
        after = job.output(job.step(state, src, t + timedelta(days=1)))
        return materialize(check_idempotent(before, after).select(F.lit(job.name).alias("job"), "*"), "rerun-idempotency")

    with ThreadPoolExecutor(len(JOBS)) as pool:  # the jobs don't depend on each other
        return reduce(DataFrame.unionByName, pool.map(checked, JOBS.values()))


def scd2_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, extract after extract, current versions of customers missing from
    it; nothing is opened, so a returning customer stays closed."""
    snaps = extracts(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_scd2")
    return t2.scd2_soft_delete(dim, snaps, CUSTOMER_SCD2, SNAP, extract_times(snaps))


def plan_mix_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per plan just before the first extract (stored history) and
    after the last (history after the daily loads)."""
    snaps = extracts(spark, data_dir)
    times = extract_times(snaps)
    stored = table(spark, data_dir, "dim_customer_scd2")
    (store, last, _), _, _ = run(spark, data_dir, JOBS["scd2_daily_load"])
    before = stored.where(valid_at(CUSTOMER_SCD2, times[0] - timedelta(microseconds=1)))
    after = store.as_of(last, times[-1])
    b = before.select("plan_tier", "customer_id", F.lit(1).alias("_b"), F.lit(0).alias("_a"))
    a = after.select("plan_tier", "customer_id", F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    per = b.unionByName(a).groupBy("plan_tier", "customer_id").agg(F.max("_b").alias("b"), F.max("_a").alias("a"))
    return per.groupBy("plan_tier").agg(
        F.sum("b").cast("bigint").alias("customers_before"), F.sum("a").cast("bigint").alias("customers_after")
    )
