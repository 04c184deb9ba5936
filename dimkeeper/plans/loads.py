"""Single loads: the stored dimensions and the next extract (the earliest one).

Each job applies one extract with ``as_of`` = that extract's ``snapshot_ts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.compare import differs
from dimkeeper.operators import scd2 as t2
from dimkeeper.operators.checks import check_idempotent as idempotency_counts
from dimkeeper.operators.feed import change_feed as feed_between
from dimkeeper.operators.history import scd2_backfill
from dimkeeper.operators.keyed import keyed_merge, log_old_values
from dimkeeper.operators.keys import assign_surrogate_keys as assign_keys
from dimkeeper.operators.keys import max_key
from dimkeeper.operators.updates import insert_if_absent as insert_new_only
from dimkeeper.operators.updates import update_from as update_joined
from dimkeeper.operators.updates import update_where as update_matching
from dimkeeper.plans.common import extract_at, extract_times, extracts, first_extract, materialize, table
from dimkeeper.sources import io
from dimkeeper.sources.schemas import DIM_SCD2, DIM_SCD2_MODEL, DIM_SNAPSHOT, TABLES
from dimkeeper.sources.storage import new_location
from dimkeeper.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, CUSTOMER_SCD3, CUSTOMER_SCD4, DimSpec

# The check-strategy snapshot: all four attributes checked, updated_at carried.
CUSTOMER_SNAPSHOT = DimSpec(payload=("updated_at",), surrogate_key=None, hash_col=None, created_col=None)
# The event-time model keyed by (customer_id, valid_from).
CUSTOMER_MODEL = DimSpec(surrogate_key=None, created_col=None)

TAGGED_COLUMNS = [
    "table", "customer_key", "history_key", "customer_id", "email", "city", "plan_tier",
    "account_status", "dbt_updated_at", "changed_at", "changed_by",
]


def tag_pair(current: DataFrame, history: DataFrame) -> DataFrame:
    """Union of a Type 4 current table and history, tagged by ``table``;
    columns a table lacks are NULL."""
    def shape(df: DataFrame, tag: str) -> DataFrame:
        types = {f.name: f.dataType for f in TABLES["dim_customer_current"].fields + TABLES["dim_customer_history"].fields}
        return df.select(
            F.lit(tag).alias("table"),
            *[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in TAGGED_COLUMNS[1:]],
        )
    return shape(current, "current").unionByName(shape(history, "history"))


# ---- Type 1 ---------------------------------------------------------------

def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers, overwrite changed ones, keep the rest."""
    t, src = first_extract(spark, data_dir)
    return keyed_merge(table(spark, data_dir, "dim_customer_current"), src, CUSTOMER_SCD1, t)


def scd1_on_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load as insert-or-update-on-conflict: the rows to upsert (new
    keys with fresh surrogate keys, changed keys with their stored key) are
    merged on ``customer_id``."""
    t, src = first_extract(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_current")
    attrs = list(CUSTOMER_SCD1.tracked)
    j = src.select("customer_id", *attrs).join(
        dim.select("customer_id", "customer_key", *[F.col(c).alias(f"_t_{c}") for c in attrs]), "customer_id", "left"
    )
    stamp = F.lit(t).cast("timestamp_ntz").alias("dbt_updated_at")
    conflicts = j.where(F.col("customer_key").isNotNull() & differs([(f"_t_{c}", c) for c in attrs]))
    conflicts = conflicts.select("customer_key", "customer_id", *attrs, stamp)
    inserts = j.where(F.col("customer_key").isNull()).select("customer_id", *attrs, stamp)
    inserts = assign_keys(inserts, "customer_key", ["customer_id"], max_key(dim, "customer_key"))
    upserts = conflicts.unionByName(inserts.select(*dim.columns))
    return t2.merge_by_key(dim, upserts, ["customer_id"])


def scd1_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 load of a source with repeated keys, loose comparison."""
    t, src = first_extract(spark, data_dir)
    return keyed_merge(table(spark, data_dir, "dim_customer_current"), src, CUSTOMER_SCD1, t, compare="loose")


# ---- Type 3 ---------------------------------------------------------------

def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customers not yet in the Type 3 table; existing rows stay as they are."""
    t, src = first_extract(spark, data_dir)
    return insert_new_only(table(spark, data_dir, "dim_customer_scd3"), src, CUSTOMER_SCD3, t)


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 update through a join; every assignment reads the old row."""
    t, src = first_extract(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_scd3")
    ts = F.lit(t).cast("timestamp_ntz")
    tracked = CUSTOMER_SCD3.tracked
    plan_differs = ~F.col("plan_tier").eqNullSafe(F.col("s_plan_tier"))
    assignments = {
        "prev_plan_tier": F.col("plan_tier"),
        "plan_tier": F.col("s_plan_tier"),
        "city": F.col("s_city"),
        "account_status": F.col("s_account_status"),
        "dbt_updated_at": ts,
        "plan_changed_at": F.when(plan_differs, ts).otherwise(F.col("plan_changed_at")),
    }
    where = differs([(c, f"s_{c}") for c in tracked])
    return update_joined(dim, src.select("customer_id", *tracked), ["customer_id"], assignments, where)


def scd3_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 load keeping the prior plan only when the plan itself changed."""
    t, src = first_extract(spark, data_dir)
    return keyed_merge(table(spark, data_dir, "dim_customer_scd3"), src, CUSTOMER_SCD3, t)


def scd3_shift_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 load where any tracked change overwrites the prior plan."""
    t, src = first_extract(spark, data_dir)
    return keyed_merge(table(spark, data_dir, "dim_customer_scd3"), src, CUSTOMER_SCD3, t, shift="any")


# ---- Type 2, run clock ----------------------------------------------------

def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close current versions whose customer is missing from the extract."""
    t, src = first_extract(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_scd2")
    present = src.select("customer_id").distinct().withColumn("_in_src", F.lit(True))
    j = dim.join(present, "customer_id", "left").select(*dim.columns, "_in_src")
    ts = F.lit(t).cast("timestamp_ntz")
    out = update_matching(
        j, {"valid_to": ts, "is_current": F.lit(False)}, F.col("is_current") & F.col("_in_src").isNull()
    )
    return out.drop("_in_src")


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run-clock Type 2 load: close changed and vanished, open new and changed."""
    t, src = first_extract(spark, data_dir)
    return t2.version_merge(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t)


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass one of the two-pass load."""
    t, src = first_extract(spark, data_dir)
    return t2.scd2_expire(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t)


def scd2_insert_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass two of the two-pass load, on the dimension as stored."""
    t, src = first_extract(spark, data_dir)
    return t2.scd2_insert_open(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t)


def scd2_two_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire then insert, as one plan; vanished customers stay open."""
    t, src = first_extract(spark, data_dir)
    return t2.version_merge(
        table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t, mode="two_pass", deletes="ignore"
    )


def scd2_tombstone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 load flagging the closed version of deleted customers."""
    t, src = first_extract(spark, data_dir)
    return t2.version_merge(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t, deletes="flag")


def scd2_tombstone_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 load adding a terminal 'deleted' version for deleted customers."""
    t, src = first_extract(spark, data_dir)
    return t2.version_merge(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t, deletes="terminal")


def check_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a rerun of the same Type 2 load a day later adds or removes."""
    t, src = first_extract(spark, data_dir)
    before = materialize(t2.version_merge(table(spark, data_dir, "dim_customer_scd2"), src, CUSTOMER_SCD2, t), "scd2")
    after = t2.version_merge(before, src, CUSTOMER_SCD2, t + timedelta(days=1))
    return idempotency_counts(before, after)


# ---- Type 2, event clock and snapshots -----------------------------------

def _two_extracts(spark: SparkSession, data_dir: str):
    snaps = extracts(spark, data_dir)
    times = extract_times(snaps)
    return snaps, times


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First event-clock load: every customer opens at its updated_at."""
    _, src = first_extract(spark, data_dir)
    return t2.scd2_initial_load(src, CUSTOMER_MODEL, DIM_SCD2_MODEL)


def scd2_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the second event-clock load must write."""
    snaps, times = _two_extracts(spark, data_dir)
    target = t2.scd2_initial_load(extract_at(snaps, times[0]), CUSTOMER_MODEL, DIM_SCD2_MODEL)
    return t2.scd2_delta(target, extract_at(snaps, times[1]), CUSTOMER_MODEL)


def scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-clock model, two runs: full load, then the delta merged on (customer_id, valid_from)."""
    snaps, times = _two_extracts(spark, data_dir)
    run1 = materialize(t2.scd2_incremental(None, extract_at(snaps, times[0]), CUSTOMER_MODEL, DIM_SCD2_MODEL), "model")
    return t2.scd2_incremental(run1, extract_at(snaps, times[1]), CUSTOMER_MODEL, DIM_SCD2_MODEL)


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-strategy snapshot over the first two extracts."""
    snaps, times = _two_extracts(spark, data_dir)
    empty = spark.createDataFrame([], DIM_SNAPSHOT)
    run1 = materialize(t2.version_merge(empty, extract_at(snaps, times[0]), CUSTOMER_SNAPSHOT, times[0], compare="columns"), "snapshot")
    return t2.version_merge(run1, extract_at(snaps, times[1]), CUSTOMER_SNAPSHOT, times[1], compare="columns")


# ---- Type 4 and feeds -----------------------------------------------------

def scd4_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old values of customers whose city, plan or status changed."""
    t, src = first_extract(spark, data_dir)
    return log_old_values(table(spark, data_dir, "dim_customer_current"), src, CUSTOMER_SCD4, t)


def scd4_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 4 current table: three tracked columns, email on insert only."""
    t, src = first_extract(spark, data_dir)
    return keyed_merge(table(spark, data_dir, "dim_customer_current"), src, CUSTOMER_SCD4, t)


def with_history_keys(rows: DataFrame, history: DataFrame) -> DataFrame:
    """New history rows with unique ``history_key`` values above the table's."""
    keyed = assign_keys(rows, "history_key", ["customer_id"], max_key(history, "history_key"))
    return keyed.select(*[f.name for f in TABLES["dim_customer_history"].fields])


def scd4_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Type 4 load: history first (its own run partition), then the current
    table at a new location, both from the same old current table."""
    t, src = first_extract(spark, data_dir)
    current = table(spark, data_dir, "dim_customer_current")
    stored = table(spark, data_dir, "dim_customer_history")
    hist_loc = new_location(spark, "history")
    stored.withColumn("run_id", F.lit(None).cast("string")).write.partitionBy("run_id").parquet(hist_loc)
    log = with_history_keys(log_old_values(current, src, CUSTOMER_SCD4, t), stored)
    history = io.append_history(log, hist_loc, t.isoformat())
    new_current = materialize(keyed_merge(current, src, CUSTOMER_SCD4, t), "current")
    return tag_pair(new_current, history.drop("run_id"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes between the current table and its next state (Type 1 load)."""
    t, src = first_extract(spark, data_dir)
    old = table(spark, data_dir, "dim_customer_current")
    new = keyed_merge(old, src, CUSTOMER_SCD1, t)
    return feed_between(old, new, ["customer_id"], t)


# ---- Keys, sinks and sources ---------------------------------------------

def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New surrogate keys for customers first seen in the extracts."""
    dim = table(spark, data_dir, "dim_customer_scd2")
    new = extracts(spark, data_dir).select("customer_id").distinct().join(
        dim.select("customer_id"), "customer_id", "left_anti"
    )
    return assign_keys(new, "customer_key", ["customer_id"], max_key(dim, "customer_key"))


def write_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current table to a new location and read it back."""
    return io.write_full(table(spark, data_dir, "dim_customer_current"), name="current")


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run's history rows, then retry the same run: nothing doubles."""
    t, src = first_extract(spark, data_dir)
    stored = table(spark, data_dir, "dim_customer_history")
    loc = new_location(spark, "history")
    stored.withColumn("run_id", F.lit(None).cast("string")).write.partitionBy("run_id").parquet(loc)
    rows = materialize(
        with_history_keys(log_old_values(table(spark, data_dir, "dim_customer_current"), src, CUSTOMER_SCD4, t), stored),
        "history-run",
    )
    io.append_history(rows, loc, "r1")
    return io.append_history(rows, loc, "r1")


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored Type 2 dimension, or a typed empty one if there is none."""
    return io.read_dimension(spark, f"{data_dir.rstrip('/')}/dim_customer_scd2.parquet", DIM_SCD2)


def merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observation-built history into the Type 2 table on (customer_id, valid_from)."""
    target = table(spark, data_dir, "dim_customer_scd2").drop("customer_key", "dbt_created_at")
    delta = scd2_backfill(table(spark, data_dir, "customer_observations"), CUSTOMER_MODEL)
    return t2.merge_by_key(target, delta, ["customer_id", "valid_from"])
