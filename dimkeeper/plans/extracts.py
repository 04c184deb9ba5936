"""Jobs over the raw extracts: scans, staging, validation and per-extract
comparisons with the stored dimensions.

All extracts are processed in one plan: rows carry their ``snapshot_ts`` and
the stored dimension is joined on the natural key only, so eight extracts (or
eight hundred) cost one join, not one job each.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.hashing import hashdiff as digest
from dimkeeper.operators import changes, checks
from dimkeeper.operators.dedup import stage_source as stage
from dimkeeper.operators.feed import change_feed, shift_to_next_batch
from dimkeeper.operators.reads import snapshot_as_of as read_snapshot_as_of
from dimkeeper.operators.updates import apply_defaults as fill_defaults
from dimkeeper.plans.common import (
    ALLOWED, MAX_LENGTHS, SNAP, dedup_all, extract_times, extracts, materialize, table,
)
from dimkeeper.sources.io import read_source as read_declared
from dimkeeper.sources.storage import new_location
from dimkeeper.spec import CUSTOMER_ATTRIBUTES, CUSTOMER_SCD1, CUSTOMER_SCD2

ATTRS = list(CUSTOMER_ATTRIBUTES)


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row in its declared columns and types, untouched."""
    return extracts(spark, data_dir)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest row per customer in every extract (fixed tie rule)."""
    return dedup_all(extracts(spark, data_dir))


def hashdiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row with the digest of its tracked columns."""
    return extracts(spark, data_dir).withColumn("hashdiff", digest(ATTRS))


def stage_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract deduplicated, hashed and stamped with its run time."""
    s = stage(extracts(spark, data_dir), CUSTOMER_SCD2, batch_col=SNAP)
    return s.select(SNAP, "customer_id", *ATTRS, "updated_at", "hashdiff", "effective_from")


def changed_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows that are new or whose digest differs from a current version."""
    dim = table(spark, data_dir, "dim_customer_scd2")
    out = changes.changed_by_hash(dim, dedup_all(extracts(spark, data_dir)), CUSTOMER_SCD2)
    return out.select(SNAP, "customer_id", *ATTRS, "hashdiff")


def changed_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: matched customers whose tracked values differ NULL-safely."""
    dim = table(spark, data_dir, "dim_customer_current")
    out = changes.changed_by_columns(dim, dedup_all(extracts(spark, data_dir)), CUSTOMER_SCD1)
    return out.select(SNAP, "customer_id", *ATTRS)


def changed_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: matched customers the loose test calls changed."""
    dim = table(spark, data_dir, "dim_customer_current")
    out = changes.changed_loose(dim, dedup_all(extracts(spark, data_dir)), CUSTOMER_SCD1)
    return out.select(SNAP, "customer_id", *ATTRS)


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: source customers with no row in the current table."""
    dim = table(spark, data_dir, "dim_customer_current")
    out = changes.new_keys(dim, dedup_all(extracts(spark, data_dir)), CUSTOMER_SCD1)
    return out.select(SNAP, "customer_id", *ATTRS)


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: current Type 2 rows whose customer is absent from it."""
    snaps = extracts(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_scd2")
    out = changes.missing_keys(dim, snaps, CUSTOMER_SCD2, batch_col=SNAP, batches=extract_times(snaps))
    return out.select(SNAP, "customer_key", "customer_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on more than one row of one extract."""
    return checks.check_unique(extracts(spark, data_dir), [SNAP, "customer_id"])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values over their declared width or outside their allowed set."""
    return checks.check_domain(extracts(spark, data_dir), [SNAP, "customer_id"], MAX_LENGTHS, ALLOWED)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the not-null columns of the source and the Type 2 table."""
    a = checks.check_not_null(extracts(spark, data_dir), ["customer_id", "email", "updated_at"], "customer_snapshots")
    b = checks.check_not_null(
        table(spark, data_dir, "dim_customer_scd2"),
        ["customer_key", "customer_id", "hashdiff", "valid_from", "is_current", "dbt_created_at"],
        "dim_customer_scd2",
    )
    return a.unionByName(b)


SOURCE_TESTS = ("not_null_customer_id", "not_null_email", "not_null_updated_at", "unique_customer_id")


def source_test_counts(snaps: DataFrame) -> DataFrame:
    """Failures per extract and test, zeros included, on raw rows.

    One pass: aggregate per (extract, key) (rows and NULLs), then per extract."""
    per_key = snaps.groupBy(SNAP, "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_at"),
    )
    per_extract = per_key.groupBy(SNAP).agg(
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0)).alias("not_null_customer_id"),
        F.sum("null_email").alias("not_null_email"),
        F.sum("null_updated_at").alias("not_null_updated_at"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("n") > 1)).alias("unique_customer_id"),
    )
    rows = F.explode(F.array(*[F.struct(F.lit(t).alias("test"), F.col(t).cast("bigint").alias("failures")) for t in SOURCE_TESTS]))
    return per_extract.select(SNAP, rows.alias("r")).select(SNAP, "r.test", "r.failures")


class SourceTestsFailed(AssertionError):
    def __init__(self, report: DataFrame):
        super().__init__("source tests failed; see the attached report")
        self.report = report


def gate_on_source_tests(snaps: DataFrame) -> DataFrame:
    """Write the full report first, then fail the run if any test has failures."""
    report = materialize(source_test_counts(snaps), "source-tests")
    if report.where(F.col("failures") > 0).limit(1).count():
        raise SourceTestsFailed(report)
    return report


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the declared source tests for every extract."""
    return source_test_counts(extracts(spark, data_dir))


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its sorted failure reasons.  Rows are written once,
    partitioned into ``status=clean`` (the load input) and
    ``status=quarantine`` (failing rows with their reasons)."""
    snaps = extracts(spark, data_dir)
    reasons = checks.failure_reasons(MAX_LENGTHS, ALLOWED, {"email": "null_email"})
    tagged = snaps.withColumn("reasons", reasons).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    loc = new_location(spark, "quarantine")
    tagged.write.partitionBy("status").parquet(loc)
    back = read_declared(spark, loc, tagged.schema)
    return back.select(*snaps.columns, "reasons")


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source as it stood at 2024-03-07 12:00, with 90 days of retention."""
    return read_snapshot_as_of(extracts(spark, data_dir), datetime(2024, 3, 7, 12, 0, 0), retention_days=90)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """New history rows with omitted audit columns filled by their defaults."""
    rows = extracts(spark, data_dir).select("customer_id", "city", "plan_tier", "account_status")
    as_of = datetime(2024, 3, 12, 0, 0, 0)
    return fill_defaults(rows, {"changed_at": (as_of, "timestamp_ntz"), "changed_by": ("pipeline", "string")})


def _previous_states(ded: DataFrame, dim_current: DataFrame, times: list) -> DataFrame:
    """Each extract's predecessor state, labelled with the extract it precedes:
    the previous extract, or the stored current table for the first one."""
    prev = shift_to_next_batch(ded, SNAP, times).select(SNAP, "customer_id", *ATTRS)
    first = dim_current.select(F.lit(times[0]).cast("timestamp_ntz").alias(SNAP), "customer_id", *ATTRS)
    return prev.unionByName(first)


def daily_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: raw and distinct rows, and new, vanished, changed and
    unchanged customers since the previous state."""
    snaps = extracts(spark, data_dir)
    times = extract_times(snaps)
    ded = dedup_all(snaps)
    prev = _previous_states(ded, table(spark, data_dir, "dim_customer_current"), times)
    old = prev.select(SNAP, "customer_id", F.struct(*ATTRS).alias("o"), F.lit(True).alias("o_in"))
    new = ded.select(SNAP, "customer_id", F.struct(*ATTRS).alias("n"), F.lit(True).alias("n_in"))
    j = new.join(old, [SNAP, "customer_id"], "full_outer")
    o_in, n_in = F.col("o_in").isNotNull(), F.col("n_in").isNotNull()
    same = F.col("o").eqNullSafe(F.col("n"))
    counts = j.groupBy(SNAP).agg(
        F.count_if(n_in).alias("customers"),
        F.count_if(n_in & ~o_in).alias("new_keys"),
        F.count_if(o_in & ~n_in).alias("vanished_keys"),
        F.count_if(o_in & n_in & ~same).alias("changed_keys"),
        F.count_if(o_in & n_in & same).alias("unchanged_keys"),
    )
    raw = snaps.groupBy(SNAP).agg(F.count(F.lit(1)).alias("raw_rows"))
    out = raw.join(counts, SNAP, "inner")
    return out.select(SNAP, *[F.col(c).cast("bigint").alias(c) for c in
                              ("raw_rows", "customers", "new_keys", "vanished_keys", "changed_keys", "unchanged_keys")])


def change_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes between consecutive extracts, written as files a stream can
    consume (one folder per change time) and read back."""
    snaps = extracts(spark, data_dir)
    times = extract_times(snaps)
    ded = dedup_all(snaps)
    old = shift_to_next_batch(ded, SNAP, times)
    new = ded.where(F.col(SNAP) > F.lit(times[0]).cast("timestamp_ntz"))
    feed = change_feed(old, new, ["customer_id"], F.col(SNAP), join_keys=[SNAP]).drop(SNAP)
    loc = new_location(spark, "change-feed")
    feed.write.partitionBy("change_ts").parquet(loc)
    back = read_declared(spark, loc, feed.schema)
    return back.select(*feed.columns)
