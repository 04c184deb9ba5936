"""Shared plumbing for the jobs: table access, extracts and materialisation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.dedup import dedup_extract
from dimkeeper.operators.keys import BUCKET, key_bucket
from dimkeeper.sources.io import read_source, write_dealt, write_full
from dimkeeper.sources.schemas import TABLES
from dimkeeper.spec import CUSTOMER_SCD2, DimSpec

SNAP = "snapshot_ts"

# Declared widths (characters) and allowed values of the customer attributes.
MAX_LENGTHS = {"email": 200, "city": 100, "plan_tier": 50, "account_status": 20}
ALLOWED = {
    "plan_tier": ["free", "starter", "professional", "enterprise"],
    "account_status": ["active", "suspended", "churned"],
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` read with its declared schema."""
    return read_source(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES[name])


def dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored dimension, or a typed empty one when there is none yet."""
    from dimkeeper.sources.io import read_dimension

    return read_dimension(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES[name])


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_snapshots")


def extract_times(snaps: DataFrame) -> list[datetime]:
    """Distinct extract times, ascending.  One value per daily extract, so the
    list stays small however large each extract is."""
    return sorted(r[0] for r in snaps.select(SNAP).distinct().collect())


def dedup_all(snaps: DataFrame, spec: DimSpec = CUSTOMER_SCD2) -> DataFrame:
    """Every extract cut to one row per key (newest ``updated_at``, ties by the
    attribute values, code-point order, NULL last)."""
    return dedup_extract(snaps, spec, [SNAP])


def extract_at(snaps: DataFrame, t: datetime, spec: DimSpec = CUSTOMER_SCD2) -> DataFrame:
    """One extract, deduplicated, without its ``snapshot_ts`` column."""
    one = snaps.where(F.col(SNAP) == F.lit(t).cast("timestamp_ntz")).drop(SNAP)
    return dedup_extract(one, spec)


def first_extract(spark: SparkSession, data_dir: str, spec: DimSpec = CUSTOMER_SCD2) -> tuple[datetime, DataFrame]:
    snaps = extracts(spark, data_dir)
    t = snaps.agg(F.min(SNAP)).first()[0]
    return t, extract_at(snaps, t, spec)


def deal_extracts(rows: DataFrame, by_bucket: bool, spec: DimSpec = CUSTOMER_SCD2) -> DataFrame:
    """Extracts written dealt out by key, or by ``key_bucket`` as Type 2 loads on the
    run clock need them, so that no load shuffles them.  Within a file they lie in order."""
    (by,) = [BUCKET] if by_bucket else spec.keys
    rows = rows.withColumn(BUCKET, key_bucket(spec.keys)) if by_bucket else rows
    return write_dealt(rows, by, name="staged-extracts", sort_by=[SNAP], deal=True)


def stage_extracts(snaps: DataFrame, spec: DimSpec = CUSTOMER_SCD2, by_bucket: bool = False) -> DataFrame:
    """Deduplicate every extract once and write them for the daily loads (see ``deal_extracts``)."""
    return deal_extracts(dedup_all(snaps, spec), by_bucket, spec)


def staged_at(staged: DataFrame, t: datetime) -> DataFrame:
    """One staged extract, without its ``snapshot_ts``."""
    return staged.where(F.col(SNAP) == F.lit(t).cast("timestamp_ntz")).drop(SNAP)


def materialize_by_key(df: DataFrame, name: str, spec: DimSpec = CUSTOMER_SCD2) -> DataFrame:
    """Like ``materialize``, dealt out by key for the next load."""
    (key,) = spec.keys
    return write_dealt(df, key, name=name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new location under the checkpoint folder and read it
    back: a reliable cut of the lineage between loads."""
    return write_full(df, name=name)
