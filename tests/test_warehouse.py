"""Named targets: refreshed in steps, after failures, and with drifted columns."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dimkeeper.plans import daily
from dimkeeper.plans.common import dimension, extract_times, extracts
from dimkeeper.plans.warehouse import SOURCE, TARGETS, customers_per_plan, refresh, warehouse_refresh
from dimkeeper.sources.catalog import applied_through, ensure_schema, read_named_dimension, read_named_source, write_named
from dimkeeper.sources.schemas import CUSTOMER_SNAPSHOTS, DIM_CURRENT
from tests.compare import rows_of_spark

NOON = datetime(2024, 3, 4, 12)
CHOSEN = {job: TARGETS[job] for job in ("scd2_daily_load", "scd4_daily_load", "scd2_incremental_model")}


def rows(df):
    return rows_of_spark(df, df.columns)


@pytest.fixture()
def schema(spark):
    name = f"refreshed_{uuid.uuid4().hex}"
    ensure_schema(spark, name)
    return name


def test_targets_continue_where_they_stopped(spark, sf_small, schema):
    snaps = extracts(spark, sf_small)
    times = extract_times(snaps)
    initial = lambda name: dimension(spark, sf_small, name)
    write_named(snaps.where(F.col("snapshot_ts") <= F.lit(times[4])), f"{schema}.{SOURCE}", times[4])
    refresh(spark, schema, initial, CHOSEN)
    history, current = (f"{schema}.{t}" for t in TARGETS["scd4_daily_load"])
    assert applied_through(spark, current) == times[4]

    job = daily.JOBS["scd4_daily_load"]
    final = job.kept(daily.run(spark, sf_small, job)[0])
    write_named(final[1], history, times[-1])  # as if a refresh had failed before the current table
    write_named(snaps, f"{schema}.{SOURCE}", times[-1])
    refresh(spark, schema, initial, CHOSEN)

    for table, expected in zip((current, history), final):
        assert rows(spark.read.table(table).drop("history_key")) == rows(expected.drop("history_key"))
    for name in ("scd2_daily_load", "scd2_incremental_model"):
        table = spark.read.table(f"{schema}.{TARGETS[name][0]}")
        expected = getattr(daily, name)(spark, sf_small)
        assert rows(table.drop("customer_key")) == rows(expected.drop("customer_key").select(table.drop("customer_key").columns))
    keys = spark.read.table(f"{schema}.dim_customer_scd2").agg(F.count("*"), F.count_distinct("customer_key")).first()
    assert keys[0] == keys[1]

    before = spark.sql(f"DESCRIBE TABLE EXTENDED {current}").where("col_name = 'Location'").first()
    refresh(spark, schema, initial, CHOSEN)
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {current}").where("col_name = 'Location'").first() == before


def test_report_counts_every_target(spark, sf_small):
    found = warehouse_refresh(spark, sf_small).collect()
    assert {r.table_name for r in found} == {t for tables in TARGETS.values() for t in tables}
    expected = daily.scd1_daily_load(spark, sf_small).groupBy("plan_tier").agg(F.count("*"), F.count_distinct("customer_id"))
    assert sorted((str(r.plan_tier), r.rows, r.customers) for r in found if r.table_name == "dim_customer_scd1") == sorted(
        (str(plan), n, customers) for plan, n, customers in expected.collect()
    )


def test_plans_are_counted_as_stored(spark, schema):
    stored = [(1, None), (1, None), (None, None), (2, "free"), (3, "Free"), (3, "free ")]
    write_named(spark.createDataFrame(stored, "customer_id long, plan_tier string"), f"{schema}.t", NOON)
    found = {r.plan_tier: (r.rows, r.customers) for r in customers_per_plan(spark, schema, ["t"]).collect()}
    assert found == {None: (3, 1), "free": (1, 1), "Free": (1, 1), "free ": (1, 1)}


def test_names_and_types_are_checked(spark, sf_small, schema):
    snaps, name = extracts(spark, sf_small), f"{schema}.drifted"
    assert read_named_dimension(spark, name, DIM_CURRENT).schema == DIM_CURRENT
    write_named(snaps.withColumn("customer_id", F.col("customer_id").cast("string")), name, NOON)
    with pytest.raises(ValueError, match="customer_id bigint"):
        read_named_source(spark, name, CUSTOMER_SNAPSHOTS)
    with pytest.raises(ValueError, match="customer_id bigint"):
        write_named(snaps, name, NOON)
