"""Reruns and reports over whole daily loads: the values they return."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dimkeeper.operators.checks import check_idempotent
from dimkeeper.operators.scd2 import version_merge
from dimkeeper.plans import daily
from dimkeeper.plans.common import deal_extracts, dimension, extract_times, extracts, staged_at
from dimkeeper.sources.schemas import DIM_SCD2
from dimkeeper.sources.storage import new_location
from dimkeeper.sources.versions import DeltaStore, VersionStore
from dimkeeper.spec import CUSTOMER_SCD2


def test_no_job_changes_rows_on_a_rerun(spark, sf_small):
    found = {r.job: r for r in daily.rerun_idempotency(spark, sf_small).collect()}
    assert set(found) == set(daily.JOBS)
    for name, row in found.items():
        assert row.rows_after == row.rows_before + row.added - row.removed
        if name != "scd1_dedup_daily_load":  # restamps rows that hold a NULL
            assert (row.added, row.removed) == (0, 0), name
    loose = found["scd1_dedup_daily_load"]
    values = ["email", "city", "plan_tier", "account_status"]
    table = daily.scd1_dedup_daily_load(spark, sf_small)
    last = extracts(spark, sf_small).where(F.col("snapshot_ts") == extract_times(extracts(spark, sf_small))[-1])
    with_null = table.join(last.select("customer_id").distinct(), "customer_id").where(
        " or ".join(f"{c} is null" for c in values)
    ).count()
    assert loose.added == loose.removed == with_null
    assert found["scd2_daily_load"].rows_before == daily.scd2_daily_load(spark, sf_small).count()


def test_plan_mix_counts_valid_versions(spark, sf_small):
    times = extract_times(extracts(spark, sf_small))

    def mix(table, instant):
        customers = defaultdict(set)
        for r in table.collect():
            if r.valid_from <= instant and (r.valid_to is None or r.valid_to > instant):
                customers[r.plan_tier].add(r.customer_id)
        return {plan: len(ids) for plan, ids in customers.items()}

    before = mix(dimension(spark, sf_small, "dim_customer_scd2"), times[0] - timedelta(microseconds=1))
    after = mix(daily.scd2_daily_load(spark, sf_small), times[-1])
    found = daily.plan_mix_before_after(spark, sf_small).collect()
    assert {r.plan_tier: (r.customers_before, r.customers_after) for r in found} == {
        plan: (before.get(plan, 0), after.get(plan, 0)) for plan in before.keys() | after.keys()
    }


@pytest.mark.parametrize("parts", [1, 1 << 14])
def test_rerun_check_counts_whole_rows(spark, parts):
    old = [(1, "a")] * 3 + [(None, "b"), (2, None), (3, "c"), (4, "")] + [(i, "same") for i in range(10, 200)]
    new = [(1, "a")] * 5 + [(None, "b"), (2, ""), (4, None)] + [(i, "same") for i in range(10, 200)]
    frames = [spark.createDataFrame(rows, "a int, b string") for rows in (old, new)]
    added, removed = (sum((Counter(x) - Counter(y)).values()) for x, y in ((new, old), (old, new)))
    assert tuple(check_idempotent(*frames, parts).first()) == (len(old), len(new), added, removed)
    assert tuple(check_idempotent(frames[0], frames[0].repartition(3), parts).first()) == (len(old), len(old), 0, 0)
    none = frames[0].where("false")
    assert tuple(check_idempotent(none, none, parts).first()) == (0, 0, 0, 0)


def test_deltas_replace_by_unit(spark):
    schema = "k long, valid_from int, v string, is_current boolean"
    runs = {
        "1": [(1, 1, "a", True), (2, 1, "b", True), (3, 1, "c", True)],
        "2": [(1, 1, "a", False), (1, 2, "d", True), (3, 1, "e", True)],
        "3": [(1, 2, "f", True)],
    }
    expected = {
        ("k", "valid_from"): {(1, 1, "a", False), (1, 2, "f", True), (2, 1, "b", True), (3, 1, "e", True)},
        ("k",): {(1, 2, "f", True), (2, 1, "b", True), (3, 1, "e", True)},
    }
    for unit, rows in expected.items():
        store = DeltaStore(spark, new_location(spark, "deltas"), spark.createDataFrame([], schema).schema, unit)
        for run, written in [*runs.items(), ("2", runs["2"])]:  # the last one is a retry
            store.write_run(run, spark.createDataFrame(written, schema))
        assert {tuple(r) for r in store.table("3").collect()} == rows
        assert {tuple(r) for r in store.current("3").collect()} == {r for r in rows if r[3]}
        assert {tuple(r) for r in store.table("1").collect()} == set(runs["1"])
        assert {tuple(r) for r in store.compacted("3", new_location(spark, "deltas")).table("3").collect()} == rows


def test_delta_store_rows_are_shuffled_once_for_a_join_by_key(spark):
    schema = "customer_id long, valid_from int, is_current boolean"
    rows = spark.createDataFrame([(1, 1, True), (2, 1, True)], schema)
    store = DeltaStore(spark, new_location(spark, "deltas"), rows.schema, ["customer_id", "valid_from"])
    store.write_run("1", rows)
    joined = store.current("1").hint("merge").join(spark.range(3).withColumnRenamed("id", "customer_id"), "customer_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only for the other side
    assert joined.count() == 2


def test_loads_shuffle_neither_stored_versions_nor_extracts(spark):
    day = datetime(2024, 1, 2)
    extract = spark.createDataFrame(
        [(i, f"e{i}", "A", "free", "active", day, day) for i in range(1, 9)],
        "customer_id long, email string, city string, plan_tier string, account_status string, updated_at timestamp_ntz, snapshot_ts timestamp_ntz",
    )
    store = VersionStore(spark, new_location(spark, "versions"), DIM_SCD2)
    store.write_run("1", version_merge(spark.createDataFrame([], DIM_SCD2), extract.where("customer_id < 8"), CUSTOMER_SCD2, day))
    staged = staged_at(deal_extracts(extract.where("customer_id > 1"), True), day)
    merged = version_merge(store.current("1"), staged, CUSTOMER_SCD2, datetime(2024, 1, 3), keep_closed=False, key_floor=1 << 20)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    store.write_run("2", merged)
    assert sorted(r.customer_id for r in store.current("2").collect()) == list(range(2, 9))
    assert [r.customer_id for r in store.closed("2").collect()] == [1]
    assert [r.customer_id for r in store.as_of("2", day).collect() if r.customer_id in (1, 8)] == [1]
