"""Streams: a restart resumes after the last committed micro-batch, and the
final table equals the batch computation over all input.  Input files are
written here in two drops; the rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dimkeeper.operators.history import scd2_backfill
from dimkeeper.sources.schemas import CUSTOMER_OBSERVATIONS, CUSTOMER_STREAM, DIM_CURRENT, DIM_SCD2_MODEL
from dimkeeper.streaming import feeds
from dimkeeper.streaming.state import BatchState
from dimkeeper.spec import DimSpec

D = lambda n, h=0: datetime(2024, 3, n, h)


def _changes(spark):
    rows = [
        # id, email, city, plan, status, updated_at, action, is_update, change_ts
        (1, "a@x", "Pune", "free", "active", D(1), "INSERT", False, D(1)),
        (2, "b@x", "Goa", "starter", "active", D(1), "INSERT", False, D(1)),
        (1, "a@x", "Pune", "free", "active", D(1), "DELETE", True, D(2)),
        (1, "a@x", "Pune", "enterprise", "active", D(2), "INSERT", True, D(2)),
        (1, "a@x", "Pune", "enterprise", "active", D(2), "INSERT", True, D(2)),  # redelivered copy
        (3, "c@x", None, "free", "active", D(2), "INSERT", False, D(2)),
        (2, "b@x", "Goa", "starter", "active", D(1), "DELETE", False, D(3)),
        (9, "z@x", "Lima", "free", "active", D(3), "INSERT", True, D(3)),       # update lacking its DELETE half
        (3, "c@x", None, "free", "active", D(2), "DELETE", False, D(4)),
        (3, "c@x", "Agra", "free", "active", D(4), "INSERT", False, D(5)),
    ]
    return spark.createDataFrame(rows, CUSTOMER_STREAM)


def _drop(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _two_drops(tmp_path, df, split_col, split_at):
    src = str(tmp_path / "in")
    _drop(df.where(F.col(split_col) < split_at), src, "part-a")
    return src, lambda: _drop(df.where(F.col(split_col) >= split_at), src, "part-b")


def test_history_stream_restarts_without_repeats(spark, tmp_path):
    events = _changes(spark)
    src, second = _two_drops(tmp_path, events, "change_ts", D(3))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = lambda: feeds.read_stream(spark, src + "/*", CUSTOMER_STREAM)
    feeds.stream_history(stream(), out, ck)
    second()
    feeds.stream_history(stream(), out, ck)
    feeds.stream_history(stream(), out, ck)  # nothing new: adds nothing
    got = Counter(spark.read.parquet(out).collect())
    want = Counter(feeds.history_from_feed(events).collect())
    assert got == want


def test_apply_to_current_stream_equals_batch(spark, tmp_path):
    events = _changes(spark)
    base = spark.createDataFrame([(10, 2, "b@x", "Goa", "starter", "active", D(1)), (11, 7, "q@x", "Rome", "free", "active", D(1))], DIM_CURRENT)
    src, second = _two_drops(tmp_path, events, "change_ts", D(3))
    state = BatchState(spark, str(tmp_path / "state"), base.withColumn("present", F.lit(True)), CUSTOMER_STREAM, floor_col="customer_key")
    ck = str(tmp_path / "ck")
    stream = lambda: feeds.read_stream(spark, src + "/*", CUSTOMER_STREAM)
    feeds.stream_upsert(stream(), state, feeds.apply_last_events, ck)
    second()
    final = feeds.stream_upsert(stream(), state, feeds.apply_last_events, ck)
    final = final.where("present").drop("present")
    got = {r.customer_id: (r.city, r.plan_tier, r.dbt_updated_at) for r in final.collect()}
    assert got == {1: ("Pune", "enterprise", D(2)), 3: ("Agra", "free", D(5)), 9: ("Lima", "free", D(3)), 7: ("Rome", "free", D(1))}
    keys = {r.customer_id: r.customer_key for r in final.collect()}
    assert keys[7] == 11 and len(set(keys.values())) == 4 and min(keys[1], keys[3], keys[9]) > 11


def test_scd2_from_changes_stream_equals_batch(spark, tmp_path):
    events = _changes(spark)
    src, second = _two_drops(tmp_path, events, "change_ts", D(3))
    state = BatchState(spark, str(tmp_path / "state"), spark.createDataFrame([], DIM_SCD2_MODEL), CUSTOMER_STREAM)
    ck = str(tmp_path / "ck")
    stream = lambda: feeds.read_stream(spark, src + "/*", CUSTOMER_STREAM)
    feeds.stream_upsert(stream(), state, feeds.rebuild_from_changes, ck)
    second()
    final = feeds.stream_upsert(stream(), state, feeds.rebuild_from_changes, ck)
    assert Counter(final.collect()) == Counter(feeds.versions_from_changes(events).select(*final.columns).collect())
    v = {(r.customer_id, r.valid_from): (r.valid_to, r.is_current) for r in final.collect()}
    assert v[(1, D(1))] == (D(2), False) and v[(1, D(2))] == (None, True)
    assert v[(2, D(1))] == (D(3), False)
    assert v[(3, D(2))] == (D(4), False) and v[(3, D(5))] == (None, True)


def test_observation_stream_equals_backfill_with_late_rows(spark, tmp_path):
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(120):
        k = [1000007, 1000007, 5, 6][i % 4]
        at = base + timedelta(days=i % 17, hours=i % 5)
        ing = at + timedelta(days=(i * 7) % 30)
        rows.append((i + 1, k, at, ing, "e", ["A", "B", None][i % 3], "free", "active", "crm"))
    obs = spark.createDataFrame(rows, CUSTOMER_OBSERVATIONS)
    obs = obs.unionByName(obs.where("observation_id % 9 = 0"))  # redelivered copies
    src, second = _two_drops(tmp_path, obs, "ingested_at", base + timedelta(days=15))
    state = BatchState(spark, str(tmp_path / "state"), spark.createDataFrame([], DIM_SCD2_MODEL), CUSTOMER_OBSERVATIONS)
    ck = str(tmp_path / "ck")
    stream = lambda: feeds.read_stream(spark, src + "/*", CUSTOMER_OBSERVATIONS)
    feeds.stream_upsert(stream(), state, feeds.rebuild_from_observations, ck)
    second()
    final = feeds.stream_upsert(stream(), state, feeds.rebuild_from_observations, ck)
    want = scd2_backfill(obs, DimSpec(surrogate_key=None, created_col=None))
    assert Counter(final.collect()) == Counter(want.select(*final.columns).collect())


def test_logs_are_merged_and_batches_replay(spark, tmp_path):
    day = lambda i: datetime(2024, 3, 1) + timedelta(days=i)
    row = lambda i, k, action: (k, f"{i}@x", "Pune", "free", "active", day(i), action, False, day(i))
    batches = [[row(i, i % 3, "INSERT"), row(i, 7, "INSERT" if i % 2 else "DELETE")] for i in range(11)]
    state = BatchState(spark, str(tmp_path / "state"), spark.createDataFrame([], DIM_SCD2_MODEL), CUSTOMER_STREAM, buckets=2, merge_every=3)
    apply = feeds.Upsert(state, feeds.rebuild_from_changes)
    for i, batch in enumerate(batches):
        apply(spark.createDataFrame(batch, CUSTOMER_STREAM), i)
        assert all(len(folders) < 3 for folders in state.manifest(i + 1)["log"].values())
    events = spark.createDataFrame([r for batch in batches for r in batch], CUSTOMER_STREAM)
    want = Counter(feeds.versions_from_changes(events).select(*state.schema.fieldNames()).collect())
    assert Counter(state.latest().collect()) == want
    apply(spark.createDataFrame(batches[-1], CUSTOMER_STREAM), len(batches) - 1)
    assert Counter(state.latest().collect()) == want


def test_a_bucket_can_lose_its_last_row(spark, tmp_path):
    state = BatchState(spark, str(tmp_path / "state"), spark.createDataFrame([], DIM_SCD2_MODEL), CUSTOMER_STREAM, buckets=1)
    event = (1, "a@x", "Pune", "free", "active", D(1), "INSERT", False, D(1))
    feeds.Upsert(state, feeds.rebuild_from_changes)(spark.createDataFrame([event], CUSTOMER_STREAM), 0)
    assert state.latest().count() == 1
    feeds.Upsert(state, lambda prev, log, touched: prev.where("false"))(spark.createDataFrame([event], CUSTOMER_STREAM), 1)
    assert state.latest().count() == 0


def test_streams_read_files_and_folders_alike(spark, sf_small, tmp_path):
    from dimkeeper.plans import streams

    names = ("customer_stream", "customer_observations", "dim_customer_current")
    for name in names:
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.scd4_stream_history, streams.stream_apply_to_current, streams.scd2_from_change_stream, streams.scd2_stream_from_observations):
        one, many = (job(spark, where).drop("customer_key").collect() for where in (sf_small, str(tmp_path)))
        assert one and sorted(map(str, one)) == sorted(map(str, many))
