"""Golden results of two daily loads of the seed for every SCD type, and
that reloading day 1 a day later changes nothing."""

from __future__ import annotations

import hashlib

from dimkeeper.functions.hashing import hashdiff
from dimkeeper.operators.feed import change_feed
from dimkeeper.operators.keyed import keyed_merge, log_old_values
from dimkeeper.operators.scd2 import version_merge
from dimkeeper.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, CUSTOMER_SCD3, CUSTOMER_SCD4
from tests.seed import DAY0, DAY1, DIGESTS, DIM_CURRENT, DIM_SCD2, DIM_SCD3, T0, T1, T2, empty, src

ATTRS = ["email", "city", "plan_tier", "account_status"]


def by_id(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_digest_matches_python_md5(spark):
    df = src(spark, DAY0).select("customer_id", hashdiff(ATTRS).alias("h")).orderBy("customer_id")
    assert [r.h for r in df.collect()] == DIGESTS["day0"]
    text = "alice@example.com|Mumbai|professional|active"
    assert hashlib.md5(text.encode()).hexdigest() == DIGESTS["day0"][0]


def test_digest_laws(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a", "|bc"), (4, "a|", "bc"), (5, "É", "x"), (6, "É", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string").select("id", hashdiff(["a", "b"]).alias("h"))
    h = {r.id: r.h for r in df.collect()}
    assert h[1] == h[2]  # NULL and '' hash alike
    assert h[3] == h[4]  # the separator is not escaped
    assert h[5] != h[6]  # text is hashed as stored, no normalisation


def _type1(spark):
    s1 = keyed_merge(empty(spark, DIM_CURRENT), src(spark, DAY0), CUSTOMER_SCD1, T0).cache()
    s2 = keyed_merge(s1, src(spark, DAY1), CUSTOMER_SCD1, T1).cache()
    return s1, s2


def test_type1(spark):
    s1, s2 = _type1(spark)
    got = by_id(s2, "plan_tier", "city", "account_status", "dbt_updated_at")
    assert got[1] == ("enterprise", "Mumbai", "active", T1)
    assert got[2][1] == "Pune" and got[2][3] == T1
    assert got[3][3] == T0 and got[5][3] == T0
    assert got[4] == ("free", "Chennai", "suspended", T1)
    assert got[6][3] == T1
    keys0 = by_id(s1, "customer_key")
    keys1 = by_id(s2, "customer_key")
    assert all(keys1[k] == keys0[k] for k in keys0)
    assert keys1[6][0] > max(v[0] for v in keys0.values())
    rerun = keyed_merge(s2, src(spark, DAY1), CUSTOMER_SCD1, T2)
    assert sorted(rerun.collect()) == sorted(s2.collect())


def test_type2(spark):
    s1 = version_merge(empty(spark, DIM_SCD2), src(spark, DAY0), CUSTOMER_SCD2, T0).cache()
    s2 = version_merge(s1, src(spark, DAY1), CUSTOMER_SCD2, T1).cache()
    rows = s2.collect()
    assert len(rows) == 9 and sum(r.is_current for r in rows) == 6
    closed = {r.customer_id: r for r in rows if not r.is_current}
    assert set(closed) == {1, 2, 4}
    assert all(r.valid_from == T0 and r.valid_to == T1 for r in closed.values())
    opened = {r.customer_id: r for r in rows if r.is_current and r.valid_from == T1}
    assert set(opened) == {1, 2, 4, 6}
    assert {k: r.hashdiff for k, r in opened.items()} == DIGESTS["day1_changed"]
    assert {r.customer_id for r in rows if r.is_current and r.valid_from == T0} == {3, 5}
    assert len({r.customer_key for r in rows}) == 9
    rerun = version_merge(s2, src(spark, DAY1), CUSTOMER_SCD2, T2)
    assert sorted(rerun.collect()) == sorted(rows)


def test_type2_vanished_key_closes_and_reopens_after_gap(spark):
    s1 = version_merge(empty(spark, DIM_SCD2), src(spark, DAY0), CUSTOMER_SCD2, T0)
    s2 = version_merge(s1, src(spark, [r for r in DAY0 if r[0] != 5]), CUSTOMER_SCD2, T1)
    s3 = version_merge(s2, src(spark, DAY0), CUSTOMER_SCD2, T2).where("customer_id = 5").orderBy("valid_from")
    got = [(r.valid_from, r.valid_to, r.is_current) for r in s3.collect()]
    assert got == [(T0, T1, False), (T2, None, True)]
    ignore = version_merge(s1, src(spark, [r for r in DAY0 if r[0] != 5]), CUSTOMER_SCD2, T1, deletes="ignore")
    assert ignore.where("customer_id = 5 and is_current").count() == 1


def test_type3_both_variants(spark):
    base = keyed_merge(empty(spark, DIM_SCD3), src(spark, DAY0), CUSTOMER_SCD3, T0)
    e1 = by_id(keyed_merge(base, src(spark, DAY1), CUSTOMER_SCD3, T1), "plan_tier", "prev_plan_tier", "plan_changed_at")
    e2 = by_id(keyed_merge(base, src(spark, DAY1), CUSTOMER_SCD3, T1, shift="any"), "plan_tier", "prev_plan_tier", "plan_changed_at")
    assert e1[1] == ("enterprise", "professional", T1) == e2[1]
    assert e1[2] == ("starter", None, None) and e2[2] == ("starter", "starter", None)
    assert e1[4] == ("free", None, None) and e2[4] == ("free", "free", None)
    assert e1[6] == ("free", None, None) == e2[6]


def test_type3_plan_changes_twice_keeps_middle_plan(spark):
    rows = [(1, "a@x", "C", p, "active", T0) for p in ("free", "starter", "enterprise")]
    st = keyed_merge(empty(spark, DIM_SCD3), src(spark, rows[:1]), CUSTOMER_SCD3, T0)
    st = keyed_merge(st, src(spark, rows[1:2]), CUSTOMER_SCD3, T1)
    st = keyed_merge(st, src(spark, rows[2:]), CUSTOMER_SCD3, T2)
    assert by_id(st, "plan_tier", "prev_plan_tier", "plan_changed_at")[1] == ("enterprise", "starter", T2)


def test_email_only_change(spark):
    base = [(1, "a@x", "C", "free", "active", T0)]
    moved = [(1, "b@x", "C", "free", "active", T1)]
    t1 = keyed_merge(keyed_merge(empty(spark, DIM_CURRENT), src(spark, base), CUSTOMER_SCD1, T0), src(spark, moved), CUSTOMER_SCD1, T1)
    assert by_id(t1, "email")[1] == ("b@x",)
    t3 = keyed_merge(keyed_merge(empty(spark, DIM_SCD3), src(spark, base), CUSTOMER_SCD3, T0), src(spark, moved), CUSTOMER_SCD3, T1)
    assert by_id(t3, "email", "dbt_updated_at")[1] == ("a@x", T0)


def test_type4_logs_old_values(spark):
    s1, _ = _type1(spark)
    log = log_old_values(s1, src(spark, DAY1), CUSTOMER_SCD4, T1)
    got = by_id(log, "city", "plan_tier", "account_status", "changed_at", "changed_by")
    assert got == {
        1: ("Mumbai", "professional", "active", T1, "pipeline"),
        2: ("Delhi", "starter", "active", T1, "pipeline"),
        4: ("Chennai", "free", "active", T1, "pipeline"),
    }


def test_change_feed_pairs_and_round_trip(spark):
    s1, s2 = _type1(spark)
    feed = change_feed(s1, s2, ["customer_id"], T1).cache()
    rows = feed.collect()
    assert len(rows) == 7
    assert sorted((r.customer_id, r.action, r.is_update) for r in rows) == [
        (1, "DELETE", True), (1, "INSERT", True), (2, "DELETE", True), (2, "INSERT", True),
        (4, "DELETE", True), (4, "INSERT", True), (6, "INSERT", False),
    ]
    # Applying the feed to the old state gives the new state.
    cols = s1.columns
    deleted = feed.where("action = 'DELETE'").select(*cols)
    inserted = feed.where("action = 'INSERT'").select(*cols)
    applied = s1.exceptAll(deleted).unionByName(inserted)
    assert sorted(applied.collect()) == sorted(s2.select(*cols).collect())
