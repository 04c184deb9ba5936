"""Edge cases and properties of the operators, on small rows built here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimkeeper.functions.sequence import with_neighbours
from dimkeeper.operators import changes
from dimkeeper.operators.dedup import dedup_extract
from dimkeeper.operators.history import scd2_backfill
from dimkeeper.operators.keyed import keyed_merge
from dimkeeper.operators.keys import assign_surrogate_keys
from dimkeeper.operators.scd2 import merge_by_key, version_merge
from dimkeeper.sources.schemas import CUSTOMER_OBSERVATIONS, DIM_CURRENT, DIM_SCD2
from dimkeeper.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, DimSpec
from tests.seed import SRC, T0, T1, empty

CASES = [  # (stored, source) -> changed by columns, by hash, loose
    (("x", "q"), ("x", "q"), False, False, False),
    (("x", "q"), ("y", "q"), True, True, True),
    ((None, "q"), ("x", "q"), True, True, True),
    (("x", "q"), (None, "q"), True, True, False),
    ((None, "q"), (None, "q"), False, False, True),
    ((None, "q"), ("", "q"), True, False, True),
    (("a", "|bc"), ("a|", "bc"), True, False, True),
]


def test_three_notions_of_change(spark):
    spec = DimSpec(tracked=("a", "b"), surrogate_key=None, created_col=None)
    stored = spark.createDataFrame([(i, o[0], o[1], True) for i, (o, _, *_r) in enumerate(CASES)],
                                   "customer_id int, a string, b string, is_current boolean")
    stored = stored.withColumn("hashdiff", F.md5(F.concat_ws("|", F.coalesce("a", F.lit("")), F.coalesce("b", F.lit("")))))
    source = spark.createDataFrame([(i, s[0], s[1]) for i, (_, s, *_r) in enumerate(CASES)], "customer_id int, a string, b string")
    cols = {r.customer_id for r in changes.changed_by_columns(stored, source, spec).collect()}
    hashed = {r.customer_id for r in changes.changed_by_hash(stored, source, spec).collect()}
    loose = {r.customer_id for r in changes.changed_loose(stored, source, spec).collect()}
    for i, (_, _, c, h, lo) in enumerate(CASES):
        assert (i in cols, i in hashed, i in loose) == (c, h, lo), CASES[i]


def test_dedup_is_independent_of_partitioning(spark):
    t = datetime(2024, 1, 1)
    rows = [
        (1, "b@x", "Pune", "free", "active", t),
        (1, "a@x", "Pune", "free", "active", t),        # tie on time: 'a@x' sorts first
        (1, "a@x", "Pune", "free", "active", t),        # exact copy
        (1, "z@x", "Pune", "free", "active", t - timedelta(days=1)),
        (2, None, "Goa", "free", "active", t),
        (2, "m@x", "Goa", "free", "active", t),          # NULL sorts after every value
        (3, "k@x", "Kelmar ", "free", "active", t),
        (3, "k@x", "Kelmar", "free", "active", t),       # white space counts: 'Kelmar' < 'Kelmar '
    ]
    base = spark.createDataFrame(rows, SRC)
    want = None
    for n in (1, 3, 7):
        got = sorted(dedup_extract(base.repartition(n), CUSTOMER_SCD1).collect())
        want = want or got
        assert got == want
    assert {r.customer_id: (r.email, r.city) for r in want} == {1: ("a@x", "Pune"), 2: ("m@x", "Goa"), 3: ("k@x", "Kelmar")}


def test_surrogate_keys_are_dense_unique_and_stable(spark):
    ids = spark.createDataFrame([(i * 7919 % 10007,) for i in range(500)], "customer_id long").distinct()
    a = assign_surrogate_keys(ids.repartition(3), "customer_key", ["customer_id"], 100, buckets=16)
    b = assign_surrogate_keys(ids.repartition(11), "customer_key", ["customer_id"], 100, buckets=16)
    ka = {r.customer_id: r.customer_key for r in a.collect()}
    kb = {r.customer_id: r.customer_key for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(101, 101 + len(ka)))


@pytest.mark.parametrize("bucket", [True, False, "hour"])
def test_neighbours_match_a_plain_window(spark, bucket):
    rnd = random.Random(7)
    start = datetime(2024, 1, 1)
    # Key 0 is hot; key NULL is a group of its own.
    rows = [(0 if rnd.random() < 0.6 else rnd.choice([None, *range(1, 20)]),
             start + timedelta(minutes=rnd.randint(0, 60 * 24 * 30)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v long")
    b = F.date_trunc("hour", "t") if bucket == "hour" else bucket
    got = with_neighbours(df, ["k"], ["t", "v"], ["v"], prev="p", next="n", position="pos",
                          running={"acc": "v"}, bucket=b)
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.select("k", "t", "v", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
                     F.row_number().over(w).alias("pos"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("acc"))
    g = {(r.k, r.v): (r.p.v if r.p else None, r.n.v if r.n else None, r.pos, r.acc) for r in got.collect()}
    e = {(r.k, r.v): (r.pv, r.nv, r.pos, r.acc) for r in want.collect()}
    assert g == e


def _obs(spark, rows):
    full = [(i + 1, k, at, ing, "e", c, "free", "active", "crm") for i, (k, at, ing, c) in enumerate(rows)]
    return spark.createDataFrame(full, CUSTOMER_OBSERVATIONS)


def test_backfill_drops_repeats_and_late_rows_slot_in(spark):
    d = lambda n: datetime(2024, 1, n)
    # A at 1, A at 5, late B at 3: with the log the history is A, B, A.
    rows = [(1, d(1), d(1), "A"), (1, d(5), d(5), "A"), (1, d(3), d(9), "B")]
    h = scd2_backfill(_obs(spark, rows), DimSpec(surrogate_key=None, created_col=None)).orderBy("valid_from").collect()
    assert [(r.city, r.valid_from, r.valid_to, r.is_current) for r in h] == [
        ("A", d(1), d(3), False), ("B", d(3), d(5), False), ("A", d(5), None, True)]


def test_null_key_is_rejected(spark):
    bad = spark.createDataFrame([(None, "a", "b", "c", "d", T0)], SRC)
    with pytest.raises(Exception, match="NULL natural key"):
        keyed_merge(empty(spark, DIM_CURRENT), bad, CUSTOMER_SCD1, T0).collect()


def test_merge_by_key_refuses_schema_change(spark):
    dim = empty(spark, DIM_SCD2)
    with pytest.raises(ValueError, match="schema change"):
        merge_by_key(dim, dim.withColumn("extra", F.lit(1)), ["customer_id", "valid_from"])
    with pytest.raises(ValueError, match="schema change"):
        merge_by_key(dim, dim.withColumn("customer_key", F.col("customer_key").cast("int")), ["customer_id", "valid_from"])


def test_two_pass_equals_expire_then_insert(spark, sf_mid):
    from dimkeeper.plans import loads
    from dimkeeper.operators.scd2 import scd2_expire, scd2_insert_open
    from dimkeeper.plans.common import first_extract, table

    t, src = first_extract(spark, sf_mid)
    dim = table(spark, sf_mid, "dim_customer_scd2")
    one = loads.scd2_two_pass(spark, sf_mid)
    two = scd2_insert_open(scd2_expire(dim, src, CUSTOMER_SCD2, t), src, CUSTOMER_SCD2, t)
    assert Counter(one.drop("customer_key").collect()) == Counter(two.drop("customer_key").collect())


def test_on_conflict_equals_merge(spark, sf_mid):
    from dimkeeper.plans import loads

    a = loads.scd1_merge(spark, sf_mid)
    b = loads.scd1_on_conflict(spark, sf_mid)
    assert Counter(a.collect()) == Counter(b.select(*a.columns).collect())


def test_version_merge_rejects_unknown_modes(spark):
    dim = empty(spark, DIM_SCD2)
    src = spark.createDataFrame([], SRC)
    with pytest.raises(ValueError):
        version_merge(dim, src, CUSTOMER_SCD2, T1, deletes="drop")


def test_append_only_store_equals_full_rewrite(spark, sf_small):
    from dimkeeper.plans import daily
    from dimkeeper.plans.common import materialize

    rewrite = daily.DailyJob(
        "rewrite",
        ("dim_customer_scd2",),
        lambda spark, existing: existing,
        lambda st, src, t: materialize(version_merge(st, src, CUSTOMER_SCD2, t), "rewrite"),
    )
    full, _, _ = daily.run(spark, sf_small, rewrite)
    stored = daily.scd2_daily_load(spark, sf_small)
    assert Counter(stored.collect()) == Counter(full.select(*stored.columns).collect())


def test_late_rows_slot_into_stored_history_without_the_log(spark):
    from dimkeeper.operators.history import scd2_late_arriving

    d = lambda n: datetime(2024, 1, n)
    h = lambda c: hashlib.md5(f"e|{c}|free|active".encode()).hexdigest()
    stored = spark.createDataFrame([
        # customer 1: A [1,5), C [5,-); customer 2: A [1,-); customer 3: untouched, soft-deleted at 4
        (10, 1, "e", "A", "free", "active", h("A"), d(1), d(5), False, d(1)),
        (11, 1, "e", "C", "free", "active", h("C"), d(5), None, True, d(5)),
        (12, 2, "e", "A", "free", "active", h("A"), d(1), None, True, d(1)),
        (13, 3, "e", "A", "free", "active", h("A"), d(1), d(4), False, d(1)),
    ], DIM_SCD2)
    late = _obs(spark, [(1, d(3), d(9), "B"), (2, d(3), d(9), "B")])
    out = scd2_late_arriving(stored, late, CUSTOMER_SCD2, d(10))
    got = {(r.customer_id, r.valid_from): (r.city, r.valid_to, r.is_current, r.customer_key) for r in out.collect()}
    assert got[(1, d(1))] == ("A", d(3), False, 10)
    assert got[(1, d(3))][:3] == ("B", d(5), False) and got[(1, d(3))][3] > 13
    assert got[(1, d(5))] == ("C", None, True, 11)
    # Without the log the stored single version A [1,-) cannot come back after B.
    assert got[(2, d(1))] == ("A", d(3), False, 12)
    assert got[(2, d(3))][:3] == ("B", None, True)
    assert got[(3, d(1))] == ("A", d(4), False, 13)
    assert len(got) == 6


def test_incremental_model_refuses_a_drifted_target(spark):
    from dimkeeper.operators.scd2 import scd2_incremental
    from dimkeeper.sources.schemas import DIM_SCD2_MODEL

    model = DimSpec(surrogate_key=None, created_col=None)
    target = spark.createDataFrame([], DIM_SCD2_MODEL).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError, match="schema change"):
        scd2_incremental(target, spark.createDataFrame([], SRC), model, DIM_SCD2_MODEL)


def test_daily_jobs_start_from_an_empty_dimension_when_none_exists(spark, tmp_path):
    from dimkeeper.plans.common import dimension

    empty_dim = dimension(spark, str(tmp_path), "dim_customer_scd2")
    assert empty_dim.count() == 0 and empty_dim.schema == DIM_SCD2


def test_late_rows_leave_defective_windows_and_keys_alone(spark):
    from dimkeeper.operators.history import scd2_late_arriving

    d = lambda n: datetime(2024, 1, n)
    h = lambda c: hashlib.md5(f"e|{c}|free|active".encode()).hexdigest()
    row = lambda key, who, city, start, end, flag: (key, who, "e", city, "free", "active", h(city), start, end, flag, d(1))
    stored = [
        row(1, 1, "A", d(1), d(9), False), row(2, 1, "B", d(5), None, True),  # overlaps its successor
        row(3, 2, "A", d(4), d(2), False),  # inverted and closed
        row(4, 3, "A", d(1), d(5), False), row(5, 3, "A", d(5), None, True),  # repeats its predecessor
        row(6, 4, "A", d(1), d(4), False), row(7, 4, "B", d(8), None, False),  # gap; flag disagrees
        row(8, 5, "A", d(1), d(5), False), row(9, 5, "B", d(5), None, True),
    ]
    dim = spark.createDataFrame(stored, DIM_SCD2)
    late = _obs(spark, [(1, d(2), d(9), "A"), (2, d(3), d(9), "C"), (3, d(3), d(9), "A"), (4, d(2), d(9), "C"), (5, d(3), d(9), "B")])
    out = {r.customer_key: r for r in scd2_late_arriving(dim, late, CUSTOMER_SCD2, d(10)).collect()}
    for key in (1, 2, 3, 4, 5, 7):
        assert tuple(out[key]) == stored[key - 1]
    assert (out[6].valid_to, out[8].valid_to, out[9].valid_from, out[9].is_current) == (d(2), d(3), d(3), True)
    new = sorted((r.customer_id, r.city, r.valid_from, r.valid_to, r.is_current) for k, r in out.items() if k > 9)
    assert new == [(2, "C", d(3), d(4), False), (4, "C", d(2), d(4), False)]
