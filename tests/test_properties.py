"""Properties over random sequences of small extracts (made up here)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimkeeper.operators.checks import check_one_current, check_windows
from dimkeeper.operators.dedup import dedup_extract
from dimkeeper.operators.history import scd2_backfill
from dimkeeper.operators.scd2 import scd2_incremental, version_merge
from dimkeeper.sources.schemas import CUSTOMER_OBSERVATIONS, DIM_SCD2, DIM_SCD2_MODEL
from dimkeeper.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, DimSpec
from tests.seed import SRC

MODEL = DimSpec(surrogate_key=None, created_col=None)
START = datetime(2024, 1, 1)

# Each extract: for keys 1..4, absent or one of a few states; a key can appear twice.
state = st.sampled_from([None, ("a", "free"), ("a", "starter"), (None, "free"), ("", "free")])
extract = st.lists(st.tuples(st.integers(1, 4), state), min_size=0, max_size=8)
runs = st.lists(extract, min_size=1, max_size=4)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(ext, day):
    t = START + timedelta(days=day)
    return [(k, "e", s[0], s[1], "active", t) for k, s in ext if s is not None]


@SETTINGS
@given(runs)
def test_run_clock_loads_keep_windows_valid(spark, seq):
    dim = spark.createDataFrame([], DIM_SCD2)
    for day, ext in enumerate(seq):
        src = dedup_extract(spark.createDataFrame(_rows(ext, day), SRC), CUSTOMER_SCD1)
        nxt = version_merge(dim, src, CUSTOMER_SCD2, START + timedelta(days=day, hours=12))
        dim = spark.createDataFrame(nxt.collect(), DIM_SCD2)  # small rows: re-create to keep plans short
    assert check_one_current(dim).count() == 0
    assert check_windows(dim).count() == 0


@SETTINGS
@given(runs)
def test_in_order_event_loads_equal_backfill(spark, seq):
    target = None
    obs = []
    for day, ext in enumerate(seq):
        rows = _rows(ext, day)
        src = dedup_extract(spark.createDataFrame(rows, SRC), CUSTOMER_SCD1) if rows else None
        if src is None:
            continue
        kept = src.collect()
        obs += [(len(obs) + i + 1, r.customer_id, r.updated_at, r.updated_at, r.email, r.city, r.plan_tier, r.account_status, "crm")
                for i, r in enumerate(kept)]
        out = scd2_incremental(target, spark.createDataFrame(kept, SRC), MODEL, DIM_SCD2_MODEL)
        target = spark.createDataFrame(out.collect(), DIM_SCD2_MODEL)
    if target is None:
        return
    want = scd2_backfill(spark.createDataFrame(obs, CUSTOMER_OBSERVATIONS), MODEL)
    assert Counter(target.collect()) == Counter(want.select(*target.columns).collect())
