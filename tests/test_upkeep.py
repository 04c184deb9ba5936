"""Repair is complete and repeatable; spliced extracts can be loaded again."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dimkeeper.operators.history import repair_versions
from dimkeeper.operators.reads import scd2_as_of
from dimkeeper.plans.common import table
from dimkeeper.plans.daily import scd2_daily_load
from dimkeeper.plans.reports import scd4_as_of
from dimkeeper.sources.schemas import DIM_SCD2
from dimkeeper.spec import CUSTOMER_SCD2
from tests.compare import diff


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_repaired_versions_do_not_overlap(spark):
    windows = [(1, None), (3, 9), (5, 6), (5, 8), (12, 11), (10, None)]  # deliberately damaged
    rows = [(i, 1, "e", "c", "free", "active", "?", day(a), b and day(b), True, day(1)) for i, (a, b) in enumerate(windows)]
    once = repair_versions(spark.createDataFrame(rows, DIM_SCD2), CUSTOMER_SCD2)
    kept = once.where("repaired").drop("repaired")
    got = [(r.customer_key, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in kept.orderBy("valid_from").collect()]
    assert got == [(0, 1, 3, False), (1, 3, 5, False), (3, 5, 8, False), (5, 10, None, True)]
    apart = once.where(~F.col("repaired")).orderBy("customer_key").collect()
    assert [(r.customer_key, r.valid_to.day, r.hashdiff) for r in apart] == [(2, 6, "?"), (4, 11, "?")]
    twice = repair_versions(kept, CUSTOMER_SCD2).where("repaired").drop("repaired")
    assert sorted(twice.collect()) == sorted(kept.collect())
