"""Histories of long logs: work and memory follow the rows that arrive, not the whole
log times the number of runs.  All rows are made up for the tests."""

from __future__ import annotations
from datetime import datetime, timedelta

import pytest

from dimkeeper.functions import sequence
from dimkeeper.sources.schemas import CUSTOMER_OBSERVATIONS

START = datetime(2023, 1, 1)


def _log(spark, days=240, late_every=20):
    """Daily observations of two customers; every 20th arrives 45 days late."""
    rows = []
    for i in range(days):
        at = START + timedelta(days=i, hours=1)
        came = at + timedelta(days=45 if i % late_every == 7 else 0, minutes=5)
        rows += [(2 * i + k, k, at, came, "a@x", f"city {(i // (1 + k)) % 5}", "free", "active", "crm") for k in (0, 1)]
    return spark.createDataFrame(rows, CUSTOMER_OBSERVATIONS)


def test_tasks_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    obs = _log(spark)
    dealt = sequence.dealt_by_slice(obs, ["customer_id"], "observed_at", many=5, total=obs.count())
    assert dealt.rdd.getNumPartitions() == 48
    assert dealt.select(sequence.SLICE).distinct().count() == 2 * len({(START + timedelta(days=i)).isocalendar()[:2] for i in range(240)})
    whole = sequence.dealt_by_slice(obs, ["customer_id"], "observed_at")
    assert whole.select(sequence.SLICE).distinct().count() == 2
