"""Failure paths that jobs must take instead of returning rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from dimkeeper.operators.checks import CheckFailed, check_unique, raise_if_any
from dimkeeper.operators.reads import RetentionError, snapshot_as_of
from dimkeeper.plans.common import extracts
from dimkeeper.plans.extracts import SourceTestsFailed, gate_on_source_tests


def test_source_gate_reports_then_fails(spark, sf_small):
    snaps = extracts(spark, sf_small)
    with pytest.raises(SourceTestsFailed) as err:
        gate_on_source_tests(snaps)
    report = err.value.report
    assert report.count() == 4 * snaps.select("snapshot_ts").distinct().count()
    assert report.where("failures > 0").count() > 0


def test_source_gate_passes_clean_extracts(spark, sf_small):
    snaps = extracts(spark, sf_small).dropna(subset=["email"]).dropDuplicates(["snapshot_ts", "customer_id"])
    assert gate_on_source_tests(snaps).where("failures > 0").count() == 0


def test_snapshot_reads_refuse_instants_outside_retention(spark, sf_small):
    snaps = extracts(spark, sf_small)
    assert snapshot_as_of(snaps, datetime(2024, 3, 7, 12), retention_days=90).count() > 0
    with pytest.raises(RetentionError):
        snapshot_as_of(snaps, datetime(2024, 3, 1), retention_days=90)  # before the first extract
    with pytest.raises(RetentionError):
        snapshot_as_of(snaps, datetime(2024, 3, 7, 12), retention_days=1)  # beyond retention


def test_raise_if_any(spark, sf_small):
    snaps = extracts(spark, sf_small)
    with pytest.raises(CheckFailed):
        raise_if_any(check_unique(snaps, ["snapshot_ts", "customer_id"]), "unique customer per extract")
    clean = snaps.dropDuplicates(["snapshot_ts", "customer_id"])
    raise_if_any(check_unique(clean, ["snapshot_ts", "customer_id"]), "unique customer per extract")
