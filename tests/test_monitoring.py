"""The growth report and the guard against empty extracts, held against the daily load itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimkeeper.operators.checks import EmptyExtract, require_rows
from dimkeeper.plans import daily, monitoring
from dimkeeper.plans.common import table


def test_growth_adds_up_to_the_daily_load(spark, sf_small):
    rows = monitoring.dimension_growth_report(spark, sf_small).orderBy("snapshot_ts").collect()
    loaded, size = daily.scd2_daily_load(spark, sf_small), table(spark, sf_small, "dim_customer_scd2").count()
    for row in rows:
        size += row.versions_opened
        assert (row.total_rows, row.rows_written) == (size, row.versions_opened + row.versions_closed)
        assert row.versions_opened == loaded.where(F.col("dbt_created_at") == F.lit(row.snapshot_ts)).count()
    assert size == loaded.count() and any(row.versions_closed for row in rows)


def test_empty_extracts_are_refused_unless_intended(spark, sf_small):
    rows = monitoring.scd2_empty_extract_guard(spark, sf_small).orderBy("as_of", "attempt").collect()
    growth = {r.snapshot_ts: r for r in monitoring.dimension_growth_report(spark, sf_small).collect()}
    assert len(rows) == 2 * len(growth) + 1
    for refused, loaded in zip(rows[:-1:2], rows[1::2]):
        assert (refused.attempt, refused.source_rows, refused.outcome, refused.closed_rows) == (1, 0, "refused", 0)
        assert (loaded.outcome, loaded.closed_rows) == ("loaded", growth[loaded.as_of].versions_closed)
    last = rows[-1]
    assert (last.outcome, last.closed_rows, last.current_rows) == ("loaded", rows[-2].current_rows, 0)


def test_require_rows(spark):
    empty = spark.range(0)
    assert require_rows(empty, allow_empty=True) is empty
    with pytest.raises(EmptyExtract):
        require_rows(empty)
