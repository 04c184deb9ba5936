"""Facts joined to customer history: equal to plain joins, whatever a key's share of the rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dimkeeper.operators.asof import sliced
from dimkeeper.operators.reads import scd2_as_of, scd2_lookup
from dimkeeper.plans import daily
from dimkeeper.plans.common import table
from dimkeeper.spec import DimSpec
from tests.compare import diff, rows_of_spark

START = datetime(2024, 1, 1)


def _busy_customer(spark, versions=2_000, facts=3_000):
    """One customer with back-to-back versions of five hours, odd windows among them, and a quiet one."""
    at = lambda h: START + timedelta(hours=h)
    windows = [(i, 7, at(5 * i), at(5 * i + 5) if i < versions - 1 else None) for i in range(versions)]
    windows += [(versions, 7, at(900), at(950)), (versions + 1, 7, at(40), at(30)), (versions + 2, 7, at(40), at(40)), (versions + 3, 8, at(3), None)]
    dim = spark.createDataFrame(windows, "customer_key long, customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    times = [(i, 7 if i % 10 else 8, at(i * 3.7 - 20)) for i in range(facts)] + [(-1, None, at(9)), (-2, 9, at(9)), (-3, 7, None)]
    return spark.createDataFrame(times, "id long, customer_id long, t timestamp_ntz"), dim


def test_lookup_by_slices_equals_plain_join(spark):
    facts, dim = _busy_customer(spark)
    got = rows_of_spark(scd2_lookup(facts, dim, DimSpec(), "t", ["customer_key"]), ["id", "customer_key"])
    plain = facts.alias("f").join(
        dim.alias("d"), F.expr("f.customer_id = d.customer_id and valid_from <= t and (valid_to is null or t < valid_to)"), "left"
    )
    assert got == rows_of_spark(plain, ["id", "customer_key"])


def test_facts_of_a_busy_customer_meet_few_versions(spark):
    facts, dim = _busy_customer(spark)
    f, d = sliced(facts, dim.withColumnRenamed("customer_id", "k"), "customer_id", "t", "k", "valid_from", "valid_to", into="s")
    assert d.count() < 1.2 * dim.count()
    met = f.join(d.withColumnRenamed("s", "ds"), F.expr("customer_id = k and s = ds")).count()
    assert met < 70 * facts.count()


def test_reads_of_the_past_skip_months_that_ended_before(spark, sf_small):
    store, last, _ = daily.run(spark, sf_small, daily.JOBS["scd2_daily_load"])[0]
    whole = store.table(last)
    for instant in (datetime(2023, 6, 15, 12), datetime(2024, 1, 1), datetime(2024, 3, 8, 6)):
        then = store.as_of(last, instant)
        assert rows_of_spark(then, then.columns) == rows_of_spark(scd2_as_of(whole, instant), then.columns)
    then = store.as_of(last, datetime(2024, 3, 8, 6))
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(then._jdf.queryExecution(), "formatted")
    partition_filters = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert "ended" in partition_filters and "2024-03-01" in partition_filters
