"""Type 2 loads behind the declared source tests.

Every row of an extract is tested while the extract is staged; the counts of
failures are observed in that same write.  Rows that fail are set apart with the
tests they fail, and their customers keep the versions they have.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from dimkeeper.operators.checks import require_rows
from dimkeeper.operators.scd2 import version_merge
from dimkeeper.plans.common import SNAP, dimension, extract_times, extracts
from dimkeeper.plans.daily import JOBS, next_floor
from dimkeeper.plans.extracts import SOURCE_TESTS, SourceTestsFailed
from dimkeeper.sources.io import read_source
from dimkeeper.sources.storage import new_location
from dimkeeper.spec import CUSTOMER_SCD2

REPORT = "snapshot_ts timestamp_ntz, test string, failures long"
NOT_NULL = ("customer_id", "email", "updated_at")


@dataclass(frozen=True)
class TestedLoad:
    """The dimension after the load, the rows kept out of it with the tests they
    ``failed``, and the failures per extract and test."""

    __test__ = False  # not a test class, whatever its name looks like

    dimension: DataFrame
    quarantine: DataFrame
    report: DataFrame


def failed_tests(rows: DataFrame) -> DataFrame:
    """Rows of one extract with the array ``failed`` and ``repeats``, true on one row
    of each customer_id that several rows have."""
    spread = F.when(F.col("customer_id").isNull(), F.xxhash64(*rows.columns))  # nulls aren't one customer
    same = Window.partitionBy("customer_id", spread)
    found = rows.withColumn("n", F.count("*").over(same)).withColumn("at", F.row_number().over(same.orderBy("updated_at")))
    unique = F.when(F.col("customer_id").isNotNull() & (F.col("n") > 1), F.lit("unique_customer_id"))
    missing = (F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in NOT_NULL)
    return found.select(
        *rows.columns, F.array_compact(F.array(*missing, unique)).alias("failed"),
        (unique.isNotNull() & (F.col("at") == 1)).alias("repeats"),
    )


def stage_tested(rows: DataFrame, location: str, t: datetime) -> tuple[DataFrame, dict[str, int]]:
    """Writes one extract, tested, as a partition of ``location``; returns it and its failures per test.

    The counts are taken by the tasks that write, so a task that runs again counts once."""
    tested, seen = failed_tests(rows.drop(SNAP)), Observation()
    failures = {f"not_null_{c}": F.array_contains("failed", f"not_null_{c}") for c in NOT_NULL} | {"unique_customer_id": F.col("repeats")}
    observed = tested.observe(seen, *(F.count_if(failures[test]).alias(test) for test in SOURCE_TESTS)).drop("repeats")
    staged = observed.withColumns({"passed": F.size("failed") == 0, SNAP: F.lit(t).cast("timestamp_ntz")})
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAP, "passed").parquet(location)
    one = read_source(rows.sparkSession, location, staged.schema).where(F.col(SNAP) == F.lit(t).cast("timestamp_ntz"))
    return one, seen.get


def load_tested(spark: SparkSession, dim: DataFrame, snaps: DataFrame, times: Iterable[datetime], stop: bool = False) -> TestedLoad:
    """Applies raw extracts to a Type 2 dimension in order, without the rows that fail a test.

    ``stop`` ends the load at the first extract with a failure, before any of it is
    loaded: ``SourceTestsFailed`` then holds the report of all tests so far."""
    location, counts = new_location(spark, "tested-extracts"), []
    store, last, floor = JOBS["scd2_daily_load"].begin(spark, dim)
    for t in times:
        raw = require_rows(snaps.where(F.col(SNAP) == F.lit(t).cast("timestamp_ntz")))
        staged, failures = stage_tested(raw, location, t)
        counts += [(t, test, failures[test]) for test in SOURCE_TESTS]
        if stop and any(failures.values()):
            raise SourceTestsFailed(spark.createDataFrame(counts, REPORT))
        passed, failing = staged.where("passed").drop("failed", "passed", SNAP), staged.where("not passed and customer_id is not null")
        run_id = t.isoformat()
        store.write_run(run_id, version_merge(
            store.current(last), passed, CUSTOMER_SCD2, t, keep_closed=False, key_floor=floor, held=failing
        ))
        last, floor = run_id, next_floor(store, run_id, floor)
    kept_out = read_source(spark, location, staged.schema).where("not passed").drop("passed") if counts else snaps.where("false")
    return TestedLoad(store.table(last), kept_out, spark.createDataFrame(counts, REPORT))


def scd2_tested_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history after every extract, loaded behind the source tests."""
    snaps = extracts(spark, data_dir)
    return load_tested(spark, dimension(spark, data_dir, "dim_customer_scd2"), snaps, extract_times(snaps)).dimension
