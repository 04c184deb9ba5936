"""How many customers were on each plan just before and just after the first
daily Type 2 load?

The stored Type 2 dimension is loaded with the earliest extract (run clock,
hash comparison, vanished customers closed) and read at two instants: one
microsecond before the load and at the load time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.reads import scd2_as_of
from dimkeeper.operators.scd2 import version_merge
from dimkeeper.plans.common import first_extract, table
from dimkeeper.spec import CUSTOMER_SCD2


def plan_mix_around_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t, src = first_extract(spark, data_dir)
    dim = table(spark, data_dir, "dim_customer_scd2")
    loaded = version_merge(dim, src, CUSTOMER_SCD2, t)
    before = scd2_as_of(dim, t - timedelta(microseconds=1)).select("plan_tier", "customer_id", F.lit("b").alias("side"))
    after = scd2_as_of(loaded, t).select("plan_tier", "customer_id", F.lit("a").alias("side"))
    both = before.unionByName(after).distinct()
    return both.groupBy("plan_tier").agg(
        F.count_if(F.col("side") == "b").cast("bigint").alias("customers_before"),
        F.count_if(F.col("side") == "a").cast("bigint").alias("customers_after"),
    )
