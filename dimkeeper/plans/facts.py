"""Billing facts joined to customer history: the invoice fact table and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.asof import latest_known
from dimkeeper.operators.dedup import dedup_latest
from dimkeeper.operators.keys import assign_surrogate_keys, max_key
from dimkeeper.operators.reads import scd2_lookup
from dimkeeper.plans.common import materialize, table
from dimkeeper.spec import CUSTOMER_SCD2

INVOICE = ["invoice_id", "customer_id", "issued_at", "amount_cents", "currency"]


def load_invoice_facts(invoices: DataFrame, dim: DataFrame, facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The fact table with the invoices it lacks, and the dimension with the placeholders they need.

    A fact points to the version valid when it was billed; of several, the one with
    the latest start, then the greatest key.  Without one it points to its customer's
    placeholder: a dimension row that has no ``valid_from`` and is never current.
    Both tables are written to new locations.  Loading the same invoices again adds
    nothing to either."""
    new = invoices.select(INVOICE).dropDuplicates(["invoice_id"])
    if facts is not None:
        new = new.join(facts.select("invoice_id"), "invoice_id", "left_anti")
    found = scd2_lookup(new, dim, CUSTOMER_SCD2, "issued_at", ["valid_from", "customer_key"])
    order = [F.col("valid_from").desc_nulls_last(), F.col("customer_key").desc_nulls_last()]
    found = materialize(dedup_latest(found, ["invoice_id"], order), "invoice-versions")

    without = found.where(F.isnull("customer_key")).drop("customer_key")
    stored = dim.where(F.isnull("valid_from")).select("customer_id", "customer_key")
    same = lambda a, b: a["customer_id"].eqNullSafe(b["customer_id"])
    wanted = without.select("customer_id").distinct()
    missing = wanted.join(stored, same(wanted, stored), "left_anti")
    added = materialize(assign_surrogate_keys(missing, "customer_key", ["customer_id"], max_key(dim, "customer_key")), "placeholders")
    placeholders = stored.unionByName(added)

    pointed = without.join(placeholders, same(without, placeholders), "left").select(*[without[c] for c in without.columns], "customer_key")
    loaded = found.where(F.isnotnull("customer_key")).unionByName(pointed).select(
        "invoice_id", "customer_key", *INVOICE[1:], F.col("valid_from").alias("version_from"), F.isnull("valid_from").alias("is_placeholder")
    )
    if facts is not None:
        loaded = facts.unionByName(loaded)
    rows = added.withColumn("is_current", F.lit(False))
    return materialize(loaded, "invoice-facts"), materialize(dim.unionByName(rows, allowMissingColumns=True), "dimension")


def invoice_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice once, with the key of the customer version it was billed to."""
    return load_invoice_facts(table(spark, data_dir, "invoices"), table(spark, data_dir, "dim_customer_scd2"))[0]


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and plan as first published, and as known now.

    A month was published from the observations that had arrived before the next
    one began; the restated figures use all.  An observation thus counts for
    published figures from the first day of the month it arrived in."""
    invoices = table(spark, data_dir, "invoices").dropDuplicates(["invoice_id"])
    log = table(spark, data_dir, "customer_observations")
    known_from = {"published": F.to_date(F.date_trunc("month", "ingested_at")), "restated": F.lit("0001-01-01").cast("date")}
    found = latest_known(
        invoices.select(INVOICE), log, "customer_id", "issued_at", ["observed_at", "observation_id"], "plan_tier", known_from
    )
    sides = [
        F.struct(F.col(side).alias("plan_tier"), *[(F.col("amount_cents") if s == side else F.lit(0)).cast("bigint").alias(s) for s in known_from])
        for side in known_from
    ]
    split = found.select(F.date_format("issued_at", "yyyy-MM").alias("month"), "currency", F.explode(F.array(*sides)).alias("side"))
    return split.groupBy("month", "currency", F.col("side.plan_tier").alias("plan_tier")).agg(
        *[F.sum(f"side.{side}").alias(f"{side}_cents") for side in known_from]
    )
