"""Reads and analyses of the stored dimensions: current rows, timelines,
point-in-time views, checks and plan analytics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkeeper.functions.compare import differs
from dimkeeper.functions.sequence import with_neighbours
from dimkeeper.operators import checks, reads
from dimkeeper.operators.dedup import dedup_latest
from dimkeeper.operators.history import compact_versions as compact
from dimkeeper.plans.common import table
from dimkeeper.spec import CUSTOMER_ATTRIBUTES, CUSTOMER_SCD2, CUSTOMER_SCD4

ATTRS = list(CUSTOMER_ATTRIBUTES)
# The instant used by the point-in-time reads.
POINT_IN_TIME = datetime(2024, 1, 1, 0, 0, 0)
VERSION_ORDER = ["valid_from", "customer_key"]


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of the Type 2 dimension (by flag)."""
    return reads.scd2_current(table(spark, data_dir, "dim_customer_scd2"))


def scd2_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version numbered in validity order per customer."""
    return reads.scd2_timeline(table(spark, data_dir, "dim_customer_scd2"), CUSTOMER_SCD2)


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Type 2 dimension as it was at the point-in-time instant."""
    return reads.scd2_as_of(table(spark, data_dir, "dim_customer_scd2"), POINT_IN_TIME)


def scd2_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice with the customer version valid when it was issued."""
    inv = table(spark, data_dir, "invoices").select("invoice_id", "customer_id", "issued_at", "amount_cents")
    dim = table(spark, data_dir, "dim_customer_scd2")
    return reads.scd2_lookup(inv, dim, CUSTOMER_SCD2, "issued_at", ["customer_key", "city", "plan_tier", "account_status"])


def invoice_revenue_by_plan_as_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month, currency and the plan the customer was on when billed."""
    inv = table(spark, data_dir, "invoices").dropDuplicates(["invoice_id"])
    dim = table(spark, data_dir, "dim_customer_scd2")
    hit = reads.scd2_lookup(inv, dim, CUSTOMER_SCD2, "issued_at", ["valid_from", "customer_key", "plan_tier"])
    # Overlapping versions: the latest valid_from, then the greatest key, wins.
    one = dedup_latest(hit, ["invoice_id"], [F.col("valid_from").desc_nulls_last(), F.col("customer_key").desc_nulls_last()])
    return one.groupBy(
        F.date_format("issued_at", "yyyy-MM").alias("month"), "currency", "plan_tier"
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_cents").cast("bigint").alias("amount_cents"))


def scd3_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after plan of each customer's last plan change."""
    dim = table(spark, data_dir, "dim_customer_scd3")
    return reads.scd3_transitions(dim, ["customer_id"], "plan_tier", "prev_plan_tier", "plan_changed_at").select(
        "customer_id", "prev_plan_tier", "plan_tier", "plan_changed_at"
    )


def scd4_last_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest Type 4 history row per customer at or before the instant."""
    h = reads.scd4_last_logged(table(spark, data_dir, "dim_customer_history"), ["customer_id"], POINT_IN_TIME)
    return h.select("history_key", "customer_id", "city", "plan_tier", "account_status", "changed_at", "changed_by")


def scd4_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, plan and status at the instant from the current table and old-value history."""
    return reads.scd4_as_of(
        table(spark, data_dir, "dim_customer_current"), table(spark, data_dir, "dim_customer_history"),
        CUSTOMER_SCD4, POINT_IN_TIME,
    )


def scd4_log_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the new values of every INSERT change (batch)."""
    from dimkeeper.streaming.feeds import history_from_feed

    return history_from_feed(table(spark, data_dir, "customer_stream"))


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per customer in the Type 2 dimension."""
    return checks.version_counts(table(spark, data_dir, "dim_customer_scd2"), ["customer_id"])


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one current version."""
    return checks.check_one_current(table(spark, data_dir, "dim_customer_scd2"))


def check_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted or overlapping windows, and flags that disagree with valid_to."""
    return checks.check_windows(table(spark, data_dir, "dim_customer_scd2"), CUSTOMER_SCD2)


def check_history_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 4 history rows appended more than once by retried runs."""
    return checks.check_history_retries(table(spark, data_dir, "dim_customer_history"))


def compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent versions with equal values merged into one."""
    dim = table(spark, data_dir, "dim_customer_scd2").drop("dbt_created_at")
    return compact(dim, CUSTOMER_SCD2, VERSION_ORDER)


def _with_previous(dim: DataFrame, cols: list[str]) -> DataFrame:
    return with_neighbours(dim, ["customer_id"], VERSION_ORDER, cols, prev="_p")


def plan_transitions(dim: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Plan changes between consecutive versions, classed by plan rank."""
    d = _with_previous(dim, ["plan_tier"]).where(F.col("_p").isNotNull())
    d = d.where(~F.col("_p.plan_tier").eqNullSafe(F.col("plan_tier")))
    pairs = d.groupBy(F.col("_p.plan_tier").alias("from_plan"), F.col("plan_tier").alias("to_plan")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    ranks = plan_tiers.select("plan_tier", "tier_rank")
    j = pairs.join(ranks.withColumnRenamed("plan_tier", "from_plan").withColumnRenamed("tier_rank", "r_from"), "from_plan", "left")
    j = j.join(ranks.withColumnRenamed("plan_tier", "to_plan").withColumnRenamed("tier_rank", "r_to"), "to_plan", "left")
    direction = (
        F.when(F.col("r_from").isNull() | F.col("r_to").isNull(), F.lit("other"))
        .when(F.col("r_to") > F.col("r_from"), F.lit("upgrade"))
        .when(F.col("r_to") < F.col("r_from"), F.lit("downgrade"))
        .otherwise(F.lit("other"))
    )
    return j.select("from_plan", "to_plan", direction.alias("direction"), F.col("transitions").cast("bigint"))


def plan_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades and downgrades between consecutive Type 2 versions."""
    return plan_transitions(table(spark, data_dir, "dim_customer_scd2"), table(spark, data_dir, "plan_tiers"))


def version_change_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes changed between each pair of consecutive versions."""
    dim = table(spark, data_dir, "dim_customer_scd2")
    d = _with_previous(dim, ["customer_key", *ATTRS]).where(F.col("_p").isNotNull())
    names = F.array_compact(F.array(*[
        F.when(differs([(F.col(f"_p.{c}"), F.col(c))]), F.lit(c)) for c in ATTRS
    ]))
    return d.select(
        "customer_id", F.col("_p.customer_key").alias("from_key"), F.col("customer_key").alias("to_key"),
        F.col("valid_from").alias("changed_at"), names.alias("changed"),
    )


def daily_plan_mix(dim: DataFrame) -> DataFrame:
    """Distinct customers per plan at every midnight from the first to the last
    ``valid_from`` (rounded inwards).

    Work is proportional to the number of versions, not versions times days:
    each version's covered midnights become a day range, whose ends become
    +1/-1 events per plan once overlaps of one customer are merged; a running
    sum over days per plan gives the counts.  Only the (plan, day) grid, bounded by plans times days, is
    generated."""
    lo_hi = dim.agg(F.min("valid_from").alias("lo"), F.max("valid_from").alias("hi")).first()
    if lo_hi["lo"] is None:
        return dim.sparkSession.createDataFrame([], "day date, plan_tier string, customers bigint")
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    first_day = lo.date() if lo.time() == datetime.min.time() else (lo + timedelta(days=1)).date()
    last_day = hi.date()
    if first_day > last_day:
        return dim.sparkSession.createDataFrame([], "day date, plan_tier string, customers bigint")
    # Midnights x with valid_from <= x < valid_to: [ceil(valid_from), ceil(valid_to)) in days.
    def ceil_day(c: str):
        return F.when(F.col(c) == F.to_date(c).cast("timestamp_ntz"), F.to_date(c)).otherwise(F.date_add(F.to_date(c), 1))

    d0, d1 = F.lit(first_day), F.date_add(F.lit(last_day), 1)
    spans = dim.select(
        "customer_id", "plan_tier",
        F.greatest(ceil_day("valid_from"), d0).alias("s"),
        F.least(F.coalesce(ceil_day("valid_to"), d1), d1).alias("e"),
    ).where(F.col("s") < F.col("e"))
    # A customer counts once per plan and day even with overlapping spans:
    # per (customer, plan) the coverage count runs along the days, and only
    # its changes between zero and non-zero become +1/-1 plan events.  The
    # running count uses the bucketed neighbour helper, so a customer with a
    # very long history is spread over many tasks.
    cp = ["customer_id", "plan_tier"]
    edges = spans.select(*cp, F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select(*cp, F.col("e").alias("day"), F.lit(-1).alias("d"))
    ).groupBy(*cp, "day").agg(F.sum("d").alias("d"))
    cov = with_neighbours(edges, cp, ["day"], ["day"], running={"cov": "d"}, bucket=F.trunc("day", "MM"))
    flips = (F.col("cov") > 0).cast("int") - ((F.col("cov") - F.col("d")) > 0).cast("int")
    events = cov.select("plan_tier", "day", flips.alias("delta")).where(F.col("delta") != 0)
    per_day = events.groupBy("plan_tier", "day").agg(F.sum("delta").alias("delta"))
    plans = per_day.select("plan_tier").distinct()
    grid = plans.select("plan_tier", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    g, p = grid.alias("g"), per_day.alias("p")
    full = g.join(p, F.col("g.plan_tier").eqNullSafe(F.col("p.plan_tier")) & (F.col("g.day") == F.col("p.day")), "left")
    full = full.select(F.col("g.plan_tier").alias("plan_tier"), F.col("g.day").alias("day"), F.col("p.delta").alias("delta"))
    running = Window.partitionBy("plan_tier").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = full.withColumn("customers", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running))
    return counted.where(F.col("customers") > 0).select("day", "plan_tier", F.col("customers").cast("bigint"))


def daily_plan_mix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per plan at every midnight covered by the Type 2 history."""
    return daily_plan_mix(table(spark, data_dir, "dim_customer_scd2"))


def recurring_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue gained, expanded, reduced and lost between the first midnights of months.

    A customer's revenue is the price of their plan while active.  Versions are
    laid out only over the month starts that they cover."""
    dim = table(spark, data_dir, "dim_customer_scd2")
    prices = table(spark, data_dir, "plan_tiers").select("plan_tier", "monthly_price_cents")
    month_of = lambda c: F.trunc(F.col(c), "month")
    starts_month = lambda c: month_of(c).cast("timestamp_ntz") == F.col(c)
    last = F.add_months(dim.select(F.max(month_of("valid_from"))).scalar(), 1)
    first_in = F.when(starts_month("valid_from"), month_of("valid_from")).otherwise(F.add_months(month_of("valid_from"), 1))
    last_in = F.when(starts_month("valid_to"), F.add_months(month_of("valid_to"), -1)).otherwise(month_of("valid_to"))
    price = F.when(F.col("account_status") == "active", F.col("monthly_price_cents"))
    covered = (
        dim.join(prices, "plan_tier", "left")
        .select("customer_id", "valid_from", "customer_key", F.coalesce(price, F.lit(0)).alias("revenue"),
                first_in.alias("_first"), F.least(last_in, last).alias("_last"))
        .where("_first <= _last")
        .withColumn("at", F.explode(F.expr("sequence(_first, _last, interval 1 month)")))
    )
    newest = F.max(F.struct("valid_from", "customer_key", "revenue"))["revenue"]
    held = covered.groupBy("customer_id", "at").agg(newest.alias("revenue")).where("revenue != 0")
    # What a customer pays at a month's start opens that month and closes the one before.
    sides = F.array(
        F.struct(F.col("at").alias("month"), F.col("revenue").alias("a"), F.lit(0).cast("long").alias("b")),
        F.struct(F.add_months("at", -1).alias("month"), F.lit(0).cast("long").alias("a"), F.col("revenue").alias("b")),
    )
    moved = held.select("customer_id", F.inline(sides)).groupBy("customer_id", "month").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    a, b = F.col("a"), F.col("b")
    sums = moved.groupBy("month").agg(
        F.sum(a).alias("opening"),
        F.sum(F.when(a == 0, b)).alias("gained"),
        F.sum(F.when((b > a) & (a > 0), b - a)).alias("expanded"),
        F.sum(F.when((a > b) & (b > 0), a - b)).alias("reduced"),
        F.sum(F.when(b == 0, a)).alias("lost"),
        F.sum(b).alias("closing"),
    )
    span = dim.agg(F.min(month_of("valid_from")).alias("_from"), F.max(month_of("valid_from")).alias("_to"))
    months = span.select(F.explode(F.expr("sequence(_from, _to, interval 1 month)")).alias("month"))
    amounts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("opening", "gained", "expanded", "reduced", "lost", "closing")]
    return months.join(sums, "month", "left").select(F.date_format("month", "yyyy-MM").alias("month"), *amounts)
