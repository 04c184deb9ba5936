"""Declared schemas of the customer tables.

Sources are read with these schemas instead of inferring them, so a file with
a drifted type fails loudly instead of silently changing the dimension.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, TS, B = StringType(), LongType(), TimestampNTZType(), BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMER_SNAPSHOTS = _schema(
    ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S),
    ("account_status", S), ("updated_at", TS), ("snapshot_ts", TS),
)
CUSTOMER_OBSERVATIONS = _schema(
    ("observation_id", L), ("customer_id", L), ("observed_at", TS), ("ingested_at", TS),
    ("email", S), ("city", S), ("plan_tier", S), ("account_status", S), ("source_system", S),
)
CUSTOMER_STREAM = _schema(
    ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S), ("account_status", S),
    ("updated_at", TS), ("action", S), ("is_update", B), ("change_ts", TS),
)
DIM_SCD2 = _schema(
    ("customer_key", L), ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S),
    ("account_status", S), ("hashdiff", S), ("valid_from", TS), ("valid_to", TS),
    ("is_current", B), ("dbt_created_at", TS),
)
# The event-time model keyed by (customer_id, valid_from): no surrogate key, no load stamp.
DIM_SCD2_MODEL = _schema(
    ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S), ("account_status", S),
    ("hashdiff", S), ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)
# The check-strategy snapshot carries updated_at instead of a digest.
DIM_SNAPSHOT = _schema(
    ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S), ("account_status", S),
    ("updated_at", TS), ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)
DIM_SCD3 = _schema(
    ("customer_key", L), ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S),
    ("prev_plan_tier", S), ("account_status", S), ("dbt_updated_at", TS), ("plan_changed_at", TS),
)
DIM_CURRENT = _schema(
    ("customer_key", L), ("customer_id", L), ("email", S), ("city", S), ("plan_tier", S),
    ("account_status", S), ("dbt_updated_at", TS),
)
DIM_HISTORY = _schema(
    ("history_key", L), ("customer_id", L), ("city", S), ("plan_tier", S),
    ("account_status", S), ("changed_at", TS), ("changed_by", S),
)
INVOICES = _schema(
    ("invoice_id", L), ("customer_id", L), ("issued_at", TS), ("amount_cents", L), ("currency", S),
)
PLAN_TIERS = _schema(
    ("plan_tier", S), ("tier_rank", IntegerType()), ("monthly_price_cents", L), ("is_paid", B),
)

TABLES: dict[str, StructType] = {
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "customer_observations": CUSTOMER_OBSERVATIONS,
    "customer_stream": CUSTOMER_STREAM,
    "dim_customer_scd2": DIM_SCD2,
    "dim_customer_scd3": DIM_SCD3,
    "dim_customer_current": DIM_CURRENT,
    "dim_customer_history": DIM_HISTORY,
    "invoices": INVOICES,
    "plan_tiers": PLAN_TIERS,
}
