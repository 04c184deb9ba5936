"""Column roles of a dimension.

A :class:`DimSpec` names the natural key, the tracked attributes and the audit
columns, so one implementation of each SCD type serves any table.  The
``CUSTOMER_*`` presets describe the customer dimensions this package ships jobs
for.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class DimSpec:
    """Roles of the columns of one dimension.

    keys:          natural key columns (composite keys allowed; NULL keys are rejected).
    tracked:       attributes whose change makes a new state (hash order for Type 2).
    insert_only:   attributes set when a key is inserted and never updated afterwards.
    previous:      Type 3 columns: tracked column -> (previous-value column, changed-at column).
    event_time:    source column holding the time of the last change (recency and event clock).
    tiebreak:      columns ordering rows tied on ``event_time`` (ascending, NULL last);
                   defaults to ``tracked``.
    payload:       carried into new versions but never compared (e.g. ``updated_at`` in a snapshot).
    surrogate_key: surrogate key column, or None when the layout has none.
    hash_col:      stored digest of the tracked columns (Type 2), or None.
    updated_col:   Type 1/3/4 "last written" stamp.
    created_col:   Type 2 load-time stamp of a version, or None.
    """

    keys: tuple[str, ...] = ("customer_id",)
    tracked: tuple[str, ...] = ("email", "city", "plan_tier", "account_status")
    insert_only: tuple[str, ...] = ()
    previous: dict[str, tuple[str, str]] = field(default_factory=dict)
    event_time: str = "updated_at"
    tiebreak: tuple[str, ...] | None = None
    payload: tuple[str, ...] = ()
    surrogate_key: str | None = "customer_key"
    hash_col: str | None = "hashdiff"
    updated_col: str = "dbt_updated_at"
    created_col: str | None = "dbt_created_at"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    current_flag: str = "is_current"

    @property
    def ties(self) -> tuple[str, ...]:
        return self.tiebreak if self.tiebreak is not None else self.attributes

    @property
    def attributes(self) -> tuple[str, ...]:
        """All attribute columns, tracked first, then insert-only ones."""
        return tuple(self.tracked) + tuple(c for c in self.insert_only if c not in self.tracked)

    def with_(self, **kw) -> "DimSpec":
        return replace(self, **kw)


# The four attributes of a customer, in the order the digest concatenates them.
CUSTOMER_ATTRIBUTES = ("email", "city", "plan_tier", "account_status")

# Types 1 and 2 track every attribute.
CUSTOMER_SCD1 = DimSpec(surrogate_key="customer_key", hash_col=None, created_col=None)
CUSTOMER_SCD2 = DimSpec()

# Types 3 and 4 track city, plan and status; email is written on insert only.
CUSTOMER_SCD3 = DimSpec(
    tracked=("city", "plan_tier", "account_status"),
    insert_only=("email",),
    previous={"plan_tier": ("prev_plan_tier", "plan_changed_at")},
    tiebreak=CUSTOMER_ATTRIBUTES,
    hash_col=None,
    created_col=None,
)
CUSTOMER_SCD4 = DimSpec(
    tracked=("city", "plan_tier", "account_status"),
    insert_only=("email",),
    tiebreak=CUSTOMER_ATTRIBUTES,
    hash_col=None,
    created_col=None,
)
