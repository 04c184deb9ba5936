"""Type 2 loads behind source tests, against a row-by-row replay."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from dimkeeper.plans.common import dimension, extract_times, extracts
from dimkeeper.plans.extracts import SourceTestsFailed, source_tests
from dimkeeper.plans.tested import load_tested
from tests.compare import rows_of_spark

VALUES = ["email", "city", "plan_tier", "account_status"]
SHOWN = ["customer_id", *VALUES, "hashdiff", "valid_from", "valid_to", "is_current", "dbt_created_at"]


def replay(dim, snaps, times):
    """The dimension's rows after all extracts, one row after the other; and the rows kept out."""
    kept_out = 0
    for t in times:
        rows = [r for r in snaps if r["snapshot_ts"] == t]
        seen = Counter(r["customer_id"] for r in rows)
        current = defaultdict(list)
        for row in dim:
            if row["is_current"]:
                current[row["customer_id"]].append(row)
        closing, opening = [r for key, found in current.items() if key not in seen for r in found], []
        for r in rows:
            if None in (r["customer_id"], r["email"], r["updated_at"]) or seen[r["customer_id"]] > 1:
                kept_out += 1
                continue
            digest = hashlib.md5("|".join(r[c] or "" for c in VALUES).encode()).hexdigest()
            found = current[r["customer_id"]]
            if not found or any(row["hashdiff"] != digest for row in found):
                closing += found
                opening.append({**{c: r[c] for c in ["customer_id", *VALUES]}, "hashdiff": digest, "valid_from": t,
                                "valid_to": None, "is_current": True, "dbt_created_at": t})
        for row in closing:
            row.update(valid_to=t, is_current=False)
        dim = dim + opening
    return Counter(tuple(r[c] for c in SHOWN) for r in dim), kept_out


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_failing_rows_stay_out(spark, tables, request):
    folder = request.getfixturevalue(tables)
    snaps, dim = extracts(spark, folder), dimension(spark, folder, "dim_customer_scd2")
    times = extract_times(snaps)[:4]
    load = load_tested(spark, dim, snaps, times)
    expected, kept_out = replay([r.asDict() for r in dim.collect()], [r.asDict() for r in snaps.collect()], times)
    assert rows_of_spark(load.dimension, SHOWN) == expected
    assert load.quarantine.count() == kept_out and load.quarantine.where("size(failed) = 0").count() == 0
    counts = rows_of_spark(source_tests(spark, folder), ["snapshot_ts", "test", "failures"])
    assert rows_of_spark(load.report, ["snapshot_ts", "test", "failures"]) == Counter(r for r in counts.elements() if r[0] in times)
    keys = [r.customer_key for r in load.dimension.collect()]
    old = {r.customer_key for r in dim.collect()}
    assert len(keys) == len(set(keys)) and old <= set(keys) and min(set(keys) - old) > max(old)

    again = load_tested(spark, load.dimension, snaps.where(snaps.snapshot_ts == times[-1]).withColumn(
        "snapshot_ts", snaps.snapshot_ts + timedelta(days=1)), [times[-1] + timedelta(days=1)])
    columns = dim.columns
    assert rows_of_spark(again.dimension, columns) == rows_of_spark(load.dimension, columns)


def test_load_can_stop_after_reporting(spark, sf_small):
    snaps, dim = extracts(spark, sf_small), dimension(spark, sf_small, "dim_customer_scd2")
    with pytest.raises(SourceTestsFailed) as stopped:
        load_tested(spark, dim, snaps, extract_times(snaps), stop=True)
    assert stopped.value.report.count() % 4 == 0 and stopped.value.report.where("failures > 0").count()
