"""Point-in-time joins that hold when one key has a large share of both sides.

A join on the key alone compares every fact of a key with every version of it.
``sliced`` cuts the timeline of keys with many versions into slices, so that a fact
meets only the versions valid during its own slice.  ``latest_known`` needs no join
of facts and log rows at all: both are put in order of time, day by day, and what
earlier days leave behind is one row per key and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkeeper.sources.io import write_full

#: Versions up to which a key's timeline stays in one slice, and versions per slice beyond.
SLICE_VERSIONS = 64


def _minute(t: Column) -> Column:
    """Minutes since 1970 of a timestamp without zone."""
    return (F.unix_date(F.to_date(t)).cast("bigint") * 24 + F.hour(t)) * 60 + F.minute(t)


def sliced(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_time: str,
    version_key: str,
    valid_from: str,
    valid_to: str,
    into: str,
    slice_versions: int = SLICE_VERSIONS,
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the slice of time they belong to in column ``into``.

    A fact and a version valid at its time always share one slice.  A version is
    repeated for every slice it covers: slices are as long as ``slice_versions``
    versions of the key last on average, so windows that don't overlap are
    repeated about once.  Versions that are never valid are left out.  Keys with
    no more than ``slice_versions`` versions have the single slice 0."""
    valid = versions.where(F.col(valid_from).isNotNull() & (F.col(valid_to).isNull() | (F.col(valid_from) < F.col(valid_to))))
    begin, end = F.min(valid_from), F.max(valid_from)
    per_key = valid.groupBy(F.col(version_key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), _minute(begin).alias("_begin"), _minute(end).alias("_end")
    )
    long_keys = per_key.where(F.col("_n") > slice_versions).select(
        "_key", "_begin", "_end",
        F.greatest(F.lit(1), F.ceil((F.col("_end") - F.col("_begin")) * slice_versions / F.col("_n"))).cast("bigint").alias("_width"),
    )
    # Written first: the planner then knows its size and broadcasts it only if it is small.
    long_keys = write_full(long_keys, name="long-timelines")

    def slice_of(t: Column) -> Column:
        within = F.least(F.greatest(_minute(t), F.col("_begin")), F.col("_end"))
        return F.floor((within - F.col("_begin")) / F.col("_width")).cast("int")

    def tagged(rows: DataFrame, key: str, value: Column) -> DataFrame:
        return rows.join(long_keys, F.col(key) == F.col("_key"), "left").withColumn(into, value)

    helpers = long_keys.columns
    covered = F.sequence(slice_of(F.col(valid_from)), slice_of(F.coalesce(valid_to, F.lit("9999-12-31").cast("timestamp_ntz"))))
    versions_in = tagged(valid, version_key, F.explode(F.when(F.isnull("_key"), F.array(F.lit(0))).otherwise(covered)))
    facts_in = tagged(facts, fact_key, F.when(F.isnull("_key"), F.lit(0)).otherwise(slice_of(F.col(fact_time))))
    return facts_in.drop(*helpers), versions_in.drop(*helpers)


def latest_known(
    facts: DataFrame,
    log: DataFrame,
    key: str,
    fact_time: str,
    log_order: Sequence[str],
    value: str,
    known_from: Mapping[str, Column],
) -> DataFrame:
    """Add to every fact the ``value`` of its key's latest log row at or before it.

    ``log_order`` starts with the log row's time; later columns settle ties (the
    greatest wins).  Each entry of ``known_from`` adds one column that only uses log
    rows known on the fact's day: those whose date is on or before it.  The value is
    NULL where there is no such row, as for a NULL key.

    Within a day, facts and log rows of a key are read in order of time.  Log rows
    of earlier days, or that became known later, are first reduced to the latest
    one per key and day, so no task holds more than one day of a key."""
    names = list(known_from)
    newest = F.struct(*log_order, value)
    day = F.to_date(log_order[0])
    since = [F.struct(F.lit(i).alias("view"), F.greatest(F.date_add(day, 1), c).alias("day")) for i, c in enumerate(known_from.values())]
    entries = log.select(
        F.col(key).alias("_key"), day.alias("_day"), F.col(log_order[0]).alias("_time"), F.lit(0).alias("_side"), newest.alias("_newest"),
        *[c.alias(f"_known{i}") for i, c in enumerate(known_from.values())],
    )
    known = facts.where(F.col(key).isNotNull())
    asking = known.select(
        F.col(key).alias("_key"), F.to_date(fact_time).alias("_day"), F.col(fact_time).alias("_time"), F.lit(1).alias("_side"),
        F.struct(*facts.columns).alias("_fact"),
    )
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = entries.unionByName(asking, allowMissingColumns=True)
    for i in range(len(names)):
        usable = F.when(F.col(f"_known{i}") <= F.col("_day"), F.col("_newest"))
        same_day = same_day.withColumn(f"_same{i}", F.max(usable).over(so_far))
    same_day = same_day.where("_side = 1").select("_key", "_day", "_fact", *[f"_same{i}" for i in range(len(names))])

    left_behind = log.select(F.col(key).alias("_key"), newest.alias("_newest"), F.explode(F.array(*since)).alias("_since"))
    left_behind = left_behind.select("_key", F.col("_since.day").alias("_day"), F.col("_since.view").alias("_view"), "_newest")
    days = left_behind.unionByName(asking.select("_key", "_day"), allowMissingColumns=True).groupBy("_key", "_day").agg(
        *[F.max(F.when(F.col("_view") == i, F.col("_newest"))).alias(f"_left{i}") for i in range(len(names))]
    )
    until = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("_key", "_day", *[F.max(f"_left{i}").over(until).alias(f"_left{i}") for i in range(len(names))])
    found = same_day.join(days, ["_key", "_day"], "left").select(
        "_fact.*", *[F.coalesce(f"_same{i}", f"_left{i}")[value].alias(name) for i, name in enumerate(names)]
    )
    return found.unionByName(facts.where(F.col(key).isNull()), allowMissingColumns=True)
