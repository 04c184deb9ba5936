"""Data checks.  Each returns the offending rows or counts as a DataFrame, so
it runs distributed; ``raise_if_any`` turns a result into a failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.sequence import with_neighbours
from dimkeeper.spec import DimSpec


class CheckFailed(AssertionError):
    """A data check found offending rows."""


def raise_if_any(result: DataFrame, what: str, count_col: str | None = None) -> DataFrame:
    """Fail when ``result`` has rows (or, with ``count_col``, a positive count)."""
    probe = result.where(F.col(count_col) > 0) if count_col else result
    if probe.limit(1).count():
        raise CheckFailed(f"{what} failed")
    return result


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: NULL count (one aggregation pass, then unpivoted)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("r")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), "r.column_name", F.col("r.null_count").cast("bigint").alias("null_count")
    )


def check_unique(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values that occur on more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_one_current(dim: DataFrame, spec: DimSpec = DimSpec()) -> DataFrame:
    """Keys with more than one current row; none current is legal (soft delete)."""
    return check_unique(dim.where(F.col(spec.current_flag)), spec.keys, "current_rows")


def version_counts(dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of rows (versions) per key."""
    return dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))


def check_domain(
    df: DataFrame,
    id_cols: Sequence[str],
    max_lengths: Mapping[str, int],
    allowed: Mapping[str, Sequence[str]],
) -> DataFrame:
    """One row per input row, column and violation: ``too_long`` (more code
    points than the declared width) or ``not_allowed`` (outside the listed set,
    exact match).  NULL violates nothing."""
    checks: list[Column] = []
    for c, n in max_lengths.items():
        checks.append(F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit("too_long").alias("violation"))))
    for c, vals in allowed.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(vals)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit("not_allowed").alias("violation"))))
    v = df.select(*id_cols, F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return v.select(*id_cols, "v.column_name", "v.value", "v.violation")


def failure_reasons(
    max_lengths: Mapping[str, int], allowed: Mapping[str, Sequence[str]], not_null: Mapping[str, str]
) -> Column:
    """Sorted distinct reasons a row fails (empty array when clean)."""
    parts: list[Column] = []
    for c, reason in not_null.items():
        parts.append(F.when(F.col(c).isNull(), F.lit(reason)))
    for c, n in max_lengths.items():
        parts.append(F.when(F.char_length(c) > n, F.lit("too_long")))
    for c, vals in allowed.items():
        parts.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(vals)), F.lit("not_allowed")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


#: Parts of a table whose digests ``check_idempotent`` compares.
DIGEST_PARTS = 1 << 14


def check_idempotent(before: DataFrame, after: DataFrame, parts: int = DIGEST_PARTS) -> DataFrame:
    """Row counts, and rows added or removed by a rerun, matching whole rows with
    multiplicity (an altered row counts once each way; NULL equals NULL).

    Rows fall into ``parts`` by a hash of all columns.  Per part, both sides'
    counts and sums of two row hashes, which don't depend on the order of rows,
    are compared first.  Only rows of parts that differ are shuffled and compared
    one by one, so an unchanged rerun moves no rows at all."""
    cols = list(before.columns)
    part = F.pmod(F.xxhash64(*cols), F.lit(parts))
    both = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    ).withColumn("_part", part)
    side = F.col("_a") - F.col("_b")
    digests = (F.xxhash64(F.lit(1), *cols), F.hash(*cols).cast("bigint"))
    differing = (F.sum(side * d.cast("decimal(20,0)")) != 0 for d in digests)
    summed = both.groupBy("_part").agg(
        F.sum("_b").alias("nb"), F.sum("_a").alias("na"), *(d.alias(f"d{i}") for i, d in enumerate(differing))
    )
    suspect = summed.where("na != nb or d0 or d1").select("_part")
    per_row = both.join(F.broadcast(suspect), "_part", "left_semi").groupBy(*cols).agg(F.sum(side).alias("more"))
    changed = per_row.agg(
        F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed")
    )
    totals = summed.agg(F.sum("nb").alias("rows_before"), F.sum("na").alias("rows_after"))
    return totals.join(changed).select(  # one row each
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "added", "removed"))
    )


def check_windows(dim: DataFrame, spec: DimSpec = DimSpec()) -> DataFrame:
    """Rows with an inverted window, a window overlapping the next version's, or
    a current flag that disagrees with ``valid_to``; one row per problem."""
    vf, vt, cf = spec.valid_from, spec.valid_to, spec.current_flag
    order = [vf] + ([spec.surrogate_key] if spec.surrogate_key else [])
    d = with_neighbours(dim, spec.keys, order, [vf], next="_n")
    inverted = F.col(vt).isNotNull() & (F.col(vt) <= F.col(vf))
    overlap = F.col("_n").isNotNull() & (F.col(vt).isNull() | (F.col(vt) > F.col("_n." + vf)))
    flag = ~F.col(cf).eqNullSafe(F.col(vt).isNull())
    problems = F.array_compact(F.array(
        F.when(inverted, F.lit("inverted")), F.when(overlap, F.lit("overlap")), F.when(flag, F.lit("flag"))
    ))
    ids = ([spec.surrogate_key] if spec.surrogate_key else []) + list(spec.keys)
    return d.select(*ids, F.explode(problems).alias("problem"))


def check_history_retries(history: DataFrame, key_col: str = "history_key") -> DataFrame:
    """Groups of history rows equal in every column but the key (NULL equals
    NULL): rows a retried run appended more than once."""
    cols = [c for c in history.columns if c != key_col]
    g = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.min(key_col).alias(f"first_{key_col}"))
    return g.where(F.col("copies") > 1)


class EmptyExtract(ValueError):
    """A full extract arrived without rows."""


def require_rows(extract: DataFrame, allow_empty: bool = False) -> DataFrame:
    """The extract itself, or an ``EmptyExtract`` error if it has no rows.

    A load that closes missing keys would close every key after a failed export;
    ``allow_empty`` declares an empty extract intended."""
    if not allow_empty and extract.isEmpty():
        raise EmptyExtract("the extract has no rows; pass allow_empty=True if every key is meant to close")
    return extract
