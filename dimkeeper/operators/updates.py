"""Generic row updates and inserts, each returning the next state.

``MERGE``/``UPDATE`` do not exist for plain Parquet tables, so every statement
is a projection over a join: all right-hand sides read the old row, exactly
like a single SQL ``UPDATE ... FROM``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dimkeeper.operators.keyed import keyed_merge
from dimkeeper.spec import DimSpec


def apply_defaults(df: DataFrame, defaults: Mapping[str, tuple[object, DataType | str]]) -> DataFrame:
    """Add each *omitted* column with its declared default (value, type).

    Columns already present are left alone, NULLs included: a default never
    replaces an explicit NULL."""
    out = df
    for c, (value, typ) in defaults.items():
        if c not in df.columns:
            out = out.withColumn(c, F.lit(value).cast(typ))
    return out


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """Rows satisfying ``where`` take ``assignments``; right-hand sides read the
    old row."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )


def update_from(
    dim: DataFrame,
    src: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
    src_prefix: str = "s_",
) -> DataFrame:
    """``UPDATE dim SET ... FROM src WHERE dim.key = src.key AND where``.

    Source columns are visible as ``<src_prefix><name>``; dimension columns by
    their own names, always with their old values.  Rows without a match, or
    failing ``where``, stay as they are; nothing is inserted.  ``src`` must hold
    one row per key."""
    keys = list(keys)
    s = src.select(*keys, *[F.col(c).alias(src_prefix + c) for c in src.columns if c not in keys]).withColumn(
        "_matched", F.lit(True)
    )
    j = dim.join(s, keys, "left")
    cond = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    return j.select(
        *[F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in dim.columns]
    )


def insert_if_absent(dim: DataFrame, src: DataFrame, spec: DimSpec, as_of) -> DataFrame:
    """Add source keys with no stored row (``ON CONFLICT DO NOTHING``); every
    stored row stays untouched even when the source differs."""
    return keyed_merge(dim, src, spec, as_of, update_matched=False)
