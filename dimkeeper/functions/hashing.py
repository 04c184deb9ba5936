"""The change-detection digest of a row's tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashdiff(cols: Sequence[str | Column]) -> Column:
    """Lower-case hex MD5 of the tracked values joined by ``|``, NULL read as ``''``.

    Byte-compatible with ``md5(coalesce(a,'') || '|' || coalesce(b,'') ...)`` in
    SQL engines.  The ``coalesce`` matters: ``concat_ws`` alone would skip NULLs
    and shift the separators.  By construction NULL and ``''`` give the same
    digest and an unescaped ``|`` inside a value can collide; compare columns
    directly (``differs``) where that matters.
    """
    parts = [F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))
