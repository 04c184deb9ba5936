"""Row comparisons used to decide whether a key changed.

``differs`` is the exact, NULL-safe test (``IS DISTINCT FROM``).  ``differs_loose``
reproduces the looser test some loaders use: a stored NULL always counts as a
change and a NULL in the source never does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def differs(pairs: Sequence[tuple[str | Column, str | Column]]) -> Column:
    """True when any (old, new) pair differs; NULL equals NULL, exact byte compare."""
    if not pairs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~_col(o).eqNullSafe(_col(n)) for o, n in pairs])


def same_values(pairs: Sequence[tuple[str | Column, str | Column]]) -> Column:
    return ~differs(pairs)


def differs_loose(pairs: Sequence[tuple[str | Column, str | Column]]) -> Column:
    """True when, for any pair, the stored value is NULL or both are non-NULL and differ."""
    if not pairs:
        return F.lit(False)
    terms = [
        _col(o).isNull() | (_col(o).isNotNull() & _col(n).isNotNull() & (_col(o) != _col(n)))
        for o, n in pairs
    ]
    return reduce(lambda a, b: a | b, terms)
