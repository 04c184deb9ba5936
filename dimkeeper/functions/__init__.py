"""Column expressions shared by the operators: digests, comparisons, orderings
and skew-safe neighbour lookups along a key's timeline."""

from dimkeeper.functions.compare import differs, differs_loose, same_values
from dimkeeper.functions.hashing import hashdiff
from dimkeeper.functions.ordering import latest_first
from dimkeeper.functions.sequence import with_neighbours

__all__ = ["differs", "differs_loose", "same_values", "hashdiff", "latest_first", "with_neighbours"]
