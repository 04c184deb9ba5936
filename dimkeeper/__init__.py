"""dimkeeper: slowly changing dimensions (Types 1-4) as Spark DataFrame jobs.

Every operator takes DataFrames (the current dimension, a source snapshot, a
change log) plus an explicit ``as_of`` instant and returns the next state as a
new DataFrame.  Nothing reads the wall clock and nothing updates a table in
place: callers write each new state to a fresh location.
"""

from dimkeeper.spec import DimSpec

__all__ = ["DimSpec"]
__version__ = "0.1.0"
