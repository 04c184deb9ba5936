"""The dimension operators.

Three algorithms do the work: a keyed merge (one join per load) for Types 1, 3
and 4; a version merge (the same join emitting up to two rows per key) for
Type 2 and change feeds; and a timeline rebuild (neighbours along each key's
time order) for backfill, late arrivals and streams.  The rest are presets,
filters and aggregates around them.
"""
