"""Columns computed by Python from one other column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from dimkeeper.llm.arrays import blocks

_ROWS = 512


def with_column(frame: DataFrame, source: str, into: str, kind: str, make: Callable[[list], pa.Array], null: object = None) -> DataFrame:
    """Adds column ``into``, made from blocks of the values of ``source``.

    Other columns pass through as they are; one named ``into`` is replaced.  ``make``
    gets ``null`` in place of nulls; it must have a size if there are any.  Only
    a block's values are Python objects at a time, so memory doesn't depend on
    the size of Arrow's batches.
    """
    frame = frame.select([c for c in frame.columns if c != into])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(source)
            for begin in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(begin, _ROWS)
                values = [null if value is None else value for value in rows.column(at).to_pylist()]
                for i, j in blocks(values):
                    part = rows.slice(i, j - i)
                    yield pa.RecordBatch.from_arrays([*part.columns, make(values[i:j])], [*part.schema.names, into])

    schema = StructType([*frame.schema.fields, StructField(into, _parse_datatype_string(kind))])
    return frame.mapInArrow(run, schema)
