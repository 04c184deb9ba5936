"""Storage layout for a Type 2 dimension that grows without being rewritten.

Closed versions never change again, so rewriting them on every load is pure
write amplification: at scale a daily load would rewrite years of history to
change a few percent of current rows.  The store keeps one partition per load
(``run=<id>``) of the versions which that load closed, and apart from them the
rows that each load wrote, dealt out by ``key_bucket`` for the next one.

The dimension after run ``r`` is every closed partition with ``run <= r`` plus
the current rows of ``r``, so a load reads only the current rows, and doesn't
shuffle them.  A load writes its partition with dynamic overwrite, so a retried run
replaces exactly its own.  Run ids must sort in load order (ISO timestamps do).

Within a run, closed versions lie by the month in which they end (``ended``), so a
read of the past skips all months before its instant.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from dimkeeper.operators.keys import BUCKET, key_bucket
from dimkeeper.operators.reads import scd2_as_of
from dimkeeper.sources.io import read_source, write_dealt
from dimkeeper.spec import DimSpec

RUN = "run"
ENDED = "ended"
INITIAL_RUN = "0000"


class VersionStore:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, spec: DimSpec = DimSpec()):
        self.spark, self.root, self.schema, self.spec, self.flag = spark, root.rstrip("/"), schema, spec, spec.current_flag
        self._stored = StructType([*schema.fields, StructField(RUN, StringType()), StructField(ENDED, DateType())])
        self._runs: dict[str, DataFrame] = {}

    def write_run(self, run_id: str, rows: DataFrame) -> None:
        """Write one load's rows (closed and current) as run ``run_id``."""
        new = BUCKET not in rows.columns
        rows = rows.withColumn(BUCKET, key_bucket(self.spec.keys)) if new else rows
        rows = rows.withColumn(self.flag, F.coalesce(F.col(self.flag), F.lit(False)))
        written = write_dealt(rows.select(*self.schema.fieldNames(), BUCKET), BUCKET, name="version-run", deal=new)
        out = written.where(~F.col(self.flag)).select(
            *self.schema.fieldNames(), F.lit(run_id).alias(RUN), F.trunc(self.spec.valid_to, "month").alias(ENDED)
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN, ENDED).parquet(self.root)
        self._runs[run_id] = written

    def _closed(self, run_id: str) -> DataFrame:
        return read_source(self.spark, self.root, self._stored).where(F.col(RUN) <= run_id)

    def current(self, run_id: str) -> DataFrame:
        """Current rows after ``run_id``, with their ``key_bucket``."""
        return self._runs[run_id].where(self.flag)

    def run(self, run_id: str) -> DataFrame:
        """The rows that ``run_id`` wrote: those it closed and all current ones."""
        return self._runs[run_id].select(*self.schema.fieldNames())

    def closed(self, run_id: str) -> DataFrame:
        """Every version closed by ``run_id`` or earlier."""
        return self._closed(run_id).select(*self.schema.fieldNames())

    def run_max(self, run_id: str, col: str):
        """Largest ``col`` among the rows written by ``run_id``; with the previous floor this gives the largest key
        ever issued without scanning the history."""
        return self._runs[run_id].agg(F.max(col)).first()[0]

    def table(self, run_id: str) -> DataFrame:
        """The whole dimension after ``run_id``."""
        return self.closed(run_id).unionByName(self.current(run_id).drop(BUCKET))

    def as_of(self, run_id: str, ts: datetime) -> DataFrame:
        """Versions valid at ``ts``, from the dimension after ``run_id``."""
        ended = F.col(ENDED).isNull() | (F.col(ENDED) >= F.lit(ts.date().replace(day=1)))
        closed = self._closed(run_id).where(ended).select(*self.schema.fieldNames())
        return scd2_as_of(closed.unionByName(self.current(run_id).drop(BUCKET)), ts, self.spec)


class DeltaStore:
    """History to which every load only appends what it changed.

    A row replaces the rows that earlier runs wrote for the same ``unit`` of
    columns: with the key and ``valid_from`` a run replaces single versions, with
    the key alone the whole history of each key it writes.  Which rows count is
    settled when the table is read.  Single versions are stored dealt out by the first
    unit column, the key, so neither that nor a load that joins them by key shuffles them.
    A retried run replaces its own rows; run ids must sort in load order."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, unit: Sequence[str], flag: str = "is_current"):
        self.spark, self.root, self.schema, self.unit, self.flag = spark, root.rstrip("/"), schema, list(unit), flag
        self._stored = StructType([*schema.fields, StructField(RUN, StringType())])
        self._runs: dict[str, DataFrame] = {}

    def write_run(self, run_id: str, rows: DataFrame) -> None:
        """Append one load's new and changed rows as run ``run_id``."""
        if len(self.unit) > 1:
            self._runs[run_id] = write_dealt(rows.select(*self.schema.fieldNames()), self.unit[0], f"{self.root}/{uuid4().hex}")
            return
        out = rows.select(*self.schema.fieldNames(), F.lit(run_id).alias(RUN))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(self.root)

    def _newest(self, run_id: str, only: str = "true") -> DataFrame:
        if len(self.unit) == 1:  # a key may have very many rows; a join can split them, a window can't
            rows = read_source(self.spark, self.root, self._stored).where(F.col(RUN) <= run_id).na.drop(subset=self.unit)
            newest = rows.groupBy(*self.unit).agg(F.max(RUN).alias(RUN))
            return rows.where(only).join(newest, [*self.unit, RUN], "left_semi").select(*self.schema.fieldNames())
        newest = F.max(RUN).over(Window.partitionBy(*self.unit))
        runs = [rows.withColumn(RUN, F.lit(run)) for run, rows in self._runs.items() if run <= run_id]
        rows = reduce(DataFrame.unionByName, runs).na.drop(subset=self.unit).withColumn("_newest", newest)
        return rows.where(F.col(RUN) == F.col("_newest")).where(only).select(*self.schema.fieldNames())

    def current(self, run_id: str) -> DataFrame:
        """Current rows after ``run_id``."""
        return self._newest(run_id, self.flag)

    def table(self, run_id: str) -> DataFrame:
        """The whole history after ``run_id``."""
        return self._newest(run_id)

    def compacted(self, run_id: str, root: str) -> DeltaStore:
        """A store at ``root`` whose one run holds the history after ``run_id``."""
        store = DeltaStore(self.spark, root, self.schema, self.unit, self.flag)
        store.write_run(run_id, self.table(run_id))
        return store
