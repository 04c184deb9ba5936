"""Per-micro-batch state for ``foreachBatch`` sinks that maintain a keyed table.

Rows are spread over a fixed number of key buckets
(``pmod(xxhash64(key), buckets)``).  Under one root folder the sink keeps:

* ``log/batch=<id>/_bucket=<b>``   input rows received in micro-batch ``id``;
* ``log/merged=<id>/_bucket=<b>``  all input rows of a bucket through ``id``;
* ``state/batch=<id>/_bucket=<b>`` the table's rows of bucket ``b`` after
  micro-batch ``id``, written only for the buckets that batch touched;
* ``manifest/<id>-<name>``         which of these folders count after ``id``.

A micro-batch reads the log and the latest state of the buckets its keys fall
in, rebuilds those keys, and writes just those buckets.  A bucket's log is merged
once it has ``merge_every`` folders, so the number of folders read doesn't grow
with the number of batches.  A manifest appears whole, by renaming, and only after
all that it names is written.  When the engine replays a micro-batch after a
failure (same id, same input), it starts from the manifest before that batch and
writes the same files again, not a second copy.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class BatchState:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: DataFrame,
        log_schema: StructType,
        key: str = "customer_id",
        buckets: int | None = None,
        floor_col: str | None = None,
        merge_every: int = 16,
    ):
        """``buckets`` defaults to the session's ``spark.sql.shuffle.partitions``,
        the parallelism the cluster is already sized for.  ``floor_col`` names a
        surrogate key whose largest value is kept with the manifest."""
        self.spark, self.root, self.initial = spark, root.rstrip("/"), initial
        if buckets is None:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.schema, self.log_schema, self.key, self.buckets = initial.schema, log_schema, key, buckets
        self.floor_col, self.merge_every = floor_col, merge_every

    def bucket_of(self, df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df[self.key]), F.lit(self.buckets)).cast("int")

    def manifest(self, before: int) -> dict:
        """What counts before micro-batch ``before``: per bucket the batch that last
        wrote its state and the folders of its log; and the largest surrogate key."""
        fs, folder = _fs(self.spark, f"{self.root}/manifest")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [(int(name.split("-")[0]), name) for name in names if not name.startswith("_")]
        last = max((f for f in found if f[0] < before), default=None)
        if last is None:
            floor = self.initial.agg(F.max(self.floor_col)).first()[0] if self.floor_col else None
            return {"state": {}, "log": {}, "floor": floor or 0}
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifest/{last[1]}"))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, batch_id: int, manifest: dict) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        name = uuid.uuid4().hex
        fs, draft = _fs(self.spark, f"{self.root}/manifest/_{name}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        fs.rename(draft, path(f"{self.root}/manifest/{batch_id}-{name}"))

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def state_before(self, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """The table as committed before ``batch_id`` (only ``buckets`` if given)."""
        wanted = range(self.buckets) if buckets is None else buckets
        newest = {int(k): b_id for k, b_id in self.manifest(batch_id)["state"].items()}
        held = [k for k in wanted if newest.get(k) is not None]
        stored = self._read([f"{self.root}/state/batch={newest[k]}/{BUCKET}={k}" for k in held], self.schema)
        unwritten = [k for k in wanted if k not in newest]
        init = self.initial.where(self.bucket_of(self.initial).isin(unwritten)) if unwritten else self.initial.limit(0)
        return stored.unionByName(init.select(*self.schema.fieldNames()))

    def latest(self) -> DataFrame:
        return self.state_before(1 << 62)

    def _write(self, folder: str, rows: DataFrame, schema: StructType) -> list[int]:
        """Writes rows by bucket and returns the buckets that have any."""
        out = rows.select(*schema.fieldNames(), self.bucket_of(rows).alias(BUCKET))
        out.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        fs, p = _fs(self.spark, f"{self.root}/{folder}")
        names = [f.getPath().getName() for f in fs.listStatus(p)]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{BUCKET}="))

    def append_log(self, batch_id: int, rows: DataFrame) -> tuple[DataFrame, list[int]]:
        """Logs a batch; returns its rows, read back from the log, and their buckets."""
        buckets = self._write(f"log/batch={batch_id}", rows, self.log_schema)
        return self._read([f"{self.root}/log/batch={batch_id}/{BUCKET}={k}" for k in buckets], self.log_schema), buckets

    def _log(self, folders: dict[int, list[str]]) -> DataFrame:
        return self._read([f"{self.root}/log/{f}/{BUCKET}={k}" for k, found in folders.items() for f in found], self.log_schema)

    def log_through(self, batch_id: int, buckets: list[int]) -> DataFrame:
        """Every input row of the ``buckets`` that ``batch_id`` touches, its own rows included."""
        log = self.manifest(batch_id)["log"]
        return self._log({k: [*log.get(str(k), []), f"batch={batch_id}"] for k in buckets})

    def commit(self, batch_id: int, rows: DataFrame, buckets: list[int]) -> None:
        """Writes the touched ``buckets``' rows as this batch's state and makes them count."""
        written = self._write(f"state/batch={batch_id}", rows, self.schema)
        manifest = self.manifest(batch_id)
        for k in buckets:
            manifest["log"].setdefault(str(k), []).append(f"batch={batch_id}")
            manifest["state"][str(k)] = batch_id if k in written else None  # None: no rows left
        long = {int(k): folders for k, folders in manifest["log"].items() if len(folders) >= self.merge_every}
        if long:
            self._write(f"log/merged={batch_id}", self._log(long), self.log_schema)
            manifest["log"].update({str(k): [f"merged={batch_id}"] for k in long})
        if self.floor_col:
            new = self._read([f"{self.root}/state/batch={batch_id}/{BUCKET}={k}" for k in written], self.schema)
            manifest["floor"] = max(manifest["floor"], new.agg(F.max(self.floor_col)).first()[0] or 0)
        self._publish(batch_id, manifest)
