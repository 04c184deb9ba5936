"""Sources, targets and sinks.

* ``read_source``     scans a source with its declared schema and projects it.
* ``read_dimension``  returns the existing target, or a typed empty one.
* ``write_full``      writes a whole table to a new location and reads it back.
* ``write_dealt``     does the same with rows dealt out by a column, so that later
                      joins and windows by it need no shuffle.
* ``append_history``  appends one run's rows as its own partition; a retry of
                      the same run replaces only that partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkeeper.sources.storage import new_location


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_source(
    spark: SparkSession, location: str, schema: StructType, format: str = "parquet", **options
) -> DataFrame:
    """Scan ``location`` with a declared schema and project its declared columns.

    The schema is declared, never inferred, so values arrive untouched (no
    trimming, case folding or normalisation) with the declared types."""
    reader = spark.read.schema(schema).format(format)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(location).select(*[F.col(f.name) for f in schema.fields])


def read_dimension(
    spark: SparkSession, location: str | None, schema: StructType, format: str = "parquet"
) -> DataFrame:
    """The existing dimension at ``location`` in its layout, or an empty one with
    the same columns and types on a first run."""
    if location is not None and _exists(spark, location):
        return read_source(spark, location, schema, format)
    return spark.createDataFrame([], schema)


def write_full(df: DataFrame, location: str | None = None, name: str = "table") -> DataFrame:
    """Write all rows of ``df`` as a complete table to a new, empty location and
    return the table read back from there.

    Refuses an existing location, so a job can never overwrite the input it
    reads.  The writer's commit protocol publishes the files atomically; no
    older files are visible at the new location."""
    spark = df.sparkSession
    if location is None:
        location = new_location(spark, name)
    elif _exists(spark, location):
        raise FileExistsError(f"refusing to overwrite existing location {location}")
    df.write.mode("errorifexists").parquet(location)
    return read_source(spark, location, df.schema)


def write_dealt(
    df: DataFrame, by: str, location: str | None = None, name: str = "table", sort_by: Sequence[str] = (), deal: bool = False
) -> DataFrame:
    """Write all rows of ``df`` to a new location, bucketed by column ``by``, and read them back.

    There are as many buckets as shuffle partitions, but at most two for each core, as
    each is a file and a task however small the table.  ``deal`` shuffles the rows by
    ``by`` first; without that, tasks whose rows aren't dealt out yet write a file per
    bucket.  Only tables can be bucketed: the catalog knows this one while it is
    written, and the frame returned doesn't need its name."""
    spark, table = df.sparkSession, f"dealt_{uuid4().hex}"
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    df = df.repartition(buckets, by) if deal else df
    out = df.write.format("parquet").option("path", location or new_location(spark, name)).option("compression", "zstd")
    out = out.bucketBy(buckets, by)
    (out.sortBy(*sort_by) if sort_by else out).saveAsTable(table)
    rows = spark.read.table(table)
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    return rows.toDF(*rows.columns)  # unions keep the buckets only of columns without a table's name


def append_history(
    df: DataFrame, location: str, run_id: str, run_col: str = "run_id"
) -> DataFrame:
    """Append one run's rows to an append-only history partitioned by ``run_col``.

    The run is written as partition ``run_col=run_id`` with dynamic partition
    overwrite, so a retried run replaces its own partition and nothing else:
    appending the same run twice leaves it there once.  Returns the history."""
    rows = df.withColumn(run_col, F.lit(run_id).cast("string"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_col)
        .parquet(location)
    )
    return read_source(df.sparkSession, location, rows.schema)
