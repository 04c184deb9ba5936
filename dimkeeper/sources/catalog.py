"""Sources and targets that the session catalog knows by name.

A target is an external Parquet table.  Each new state is written to a new location,
and the table is then pointed there, so readers see the old state or the new one and
a job can read the table that it replaces.  The location also says through which
extract the state goes, so state and progress can't disagree after a failure.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkeeper.sources.storage import new_location

_STAMP = "%Y%m%dT%H%M%S%f"


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """The database ``schema``; if it is new, its folder is in the shared state folder."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{new_location(spark, schema)}'")


def register_source(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """Gives existing Parquet files a table name, without copying them."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def read_named_source(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The declared columns of table ``name``; fails if one is missing or has another type."""
    found = spark.read.table(name)
    types = {f.name: f.dataType for f in found.schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name} lacks the declared columns {wrong}")
    return found.select(*[F.col(f.name) for f in schema.fields])


def read_named_dimension(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The dimension called ``name``, or a typed empty one before its first load."""
    if spark.catalog.tableExists(name):
        return read_named_source(spark, name, schema)
    return spark.createDataFrame([], schema)


def write_named(df: DataFrame, name: str, through: datetime) -> DataFrame:
    """Makes ``df`` the content of table ``name``, as of the extract taken at ``through``.

    Fails before writing if an existing table has other columns or types.  The files
    of the state before stay where they are, for readers that have begun."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists:
        df = df.select(*spark.read.table(name).columns)
        read_named_source(spark, name, df.schema)
    location = new_location(spark, f"{name}/through-{through.strftime(_STAMP)}")
    df.write.parquet(location)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.read.table(name)


def applied_through(spark: SparkSession, name: str) -> datetime | None:
    """Time of the last extract in table ``name``; None if there is no such table or extract."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    found = re.search(r"/through-(\w+)-", rows[0].data_type) if rows else None
    return datetime.strptime(found[1], _STAMP) if found else None
