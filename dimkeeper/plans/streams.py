"""Streaming jobs over the customer change stream and observation log.

Each job reads its table folder as a file stream with a declared schema,
checkpoints under the session's checkpoint folder, processes everything
available and stops; the returned DataFrame is what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.plans.common import table
from dimkeeper.sources.io import read_source
from dimkeeper.sources.schemas import CUSTOMER_OBSERVATIONS, CUSTOMER_STREAM, DIM_SCD2_MODEL
from dimkeeper.sources.storage import is_folder, new_location
from dimkeeper.streaming import feeds
from dimkeeper.streaming.state import BatchState


def _stream_of(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The table as a file stream, whether it is a folder of part files or one file."""
    path = f"{data_dir}/{name}.parquet"
    if is_folder(spark, path):
        return feeds.read_stream(spark, path, schema)
    return feeds.read_stream(spark, data_dir, schema, f"{name}.parquet")


def scd4_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 4 history appended from the INSERT changes of the change stream."""
    out, ck = new_location(spark, "stream-history"), new_location(spark, "stream-history-ck")
    feeds.stream_history(_stream_of(spark, data_dir, "customer_stream", CUSTOMER_STREAM), out, ck)
    hist = feeds.history_from_feed(spark.createDataFrame([], CUSTOMER_STREAM))
    return read_source(spark, out, hist.schema)


def stream_apply_to_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table kept up to date from the change stream."""
    current = table(spark, data_dir, "dim_customer_current").withColumn("present", F.lit(True))
    state = BatchState(spark, new_location(spark, "stream-current"), current, CUSTOMER_STREAM, floor_col="customer_key")
    final = feeds.stream_upsert(
        _stream_of(spark, data_dir, "customer_stream", CUSTOMER_STREAM), state,
        feeds.apply_last_events, new_location(spark, "stream-current-ck"),
    )
    return final.where("present").drop("present")


def scd2_from_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of the source table maintained from its change stream."""
    empty = spark.createDataFrame([], DIM_SCD2_MODEL)
    state = BatchState(spark, new_location(spark, "stream-scd2"), empty, CUSTOMER_STREAM)
    return feeds.stream_upsert(
        _stream_of(spark, data_dir, "customer_stream", CUSTOMER_STREAM), state,
        feeds.rebuild_from_changes, new_location(spark, "stream-scd2-ck"),
    )


def scd2_stream_from_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-built Type 2 history maintained from the log read as a stream."""
    empty = spark.createDataFrame([], DIM_SCD2_MODEL)
    state = BatchState(spark, new_location(spark, "stream-obs"), empty, CUSTOMER_OBSERVATIONS)
    return feeds.stream_upsert(
        _stream_of(spark, data_dir, "customer_observations", CUSTOMER_OBSERVATIONS), state,
        feeds.rebuild_from_observations, new_location(spark, "stream-obs-ck"),
    )
