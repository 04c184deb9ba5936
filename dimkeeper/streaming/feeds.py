"""Streams over the customer change stream and the observation log.

Sources are file streams with declared schemas; every query runs with a
checkpoint and ``trigger(availableNow=True)``: it processes all input present
when it starts, then stops.  Run again with the same checkpoint, it resumes
after the last committed micro-batch.

* ``stream_history``        appends Type 4 history rows (stateless, append sink);
* ``stream_apply_to_current`` upserts the change stream into a current table;
* ``stream_scd2_from_changes`` keeps a Type 2 history of the source table;
* ``stream_scd2_from_observations`` keeps the observation-built Type 2 history.

The stateful ones use ``foreachBatch``: each micro-batch is appended to an
event log, and only the keys it touches are rebuilt from all events received
for them.  The result depends only on the set of events received, so input
order, late rows, redeliveries and replayed batches do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkeeper.functions.ordering import latest_first
from dimkeeper.operators.dedup import dedup_latest
from dimkeeper.operators.history import rebuild_keys, versions_from_events
from dimkeeper.operators.keys import assign_surrogate_keys, max_key
from dimkeeper.spec import CUSTOMER_ATTRIBUTES, DimSpec
from dimkeeper.streaming.state import BatchState

ATTRS = list(CUSTOMER_ATTRIBUTES)
MODEL = DimSpec(surrogate_key=None, created_col=None)


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None) -> DataFrame:
    """A file stream over ``folder`` with a declared schema (only files matching
    ``file_glob`` when given)."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(folder)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- Type 4 history from INSERT changes (stateless) ------------------------

def history_from_feed(feed: DataFrame) -> DataFrame:
    """History rows holding the new values of every INSERT change."""
    return feed.where(F.col("action") == "INSERT").select(
        "customer_id", "city", "plan_tier", "account_status",
        F.col("change_ts").alias("changed_at"), F.lit("stream_task").alias("changed_by"),
    )


def stream_history(feed_stream: DataFrame, location: str, checkpoint: str) -> None:
    """Append the history rows of a change stream to ``location``; stateless,
    so the file sink's commit log alone makes restarts exact."""
    q = (
        history_from_feed(feed_stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(availableNow=True).start(location)
    )
    run_available(q)


# ---- Last event per key ------------------------------------------------------

def order_events(events: DataFrame) -> list:
    """Latest event first: greatest change time; at one time an INSERT comes
    after a DELETE; among INSERTs the greatest updated_at, then the first by the
    attribute values (NULL last)."""
    is_insert = (F.col("action") == "INSERT").cast("int")
    return [F.col("change_ts").desc(), is_insert.desc()] + latest_first("updated_at", ATTRS)


def last_events(events: DataFrame) -> DataFrame:
    return dedup_latest(events, ["customer_id"], order_events(events))


def apply_last_events(prev: DataFrame, log: DataFrame, touched: DataFrame, floor=None) -> DataFrame:
    """Keyed table after the change events: for each touched key the last event
    among all events received for it decides (INSERT: its values and
    ``dbt_updated_at = change_ts``; DELETE: the row is absent, kept as a
    tombstone with ``present`` false so the key is never reissued).  Stored
    keys keep their ``customer_key``; unseen customers get new keys above all
    issued (``floor``; by default the largest key in ``prev``)."""
    last = last_events(log.join(touched, "customer_id", "left_semi"))
    known = prev.select("customer_id", "customer_key")
    fresh = last.select("customer_id").join(known, "customer_id", "left_anti")
    floor = max_key(prev, "customer_key") if floor is None else floor
    fresh = assign_surrogate_keys(fresh, "customer_key", ["customer_id"], floor)
    keyed = last.join(known.unionByName(fresh.select("customer_id", "customer_key")), "customer_id", "inner")
    rows = keyed.select(
        "customer_key", "customer_id", *ATTRS, F.col("change_ts").alias("dbt_updated_at"),
        (F.col("action") == "INSERT").alias("present"),
    )
    kept = prev.join(touched, "customer_id", "left_anti")
    return kept.unionByName(rows.select(*prev.columns))


# ---- Type 2 history from the change stream -------------------------------

def versions_from_changes(events: DataFrame) -> DataFrame:
    """Type 2 history of the source table from its change events: per key and
    change time, an INSERT (the last one, as in ``order_events``) closes the
    open version and opens one; a DELETE only closes.  Every INSERT opens a
    version, even with unchanged values."""
    per_instant = dedup_latest(events, ["customer_id", "change_ts"], order_events(events))
    ev = per_instant.select(
        "customer_id", "change_ts", *ATTRS, (F.col("action") != "INSERT").alias("_del")
    )
    return versions_from_events(ev, MODEL, "change_ts", delete_col="_del", drop_repeats=False)


class Upsert:
    """One batch of a keyed upsert (the ``foreachBatch`` body): log the batch,
    rebuild the touched keys from every event received for their buckets,
    commit the touched buckets.

    If the state has a surrogate key, the rebuild also gets the largest one
    issued so far."""

    def __init__(self, state: BatchState, rebuild):
        self.state, self.rebuild = state, rebuild

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state
        received, buckets = st.append_log(batch_id, batch)
        if not buckets:
            return
        touched = received.select(st.key).distinct()
        floor = [st.manifest(batch_id)["floor"]] if st.floor_col else []
        rows = self.rebuild(st.state_before(batch_id, buckets), st.log_through(batch_id, buckets), touched, *floor)
        st.commit(batch_id, rows, buckets)


def stream_upsert(stream: DataFrame, state: BatchState, rebuild, checkpoint: str) -> DataFrame:
    """Run a ``foreachBatch`` upsert over all available input; returns the table."""
    q = (
        stream.writeStream.foreachBatch(Upsert(state, rebuild))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(q)
    return state.latest()


def rebuild_from_changes(prev: DataFrame, log: DataFrame, touched: DataFrame) -> DataFrame:
    rebuilt = versions_from_changes(log.join(touched, "customer_id", "left_semi"))
    return prev.join(touched, "customer_id", "left_anti").unionByName(rebuilt.select(*prev.columns))


def rebuild_from_observations(prev: DataFrame, log: DataFrame, touched: DataFrame) -> DataFrame:
    return rebuild_keys(prev, log, touched, MODEL)
