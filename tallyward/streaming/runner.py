"""Helpers for running streams with exactly-once semantics for rows and micro-batches."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyward.scratch import scratch_scope
from tallyward.sources.folders import Folder
from tallyward.sources.store import Snapshot, Store, Transaction, empty_dataframe

FILES_PER_BATCH = 1000

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# PySpark initializes its callbacks on the first foreachBatch call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires the update output mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines them before
    the shuffle. Spark's state store tracks the timestamps of the first and last batch containing each row.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_latest_records(
    stream: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    partition_date: Column,
) -> DataFrame:
    """Emit the latest record for each key by ``precedence`` whenever it changes. Requires the update output mode.

    ``former_dates`` holds the ``partition_date`` of every row seen for the key, and is empty for a new key. State
    per key is limited to one row plus a set with at most one entry per calendar date.
    """
    now = unix_micros(current_timestamp())
    # Break ties in favor of the earliest batch, so a redelivered row is a no-op.
    states = (
        stream.withColumn("batch", now)
        .groupBy(*key)
        .agg(
            F.max(struct(*precedence, (-col("batch")).alias("earliness"))).alias(
                "winner"
            ),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            collect_set(struct(partition_date.alias("day"))).alias("days"),
        )
    )
    former_dates = when(col("is_new"), array()).otherwise(col("days.day"))
    changed = states.filter(col("winner.earliness") == -now)
    return changed.select(
        *key,
        *(f"winner.{name}" for name in precedence),
        former_dates.alias("former_dates"),
    )


def run_streams(
    folder: Folder, writers: dict[str, DataStreamWriter], poll_seconds: int | None
) -> None:
    """Run named streams concurrently, checkpointing under ``folder``, until all finish or one fails."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint = folder.path(f"_checkpoints/{name}")
            active_queries.append(
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def has_committed_batch(store: Snapshot, name: str) -> bool:
    """Return whether the named stream has committed a batch to the store."""
    return store.note(_progress_key(name)) is not None


def _progress_key(name: str) -> str:
    return f"stream/{name}"


def run_into_store(
    stream: DataFrame,
    store: Store,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    poll_seconds: int | None,
) -> None:
    """Write each micro-batch to the store with ``apply``, using one transaction per batch.

    Spark replays the last batch if it stopped before checkpointing its completion. The batch ID is committed
    with the batch's writes, so a replay is detected and skipped.
    """
    progress_key = _progress_key(name)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        progress = store.note(progress_key, {"query_id": query_id, "batch_id": -1})
        if progress["query_id"] != query_id:
            raise RuntimeError(
                f"the tables of stream {name} were built from a checkpoint that no longer exists"
            )
        if batch_id <= progress["batch_id"]:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction() as txn:
            apply(txn, batch)
            txn.set_note(progress_key, {"query_id": query_id, "batch_id": batch_id})

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    run_streams(store.folder, {name: writer}, poll_seconds)
    if not has_committed_batch(store, name):
        # No data has arrived yet. Apply an empty batch to create the tables so they can be read.
        with store.transaction() as txn:
            apply(txn, empty_dataframe(store.spark, stream.schema))
