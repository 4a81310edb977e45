"""Streaming jobs over the alert service's response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, to_date

from tallyward.model import RESPONSE_LOG
from tallyward.operators import alert_documents
from tallyward.operators.alert_queue import (
    QUEUE_COLUMNS,
    aggregate_queue_deltas,
    build_queue_deltas,
)
from tallyward.operators.relational import union_all
from tallyward.scratch import materialize, new_scratch_path
from tallyward.sources.extracts import stream_extract
from tallyward.sources.folders import Folder
from tallyward.sources.merges import DatePartitionedTable, collect_distinct_dates
from tallyward.sources.store import TableLayout, Transaction, open_output_store
from tallyward.streaming.runner import (
    FILES_PER_BATCH,
    stream_latest_records,
    run_into_store,
    run_streams,
)

ACCEPTED = "accepted_alerts"
UNUSABLE_RESPONSES_TABLE = "unusable_responses"
ALERT_STATES = DatePartitionedTable(
    "alert_states", TableLayout("fetch_date", ("alert_id",))
)
ALERT_QUEUE_TABLE = "alert_queue"


def stream_alert_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write flattened alerts and rejected responses to separate folders, and return daily counts by route.

    Both outputs are append-only, so they use Spark's built-in file sink, which is already exactly-once.
    """
    responses = stream_extract(spark, data_dir, RESPONSE_LOG.name, files_per_batch)
    keyed_responses = responses.withColumn("requested_id", col("alert_id"))
    outputs = {
        ACCEPTED: alert_documents.normalize(
            keyed_responses, "requested_id", "fetched_at"
        ),
        UNUSABLE_RESPONSES_TABLE: alert_documents.get_rejected_responses(responses),
    }
    folder = Folder(spark, output_dir or new_scratch_path(spark, "alert-ingest"))
    writers = {
        name: df.writeStream.format("parquet").option("path", folder.path(name))
        for name, df in outputs.items()
    }
    run_streams(folder, writers, poll_seconds)

    accepted, rejected = (
        spark.read.schema(df.schema).parquet(folder.path(name))
        for name, df in outputs.items()
    )
    accepted = accepted.select(
        "fetched_at",
        col("requested_id").alias("alert_id"),
        lit("ACCEPTED").alias("route"),
    )
    return (
        union_all([accepted, rejected])
        .groupBy(to_date("fetched_at").alias("fetch_date"), "route")
        .agg(count("*").alias("responses"), count_distinct("alert_id").alias("alerts"))
    )


def stream_alert_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally maintain alert counts by status and impact as alerts change state.

    Each batch moves only its own alerts from their previous group to their new one. The state log is partitioned by
    response date, and an alert's previous state is looked up only in the partitions for dates on which it was seen.
    """
    versions = alert_documents.extract_alert_versions(
        stream_extract(spark, data_dir, RESPONSE_LOG.name, files_per_batch)
    )
    versions = versions.withColumn("fetch_date", to_date("fetched_at"))
    states = stream_latest_records(
        versions,
        ["alert_id"],
        ["response_id", *QUEUE_COLUMNS, "fetch_date"],
        col("fetch_date"),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        current = batch.drop("former_dates")
        history = ALERT_STATES.read(
            txn, collect_distinct_dates(batch, explode("former_dates")), like=current
        )
        previous = alert_documents.newest_sightings(
            history.join(current.select("alert_id"), "alert_id", "left_semi")
        )
        deltas = [build_queue_deltas(previous, -1), build_queue_deltas(current, 1)]
        if ALERT_QUEUE_TABLE in txn:
            deltas.append(txn.read(ALERT_QUEUE_TABLE))
        txn.replace(
            ALERT_QUEUE_TABLE, aggregate_queue_deltas(union_all(deltas), "magnitude")
        )
        ALERT_STATES.add(txn, current, alert_documents.newest_sightings)

    store = open_output_store(spark, output_dir, "alert-queue")
    run_into_store(states, store, ALERT_QUEUE_TABLE, process_batch, poll_seconds)
    return aggregate_queue_deltas(store.read(ALERT_QUEUE_TABLE))
