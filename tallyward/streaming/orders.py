"""Streaming jobs over orders and order lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, to_date

from tallyward.operators import sessions
from tallyward.operators.item_history import (
    SALE_COLUMNS,
    inactive_sales,
    build_status_timeline,
)
from tallyward.operators.sessions import BURST_SCHEMA, ORDER_EVENT, BurstRule
from tallyward.scratch import materialize
from tallyward.sources.extracts import stream_extract
from tallyward.sources.ledger import open_ledger
from tallyward.sources.merges import (
    DatePartitionedTable,
    MergeOnReadTable,
    collect_distinct_dates,
)
from tallyward.sources.store import (
    TableLayout,
    Snapshot,
    Transaction,
    empty_dataframe,
    open_output_store,
)
from tallyward.streaming.runner import FILES_PER_BATCH, run_into_store

INACTIVE_SALES = MergeOnReadTable("inactive_item_sales")
BURSTS = DatePartitionedTable("order_bursts", TableLayout("first_date"))
ORDER_EVENTS = DatePartitionedTable(
    "order_events", TableLayout("order_date", ("customer_id",))
)


def stream_inactive_item_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record incoming order lines whose item was not active at the time of sale.

    The item history is read and indexed once, when the stream starts. Each batch reads only the versions that
    were valid during its time range.
    """
    lines = stream_extract(spark, data_dir, "order_item", files_per_batch).select(
        *SALE_COLUMNS
    )
    statuses = build_status_timeline(
        open_ledger(spark, data_dir).table("item_scd")
    ).indexed()

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        INACTIVE_SALES.add(
            txn, inactive_sales(batch, statuses.narrowed_to(batch, "created_at"))
        )

    store = open_output_store(spark, output_dir, "inactive-sales")
    run_into_store(lines, store, INACTIVE_SALES.name, process_batch, poll_seconds)
    return INACTIVE_SALES.read(store)


def stream_order_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    min_orders: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally maintain the table of customer order bursts.

    An arbitrarily late order can merge two sessions, and session windows would have evicted their state by
    then. Orders are therefore stored by date, and each batch recomputes the affected sessions from only
    those sessions' partitions.
    """
    orders = stream_extract(spark, data_dir, "order_header", files_per_batch).select(
        *ORDER_EVENT
    )
    rule = BurstRule(gap_minutes, min_orders)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_orders = materialize(batch.withColumn("order_date", to_date("created_at")))
        nearby_orders, changed_sessions = _load_affected_sessions(new_orders, txn, rule)
        session_dates = explode(sequence(to_date("first"), to_date("last")))
        dates = collect_distinct_dates(
            changed_sessions.filter(col("rows") >= min_orders), session_dates
        )
        existing_bursts = BURSTS.read(
            txn, dates, like=empty_dataframe(spark, BURST_SCHEMA)
        ).drop("first_date")
        bursts = sessions.update_bursts(
            existing_bursts, nearby_orders, changed_sessions, rule
        )
        BURSTS.rewrite(txn, dates, bursts.withColumn("first_date", to_date("first_at")))
        ORDER_EVENTS.add(txn, new_orders)

    store = open_output_store(spark, output_dir, "order-bursts")
    run_into_store(orders, store, BURSTS.name, process_batch, poll_seconds)
    return store.read(BURSTS.name).drop("first_date")


def _load_affected_sessions(
    new_orders: DataFrame, store: Snapshot, rule: BurstRule
) -> tuple[DataFrame, DataFrame]:
    """Return the orders close in time to ``new_orders``, and the sessions that contain the new orders.

    The new orders' date partitions are read first. While a session could extend into an unread partition, the
    date range is widened, doubling the step each time, so even a months-long session loads in a few iterations.
    """
    stored_dates, dates, margin_days = (
        set(store.dates(ORDER_EVENTS.name)),
        set(collect_distinct_dates(new_orders, "order_date")),
        0,
    )
    while True:
        orders = sessions.with_earlier_orders(
            new_orders, ORDER_EVENTS.read(store, dates, like=new_orders)
        )
        changed_sessions = sessions.find_changed_sessions(orders, rule)
        unread_dates = (
            stored_dates.intersection(
                collect_distinct_dates(
                    changed_sessions, explode(sessions.candidate_session_dates(rule))
                )
            )
            - dates
        )
        if not unread_dates:
            return orders, changed_sessions
        dates.update(
            day + timedelta(days=offset)
            for day in unread_dates
            for offset in range(-margin_days, margin_days + 1)
        )
        margin_days = 2 * margin_days + 1
