"""Streaming jobs over payments, invoices and tax calculations."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    date_add,
    date_sub,
    explode,
    lit,
    min_by,
    sequence,
    size,
    timestamp_add,
    to_date,
    when,
)

from tallyward.defaults import REPORT_DATE
from tallyward.functions.dates import next_midnight_utc
from tallyward.functions.money import safe_divide, total
from tallyward.model import BUSINESS_DATE, TABLES
from tallyward.operators.reconciliation import with_gap
from tallyward.operators.relational import get_latest_records, union_all
from tallyward.operators.tax_rates import known
from tallyward.scratch import materialize
from tallyward.session import shuffle_partitions
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.extracts import stream_extract
from tallyward.sources.ledger import Ledger
from tallyward.sources.merges import (
    DatePartitionedTable,
    MergeOnReadTable,
    collect_distinct_dates,
)
from tallyward.sources.store import (
    TableLayout,
    Snapshot,
    Store,
    Transaction,
    open_output_store,
)
from tallyward.sources.warehouse import (
    get_table_layout,
    merge_into_table,
    with_business_date,
)
from tallyward.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    has_committed_batch,
    stream_latest_records,
    run_into_store,
)

PAYMENTS = DatePartitionedTable("payment", get_table_layout(TABLES["payment"]))
UNINVOICED_PAYMENTS_TABLE = DatePartitionedTable(
    "uninvoiced_payments", TableLayout("paid_date")
)
TAX_WINDOW_DAYS = 7

_STREAMED_FOLDERS_KEY = "streamed_payment_folders"
_CHARGE_COLUMNS = ("payment_id", "order_id", "paid_amount", "paid_at")


def _aggregate_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        *(total(name).alias(name) for name in ("total_paid", "total_invoiced"))
    )


def _aggregate_tax_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("first_day", "jurisdiction", "tax_type").agg(
        F.sum("tax_rows").alias("tax_rows"),
        total("taxable_base").alias("taxable_base"),
        total("tax_amount").alias("tax_amount"),
    )


LIVE_BALANCES = MergeOnReadTable("live_order_balances", _aggregate_balances)
TAX_WINDOWS = MergeOnReadTable("tax_rate_windows", _aggregate_tax_windows)


def _open_streaming_ledger(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> Ledger:
    return Ledger(lambda table: stream_extract(spark, data_dir, table, files_per_batch))


def stream_payment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming payments into the warehouse's payment table, which holds one row per payment.

    New payments are appended, and a correction rewrites only that payment's date partitions. This requires the
    stream to have seen every stored row, so an existing table is replayed in the first batch. If another job
    writes to the table after that, batches fall back to scanning all of its keys.
    """
    spec = TABLES[PAYMENTS.name]
    store = open_output_store(spark, output_dir, "payments")
    payments = stream_extract(spark, data_dir, spec.name, files_per_batch).union(
        _inherited_payments(store)
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(with_business_date(batch, spec))
        if txn.note(_STREAMED_FOLDERS_KEY) != _folder_digest(txn, spec.name):
            merge_into_table(txn, spec.name, batch)
            return
        rows = batch.select(*spec.columns, BUSINESS_DATE)
        is_new = size("former_dates") == 0
        if dates := collect_distinct_dates(batch, explode("former_dates")):
            versions = txn.read(spec.name, dates).unionByName(rows.filter(~is_new))
            PAYMENTS.rewrite(
                txn, dates, get_latest_records(versions, spec.key, spec.precedence)
            )
        if has_committed_batch(txn, spec.name):
            PAYMENTS.add(txn, rows.filter(is_new))
        else:
            txn.replace(spec.name, rows, PAYMENTS.layout)
        txn.set_note(_STREAMED_FOLDERS_KEY, _folder_digest(txn, spec.name))

    changes = stream_latest_records(
        payments, spec.key, spec.precedence, to_date(spec.dated_by)
    )
    run_into_store(changes, store, spec.name, process_batch, poll_seconds)
    return store.read(spec.name).select(*spec.columns)


def _inherited_payments(store: Store) -> DataFrame:
    """Return the payments that existed when the stream first started, as a single-batch stream."""
    spec = TABLES[PAYMENTS.name]
    folder = "_inherited_payments"
    if not store.folder.exists(folder) and (digest := _folder_digest(store, spec.name)):
        with store.transaction() as txn:
            txn.set_note(_STREAMED_FOLDERS_KEY, digest)
        ExportDirectory(store.spark, store.folder.location).write_parquet(
            folder, store.read(spec.name)
        )
    store.folder.make(folder)
    return store.spark.readStream.schema(spec.schema).parquet(
        store.folder.path(f"{folder}/part-*")
    )


def _folder_digest(store: Snapshot, table: str) -> str | None:
    """Return a hash of the table's folder paths, which changes on every write, or None if it has no rows."""
    paths = (
        [path.removeprefix(store.folder.location) for path in store.paths(table)]
        if table in store
        else []
    )
    return hashlib.sha256(" ".join(paths).encode()).hexdigest() if paths else None


def stream_order_recon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each order's balance as payments and invoices arrive, and return the orders with discrepancies.

    Redelivered rows are deduplicated, no matter how late they arrive.
    """
    ledger = _open_streaming_ledger(spark, data_dir, files_per_batch)
    events = deduplicate_stream(
        union_all([ledger.approved_payments(), ledger.issued_invoices()])
    )
    amounts = events.select(
        "order_id", col("paid_amount").alias("total_paid"), "total_invoiced"
    )
    store = open_output_store(spark, output_dir, "live-balances")
    run_into_store(amounts, store, LIVE_BALANCES.name, LIVE_BALANCES.add, poll_seconds)
    discrepancies = with_gap(LIVE_BALANCES.read(store)).filter(
        col("is_discrepant") == 1
    )
    return discrepancies.select("order_id", "total_paid", "total_invoiced", "diff")


def stream_uninvoiced_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    within_hours: int = 72,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track approved payments with no invoice issued by their deadline, and return those that are overdue.

    An invoiced payment can never become uninvoiced, so only uninvoiced payments are stored, partitioned by date.
    The state store tracks each order's first invoice and last payment date. An invoice that arrives late but was
    created by the deadline clears the order's flagged payments up to that date.
    """
    ledger = _open_streaming_ledger(spark, data_dir, files_per_batch)
    payments = ledger.approved_payments(*_CHARGE_COLUMNS).withColumns(
        {
            "deadline": timestamp_add("HOUR", lit(within_hours), "paid_at"),
            "paid_date": to_date("paid_at"),
        }
    )
    invoices = ledger.issued_invoices("order_id", "created_at").toDF(
        "order_id", "invoiced_at"
    )
    order_states = _first_invoice_per_order(payments, invoices, within_hours)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        invoiced_orders = batch.filter(col("invoiced_at").isNotNull()).select(
            "order_id", "invoiced_at"
        )
        new_payments = batch.filter(col("deadline").isNotNull()).select(
            *payments.columns
        )
        dates = {
            *collect_distinct_dates(new_payments, "paid_date"),
            *_dates_to_reprocess(batch, txn.dates(UNINVOICED_PAYMENTS_TABLE.name)),
        }
        candidates = UNINVOICED_PAYMENTS_TABLE.read(
            txn, dates, like=new_payments
        ).unionByName(new_payments)
        is_uninvoiced = col("invoiced_at").isNull() | (
            col("invoiced_at") > col("deadline")
        )
        uninvoiced = candidates.join(invoiced_orders, "order_id", "left").filter(
            is_uninvoiced
        )
        UNINVOICED_PAYMENTS_TABLE.rewrite(
            txn, dates, uninvoiced.select(*payments.columns).distinct()
        )

    store = open_output_store(spark, output_dir, "uninvoiced-payments")
    run_into_store(
        union_all([payments, order_states]),
        store,
        UNINVOICED_PAYMENTS_TABLE.name,
        process_batch,
        poll_seconds,
    )
    overdue = (
        store.read(UNINVOICED_PAYMENTS_TABLE.name)
        .filter(col("deadline") < next_midnight_utc(as_of))
        .drop("paid_date")
    )
    # Each date partition has one small file. Coalesce so Spark does not launch a task for every few files.
    return overdue.coalesce(shuffle_partitions(spark))


def _first_invoice_per_order(
    payments: DataFrame, invoices: DataFrame, within_hours: int
) -> DataFrame:
    """Return the first invoice of each paid order in a batch, excluding orders with any null invoice timestamp.

    If that invoice is new, it may clear flagged payments dated from ``reopened_from`` to ``reopened_to``. All
    aggregates are fixed-width: a set or struct would make Spark sort the batch at each step of the aggregation.
    """
    now = current_timestamp()
    tagged_invoices = invoices.withColumns(
        {"batch_time": now, "is_undated": col("invoiced_at").isNull()}
    )
    states = (
        union_all([payments, tagged_invoices])
        .groupBy("order_id")
        .agg(
            F.min("invoiced_at").alias("invoiced_at"),
            min_by("batch_time", "invoiced_at").alias("batch_time"),
            bool_or("is_undated").alias("is_undated"),
            F.max("paid_date").alias("last_paid"),
        )
    )
    return states.filter(col("last_paid").isNotNull() & ~col("is_undated")).select(
        "order_id",
        "invoiced_at",
        to_date(timestamp_add("HOUR", lit(-within_hours), "invoiced_at")).alias(
            "reopened_from"
        ),
        when(col("batch_time") == now, col("last_paid")).alias("reopened_to"),
    )


def _dates_to_reprocess(orders: DataFrame, stored_dates: list[date]) -> list[date]:
    """Return the ``stored_dates`` that fall in any date range emitted by ``_first_invoice_per_order``.

    At most one range per start date is collected to the driver.
    """
    if not stored_dates:
        return []
    ranges = (
        orders.filter("reopened_from <= reopened_to")
        .groupBy("reopened_from")
        .agg(F.max("reopened_to"))
        .collect()
    )
    return [
        day for day in stored_dates if any(start <= day <= end for start, end in ranges)
    ]


def stream_tax_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the applied tax rate per jurisdiction and tax type over seven-day windows that slide by one day.

    Each batch is pre-aggregated by day, so only daily totals are exploded into the seven windows containing that day.
    """
    taxes = stream_extract(spark, data_dir, "tax_calculation", files_per_batch).select(
        to_date("created_at").alias("first_day"),
        known("jurisdiction"),
        "tax_type",
        "taxable_base",
        "tax_amount",
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        daily_totals = _aggregate_tax_windows(batch.withColumn("tax_rows", lit(1)))
        window_starts = sequence(
            date_sub("first_day", TAX_WINDOW_DAYS - 1), "first_day"
        )
        TAX_WINDOWS.add(
            txn, daily_totals.withColumn("first_day", explode(window_starts))
        )

    store = open_output_store(spark, output_dir, "tax-windows")
    run_into_store(taxes, store, TAX_WINDOWS.name, process_batch, poll_seconds)
    return TAX_WINDOWS.read(store).select(
        col("first_day").cast("timestamp").alias("window_start"),
        date_add("first_day", TAX_WINDOW_DAYS).cast("timestamp").alias("window_end"),
        "jurisdiction",
        "tax_type",
        "tax_rows",
        "taxable_base",
        "tax_amount",
        safe_divide("tax_amount", "taxable_base").alias("applied_rate"),
    )
