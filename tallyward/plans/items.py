"""Jobs for point-in-time item snapshots, SCD Type 2 merges and history integrity checks."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import (
    AUDIT_START_DATE,
    AUDIT_END_DATE,
    AUDIT_TIME_ZONE,
    AUDIT_CHECK_PERIOD,
)
from tallyward.functions.dates import ONE_DAY, Period, end_of_day
from tallyward.model import BUSINESS_DATE, ITEM_AUDIT, STORED_AUDIT
from tallyward.operators import item_history
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.store import TableLayout, Store, Transaction, open_output_store
from tallyward.sources.warehouse import write_table

log = logging.getLogger(__name__)

BACKFILL_PROGRESS = "audit_backfill"

_AUDIT_LAYOUT = TableLayout(
    ITEM_AUDIT.partition_column, ITEM_AUDIT.cluster_by, is_balanced=True
)


def items_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_date: date = AUDIT_END_DATE,
    time_zone: str = AUDIT_TIME_ZONE,
) -> DataFrame:
    """Return the item versions effective at the end of ``snapshot_date`` in local time, without storing them."""
    history = _read_history_through(
        open_ledger(spark, data_dir), snapshot_date, time_zone
    )
    period = Period.through(snapshot_date, snapshot_date)
    return item_history.get_end_of_day_snapshots(history, period, time_zone).drop(
        "snapshot_date"
    )


def audit_item_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    snapshot_date: date = AUDIT_END_DATE,
    run_id: str = "run-1",
    time_zone: str = AUDIT_TIME_ZONE,
) -> DataFrame:
    """Rebuild only the ``snapshot_date`` partition of the item audit table, and return its stored rows."""
    store = open_output_store(spark, output_dir, "item-audit")
    period = Period.through(snapshot_date, snapshot_date)
    with store.transaction() as txn:
        _replace_snapshots(txn, open_ledger(spark, data_dir), period, run_id, time_zone)
    return (
        store.read(ITEM_AUDIT.name)
        .filter(period.contains("snapshot_date"))
        .drop("inserted_at")
    )


def audit_item_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = AUDIT_START_DATE,
    last_day: date = AUDIT_END_DATE,
    run_id: str | None = None,
    days_per_commit: int = 16,
    time_zone: str = AUDIT_TIME_ZONE,
) -> DataFrame:
    """Backfill the item audit table for a date range, and return daily control totals.

    The history is scanned once per batch of ``days_per_commit`` days. A restart with the same ``run_id`` resumes
    after the last commit; a new run ID rebuilds every day.
    """
    ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "item-audit")
    period = Period.through(first_day, last_day)
    run_id = run_id or uuid.uuid4().hex
    checkpoint = store.note(BACKFILL_PROGRESS, {})
    run_key = {"run_id": run_id, "period": str(period)}
    days_done = checkpoint["days_done"] if checkpoint.get("run") == run_key else 0
    while batch_days := period.days()[days_done : days_done + days_per_commit]:
        days_done += len(batch_days)
        with store.transaction() as txn:
            _replace_snapshots(
                txn,
                ledger,
                Period.through(batch_days[0], batch_days[-1]),
                run_id,
                time_zone,
            )
            txn.set_note(BACKFILL_PROGRESS, {"run": run_key, "days_done": days_done})
        log.info("backfill %s is done through %s", run_id, batch_days[-1])
    return item_history.compute_snapshot_totals(store.read(ITEM_AUDIT.name), period)


def audit_item_check(
    spark: SparkSession,
    data_dir: str,
    *,
    audit_dir: str | None = None,
    first_day: date = AUDIT_CHECK_PERIOD.start,
    last_day: date = AUDIT_CHECK_PERIOD.last_day,
    time_zone: str = AUDIT_TIME_ZONE,
) -> DataFrame:
    """Check each daily audit snapshot for altered rows, key violations and rows that need a backfill.

    Reads the table the audit jobs wrote to ``audit_dir`` if given, otherwise the ``audit_item_stored`` extract.
    """
    ledger = open_ledger(spark, data_dir)
    snapshots = (
        Store(spark, audit_dir).read(ITEM_AUDIT.name)
        if audit_dir
        else ledger.table(STORED_AUDIT.name)
    )
    return item_history.validate_audit_snapshots(
        snapshots, ledger, Period.through(first_day, last_day), time_zone
    )


def _read_history_through(ledger: Ledger, last_day: date, time_zone: str) -> DataFrame:
    """Read the item history, pruning partitions that start after ``last_day`` ends in local time."""
    return ledger.table(
        "item_scd", during=Period(end=end_of_day(last_day, time_zone).date() + ONE_DAY)
    )


def _replace_snapshots(
    txn: Transaction, ledger: Ledger, period: Period, run_id: str, time_zone: str
) -> None:
    # Most versions span the whole period, so rebalance first to shuffle them once instead of once per day.
    history = _read_history_through(ledger, period.last_day, time_zone).hint(
        "rebalance", "item_id"
    )
    snapshots = item_history.build_audit_rows(history, period, run_id, time_zone)
    txn.replace_partitions(ITEM_AUDIT.name, snapshots, _AUDIT_LAYOUT, period.days())


def audit_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = AUDIT_START_DATE,
    last_day: date = AUDIT_END_DATE,
    time_zone: str = AUDIT_TIME_ZONE,
) -> DataFrame:
    """For each day, return the items whose end-of-day price or status differs from the previous day."""
    history = _read_history_through(open_ledger(spark, data_dir), last_day, time_zone)
    return item_history.find_snapshot_changes(
        history, Period.through(first_day, last_day), time_zone
    )


def item_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and empty validity intervals that cause missing or duplicate snapshot rows."""
    return item_history.find_interval_violations(
        open_ledger(spark, data_dir).table("item_scd")
    )


def item_scd_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge item changes into the stored SCD Type 2 history, and return the updated history.

    The first run starts from the history at ``data_dir``. Old versions are expired and new ones inserted in a
    single commit.
    """
    ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "item-history")
    with store.transaction() as txn:
        history = (
            txn.read("item_scd") if "item_scd" in txn else ledger.table("item_scd")
        )
        merged = item_history.merge_scd2_changes(
            Ledger.of(item=ledger.table("item"), item_scd=history)
        )
        if BUSINESS_DATE in history.columns:
            write_table(txn, "item_scd", merged)
        else:
            txn.replace(
                "item_scd", merged, TableLayout(cluster_by=("item_id", "valid_from"))
            )
    return store.read("item_scd").select(*merged.columns)


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price differs from the list price effective at order time."""
    ledger = open_ledger(spark, data_dir)
    return item_history.find_price_mismatches(
        ledger.table("order_item"), ledger.table("item_scd")
    )
