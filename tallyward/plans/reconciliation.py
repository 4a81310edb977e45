"""Jobs that reconcile payments against invoices."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.defaults import FIRST_INCREMENT_DATE, REPORT_DATE
from tallyward.functions.dates import Period
from tallyward.functions.money import CENT
from tallyward.model import TABLES
from tallyward.operators import reconciliation, sellers
from tallyward.operators.quality import assert_checks_passed, quality_report
from tallyward.scratch import materialize
from tallyward.session import run_concurrently
from tallyward.sources.deliveries import list_extract_files, read_files
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.merges import MergeOnReadTable
from tallyward.sources.store import Transaction, open_output_store

log = logging.getLogger(__name__)

# Reconciliation source tables, mapped to their arrival timestamp columns.
ARRIVAL_COLUMNS = {
    "order_header": "created_at",
    "payment": "paid_at",
    "invoice": "updated_at",
}

ORDER_BALANCES = MergeOnReadTable("order_balances", reconciliation.combine_balances)
BALANCE_CHANGES = "order_balance_changes"
CONSUMED_FILES = "order_balance_files"
NIGHTLY_PROGRESS = "nightly_run"


def order_recon(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = CENT
) -> DataFrame:
    """Return each order's total paid, total invoiced and the difference between them."""
    return reconciliation.order_recon(open_ledger(spark, data_dir), tolerance)


def order_recon_net(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = CENT
) -> DataFrame:
    """Reconcile each order net of refunds and chargebacks."""
    return reconciliation.reconcile_orders_net(open_ledger(spark, data_dir), tolerance)


def top_discrepancies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = 3,
    top: int = 10,
) -> DataFrame:
    """Return the orders with the largest discrepancies in the last ``months`` full months."""
    order_period = Period.full_months_before(as_of, months)
    return reconciliation.get_top_discrepancies(
        open_ledger(spark, data_dir), order_period, top
    )


def discrepancy_trend_month(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = CENT
) -> DataFrame:
    """Compute the monthly count, rate and total amount of discrepancies."""
    return reconciliation.compute_discrepancy_trend(
        order_recon(spark, data_dir, tolerance=tolerance)
    )


def invoice_coverage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's orders that have an issued invoice."""
    return reconciliation.compute_invoice_coverage(open_ledger(spark, data_dir))


def discrepancy_causes(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = CENT
) -> DataFrame:
    """Aggregate discrepancies by month and primary cause."""
    return reconciliation.summarize_discrepancy_causes(
        open_ledger(spark, data_dir), tolerance
    )


def month_close_restatement(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = CENT
) -> DataFrame:
    """Compute how late-arriving payments and invoices changed each month's discrepancies after month close."""
    return reconciliation.compute_month_close_restatement(
        open_ledger(spark, data_dir), tolerance
    )


def invoicing_delay_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from order creation to first issued invoice, by order month."""
    return reconciliation.compute_invoicing_delay(open_ledger(spark, data_dir))


def order_recon_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_increment: date = FIRST_INCREMENT_DATE,
) -> DataFrame:
    """Merge new extract files into the stored balances and return the orders whose balance changed.

    An increment contains every row from unprocessed files, including late-arriving rows. The file manifest is
    committed in the same transaction as the balances. The first run uses rows before ``first_increment`` as the
    initial load and the rest as its increment. With no new files, the balances are unchanged and the previous
    changes are returned. If a processed file was modified or deleted, the balances are rebuilt, so they always
    match a full refresh.
    """
    files = list_extract_files(spark, data_dir, ARRIVAL_COLUMNS)
    store = open_output_store(spark, output_dir, "order-balances")
    with store.transaction() as transaction:
        if CONSUMED_FILES not in transaction:
            initial_rows, new_rows = _split_by_arrival(
                read_files(files, ARRIVAL_COLUMNS), first_increment
            )
            ORDER_BALANCES.restart(
                transaction, reconciliation.build_balance_entries(initial_rows)
            )
            _apply_increment(transaction, new_rows)
        elif not transaction.read(CONSUMED_FILES).exceptAll(files).isEmpty():
            log.warning(
                "files that were already consumed have changed, so the balances are rebuilt"
            )
            _rebuild_balances(transaction, read_files(files, ARRIVAL_COLUMNS))
        elif not (
            new_files := files.exceptAll(transaction.read(CONSUMED_FILES))
        ).isEmpty():
            _apply_increment(transaction, read_files(new_files, ARRIVAL_COLUMNS))
        transaction.replace(CONSUMED_FILES, files)
    return store.read(BALANCE_CHANGES)


def _split_by_arrival(ledger: Ledger, day: date) -> tuple[Ledger, Ledger]:
    """Split the ledger into rows that arrived before ``day`` and all remaining rows."""
    before_cutoff = {
        table: Period(end=day).contains(column).eqNullSafe(True)
        for table, column in ARRIVAL_COLUMNS.items()
    }
    return (
        Ledger.of(
            **{
                table: ledger.table(table).filter(predicate)
                for table, predicate in before_cutoff.items()
            }
        ),
        Ledger.of(
            **{
                table: ledger.table(table).filter(~predicate)
                for table, predicate in before_cutoff.items()
            }
        ),
    )


def _apply_increment(change: Transaction, new_rows: Ledger) -> None:
    """Apply new rows to the balances without reading historical source rows or rewriting existing balances."""
    increment = materialize(
        reconciliation.combine_balances(reconciliation.build_balance_entries(new_rows))
    )
    previous_balances = ORDER_BALANCES.read(change, only=increment.select("order_id"))
    change.replace(
        BALANCE_CHANGES,
        reconciliation.compute_balance_changes(previous_balances, increment),
    )
    ORDER_BALANCES.add(change, increment)


def _rebuild_balances(change: Transaction, all_rows: Ledger) -> None:
    previous_balances = ORDER_BALANCES.read(change)
    ORDER_BALANCES.restart(change, reconciliation.build_balance_entries(all_rows))
    negated_balances = previous_balances.withColumns(
        {name: -col(name) for name in ("total_paid", "total_invoiced")}
    )
    balance_deltas = reconciliation.combine_balances(
        ORDER_BALANCES.read(change).unionByName(negated_balances)
    )
    change.replace(
        BALANCE_CHANGES,
        reconciliation.compute_balance_changes(previous_balances, balance_deltas),
    )


def nightly_compliance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Deduplicate orders, payments and invoices, then publish the reconciliation and seller risk tables.

    Each stage is committed together with its row counts, and a restart with the same ``run_id`` skips
    completed stages. Returns monthly totals for the published data.
    """
    raw_ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "nightly")
    run_id = run_id or uuid.uuid4().hex
    progress = store.note(NIGHTLY_PROGRESS, {})
    completed = progress["stages"] if progress.get("run_id") == run_id else {}
    stages = {
        "deduplicate": lambda change: _store_current_rows(change, raw_ledger),
        "publish": _publish_reconciliation,
    }
    for stage, run_stage in stages.items():
        if stage in completed:
            log.info("run %s has already finished stage %s", run_id, stage)
            continue
        with store.transaction() as transaction:
            completed = {
                **completed,
                stage: {
                    table: transaction.read(table).count()
                    for table in run_stage(transaction)
                },
            }
            transaction.set_note(
                NIGHTLY_PROGRESS, {"run_id": run_id, "stages": completed}
            )
    return sellers.summarize_seller_risk(store.read("seller_risk_month"))


def _store_current_rows(change: Transaction, raw_ledger: Ledger) -> list[str]:
    def store_table(table: str) -> str:
        change.replace(f"current_{table}", raw_ledger.current().table(table))
        return f"current_{table}"

    return run_concurrently(change.spark, store_table, ARRIVAL_COLUMNS)


def _publish_reconciliation(change: Transaction) -> list[str]:
    current_ledger = Ledger.of(
        **{table: change.read(f"current_{table}") for table in ARRIVAL_COLUMNS}
    )
    checks = quality_report(
        current_ledger, [TABLES[table] for table in ARRIVAL_COLUMNS], foreign_keys=()
    )
    assert_checks_passed(checks.filter(col("check_name") == "duplicate_key"))
    change.replace("order_recon", reconciliation.order_recon(current_ledger))
    change.replace(
        "seller_risk_month", sellers.compute_seller_risk(change.read("order_recon"))
    )
    return ["order_recon", "seller_risk_month"]
