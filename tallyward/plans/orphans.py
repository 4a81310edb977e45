"""Jobs that find orphan records within a lookback window of recent months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import ORPHAN_MONTHS, REPORT_DATE
from tallyward.functions.dates import Period
from tallyward.operators import orphans
from tallyward.sources.ledger import open_ledger


def orders_without_invoice(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Find orders that have no issued invoice."""
    return orphans.orders_without_invoice(
        open_ledger(spark, data_dir), Period.months_through(as_of, months)
    )


def payments_without_invoice(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Find approved payments whose order has no issued invoice."""
    period = Period.months_through(as_of, months)
    return orphans.payments_without_invoice(open_ledger(spark, data_dir), period)


def order_items_not_invoiced(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Find lines of invoiced orders that have no matching invoice line."""
    period = Period.months_through(as_of, months)
    return orphans.order_items_not_invoiced(open_ledger(spark, data_dir), period)


def invoice_items_without_order_item(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Find lines of issued invoices that have no matching order line."""
    period = Period.months_through(as_of, months)
    return orphans.invoice_items_without_order_item(
        open_ledger(spark, data_dir), period
    )


def invoices_without_tax(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Find issued invoices that have no tax calculation on any line."""
    return orphans.invoices_without_tax(
        open_ledger(spark, data_dir), Period.months_through(as_of, months)
    )


def orphan_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    months: int = ORPHAN_MONTHS,
) -> DataFrame:
    """Combine all five orphan record types into one report."""
    return orphans.orphan_report(
        open_ledger(spark, data_dir), Period.months_through(as_of, months)
    )
