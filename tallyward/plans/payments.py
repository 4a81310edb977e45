"""Jobs for receivables aging, payment allocation and matching, and duplicate charge detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import REPORT_DATE
from tallyward.operators import payments
from tallyward.sources.ledger import open_ledger


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each seller's outstanding invoice amounts by aging bucket."""
    return payments.compute_receivables_aging(open_ledger(spark, data_dir), as_of)


def payment_invoice_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to invoices, and return the allocated amounts and the remaining balances of both."""
    return payments.allocate_payments(open_ledger(spark, data_dir))


def double_charges(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 600
) -> DataFrame:
    """Find duplicate charges for the same order and amount made within ``within_seconds`` of each other."""
    return payments.find_double_charges(open_ledger(spark, data_dir), within_seconds)


def stray_payment_matching(
    spark: SparkSession, data_dir: str, *, within_hours: int = 168
) -> DataFrame:
    """Suggest a matching unpaid invoice for each approved payment that references an unknown order."""
    return payments.match_orphan_payments(open_ledger(spark, data_dir), within_hours)
