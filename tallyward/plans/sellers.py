"""Seller risk and compliance jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import REPORT_DATE
from tallyward.functions.dates import Period
from tallyward.operators import sellers
from tallyward.operators.alert_documents import get_current_alerts
from tallyward.operators.reconciliation import order_recon
from tallyward.sources.ledger import open_ledger


def seller_risk_month(
    spark: SparkSession,
    data_dir: str,
    *,
    high_threshold: float = sellers.HIGH_RISK_RATE,
    medium_threshold: float = sellers.MEDIUM_RISK_RATE,
) -> DataFrame:
    """Compute each seller's monthly order discrepancy rate and risk bucket."""
    return sellers.compute_seller_risk(
        order_recon(open_ledger(spark, data_dir)), high_threshold, medium_threshold
    )


def seller_risk_streaks(
    spark: SparkSession, data_dir: str, *, min_months: int = 2
) -> DataFrame:
    """Find sellers in the highest risk bucket for at least ``min_months`` consecutive months."""
    return sellers.find_risk_streaks(seller_risk_month(spark, data_dir), min_months)


def seller_compliance_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, months: int = 12
) -> DataFrame:
    """Rank sellers by recent discrepancy amount, with counts of missing invoices, reversals and open alerts."""
    ledger = open_ledger(spark, data_dir)
    alerts = get_current_alerts(ledger)
    return sellers.build_scorecard(ledger, alerts, Period.months_through(as_of, months))
