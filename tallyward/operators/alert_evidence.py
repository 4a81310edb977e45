"""Reconcile billing alerts with the ledger to find false positives and missing alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyward.functions.dates import ALL_TIME, Period
from tallyward.functions.money import CENT
from tallyward.operators.reconciliation import compute_order_gaps
from tallyward.operators.relational import lacking, join_lookup
from tallyward.sources.ledger import Ledger

MISSING_INVOICE = "MISSING_INVOICE"
AMOUNT_MISMATCH = "INVOICE_AMOUNT_MISMATCH"

# An order has at most one alert of each type.
ALERT_MATCH_KEY = ("order_id", "type_of_alert")


def validate_billing_alerts(
    alerts: DataFrame, ledger: Ledger, tolerance: Decimal = CENT
) -> DataFrame:
    """Check whether each billing alert's order exists and has the reported discrepancy."""
    columns = ("alert_id", "type_of_alert", "status", "order_id")
    billing_alerts = alerts.filter(
        col("type_of_alert").isin(MISSING_INVOICE, AMOUNT_MISMATCH)
    ).select(*columns)
    is_confirmed = when(
        col("type_of_alert") == MISSING_INVOICE, ~col("is_invoiced")
    ).otherwise(col("is_discrepant") == 1)
    verdict = (
        when(col("abs_diff").isNull(), "NO_ORDER")
        .when(is_confirmed, "CONFIRMED")
        .otherwise("UNFOUNDED")
    )
    joined = join_lookup(
        billing_alerts,
        compute_order_gaps(ledger, ALL_TIME, tolerance),
        "order_id",
        "left",
    )
    return joined.select(*columns, "abs_diff", verdict.alias("verdict"))


def find_unreported_discrepancies(
    alerts: DataFrame, ledger: Ledger, order_period: Period, tolerance: Decimal = CENT
) -> DataFrame:
    """Return an alert for each discrepant order in the period that has no open or closed alert of the matching type."""
    expected_alerts = (
        compute_order_gaps(ledger, order_period, tolerance)
        .filter(col("is_discrepant") == 1)
        .select(
            "order_id",
            when(col("is_invoiced"), AMOUNT_MISMATCH)
            .otherwise(MISSING_INVOICE)
            .alias("type_of_alert"),
            col("abs_diff").alias("monetary_exposure"),
        )
    )
    return lacking(expected_alerts, alerts, *ALERT_MATCH_KEY)
