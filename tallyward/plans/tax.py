"""Jobs that monitor tax rate changes and audit invoice taxes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import REPORT_DATE
from tallyward.functions.dates import ALL_TIME, Period
from tallyward.operators import categories, tax_audit, tax_rates
from tallyward.operators.tax_rates import Baseline, NetBasis
from tallyward.sources.ledger import open_ledger
from tallyward.sources.store import TableLayout, open_output_store

STATEMENTS = "seller_tax_statement"
ADJUSTMENTS = "f_tax_adjustment"

_STATEMENT_LAYOUT = TableLayout("month", ("seller_party_id", "jurisdiction"))


def category_tax_rate(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, months: int = 12
) -> DataFrame:
    """Compute each category's effective tax rate over the last ``months`` full months."""
    return tax_rates.compute_category_tax_rates(
        open_ledger(spark, data_dir), Period.full_months_before(as_of, months)
    )


def category_tax_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    history_months: int = 12,
    top: int = 3,
    basis: NetBasis = NetBasis.TAX_ROW,
) -> DataFrame:
    """Return the categories whose tax rate last month deviated most from its historical baseline."""
    ledger = open_ledger(spark, data_dir)
    rate_changes = tax_rates.category_tax_anomalies(
        ledger, as_of, history_months=history_months, top=top, basis=basis
    )
    return rate_changes.drop("lm_net_amount")


def category_tax_anomalies_min_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    min_net: Decimal = Decimal("1000.00"),
    top: int = 3,
) -> DataFrame:
    """Return the largest tax rate changes among categories with at least ``min_net`` in net sales last month."""
    return tax_rates.category_tax_anomalies(
        open_ledger(spark, data_dir), as_of, top=top, min_net=min_net
    )


def tax_rate_change_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    history_months: int = 12,
) -> DataFrame:
    """Decompose last month's change in the overall tax rate into category rate and sales mix effects."""
    return tax_rates.attribute_rate_change(
        open_ledger(spark, data_dir).current(), as_of, history_months
    )


def tax_incidents_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tax calculations and distinct invoices per month, category name and tax type."""
    return tax_rates.count_tax_incidents(open_ledger(spark, data_dir))


def jurisdiction_tax_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 12,
    basis: NetBasis = NetBasis.TAX_ROW,
) -> DataFrame:
    """Compare each jurisdiction's monthly tax rate with its trailing average over months with sales."""
    return tax_rates.compute_jurisdiction_drift(
        open_ledger(spark, data_dir), months=months, basis=basis
    )


def jurisdiction_tax_drift_calendar(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Compute drift on deduplicated rows against a calendar-month baseline, counting each line's net amount once."""
    ledger = open_ledger(spark, data_dir).current()
    return tax_rates.compute_jurisdiction_drift(
        ledger,
        months=months,
        basis=NetBasis.INVOICE_LINE,
        baseline=Baseline.CALENDAR_MONTHS,
    )


def tax_by_category_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly tax rates by each item's category as of the time it was invoiced."""
    return tax_rates.compute_rates_by_category_at_sale(open_ledger(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, flagging dangling parent references and cycles."""
    return categories.build_category_tree(open_ledger(spark, data_dir))


def category_subtree_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoiced net and tax amounts through the category tree."""
    return tax_rates.roll_up_category_tax(open_ledger(spark, data_dir))


def tax_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax rows whose amount does not match the taxable base multiplied by the rate."""
    return tax_audit.find_tax_calculation_errors(
        open_ledger(spark, data_dir).table("tax_calculation")
    )


def invoice_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issued invoices whose header total, line amounts and taxes do not reconcile."""
    return tax_audit.find_invoice_arithmetic_errors(open_ledger(spark, data_dir))


def nonstandard_rate_tax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax rows whose rate differs from the majority rate for their category, tax type and month."""
    return tax_audit.find_tax_rate_outliers(open_ledger(spark, data_dir))


def active_buyers_approx(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Estimate distinct buyer and invoice counts per jurisdiction over a rolling window of ``months`` months."""
    return tax_audit.estimate_active_buyers(open_ledger(spark, data_dir), months)


def seller_tax_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    issued: Period = ALL_TIME,
) -> DataFrame:
    """Write and return each seller's monthly tax statement, overwriting the month partitions in ``issued``."""
    if any(boundary and boundary.day != 1 for boundary in (issued.start, issued.end)):
        raise ValueError(f"statements cover whole months, which {issued} does not")
    store = open_output_store(spark, output_dir, "tax-statements")
    statements = tax_audit.build_seller_statements(open_ledger(spark, data_dir), issued)
    with store.transaction() as transaction:
        months = [month for month in transaction.dates(STATEMENTS) if month in issued]
        transaction.replace_partitions(
            STATEMENTS, statements, _STATEMENT_LAYOUT, months
        )
    return store.read(STATEMENTS).filter(issued.contains("month"))


def tax_jurisdiction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax rows with a missing jurisdiction or a state that conflicts with the rest of their invoice."""
    return tax_audit.find_jurisdiction_conflicts(open_ledger(spark, data_dir))


def reversal_tax_adjustments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the fact table of tax adjustments for refunds and chargebacks."""
    store = open_output_store(spark, output_dir, "tax-adjustments")
    adjustments = tax_audit.compute_reversal_adjustments(open_ledger(spark, data_dir))
    with store.transaction() as transaction:
        transaction.replace(
            ADJUSTMENTS,
            adjustments,
            TableLayout("reversal_date", ("order_id", "payment_id")),
        )
    return store.read(ADJUSTMENTS)
