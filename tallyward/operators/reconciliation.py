"""Order-level reconciliation of payments against invoices, and monthly discrepancy reports.

Only approved payments and issued invoices count, regardless of date or currency. They are aggregated per
order before the join to orders, so instalments and split invoices cannot cause join fan-out.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    to_date,
    when,
)

from tallyward.functions.dates import Period, hours_between, month_start
from tallyward.functions.money import CENT, amount, zero_if_null, safe_divide, total
from tallyward.model import APPROVED, REVERSAL_STATUSES
from tallyward.operators.quantiles import quantile, rank_values
from tallyward.operators.relational import join_lookup, union_all
from tallyward.operators.running import detect_hot_groups
from tallyward.sources.ledger import Ledger

ORDER_COLUMNS = ("order_id", "order_date", "seller_id", "customer_id")
GAP_COLUMNS = ("diff", "abs_diff", "is_discrepant")


def get_billing_transactions(ledger: Ledger, *, reversals: bool = False) -> DataFrame:
    """Union payments and invoices. Each row populates one of ``paid``, ``reversed`` and ``invoiced``."""
    status = col("payment_status")
    payments = (
        ledger.table("payment")
        .filter(status.isin(APPROVED, *(REVERSAL_STATUSES if reversals else ())))
        .select(
            "order_id",
            col("payment_id").alias("document_id"),
            col("paid_at").alias("booked_at"),
            when(status == APPROVED, col("paid_amount")).alias("paid"),
            when(status != APPROVED, col("paid_amount")).alias("reversed"),
        )
    )
    invoices = ledger.issued_invoices(
        "order_id", "invoice_id", "created_at", "total_invoiced"
    )
    return union_all(
        [payments, invoices.toDF("order_id", "document_id", "booked_at", "invoiced")]
    )


def transaction_aggregates() -> list[Column]:
    """Return the sums over ``get_billing_transactions`` that ``with_gap`` compares. A side with no rows is null."""
    return [
        F.sum("paid").alias("total_paid"),
        F.sum("invoiced").alias("total_invoiced"),
    ]


def with_gap(
    totals: DataFrame, tolerance: Decimal = CENT, *, net: bool = False
) -> DataFrame:
    """Fill null totals with 0 and add the discrepancy columns. A difference equal to ``tolerance`` is not flagged."""
    diff = zero_if_null("total_paid") - zero_if_null("total_invoiced")
    if net:
        diff -= zero_if_null("total_reversed")
    return totals.withColumns(
        {
            "is_paid": col("total_paid").isNotNull(),
            "is_invoiced": col("total_invoiced").isNotNull(),
            "total_paid": amount("total_paid"),
            "total_invoiced": amount("total_invoiced"),
            "diff": amount(diff),
            "abs_diff": amount(F.abs(diff)),
            "is_discrepant": (F.abs(diff) > tolerance).cast("int"),
        }
    )


def reconcile(
    orders: DataFrame,
    ledger: Ledger,
    tolerance: Decimal = CENT,
    *,
    reversals: bool = False,
    net: bool = False,
) -> DataFrame:
    """Add billing totals and discrepancy columns to any DataFrame with an ``order_id``.

    ``reversals`` also sums refunds and chargebacks, and ``net`` deducts them from payments in the difference.
    """
    totals = (
        get_billing_transactions(ledger, reversals=reversals or net)
        .groupBy("order_id")
        .agg(*transaction_aggregates(), F.sum("reversed").alias("total_reversed"))
    )
    return with_gap(join_lookup(orders, totals, "order_id", "left"), tolerance, net=net)


def select_orders(ledger: Ledger) -> DataFrame:
    orders = ledger.table(
        "order_header", "order_id", "created_at", "seller_id", "customer_id"
    )
    return orders.withColumn("order_date", to_date("created_at")).select(*ORDER_COLUMNS)


def order_recon(ledger: Ledger, tolerance: Decimal = CENT) -> DataFrame:
    """Return each order row with its paid total, invoiced total and their difference."""
    reconciled = reconcile(select_orders(ledger), ledger, tolerance)
    return reconciled.select(
        *ORDER_COLUMNS, "total_paid", "total_invoiced", *GAP_COLUMNS
    )


def reconcile_orders_net(ledger: Ledger, tolerance: Decimal = CENT) -> DataFrame:
    """Reconcile orders as in ``order_recon``, but net of refunds and chargebacks."""
    reconciled = reconcile(select_orders(ledger), ledger, tolerance, net=True)
    total_reversed = amount("total_reversed").alias("total_reversed")
    return reconciled.select(
        *ORDER_COLUMNS, "total_paid", total_reversed, "total_invoiced", *GAP_COLUMNS
    )


def compute_order_gaps(
    ledger: Ledger, period: Period, tolerance: Decimal = CENT
) -> DataFrame:
    """Reconcile each distinct order placed in ``period``, using a single shuffle and no join."""
    orders = ledger.table("order_header", "order_id", during=period).withColumn(
        "is_placed", lit(True)
    )
    totals = (
        union_all([get_billing_transactions(ledger), orders])
        .groupBy("order_id")
        .agg(*transaction_aggregates(), bool_or("is_placed").alias("is_placed"))
    )
    return with_gap(totals.filter("is_placed").drop("is_placed"), tolerance)


def get_top_discrepancies(ledger: Ledger, period: Period, top_n: int) -> DataFrame:
    """Return the ``top_n`` orders in ``period`` by absolute difference, even if some are within tolerance."""
    order_diffs = compute_order_gaps(ledger, period).select(
        "order_id", "total_paid", "total_invoiced", "diff", "abs_diff"
    )
    return order_diffs.orderBy(desc("abs_diff"), "order_id").limit(top_n)


def gap_aggregates() -> list[Column]:
    """Return aggregates over reconciled orders. ``sum_abs_diff`` includes differences within tolerance."""
    return [
        count("*").alias("orders"),
        F.sum("is_discrepant").alias("discrepant_orders"),
        total("abs_diff").alias("sum_abs_diff"),
    ]


def compute_discrepancy_trend(reconciled: DataFrame) -> DataFrame:
    """Compute the discrepancy count, rate and amount per order month from ``order_recon`` output."""
    monthly = reconciled.groupBy(month_start("order_date").alias("month")).agg(
        *gap_aggregates()
    )
    rate = safe_divide("discrepant_orders", "orders").alias("discrepant_rate")
    return monthly.select("month", "orders", "discrepant_orders", rate, "sum_abs_diff")


def compute_invoice_coverage(ledger: Ledger) -> DataFrame:
    """Compute the fraction of each month's distinct orders that have an issued invoice of any date."""
    orders = ledger.table("order_header").select(
        "order_id", month_start("created_at").alias("month")
    )
    invoiced_orders = (
        ledger.issued_invoices("order_id")
        .distinct()
        .withColumn("is_invoiced", lit(True))
    )
    return (
        orders.distinct()
        .join(invoiced_orders, "order_id", "left")
        .groupBy("month")
        .agg(count("*").alias("orders"), count("is_invoiced").alias("invoiced_orders"))
        .withColumn("invoice_coverage_rate", safe_divide("invoiced_orders", "orders"))
    )


def summarize_discrepancy_causes(
    ledger: Ledger, tolerance: Decimal = CENT
) -> DataFrame:
    """Summarize discrepant orders by month and most direct cause."""
    documents = (
        get_billing_transactions(ledger)
        .groupBy("order_id", "document_id", col("paid").isNull().alias("is_invoice"))
        .agg(
            F.sum("paid").alias("paid"),
            F.sum("invoiced").alias("invoiced"),
            count("*").alias("copies"),
        )
    )
    all_invoices = ledger.table("invoice", "order_id").withColumn(
        "has_invoice", lit(True)
    )
    orders = (
        union_all(
            [
                documents,
                all_invoices,
                ledger.table("order_header", "order_id", "created_at"),
            ]
        )
        .groupBy("order_id")
        .agg(
            *transaction_aggregates(),
            month_start(F.min("created_at")).alias("month"),
            F.max("copies").alias("copies"),
            bool_or("has_invoice").alias("has_invoice"),
        )
        .filter(col("month").isNotNull())
    )
    cause = (
        when(col("copies") > 1, "REPEATED_ROWS")
        .when(col("has_invoice").isNull(), "NO_INVOICE")
        .when(~col("is_invoiced"), "INVOICE_NOT_ISSUED")
        .when(~col("is_paid"), "NO_PAYMENT")
        .when(col("diff") > 0, "OVERPAID")
        .otherwise("UNDERPAID")
    )
    return (
        with_gap(orders, tolerance)
        .filter(col("is_discrepant") == 1)
        .groupBy("month", cause.alias("cause"))
        .agg(count("*").alias("orders"), total("abs_diff").alias("sum_abs_diff"))
    )


def compute_month_close_restatement(
    ledger: Ledger, tolerance: Decimal = CENT
) -> DataFrame:
    """Compare discrepancies at each month-end close with those after late-booked transactions are included."""
    ledger = ledger.current()
    orders = ledger.table("order_header").select(
        "order_id", month_start("created_at").alias("month")
    )
    monthly_totals = (
        get_billing_transactions(ledger)
        .groupBy("order_id", month_start("booked_at").alias("booked_in"))
        .agg(F.sum("paid").alias("paid"), F.sum("invoiced").alias("invoiced"))
    )
    bookings = orders.join(monthly_totals, "order_id", "left")
    is_late = col("booked_in") > col("month")
    balance_change = zero_if_null("paid") - zero_if_null("invoiced")
    order_summary = bookings.groupBy("order_id", "month").agg(
        (F.abs(zero_if_null(F.sum(when(~is_late, balance_change)))) > tolerance).alias(
            "at_close"
        ),
        (F.abs(F.sum(balance_change)) > tolerance).alias("final"),
        F.sum(when(is_late, col("paid"))).alias("late_paid"),
        F.sum(when(is_late, col("invoiced"))).alias("late_invoiced"),
    )
    return order_summary.groupBy("month").agg(
        count("*").alias("orders"),
        count_if("at_close").alias("discrepant_at_close"),
        count_if("final").alias("discrepant_final"),
        count_if(col("at_close") & ~col("final")).alias("cleared"),
        count_if(col("final") & ~col("at_close")).alias("opened"),
        total("late_paid").alias("late_paid"),
        total("late_invoiced").alias("late_invoiced"),
    )


def compute_invoicing_delay(ledger: Ledger) -> DataFrame:
    """Compute the exact median, p95 and maximum hours from order to first issued invoice, per month."""
    orders = ledger.table("order_header", "order_id", "created_at")
    invoices = ledger.issued_invoices("order_id", "created_at").toDF(
        "order_id", "invoiced_at"
    )
    delays = (
        union_all([orders, invoices])
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("ordered_at"),
            F.min("invoiced_at").alias("invoiced_at"),
        )
        .filter(col("ordered_at").isNotNull())
        .select(
            month_start("ordered_at").alias("month"),
            hours_between("ordered_at", "invoiced_at").alias("hours"),
        )
    )
    ranked = rank_values(
        delays,
        ["month"],
        "hours",
        count("*").alias("orders"),
        hot=detect_hot_groups(orders),
    )
    return ranked.groupBy("month").agg(
        F.sum("orders").alias("orders"),
        F.sum("equal").alias("invoiced_orders"),
        quantile("hours", 0.5).alias("median_hours"),
        quantile("hours", 0.95).alias("p95_hours"),
        F.max("hours").alias("max_hours"),
    )


def build_balance_entries(ledger: Ledger) -> DataFrame:
    """Return each row's contribution to its order's balance, including orders not yet in ``order_header``."""
    orders = ledger.table("order_header", "order_id").withColumn(
        "is_registered", lit(True)
    )
    amounts = get_billing_transactions(ledger).select("order_id", "paid", "invoiced")
    return union_all([amounts.toDF("order_id", "total_paid", "total_invoiced"), orders])


def combine_balances(entries: DataFrame) -> DataFrame:
    """Aggregate ``build_balance_entries`` output, previous balances, or both into one balance per order."""
    return entries.groupBy("order_id").agg(
        total("total_paid").alias("total_paid"),
        total("total_invoiced").alias("total_invoiced"),
        (count_if("is_registered") > 0).alias("is_registered"),
    )


def compute_balance_changes(
    previous_balances: DataFrame, increment: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return registered orders that are new or whose difference changed. Both inputs hold one balance per order."""

    def select_diffs(balances: DataFrame, prefix: str) -> DataFrame:
        diff = col("total_paid") - col("total_invoiced")
        return balances.select(
            "order_id", diff.alias(f"{prefix}_diff"), col("is_registered").alias(prefix)
        )

    comparison = (
        select_diffs(increment, "arrived")
        .join(select_diffs(previous_balances, "known"), "order_id", "left")
        .filter(col("arrived") | col("known"))
        .select(
            "order_id",
            when(col("known"), amount("known_diff")).alias("old_diff"),
            amount(zero_if_null("known_diff") + col("arrived_diff")).alias("new_diff"),
        )
    )
    was_discrepant = F.abs("old_diff") > tolerance
    is_discrepant = F.abs("new_diff") > tolerance
    change_type = (
        when(col("old_diff").isNull(), "NEW")
        .when(is_discrepant & ~was_discrepant, "OPENED")
        .when(was_discrepant & ~is_discrepant, "CLEARED")
        .otherwise("CHANGED")
    )
    return comparison.filter(~col("old_diff").eqNullSafe(col("new_diff"))).withColumn(
        "change_type", change_type
    )
