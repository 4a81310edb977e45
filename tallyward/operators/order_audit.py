"""Standard audit procedures: order-to-invoice line reconciliation and invoice sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count_distinct, lit, when

from tallyward.functions.money import CENT, amount, line_net_amount, zero_if_null
from tallyward.operators.relational import join_lookup
from tallyward.operators.running import (
    detect_hot_groups,
    sum_before,
    with_running_aggregates,
)
from tallyward.operators.tax_rates import INVOICE_KEY
from tallyward.sources.ledger import Ledger


def find_order_line_mismatches(ledger: Ledger, tolerance: Decimal = CENT) -> DataFrame:
    """Find unbilled order lines, quantity or value mismatches, and invoice lines with no matching order line."""
    ledger = ledger.current()
    line_key = ["order_id", "order_item_id"]
    ordered = ledger.table(
        "order_item", *line_key, "quantity", "unit_price", "discount_amount"
    ).select(
        *line_key,
        zero_if_null("quantity").alias("ordered_quantity"),
        line_net_amount().alias("ordered_value"),
    )
    invoice_lines = ledger.table(
        "invoice_item", "invoice_id", *line_key, "quantity", "net_amount"
    )
    billed = (
        join_lookup(
            invoice_lines,
            ledger.issued_invoices(*INVOICE_KEY),
            INVOICE_KEY,
            "left_semi",
        )
        .groupBy(*line_key)
        .agg(
            F.sum("quantity").alias("billed_quantity"),
            F.sum("net_amount").alias("billed_value"),
            count_distinct("invoice_id").alias("invoices"),
        )
    )
    finding = (
        when(col("ordered_value").isNull(), "NOT_ORDERED")
        .when(col("invoices").isNull(), "NOT_BILLED")
        .when(col("ordered_quantity") != col("billed_quantity"), "QUANTITY_DIFFERS")
        .when(
            F.abs(col("ordered_value") - col("billed_value")) > tolerance,
            "VALUE_DIFFERS",
        )
    )
    return (
        ordered.join(billed, line_key, "full")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .fillna(0, ["billed_quantity", "invoices"])
        .withColumn("billed_value", amount("billed_value"))
    )


def sample_by_monetary_unit(
    ledger: Ledger, interval: Decimal, first_point: Decimal
) -> DataFrame:
    """Select invoices in proportion to their value using systematic monetary unit sampling.

    Sampling points fall at ``first_point`` and every ``interval`` after it on the running total, in invoice id order.
    The sample is deterministic and always includes invoices worth at least one interval.
    """
    if not 0 < first_point <= interval:
        raise ValueError(
            f"the first point {first_point} must lie within the first interval of {interval}"
        )
    invoices = ledger.current().issued_invoices(
        "invoice_id", "seller_party_id", "total_invoiced"
    )
    running_totals = with_running_aggregates(
        invoices.filter(col("total_invoiced") > 0),
        [],
        ["invoice_id"],
        hot=detect_hot_groups(ledger.table("invoice")),
        start=sum_before("total_invoiced"),
    )

    def count_points_up_to(cumulative_amount: Column) -> Column:
        return call_function(
            "div", cumulative_amount + (interval - first_point), lit(interval)
        )

    start = zero_if_null("start")
    end = start + col("total_invoiced")
    hits = (count_points_up_to(end) - count_points_up_to(start)).alias("hits")
    return running_totals.select(
        *invoices.columns, amount(end).alias("running_total"), hits
    ).filter(col("hits") > 0)
