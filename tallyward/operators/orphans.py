"""Orphan detection for orders, payments, line items and invoices.

The period filter applies only to the orphans; matching records are looked up across all dates. All five orphan
types share one schema, in which an id is populated only if it identifies the orphan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_date, when

from tallyward.functions.dates import Period
from tallyward.functions.money import amount, line_net_amount
from tallyward.functions.text import to_json_string
from tallyward.model import APPROVED
from tallyward.operators.relational import (
    count_duplicates,
    semi_join,
    lacking,
    join_lookup,
    expand_by_count,
    union_all,
)
from tallyward.sources.ledger import Ledger

UNINVOICED_ORDER = "ORDER_NO_INVOICE"
UNINVOICED_PAYMENT = "PAYMENT_NO_INVOICE"
UNBILLED_LINE = "ORDER_ITEM_NO_INVOICE_ITEM"
UNORDERED_LINE = "INVOICE_ITEM_NO_ORDER_ITEM"
UNTAXED_INVOICE = "INVOICE_NO_TAX"

_OPTIONAL_IDS = ("order_item_id", "invoice_id", "invoice_item_id", "payment_id")


def orders_without_invoice(ledger: Ledger, period: Period) -> DataFrame:
    """Find orders of any status with no issued invoice, valued at the sum of their lines."""
    orders = _get_orders_in_period(ledger, period)
    uninvoiced = _aggregate_order_billing(ledger, orders.select("order_id")).filter(
        col("invoices") == 0
    )
    return _format_orphan_report(
        join_lookup(orders, uninvoiced, "order_id").distinct(),
        UNINVOICED_ORDER,
        "order_value",
        "order_status",
    )


def payments_without_invoice(ledger: Ledger, period: Period) -> DataFrame:
    """Find approved payments for known orders that have no issued invoice."""
    payments = ledger.approved_payments(during=period).withColumn(
        "occurred_date", to_date("paid_at")
    )
    orphans = lacking(payments, ledger.issued_invoices("order_id"), "order_id")
    return _format_orphan_report(
        _with_parties(orphans, ledger, "inner"),
        UNINVOICED_PAYMENT,
        "paid_amount",
        "payment_status",
        "payment_id",
    )


def order_items_not_invoiced(ledger: Ledger, period: Period) -> DataFrame:
    """Find order lines that are not on any invoice even though their order has an issued invoice."""
    lines = ledger.table("order_item").select(
        "order_id", "order_item_id", "item_id", line_net_amount().alias("value")
    )
    unbilled = lacking(
        lines,
        ledger.table("invoice_item", "order_id", "order_item_id"),
        "order_id",
        "order_item_id",
    )
    orphans = semi_join(unbilled, ledger.issued_invoices("order_id"), "order_id")
    orphans = orphans.join(_get_orders_in_period(ledger, period), "order_id")
    return _format_orphan_report(
        orphans, UNBILLED_LINE, "value", "item_id", "order_item_id"
    )


def invoice_items_without_order_item(ledger: Ledger, period: Period) -> DataFrame:
    """Find lines on issued invoices that have no matching order line."""
    order_lines = ledger.table("order_item", "order_id", "order_item_id")
    unmatched = lacking(
        ledger.table("invoice_item"), order_lines, "order_id", "order_item_id"
    )
    orphans = _with_parties(
        unmatched.join(
            _get_invoices_in_period(ledger, period), ["invoice_id", "order_id"]
        ),
        ledger,
        "left",
    )
    return _format_orphan_report(
        orphans,
        UNORDERED_LINE,
        "net_amount",
        "item_id",
        "invoice_id",
        "invoice_item_id",
    )


def invoices_without_tax(ledger: Ledger, period: Period) -> DataFrame:
    """Find issued invoices with no tax row on any line, including invoices with no lines."""
    untaxed = lacking(
        _get_invoices_in_period(ledger, period),
        _get_taxed_lines(ledger),
        "invoice_id",
        "order_id",
    ).distinct()
    orphans = join_lookup(
        untaxed, _get_order_parties(ledger).distinct(), "order_id", "left"
    )
    return _format_orphan_report(
        orphans, UNTAXED_INVOICE, "total_invoiced", "issue_date", "invoice_id"
    )


def orphan_report(ledger: Ledger, period: Period) -> DataFrame:
    """Return the same rows as the union of all five orphan checks. An order can appear under several types.

    To avoid repeated work, all candidates are unioned, then joined once to the invoices and once to the orders.
    """
    orphan_type = col("kind")
    occurred_date = col("occurred_date")
    payments = ledger.approved_payments(during=period).select(
        lit(UNINVOICED_PAYMENT).alias("kind"),
        "order_id",
        "payment_id",
        col("paid_amount").alias("value"),
        to_date("paid_at").alias("occurred_date"),
    )
    orders = _get_orders_in_period(ledger, period).withColumn(
        "kind", lit(UNINVOICED_ORDER)
    )
    candidates = union_all(
        [_find_line_and_tax_orphan_candidates(ledger, period), payments, orders]
    )

    is_invoiced = col("invoices").isNotNull() & (col("invoices") > 0)
    confirmed = join_lookup(
        candidates, _aggregate_order_billing(ledger), "order_id", "left"
    ).filter(
        when(orphan_type == UNBILLED_LINE, is_invoiced)
        .when(orphan_type.isin(UNINVOICED_ORDER, UNINVOICED_PAYMENT), ~is_invoiced)
        .otherwise(True)
    )

    # Uninvoiced orders already have their party ids, so a null join key avoids fan-out on duplicate order headers.
    headers = ledger.table("order_header").select(
        col("order_id").alias("header_id"),
        struct("seller_id", "customer_id", "created_at").alias("header"),
    )
    orphans = confirmed.withColumn(
        "header_id", when(orphan_type != UNINVOICED_ORDER, col("order_id"))
    )
    orphans = orphans.join(headers, "header_id", "left").filter(
        when(orphan_type == UNBILLED_LINE, period.contains("header.created_at"))
        .when(orphan_type == UNINVOICED_PAYMENT, col("header").isNotNull())
        .otherwise(True)
    )
    details = (
        when(orphan_type == UNINVOICED_ORDER, to_json_string("order_status"))
        .when(
            orphan_type == UNINVOICED_PAYMENT,
            to_json_string(lit(APPROVED).alias("payment_status")),
        )
        .when(orphan_type == UNTAXED_INVOICE, to_json_string("issue_date"))
        .otherwise(to_json_string("item_id"))
    )
    orphan_counts = orphans.groupBy(
        orphan_type.alias("orphan_type"),
        "order_id",
        *_OPTIONAL_IDS,
        *(
            coalesce(name, f"header.{name}").alias(name)
            for name in ("seller_id", "customer_id")
        ),
        coalesce(occurred_date, to_date("header.created_at")).alias("occurred_date"),
        amount(
            when(orphan_type == UNINVOICED_ORDER, col("order_value")).otherwise(
                col("value")
            )
        ).alias("amount_hint"),
        details.alias("details_json"),
    ).agg(F.sum(coalesce("copies", lit(1))).alias("copies"))
    should_deduplicate = col("orphan_type").isin(UNINVOICED_ORDER, UNTAXED_INVOICE)
    return expand_by_count(
        orphan_counts.withColumn(
            "copies", when(should_deduplicate, 1).otherwise(col("copies"))
        )
    )


def _find_line_and_tax_orphan_candidates(ledger: Ledger, period: Period) -> DataFrame:
    """Find unbilled order lines, plus unmatched invoice lines and untaxed invoices with their invoice's ``copies``."""
    invoice_key = ["invoice_id", "order_id"]
    orphan_type = col("kind")
    invoices = _get_invoices_in_period(ledger, period)
    tax_flags = union_all(
        [
            invoices.select(*invoice_key),
            _get_taxed_lines(ledger).select(*invoice_key, lit(True).alias("is_taxed")),
        ]
    )
    untaxed = (
        tax_flags.groupBy(*invoice_key)
        .agg(count("is_taxed").alias("taxed"))
        .filter(col("taxed") == 0)
    )
    candidates = union_all(
        [
            _find_unmatched_lines(ledger),
            untaxed.select(*invoice_key, lit(UNTAXED_INVOICE).alias("kind")),
        ]
    )
    return (
        candidates.join(count_duplicates(invoices), invoice_key, "left")
        .filter((orphan_type == UNBILLED_LINE) | col("copies").isNotNull())
        .withColumn(
            "value",
            when(orphan_type == UNTAXED_INVOICE, col("total_invoiced")).otherwise(
                col("value")
            ),
        )
    )


def _find_unmatched_lines(ledger: Ledger) -> DataFrame:
    """Find order lines with no matching invoice line, and invoice lines with no matching order line."""
    line_key = ["order_id", "order_item_id"]
    is_ordered = col("is_ordered")
    order_lines = ledger.table("order_item").select(
        *line_key, "item_id", line_net_amount().alias("value")
    )
    invoice_lines = ledger.table(
        "invoice_item",
        *line_key,
        "item_id",
        "invoice_id",
        "invoice_item_id",
        "net_amount",
    )
    sources = {
        True: order_lines,
        False: invoice_lines.withColumnRenamed("net_amount", "value"),
    }
    lines = union_all(
        df.withColumn("is_ordered", lit(is_order_line))
        for is_order_line, df in sources.items()
    )
    unmatched_keys = (
        lines.groupBy(*line_key)
        .agg((F.min(is_ordered) == F.max(is_ordered)).alias("alone"))
        .filter("alone")
    )
    return join_lookup(lines, unmatched_keys, line_key).withColumns(
        {
            "kind": when(is_ordered, UNBILLED_LINE).otherwise(UNORDERED_LINE),
            "order_item_id": when(is_ordered, col("order_item_id")),
        }
    )


def _aggregate_order_billing(ledger: Ledger, *orders: DataFrame) -> DataFrame:
    """Sum line values and count issued invoices for each order that has lines or invoices, or is in ``orders``."""
    lines = ledger.table("order_item").select(
        "order_id", line_net_amount().alias("value")
    )
    invoices = ledger.issued_invoices("order_id").withColumn("is_invoice", lit(True))
    grouped_by_order = union_all([lines, invoices, *orders]).groupBy("order_id")
    return grouped_by_order.agg(
        F.sum("value").alias("order_value"), count("is_invoice").alias("invoices")
    )


def _get_taxed_lines(ledger: Ledger) -> DataFrame:
    line_key = ("invoice_id", "invoice_item_id")
    return semi_join(
        ledger.table("invoice_item", *line_key, "order_id"),
        ledger.table("tax_calculation", *line_key),
        *line_key,
    )


def _get_orders_in_period(ledger: Ledger, period: Period) -> DataFrame:
    return ledger.table("order_header", during=period).select(
        "order_id",
        "seller_id",
        "customer_id",
        "order_status",
        to_date("created_at").alias("occurred_date"),
    )


def _get_invoices_in_period(ledger: Ledger, period: Period) -> DataFrame:
    """Filter issued invoices to the period by ``created_at``, since ``issue_date`` can be backdated."""
    invoices = ledger.issued_invoices().filter(period.contains("created_at"))
    return invoices.select(
        "invoice_id",
        "order_id",
        "issue_date",
        "total_invoiced",
        to_date("created_at").alias("occurred_date"),
    )


def _get_order_parties(ledger: Ledger) -> DataFrame:
    return ledger.table("order_header", "order_id", "seller_id", "customer_id")


def _with_parties(orphans: DataFrame, ledger: Ledger, how: str) -> DataFrame:
    return orphans.join(_get_order_parties(ledger), "order_id", how)


def _format_orphan_report(
    orphans: DataFrame,
    orphan_type: str,
    amount_column: Column | str,
    detail_column: str,
    *id_columns: str,
) -> DataFrame:
    return orphans.select(
        lit(orphan_type).alias("orphan_type"),
        "order_id",
        *(
            col(name) if name in id_columns else lit(None).cast("string").alias(name)
            for name in _OPTIONAL_IDS
        ),
        "seller_id",
        "customer_id",
        "occurred_date",
        amount(amount_column).alias("amount_hint"),
        to_json_string(detail_column).alias("details_json"),
    )
