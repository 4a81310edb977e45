"""Row-level tax validation and tax reporting by seller and jurisdiction."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    max_by,
    substring_index,
    to_date,
    trim,
    when,
    xxhash64,
)

from tallyward.functions.dates import ALL_TIME, Period, month_index, month_start
from tallyward.functions.money import (
    CENT,
    amount,
    zero_if_null,
    prorate,
    round_to_cents,
    total,
)
from tallyward.functions.text import ascii_upper
from tallyward.model import REVERSAL_STATUSES, UNKNOWN
from tallyward.operators.relational import count_duplicates, semi_join, join_lookup
from tallyward.operators.running import (
    detect_hot_groups,
    sum_before,
    with_running_aggregates,
)
from tallyward.operators.tax_rates import INVOICE_KEY, LINE_KEY, known
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

# Tax types with a dedicated column in seller statements.
STATEMENT_TAX_TYPES = ("ICMS", "IPI", "PIS", "COFINS", "ISS")

# 2**14 registers give a standard error of 0.8%, in a sketch of about 8 KB.
_SKETCH_BITS = 14


def find_tax_calculation_errors(
    taxes: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return tax rows whose rate is outside [0, 1] or whose amount is not within ``tolerance`` of base * rate."""
    expected_amount = round_to_cents(col("taxable_base") * col("tax_rate"))
    amount_diff = amount(col("tax_amount") - expected_amount)
    finding = when(~col("tax_rate").between(0, 1), "RATE_OUT_OF_RANGE").when(
        F.abs(amount_diff) > tolerance, "AMOUNT_DIFFERS"
    )
    return (
        taxes.select(*LINE_KEY, "tax_type", "taxable_base", "tax_rate", "tax_amount")
        .withColumns(
            {"expected_amount": expected_amount, "gap": amount_diff, "finding": finding}
        )
        .filter(col("finding").isNotNull())
    )


def get_lines_with_tax(ledger: Ledger, *columns: str) -> DataFrame:
    """Return each current invoice line with its total ``tax_amount``, which is null if it has no tax rows."""
    taxes = ledger.current().table("tax_calculation", *LINE_KEY, "tax_amount")
    line_taxes = taxes.groupBy(*LINE_KEY).agg(F.sum("tax_amount").alias("tax_amount"))
    return (
        ledger.current()
        .table("invoice_item", *LINE_KEY, *columns)
        .join(line_taxes, list(LINE_KEY), "left")
    )


def find_invoice_arithmetic_errors(
    ledger: Ledger, tolerance: Decimal = CENT
) -> DataFrame:
    """Return issued invoices whose total differs from the summed line gross, or whose gross is not net plus tax."""
    line_totals = (
        get_lines_with_tax(ledger, "net_amount", "gross_amount")
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("net_amount").alias("lines_net"),
            F.sum("gross_amount").alias("lines_gross"),
            F.sum("tax_amount").alias("tax_total"),
        )
    )
    invoices = ledger.current().issued_invoices("invoice_id", "total_invoiced")
    net = zero_if_null("lines_net")
    gross = zero_if_null("lines_gross")
    tax = zero_if_null("tax_total")
    reconciled = invoices.join(line_totals, "invoice_id", "left").withColumns(
        {
            "line_count": zero_if_null("line_count"),
            "lines_net": amount(net),
            "lines_gross": amount(gross),
            "tax_total": amount(tax),
            "header_gap": amount(col("total_invoiced") - gross),
            "tax_gap": amount(gross - net - tax),
        }
    )
    return reconciled.filter(
        (F.abs("header_gap") > tolerance) | (F.abs("tax_gap") > tolerance)
    )


def _get_issued_lines(ledger: Ledger, during: Period = ALL_TIME) -> DataFrame:
    invoices = ledger.current().issued_invoices(
        *INVOICE_KEY, "seller_party_id", "issue_date", during=during
    )
    lines = ledger.current().table("invoice_item", *LINE_KEY, "order_id", "item_id")
    return join_lookup(lines, invoices, INVOICE_KEY).withColumn(
        "month", month_start("issue_date")
    )


def find_tax_rate_outliers(ledger: Ledger) -> DataFrame:
    """Return tax rows whose rate differs from the strict majority rate for their category, tax type and month."""
    group_keys = ["tax_type", "category_id", "month"]
    lines = join_lookup(
        _get_issued_lines(ledger),
        ledger.current().table("item", "item_id", "category_id"),
        "item_id",
    )
    taxes = ledger.current().table(
        "tax_calculation", *LINE_KEY, "tax_type", "tax_rate", "taxable_base"
    )
    tax_rows = materialize(
        join_lookup(taxes, lines.select(*LINE_KEY, "category_id", "month"), LINE_KEY)
    )
    majority_rates = (
        count_duplicates(tax_rows.select(*group_keys, "tax_rate"), "votes")
        .groupBy(*group_keys)
        .agg(
            max_by("tax_rate", "votes").alias("usual_rate"),
            (F.max("votes") * 2 > F.sum("votes")).alias("wins"),
        )
        .filter("wins")
    )
    tax_exposure = round_to_cents(
        (col("usual_rate") - col("tax_rate")) * col("taxable_base")
    )
    return (
        join_lookup(tax_rows, majority_rates, group_keys)
        .filter(col("tax_rate") != col("usual_rate"))
        .select(
            *LINE_KEY,
            *group_keys,
            "tax_rate",
            "usual_rate",
            tax_exposure.alias("tax_at_stake"),
        )
    )


def build_seller_statements(
    ledger: Ledger, issue_period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate invoiced tax by seller, month and jurisdiction, with a column per tax type."""
    taxes = ledger.current().table(
        "tax_calculation", *LINE_KEY, "tax_type", "tax_amount", "jurisdiction"
    )
    lines = _get_issued_lines(ledger, issue_period).select(
        *LINE_KEY, "seller_party_id", "month"
    )

    def sum_tax_if(condition: Column) -> Column:
        return total(when(condition, col("tax_amount")))

    return (
        join_lookup(taxes, lines, LINE_KEY)
        .groupBy("seller_party_id", "month", known("jurisdiction"))
        .agg(
            count_distinct("invoice_id").alias("invoices"),
            *(
                sum_tax_if(col("tax_type") == tax_type).alias(tax_type.lower())
                for tax_type in STATEMENT_TAX_TYPES
            ),
            sum_tax_if(~col("tax_type").isin(*STATEMENT_TAX_TYPES)).alias("other_tax"),
            total("tax_amount").alias("total_tax"),
        )
    )


def estimate_active_buyers(ledger: Ledger, months: int = 12) -> DataFrame:
    """Estimate the distinct buyers and invoices taxed in each jurisdiction over the trailing ``months``.

    Each month is pre-aggregated into HyperLogLog sketches, so the window merges sketches instead of rows.
    """
    invoices = ledger.issued_invoices("invoice_id", "buyer_party_id", "issue_date")
    invoices = invoices.select(
        "invoice_id", "buyer_party_id", month_start("issue_date").alias("month")
    )
    taxes = ledger.table("tax_calculation", "invoice_id", "jurisdiction").select(
        "invoice_id", known("jurisdiction")
    )
    # Hash the IDs first because sketches ignore empty strings.
    hashed_ids = {
        f"buyers_{months}m": xxhash64("buyer_party_id"),
        f"invoices_{months}m": xxhash64("invoice_id"),
    }
    sketches = (
        join_lookup(taxes.distinct(), invoices.distinct(), "invoice_id")
        .groupBy("jurisdiction", "month")
        .agg(
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in hashed_ids.items()
            )
        )
    )
    trailing_window = (
        Window.partitionBy("jurisdiction")
        .orderBy(month_index("month"))
        .rangeBetween(1 - months, 0)
    )
    return sketches.withColumns(
        {
            name: hll_sketch_estimate(hll_union_agg(name).over(trailing_window))
            for name in hashed_ids
        }
    )


def compute_reversal_adjustments(ledger: Ledger) -> DataFrame:
    """Compute the negative tax adjustment for each refund or chargeback, by tax type and jurisdiction.

    An order's tax is prorated by the reversed fraction of its invoiced total. Rounding applies to the cumulative
    amount rather than each reversal, so the adjustments of a fully reversed order offset its tax to the cent.
    """
    ledger = ledger.current()
    payments = ledger.table("payment").filter(
        col("payment_status").isin(*REVERSAL_STATUSES) & (col("paid_amount") > 0)
    )
    reversals = materialize(
        payments.select("order_id", "paid_at", "payment_id", "paid_amount")
    )
    invoices = ledger.issued_invoices("invoice_id", "order_id", "total_invoiced")
    invoices = materialize(semi_join(invoices, reversals, "order_id"))
    order_totals = (
        invoices.groupBy("order_id")
        .agg(F.sum("total_invoiced").alias("total"))
        .filter(col("total") > 0)
    )
    taxes = (
        ledger.table(
            "tax_calculation", "invoice_id", "tax_type", "jurisdiction", "tax_amount"
        )
        .join(invoices, "invoice_id")
        .groupBy("order_id", "tax_type", known("jurisdiction"))
        .agg(F.sum("tax_amount").alias("tax"))
    )
    hot_groups = detect_hot_groups(reversals, "order_id")
    running_totals = with_running_aggregates(
        reversals,
        ["order_id"],
        ["paid_at", "payment_id"],
        hot=hot_groups,
        sum=sum_before("paid_amount"),
    )

    def prorate_tax(reversed_amount: Column) -> Column:
        return prorate(col("tax"), least(reversed_amount, col("total")), col("total"))

    adjustment = prorate_tax(zero_if_null("sum")) - prorate_tax(
        zero_if_null("sum") + col("paid_amount")
    )
    return join_lookup(
        join_lookup(running_totals, order_totals, "order_id"), taxes, "order_id"
    ).select(
        "payment_id",
        "tax_type",
        "jurisdiction",
        "order_id",
        to_date("paid_at").alias("reversal_date"),
        amount(adjustment).alias("tax_adjustment"),
    )


def find_jurisdiction_conflicts(ledger: Ledger) -> DataFrame:
    """Return tax rows of issued invoices whose state is missing or is not the invoice's majority state."""
    ledger, state = ledger.current(), col("state")
    state_code = substring_index(ascii_upper(trim("jurisdiction")), "-", 2)
    taxes = ledger.table(
        "tax_calculation", *LINE_KEY, "tax_type", "jurisdiction", "tax_amount"
    )
    taxes = taxes.withColumn("state", when(~state_code.isin("", UNKNOWN), state_code))
    state_count = when(state.isNotNull(), col("copies"))
    flagged_invoices = (
        count_duplicates(taxes.select("invoice_id", "state"))
        .groupBy("invoice_id")
        .agg(
            when(
                2 * F.max(state_count) > F.sum(state_count), max_by(state, state_count)
            ).alias("invoice_state"),
            ((count("*") > 1) | (count(state) == 0)).alias("is_disputed"),
        )
        .filter("is_disputed")
        .join(ledger.issued_invoices("invoice_id", "order_id"), "invoice_id")
    )
    finding = (
        when(state.isNull(), "NO_JURISDICTION")
        .when(col("invoice_state").isNull(), "NO_MAJORITY")
        .when(state != col("invoice_state"), "OTHER_STATE")
    )
    output_columns = (
        *LINE_KEY,
        "tax_type",
        "order_id",
        "jurisdiction",
        "state",
        "invoice_state",
        "tax_amount",
    )
    return (
        join_lookup(taxes, flagged_invoices, "invoice_id")
        .select(*output_columns, finding.alias("finding"))
        .dropna(subset="finding")
    )
