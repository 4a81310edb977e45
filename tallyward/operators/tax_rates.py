"""Effective tax rates and rate changes by category and jurisdiction.

A rate is total tax divided by total net amount for the taxed lines of issued invoices, by issue date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit, when

from tallyward.functions.dates import ALL_TIME, Period, month_index, month_start
from tallyward.functions.money import (
    amount,
    zero_if_negligible,
    zero_if_null,
    safe_divide,
    total,
)
from tallyward.model import UNKNOWN
from tallyward.operators.as_of import AsOfTimeline
from tallyward.operators.categories import find_ancestors
from tallyward.operators.relational import count_duplicates, join_lookup
from tallyward.scratch import materialize
from tallyward.session import run_concurrently
from tallyward.sources.ledger import Ledger

INVOICE_KEY = ("invoice_id", "order_id")
LINE_KEY = ("invoice_id", "invoice_item_id")

# Rate changes that are equal when rounded to this many decimal places rank as ties.
_RANKING_DECIMALS = 12


class NetBasis(StrEnum):
    """Whether a line's net amount is counted once per tax row or once per invoice line.

    A net of 100 with taxes of 18 and 2 gives a rate of 0.10 per tax row, or 0.20 per line.
    """

    TAX_ROW = "tax_row"
    INVOICE_LINE = "invoice_line"

    @property
    def column(self) -> str:
        return "row_net" if self is NetBasis.TAX_ROW else "line_net"


class Baseline(StrEnum):
    """Window for the trailing average: the latest months with sales, or a fixed range of calendar months."""

    ACTIVE_MONTHS = "active_months"
    CALENDAR_MONTHS = "calendar_months"


def taxed_lines(
    ledger: Ledger,
    *,
    during: Period = ALL_TIME,
    carry: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the taxed lines of issued invoices with their month, ``tax_amount`` and ``tax_rows`` count.

    ``carry`` lists extra line columns to select, and ``per`` lists extra tax columns to group by within a line.
    Duplicates in every table are counted without join fan-out: ``copies`` holds each row's multiplicity.
    """
    invoices = _get_invoice_months(ledger, during)
    taxes = (
        ledger.table("tax_calculation", *LINE_KEY, "tax_amount", *per)
        .groupBy(*LINE_KEY, *(known(name) for name in per))
        .agg(F.sum("tax_amount").alias("tax_amount"), count("*").alias("tax_rows"))
    )
    lines = ledger.table("invoice_item", *LINE_KEY, "order_id", "net_amount", *carry)
    if ledger.current_only:
        # After deduplication the lines are unique and partitioned by line key, like the tax aggregates.
        return join_lookup(lines.join(taxes, list(LINE_KEY)), invoices, INVOICE_KEY)
    return join_lookup(join_lookup(lines, invoices, INVOICE_KEY), taxes, LINE_KEY)


def _get_invoice_months(ledger: Ledger, during: Period = ALL_TIME) -> DataFrame:
    invoices = ledger.issued_invoices(*INVOICE_KEY, "issue_date", during=during)
    return count_duplicates(
        invoices.select(*INVOICE_KEY, month_start("issue_date").alias("month"))
    )


def known(column_name: str) -> Column:
    return coalesce(column_name, lit(UNKNOWN)).alias(column_name)


def _join_with_multiplicity(
    lines: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, multiplying ``copies`` by its duplicate counts instead of repeating rows."""
    joined = join_lookup(lines, count_duplicates(lookup, "matches"), join_key, how)
    return joined.withColumn(
        "copies", col("copies") * coalesce("matches", lit(1))
    ).drop("matches")


def _aggregate_lines(lines: DataFrame, *group_keys: Column | str) -> DataFrame:
    multiplicity = col("copies")
    return lines.groupBy(*group_keys).agg(
        F.sum(multiplicity).alias("line_count"),
        total(col("tax_amount") * multiplicity).alias("tax_amount"),
        total(col("net_amount") * multiplicity).alias("line_net"),
        total(col("net_amount") * (multiplicity * col("tax_rows"))).alias("row_net"),
    )


def _aggregate_by_category(
    ledger: Ledger, during: Period = ALL_TIME, how: str = "inner", **group_by: Column
) -> DataFrame:
    """Return ``_aggregate_lines`` totals per current category, pre-aggregating by item to reduce the join input."""
    item_totals = _aggregate_lines(
        taxed_lines(ledger, during=during, carry=["item_id"]).withColumns(group_by),
        "item_id",
        *group_by,
    )
    items = count_duplicates(ledger.table("item", "item_id", "category_id"))
    multiplicity = coalesce("copies", lit(1))
    return (
        item_totals.join(items, "item_id", how)
        .groupBy(known("category_id"), *group_by)
        .agg(
            *(
                F.sum(col(name) * multiplicity).alias(name)
                for name in item_totals.drop("item_id", *group_by).columns
            )
        )
    )


def compute_category_tax_rates(ledger: Ledger, period: Period) -> DataFrame:
    """Compute each current category's effective tax rate over a period, on both net bases."""
    return _aggregate_by_category(ledger, period).select(
        "category_id",
        "tax_amount",
        col("row_net").alias("net_amount"),
        col("line_net").alias("line_net_amount"),
        safe_divide("tax_amount", "row_net").alias("tax_rate"),
        safe_divide("tax_amount", "line_net").alias("line_tax_rate"),
    )


def _aggregate_last_month_and_history(
    ledger: Ledger, as_of: date, history_months: int, basis: NetBasis, how: str
) -> DataFrame:
    """Sum tax and net per category for the last full month (lm) and the preceding months (hist) in one scan."""
    scan_period = Period.full_months_before(as_of, history_months + 1)
    last_month = Period.full_months_before(as_of, 1)
    period_filters = {"lm": col("is_last_month"), "hist": ~col("is_last_month")}
    measures = {"tax": "tax_amount", "net": NetBasis(basis).column}
    return (
        _aggregate_by_category(
            ledger, scan_period, how, is_last_month=last_month.contains("month")
        )
        .groupBy("category_id")
        .agg(
            *(
                F.sum(when(in_period, col(column))).alias(f"{period}_{measure}")
                for period, in_period in period_filters.items()
                for measure, column in measures.items()
            )
        )
    )


def category_tax_anomalies(
    ledger: Ledger,
    as_of: date,
    *,
    history_months: int = 12,
    top: int = 3,
    min_net: Decimal | None = None,
    basis: NetBasis = NetBasis.TAX_ROW,
) -> DataFrame:
    """Return the categories with the largest absolute rate change last month.

    A period without sales is treated as a rate of 0. ``min_net`` excludes categories whose net sales last month
    were too low for a meaningful rate.
    """
    totals = _aggregate_last_month_and_history(
        ledger, as_of, history_months, basis, "inner"
    )
    if min_net is not None:
        totals = totals.filter(col("lm_net") >= min_net)
    category_names = ledger.table("category", "category_id", "category_name")
    category_names = category_names.groupBy("category_id").agg(
        F.min("category_name").alias("category_name")
    )
    last_month_rate = safe_divide("lm_tax", "lm_net")
    historical_rate = safe_divide("hist_tax", "hist_net")
    rate_diff = zero_if_null(last_month_rate) - zero_if_null(historical_rate)
    rate_changes = totals.join(category_names, "category_id", "left").select(
        "category_id",
        "category_name",
        amount("lm_net").alias("lm_net_amount"),
        last_month_rate.alias("lm_tax_rate"),
        historical_rate.alias("hist_tax_rate"),
        rate_diff.alias("diff_rate"),
        safe_divide(rate_diff, historical_rate).alias("pct_change"),
    )
    return rate_changes.orderBy(
        F.round(F.abs("diff_rate"), _RANKING_DECIMALS).desc(), "category_id"
    ).limit(top)


def attribute_rate_change(
    ledger: Ledger, as_of: date, history_months: int = 12
) -> DataFrame:
    """Decompose last month's overall rate change into a rate effect and a sales-mix effect per category."""
    totals = materialize(
        _aggregate_last_month_and_history(
            ledger, as_of, history_months, NetBasis.INVOICE_LINE, "left"
        )
    )
    periods = ("lm", "hist")
    overall_net = {
        period: totals.agg(F.sum(f"{period}_net")).scalar() for period in periods
    }
    rates_and_shares = totals.select(
        "category_id",
        *(
            zero_if_null(safe_divide(f"{period}_tax", f"{period}_net")).alias(
                f"{period}_rate"
            )
            for period in periods
        ),
        *(
            zero_if_null(safe_divide(f"{period}_net", overall_net[period])).alias(
                f"{period}_share"
            )
            for period in periods
        ),
    )
    return rates_and_shares.withColumns(
        {
            "rate_effect": zero_if_negligible(
                col("lm_share") * (col("lm_rate") - col("hist_rate"))
            ),
            "mix_effect": zero_if_negligible(
                (col("lm_share") - col("hist_share")) * col("hist_rate")
            ),
        }
    )


def count_tax_incidents(ledger: Ledger) -> DataFrame:
    """Count tax rows and distinct invoices by month, category name and tax type, merging same-named categories."""
    lines = join_lookup(
        ledger.table("invoice_item", *LINE_KEY, "order_id", "item_id"),
        _get_invoice_months(ledger),
        INVOICE_KEY,
    )
    lines = _join_with_multiplicity(
        lines, ledger.table("item", "item_id", "category_id"), "item_id"
    )
    lines = _join_with_multiplicity(
        lines,
        ledger.table("category", "category_id", "category_name"),
        "category_id",
        "left",
    )
    # The tax table is the largest input, so join it last and only once.
    lines = lines.groupBy(*LINE_KEY, "month", known("category_name")).agg(
        F.sum("copies").alias("copies")
    )
    return (
        join_lookup(
            ledger.table("tax_calculation", *LINE_KEY, "tax_type"), lines, LINE_KEY
        )
        .groupBy("month", "category_name", "tax_type")
        .agg(
            F.sum("copies").alias("incidents"),
            count_distinct("invoice_id").alias("invoices"),
        )
    )


def compute_jurisdiction_drift(
    ledger: Ledger,
    *,
    months: int = 12,
    basis: NetBasis = NetBasis.TAX_ROW,
    baseline: Baseline = Baseline.ACTIVE_MONTHS,
) -> DataFrame:
    """Compare each jurisdiction's monthly rate with its unweighted mean rate over the preceding ``months``."""
    monthly_totals = _aggregate_lines(
        taxed_lines(ledger, per=["jurisdiction"]), "month", "jurisdiction"
    )
    rates = monthly_totals.select(
        "month",
        "jurisdiction",
        safe_divide("tax_amount", NetBasis(basis).column).alias("tax_rate"),
    )
    # Each jurisdiction has one row per month, so the number of months bounds the window partition size.
    window = Window.partitionBy("jurisdiction").orderBy(month_index("month"))
    if Baseline(baseline) is Baseline.ACTIVE_MONTHS:
        trailing_window = window.rowsBetween(-months, -1)
    else:
        trailing_window = window.rangeBetween(-months, -1)
        rates = rates.withColumn("hist_months", count("tax_rate").over(trailing_window))
    return (
        rates.withColumn("hist_tax_rate", avg("tax_rate").over(trailing_window))
        .withColumn(
            "diff_rate", zero_if_negligible(col("tax_rate") - col("hist_tax_rate"))
        )
        .withColumn(
            "pct_change",
            zero_if_negligible(
                safe_divide("diff_rate", zero_if_negligible("hist_tax_rate"))
            ),
        )
    )


def _line_total_columns() -> list[Column]:
    return [
        col("line_count"),
        col("line_net").alias("net_amount"),
        col("tax_amount"),
        safe_divide("tax_amount", "line_net").alias("tax_rate"),
    ]


def compute_rates_by_category_at_sale(ledger: Ledger) -> DataFrame:
    """Compute monthly rates by category, using each item's category as of the time its line was invoiced."""
    lines = taxed_lines(ledger.current(), carry=["item_id", "created_at"]).drop(
        *LINE_KEY, "order_id"
    )
    item_history = ledger.current().table(
        "item_scd", "item_id", "valid_from", "valid_to", "category_id"
    )
    lines, item_history = run_concurrently(
        lines.sparkSession, materialize, [lines, item_history]
    )
    enriched = AsOfTimeline.of(item_history, "item_id", ["category_id"]).with_version(
        lines, "created_at"
    )
    enriched = enriched.withColumn("category_id", col("version.category_id"))
    return _aggregate_lines(enriched, "month", known("category_id")).select(
        "month", "category_id", *_line_total_columns()
    )


def roll_up_category_tax(ledger: Ledger) -> DataFrame:
    """Sum net and tax over each category and its descendants. Lines are pre-aggregated before the rollup."""
    category_totals = _aggregate_by_category(ledger.current())
    rolled_up = (
        join_lookup(find_ancestors(ledger), category_totals, "category_id", "left")
        .groupBy(col("ancestor_id").alias("category_id"))
        .agg(
            count("*").alias("subtree_categories"),
            zero_if_null(F.sum("line_count")).alias("line_count"),
            total("line_net").alias("line_net"),
            total("tax_amount").alias("tax_amount"),
        )
    )
    return rolled_up.select("category_id", "subtree_categories", *_line_total_columns())
