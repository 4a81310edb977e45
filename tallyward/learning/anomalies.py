"""Unsupervised invoice anomaly detection by peer group comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
)

from tallyward.functions.dates import hours_between
from tallyward.functions.money import zero_if_null, safe_divide
from tallyward.operators.relational import join_lookup
from tallyward.operators.tax_audit import get_lines_with_tax
from tallyward.scratch import materialize
from tallyward.session import run_concurrently
from tallyward.sources.ledger import Ledger

# Minimum standard deviation per measure. Without this floor, a peer group with near-zero variance would
# give negligible differences huge scores. Prices, amounts and delays are on a logarithmic scale.
_LINE_MEASURES = {"price": 0.25, "tax_rate": 0.02}
_INVOICE_MEASURES = {"amount": 0.25, "delay": 0.5}

_QUARTILES = [0.25, 0.5, 0.75]
_QUARTILE_ACCURACY = 1000

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def score_invoice_anomalies(ledger: Ledger, prior_weight: float) -> DataFrame:
    """Compute an anomaly score for each issued invoice and identify the top contributing measure.

    The invoice total and order-to-invoice delay are compared with the same seller's invoices. Each line's unit
    price and tax rate are compared within its category, keeping the maximum scores per invoice. Each score is
    an absolute robust z-score, and ``anomaly_score`` is their Euclidean norm.
    """
    ledger = ledger.current()
    lines = _compute_line_measures(ledger)
    invoices = _compute_invoice_measures(ledger)
    lines, invoices = run_concurrently(
        lines.sparkSession, materialize, [lines, invoices]
    )
    max_line_scores = (
        _compute_robust_z_scores(lines, "category_id", _LINE_MEASURES, prior_weight)
        .groupBy("invoice_id")
        .agg(*(F.max(name).alias(name) for name in _LINE_MEASURES))
    )
    invoice_scores = _compute_robust_z_scores(
        invoices, "seller_party_id", _INVOICE_MEASURES, prior_weight
    )
    scores = {
        name: zero_if_null(name) for name in (*_INVOICE_MEASURES, *_LINE_MEASURES)
    }
    factors = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    return invoice_scores.join(max_line_scores, "invoice_id", "left").select(
        "invoice_id",
        "seller_party_id",
        "issue_date",
        "total_invoiced",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        sqrt(sum(score * score for score in scores.values())).alias("anomaly_score"),
        greatest(*factors)["name"].alias("main_factor"),
    )


def _compute_line_measures(ledger: Ledger) -> DataFrame:
    lines = get_lines_with_tax(ledger, "item_id", "quantity", "net_amount")
    return join_lookup(
        lines, ledger.table("item", "item_id", "category_id"), "item_id", "left"
    ).select(
        "invoice_id",
        "category_id",
        asinh(safe_divide("net_amount", "quantity")).alias("price"),
        safe_divide(zero_if_null("tax_amount"), "net_amount").alias("tax_rate"),
    )


def _compute_invoice_measures(ledger: Ledger) -> DataFrame:
    orders = ledger.table("order_header", "order_id", "created_at").toDF(
        "order_id", "ordered_at"
    )
    return join_lookup(ledger.issued_invoices(), orders, "order_id", "left").select(
        "invoice_id",
        "seller_party_id",
        "issue_date",
        "total_invoiced",
        asinh("total_invoiced").alias("amount"),
        asinh(hours_between("ordered_at", "created_at")).alias("delay"),
    )


def _compute_robust_z_scores(
    df: DataFrame, group_key: str, measures: Mapping[str, float], prior_weight: float
) -> DataFrame:
    """Replace each measure with its absolute robust z-score within its peer group.

    Quartiles of small groups are unreliable, so group quartiles are shrunk toward the global quartiles, which
    are weighted as ``prior_weight`` additional observations.
    """
    quartiles = struct(
        *(
            percentile_approx(name, _QUARTILES, _QUARTILE_ACCURACY).alias(name)
            for name in measures
        )
    )
    counts = struct(*(count(name).alias(name) for name in measures))
    with_stats = join_lookup(
        df,
        df.groupBy(group_key).agg(quartiles.alias("own"), counts.alias("peers")),
        group_key,
        "left",
    )
    with_stats = with_stats.withColumn("overall", df.agg(quartiles).scalar())

    def smooth_quartile(name: str, index: int) -> Column:
        group_quartile = col(f"own.{name}")[index]
        global_quartile = col(f"overall.{name}")[index]
        group_size = col(f"peers.{name}")
        return global_quartile + zero_if_null(
            (group_quartile - global_quartile)
            * safe_divide(group_size, group_size + prior_weight)
        )

    def compute_z_score(name: str, min_stddev: float) -> Column:
        q1, median, q3 = (
            smooth_quartile(name, index) for index in range(len(_QUARTILES))
        )
        return F.abs(col(name) - median) / greatest(
            (q3 - q1) / _IQR_PER_SIGMA, lit(min_stddev)
        )

    return with_stats.withColumns(
        {
            name: compute_z_score(name, min_stddev)
            for name, min_stddev in measures.items()
        }
    ).select(*df.columns)
