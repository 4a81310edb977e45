"""Seller risk metrics: the frequency, duration and amount of billing discrepancies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyward.functions.dates import Period, month_index, month_start
from tallyward.functions.money import CENT, zero_if_null, safe_divide, total
from tallyward.operators.alert_documents import OPEN_STATUSES
from tallyward.operators.quantiles import rank_values
from tallyward.operators.reconciliation import gap_aggregates, reconcile
from tallyward.operators.relational import count_duplicates, join_lookup
from tallyward.operators.running import detect_hot_groups
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

# Dashboard risk labels, and the minimum discrepancy rates for the high and medium buckets.
HIGH_RISK = "Alta"
MEDIUM_RISK = "Média"
LOW_RISK = "Baixa"
HIGH_RISK_RATE, MEDIUM_RISK_RATE = 0.20, 0.10


def compute_seller_risk(
    reconciled: DataFrame,
    high_threshold: float = HIGH_RISK_RATE,
    medium_threshold: float = MEDIUM_RISK_RATE,
) -> DataFrame:
    """Compute the discrepancy rate and risk bucket per month and seller from ``order_recon`` output."""
    rate = safe_divide("discrepant_orders", "orders")
    bucket = (
        when(rate >= high_threshold, HIGH_RISK)
        .when(rate >= medium_threshold, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )
    monthly = reconciled.groupBy(
        month_start("order_date").alias("month"), "seller_id"
    ).agg(*gap_aggregates())
    return monthly.withColumns(
        {
            "discrepant_rate": rate,
            "avg_abs_diff_per_order": safe_divide("sum_abs_diff", "orders"),
            "risk_bucket": bucket,
        }
    )


def summarize_seller_risk(seller_risk: DataFrame) -> DataFrame:
    """Aggregate ``compute_seller_risk`` output by month, with counts of high- and medium-risk sellers."""
    return seller_risk.groupBy("month").agg(
        F.sum("orders").alias("orders"),
        F.sum("discrepant_orders").alias("discrepant_orders"),
        total("sum_abs_diff").alias("sum_abs_diff"),
        count("seller_id").alias("sellers"),
        count_if(col("risk_bucket") == HIGH_RISK).alias("high_risk_sellers"),
        count_if(col("risk_bucket") == MEDIUM_RISK).alias("medium_risk_sellers"),
    )


def find_risk_streaks(seller_risk: DataFrame, min_months: int) -> DataFrame:
    """Find consecutive high-risk months in ``compute_seller_risk`` output. A month without orders ends a streak."""
    # Each seller has one row per month, so window partition size is bounded by the number of months.
    row_number = F.row_number().over(Window.partitionBy("seller_id").orderBy("month"))
    return (
        seller_risk.filter(col("risk_bucket") == HIGH_RISK)
        .withColumn("streak", month_index("month") - row_number)
        .groupBy("seller_id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("orders").alias("orders"),
            F.sum("discrepant_orders").alias("discrepant_orders"),
            total("sum_abs_diff").alias("sum_abs_diff"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def build_scorecard(
    ledger: Ledger, alerts: DataFrame, period: Period, tolerance: Decimal = CENT
) -> DataFrame:
    """Summarize discrepancies, missing invoices, reversals and open alerts per seller, ranked by ``sum_abs_diff``."""
    orders = ledger.table(
        "order_header", "seller_id", "order_id", during=period
    ).distinct()
    open_alerts = alerts.filter(col("status").isin(*OPEN_STATUSES)).select("order_id")
    reconciled = reconcile(orders, ledger, tolerance, reversals=True)
    seller_metrics = materialize(
        join_lookup(
            reconciled, count_duplicates(open_alerts, "open_alerts"), "order_id", "left"
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("orders"),
            F.sum("is_discrepant").alias("discrepant_orders"),
            count_if(~col("is_invoiced")).alias("uninvoiced_orders"),
            count("total_reversed").alias("reversed_orders"),
            total("abs_diff").alias("sum_abs_diff"),
            zero_if_null(F.sum("open_alerts")).alias("open_alerts"),
        )
    )
    ranks = rank_values(
        seller_metrics, [], "sum_abs_diff", hot=detect_hot_groups(seller_metrics)
    )
    ranks = ranks.select("sum_abs_diff", (col("greater") + 1).alias("risk_rank"))
    return join_lookup(seller_metrics, ranks, "sum_abs_diff").select(
        *seller_metrics.columns, "risk_rank"
    )
