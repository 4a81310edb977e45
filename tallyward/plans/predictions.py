"""Machine learning jobs for risk scoring, classification, segmentation, forecasting and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import (
    CLASSIFICATION_START_DATE,
    FORECAST_PERIOD,
    ALERT_SCORING_PERIOD,
    ORDER_SCORING_PERIOD,
)
from tallyward.functions.dates import Period
from tallyward.learning import anomalies, forecast, probabilities, segments, titles
from tallyward.operators.alert_documents import get_current_alerts
from tallyward.sources.ledger import open_ledger


def discrepancy_risk_model(
    spark: SparkSession, data_dir: str, *, scoring_period: Period = ORDER_SCORING_PERIOD
) -> DataFrame:
    """Return each order's predicted discrepancy probability and actual outcome."""
    return probabilities.predict_discrepancy_risk(
        open_ledger(spark, data_dir), scoring_period
    )


def sla_breach_model(
    spark: SparkSession, data_dir: str, *, scoring_period: Period = ALERT_SCORING_PERIOD
) -> DataFrame:
    """Return each alert's predicted SLA breach probability and actual outcome."""
    alerts = get_current_alerts(open_ledger(spark, data_dir))
    return probabilities.predict_sla_breach_risk(alerts, scoring_period)


def item_category_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    training_cutoff: date = CLASSIFICATION_START_DATE,
) -> DataFrame:
    """Predict each newer listing's category from its title and flag mismatches with the assigned category."""
    return titles.classify_titles(open_ledger(spark, data_dir), training_cutoff)


def seller_segments(
    spark: SparkSession, data_dir: str, *, num_segments: int = 4
) -> DataFrame:
    """Cluster sellers into compliance segments by size, discrepancy rate and missing invoices."""
    return segments.segment_sellers(open_ledger(spark, data_dir), num_segments)


def tax_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: Period = FORECAST_PERIOD,
    half_life_days: float = 91,
) -> DataFrame:
    """Return the forecast and actual daily tax amounts per tax type."""
    return forecast.forecast_daily_tax(
        open_ledger(spark, data_dir), horizon, half_life_days
    )


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, *, prior_weight: float = 20
) -> DataFrame:
    """Score anomalies in each issued invoice's amounts, taxes and timing relative to its seller and categories."""
    return anomalies.score_invoice_anomalies(open_ledger(spark, data_dir), prior_weight)
