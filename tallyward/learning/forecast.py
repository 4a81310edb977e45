"""Daily tax forecasts, used as a baseline for monitoring actual amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
)

from tallyward.functions.dates import Period
from tallyward.functions.money import amount, zero_if_null
from tallyward.operators.relational import join_lookup
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

# Winsorize daily totals at these quantiles so that a single large order cannot dominate the trend.
_CLIP_QUANTILES = (0.02, 0.98)

# Slopes fitted on short histories are noisy. This ridge penalty halves the slope with eight weeks of data,
# and has less effect as the history grows.
_SLOPE_PENALTY = 56**3 / 12


def forecast_daily_tax(
    ledger: Ledger, horizon: Period, half_life_days: float
) -> DataFrame:
    """Return actual and forecast tax per tax type for each day of the horizon, training on all earlier days.

    Fits a linear trend per tax type with multiplicative day-of-week seasonality. Observation weights decay
    exponentially with a half-life of ``half_life_days``.
    """
    ledger = ledger.current()
    invoices = ledger.issued_invoices(
        "invoice_id", "issue_date", during=Period(end=horizon.end)
    )
    daily_tax = materialize(
        join_lookup(
            ledger.table("tax_calculation", "invoice_id", "tax_type", "tax_amount"),
            invoices,
            "invoice_id",
        )
        .groupBy("tax_type", col("issue_date").alias("day"))
        .agg(F.sum("tax_amount").alias("tax"))
    )
    date_spine = (
        daily_tax.filter(~horizon.contains("day"))
        .groupBy("tax_type")
        .agg(explode(sequence(F.min("day"), lit(horizon.last_day))).alias("day"))
    )

    # From here on there is one row per tax type and day, so window partitions are bounded by the number of days.
    type_window = Window.partitionBy("tax_type")
    weekday_window = Window.partitionBy("tax_type", dayofweek("day"))
    is_training = ~horizon.contains("day")
    day_index = datediff("day", lit(horizon.start))
    observed = when(is_training, col("actual_tax").cast("double"))
    lower_bound, upper_bound = (
        percentile(observed, quantile).over(type_window) for quantile in _CLIP_QUANTILES
    )
    weight = when(is_training, F.pow(lit(2.0), day_index / half_life_days))

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        # Weight only the deviations from the unweighted mean so the result is exact for a constant series.
        unweighted_mean = avg(when(is_training, value)).over(window)
        return unweighted_mean + try_divide(
            covar_pop(value, weight).over(window), avg(weight).over(window)
        )

    offset, level = col("offset"), col("level")
    cross_product_sum = F.sum(weight * offset * (col("clipped") - level)).over(
        type_window
    )
    slope = cross_product_sum / (
        F.sum(weight * offset * offset).over(type_window) + _SLOPE_PENALTY
    )
    seasonality = coalesce(
        try_divide(weighted_mean(col("clipped"), weekday_window), level), lit(1.0)
    )
    return (
        date_spine.join(daily_tax, ["tax_type", "day"], "left")
        .withColumn("actual_tax", amount("tax"))
        .withColumn(
            "clipped",
            when(is_training, least(greatest(observed, lower_bound), upper_bound)),
        )
        .withColumn("level", weighted_mean(col("clipped"), type_window))
        .withColumn("offset", day_index - weighted_mean(day_index, type_window))
        .withColumn(
            "forecast_tax",
            greatest(zero_if_null((level + slope * offset) * seasonality), lit(0.0)),
        )
        .filter(~is_training)
        .select("tax_type", "day", "actual_tax", "forecast_tax")
    )
