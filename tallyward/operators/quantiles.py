"""Exact quantiles and ranks without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. This module instead
counts each value, derives its rank range from a running sum, and selects the target ranks with an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tallyward.functions.money import zero_if_null
from tallyward.operators.running import sum_after, sum_before, with_running_aggregates


def rank_values(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    *extra_aggregates: Column,
    hot: Column | None,
) -> DataFrame:
    """Return one row per key and distinct value, with counts of ``equal``, ``smaller`` and ``greater`` values.

    Nulls keep a row but do not count towards ranks. ``extra_aggregates`` are computed per value, which lets
    the caller aggregate other measures in the same pass as the quantiles.
    """
    counts = df.groupBy(*key_columns, value_column).agg(
        count(value_column).alias("equal"), *extra_aggregates
    )
    ranked = with_running_aggregates(
        counts,
        key_columns,
        [value_column],
        hot=hot,
        smaller=sum_before("equal"),
        greater=sum_after("equal"),
    )
    return ranked.withColumns(
        {name: zero_if_null(name) for name in ("smaller", "greater")}
    )


def quantile(value_column: str, probability: float) -> Column:
    """Aggregate ``rank_values`` output to the linearly interpolated value at position (n - 1) * probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")
    first_position = col("smaller")
    last_position = col("smaller") + col("equal") - 1
    position = (last_position + col("greater")) * float(probability)
    lower, upper = (
        F.max(
            when(
                round_fn(position).between(first_position, last_position),
                col(value_column),
            )
        )
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))
