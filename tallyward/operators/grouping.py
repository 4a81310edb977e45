"""Aggregate by high-cardinality keys with bounded partition sizes.

Spark sizes partitions by compressed bytes. Keys compress very well, so a default-sized partition would exhaust task
memory with a hash table of millions of keys. The partition count is derived from the row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyward.operators.running import detect_hot_groups

# Spark config key for the target number of rows per aggregation task.
ROWS_PER_TASK = "spark.tallyward.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def repartition_by_key(df: DataFrame, key: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by ``key`` into enough partitions for ``num_rows``. Grouping by ``key`` needs no further shuffle."""
    return df.repartition(
        max(
            _compute_num_partitions(df, num_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *key,
    )


def aggregate_with_skew_handling(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*key).agg(*aggregates)``. Eagerly counts and samples ``df`` first.

    The few hot keys use map-side partial aggregation. All other keys are repartitioned before aggregation.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key).agg(*aggregates)

    num_rows = df.count()
    if _compute_num_partitions(df, num_rows) <= 1:
        return aggregate(df)
    hot = detect_hot_groups(df, *key, size=num_rows)
    if hot is None:
        return aggregate(repartition_by_key(df, key, num_rows))
    return aggregate(repartition_by_key(df.filter(~hot), key, num_rows)).unionByName(
        aggregate(df.filter(hot))
    )


def _compute_num_partitions(df: DataFrame, num_rows: int) -> int:
    return math.ceil(
        num_rows
        / int(df.sparkSession.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )
