"""Skew-tolerant running aggregates over ordered groups.

A window processes each group in a single task. That works for a typical order or item, but not for a hot key
that holds a third of the table. ``with_running_aggregates`` uses a plain window for regular groups. It
range-partitions hot groups into evenly sized blocks, applies the window within each block, and combines the
result with the carryover from the group's other blocks. Totals, ranks, lag/lead and as-of joins build on it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyward.scratch import materialize
from tallyward.session import shuffle_partitions

# Session config key for the row count up to which a group is always processed in a single task.
HOT_GROUP_ROWS = "spark.tallyward.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_GROUP = 200

# Blocks are hash-partitioned across window tasks, so several small blocks per task balance better than one.
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows strictly before or after the current row. Null if there are none."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark computes a growing frame in one pass but not a shrinking one, so reverse the sort to look ahead.
        sort_order = [
            desc(name) if self.looks_ahead else asc(name) for name in order_by
        ]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows.

    For a struct that starts with the ordering columns, this is the previous non-null value.
    """
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over following rows.

    For a struct that starts with the ordering columns, this is the next non-null value.
    """
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def detect_hot_groups(
    df: DataFrame, *key_columns: str, size: int | None = None
) -> Column | None:
    """Return a predicate matching the groups too large for one task, or None if there are none.

    A hot group exceeds both the configured threshold and the average partition size, so there are fewer hot
    groups than tasks. Without key columns, all rows form one group. This triggers a job that reads only the key
    columns, so pass the source table rather than a derived DataFrame. Group sizes are estimated, which affects
    the query plan but never the result. ``size`` is the total row count, if already known.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
    size = df.count() if size is None else size
    if size <= threshold:
        return None
    if not key_columns:
        return lit(True)
    threshold = max(threshold, size / shuffle_partitions(spark))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    key_hash = xxhash64(*key_columns)
    sample_counts = (
        df.select(key_hash.alias("group"))
        .sample(fraction=fraction, seed=0)
        .groupBy("group")
        .count()
    )
    hot_hashes = [
        row.group
        for row in sample_counts.filter(col("count") > threshold * fraction).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def with_running_aggregates(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *,
    hot: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by ``key_columns`` and sorted by ``order_by`` ascending.

    ``hot`` is the predicate from ``detect_hot_groups`` for all or part of the key. Rows that tie on the key and
    ordering columns stay in one block, so pre-aggregate them if there are many.
    """
    window_columns = {
        name: agg.over(agg.value, key_columns, order_by)
        for name, agg in aggregates.items()
    }
    if hot is None:
        return df.withColumns(window_columns)
    return (
        df.filter(~hot)
        .withColumns(window_columns)
        .unionByName(
            _compute_running_in_blocks(
                df.filter(hot), key_columns, order_by, aggregates
            )
        )
    )


def _compute_running_in_blocks(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them stable across multiple reads.
    partitioned = df.repartitionByRange(
        _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession), *key_columns, *order_by
    )
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    blocks = blocks.withColumn(
        "_group", struct(*key_columns) if key_columns else lit(0)
    )
    block_aggregates = {
        name: agg.over(agg.value, ["_block", *key_columns], order_by)
        for name, agg in aggregates.items()
    }
    combined_aggregates = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        blocks.withColumns(block_aggregates)
        # Safe to broadcast: the carryover has at most two rows per block, regardless of input size.
        .join(
            broadcast(_compute_block_carryover(blocks, aggregates)),
            ["_block", "_group"],
            "left",
        )
        .withColumns(combined_aggregates)
        .select(*df.columns, *aggregates)
    )


def _compute_block_carryover(
    blocks: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the carryover into each block's first and last group, the only groups that can span blocks."""
    boundaries = blocks.groupBy("_block").agg(
        F.min("_group").alias("_first"), F.max("_group").alias("_last")
    )
    subtotals = (
        blocks.join(broadcast(boundaries), "_block")
        .filter((col("_group") == col("_first")) | (col("_group") == col("_last")))
        .groupBy("_block", "_group")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    carryover_columns = {
        f"_carried_{name}": agg.over(name, ["_group"], ["_block"])
        for name, agg in aggregates.items()
    }
    return subtotals.withColumns(carryover_columns).drop(*aggregates)
