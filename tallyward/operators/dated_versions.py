"""Deduplicate a date-partitioned table by key with a single shuffle of the full rows.

Deduplicating by key and then repartitioning by date would shuffle every row twice. Instead, rows are shuffled
by date only and deduplicated within each date. That alone would miss keys with versions on several dates, so
those are found first from just the key and date columns, and a tombstone is added for each superseded date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyward.model import TableSpec
from tallyward.operators.grouping import DEFAULT_ROWS_PER_TASK
from tallyward.operators.relational import get_latest_records, union_all
from tallyward.operators.running import detect_hot_groups
from tallyward.scratch import materialize
from tallyward.session import shuffle_partitions

# Approximate maximum rows per slice when a high-volume date is split across tasks.
ROWS_PER_SLICE = 50_000


def deduplicate_and_partition_by_date(
    df: DataFrame, spec: TableSpec, size: int
) -> DataFrame:
    """Return the same rows as ``get_latest_records``, evenly range-partitioned by date.

    ``df`` must include the table's partition column, have no nulls in it or the key, and have at most ``size`` rows.
    """
    key, date_col = spec.key, spec.partition_column
    if (hot := detect_hot_groups(df, *key, size=size)) is not None:
        # Reduce hot keys map-side first, so their versions are never all shuffled to one task.
        df = union_all(
            [
                df.filter(~hot),
                materialize(get_latest_records(df.filter(hot), key, spec.precedence)),
            ]
        )
    flagged = df.withColumn("_is_mark", lit(False))
    if spec.dated_by not in key:
        flagged = union_all(
            [
                flagged,
                _find_superseded_dates(df, spec).withColumn("_is_mark", lit(True)),
            ]
        )
    salted = flagged.withColumn(
        "_slice", pmod(F.hash(*key), lit(size // ROWS_PER_SLICE + 1))
    )
    # Each task sorts its rows here and again on write, so use half the usual partition size.
    num_partitions = 2 * max(
        shuffle_partitions(df.sparkSession), size // DEFAULT_ROWS_PER_TASK
    )
    partitioned = salted.repartitionByRange(num_partitions, date_col, "_slice")
    deduplicated = get_latest_records(
        partitioned, [date_col, *key, "_slice"], ["_is_mark", *spec.precedence]
    )
    return deduplicated.filter(~col("_is_mark")).select(*df.columns)


def _find_superseded_dates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the (key, date) pairs for which the key's latest record is on a different date."""
    key, day = list(spec.key), spec.partition_column
    window = Window.partitionBy(*key)
    dates = df.select(
        *key,
        day,
        F.min(day).over(window).alias("_first"),
        F.max(day).over(window).alias("_last"),
    )
    if spec.version == spec.dated_by:
        return materialize(dates.filter(col(day) < col("_last")).select(*key, day))
    multi_date_keys = materialize(
        dates.filter(col("_first") < col("_last")).select(*key, day)
    )
    latest_records = get_latest_records(
        df.join(multi_date_keys, key, "left_semi"), key, spec.precedence
    )
    return materialize(multi_date_keys.join(latest_records, [*key, day], "left_anti"))
