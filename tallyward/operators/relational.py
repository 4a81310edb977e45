"""Deduplication, join and union helpers that perform well on skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    sequence,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies this limit in every input task before the shuffle, so a hot key costs ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, sorting by the ``order_by`` columns descending with nulls last."""
    return get_top_n_per_key(
        df, key_columns, [desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that was grouped or deduplicated by the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A side that was just grouped by the join key needs no shuffle, which leaves the hot key in a single task.
    Wrapping its join key in a no-op expression forces that shuffle. Spark still broadcasts the lookup
    instead if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.withColumns({name: greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )


def semi_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Both sides may contain duplicate keys."""
    return join_lookup(df, other.select(*on).distinct(), on, "left_semi")


def lacking(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key is not in ``other`` (anti join). Both sides may contain duplicate keys."""
    return join_lookup(df, other.select(*on).distinct(), on, "left_anti")


def count_duplicates(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_column``.

    Weighting by this count after a join gives the same sums as joining every duplicate, without the fan-out.
    """
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def expand_by_count(
    df: DataFrame, count_column: str = "copies", block: int = 65_536
) -> DataFrame:
    """Invert ``count_duplicates``, exploding at most ``block`` copies at a time to limit array size."""
    blocks = df.withColumn(
        "_left", explode(sequence(count_column, lit(1), lit(-block).cast("bigint")))
    )
    copies = array_repeat(lit(True), least("_left", lit(block)).cast("int"))
    return blocks.withColumn(count_column, explode(copies)).drop(count_column, "_left")
