"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyward.session import configure

# Maximum Bloom filter size in 64-bit words. The bound is independent of the data, so the filter is safe to broadcast.
_FILTER_WORDS = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``.

    Also caps the Arrow batch size unless the session already sets a limit. The operators process about a megabyte of
    text at a time, and several copies of each batch are held in off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a single ``row`` struct so that intermediate columns cannot collide with the caller's."""
    return df.select(struct("*").alias("row"))


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def flag_candidates(
    df: DataFrame, key: Column, lookup_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``key`` may be in the single-column ``lookup_keys``.

    Uses a fixed-size blocked Bloom filter, so wide rows are prefiltered without a shuffle and only flagged rows need
    an exact join. False positives are rare but grow beyond about ten million keys. There are no false negatives.
    """

    def word_index(value: Column | str) -> Column:
        return pmod(xxhash64(value), lit(_FILTER_WORDS))

    def bit_mask(value: Column | str) -> Column:
        first, second, third = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                _extract_six_bits(xxhash64(value), offset),
            )
            for offset in (40, 46, 52)
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    (key_col,) = lookup_keys.columns
    bloom_filter = lookup_keys.groupBy(word_index(key_col).alias("_filter_word")).agg(
        bit_or(bit_mask(key_col)).alias("_filter_bits")
    )
    joined = df.join(
        broadcast(bloom_filter), word_index(key) == col("_filter_word"), "left"
    )
    might_contain = (
        col("_filter_bits").bitwiseAND(bit_mask(key)).eqNullSafe(bit_mask(key))
    )
    return joined.withColumn(flag_col, might_contain).drop(
        "_filter_word", "_filter_bits"
    )


def _extract_six_bits(value: Column, offset: int) -> Column:
    return shiftright(value, offset).bitwiseAND(63).cast("int")


def candidates(df: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup_keys``, plus a few false positives, without shuffling ``df``."""
    return (
        flag_candidates(df, key, lookup_keys, "_is_candidate")
        .filter("_is_candidate")
        .drop("_is_candidate")
    )


def bloom_anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join on ``key``, shuffling only likely matches. ``excluded_keys`` should be distinct and materialized."""
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    flagged = flag_candidates(keyed, col("key"), excluded_keys, "suspect")
    false_positives = flagged.filter("suspect").join(
        excluded_keys.toDF("key"), "key", "left_anti"
    )
    return unpack_rows(flagged.filter(~col("suspect")).unionByName(false_positives))
