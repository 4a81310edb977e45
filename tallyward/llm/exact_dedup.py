"""Exact deduplication by progressive candidate filtering, using only Spark built-in functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Rows are
grouped by length, groups of two or more are split by a prefix hash, and only texts that still share a group are
hashed in full. Only keys are shuffled to find the groups. Group sizes are computed by aggregation and joined back
in a form that lets Spark split skewed partitions, so a duplicate group can be arbitrarily large.

A null text is treated as an empty string, and a null ``doc_id`` sorts last. Among rows with the same id and text,
exactly one is kept. Empty input produces an empty result, and other columns do not affect deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyward.llm.frames import flag_candidates, unpack_rows, sanitize_text
from tallyward.operators.relational import (
    count_duplicates,
    get_top_n_per_key,
    join_lookup,
)
from tallyward.scratch import materialize

PREFIX_CHARS = 64


def normalize_whitespace(text: Column | str = "text") -> Column:
    # The pattern skips single spaces to avoid a no-op replacement between every pair of words.
    return regexp_replace(sanitize_text(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_duplicate_groups(
    docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS, **extra_columns: Column
) -> DataFrame:
    """Return one row per row of ``docs_df``: doc_id, keep_id, group_size, kept, and any ``extra_columns``.

    ``keep_id`` is the minimum id in the duplicate group. ``extra_columns`` are evaluated against ``docs_df``
    during the scan, which saves the caller a join.
    """
    row = struct(
        "doc_id", *(column.alias(name) for name, column in extra_columns.items())
    )
    hashed_df = _with_digests(docs_df, row, prefix_chars)
    sort_key = struct(
        col("row.doc_id").isNull(), col("row.doc_id"), monotonically_increasing_id()
    )
    hashed_df = materialize(hashed_df.withColumn("rank", sort_key))
    candidates_df = hashed_df.filter(col("digest").isNotNull())
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("rank").alias("least"), count("*").alias("group_size")
    )
    unique_df = hashed_df.filter(col("digest").isNull()).withColumns(
        {"least": col("rank"), "group_size": lit(1)}
    )
    return (
        join_lookup(candidates_df, groups_df, "digest")
        .unionByName(unique_df)
        .select(
            "row.doc_id",
            col("least.doc_id").alias("keep_id"),
            "group_size",
            (col("rank") == col("least")).alias("kept"),
            *(col("row")[name].alias(name) for name in extra_columns),
        )
    )


def drop_exact_duplicates(
    docs_df: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate ``docs_df`` by text, preserving all columns. Only candidate duplicates are shuffled."""
    hashed_df = _with_digests(docs_df, struct("*"), prefix_chars)
    order_by = [asc_nulls_last("row.doc_id"), asc_nulls_last("row.text")]
    deduplicated_df = get_top_n_per_key(
        hashed_df.filter("survives"), ["digest"], order_by, 1, "position"
    )
    return unpack_rows(
        hashed_df.filter(~col("survives"))
        .select("row")
        .union(deduplicated_df.select("row"))
    )


def _with_digests(docs_df: DataFrame, row: Column, prefix_chars: int) -> DataFrame:
    """Return ``row``, a ``survives`` flag marking candidate duplicates, and the text ``digest`` for candidates only."""
    texts_df = docs_df.select(row.alias("row"), normalize_whitespace().alias("text"))
    prefix = left("text", lit(prefix_chars))
    keyed_df = texts_df.withColumn("length", octet_length("text")).withColumn(
        "group", xxhash64("length", prefix)
    )
    candidate_groups_df = _find_candidate_groups(
        materialize(keyed_df.select("length", "group"))
    )
    flagged_df = flag_candidates(
        keyed_df, col("group"), candidate_groups_df, "survives"
    )
    return flagged_df.select(
        "row",
        "survives",
        when(col("survives"), unhex(sha2("text", 256))).alias("digest"),
    )


def _find_candidate_groups(keys_df: DataFrame) -> DataFrame:
    """Return the (length, prefix) hashes that occur more than once, first filtering to rows that share a ``length``."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            count_duplicates(df.select(key)).filter(col("copies") > 1).select(key)
        )

    return find_duplicate_keys(
        keys_df.join(find_duplicate_keys(keys_df, "length"), "length", "left_semi"),
        "group",
    )
