from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, sha2, when

from tallyward.llm import exact_dedup, frames
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)

LONG_TEXT = "word " * 200_000


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a\t\r\n b", "a\vb", " a b", "A b", "a b", None, "", " ", "\n\n"]
    texts += [f"{LONG_TEXT}x", f"{LONG_TEXT}y", f"{LONG_TEXT} x"]
    groups_df = exact_dedup.find_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    keep_ids = [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10, 11, 10]
    expected = [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert values(groups_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_keeps_one_row_per_group_and_ranks_null_ids_last(spark):
    docs_df = table(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")],
        DOCUMENTS_SCHEMA,
    )
    retained_df = exact_dedup.find_duplicate_groups(docs_df).filter("kept")
    assert values(retained_df, "keep_id", "group_size") == [(None, 2), (1, 1), (1, 3)]
    assert values(exact_dedup.drop_exact_duplicates(docs_df), "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
    ]


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    original_sha2 = sha2

    def guarded_sha2(column: str, num_bits: int):
        return when(
            col(column).startswith("ab"), original_sha2(column, num_bits)
        ).otherwise(raise_error("hashed needlessly"))

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    groups_df = exact_dedup.find_duplicate_groups(
        documents(spark, ["abc", "abd", "abc", "xyz", "longer"]), prefix_chars=2
    )
    assert values(groups_df, "keep_id") == [0, 0, 1, 3, 4]


def test_saturated_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "_FILTER_WORDS", 1)
    docs_df = documents(spark, [f"text {min(n, 600) % 400}" for n in range(900)])
    assert values(exact_dedup.drop_exact_duplicates(docs_df), "doc_id") == list(
        range(400)
    )
