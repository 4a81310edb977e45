from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm import cgk, decontamination
from tallyward.llm.arrays import UnicodeTokenizer
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_words,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through São Paulo and into the Paraná?"


def edit_distance(item: list, text: list, *, anywhere: bool) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != item_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_closest_passage_matches_reference_edit_distance(item, text):
    edits, start, end = cgk.find_closest_passage(
        np.array(item), np.array(text), 0, len(text)
    )
    assert (
        edits
        == edit_distance(item, text, anywhere=True)
        == edit_distance(item, text[start:end], anywhere=False)
    )


def test_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(1)
    window, unrelated_window = rng.integers(1, 1 << 64, (2, 60), dtype=np.uint64)
    embeddings = cgk.CGKEmbedding(60, 200, 3, rng).embed(
        np.stack([window, np.roll(window, 1), unrelated_window])
    )
    shifted_distance, unrelated_distance = (
        np.median((embeddings[..., 0] != embeddings[..., n]).mean(axis=0))
        for n in (1, 2)
    )
    assert shifted_distance < 0.15 and unrelated_distance > 0.85


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(1)

    def generate_padding() -> list[str]:
        return generate_words(rng, rng.randrange(30))

    items = [generate_words(rng, length) for length in [*range(10, 70), 100, 119, 400]]
    edited_copies = [
        (
            item_id,
            [
                *generate_padding(),
                *apply_random_edits(rng, item, round(len(item) * edit_rate)),
                *generate_padding(),
            ],
        )
        for item_id, item in enumerate(items)
        for edit_rate in (0, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6)
    ]
    docs_df = documents(spark, [" ".join(words) for _, words in edited_copies])
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches_df = decontamination.find_benchmark_matches(
        docs_df, benchmark_df, block_chars=12_000
    )
    distances = [
        (doc_id, item_id, edit_distance(items[item_id], text, anywhere=True))
        for doc_id, (item_id, text) in enumerate(edited_copies)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= len(items[item_id]) // 5
    }
    actual = set(values(matches_df, "doc_id", "item_id", "edits"))
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual) >= cgk.SearchConfig().target_recall * len(expected) > 250


@pytest.mark.parametrize("kept", [slice(3, None), slice(-3)])
def test_matches_truncated_item_without_surrounding_text(kept):
    tokenizer = UnicodeTokenizer(keep_punctuation=False)
    item = generate_words(random.Random(1), 30)
    index = cgk.ItemIndex(
        tokenizer.split([" ".join(item).encode()]), cgk.SearchConfig()
    )
    text = " ".join(item[kept])
    assert list(index.matches(tokenizer.split([text.encode()]))) == [
        (0, 0, 3, 0, len(text))
    ]


def test_locates_passages_regardless_of_case_spacing_and_offset(spark):
    prefix = prose(random.Random(1), 250_000) + " 📚 "
    reformatted = "WHICH river\nflows, through SÃO paulo and — into the “Paraná"
    halves = QUESTION.split(" Paulo ")
    docs_df = with_conflicting_columns(
        documents(spark, [f"{prefix}{reformatted}”.", *halves, None, "", "yes"])
    )
    benchmark_df = table(
        spark,
        [(7, QUESTION), (7, QUESTION), (8, None), (9, ""), (10, "Yes.")],
        ITEMS_SCHEMA,
    )
    report_df = decontamination.build_contamination_report(
        docs_df, with_conflicting_columns(benchmark_df)
    )
    contaminated_row, *clean_rows = report_df.orderBy("doc_id").collect()
    assert list(map(tuple, contaminated_row.passages)) == [
        (len(prefix), len(prefix + reformatted), 7, 0)
    ]
    assert [(row.contaminated, row.n_items, row.passages) for row in clean_rows] == [
        (False, 0, [])
    ] * 5


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    rows = [
        (None, QUESTION),
        (None, "clean"),
        (1, QUESTION),
        (1, QUESTION),
        (1, "fine"),
        (2, None),
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    clean_df = decontamination.drop_contaminated(
        docs_df, table(spark, [(None, QUESTION)], ITEMS_SCHEMA)
    )
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "fine"),
        (2, None),
    ]
    assert (
        decontamination.drop_contaminated(
            docs_df, table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 6
    )
