"""Tests for language identification, using synthetic languages built from a few syllables each."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyward.llm import language
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "sch ung ei ver ö ke",
    "south": "ci ón la ñe que ro",
    "east": "ж ко ли да не ую",
}


def generate_sentence(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_sentence(rng, lang, 200), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    rows += [(1, None, "north"), (2, "unlabelled", None)]
    return language.train_language_model(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    )


def predict_languages(spark, model, *texts: str | None, **options) -> list:
    docs_df = with_conflicting_columns(documents(spark, texts))
    return (
        language.identify_languages(docs_df, model, **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("penalty", [0, 7, 60, 5000])
def test_path_scores_match_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    offsets = np.cumsum([0, 0, 1, 127, 900, 0, 3, 300, 0])
    scores = rng.integers(-20, 0, (offsets[-1], 4))
    labels = language.viterbi_decode(scores, offsets, penalty)
    for doc_slice in map(slice, offsets[:-1], offsets[1:]):
        best_scores = np.zeros(4, int)
        for word_scores in scores[doc_slice]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        emission_score = np.take_along_axis(
            scores[doc_slice], labels[doc_slice, None], axis=1
        ).sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(labels[doc_slice]))
            == best_scores.max()
        )


def test_segments_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    lengths = (("north", 20), ("south", 70), ("east", 1), ("north", 15))
    segments = [
        (lang, generate_sentence(rng, lang, num_words)) for lang, num_words in lengths
    ]
    text = "📚 " + ". ".join(segment for _, segment in segments)
    _, row = predict_languages(spark, model, "la", text)
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    south_letters, total_letters = (
        sum(map(str.isalpha, string)) for string in (segments[1][1], text)
    )
    assert row.lang_pred == "south" and row.score == pytest.approx(
        south_letters / total_letters
    )


def test_high_switch_penalty_splits_only_on_script_change(spark, model):
    [row] = predict_languages(
        spark, model, "schung quero verei schke коли", switch_penalty=10_000
    )
    assert [span.lang for span in row.spans] == ["north", "east"]


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    [row] = predict_languages(
        spark,
        model,
        f"{generate_sentence(rng, 'north', 100_000)} {generate_sentence(rng, 'south', 200_000)}",
    )
    assert row.lang_pred == "south" and len(row.spans) == 2


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letter_rows, unseen_script_row = predict_languages(
        spark, model, None, "", "12 ?! ²", "\u0301", "漢字"
    )
    assert [(row.lang_pred, row.score, row.spans) for row in no_letter_rows] == [
        ("und", 0, [])
    ] * 4
    assert (
        unseen_script_row.lang_pred in SYLLABLES and 0 < unseen_script_row.score < 0.6
    )


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs_df = documents(spark, ["text", "text"])
    assert (
        values(
            language.identify_languages(
                docs_df, language.train_language_model(docs_df)
            ),
            "lang_pred",
        )
        == ["und"] * 2
    )
