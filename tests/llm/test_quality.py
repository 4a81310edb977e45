from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyward.llm import quality
from tallyward.llm.quality import FactorisationMachine
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.3, (30, 5))
    indices = rng.permutation(30)[:12]
    weights = rng.random(12)
    terms = parameters[indices] * weights[:, None]
    logit = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    assert FactorisationMachine(parameters).probability(
        indices, weights
    ) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_learns_nonlinear_interaction_between_structure_and_metadata(spark):
    """Labels follow an XOR pattern: symbol-heavy text is positive only for code, and plain text only for prose."""
    rng = random.Random(1)
    cases = [
        (rng.choice(["code", "prose"]), rng.choice([junk, prose])) for _ in range(900)
    ]
    docs = table(
        spark,
        [
            (n, generate_text(rng, 60), None, source)
            for n, (source, generate_text) in enumerate(cases)
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = [
        int((source == "code") == (generate_text is junk))
        for source, generate_text in cases
    ]
    model = quality.train_quality_model(
        docs,
        table(spark, list(enumerate(labels))[:700], LABELS_SCHEMA),
        [col("source")],
    )
    held_out = values(
        quality.score_quality(docs.filter("doc_id >= 700"), model), "doc_id", "score"
    )
    assert (
        np.mean([(score > 0.5) == labels[doc_id] for doc_id, score in held_out]) >= 0.97
    )


def test_scores_full_text_and_handles_null_empty_and_duplicate_texts(spark):
    rng = random.Random(2)
    texts = [
        (prose if n % 4 else junk)(rng, rng.randrange(20, 400)) for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(400)),
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 0),
    ]
    model = quality.train_quality_model(
        with_conflicting_columns(documents(spark, texts)),
        table(spark, labels, LABELS_SCHEMA),
    )
    edge_cases = [
        prose(rng, 200_000),
        prose(rng, 2000) + " spam" * 200_000,
        None,
        "",
        texts[1],
        texts[1],
    ]
    scored = quality.score_quality(
        with_conflicting_columns(documents(spark, edge_cases)), model
    )
    clean, spam, null, empty, original, duplicate = (
        score for _, score in values(scored, "doc_id", "score")
    )
    assert (
        clean > 0.7 and spam < 0.3 and 0 <= null == empty <= 1 and original == duplicate
    )


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        FactorisationMachine, "fit", lambda examples, targets: len(examples)
    )
    docs = documents(spark, ["text"] * 50)
    labels = table(spark, [(n, 1) for n in range(99)], LABELS_SCHEMA)
    assert (
        quality.train_quality_model(
            docs.union(docs), labels, max_training_rows=10
        ).machine
        == 10
    )


def test_model_trained_without_labels_returns_neutral_scores(spark):
    docs = documents(spark, ["text", None])
    model = quality.train_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    assert values(quality.score_quality(docs, model), "score") == [0.5] * 2
