from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tallyward.llm.pseudo_likelihood import (
    TrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from tallyward.llm.window_network import NetworkConfig, WindowNetwork
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)

TINY_ARCHITECTURE = NetworkConfig(radius=1, width=3, hidden=4, branching=3)


@pytest.fixture
def network() -> WindowNetwork:
    return WindowNetwork(
        TINY_ARCHITECTURE,
        np.random.default_rng(1).normal(
            size=sum(map(math.prod, TINY_ARCHITECTURE.shapes))
        ),
    )


def test_token_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_probabilities(np.tile([4, 9], (9, 1)), np.arange(9)[::-1])
    ).sum() == pytest.approx(1)


def test_full_vocabulary_is_normalised_across_blocks_in_any_order():
    architecture = NetworkConfig()
    rng = np.random.default_rng(1)
    network = WindowNetwork(
        architecture, rng.normal(size=sum(map(math.prod, architecture.shapes)))
    )
    ids = rng.permutation(architecture.ids)
    neighbours = np.tile([3, 0, 4095, 4096], (architecture.ids, 1))
    batch_log_probs = network.log_probabilities(neighbours, ids)
    assert np.exp(batch_log_probs).sum() == pytest.approx(1)
    assert batch_log_probs[:50] == pytest.approx(
        [network.log_probabilities(neighbours[:1], ids[[n]])[0] for n in range(50)]
    )
    assert network.log_probabilities(neighbours[:0], ids[:0]).size == 0


def test_gradient_matches_finite_differences(network):
    neighbours = np.array([[1, 2], [9, 1], [2, 2], [0, 5]])
    targets = np.array([7, 0, 8, 7])

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_ARCHITECTURE, network.parameters + delta)
            .log_probabilities(neighbours, targets)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(neighbours, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_context_window_excludes_target_token_and_stops_at_document_boundaries():
    neighbours = TINY_ARCHITECTURE.neighbours(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), slice(None)
    )
    assert neighbours.tolist() == [[9, 2], [1, 3], [2, 9], [9, 9]]


def test_untrained_model_uses_exact_corpus_counts_including_out_of_vocabulary_tokens(
    spark,
):
    rng = random.Random(1)
    texts = [generate_words(rng, length) for length in (0, 1, 50, 50, 200_000)]
    texts.append(texts[2])
    counts = Counter(word for text in texts for word in text)
    rows = [*((None, " ".join(text)) for text in texts), (1, None)]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    scores = score_pseudo_likelihood(
        docs,
        train_masked_model(
            docs, TINY_ARCHITECTURE, TrainingConfig(epochs=0), lexicon_tokens=40
        ),
    )
    total = counts.total() + 1
    expected = sorted(
        (len(text), sum(math.log(counts[word] / total) for word in text))
        for text in [*texts, []]
    )
    assert np.array(values(scores, "n_tokens", "log_likelihood")) == pytest.approx(
        np.array(expected), rel=1e-5
    )
    assert values(scores.filter("n_tokens = 0"), "pseudo_perplexity") == [None, None]


def test_trained_model_uses_bidirectional_context_on_held_out_texts(spark):
    """Either outer word of a triple narrows the middle word to four candidates; together they determine it."""
    rng = random.Random(2)

    def generate_triples() -> list[str]:
        pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(50)]
        return [
            word
            for left, right in pairs
            for word in (f"l{left}", f"m{left}{right}", f"r{right}")
        ]

    corpus = documents(spark, [" ".join(generate_triples()) for _ in range(600)])
    architecture = replace(TINY_ARCHITECTURE, width=8, hidden=24, branching=6)
    model = train_masked_model(
        corpus, architecture, TrainingConfig(masked_share=1, batch_tokens=64)
    )
    held_out = generate_triples()
    texts = [held_out, rng.sample(held_out, len(held_out)), ["unseen"]]
    scores = score_pseudo_likelihood(documents(spark, map(" ".join, texts)), model)
    ordered, shuffled, unseen = (
        perplexity for _, perplexity in values(scores, "doc_id", "pseudo_perplexity")
    )
    assert ordered < 1.3 and shuffled > 20 and 20 < unseen < math.inf
