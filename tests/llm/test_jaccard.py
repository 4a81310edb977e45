from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tallyward.llm import jaccard, parity_sketch
from tallyward.llm.components import find_connected_components
from tallyward.llm.parity_sketch import ShingleSets, SimilarityConfig
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_words,
    split,
    table,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    cluster_ids = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted(cluster_ids[[i, j]])
            cluster_ids[cluster_ids == max_id] = min_id
    return list(zip(range(len(texts)), map(len, shingle_sets), cluster_ids.tolist()))


def generate_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate near-threshold clusters, a chain of cumulative edits, prefixes across size bands and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for length, num_variants in ((12, 6), (66, 90), (130, 25), (520, 12)):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 50))
            for _ in range(num_variants)
        ]
    texts.append(generate_words(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    base, boilerplate = generate_words(rng, 300), generate_words(rng, 90)
    texts += [
        base[:length]
        for length in (8, 9, 11, 12, 31, 34, 37, 56, 69, 120, 133, 140, 250, 277)
    ]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(3, 40)) for _ in range(80)
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        "",
        "One",
        "oNE\t",
        "one one",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(3, 90), 1 << 20),
        (SimilarityConfig(3, 90), 600),
        (SimilarityConfig(), 600),
        (SimilarityConfig(1, 30), 3000),
    ],
)
def test_clusters_match_brute_force(spark, similarity, tile_shingles):
    texts = generate_near_duplicate_corpus(tile_shingles)
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, texts), similarity, tile_shingles
    )
    assert values(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, similarity)


def test_finds_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spark):
    texts = generate_near_duplicate_corpus(2)
    first_id_by_set = {}
    expected = []
    for doc_id, text in enumerate(texts):
        if (shingle_set := frozenset(shingles(text, 5))) and (
            first_id := first_id_by_set.setdefault(shingle_set, doc_id)
        ) != doc_id:
            expected.append((first_id, doc_id, 1.0))
    for left, right in combinations(first_id_by_set, 2):
        if 100 * len(left & right) >= 80 * len(left | right):
            expected.append(
                (
                    first_id_by_set[left],
                    first_id_by_set[right],
                    len(left & right) / len(left | right),
                )
            )
    pairs_df = jaccard.find_similar_pairs(documents(spark, texts), tile_shingles=2000)
    assert values(pairs_df, "source", "target", "jaccard") == sorted(expected)


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text or "" for text in generate_near_duplicate_corpus(1)[-90:]]
    shingle_sets = [shingles(text, 3) for text in texts]
    sketches = ShingleSets.of([text.encode() for text in texts], 3).bit_sketches(4)
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            shingle_sets[i] ^ shingle_sets[j]
        )


def test_cluster_requires_one_verification_per_near_duplicate(monkeypatch):
    rng = random.Random(1)
    verified_pairs = []
    original_overlap = parity_sketch._overlap
    monkeypatch.setattr(
        parity_sketch,
        "_overlap",
        lambda *pair: verified_pairs.append(pair) or original_overlap(*pair),
    )
    base = generate_words(rng, 300)
    shingle_sets = ShingleSets.of(
        [" ".join(apply_random_edits(rng, base, 1)).encode() for _ in range(500)], 5
    )
    edges = parity_sketch.iter_verified_pairs(
        shingle_sets,
        np.arange(500),
        np.ones(500, bool),
        SimilarityConfig(),
        forest_only=True,
    )
    assert len(list(edges)) == len(verified_pairs) == 499


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = " ".join(generate_words(rng, 200_000))
    short_text = " ".join(generate_words(rng, 50))
    rows = [
        (-5, long_text),
        (2, f"{long_text} more"),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (None, short_text),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert (
        values(deduplicated_df, "doc_id") == [None, -5, 3, 6, 7]
        and deduplicated_df.columns == docs_df.columns
    )


def test_connected_components_merge_across_partitions(spark):
    edges = [(n, n + 1) for n in range(120) if n != 59]
    random.Random(1).shuffle(edges)
    components_df = find_connected_components(
        table(spark, [*edges, (500, 500)], "source long, target long"),
        links_per_task=10,
    )
    assert values(components_df, "doc_id", "component_id") == [
        (n, 0 if n < 60 else 60) for n in range(121)
    ]
