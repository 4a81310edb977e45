from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tallyward.llm.frames import read_table
from tallyward.scratch import materialize
from tests.builders import values
from tests.llm.corpus import apply_random_edits, junk, prose


def test_each_stage_removes_only_expected_documents(spark, write_corpus):
    rng = random.Random(1)
    clean_texts = [prose(rng, rng.randrange(150, 300)) for _ in range(150)]
    benchmark_item = prose(rng, 40)
    rejects_by_stage = {
        "quality": [junk(rng, 200) for _ in range(60)],
        "exact_dedup": [
            clean_texts[0],
            clean_texts[0],
            clean_texts[1].replace(". ", ".\n", 1),
        ],
        "near_dedup": [
            " ".join(apply_random_edits(rng, text.split(), 2))
            for text in clean_texts[2:6] * 2
        ],
        "decontamination": [
            " ".join(
                [
                    prose(rng, 90),
                    *apply_random_edits(rng, benchmark_item.split(), edits),
                    prose(rng, 90),
                ]
            )
            for edits in (0, 3)
        ],
    }
    cases = [
        *((None, text) for text in clean_texts),
        *(
            (stage, text)
            for stage in rejects_by_stage
            for text in rejects_by_stage[stage]
        ),
    ]
    data_dir = write_corpus(
        documents=[
            (n, text, "en", "abc"[n % 3], len(text))
            for n, (_, text) in enumerate(cases)
        ],
        labels=[
            (n, int(stage != "quality")) for n, (stage, _) in enumerate(cases) if n % 4
        ],
        benchmark=[(1, benchmark_item)],
    )
    docs_df = original_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = list(range(len(cases)))
    for name, stage in filter_stages:
        docs_df, expected_ids = materialize(stage(spark, docs_df, data_dir)), [
            n for n in expected_ids if cases[n][0] != name
        ]
        assert (
            values(docs_df, "doc_id") == expected_ids
            and docs_df.dtypes == original_df.dtypes
        )
    mixed_pdf = mix_stage(spark, docs_df, data_dir).toPandas()
    budget = 1.5 * sum(len(text.split()) for text in clean_texts)
    assert mixed_pdf.text.str.split().map(len).sum() == pytest.approx(budget, rel=0.01)
    assert (
        set(mixed_pdf["copy"]) == {1, 2}
        and not mixed_pdf.duplicated(["doc_id", "copy"]).any()
    )
    assert set(mixed_pdf["size"]) == {"mine"}


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    mixed_df = corpus_pipeline.run(spark, odd_corpus)
    assert mixed_df.columns == [
        *read_table(spark, odd_corpus, "documents").columns,
        "copy",
    ]
    assert values(mixed_df.where("doc_id = 1"), "copy") == [1, 2]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
