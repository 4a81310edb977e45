from __future__ import annotations

import random
from collections.abc import Callable

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table, with_conflicting_columns

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes tables to a new directory. Omitted tables are empty; all get conflicting columns."""

    def write(**tables) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            with_conflicting_columns(
                table(spark, tables.get(name, []), schema)
            ).write.parquet(f"{corpus_dir}/{name}.parquet")
        return str(corpus_dir)

    return write


@pytest.fixture(scope="session")
def empty_corpus(write_corpus) -> str:
    return write_corpus()


@pytest.fixture(scope="session")
def odd_corpus(write_corpus) -> str:
    rng = random.Random(1)
    base_row = (1, prose(rng, 80), "en", "web", 400)
    rows_with_nulls = [
        tuple(
            None if index == null_index else value
            for index, value in enumerate(base_row)
        )
        for null_index in range(5)
    ]
    texts = ["", " \t", "\0", "📚", "x" * 1_200_000, prose(rng, 100_000)]
    return write_corpus(
        documents=[
            base_row,
            base_row,
            (),
            *rows_with_nulls,
            *((-n, text, "", "", -1) for n, text in enumerate(texts)),
        ],
        labels=[(1, 1), (1, 1), (1, None), (None, 0), (-5, 1)],
        benchmark=[(None, prose(rng, 20)), (1, None), (1, "")],
        pages=[
            (),
            (1, ""),
            (1, "://"),
            *[(2, "https://made-up.example.org/es/" + "a/" * 50_000)] * 2,
        ],
    )
