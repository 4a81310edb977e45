"""Detect and remove documents that contain an exact or approximate match of a benchmark item.

Item-sized windows of each document are embedded with random walks, which map edit distance to Hamming distance,
and looked up by sampled positions of the embedding. The number of walks is calibrated to a target recall. Every
hash collision is then verified with the exact word-level edit distance, so there are no false positives. Case,
punctuation and whitespace are ignored.

The item index is shipped to the executors, so documents are not shuffled. A benchmark larger than ``block_chars``
is searched in blocks of about that size, one scan per block, to bound the index's memory usage.

Null and empty texts never match, in either documents or items. Duplicate items count once. Ids may be null or
duplicated, since each row is evaluated on its own text. With an empty benchmark every document is clean, and an
empty documents table produces an empty result. Texts are searched in full regardless of length, and other columns
do not affect matching, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyward.llm.arrays import UnicodeTokenizer, iter_text_chunks
from tallyward.llm.cgk import ItemIndex, SearchConfig
from tallyward.llm.frames import sanitize_text, bloom_anti_join
from tallyward.operators.relational import union_all
from tallyward.scratch import materialize

BLOCK_CHARS = 2_000_000

_MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("row", "item_id", "edits", "start", "end")]
)
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, item_id long, edits long, start long, end long"
)


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per input row and matching item: doc_id, text_hash, item_id, edits, start and end.

    ``start`` and ``end`` are the code point offsets of the closest passage, with ``end`` exclusive.
    """
    texts_df = docs_df.select(*row_key_columns(), sanitize_text().alias("text"))
    items_df = materialize(
        benchmark_df.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(length("text") + 1)).first()[0] or 1) / block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        materialize(_scan(texts_df, items_df.filter(block_id == i), config))
        for i in range(num_blocks)
    )


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per row of ``docs_df``: doc_id, contaminated, n_items, and ``passages`` sorted by position."""
    passage = struct("start", "end", "item_id", "edits")
    grouped_matches = find_benchmark_matches(docs_df, benchmark_df, config).groupBy(
        struct("doc_id", "text_hash").alias("row")
    )
    passages_df = materialize(
        grouped_matches.agg(sort_array(collect_set(passage)).alias("passages"))
    )
    return (
        docs_df.select(struct(*row_key_columns()).alias("row"))
        .join(passages_df, "row", "left")
        .select(
            "row.doc_id",
            col("passages").isNotNull().alias("contaminated"),
            zeroifnull(array_size("passages")).cast("long").alias("n_items"),
            coalesce("passages", array()).alias("passages"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that match no benchmark item, preserving all columns."""
    matches_df = find_benchmark_matches(docs_df, benchmark_df, config)
    contaminated_keys_df = materialize(
        matches_df.select(struct("doc_id", "text_hash").alias("row")).distinct()
    )
    return bloom_anti_join(docs_df, struct(*row_key_columns()), contaminated_keys_df)


def row_key_columns() -> tuple[Column, Column]:
    """Return the composite key (doc_id, text_hash), which distinguishes rows even when ids are null or duplicated."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(sanitize_text()).alias(
        "text_hash"
    )


def _scan(texts_df: DataFrame, items_df: DataFrame, config: SearchConfig) -> DataFrame:
    items = sorted(items_df.collect(), key=lambda item: item.text)
    item_ids = [item.item_id for item in items]
    index = ItemIndex(
        UnicodeTokenizer(keep_punctuation=False).split(
            [item.text.encode() for item in items]
        ),
        config,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = UnicodeTokenizer(keep_punctuation=False)
        for batch in batches:
            batch_matches, row_offset = [], 0
            for chunk in iter_text_chunks(batch["text"]):
                matches = index.matches(tokenizer.split(chunk))
                batch_matches += [
                    (row_offset + text_idx, item_ids[item_idx], *passage)
                    for text_idx, item_idx, *passage in matches
                ]
                row_offset += len(chunk)
            row_indices, *match_columns = pa.array(
                batch_matches, _MATCH_ARROW_TYPE
            ).flatten()
            row_keys = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                [*row_keys.columns, *match_columns],
                [*row_keys.schema.names, *_MATCH_ARROW_TYPE.names[1:]],
            )

    return texts_df.mapInArrow(scan_partition, _MATCHES_SCHEMA)
