"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input schema. See each stage's operator for how it handles null or empty text, null or
duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm import decontamination, exact_dedup, jaccard, jobs, mixing, quality
from tallyward.llm.frames import read_table
from tallyward.scratch import IterationCheckpointer


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on ``labels``. Null text scores as empty; without labels, all rows are kept."""
    model = jobs.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, jobs.QUALITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with no words or a null id are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, numbering each ``copy``. Texts with no words are dropped."""
    return mixing.mix_corpus(docs, jobs.MIX_WEIGHTS, **jobs.MIX_CONFIG)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage, spark, docs, sf_dir)
    return docs
