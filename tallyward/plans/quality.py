"""Data quality jobs that check constraints the source systems do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import quality
from tallyward.sources.ledger import open_ledger
from tallyward.sources.store import open_output_store

REPORT = "quality_report"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate logical keys, distinguishing exact duplicates from conflicting versions."""
    return quality.find_all_duplicate_keys(open_ledger(spark, data_dir))


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return quality.find_foreign_key_violations(open_ledger(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes outside their column's allowed values, which reports would silently skip."""
    return quality.find_domain_violations(open_ledger(spark, data_dir))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run not-null, duplicate key and foreign key checks on every table, then write and return the report.

    With ``strict``, any violation raises ``QualityError`` after the report is written. Schedule this job first
    so that the pipeline fails before any downstream job writes.
    """
    store = open_output_store(spark, output_dir, "quality")
    with store.transaction() as transaction:
        transaction.replace(
            REPORT, quality.quality_report(open_ledger(spark, data_dir))
        )
    report = store.read(REPORT)
    if strict:
        quality.assert_checks_passed(report)
    return report
