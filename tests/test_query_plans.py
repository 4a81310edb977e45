"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyward import open_ledger
from tallyward.jobs import discover_jobs
from tallyward.operators.alert_documents import with_parsed_fields
from tallyward.operators.relational import join_lookup
from tallyward.plans import (
    alert_extraction,
    alerts,
    items,
    orphans,
    payments,
    quality,
    reconciliation,
    tax,
)
from tests.comparison import get_query_plan

REPORT_JOBS = [
    job
    for job in discover_jobs().values()
    if inspect.getmodule(job)
    in (alerts, items, orphans, payments, quality, reconciliation, tax)
    and "output_dir" not in inspect.signature(job).parameters
]


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(
    spark, setting, messy_dir, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Python|Pandas|InArrow|CartesianProduct|Broadcast",
        get_query_plan(job(spark, messy_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir):
    plan = get_query_plan(reconciliation.top_discrepancies(spark, messy_dir))
    assert (
        "EqualTo(payment_status,APPROVED)" in plan
        and "GreaterThanOrEqual(created_at,2025-08-01" in plan
    )
    assert (
        "ReadSchema: struct<order_id:string,paid_amount:decimal(18,2),payment_status:string>"
        in plan
    )
    assert steps(plan, "Exchange") == steps(plan, "TakeOrderedAndProject") == 1


def test_foreign_key_checks_use_one_scan_per_table_and_one_shuffle(spark, messy_dir):
    plan = get_query_plan(quality.fk_violations(spark, messy_dir))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (11, 1)


def test_orphan_checks_share_scans_shuffles_and_joins(spark, setting, messy_dir):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(orphans.orphan_report(spark, messy_dir))
    assert (
        steps(plan, "Scan") <= 13
        and steps(plan, "Exchange") <= 16
        and steps(plan, "SortMergeJoin") <= 5
    )


def test_item_snapshot_has_no_shuffle(spark, messy_dir):
    assert steps(get_query_plan(items.items_as_of(spark, messy_dir)), "Exchange") == 0


def test_json_body_is_parsed_once_with_pruned_schema(spark, messy_dir):
    plan = get_query_plan(alerts.alert_distribution(spark, messy_dir))
    assert plan.count("from_json") == 1 and "monetary_exposure" not in plan


def test_parsing_keeps_large_log_size_estimate_above_broadcast_threshold(
    spark, setting, messy_dir
):
    setting(
        "spark.sql.autoBroadcastJoinThreshold",
        Path(messy_dir, "alert_response.parquet").stat().st_size // 4,
    )
    parsed_df = with_parsed_fields(
        open_ledger(spark, messy_dir).table("alert_response"), "body"
    ).drop("fields")
    assert "Broadcast" not in get_query_plan(
        spark.range(9).toDF("response_id").join(parsed_df, "response_id", "left")
    )


def test_alert_sweep_does_not_broadcast_feed_outcomes(spark, messy_dir):
    plan = get_query_plan(alert_extraction.alert_sweep_report(spark, messy_dir))
    assert (
        "SortMergeJoin LeftOuter" in plan and "BroadcastHashJoin LeftOuter" not in plan
    )


def test_deduplication_reduces_rows_before_shuffle_and_prunes_columns(spark, messy_dir):
    plan = get_query_plan(
        open_ledger(spark, messy_dir).current().table("item", "item_id", "category_id")
    )
    assert "row_number(), 1, Partial" in plan and "title" not in plan


def test_join_lookup_allows_skew_join_optimization_unlike_plain_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(90_000))
    )
    lookup_df = spark.range(100_000).groupBy(F.abs("id").alias("key")).count()

    def uses_skew_join(joined_df) -> bool:
        total_df = joined_df.agg(F.sum(col("id") * col("count")))
        total_df.collect()
        return "skew=true" in get_query_plan(total_df)

    assert uses_skew_join(join_lookup(skewed_df, lookup_df, "key", "left"))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))
