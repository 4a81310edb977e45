"""Tests for grouping with bounded partition sizes and the data quality checks that depend on it."""

from __future__ import annotations

import re

from pyspark.sql.functions import spark_partition_id

from tallyward.plans import quality, quality_sql
from tests.builders import values
from tests.comparison import assert_matches_sql, get_query_plan


def test_fk_check_partition_count_scales_with_key_count(spark, setting, extracts):
    setting("spark.tallyward.rowsPerTask", 100)
    violations = quality.fk_violations(
        spark, extracts(payment=[{"order_id": f"O{n}"} for n in range(3000)])
    )
    keys_per_partition = values(
        violations.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(keys_per_partition) == 3000 and max(keys_per_partition) < 150


def test_quality_report_matches_sql_with_uniform_and_hot_keys(spark, setting, extracts):
    setting("spark.tallyward.rowsPerTask", 100)
    setting("spark.tallyward.hotGroupRows", 50)
    uniform_rows = [
        {"payment_id": f"Y{n // 2}", "order_id": f"O{n}"} for n in range(600)
    ]
    hot_key_rows = [{"payment_id": None, "order_id": "unknown"}] * 400
    data = extracts(
        payment=[*uniform_rows, *hot_key_rows, {"order_id": None}],
        order_header=[{}, {}],
    )
    assert (
        assert_matches_sql(
            quality.quality_gate(spark, data), data, quality_sql.QUALITY_GATE
        )
        == 33
    )
    shuffles = re.findall(
        "REPARTITION_BY_NUM|ENSURE_REQUIREMENTS",
        get_query_plan(quality.fk_violations(spark, data)),
    )
    assert shuffles == ["REPARTITION_BY_NUM", "ENSURE_REQUIREMENTS"]
