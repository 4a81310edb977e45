"""Check that deduplicating by date partition keeps exactly the same rows as deduplicating by key."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyward import Store
from tallyward.model import MODEL_TABLES, TABLES
from tallyward.operators import dated_versions
from tallyward.operators.dated_versions import deduplicate_and_partition_by_date
from tallyward.operators.relational import get_latest_records
from tallyward.operators.running import HOT_GROUP_ROWS
from tallyward.plans import warehouse, warehouse_sql
from tallyward.sources.store import TableLayout
from tallyward.sources.warehouse import with_business_date
from tests.builders import build_arrow_table, values
from tests.comparison import assert_matches_sql, assert_same_rows, get_query_plan

DATE_PARTITIONED_TABLES = [spec for spec in MODEL_TABLES if spec.dated_by]


def build_dated_df(spark, spec, rows):
    return with_business_date(
        spark.createDataFrame(build_arrow_table(spec.name, rows)), spec
    )


@pytest.mark.parametrize("spec", DATE_PARTITIONED_TABLES, ids=lambda spec: spec.name)
def test_keeps_latest_records_with_date_changes_ties_duplicates_and_hot_keys(
    spark, setting, monkeypatch, spec
):
    setting(HOT_GROUP_ROWS, 20)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(dated_versions, "ROWS_PER_SLICE", 50)
    random_choice = random.Random(3).choice
    choices = {
        name: ["", "a", "B"]
        for name, dtype in spec.columns.items()
        if dtype == "string" and name not in spec.key
    }
    choices |= {
        name: ["2025-10-14", "2025-10-15", "2025-10-16"]
        for name in (spec.version, spec.dated_by)
    }
    choices |= {name: [None, *choices.get(name, [])] for name in spec.optional}
    keys = [
        *(f"id {n}" for n in range(40) for _ in range(n % 5)),
        *["hot"] * 120,
        "",
        "",
    ]
    rows = [
        {
            spec.key[0]: key,
            **{name: random_choice(options) for name, options in choices.items()},
        }
        for key in keys
    ]
    df = build_dated_df(spark, spec, rows + rows[:10])
    expected = get_latest_records(df, spec.key, spec.precedence)
    assert_same_rows(
        deduplicate_and_partition_by_date(df, spec, df.count()).collect(),
        expected.collect(),
    )


def test_skewed_date_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(dated_versions, "ROWS_PER_SLICE", 10)
    df = build_dated_df(
        spark, TABLES["payment"], [{"payment_id": str(n)} for n in range(400)]
    )
    partition_sizes = (
        deduplicate_and_partition_by_date(df, TABLES["payment"], 400)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(values(partition_sizes, "count")) <= 100


def test_load_shuffles_full_rows_once_and_rejected_rows_do_not_supersede_valid_rows(
    spark, extracts, out, monkeypatch
):
    partitioned_dfs = []
    original_arrange = TableLayout.arrange

    def arrange_spy(layout, df):
        arranged = original_arrange(layout, df)
        if layout.partition_by:
            partitioned_dfs.append(arranged)
        return arranged

    monkeypatch.setattr(TableLayout, "arrange", arrange_spy)
    rejected = [
        {"paid_at": "2025-10-17", "currency": None},
        {"paid_at": None},
        {"payment_id": None},
    ]
    data = extracts(
        payment=[{}, {"paid_at": "2025-10-16"}, {"paid_at": "2025-10-16"}, *rejected]
    )
    assert_matches_sql(
        warehouse.warehouse_load(spark, data, out), data, warehouse_sql.WAREHOUSE_LOAD
    )
    assert Store(spark, out).dates("payment") == [date(2025, 10, 16)]
    shuffle_counts = [
        len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))
        for df in partitioned_dfs
    ]
    assert shuffle_counts == [1] * len(DATE_PARTITIONED_TABLES)
