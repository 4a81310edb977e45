"""Test the optimizations that keep report publishing and reads fast as tables grow."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq

from tallyward.plans import catalog, catalog_sql, dashboard
from tallyward.sources.folders import Folder
from tests.builders import values
from tests.comparison import assert_matches_sql, get_query_plan

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_published_views_choose_hash_or_sort_merge_join_by_partition_size(
    spark, extracts, out
):
    catalog.warehouse_catalog_publish(
        spark, extracts(order_header=[{}], payment=[{}]), out
    )

    def get_executed_plan(conf_overrides: dict[str, str]) -> str:
        session = spark.newSession()
        for key, value in {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **conf_overrides,
        }.items():
            session.conf.set(key, value)
        catalog.attach_catalog(session, out)
        recon_df = session.table("order_recon")
        assert [row.total_paid for row in recon_df.collect()] == [100]
        return get_query_plan(recon_df).partition("== Initial Plan ==")[0]

    assert "ShuffledHashJoin" in get_executed_plan({})
    assert "SortMergeJoin" in get_executed_plan(
        {PARTITION_SIZE_KEY: "1", HASH_JOIN_THRESHOLD_KEY: "1"}
    )


def test_overview_caches_reconciliation_for_three_views_then_uncaches_it(
    spark, extracts, out, monkeypatch
):
    plans = []
    original_materialize = catalog.materialize

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(catalog, "materialize", materialize_spy)
    orders = [
        {},
        {},
        {"order_id": None},
        {"order_id": "O2", "seller_id": None, "created_at": None},
    ]
    data = extracts(
        order_header=orders,
        payment=[{}, {"order_id": None}, {"order_id": "O2", "paid_at": None}],
    )
    overview = catalog.warehouse_catalog_publish(spark, data, out)
    assert (
        len(
            re.findall(
                r"^\(\d+\) (?:InMemoryTableScan|Scan In-memory)", plans[0], re.MULTILINE
            )
        )
        == 3
    )
    assert ("order_recon", 4, 3) in values(
        overview, "object_name", "row_count", "control_total"
    )
    assert_matches_sql(overview, data, catalog_sql.WAREHOUSE_CATALOG_PUBLISH)
    new_session = spark.newSession()
    catalog.attach_catalog(new_session, out)
    assert not new_session.catalog.isCached("order_recon")


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, extracts, out):
    payments = spark.read.parquet(f"{extracts(payment=[{}] * 50)}/payment.parquet")
    catalog.append_rows(out, "payment", payments)
    (file,) = Path(out, "payment").glob("*/*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = [
        col["path_in_schema"]
        for col in columns
        if "DICTIONARY" in " ".join(col["encodings"])
    ]
    assert dictionary_columns == ["currency", "payment_status"]


def test_refresh_scales_partitions_with_input_size_and_restores_conf(
    spark, extracts, out, monkeypatch
):
    session = spark.newSession()
    captured_conf = {}
    original_datasets = dashboard.dashboard_datasets
    session.conf.set(PARTITION_SIZE_KEY, "2m")

    def get_conf() -> dict[str, str | None]:
        return {
            key: session.conf.get(key, None)
            for key in (
                PARTITION_SIZE_KEY,
                HASH_JOIN_THRESHOLD_KEY,
                INITIAL_PARTITIONS_KEY,
            )
        }

    def datasets_spy(*args):
        captured_conf.update(get_conf())
        return original_datasets(*args)

    monkeypatch.setattr(Folder, "size", lambda folder, name: 2**30)
    monkeypatch.setattr(dashboard, "dashboard_datasets", datasets_spy)
    dashboard.dashboard_refresh(session, extracts(order_header=[{}]), out)
    assert captured_conf == {
        PARTITION_SIZE_KEY: "2m",
        HASH_JOIN_THRESHOLD_KEY: "8m",
        INITIAL_PARTITIONS_KEY: "64",
    }
    assert get_conf() == {
        PARTITION_SIZE_KEY: "2m",
        HASH_JOIN_THRESHOLD_KEY: None,
        INITIAL_PARTITIONS_KEY: None,
    }


def test_folder_size_sums_file_sizes_recursively(spark, out):
    folder = Folder(spark, out)
    folder.write_text("table/day=1/rows", "abc")
    folder.write_text("table/day=2/rows", "de")
    assert (folder.size("table"), folder.size("other")) == (5, 0)
