"""Tests for warehouse loads, upserts and reports, the data quality gate and the dashboard."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, to_date

from tallyward import Period, Store, open_ledger
from tallyward.model import MODEL_TABLES, TABLES
from tallyward.operators import reconciliation
from tallyward.operators.quality import QualityError
from tallyward.plans import (
    alerts,
    alerts_sql,
    catalog,
    dashboard,
    items,
    quality,
    sellers_sql,
    warehouse,
    warehouse_sql,
)
from tallyward.sources.extracts import conform_to_schema
from tests.builders import build_arrow_table, values
from tests.comparison import assert_matches_sql, assert_same_rows, get_query_plan
from tests.stops import stopped_at_commit


@pytest.fixture(scope="module")
def loaded(spark, messy_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.warehouse_load(spark, messy_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def order_line(spark):
    return spark.createDataFrame(build_arrow_table("order_item", [{}]))


def test_wider_types_are_downcast_only_if_lossless(order_line):
    def conform_with_price(price: str):
        widened_df = order_line.withColumn(
            "unit_price", lit(price).cast("decimal(38,9)")
        )
        return conform_to_schema(widened_df, TABLES["order_item"])

    assert conform_with_price("12.5").dtypes == list(
        TABLES["order_item"].columns.items()
    )
    assert values(conform_with_price("12.5"), "unit_price") == [Decimal("12.50")]
    for lossy_price in ("12.345", "1e20"):
        with pytest.raises(Exception, match="lossy cast of order_item.unit_price"):
            conform_with_price(lossy_price).collect()


def test_defaults_fill_missing_columns_but_not_null_values(order_line):
    spec = TABLES["order_item"]
    assert values(conform_to_schema(order_line, spec), "discount_amount") == [None]
    assert values(
        conform_to_schema(order_line.drop("discount_amount"), spec), "discount_amount"
    ) == [0]
    with pytest.raises(ValueError, match="lacks required columns: quantity"):
        conform_to_schema(order_line.drop("quantity"), spec)


def test_rejected_rows_are_quarantined_with_reason(spark, loaded):
    store = Store(spark, loaded)
    expected = {spec.name for spec in MODEL_TABLES} - {"party_role"} | {
        "customer",
        "seller",
        warehouse.QUARANTINE_TABLE,
    }
    assert set(store.tables) == expected
    assert set(
        values(store.read(warehouse.QUARANTINE_TABLE), "table_name", "reason")
    ) == {
        ("order_item", "null quantity"),
        ("order_item", "null quantity, null unit_price"),
        ("order_item", "null unit_price"),
        ("party_role", "unknown role_type"),
    }


@pytest.mark.parametrize(
    "spec", [spec for spec in MODEL_TABLES if spec.dated_by], ids=lambda spec: spec.name
)
def test_tables_are_partitioned_by_date_and_sorted_by_join_keys(spark, loaded, spec):
    store = Store(spark, loaded)
    dates_df = (
        store.read(spec.name).select(to_date(spec.dated_by).alias("day")).distinct()
    )
    assert store.dates(spec.name) == values(dates_df, "day")
    for partition_dir in store.paths(spec.name):
        [file] = Path(partition_dir).glob("*.parquet")
        keys = [
            [row[name] for name in spec.cluster_by]
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_warehouse_load_is_idempotent(spark, messy_dir, loaded):
    assert_matches_sql(
        warehouse.warehouse_load(spark, messy_dir, loaded),
        messy_dir,
        warehouse_sql.WAREHOUSE_LOAD,
    )
    assert quality.duplicate_keys(spark, loaded).isEmpty()


def test_warehouse_reports_prune_partitions_and_skip_deduplication(
    spark, messy_dir, loaded
):
    october = Period.parse("2025-10-01..2025-11-01")
    warehouse_df, raw_df = (
        reconciliation.compute_order_gaps(open_ledger(spark, path).current(), october)
        for path in (loaded, messy_dir)
    )
    assert "PartitionFilters: [isnotnull(business_date" in get_query_plan(warehouse_df)
    assert "Window" in get_query_plan(raw_df) and "Window" not in get_query_plan(
        warehouse_df
    )
    assert_same_rows(warehouse_df.collect(), raw_df.collect())


def test_dashboard_runs_on_warehouse_with_alerts_table(spark, messy_dir, out):
    warehouse.warehouse_load(spark, messy_dir, out)
    alerts.alerts_table_upsert(spark, messy_dir, out)
    dashboard.dashboard_refresh(spark, out, out)
    assert_matches_sql(
        spark.table("alerts_status"), messy_dir, alerts_sql.ALERTS_STATUS
    )
    assert_matches_sql(
        alerts.alert_summary(spark, out), messy_dir, alerts_sql.ALERT_SUMMARY
    )


def test_item_scd_merge_preserves_warehouse_partitioning(spark, extracts, out):
    warehouse.warehouse_load(spark, extracts(item_scd=[{}], item=[{"price": 1}]), out)
    assert values(items.item_scd_merge(spark, out, out), "price", "is_current") == [
        (1, True),
        (100, False),
    ]
    assert Store(spark, out).dates("item_scd") == [date(2025, 1, 1), date(2025, 10, 15)]


def test_invoice_upsert_handles_interrupted_overlapping_and_out_of_order_batches(
    spark, messy_dir, out
):
    batches = [
        Period.parse(text)
        for text in ("2025-10-05..", "2025-08-01..2025-11-02", "..2025-08-01")
    ]
    with stopped_at_commit(2):
        warehouse.invoice_upsert(spark, messy_dir, out, updated=batches)
    merged_df = warehouse.invoice_upsert(
        spark, messy_dir, out, updated=[*batches[1:], batches[1]]
    )
    assert_matches_sql(merged_df, messy_dir, warehouse_sql.INVOICE_UPSERT)


def test_dimensions_denormalize_parent_columns(spark, extracts, out):
    data_dir = extracts(
        party=[{"country_code": "BR"}],
        party_role=[
            {},
            {"role_id": "S1", "role_type": "SELLER", "party_id": "unknown"},
        ],
        category=[
            {},
            {"category_id": "K2", "category_name": "Poetry", "parent_id": "K1"},
        ],
        order_header=[{}],
        payment=[{"paid_at": "2025-10-17"}],
    )
    warehouse.star_schema_build(spark, data_dir, out)
    store = Store(spark, out)
    assert values(store.read("dim_customer"), "customer_id", "country_code") == [
        ("C1", "BR")
    ]
    assert values(store.read("dim_seller"), "seller_id", "country_code") == [
        ("S1", None)
    ]
    assert values(store.read("dim_category"), "category_name", "parent_name") == [
        ("Books", None),
        ("Poetry", "Books"),
    ]
    assert values(store.read("dim_date"), "iso_weekday") == [3, 4, 5]
    assert (
        store.read("f_order_recon").dtypes
        == reconciliation.order_recon(open_ledger(spark, data_dir)).dtypes
    )


def test_distinguishes_exact_duplicates_from_conflicts_including_null_keys(
    spark, extracts
):
    rows = [
        {},
        {},
        {"payment_id": None},
        {"payment_id": None, "paid_amount": 1},
        {"payment_id": "y1"},
    ]
    duplicates_df = quality.duplicate_keys(spark, extracts(payment=rows))
    assert values(duplicates_df, "key_1", "n", "distinct_rows") == [
        (None, 2, 2),
        ("Y1", 2, 1),
    ]


def test_failed_quality_gate_writes_report_and_blocks_publishing(spark, extracts, out):
    with pytest.raises(
        QualityError,
        match=r"checks: payment.duplicate_key \(1\), payment.foreign_key \(2\)$",
    ):
        dashboard.dashboard_refresh(
            spark, extracts(payment=[{}, {}]), out, require_clean=True
        )
    assert Store(spark, out).tables == [quality.REPORT]


def test_clean_tables_pass_strict_quality_gate(spark, extracts):
    assert (
        quality.quality_gate(
            spark, extracts(party=[{}], party_role=[{}]), strict=True
        ).count()
        == 33
    )


def test_interrupted_refresh_preserves_previous_dashboard(
    spark, messy_dir, empty_dir, out
):
    dashboard.dashboard_refresh(spark, messy_dir, out)
    with stopped_at_commit(1):
        dashboard.dashboard_refresh(spark, empty_dir, out)
    name = "seller_risk_month"
    for published_df in (
        spark.table(name),
        Store(spark, out).read(name),
        spark.read.parquet(f"{out}/{name}"),
    ):
        assert_matches_sql(published_df, messy_dir, sellers_sql.SELLER_RISK_MONTH)


def test_external_readers_see_only_latest_published_datasets(spark, extracts, out):
    for order_ids in (["O1"], ["O2", "O3"]):
        summary_df = dashboard.dashboard_refresh(
            spark,
            extracts(order_header=[{"order_id": order_id} for order_id in order_ids]),
            out,
        )
    row_counts = dict(values(summary_df, "dataset", "row_count"))
    assert (
        row_counts == {name: len(pq.read_table(f"{out}/{name}")) for name in row_counts}
        and len(row_counts) == 8
    )
    assert values(
        spark.newSession().read.parquet(f"{out}/orphan_report"), "order_id"
    ) == ["O2", "O3"]


def test_attach_catalog_registers_live_views_and_row_hash_function_in_new_session(
    spark, extracts, out
):
    data_dir = extracts(
        order_header=[{}],
        payment=[{}, {"paid_at": "2025-11-01"}],
        item_scd=[{"price": "10.50"}],
    )
    for _ in range(2):
        catalog.warehouse_catalog_publish(spark, data_dir, out)
    assert (
        len(pq.read_table(f"{out}/payment")) == 2
        and not Path(out, "order_recon").exists()
    )

    session = spark.newSession()
    assert len(catalog.attach_catalog(session, out)) == 22
    assert values(session.sql("SELECT * FROM order_recon"), "total_paid") == [200]
    catalog.append_rows(out, "payment", open_ledger(spark, data_dir).table("payment"))
    session.sql("REFRESH TABLE payment")
    assert values(session.sql("SELECT * FROM order_recon"), "total_paid") == [400]
    hash_df = session.sql(
        "SELECT audit_row_hash('I1', 'S1', 'K1', 10.5, 'ACTIVE', DATE '2025-10-31') AS row_hash"
    )
    assert values(hash_df, "row_hash") == values(
        items.audit_item_daily(spark, data_dir), "row_hash"
    )


def test_reports_can_be_queried_as_views(spark, extracts):
    dashboard.create_report_views(spark, extracts(order_header=[{}], payment=[{}]))
    joined_df = spark.sql(
        "SELECT orphan_type, abs_diff FROM orphan_report JOIN order_recon USING (order_id)"
    )
    assert values(joined_df, "orphan_type", "abs_diff") == [
        ("ORDER_NO_INVOICE", 100),
        ("PAYMENT_NO_INVOICE", 100),
    ]
