"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward import Store
from tallyward.operators.item_history import build_status_timeline
from tallyward.plans import warehouse
from tallyward.session import shuffle_partitions
from tallyward.streaming import alerts, billing, orders, results_sql
from tests.builders import (
    build_arrow_table,
    append_extract_file,
    detail_response,
    parse_utc_timestamp,
    values,
)
from tests.comparison import assert_matches_sql, get_query_plan
from tests.stops import stopped_at_commit

STREAMED_TABLES = (
    "alert_response",
    "payment",
    "invoice",
    "tax_calculation",
    "order_item",
    "order_header",
)
EXPECTED_SQL_BY_STREAM = {
    alerts.stream_alert_queue: results_sql.ALERT_QUEUE,
    billing.stream_payment_upsert: results_sql.PAYMENT_UPSERT,
    billing.stream_order_recon: results_sql.ORDER_RECON,
    billing.stream_uninvoiced_payments: results_sql.UNINVOICED_PAYMENTS,
    billing.stream_tax_rate_windows: results_sql.TAX_RATE_WINDOWS,
    orders.stream_inactive_item_sales: results_sql.INACTIVE_ITEM_SALES,
    orders.stream_order_bursts: results_sql.ORDER_BURSTS,
}


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "inbox"


def append_extract_thirds(source_dir: str, inbox: Path, *offsets: int) -> None:
    """Append every third row from each offset. The messy dataset is shuffled, so each file has rows months late."""
    for table in STREAMED_TABLES:
        rows = pq.read_table(Path(source_dir, f"{table}.parquet"))
        for offset in offsets:
            append_extract_file(
                inbox, table, rows.take(list(range(offset, len(rows), 3)))
            )


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, messy_dir, inbox, out, job
):
    append_extract_file(
        inbox, "item_scd", pq.read_table(Path(messy_dir, "item_scd.parquet"))
    )
    append_extract_thirds(messy_dir, inbox, 2, 0)
    with stopped_at_commit(1, after=True):
        job(spark, str(inbox), out, files_per_batch=1)
    with stopped_at_commit(1):
        job(spark, str(inbox), out, files_per_batch=1)
    append_extract_thirds(messy_dir, inbox, 1)
    assert_matches_sql(
        job(spark, str(inbox), out, files_per_batch=1),
        messy_dir,
        EXPECTED_SQL_BY_STREAM[job],
    )


def test_alert_ingest_processes_new_files_incrementally(spark, messy_dir, inbox, out):
    for offsets in ([2, 0], [1], []):
        append_extract_thirds(messy_dir, inbox, *offsets)
        result_df = alerts.stream_alert_ingest(
            spark, str(inbox), out, files_per_batch=1
        )
    assert_matches_sql(result_df, messy_dir, results_sql.ALERT_INGEST)
    assert ("BAD_BODY", "<html>") in values(
        spark.read.parquet(f"{out}/{alerts.UNUSABLE_RESPONSES_TABLE}"), "route", "body"
    )


def test_backdated_file_is_not_skipped(spark, inbox, out):
    append_extract_file(inbox, "payment", build_arrow_table("payment", [{}]))
    billing.stream_payment_upsert(spark, str(inbox), out)
    append_extract_file(
        inbox,
        "payment",
        build_arrow_table("payment", [{"payment_id": "restored"}]),
        dated="2020-01-01",
    )
    assert values(
        billing.stream_payment_upsert(spark, str(inbox), out), "payment_id"
    ) == ["Y1", "restored"]


def test_late_arriving_invoice_clears_flag_only_if_created_by_deadline(
    spark, inbox, out
):
    created_at = {
        "in time": "2025-10-18 12:00",
        "too late": "2025-10-18 12:00:00.000001",
    }
    append_extract_file(
        inbox,
        "payment",
        build_arrow_table("payment", [{"order_id": order} for order in created_at]),
    )
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", []))
    assert values(
        billing.stream_uninvoiced_payments(spark, str(inbox), out), "order_id"
    ) == list(created_at)
    invoices = [
        {"order_id": order, "created_at": ts} for order, ts in created_at.items()
    ]
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", invoices))
    assert values(
        billing.stream_uninvoiced_payments(spark, str(inbox), out), "order_id"
    ) == ["too late"]


def test_first_flag_batch_writes_one_file_per_small_partition(
    spark, setting, inbox, out
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    payments = [
        {"order_id": f"O{n}", "paid_at": f"2025-10-1{n % 3}"} for n in range(60)
    ]
    append_extract_file(inbox, "payment", build_arrow_table("payment", payments))
    append_extract_file(
        inbox, "invoice", build_arrow_table("invoice", [{"created_at": "2025-10-11"}])
    )
    assert billing.stream_uninvoiced_payments(spark, str(inbox), out).count() == 59
    partition_dirs = Store(spark, out).paths(billing.UNINVOICED_PAYMENTS_TABLE.name)
    assert [len(list(Path(path).glob("*.parquet"))) for path in partition_dirs] == [
        1,
        1,
        1,
    ]


def test_duplicate_payment_is_flagged_once_and_nulls_never_match(spark, inbox, out):
    payments = [
        {},
        {},
        {"payment_id": None},
        {"order_id": None},
        {"order_id": ""},
        {"order_id": "O2", "paid_at": None},
    ]
    invoices = [
        {"order_id": None},
        {"created_at": None},
        {"invoice_status": None},
        {"order_id": ""},
    ]
    append_extract_file(inbox, "payment", build_arrow_table("payment", payments))
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", invoices))
    flagged_df = billing.stream_uninvoiced_payments(spark, str(inbox), out)
    assert values(flagged_df, "payment_id", "order_id") == [
        (None, "O1"),
        ("Y1", None),
        ("Y1", "O1"),
    ]


def test_invoice_with_null_timestamp_leaves_order_flagged(spark, inbox, out):
    append_extract_file(
        inbox, "payment", build_arrow_table("payment", [{}, {"order_id": "O2"}])
    )
    append_extract_file(
        inbox,
        "invoice",
        build_arrow_table("invoice", [{}, {"created_at": None}, {"order_id": "O2"}]),
    )
    assert values(
        billing.stream_uninvoiced_payments(spark, str(inbox), out), "order_id"
    ) == ["O1"]


def test_earlier_invoices_clear_flags_on_covered_instalments(spark, inbox, out):
    def ingest_invoices(*created_times: str) -> list[str]:
        append_extract_file(
            inbox,
            "invoice",
            build_arrow_table("invoice", [{"created_at": ts} for ts in created_times]),
        )
        return values(
            billing.stream_uninvoiced_payments(spark, str(inbox), out), "payment_id"
        )

    paid_times = [
        "2025-03-01 23:59",
        "2025-06-01 11:59",
        "2025-06-01 12:00",
        "2025-09-01 00:00",
    ]
    append_extract_file(
        inbox,
        "payment",
        build_arrow_table(
            "payment", [{"payment_id": ts, "paid_at": ts} for ts in paid_times]
        ),
    )
    assert ingest_invoices() == paid_times
    assert ingest_invoices("2025-06-04 12:00") == paid_times[:2]
    assert ingest_invoices("2025-06-04 12:00", "2025-10-01") == paid_times[:2]
    assert ingest_invoices("2025-03-04 23:59") == []


def test_stateful_order_aggregation_avoids_sort(spark, inbox, out, monkeypatch):
    plans, original_run = [], billing.run_into_store

    def capture_plan_and_run(stream_df, *args):
        plans.append(get_query_plan(stream_df))
        original_run(stream_df, *args)

    monkeypatch.setattr(billing, "run_into_store", capture_plan_and_run)
    append_extract_file(inbox, "payment", build_arrow_table("payment", [{}]))
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", []))
    billing.stream_uninvoiced_payments(spark, str(inbox), out)
    assert "StateStoreSave" in plans[0] and not re.search(
        "ObjectHashAggregate|Sort", plans[0]
    )


def test_flags_across_many_date_partitions_are_read_in_few_tasks(
    spark, setting, inbox, out
):
    setting("spark.sql.files.maxPartitionBytes", "4m")
    append_extract_file(
        inbox,
        "payment",
        build_arrow_table(
            "payment", [{"paid_at": f"2025-10-{day}"} for day in range(10, 30)]
        ),
    )
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", []))
    flagged_df = billing.stream_uninvoiced_payments(spark, str(inbox), out)
    assert (
        flagged_df.count() == 20
        and flagged_df.rdd.getNumPartitions() <= shuffle_partitions(spark)
    )


def test_late_arriving_order_merges_adjacent_bursts(spark, inbox, out):
    def ingest_orders(*times: str) -> list[int]:
        rows = [
            {"order_id": order_time, "created_at": f"2025-10-15 {order_time}"}
            for order_time in times
        ]
        append_extract_file(
            inbox, "order_header", build_arrow_table("order_header", rows)
        )
        return values(orders.stream_order_bursts(spark, str(inbox), out), "orders")

    assert ingest_orders(
        "08:00", "08:01", "08:02", "11:58", "11:59", "12:00", "13:00", "13:01", "13:02"
    ) == [3, 3, 3]
    assert ingest_orders("12:30") == [3, 7]


def test_status_change_fully_retracts_alert_from_previous_group(spark, inbox, out):
    def ingest_alerts(*updates: tuple) -> list[tuple]:
        rows = [
            {
                **detail_response(alert_id, status=status, monetary_exposure=exposure),
                "response_id": response_id,
            }
            for response_id, alert_id, status, exposure in updates
        ]
        append_extract_file(
            inbox, "alert_response", build_arrow_table("alert_response", rows)
        )
        return values(
            alerts.stream_alert_queue(spark, str(inbox), out),
            "status",
            "alerts",
            "exposure",
        )

    ingest_alerts(
        (1, "A", "open", 0.25), (2, "B", "open", 1e300), (3, "C", "new", None)
    )
    updated_totals = ingest_alerts((5, "B", "closed", 7), (6, "C", "closed", None))
    assert updated_totals == [("closed", 2, 7.0), ("open", 1, 0.25)]
    assert ingest_alerts((4, "B", "in_progress", 9)) == updated_totals


OLD_DATE = "2025-01-10"
OLD_PAYMENT = {"payment_id": "old", "order_id": "old", "paid_at": OLD_DATE}

# Per stream: (source table, initial batch that includes OLD_DATE rows, new row unrelated to the OLD_DATE rows).
UNRELATED_BATCH_CASES = {
    billing.stream_payment_upsert: (
        "payment",
        [OLD_PAYMENT, {}],
        {"paid_at": "2025-10-16"},
    ),
    billing.stream_uninvoiced_payments: (
        "payment",
        [OLD_PAYMENT, {}],
        {"payment_id": "Y2"},
    ),
    alerts.stream_alert_queue: (
        "alert_response",
        [
            {**detail_response("old", status="open"), "fetched_at": OLD_DATE},
            detail_response("A", status="open"),
        ],
        {**detail_response("A", status="closed"), "response_id": 9},
    ),
    orders.stream_order_bursts: (
        "order_header",
        [
            *({"order_id": order_id, "created_at": OLD_DATE} for order_id in "abc"),
            {},
            {"order_id": "O2"},
        ],
        {"order_id": "O3"},
    ),
}


@pytest.mark.parametrize("job", UNRELATED_BATCH_CASES)
def test_single_row_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, inbox, out, job
):
    def read_old_partition_files() -> dict[Path, bytes]:
        store = Store(spark, out)
        partition_dirs = [
            Path(path)
            for name in store.tables
            for path in store.paths(name, [date.fromisoformat(OLD_DATE)])
        ]
        return {
            file: file.read_bytes()
            for path in partition_dirs
            for file in path.glob("*.parquet")
        }

    table, initial_batch, new_row = UNRELATED_BATCH_CASES[job]
    append_extract_file(inbox, "invoice", build_arrow_table("invoice", []))
    append_extract_file(inbox, table, build_arrow_table(table, initial_batch))
    job(spark, str(inbox), out)
    original_files = read_old_partition_files()
    for file in original_files:
        file.write_text("made unreadable by the test")
    append_extract_file(inbox, table, build_arrow_table(table, [new_row]))
    job(spark, str(inbox), out)
    assert original_files and read_old_partition_files().keys() == original_files.keys()
    for file, content in original_files.items():
        file.write_bytes(content)
    assert (
        assert_matches_sql(
            job(spark, str(inbox), out), inbox, EXPECTED_SQL_BY_STREAM[job]
        )
        >= 2
    )


def test_sales_batch_reads_only_item_versions_in_its_time_range(spark):
    months = [f"2025-{month:02d}-01" for month in range(1, 13)]
    history = [
        {"valid_from": start, "valid_to": end} for start, end in zip(months, months[1:])
    ]
    timeline = build_status_timeline(
        spark.createDataFrame(
            build_arrow_table("item_scd", [*history, {"item_id": "other"}])
        )
    )
    sales_df = spark.createDataFrame(build_arrow_table("order_item", [{}]))
    pruned_timeline = timeline.indexed().narrowed_to(sales_df, "created_at")
    assert values(pruned_timeline.starts, "_started.version.valid_from") == [
        parse_utc_timestamp("2025-10-01")
    ]


def test_payment_upserts_interleave_with_warehouse_loads(spark, extracts, inbox, out):
    def ingest_payment(**payment: object) -> list[tuple]:
        append_extract_file(inbox, "payment", build_arrow_table("payment", [payment]))
        return values(
            billing.stream_payment_upsert(spark, str(inbox), out),
            "payment_id",
            "paid_amount",
        )

    warehouse.warehouse_load(spark, extracts(payment=[{}, {"payment_id": "Y2"}]), out)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(billing, "merge_into_table", None)
        assert ingest_payment(paid_at="2025-10-20", paid_amount=1) == [
            ("Y1", 1),
            ("Y2", 100),
        ]
        assert ingest_payment(payment_id="Y2", paid_at=OLD_DATE, paid_amount=2) == [
            ("Y1", 1),
            ("Y2", 100),
        ]
    warehouse.warehouse_load(
        spark, extracts(payment=[{"payment_id": "Y3"}, {"payment_id": "Y4"}]), out
    )
    assert ingest_payment(payment_id="Y3", paid_at="2025-10-20", paid_amount=3) == [
        ("Y3", 3),
        ("Y4", 100),
    ]


def test_order_recon_removes_only_exact_duplicates(spark, extracts):
    data_dir = extracts(
        payment=[{}, {}, {"currency": "USD"}],
        invoice=[{"total_invoiced": "199.98"}] * 2,
    )
    assert values(
        billing.stream_order_recon(spark, data_dir), "total_paid", "diff"
    ) == [(200, Decimal("0.02"))]


def test_tax_window_includes_start_and_excludes_end(spark, extracts):
    data_dir = extracts(
        tax_calculation=[
            {"created_at": "2025-10-08"},
            {"created_at": "2025-10-15", "jurisdiction": "UNK"},
        ]
    )
    windows = values(
        billing.stream_tax_rate_windows(spark, data_dir),
        "window_start",
        "jurisdiction",
        "tax_rows",
    )
    assert windows == [
        (parse_utc_timestamp(f"2025-10-{day:02d}"), "UNK", 1) for day in range(2, 16)
    ]


@pytest.mark.parametrize("job", [alerts.stream_alert_queue, alerts.stream_alert_ingest])
def test_stream_starts_with_empty_source_directory(spark, inbox, out, job):
    (inbox / "alert_response.parquet").mkdir(parents=True)
    assert job(spark, str(inbox), out).isEmpty()


def test_polling_stream_updates_table_until_stopped(spark, inbox, out):
    def append_payment_and_wait(payment_id: str, batch_id: int) -> None:
        append_extract_file(
            inbox, "payment", build_arrow_table("payment", [{"payment_id": payment_id}])
        )
        deadline = time.monotonic() + 120
        while Store(spark, out).note("stream/payment", {}).get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    (inbox / "payment.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            billing.stream_payment_upsert, spark, str(inbox), out, poll_seconds=1
        )
        try:
            append_payment_and_wait("Y1", 0)
            append_payment_and_wait("Y2", 1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result(), "payment_id") == ["Y1", "Y2"]


def test_inactive_item_sales_use_item_version_as_of_sale_time(spark, inbox, out):
    versions = [
        {"status": "ACTIVE", "valid_from": "2025-01-01", "valid_to": "2025-02-01"},
        {
            "status": "PAUSED",
            "valid_from": "2025-02-01",
            "valid_to": "2025-06-01",
            "is_current": False,
        },
        {"status": "ACTIVE", "valid_from": "2025-03-01", "valid_to": "2025-04-01"},
        {"status": "ACTIVE", "valid_from": "2025-07-01"},
        {"status": "active", "valid_from": "2025-07-01"},
    ]
    sales = [
        ("before any version", "2024-12-31"),
        ("just before the pause", "2025-01-31 23:59:59.999999"),
        *[("at the pause", "2025-02-01")] * 2,
        ("in a later version", "2025-03-15"),
        ("back in the pause", "2025-04-01"),
        ("in a gap", "2025-06-01"),
        ("in a tie", "2025-08-01"),
    ]
    order_items = [
        {"order_id": order_id, "created_at": ts} for order_id, ts in sales
    ] + [{"item_id": "unknown"}]
    append_extract_file(inbox, "item_scd", build_arrow_table("item_scd", versions))
    append_extract_file(
        inbox, "order_item", build_arrow_table("order_item", order_items[3:])
    )
    append_extract_file(
        inbox, "order_item", build_arrow_table("order_item", order_items[:3])
    )
    inactive_sales_df = orders.stream_inactive_item_sales(
        spark, str(inbox), out, files_per_batch=1
    )
    assert values(inactive_sales_df, "order_id", "item_status", "valid_from") == [
        *[("at the pause", "PAUSED", parse_utc_timestamp("2025-02-01"))] * 2,
        ("back in the pause", "PAUSED", parse_utc_timestamp("2025-02-01")),
        ("in a tie", "active", parse_utc_timestamp("2025-07-01")),
    ]


def test_rejects_tables_written_from_different_checkpoint(spark, messy_dir, out):
    with Store(spark, out).transaction() as txn:
        txn.set_note(
            f"stream/{billing.TAX_WINDOWS.name}",
            {"query_id": "a lost checkpoint", "batch_id": 5},
        )
    with pytest.raises(Exception, match="checkpoint that no longer exists"):
        billing.stream_tax_rate_windows(spark, messy_dir, out)
