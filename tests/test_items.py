"""Tests for the item audit table and item change data capture."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql.functions import expr

from tallyward import Store
from tallyward.model import ITEM_AUDIT
from tallyward.operators.item_history import with_row_hash
from tallyward.plans import items, items_sql
from tests.builders import parse_utc_timestamp, values
from tests.comparison import assert_matches_sql
from tests.stops import stopped_at_commit


def test_snapshot_excludes_change_within_last_second_of_day(spark, extracts):
    history = []
    for item_id, changed_at in (
        ("in time", "2025-11-01 02:59:59"),
        ("too late", "2025-11-01 02:59:59.5"),
    ):
        history += [
            {"item_id": item_id, "price": 1, "valid_to": changed_at},
            {"item_id": item_id, "price": 2, "valid_from": changed_at},
        ]
    snapshot = items.items_as_of(spark, extracts(item_scd=history))
    assert values(snapshot, "item_id", "price") == [("in time", 2), ("too late", 1)]


def test_row_hash_ignores_decimal_scale_and_includes_nulls(spark):
    prices = ["0", "100", "12.5", "-0.01"]
    expected = sorted(
        hashlib.sha256(f'{{"price":"{price}","note":null}}'.encode()).hexdigest()
        for price in prices
    )
    df = spark.createDataFrame(
        [(price, None) for price in prices], "price string, note string"
    )
    for dtype in ("decimal(18,2)", "decimal(38,9)"):
        hashed = with_row_hash(
            df.withColumn("price", df.price.cast(dtype)), ["price", "note"]
        )
        assert values(hashed, "row_hash") == expected


def test_rerun_overwrites_only_its_partition_even_with_empty_input(
    spark, extracts, empty_dir, out
):
    data = extracts(item_scd=[{}])
    other_day = date(2025, 10, 30)
    items.audit_item_daily(spark, data, out, snapshot_date=other_day, run_id="other")
    [row_hash] = values(
        items.audit_item_daily(spark, data, out, run_id="first"), "row_hash"
    )
    rerun = items.audit_item_daily(spark, data, out, run_id="second")
    assert values(rerun, "run_id", "row_hash") == [("second", row_hash)]
    assert items.audit_item_daily(spark, empty_dir, out).isEmpty()
    stored = Store(spark, out).read(ITEM_AUDIT.name)
    assert stored.dtypes == list(ITEM_AUDIT.columns.items())
    assert values(stored, "snapshot_date", "run_id") == [(other_day, "other")]


def test_interrupted_backfill_resumes_after_last_commit(spark, messy_dir, out):
    with stopped_at_commit(2):
        items.audit_item_backfill(
            spark, messy_dir, out, run_id="late history", days_per_commit=20
        )
    store = Store(spark, out)
    assert store.dates(ITEM_AUDIT.name) == [date(2025, 10, day) for day in range(1, 21)]
    [first_inserted_at] = values(
        store.read(ITEM_AUDIT.name).select("inserted_at").distinct(), "inserted_at"
    )

    totals = items.audit_item_backfill(
        spark, messy_dir, out, run_id="late history", days_per_commit=20
    )
    assert_matches_sql(totals, messy_dir, items_sql.AUDIT_ITEM_BACKFILL)
    stored = Store(spark, out).read(ITEM_AUDIT.name)
    assert values(stored, "inserted_at")[0] == first_inserted_at
    last_day_hashes = values(stored.filter("snapshot_date = '2025-10-31'"), "row_hash")
    assert last_day_hashes == values(
        items.audit_item_daily(spark, messy_dir), "row_hash"
    )


def test_audit_check_detects_altered_rows_key_violations_and_days_to_backfill(
    spark, extracts, out
):
    reference_tables = {
        "item": [{}],
        "category": [{}],
        "party_role": [{"role_id": "S1", "role_type": "SELLER"}, {}],
    }
    history = [
        {},
        {"valid_from": "2025-10-30 12:00"},
        {"item_id": "unknown", "seller_id": "C1"},
    ]
    items.audit_item_backfill(
        spark, extracts(item_scd=history), out, first_day=date(2025, 10, 29)
    )
    with Store(spark, out).transaction() as txn:
        altered_status = expr(
            "if(day(snapshot_date) = 29 AND item_id = 'I1', 'BLOCKED', status)"
        )
        txn.replace(
            ITEM_AUDIT.name,
            txn.read(ITEM_AUDIT.name).withColumn("status", altered_status),
        )

    history[2]["valid_to"] = "2025-10-31 12:00"
    data = extracts(item_scd=history, **reference_tables)
    date_range = {"first_day": date(2025, 10, 28), "last_day": date(2025, 10, 31)}
    result = items.audit_item_check(spark, data, audit_dir=out, **date_range)
    count_columns = (
        "row_count",
        "altered_rows",
        "missing_rows",
        "stale_rows",
        "dangling_keys",
        "repeated_items",
    )
    assert values(result, "snapshot_date", *count_columns) == [
        (date(2025, 10, 28), 0, 0, 2, 0, 0, 0),
        (date(2025, 10, 29), 2, 1, 0, 0, 2, 0),
        (date(2025, 10, 30), 3, 0, 0, 0, 2, 1),
        (date(2025, 10, 31), 3, 0, 0, 1, 2, 1),
    ]


def test_scd_merge_accumulates_changes_in_stored_history(spark, extracts, out):
    def merge(price: int, updated_at: str) -> list[tuple]:
        data = extracts(
            item_scd=[{}], item=[{"price": price, "updated_at": updated_at}]
        )
        return values(
            items.item_scd_merge(spark, data, out),
            "valid_from",
            "valid_to",
            "price",
            "is_current",
        )

    january, february, march = (
        parse_utc_timestamp(f"2025-0{month}-01") for month in (1, 2, 3)
    )
    with stopped_at_commit(1):
        merge(999, "2025-01-15")
    first_result = merge(110, "2025-02-01")
    assert (
        first_result
        == merge(110, "2025-02-01")
        == [(january, february, 100, False), (february, None, 110, True)]
    )
    assert merge(120, "2025-03-01") == [
        first_result[0],
        (february, march, 110, False),
        (march, None, 120, True),
    ]
