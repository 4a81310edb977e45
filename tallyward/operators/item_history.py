"""Item history (SCD Type 2): end-of-day snapshots, change capture, and point-in-time validation of sales.

A version is effective over [valid_from, valid_to), where a null end means open-ended. ``is_current`` is never trusted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyward.functions.dates import (
    ONE_DAY,
    Period,
    end_of_day,
    end_of_day_column,
    local_date,
)
from tallyward.functions.money import CENT, TOTAL_TYPE, zero_if_null, total
from tallyward.functions.text import row_hash
from tallyward.model import ACTIVE, ITEM_AUDIT, ITEM_AUDIT_FOREIGN_KEYS
from tallyward.operators.as_of import AsOfTimeline
from tallyward.operators.days import calendar_days
from tallyward.operators.quality import with_dangling_count
from tallyward.operators.relational import (
    semi_join,
    get_latest_records,
    join_lookup,
    union_all,
)
from tallyward.operators.running import (
    detect_hot_groups,
    max_before,
    with_running_aggregates,
)
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

# Item columns stored in a snapshot. The row hash covers these plus the snapshot date, in this order.
SNAPSHOT_COLUMNS = ("item_id", "seller_id", "category_id", "price", "status")
HASHED_COLUMNS = (*SNAPSHOT_COLUMNS, "snapshot_date")

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("seller_id", "category_id", "status", "price", "currency")

SALE_COLUMNS = ("order_id", "order_item_id", "item_id", "created_at")


def _is_effective_between(start: Column | datetime, end: Column | datetime) -> Column:
    """Return whether a version is effective at any point between ``start`` and ``end``, inclusive."""
    return (col("valid_from") <= end) & (
        col("valid_to").isNull() | (col("valid_to") > start)
    )


def _is_effective_at_close(day: Column, time_zone: str) -> Column:
    day_end = end_of_day_column(day, time_zone)
    return _is_effective_between(day_end, day_end)


def _explode_by_day(history: DataFrame, period: Period, time_zone: str) -> DataFrame:
    """Explode each version by ``snapshot_date`` within the period, from its start date to the day after it ends."""
    start_date = greatest(local_date("valid_from", time_zone), lit(period.start))
    end_date = least(
        date_add(local_date("valid_to", time_zone), 1), lit(period.last_day)
    )
    return history.filter(start_date <= end_date).withColumn(
        "snapshot_date", explode(sequence(start_date, end_date))
    )


def get_end_of_day_snapshots(
    history: DataFrame, period: Period, time_zone: str
) -> DataFrame:
    """Return the versions effective at 23:59:59 local time on each day of the period, in one scan with no shuffle.

    Overlapping versions are not deduplicated, so the snapshot reflects the history as stored.
    """
    start_ts, end_ts = (
        end_of_day(day, time_zone) for day in (period.start, period.last_day)
    )
    return (
        _explode_by_day(
            history.filter(_is_effective_between(start_ts, end_ts)), period, time_zone
        )
        .filter(_is_effective_at_close(col("snapshot_date"), time_zone))
        .select("snapshot_date", *SNAPSHOT_COLUMNS)
    )


def with_row_hash(
    df: DataFrame, columns: Sequence[str], output_column: str = "row_hash"
) -> DataFrame:
    return df.withColumn(output_column, row_hash(df.schema, columns))


def build_audit_rows(
    history: DataFrame, period: Period, run_id: str, time_zone: str
) -> DataFrame:
    """Build snapshots in the audit table schema. A rerun differs only in ``run_id`` and ``inserted_at``."""
    run_metadata = {"run_id": lit(run_id), "inserted_at": current_timestamp()}
    snapshots = with_row_hash(
        get_end_of_day_snapshots(history, period, time_zone), HASHED_COLUMNS
    )
    return snapshots.withColumns(run_metadata).select(*ITEM_AUDIT.columns)


def compute_snapshot_totals(audit: DataFrame, period: Period) -> DataFrame:
    """Compute the audit table's control totals for each day of the period, including days with no rows."""
    days = calendar_days(audit.sparkSession, period).toDF("snapshot_date")
    return (
        union_all([audit.filter(period.contains("snapshot_date")), days])
        .groupBy("snapshot_date")
        .agg(
            count("row_hash").alias("row_count"),
            count_distinct("item_id").alias("item_count"),
            count_if(col("status") == ACTIVE).alias("active_rows"),
            total("price").alias("price_total"),
        )
    )


def validate_audit_snapshots(
    audit: DataFrame, ledger: Ledger, period: Period, time_zone: str
) -> DataFrame:
    """Count rule violations in the stored audit rows, and their differences from the current history, per day.

    ``altered_rows`` no longer match their own hash. ``missing_rows`` and ``stale_rows`` are those that a
    rebuild would add and remove, so a day with either needs a backfill.
    """
    expected = with_row_hash(
        get_end_of_day_snapshots(ledger.table("item_scd"), period, time_zone),
        HASHED_COLUMNS,
    )
    stored = with_row_hash(
        audit.filter(period.contains("snapshot_date")), HASHED_COLUMNS, "recomputed"
    )
    stored = with_dangling_count(stored, ledger, ITEM_AUDIT_FOREIGN_KEYS)
    counts_by_hash = (
        union_all([stored, expected.withColumn("is_expected", lit(True))])
        .groupBy("snapshot_date", "item_id", "row_hash")
        .agg(
            count("recomputed").alias("row_count"),
            count("is_expected").alias("expected"),
            count_if(col("recomputed") != col("row_hash")).alias("altered_rows"),
            F.sum("dangling_keys").alias("dangling_keys"),
        )
        .withColumn(
            "missing_rows", greatest(col("expected") - col("row_count"), lit(0))
        )
        .withColumn("stale_rows", greatest(col("row_count") - col("expected"), lit(0)))
    )
    metric_columns = (
        "row_count",
        "altered_rows",
        "missing_rows",
        "stale_rows",
        "dangling_keys",
    )
    sum_exprs = [zero_if_null(F.sum(name)).alias(name) for name in metric_columns]
    days = calendar_days(audit.sparkSession, period).toDF("snapshot_date")
    return (
        union_all(
            [counts_by_hash.groupBy("snapshot_date", "item_id").agg(*sum_exprs), days]
        )
        .groupBy("snapshot_date")
        .agg(*sum_exprs, count_if(col("row_count") > 1).alias("repeated_items"))
    )


def find_snapshot_changes(
    history: DataFrame, period: Period, time_zone: str
) -> DataFrame:
    """Find items whose end-of-day price or status differs from the previous day, for each day of the period."""
    start_ts, end_ts = (
        end_of_day(day, time_zone) for day in (period.start - ONE_DAY, period.last_day)
    )
    effective_versions = history.filter(_is_effective_between(start_ts, end_ts))
    # Most items have no version that starts or ends in the period, so filter them out before exploding by day.
    changed_versions = effective_versions.filter(
        (col("valid_from") > start_ts) | (col("valid_to") <= end_ts)
    )
    was_effective, is_effective = (
        _is_effective_at_close(date_sub("snapshot_date", lag), time_zone)
        for lag in (1, 0)
    )
    version = struct("valid_from", struct("price", "status").alias("state"))
    states = (
        _explode_by_day(
            semi_join(effective_versions, changed_versions, "item_id"),
            period,
            time_zone,
        )
        .filter(was_effective | is_effective)
        .groupBy("snapshot_date", "item_id")
        .agg(
            F.max(when(was_effective, version))["state"].alias("old"),
            F.max(when(is_effective, version))["state"].alias("new"),
        )
    )
    old, new = col("old"), col("new")
    return states.filter(~old.eqNullSafe(new)).select(
        "snapshot_date",
        "item_id",
        when(old.isNull(), "ADDED")
        .when(new.isNull(), "REMOVED")
        .otherwise("CHANGED")
        .alias("change_type"),
        old["price"].alias("old_price"),
        new["price"].alias("new_price"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
    )


def find_interval_violations(history: DataFrame) -> DataFrame:
    """Find validity intervals that are empty, overlap the item's earlier intervals, or leave a gap after them."""
    intervals = history.select("item_id", "valid_from", "valid_to").distinct()
    is_empty = coalesce(col("valid_to") <= col("valid_from"), lit(False))
    # Sort a null (open-ended) valid_to after every timestamp.
    end = struct(
        col("valid_to").isNull().alias("is_open"), col("valid_to").alias("until")
    )
    coverage = with_running_aggregates(
        intervals.withColumn("end", end),
        ["item_id"],
        ["valid_from", "end"],
        hot=detect_hot_groups(history, "item_id"),
        covered=max_before(when(~is_empty, col("end"))),
    )
    finding = (
        when(is_empty, "EMPTY")
        .when(
            col("covered.is_open") | (col("valid_from") < col("covered.until")),
            "OVERLAP",
        )
        .when(col("valid_from") > col("covered.until"), "GAP")
    )
    return coverage.select(
        *intervals.columns,
        finding.alias("finding"),
        when(~is_empty, col("covered.until")).alias("covered_until"),
    ).filter(col("finding").isNotNull())


def merge_scd2_changes(ledger: Ledger) -> DataFrame:
    """Return the full history, adding a version for each item that is new or has changed since its latest one."""
    history = ledger.current().table("item_scd")
    latest_versions = get_latest_records(history, ["item_id"], ["valid_from"]).select(
        "item_id",
        col("valid_from").alias("recorded_at"),
        struct(*TRACKED_COLUMNS).alias("recorded"),
    )
    items = ledger.current().table("item", "item_id", *TRACKED_COLUMNS, "updated_at")
    has_changed = (col("updated_at") > col("recorded_at")) & (
        struct(*TRACKED_COLUMNS) != col("recorded")
    )
    changes = materialize(
        items.join(latest_versions, "item_id", "left")
        .filter(col("recorded").isNull() | has_changed)
        .select(*items.columns)
    )
    new_versions = changes.withColumnRenamed("updated_at", "valid_from").withColumn(
        "is_current", lit(True)
    )
    updated_history = join_lookup(
        history, changes.select("item_id", "updated_at"), "item_id", "left"
    ).withColumns(
        {
            "valid_to": least("valid_to", "updated_at"),
            "is_current": col("is_current") & col("updated_at").isNull(),
        }
    )
    return union_all([updated_history, new_versions]).select(*history.columns)


def find_price_mismatches(
    lines: DataFrame, history: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Find order lines whose unit price is missing or does not match the list price effective at order time."""
    lines = lines.select(*SALE_COLUMNS, "unit_price")
    price_gap = (col("unit_price") - col("version.price")).cast(TOTAL_TYPE)
    finding = (
        when(col("version").isNull(), "NO_VERSION")
        .when(col("unit_price").isNull(), "NO_PRICE")
        .when(price_gap > tolerance, "ABOVE_LIST")
        .when(price_gap < -tolerance, "BELOW_LIST")
    )
    return (
        AsOfTimeline.of(history, "item_id", ["price"])
        .with_version(lines, "created_at")
        .withColumns(
            {
                "list_price": col("version.price"),
                "price_gap": price_gap,
                "finding": finding,
            }
        )
        .filter(col("finding").isNotNull())
        .drop("created_at", "version")
    )


def build_status_timeline(history: DataFrame) -> AsOfTimeline:
    return AsOfTimeline.of(history, "item_id", ["status"])


def inactive_sales(lines: DataFrame, status_timeline: AsOfTimeline) -> DataFrame:
    """Find order lines for items that had a status other than ACTIVE at order time."""
    lines = lines.select(*SALE_COLUMNS)
    return (
        status_timeline.with_version(lines, "created_at")
        .filter(col("version.status") != ACTIVE)
        .select(
            *lines.columns,
            col("version.status").alias("item_status"),
            "version.valid_from",
        )
    )
