"""Sessionization of customer orders to detect bursts, a sign of split purchases or money laundering.

A session ends when inactivity exceeds the session gap, so orders in the same gap-sized time slot always share
a session. Windows therefore run over slots rather than orders, and their size is bounded by the time range
regardless of how many orders a customer places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    sequence,
    timestamp_add,
    to_date,
    unix_seconds,
)

from tallyward.functions.dates import MICROS_PER_SECOND, micros_between
from tallyward.operators.relational import semi_join, union_all
from tallyward.scratch import materialize

ORDER_EVENT = ("customer_id", "created_at", "order_id", "seller_id")
BURST_SCHEMA = "customer_id string, first_at timestamp, last_at timestamp, orders bigint, sellers bigint"

_SLOT_KEY = ["customer_id", "slot"]


@dataclass(frozen=True)
class BurstRule:
    """A burst is a session with at least ``min_orders`` distinct orders."""

    gap_minutes: int
    min_orders: int

    def slot_of(self, timestamp_column: str) -> Column:
        return floor(unix_seconds(timestamp_column) / (self.gap_minutes * 60))


def with_earlier_orders(new_orders: DataFrame, earlier_orders: DataFrame) -> DataFrame:
    """Union ``new_orders``, flagged ``is_new``, with the ``earlier_orders`` of the same customers."""
    return union_all(
        [
            semi_join(earlier_orders, new_orders, "customer_id"),
            new_orders.withColumn("is_new", lit(True)),
        ]
    )


def find_changed_sessions(orders: DataFrame, rule: BurstRule) -> DataFrame:
    """Return the time slots of every session that contains a new order.

    Each slot has its ``first`` and ``last`` order time, its ``session`` number and the session's total ``rows``.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    session_window = Window.partitionBy("customer_id", "session")
    inactivity_micros = micros_between(lag("last").over(customer_window), "first")
    return materialize(
        orders.groupBy("customer_id", rule.slot_of("created_at").alias("slot"))
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            count("*").alias("rows"),
            count("is_new").alias("new_rows"),
        )
        .withColumn(
            "opens_session",
            inactivity_micros > rule.gap_minutes * 60 * MICROS_PER_SECOND,
        )
        .withColumn("session", count_if("opens_session").over(customer_window))
        .withColumns(
            {name: F.sum(name).over(session_window) for name in ("rows", "new_rows")}
        )
        .filter(col("new_rows") > 0)
        .select(*_SLOT_KEY, "first", "last", "session", "rows")
    )


def candidate_session_dates(rule: BurstRule) -> Column:
    """Return the dates on which an order could share a session with a slot from ``find_changed_sessions``."""
    gap = lit(rule.gap_minutes)
    earliest = timestamp_add("MINUTE", -gap, "first")
    latest = timestamp_add("MINUTE", gap, "last")
    return sequence(to_date(earliest), to_date(latest))


def update_bursts(
    existing_bursts: DataFrame,
    orders: DataFrame,
    changed_sessions: DataFrame,
    rule: BurstRule,
) -> DataFrame:
    """Recompute the bursts in ``changed_sessions`` from ``orders`` and upsert them into ``existing_bursts``."""
    changed_sessions = changed_sessions.filter(col("rows") >= rule.min_orders).select(
        *_SLOT_KEY, "session"
    )
    unchanged_bursts = existing_bursts.withColumn(
        "slot", rule.slot_of("first_at")
    ).join(changed_sessions, _SLOT_KEY, "left_anti")
    return unchanged_bursts.drop("slot").unionByName(
        _aggregate_bursts(orders, changed_sessions, rule)
    )


def _aggregate_bursts(
    orders: DataFrame, sessions: DataFrame, rule: BurstRule
) -> DataFrame:
    return (
        orders.withColumn("slot", rule.slot_of("created_at"))
        .join(sessions, _SLOT_KEY)
        .groupBy("customer_id", "session")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count_distinct("order_id").alias("orders"),
            count_distinct("seller_id").alias("sellers"),
        )
        .filter(col("orders") >= rule.min_orders)
        .drop("session")
    )
