"""Reporting periods and date arithmetic. Dates are in UTC."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    to_date,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
)

ONE_DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.end <= self.start:
            raise ValueError(f"the period {self} holds no day")

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def __contains__(self, day: date) -> bool:
        return (self.start is None or self.start <= day) and (
            self.end is None or day < self.end
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2025-10-01..2025-11-01``, where either date may be left out."""
        start, end = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return cls(start, end)

    @classmethod
    def through(cls, first_day: date, last_day: date) -> Period:
        return cls(first_day, last_day + ONE_DAY)

    @classmethod
    def full_months_before(cls, day: date, months: int) -> Period:
        """Return the period covering the ``months`` full calendar months before the month of ``day``."""
        first_of_month = day.replace(day=1)
        return cls(add_months(first_of_month, -months), first_of_month)

    @classmethod
    def months_through(cls, day: date, months: int) -> Period:
        """Return the period from ``months`` months before ``day`` through ``day``, both inclusive."""
        return cls.through(add_months(day, -months), day)

    @classmethod
    def days_through(cls, day: date, days: int) -> Period:
        """Return the period covering ``day`` and the preceding ``days`` days."""
        return cls.through(day - timedelta(days=days), day)

    @property
    def last_day(self) -> date:
        return self.end - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def contains(self, column: str) -> Column:
        """Build a range predicate on a date or timestamp column that can be pushed down to the Parquet scan."""
        predicate = lit(True)
        if self.start:
            predicate &= col(column) >= lit(self.start)
        if self.end:
            predicate &= col(column) < lit(self.end)
        return predicate


ALL_TIME = Period()


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def next_midnight_utc(day: date) -> datetime:
    return datetime.combine(day + ONE_DAY, time(), UTC)


def end_of_day(day: date, time_zone: str) -> datetime:
    """Return 23:59:59 local time in UTC. If a DST transition makes it ambiguous, use the first occurrence."""
    return datetime.combine(day, time(23, 59, 59), ZoneInfo(time_zone)).astimezone(UTC)


def end_of_day_column(day: Column, time_zone: str) -> Column:
    """Compute ``end_of_day`` for a date column."""
    local_timestamp = timestamp_seconds(
        (unix_date(day) + 1).cast("bigint") * SECONDS_PER_DAY - 1
    )
    return to_utc_timestamp(local_timestamp, time_zone)


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    return to_date(from_utc_timestamp(timestamp, time_zone))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def month_index(column: Column | str) -> Column:
    """Return a sequential month number, for range window frames and detecting consecutive months."""
    return F.year(column) * 12 + F.month(column)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR
