"""Strategies for merging a batch into a stored table without a full rewrite."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame

from tallyward.scratch import materialize
from tallyward.sources.store import TableLayout, Snapshot, Transaction, empty_dataframe

# Reduces rows to one per key, preserving the schema. Merging incrementally must match merging all rows at once.
MergeFunction = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def collect_distinct_dates(
    rows: DataFrame, date_col: Column | str
) -> list[date | None]:
    """Collect the distinct dates to the driver. This is safe because dates have low cardinality."""
    return [row[0] for row in rows.select(date_col).distinct().collect()]


def upsert(
    txn: Transaction,
    table: str,
    df: DataFrame,
    *,
    key: Sequence[str],
    combine: MergeFunction,
    layout: TableLayout,
) -> None:
    """Upsert a batch into a date-partitioned table, rewriting only the affected partitions.

    These are the batch's own partitions plus any that already contain its keys, because an update
    can move a row to another date. Best suited to read-heavy tables.
    """
    if layout.partition_by is None:
        raise ValueError(f"{table} has no date to merge by")
    if table not in txn:
        txn.replace(table, combine(df), layout)
        return
    updates_df = materialize(combine(df))
    date_col = layout.partition_by
    matched_df = txn.read(table).join(updates_df, list(key), "left_semi")
    dates = collect_distinct_dates(
        matched_df.select(date_col).union(updates_df.select(date_col)), date_col
    )
    txn.replace_partitions(
        table, combine(txn.read(table, dates).unionByName(updates_df)), layout, dates
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table where each batch reads and writes only the partitions it specifies."""

    name: str
    layout: TableLayout
    appends_per_date: int = 16

    def read(
        self, snapshot: Snapshot, dates: Collection[date | None], like: DataFrame
    ) -> DataFrame:
        """Read the given partitions, or return an empty DataFrame with the schema of ``like`` if the table is missing.

        The result and anything derived from it always use the store's session. A stateful stream's own session
        has AQE disabled, so it would skip the shuffle by date and write one file per task and date.
        """
        return (
            snapshot.read(self.name, dates)
            if self.name in snapshot
            else empty_dataframe(snapshot.spark, like.schema)
        )

    def rewrite(
        self, txn: Transaction, dates: Collection[date | None], rows: DataFrame
    ) -> None:
        txn.replace_partitions(self.name, rows, self.layout, dates)

    def add(
        self, txn: Transaction, rows: DataFrame, combine: MergeFunction = keep_all
    ) -> None:
        """Append rows, then compact any partition that spans more than ``appends_per_date`` directories."""
        txn.append(self.name, rows, self.layout)
        dirs_per_date = Counter(
            path.rpartition("=")[2] for path in txn.paths(self.name)
        )
        if dates_to_compact := [
            day
            for day in txn.dates(self.name)
            if dirs_per_date[str(day)] > self.appends_per_date
        ]:
            self.rewrite(
                txn, dates_to_compact, combine(txn.read(self.name, dates_to_compact))
            )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each batch and merges the appends at read time.

    Write amplification is low, which suits streaming. Tiered compaction keeps reads cheap: every ``fan_in``
    appends are compacted into one, every ``fan_in`` of those are compacted again, and so on.
    """

    name: str
    combine: MergeFunction = keep_all
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError(f"cannot combine appends {self.fan_in} at a time")

    def add(self, txn: Transaction, batch_df: DataFrame) -> None:
        counter_key = f"batches/{self.name}"
        batch_count = txn.note(counter_key, 0) + 1
        txn.set_note(counter_key, batch_count)
        while batch_count % self.fan_in == 0:
            batch_df = txn.take_back(self.name, self.fan_in - 1).unionByName(batch_df)
            batch_count //= self.fan_in
        txn.append(self.name, self.combine(batch_df))

    def restart(self, txn: Transaction, rows: DataFrame) -> None:
        """Overwrite the table and reset its batch counter."""
        txn.set_note(f"batches/{self.name}", 1)
        txn.replace(self.name, self.combine(rows))

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the merged rows. ``only`` is an optional DataFrame of keys to filter by before merging."""
        rows = snapshot.read(self.name)
        if only is not None:
            rows = rows.join(only.distinct(), only.columns, "left_semi")
        return self.combine(rows) if len(snapshot.paths(self.name)) > 1 else rows
