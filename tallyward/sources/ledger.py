"""Access to the input tables used by the operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.dates import ALL_TIME, Period
from tallyward.model import (
    ALERTS,
    APPROVED,
    BUSINESS_DATE,
    ISSUED,
    MODEL_TABLES,
    TABLES,
    TableSpec,
)
from tallyward.operators.relational import get_latest_records
from tallyward.session import configure
from tallyward.sources.extracts import read_extract
from tallyward.sources.store import Store
from tallyward.sources.warehouse import table_exists, read_table


@dataclass(frozen=True)
class Ledger:
    """A storage-independent view of the model tables.

    By default, a ledger returns all source rows, including duplicates and older versions. ``current()`` returns
    a view deduplicated by logical key, so any operator can run on either raw or deduplicated data.
    """

    load: Callable[[str], DataFrame]
    # Tables read from a warehouse, which are already deduplicated by key.
    stored: frozenset[str] = frozenset()
    current_only: bool = False

    @classmethod
    def of(cls, **tables: DataFrame) -> Ledger:
        """Create a ledger from DataFrames keyed by table name."""
        for df in tables.values():
            configure(df.sparkSession)
        return cls(tables.__getitem__)

    def current(self) -> Ledger:
        """Keep the latest record per key. Ties are broken by the remaining columns in schema order, descending."""
        return replace(self, current_only=True)

    def table(
        self, name: str, *columns: str, during: Period = ALL_TIME, **filters: str
    ) -> DataFrame:
        """Read ``columns`` (default: all) for rows within the ``during`` period that match the equality ``filters``."""
        spec = TABLES[name]
        output_columns = list(columns or spec.columns)
        df = self.load(name)
        if self.current_only and name not in self.stored:
            df = _current_rows(
                df,
                spec,
                {
                    *output_columns,
                    *filters,
                    *([spec.dated_by] if during != ALL_TIME else []),
                },
            )
        if during != ALL_TIME:
            df = df.filter(
                during.contains(
                    BUSINESS_DATE if BUSINESS_DATE in df.columns else spec.dated_by
                )
            )
        for column, value in filters.items():
            df = df.filter(col(column) == value)
        return df if df.columns == output_columns else df.select(*output_columns)

    def issued_invoices(self, *columns: str, during: Period = ALL_TIME) -> DataFrame:
        return self.table("invoice", *columns, during=during, invoice_status=ISSUED)

    def approved_payments(self, *columns: str, during: Period = ALL_TIME) -> DataFrame:
        return self.table("payment", *columns, during=during, payment_status=APPROVED)


def open_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Open a ledger over ``data_dir``, which contains either raw extracts or a loaded warehouse.

    For warehouse tables, period filters prune partitions and ``current()`` is a no-op.
    """
    store = Store(spark, data_dir)
    tables = [*(spec.name for spec in MODEL_TABLES), ALERTS]
    stored_tables = frozenset(table for table in tables if table_exists(store, table))

    @cache
    def load_table(table: str) -> DataFrame:
        return (
            read_table(store, table)
            if table in stored_tables
            else read_extract(spark, data_dir, table)
        )

    return Ledger(load_table, stored_tables)


def _current_rows(
    df: DataFrame, spec: TableSpec, required_columns: set[str]
) -> DataFrame:
    # Tie-breakers after the last required column cannot affect the required values, so they are pruned.
    last_required_index = max(
        (i for i, name in enumerate(spec.precedence) if name in required_columns),
        default=0,
    )
    return get_latest_records(df, spec.key, spec.precedence[: last_required_index + 1])
