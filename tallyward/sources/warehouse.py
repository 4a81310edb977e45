"""Read and write model tables in a store: one row per key, partitioned by business date, sorted by join keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from tallyward.model import BUSINESS_DATE, ROLE_TABLES, TABLES, TableSpec
from tallyward.operators.relational import get_latest_records, union_all
from tallyward.sources.merges import upsert
from tallyward.sources.store import TableLayout, Snapshot, Transaction


def get_table_layout(spec: TableSpec) -> TableLayout:
    return TableLayout(
        spec.partition_column, spec.cluster_by, seldom_repeated=spec.seldom_repeated
    )


def with_business_date(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.partition_column != BUSINESS_DATE:
        return df
    return df.withColumn(BUSINESS_DATE, to_date(spec.dated_by))


def split_party_roles(roles: DataFrame) -> dict[str, DataFrame]:
    """Split party_role into the customer and seller tables."""
    return {
        table: roles.filter(col("role_type") == role)
        .drop("role_type")
        .withColumnRenamed("role_id", id_column)
        for role, table, id_column in ROLE_TABLES
    }


def write_table(
    txn: Transaction, table: str, df: DataFrame, *, is_balanced: bool = False
) -> None:
    """Create or replace a model table. ``df`` must have unique keys. See ``TableLayout`` for ``is_balanced``."""
    spec = TABLES[table]
    outputs = (
        split_party_roles(df)
        if table == "party_role"
        else {table: with_business_date(df, spec)}
    )
    for name, output_df in outputs.items():
        txn.replace(
            name, output_df, replace(get_table_layout(spec), is_balanced=is_balanced)
        )


def merge_into_table(txn: Transaction, table: str, batch: DataFrame) -> None:
    """Upsert a batch into a date-partitioned model table, creating the table if it does not exist.

    The version kept for each key depends only on the row values, so merges are idempotent and order-independent.
    """
    spec = TABLES[table]
    upsert(
        txn,
        table,
        with_business_date(batch.select(*spec.columns), spec),
        key=spec.key,
        combine=lambda df: get_latest_records(df, spec.key, spec.precedence),
        layout=get_table_layout(spec),
    )


def table_exists(store: Snapshot, table: str) -> bool:
    if table == "party_role":
        return all(role_table in store for _, role_table, _ in ROLE_TABLES)
    return table in store


def read_table(store: Snapshot, table: str) -> DataFrame:
    """Read a stored model table with the columns of its extract, plus its business date."""
    if table != "party_role":
        return store.read(table)
    return union_all(
        store.read(role_table)
        .withColumnRenamed(id_column, "role_id")
        .withColumn("role_type", lit(role))
        for role, role_table, id_column in ROLE_TABLES
    )
