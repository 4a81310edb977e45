"""Warehouse jobs: full load, incremental invoice upsert and star schema build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyward.defaults import INVOICE_BATCHES
from tallyward.functions.dates import Period
from tallyward.functions.money import TOTAL_TYPE, total
from tallyward.model import BUSINESS_DATE, MODEL_TABLES, TABLES, TableSpec
from tallyward.operators import star_schema
from tallyward.operators.dated_versions import deduplicate_and_partition_by_date
from tallyward.operators.quality import split_rejects
from tallyward.operators.reconciliation import order_recon
from tallyward.operators.relational import get_latest_records, union_all
from tallyward.operators.star_schema import DATE_DIMENSION, FACT_SOURCES, RECON_FACT
from tallyward.scratch import scratch_scope
from tallyward.session import run_concurrently
from tallyward.sources.extracts import read_and_cast_extract
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.store import (
    UNPARTITIONED,
    TableLayout,
    Snapshot,
    open_output_store,
)
from tallyward.sources.warehouse import (
    get_table_layout,
    merge_into_table,
    read_table,
    with_business_date,
    write_table,
)

QUARANTINE_TABLE = "quarantine"


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw extracts into typed, deduplicated tables and return load statistics for each table.

    Rows missing a required value are quarantined with a rejection reason. All tables are overwritten in
    one commit, so an interrupted load leaves the existing warehouse unchanged.
    """
    store = open_output_store(spark, output_dir, "warehouse")
    with scratch_scope(), store.transaction() as txn:

        def load_table(spec: TableSpec) -> tuple[int, DataFrame]:
            extract_df = read_and_cast_extract(spark, data_dir, spec.name)
            valid_df, rejected_df = split_rejects(extract_df, spec)
            row_count = extract_df.count()
            if spec.dated_by:
                latest_df = deduplicate_and_partition_by_date(
                    with_business_date(valid_df, spec), spec, row_count
                )
                write_table(txn, spec.name, latest_df, is_balanced=True)
            else:
                write_table(
                    txn,
                    spec.name,
                    get_latest_records(valid_df, spec.key, spec.precedence),
                )
            return row_count, rejected_df

        read_counts, rejected_dfs = zip(
            *run_concurrently(spark, load_table, MODEL_TABLES)
        )
        txn.replace(QUARANTINE_TABLE, union_all(rejected_dfs))

    load_stats_df = union_all(
        read_table(store, spec.name).agg(
            lit(spec.name).alias("table_name"),
            lit(read_count).cast("bigint").alias("rows_read"),
            count("*").alias("rows_written"),
            *_date_range(spec.partition_column),
        )
        for spec, read_count in zip(MODEL_TABLES, read_counts)
    )
    reject_counts_df = (
        store.read(QUARANTINE_TABLE)
        .groupBy("table_name")
        .agg(count("*").alias("rows_rejected"))
    )
    superseded = (col("rows_read") - col("rows_rejected") - col("rows_written")).alias(
        "rows_superseded"
    )
    return (
        load_stats_df.join(reject_counts_df, "table_name", "left")
        .fillna({"rows_rejected": 0})
        .select(
            "table_name",
            "rows_read",
            "rows_rejected",
            superseded,
            "rows_written",
            "first_date",
            "last_date",
        )
    )


def _date_range(column: str | None) -> list[Column]:
    date_col = col(column) if column else lit(None).cast("date")
    return [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]


def invoice_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    updated: Sequence[Period] = INVOICE_BATCHES,
) -> DataFrame:
    """Upsert the invoices updated in each period into the stored invoice table and return that table.

    Each period is committed separately. Periods may overlap, repeat or arrive out of order.
    """
    invoices_df = open_ledger(spark, data_dir).table("invoice")
    store = open_output_store(spark, output_dir, "invoices")
    for period in updated:
        with store.transaction() as txn:
            merge_into_table(
                txn, "invoice", invoices_df.filter(period.contains("updated_at"))
            )
    return store.read("invoice")


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the star schema's fact and dimension tables in one commit and return their control totals."""
    ledger = open_ledger(spark, data_dir).current()
    store = open_output_store(spark, output_dir, "star-schema")
    tables = {
        fact: (
            with_business_date(ledger.table(source), TABLES[source]),
            get_table_layout(TABLES[source]),
        )
        for fact, source in FACT_SOURCES.items()
    }
    tables.update(
        {
            name: (df, UNPARTITIONED)
            for name, df in star_schema.build_dimensions(ledger).items()
        }
    )
    date_columns = {
        **dict.fromkeys(FACT_SOURCES, BUSINESS_DATE),
        RECON_FACT: "order_date",
    }
    with store.transaction() as txn:
        run_concurrently(spark, lambda name: txn.replace(name, *tables[name]), tables)
        billing_ledger = Ledger.of(
            order_header=txn.read("f_order"),
            payment=txn.read("f_payment"),
            invoice=ledger.table("invoice"),
        )
        txn.replace(
            RECON_FACT,
            order_recon(billing_ledger),
            TableLayout("order_date", ("seller_id", "order_id")),
        )
        fact_dates = [day for fact in date_columns for day in txn.dates(fact)]
        txn.replace(DATE_DIMENSION, star_schema.build_date_dimension(spark, fact_dates))
    date_columns[DATE_DIMENSION] = "day"
    written_tables = [*tables, RECON_FACT, DATE_DIMENSION]
    return union_all(
        _control_totals(store, name, date_columns.get(name)) for name in written_tables
    )


def _control_totals(
    snapshot: Snapshot, table: str, date_column: str | None
) -> DataFrame:
    measure = star_schema.control_amounts().get(table)
    return snapshot.read(table).agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        *_date_range(date_column),
        (lit(None).cast(TOTAL_TYPE) if measure is None else total(measure)).alias(
            "amount_total"
        ),
    )
