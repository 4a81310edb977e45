"""The reporting star schema. Fact tables keep their source grain and retain rows with a missing parent."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    last_day,
    lit,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from tallyward.functions.dates import month_start
from tallyward.functions.money import line_net_amount
from tallyward.operators.relational import join_lookup
from tallyward.sources.ledger import Ledger
from tallyward.sources.warehouse import split_party_roles

# Maps each fact table to its source model table.
FACT_SOURCES = {
    "f_order": "order_header",
    "f_order_item": "order_item",
    "f_payment": "payment",
    "f_invoice_item": "invoice_item",
    "f_tax": "tax_calculation",
}
RECON_FACT = "f_order_recon"
DATE_DIMENSION = "dim_date"


def control_amounts() -> dict[str, Column]:
    """Return the amounts summed as control totals to validate fact tables against their sources."""
    return {
        "f_order_item": line_net_amount(),
        "f_payment": col("paid_amount"),
        "f_invoice_item": col("net_amount"),
        "f_tax": col("tax_amount"),
        RECON_FACT: col("diff"),
    }


def build_dimensions(ledger: Ledger) -> dict[str, DataFrame]:
    """Build all dimensions except ``dim_date``, adding party columns to roles and parent names to categories."""
    ledger = ledger.current()
    parties = ledger.table("party")
    categories = ledger.table("category")
    party_attributes = parties.withColumnsRenamed(
        {"created_at": "party_created_at", "updated_at": "party_updated_at"}
    )
    parent_categories = categories.select("category_id", "category_name").toDF(
        "parent_id", "parent_name"
    )
    return {
        "dim_party": parties,
        **{
            f"dim_{name}": _denormalize(role_table, party_attributes, "party_id")
            for name, role_table in split_party_roles(
                ledger.table("party_role")
            ).items()
        },
        "dim_category": _denormalize(categories, parent_categories, "parent_id"),
        "dim_item_scd": ledger.table("item_scd"),
    }


def _denormalize(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(df, lookup, join_key, "left").select(
        *dict.fromkeys(df.columns + lookup.columns)
    )


def build_date_dimension(
    spark: SparkSession, fact_dates: Collection[date]
) -> DataFrame:
    """Build the date dimension with one row per day from the earliest to the latest fact partition date."""
    start_date, end_date = (
        lit(bound_fn(fact_dates, default=None)).cast("date") for bound_fn in (min, max)
    )
    days = spark.range(1, numPartitions=1).select(
        explode(sequence(start_date, end_date)).alias("day")
    )
    return days.withColumns(
        {
            "month": month_start("day"),
            "year": year("day"),
            "quarter": quarter("day"),
            "iso_week": weekofyear("day"),
            "iso_weekday": weekday("day") + 1,
            "is_month_end": col("day") == last_day("day"),
        }
    )
