"""Build one nested audit document per order, with its lines, payments, invoices, invoice lines and taxes.

Each document is a single row, so an order must fit in memory on the executor and in any downstream reader.
An oversized order fails the job; documents are never truncated or split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from tallyward.functions.money import TOTAL_TYPE
from tallyward.model import TABLES
from tallyward.sources.ledger import Ledger


def _nested_array_schema(table: str, *child_fields: str) -> str:
    return f"array<struct<{', '.join([TABLES[table].schema, *child_fields])}>>"


_INVOICE_LINES = _nested_array_schema(
    "invoice_item", f"taxes {_nested_array_schema('tax_calculation')}"
)
DOSSIER_SCHEMA = ", ".join(
    [
        TABLES["order_header"].schema,
        f"order_lines {_nested_array_schema('order_item')}",
        f"payments {_nested_array_schema('payment')}",
        f"invoices {_nested_array_schema('invoice', f'lines {_INVOICE_LINES}')}",
    ]
)


def order_dossiers(ledger: Ledger) -> DataFrame:
    """Build order documents in ``DOSSIER_SCHEMA``. Missing children become empty arrays; orphans are dropped."""
    table = ledger.current().table
    lines = _nest_children(
        table("invoice_item"),
        TABLES["invoice_item"].key,
        taxes=table("tax_calculation"),
    )
    invoices = _nest_children(table("invoice"), ["invoice_id"], lines=lines)
    children = {
        "order_lines": table("order_item"),
        "payments": table("payment"),
        "invoices": invoices,
    }
    return _nest_children(table("order_header"), ["order_id"], **children)


def _nest_children(
    parents: DataFrame, key: Sequence[str], **children: DataFrame
) -> DataFrame:
    """Join each child DataFrame to ``parents`` as a sorted array of structs."""
    nested = parents
    for name, child_df in children.items():
        collected = child_df.groupBy(*key).agg(
            sort_array(collect_list(struct(*child_df.columns))).alias(name)
        )
        nested = nested.join(collected, list(key), "left")
    return nested.select(
        *parents.columns, *(coalesce(name, array()).alias(name) for name in children)
    )


def compute_dossier_totals(dossiers: DataFrame) -> DataFrame:
    """Compute the child record counts and total tax for each document."""
    lines = flatten("invoices.lines")
    taxes = flatten(lines["taxes"])
    arrays = {name: col(name) for name in ("order_lines", "payments", "invoices")}
    arrays.update(invoice_lines=lines, tax_rows=taxes)
    tax_total = aggregate(
        taxes["tax_amount"], lit(0).cast(TOTAL_TYPE), lambda acc, amount: acc + amount
    )
    counts = (
        size(array_col).cast("bigint").alias(name) for name, array_col in arrays.items()
    )
    return dossiers.select(
        "order_id", "order_status", *counts, tax_total.alias("tax_total")
    )
