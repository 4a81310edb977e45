"""Audit jobs: order line matching, monetary unit sampling and per-order dossier exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import dossier, order_audit
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.ledger import open_ledger

DOSSIERS = "order_dossiers"


def order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that were not billed, not ordered, billed twice or billed at a different price."""
    return order_audit.find_order_line_mismatches(open_ledger(spark, data_dir))


def audit_sample_monetary_unit(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: Decimal = Decimal("10000.00"),
    first_point: Decimal = Decimal("5000.00"),
) -> DataFrame:
    """Return a deterministic sample of issued invoices, weighted by invoice amount."""
    return order_audit.sample_by_monetary_unit(
        open_ledger(spark, data_dir), interval, first_point
    )


def order_audit_dossier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one nested document per order as gzipped JSON Lines, and return the totals for each document."""
    exports = ExportDirectory(spark, output_dir)
    exports.write_json(DOSSIERS, dossier.order_dossiers(open_ledger(spark, data_dir)))
    return dossier.compute_dossier_totals(
        exports.read_json(DOSSIERS, dossier.DOSSIER_SCHEMA)
    )
