"""Jobs that check party identities and analyze trading relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import parties
from tallyward.sources.ledger import open_ledger


def invoice_party_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issued invoices whose buyer or seller does not match the order's customer or seller."""
    return parties.find_party_mismatches(open_ledger(spark, data_dir))


def shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs registered to more than one party."""
    return parties.find_shared_tax_ids(open_ledger(spark, data_dir))


def self_dealing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issued invoices whose buyer and seller are the same party or share a tax ID."""
    return parties.find_self_dealing_invoices(open_ledger(spark, data_dir))


def related_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of parties linked by shared tax IDs or reciprocal invoicing."""
    return parties.find_related_party_groups(open_ledger(spark, data_dir))


def circular_invoicing(
    spark: SparkSession, data_dir: str, *, max_links: int = 6
) -> DataFrame:
    """Find parties in invoice cycles of at most ``max_links`` edges."""
    return parties.find_invoice_cycles(open_ledger(spark, data_dir), max_links)


def party_risk_propagation(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each party by propagating chargeback risk through the graph of trading partners."""
    return parties.score_chargeback_risk(
        open_ledger(spark, data_dir), iterations, damping
    )
