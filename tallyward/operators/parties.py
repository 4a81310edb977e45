"""Invoice party checks: shared tax identities, party mismatches, and billing graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from tallyward.functions.text import clean_tax_id
from tallyward.model import CHARGEBACK, CUSTOMER, SELLER
from tallyward.operators import graphs
from tallyward.operators.relational import count_duplicates, semi_join, join_lookup
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

_TAX_IDENTITY_KEY = ("tax_id_type", "clean_tax_id")


def find_party_mismatches(ledger: Ledger) -> DataFrame:
    """Return a row for each buyer or seller on an issued invoice that does not match the order's customer or seller."""
    ledger = ledger.current()
    invoices = ledger.issued_invoices(
        "invoice_id", "order_id", "buyer_party_id", "seller_party_id"
    )
    orders = ledger.table("order_header", "order_id", "customer_id", "seller_id")
    unpivoted_sides = stack(
        lit(2),
        *(lit("BUYER"), col("buyer_party_id"), lit(CUSTOMER), col("customer_id")),
        *(lit("SELLER"), col("seller_party_id"), lit(SELLER), col("seller_id")),
    ).alias("side", "invoiced_party_id", "role_type", "role_id")
    invoice_parties = join_lookup(invoices, orders, "order_id").select(
        "invoice_id", "order_id", unpivoted_sides
    )
    roles = ledger.table("party_role", "role_id", "role_type", "party_id")
    return (
        join_lookup(invoice_parties, roles, ["role_id", "role_type"], "left")
        .filter(~col("invoiced_party_id").eqNullSafe(col("party_id")))
        .select(
            "invoice_id",
            "side",
            "order_id",
            "invoiced_party_id",
            col("party_id").alias("expected_party_id"),
        )
    )


def _find_shared_identities(ledger: Ledger) -> DataFrame:
    """Find parties that share a tax identity, using the earliest-created one as the master record."""
    identities = (
        ledger.current()
        .table("party")
        .select(
            "party_id",
            "created_at",
            "tax_id_type",
            clean_tax_id("tax_id").alias("clean_tax_id"),
        )
        .filter(col("clean_tax_id").isNotNull())
    )
    identity_groups = identities.groupBy(*_TAX_IDENTITY_KEY).agg(
        count("*").alias("parties"),
        F.min(struct("created_at", "party_id"))["party_id"].alias("master_party_id"),
    )
    return join_lookup(
        identities, identity_groups.filter(col("parties") > 1), _TAX_IDENTITY_KEY
    ).drop("created_at")


def find_shared_tax_ids(ledger: Ledger) -> DataFrame:
    """Find parties registered under the same tax id, ignoring punctuation, and flag those that are sellers."""
    sellers = count_duplicates(
        ledger.current().table("party_role", "party_id", role_type=SELLER),
        "seller_roles",
    )
    return (
        _find_shared_identities(ledger)
        .join(sellers, "party_id", "left")
        .select(
            "party_id",
            *_TAX_IDENTITY_KEY,
            "parties",
            "master_party_id",
            isnotnull("seller_roles").alias("is_seller"),
        )
    )


def find_self_dealing_invoices(ledger: Ledger) -> DataFrame:
    """Find issued invoices whose buyer and seller are the same party or share a tax identity."""
    columns = (
        "invoice_id",
        "buyer_party_id",
        "seller_party_id",
        "issue_date",
        "total_invoiced",
    )
    invoices = ledger.current().issued_invoices(*columns)
    master_lookup = materialize(
        _find_shared_identities(ledger).select("party_id", "master_party_id")
    )
    for side in ("buyer", "seller"):
        invoices = invoices.join(
            master_lookup.toDF(f"{side}_party_id", f"{side}_master"),
            f"{side}_party_id",
            "left",
        )
    reason = when(col("buyer_party_id") == col("seller_party_id"), "SAME_PARTY").when(
        col("buyer_master") == col("seller_master"), "SAME_TAX_ID"
    )
    return invoices.select(*columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def _build_billing_edges(ledger: Ledger) -> DataFrame:
    """Build a seller-to-buyer edge for each issued invoice, excluding self-loops."""
    edges = ledger.issued_invoices("seller_party_id", "buyer_party_id").toDF(
        "source", "target"
    )
    return edges.filter(col("source") != col("target"))


def find_related_party_groups(ledger: Ledger) -> DataFrame:
    """Find connected components of parties linked by a shared tax id or by reciprocal invoicing."""
    reciprocal_edges = (
        _build_billing_edges(ledger.current())
        .groupBy(
            least("source", "target").alias("one"),
            greatest("source", "target").alias("other"),
        )
        .agg(
            count_if(col("source") < col("target")).alias("one_way"),
            count("*").alias("invoices"),
        )
        .filter(col("one_way").between(1, col("invoices") - 1))
        .select("one", "other")
    )
    # Linking each party to its master record connects the group without generating every pair.
    identity_edges = _find_shared_identities(ledger).select(
        "party_id", "master_party_id"
    )
    edges = reciprocal_edges.union(identity_edges).toDF("source", "target")
    components = graphs.connected_components(edges).toDF("party_id", "group_id")
    group_sizes = count_duplicates(components.select("group_id"), "group_size")
    return join_lookup(components, group_sizes, "group_id").select(
        "party_id", "group_id", "group_size"
    )


def find_invoice_cycles(ledger: Ledger, max_cycle_length: int) -> DataFrame:
    """Find parties that belong to a billing cycle of at most ``max_cycle_length`` invoices in the graph."""
    edges = materialize(_build_billing_edges(ledger).distinct())
    cycles = graphs.find_shortest_cycles(edges, max_cycle_length).join(
        graphs.compute_degrees(edges), "node"
    )
    return cycles.withColumnsRenamed(
        {
            "node": "party_id",
            "length": "circle_length",
            "outgoing": "buyers",
            "incoming": "suppliers",
        }
    )


def score_chargeback_risk(ledger: Ledger, iterations: int, damping: float) -> DataFrame:
    """Score each party in the billing graph by its proximity to buyers who have charged back an order."""
    chargebacks = ledger.table("payment", "order_id", payment_status=CHARGEBACK)
    disputed_invoices = semi_join(
        ledger.issued_invoices("order_id", "buyer_party_id"), chargebacks, "order_id"
    )
    seed_nodes = disputed_invoices.select(
        col("buyer_party_id").alias("node")
    ).distinct()
    undirected_edges = graphs.symmetrize_edges(_build_billing_edges(ledger)).distinct()
    scores = graphs.propagate_scores(undirected_edges, seed_nodes, iterations, damping)
    return scores.toDF("party_id", "neighbours", "flagged", "risk_score")
