"""Hand-computed cases for tax identities and the invoicing graph. All tax IDs are synthetic."""

from __future__ import annotations

from tallyward.plans import parties
from tests.builders import values
from tests.comparison import assert_same_rows


def invoices(*edges: str) -> list[dict]:
    """Build one invoice row per edge, e.g. "AB" for an invoice from seller A to buyer B."""
    return [
        {
            "invoice_id": edge,
            "order_id": edge,
            "seller_party_id": edge[0],
            "buyer_party_id": edge[1],
        }
        for edge in edges
    ]


def test_tax_id_matching_strips_punctuation_and_ignores_placeholders(spark, extracts):
    tax_ids = {
        "A": "01.2-x",
        "B": " 012X",
        "C": "12X",
        "D": "000",
        "E": "000",
        "F": "ISENTO",
        "G": "ISENTO",
    }
    party_rows = [
        {"party_id": party, "tax_id": tax_id} for party, tax_id in tax_ids.items()
    ]
    party_rows[1]["created_at"] = "2020-01-01"
    data = extracts(party=party_rows, invoice=invoices("AB", "AC", "DE", "ZZ"))
    shared_ids = values(
        parties.shared_tax_ids(spark, data),
        "party_id",
        "clean_tax_id",
        "master_party_id",
    )
    assert shared_ids == [("A", "012X", "B"), ("B", "012X", "B")]
    self_dealing = values(
        parties.self_dealing_invoices(spark, data), "invoice_id", "reason"
    )
    assert self_dealing == [("AB", "SAME_TAX_ID"), ("ZZ", "SAME_PARTY")]


def test_related_parties_are_connected_only_by_shared_tax_ids_and_mutual_invoices(
    spark, extracts
):
    shared_id_parties = [{"party_id": party, "tax_id": "1"} for party in "BC"]
    data = extracts(
        party=shared_id_parties, invoice=invoices("AB", "BA", "CD", "DC", "DE", "FF")
    )
    assert_same_rows(
        parties.related_party_groups(spark, data).collect(),
        [(party, "A", 4) for party in "ABCD"],
    )


def test_reports_only_parties_in_a_cycle_and_counts_all_counterparties(spark, extracts):
    data = extracts(invoice=invoices("AB", "BC", "CA", "CD", "EA", "EE"))
    cycles = parties.circular_invoicing(spark, data).collect()
    assert_same_rows(cycles, [("A", 3, 1, 2), ("B", 3, 1, 1), ("C", 3, 2, 1)])


def test_risk_propagates_one_hop_per_iteration(spark, extracts):
    data = extracts(
        invoice=invoices("BA", "BC", "CD"),
        payment=[{"order_id": "BA", "payment_status": "CHARGEBACK"}],
    )
    scores = values(
        parties.party_risk_propagation(spark, data, iterations=2, damping=0.5),
        "party_id",
        "risk_score",
    )
    assert scores == [("A", 0.625), ("B", 0.125), ("C", 0.0625), ("D", 0.0)]
