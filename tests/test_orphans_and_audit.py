"""Hand-computed cases for orphan records and audit evidence."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from tallyward.plans import audit, audit_sql, orphans
from tests.builders import values
from tests.comparison import assert_matches_sql


def test_uninvoiced_order_is_reported_once_with_line_total(spark, extracts):
    lines = [
        {"quantity": 2, "unit_price": 10, "discount_amount": 1},
        {"order_item_id": "L2", "unit_price": 5},
    ]
    data = extracts(
        order_header=[{}, {}], order_item=lines, invoice=[{"invoice_status": "VOIDED"}]
    )
    result = values(
        orphans.orders_without_invoice(spark, data), "amount_hint", "details_json"
    )
    assert result == [(24, '{"order_status":"PLACED"}')]


def test_payment_for_unknown_order_is_not_an_orphan(spark, extracts):
    data = extracts(
        order_header=[{}], payment=[{}, {"payment_id": "Y2", "order_id": "typo"}]
    )
    assert values(orphans.payments_without_invoice(spark, data), "payment_id") == ["Y1"]


def test_reports_order_line_missing_from_invoice(spark, extracts):
    data = extracts(
        order_header=[{}],
        order_item=[{}, {"order_item_id": "L2"}],
        invoice=[{}],
        invoice_item=[{}],
    )
    assert values(orphans.order_items_not_invoiced(spark, data), "order_item_id") == [
        "L2"
    ]


def test_invoice_line_for_unknown_order_has_null_parties(spark, extracts):
    result = orphans.invoice_items_without_order_item(
        spark, extracts(invoice=[{}], invoice_item=[{}])
    )
    assert values(result, "invoice_item_id", "seller_id", "customer_id") == [
        ("N1", None, None)
    ]


def test_invoice_with_any_taxed_line_is_not_reported_as_untaxed(spark, extracts):
    data = extracts(
        invoice=[{}, {"invoice_id": "no lines"}],
        invoice_item=[{}, {"invoice_item_id": "N2"}],
        tax_calculation=[{"tax_amount": 0}],
    )
    assert values(orphans.invoices_without_tax(spark, data), "invoice_id") == [
        "no lines"
    ]


def test_monetary_unit_sampling_includes_invoice_upper_bound(spark, extracts):
    totals = {"V1": 5000, "V2": "9999.99", "V3": -70, "V4": "0.01", "V5": 30000}
    data = extracts(
        invoice=[
            {"invoice_id": invoice_id, "total_invoiced": total}
            for invoice_id, total in totals.items()
        ]
    )
    sample = values(audit.audit_sample_monetary_unit(spark, data), "invoice_id", "hits")
    assert sample == [("V1", 1), ("V4", 1), ("V5", 3)]


def documents(output_dir: str) -> list[dict]:
    contents = (
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir, audit.DOSSIERS).glob("part-*.json.gz")
    )
    return [
        json.loads(line, parse_float=str)
        for content in contents
        for line in content.splitlines()
    ]


def test_dossier_preserves_precision_and_empty_nested_arrays(spark, extracts, out):
    data = extracts(
        order_header=[{"created_at": "2025-10-15 12:00:00.000001"}],
        invoice=[{}],
        invoice_item=[{}, {"invoice_item_id": "N2"}],
        tax_calculation=[
            {"tax_amount": "1234567890123456.78"},
            {"invoice_id": "unknown"},
        ],
    )
    audit.order_audit_dossier(spark, data, out)
    [document] = documents(out)
    taxed, untaxed = document["invoices"][0]["lines"]
    assert document["created_at"] == "2025-10-15T12:00:00.000001+00:00"
    assert document["payments"] == document["order_lines"] == untaxed["taxes"] == []
    assert [(row["tax_amount"], row["jurisdiction"]) for row in taxed["taxes"]] == [
        ("1234567890123456.78", None)
    ]


def test_large_order_is_written_as_single_document(spark, extracts, out):
    lines = [{"invoice_item_id": f"N{n}"} for n in range(25_000)]
    data = extracts(
        order_header=[{}, {"order_id": "small"}],
        order_item=[{"order_item_id": f"L{n}"} for n in range(25_000)]
        + [{"order_id": "small"}],
        invoice=[{}],
        invoice_item=lines,
        tax_calculation=lines,
    )
    assert_matches_sql(
        audit.order_audit_dossier(spark, data, out), data, audit_sql.ORDER_AUDIT_DOSSIER
    )
    line_counts = sorted(
        (document["order_id"], len(document["order_lines"]))
        for document in documents(out)
    )
    assert line_counts == [("O1", 25_000), ("small", 1)]


def test_dossier_deduplicates_redelivered_rows(spark, extracts, out):
    lines = [{}] * 20_001 + [{"invoice_item_id": "N2"}]
    audit.order_audit_dossier(
        spark, extracts(order_header=[{}], invoice=[{}], invoice_item=lines), out
    )
    [document] = documents(out)
    [invoice] = document["invoices"]
    assert [line["invoice_item_id"] for line in invoice["lines"]] == ["N1", "N2"]
