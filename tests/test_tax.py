"""Tests for tax rates, tax checks and the category tree, with hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyward import Period, Store
from tallyward.operators.tax_rates import NetBasis
from tallyward.plans import tax, tax_sql
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql


def build_sales_tables(*sales: tuple[str, str, int]) -> dict[str, list[dict]]:
    """Build a single-line invoice with a net amount of 100 for each (issue date, category, tax amount)."""
    invoices = [(f"V{n}", *sale) for n, sale in enumerate(sales)]
    return {
        "invoice": [
            {"invoice_id": invoice_id, "issue_date": issue_date}
            for invoice_id, issue_date, _, _ in invoices
        ],
        "invoice_item": [
            {"invoice_id": invoice_id, "item_id": category}
            for invoice_id, _, category, _ in invoices
        ],
        "tax_calculation": [
            {"invoice_id": invoice_id, "tax_amount": amount}
            for invoice_id, _, _, amount in invoices
        ],
        "item": [
            {"item_id": category, "category_id": category}
            for category in {sale[1] for sale in sales}
        ],
    }


def test_net_amount_is_counted_per_tax_row_or_invoice_line(spark, extracts):
    tax_rows = [{}, {"tax_type": "PIS", "tax_amount": 2}]
    data_dir = extracts(
        invoice=[{}], invoice_item=[{}], item=[{}], tax_calculation=tax_rows
    )
    assert values(
        tax.category_tax_rate(spark, data_dir), "tax_rate", "line_tax_rate"
    ) == [(0.1, 0.2)]
    assert values(
        tax.category_tax_anomalies(spark, data_dir, basis=NetBasis.INVOICE_LINE),
        "lm_tax_rate",
    ) == [0.2]


def test_duplicates_multiply_sums_without_join_explosion(spark, extracts):
    """A row-level join of these tables would produce 10^12 rows."""
    data_dir = extracts(
        **dict.fromkeys(
            ["invoice", "invoice_item", "item", "tax_calculation"], [{}] * 1000
        )
    )
    assert values(tax.category_tax_rate(spark, data_dir), "tax_amount", "tax_rate") == [
        (18 * 10**12, 0.18)
    ]


def test_categories_missing_from_either_period_are_anomalies(spark, extracts):
    data_dir = extracts(
        **build_sales_tables(
            ("2024-10-01", "old", 18),
            ("2025-10-31", "new", 25),
            ("2024-09-30", "ancient", 90),
        )
    )
    anomalies = (
        tax.category_tax_anomalies(spark, data_dir).drop("category_name").collect()
    )
    assert anomalies == [
        ("new", 0.25, None, 0.25, None),
        ("old", None, 0.18, -0.18, -1.0),
    ]


def test_incidents_are_reported_for_unknown_category(spark, extracts):
    lines = [{}, {"invoice_item_id": "N2"}]
    data_dir = extracts(
        invoice=[{}], invoice_item=lines, item=[{}], tax_calculation=lines
    )
    incidents = values(
        tax.tax_incidents_by_category(spark, data_dir),
        "category_name",
        "incidents",
        "invoices",
    )
    assert incidents == [("UNK", 2, 1)]


def test_long_sales_gap_nulls_only_calendar_baseline(spark, extracts):
    data_dir = extracts(
        **build_sales_tables(
            ("2023-01-05", "K", 10), ("2023-02-05", "K", 20), ("2025-01-05", "K", 30)
        )
    )
    months = [date(2023, 1, 1), date(2023, 2, 1), date(2025, 1, 1)]
    for job, last_baseline in (
        (tax.jurisdiction_tax_drift, 0.15),
        (tax.jurisdiction_tax_drift_calendar, None),
    ):
        assert_same_rows(
            values(job(spark, data_dir), "month", "hist_tax_rate"),
            zip(months, [None, 0.1, last_baseline]),
        )


def test_rate_and_mix_effects_sum_to_total_rate_change(spark, extracts):
    history = [("2025-01-05", "A", 10), ("2025-01-05", "B", 20)]
    data_dir = extracts(
        **build_sales_tables(
            *history, ("2025-10-05", "A", 14), *[("2025-10-05", "B", 20)] * 3
        )
    )
    effects = values(
        tax.tax_rate_change_attribution(spark, data_dir), "rate_effect", "mix_effect"
    )
    assert sum(map(sum, effects)) == pytest.approx(74 / 400 - 30 / 200)


def test_half_cents_round_away_from_zero(spark, extracts):
    data_dir = extracts(
        tax_calculation=[
            {"taxable_base": base, "tax_rate": "0.5"} for base in ("0.05", "-0.05")
        ]
    )
    assert values(tax.tax_recalculation(spark, data_dir), "expected_amount") == [
        Decimal("-0.03"),
        Decimal("0.03"),
    ]


def test_category_tree_handles_deep_nesting_missing_parents_and_cycles(spark, extracts):
    parents = {f"d{n}": f"d{n - 1}" if n else None for n in range(40)}
    parents.update(
        lost="nowhere", below_lost="lost", own="own", a="b", b="c", c="a", into_loop="a"
    )
    rows = [
        {"category_id": name, "category_name": name, "parent_id": parent}
        for name, parent in parents.items()
    ]
    data_dir = extracts(category=rows)
    tree = {
        row.category_id: row[1:] for row in tax.category_tree(spark, data_dir).collect()
    }
    assert tree["d39"] == ("ROOTED", "d0", 39, " > ".join(f"d{n}" for n in range(40)))
    assert {tree[name] for name in ("lost", "below_lost")} == {
        ("DANGLING", None, None, None)
    }
    assert {tree[name] for name in ("own", "a", "into_loop")} == {
        ("CYCLE", None, None, None)
    }
    subtree_sizes = dict(
        values(
            tax.category_subtree_tax(spark, data_dir),
            "category_id",
            "subtree_categories",
        )
    )
    assert [
        subtree_sizes[name] for name in ("d0", "lost", "own", "b", "into_loop")
    ] == [40, 2, 1, 4, 1]


def test_statement_rerun_overwrites_only_requested_months(spark, extracts, out):
    initial_tables = build_sales_tables(
        ("2025-08-05", "K", 8), ("2025-09-05", "K", 9), ("2025-10-05", "K", 10)
    )
    tax.seller_tax_statement(spark, extracts(**initial_tables), out)
    corrected_dir = extracts(**build_sales_tables(("2025-10-05", "K", 11)))
    tax.seller_tax_statement(
        spark, corrected_dir, out, issued=Period.parse("2025-09-01..")
    )
    stored_rows = values(Store(spark, out).read(tax.STATEMENTS), "month", "total_tax")
    assert stored_rows == [(date(2025, 8, 1), 8), (date(2025, 10, 1), 11)]
    with pytest.raises(ValueError, match="whole months"):
        tax.seller_tax_statement(
            spark, corrected_dir, out, issued=Period.parse("2025-09-15..")
        )


def test_approximate_buyer_counts_are_within_tolerance(
    spark, data_root, messy_dir, empty_dir
):
    for data_dir in (str(data_root / "sf0.1"), messy_dir, empty_dir):
        exact = {
            row[:2]: row[2:]
            for row in run_sql(data_dir, tax_sql.EXACT_ACTIVE_BUYERS)[1]
        }
        estimated = {
            row[:2]: row[2:]
            for row in tax.active_buyers_approx(spark, data_dir).collect()
        }
        assert estimated == {
            key: pytest.approx(counts, rel=0.03) for key, counts in exact.items()
        }


def test_reversals_round_cumulative_tax_and_are_capped_at_original_amount(
    spark, extracts, out
):
    refunds = [
        {"payment_id": f"Y{n}", "payment_status": "REFUNDED", "paid_amount": 30}
        for n in range(5)
    ]
    tax_rows = [{"tax_amount": "0.05"}, {"tax_type": "PIS", "tax_amount": "-0.05"}]
    data_dir = extracts(
        payment=[*refunds, *refunds, {"payment_id": "paid"}],
        invoice=[{}],
        tax_calculation=tax_rows,
    )
    tax.reversal_tax_adjustments(spark, data_dir, out)
    rows = values(
        tax.reversal_tax_adjustments(spark, data_dir, out),
        "tax_type",
        "payment_id",
        "tax_adjustment",
    )
    assert [100 * adjustment for *_, adjustment in rows] == [
        -2,
        -1,
        -2,
        0,
        0,
        2,
        1,
        2,
        0,
        0,
    ]


def test_invoice_state_requires_strict_majority_of_rows_with_known_state(
    spark, extracts
):
    jurisdictions = {
        "V1": [" br-sp ", "BR-SP-M001", "BR-RJ", "unk", None],
        "tie": ["BR-SP", "BR-MG"],
        "clean": ["BR-SP"],
    }
    tax_rows = [
        {"invoice_id": invoice_id, "invoice_item_id": str(n), "jurisdiction": code}
        for invoice_id in jurisdictions
        for n, code in enumerate(jurisdictions[invoice_id])
    ]
    data_dir = extracts(
        invoice=[{"invoice_id": invoice_id} for invoice_id in jurisdictions],
        tax_calculation=tax_rows + tax_rows[2:3] * 3,
    )
    assert values(
        tax.tax_jurisdiction_conflicts(spark, data_dir),
        "jurisdiction",
        "invoice_state",
        "finding",
    ) == [
        (None, "BR-SP", "NO_JURISDICTION"),
        ("BR-MG", None, "NO_MAJORITY"),
        ("BR-RJ", "BR-SP", "OTHER_STATE"),
        ("BR-SP", None, "NO_MAJORITY"),
        ("unk", "BR-SP", "NO_JURISDICTION"),
    ]
