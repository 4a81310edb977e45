"""Hand-computed boundary cases for the report rules."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyward.plans import (
    alerts,
    audit,
    items,
    parties,
    payments,
    quality,
    reconciliation,
    sellers,
    tax,
)
from tests.builders import detail_response, parse_utc_timestamp, values

CENT = Decimal("0.01")


def build_order_rows(column: str, **values_by_order: object) -> list[dict]:
    return [
        {"order_id": order_id, column: value}
        for order_id, value in values_by_order.items()
    ]


def orders(*order_ids: str) -> list[dict]:
    return [{"order_id": order_id} for order_id in order_ids]


def test_one_cent_difference_is_within_tolerance_but_included_in_sum(spark, extracts):
    data = extracts(
        order_header=orders("a", "b"),
        payment=build_order_rows("paid_amount", a="0.01", b="0.02"),
    )
    trend = reconciliation.discrepancy_trend_month(spark, data)
    assert values(
        trend, "orders", "discrepant_orders", "discrepant_rate", "sum_abs_diff"
    ) == [(2, 1, 0.5, 3 * CENT)]


def test_discrepancy_uses_first_matching_cause(spark, extracts):
    data = extracts(
        order_header=orders("twice", "none", "voided", "unpaid", "over", "under"),
        payment=build_order_rows("paid_amount", twice=1) * 2
        + build_order_rows("paid_amount", none=3, voided=4, over=105, under=94),
        invoice=build_order_rows(
            "invoice_status",
            voided="VOIDED",
            unpaid="ISSUED",
            over="ISSUED",
            under="ISSUED",
        ),
    )
    assert dict(
        values(reconciliation.discrepancy_causes(spark, data), "cause", "sum_abs_diff")
    ) == {
        "REPEATED_ROWS": 2,
        "NO_INVOICE": 3,
        "INVOICE_NOT_ISSUED": 4,
        "NO_PAYMENT": 100,
        "OVERPAID": 5,
        "UNDERPAID": 6,
    }


def test_payment_is_late_from_start_of_next_month(spark, extracts):
    paid_at = {"a": "2025-10-31 23:59:59.999999", "b": "2025-11-01"}
    data = extracts(
        order_header=orders(*paid_at),
        payment=[
            {"order_id": name, "payment_id": name, "paid_at": paid_at[name]}
            for name in paid_at
        ],
    )
    restated = reconciliation.month_close_restatement(spark, data)
    columns = (
        "discrepant_at_close",
        "discrepant_final",
        "cleared",
        "opened",
        "late_paid",
    )
    assert values(restated, *columns) == [(1, 2, 0, 1, 100)]


def test_invoicing_delay_allows_negative_values_and_interpolates_quantiles(
    spark, extracts
):
    invoices = build_order_rows(
        "created_at", a="2025-10-15 10:00", b="2025-10-16 06:00"
    )
    invoices += build_order_rows("created_at", b="2025-12-01")
    data = extracts(order_header=orders("a", "a", "b", "c"), invoice=invoices)
    delays = reconciliation.invoicing_delay_month(spark, data)
    assert tuple(delays.first())[1:] == (3, 2, 8.0, pytest.approx(17.0), 18.0)


def test_sellers_with_equal_discrepancies_share_rank_over_last_twelve_months(
    spark, extracts
):
    placed_at = {"a": "2024-11-09", "b": "2025-11-09 23:59", "c": "2025-01-01"}
    placed_at.update(early="2024-11-08 23:59", late="2025-11-10")
    data = extracts(
        order_header=[
            {"order_id": name, "seller_id": name, "created_at": time}
            for name, time in placed_at.items()
        ],
        payment=build_order_rows("paid_amount", a=5, b=5, c=4, early=9, late=9),
    )
    scorecard = sellers.seller_compliance_scorecard(spark, data)
    assert values(scorecard, "seller_id", "risk_rank") == [("a", 1), ("b", 1), ("c", 3)]


def test_aging_buckets_include_upper_bound(spark, extracts):
    ages = (-1, 30, 31, 60, 61, 90, 91)
    invoices = [
        {
            "order_id": str(age),
            "invoice_id": str(age),
            "issue_date": date(2025, 11, 9) - timedelta(age),
            "total_invoiced": abs(age),
        }
        for age in ages
    ]
    aging = payments.receivables_aging(
        spark, extracts(order_header=orders(*map(str, ages)), invoice=invoices)
    )
    assert tuple(aging.first()) == ("S1", 6, 91, 30, 31 + 60, 61 + 90, 91)


def test_minimum_net_amount_is_inclusive(spark, extracts):
    net_amounts = {"enough": "1000.00", "short": "999.99"}
    data = extracts(
        invoice=[{}],
        item=[{"item_id": name, "category_id": name} for name in net_amounts],
        invoice_item=[
            {"invoice_item_id": name, "item_id": name, "net_amount": net}
            for name, net in net_amounts.items()
        ],
        tax_calculation=[{"invoice_item_id": name} for name in net_amounts],
    )
    result = tax.category_tax_anomalies_min_volume(spark, data)
    assert values(
        result, "category_id", "lm_net_amount", "diff_rate", "pct_change"
    ) == [("enough", 1000, 0.018, None)]


def test_line_at_valid_from_uses_new_category(spark, extracts):
    history = [
        {"valid_to": "2025-10-15 12:00"},
        {"valid_from": "2025-10-15 12:00", "category_id": "K2"},
    ]
    taxes = [{}, {"tax_type": "PIS", "tax_amount": 2}]
    data = extracts(
        invoice=[{}], invoice_item=[{}], tax_calculation=taxes, item_scd=history
    )
    rates = tax.tax_by_category_at_sale(spark, data)
    assert values(rates, "category_id", "net_amount", "tax_rate") == [("K2", 100, 0.2)]


def test_invoice_arithmetic_check_has_one_cent_tolerance(spark, extracts):
    totals = {"a": "118.01", "b": "118.02"}
    lines = [{"invoice_id": name} for name in totals]
    invoices = [
        {"invoice_id": name, "total_invoiced": total} for name, total in totals.items()
    ]
    result = tax.invoice_arithmetic_check(
        spark, extracts(invoice=invoices, invoice_item=lines, tax_calculation=lines)
    )
    assert values(result, "invoice_id", "header_gap", "tax_gap") == [("b", 2 * CENT, 0)]


def test_standard_rate_requires_strict_majority_of_rows(spark, extracts):
    rates = {"ICMS": ["0.18", "0.18", "0.18005"], "PIS": ["0.1", "0.1", "0.2", "0.3"]}
    lines = [{"invoice_item_id": str(n)} for n in range(4)]
    taxes = [
        {**line, "tax_type": tax_type, "tax_rate": rate}
        for tax_type in rates
        for line, rate in zip(lines, rates[tax_type])
    ]
    result = tax.nonstandard_rate_tax_rows(
        spark,
        extracts(invoice=[{}], item=[{}], invoice_item=lines, tax_calculation=taxes),
    )
    assert values(result, "tax_type", "invoice_item_id", "tax_at_stake") == [
        ("ICMS", "2", -CENT)
    ]


def test_order_line_findings_follow_precedence(spark, extracts):
    billed = {
        "cent": (1, "100.01"),
        "cents": (1, "100.02"),
        "double": (2, 200),
        "extra": (1, 100),
    }
    invoice_lines = [
        {
            "order_item_id": name,
            "invoice_item_id": name,
            "quantity": quantity,
            "net_amount": net,
        }
        for name, (quantity, net) in billed.items()
    ]
    order_lines = [
        {"order_item_id": name} for name in ("cent", "cents", "double", "forgotten")
    ]
    result = audit.order_line_match(
        spark,
        extracts(order_item=order_lines, invoice=[{}], invoice_item=invoice_lines),
    )
    assert dict(values(result, "order_item_id", "finding")) == {
        "cents": "VALUE_DIFFERS",
        "double": "QUANTITY_DIFFERS",
        "extra": "NOT_ORDERED",
        "forgotten": "NOT_BILLED",
    }


def test_change_within_last_second_is_reported_on_next_day(spark, extracts):
    history = [
        {"valid_to": "2025-10-11 02:59:59"},
        {"item_id": "I2", "valid_to": "2025-10-11 02:59:59.000001"},
    ]
    result = items.audit_snapshot_changes(spark, extracts(item_scd=history))
    changes = values(result, "item_id", "snapshot_date", "change_type")
    assert changes == [
        ("I1", date(2025, 10, 10), "REMOVED"),
        ("I2", date(2025, 10, 11), "REMOVED"),
    ]


def test_history_integrity_allows_adjacent_intervals_and_tracks_max_valid_to(
    spark, extracts
):
    intervals = [(1, 2), (2, 6), (3, 4), (5, 5), (6, 7), (8, 9)]
    history = [
        {"valid_from": f"2025-01-0{start}", "valid_to": f"2025-01-0{end}"}
        for start, end in intervals
    ]
    result = values(
        items.item_history_integrity(spark, extracts(item_scd=history)),
        "finding",
        "covered_until",
    )
    assert result == [
        ("EMPTY", None),
        ("GAP", parse_utc_timestamp("2025-01-07")),
        ("OVERLAP", parse_utc_timestamp("2025-01-06")),
    ]


def test_price_audit_has_one_cent_tolerance(spark, extracts):
    lines = build_order_rows(
        "unit_price", a="100.01", b="100.02", c="99.99", d="99.98", e=None
    )
    lines.append({"order_id": "f", "unit_price": None, "created_at": "2024-12-31"})
    data = extracts(item_scd=[{}], order_item=lines)
    result = dict(values(items.order_price_audit(spark, data), "order_id", "finding"))
    assert result == {
        "b": "ABOVE_LIST",
        "d": "BELOW_LIST",
        "e": "NO_PRICE",
        "f": "NO_VERSION",
    }


def test_fk_check_flags_wrong_role_type_and_ignores_null_keys(spark, extracts):
    data = extracts(
        party=[{}],
        party_role=[{}],
        category=[{}],
        order_header=[{"seller_id": "C1"}] * 2,
    )
    result = quality.fk_violations(spark, data)
    assert values(result, *result.columns) == [
        ("order_header", "seller_id", "party_role", "C1", None, 2)
    ]


def test_suggested_value_only_normalizes_surrounding_spaces_and_ascii_case(
    spark, extracts
):
    data = extracts(
        invoice=[
            {"invoice_status": status}
            for status in ("ISSUED", " issued ", "\tISSUED", "ıssued")
        ]
    )
    result = dict(
        values(quality.domain_violations(spark, data), "bad_value", "suggested_value")
    )
    assert result == {" issued ": "ISSUED", "\tISSUED": None, "ıssued": None}


def test_missing_role_is_reported_as_party_mismatch(spark, extracts):
    result = parties.invoice_party_mismatch(
        spark, extracts(order_header=[{}], invoice=[{}], party_role=[{}])
    )
    assert values(result, "side", "invoiced_party_id", "expected_party_id") == [
        ("SELLER", "P2", None)
    ]


def test_schema_drift_distinguishes_null_from_missing_fields(spark, extracts):
    drift = alerts.alert_schema_drift(
        spark,
        extracts(
            alert_response=[
                detail_response("A", status=None),
                detail_response("A", Status=1),
            ]
        ),
    )
    result = values(
        drift.filter("lower(field_name) = 'status'"),
        "field_name",
        "json_type",
        "is_expected",
        "documents",
    )
    assert result == [
        ("Status", "number", False, 1),
        ("status", "missing", True, 1),
        ("status", "null", True, 1),
    ]


def test_alert_is_overdue_only_after_sla_and_open_until_resolved(spark, extracts):
    alert = detail_response(
        "A",
        creation_date="2025-10-01T00:00:00Z",
        resolution_date="2025-10-03T00:00:00Z",
        sla_hours=24,
    )
    backlog = alerts.alerts_backlog_daily(
        spark, extracts(alert_response=[alert])
    ).filter("open_alerts > 0")
    assert values(backlog, "day", "overdue_alerts") == [
        (date(2025, 10, 1), 0),
        (date(2025, 10, 2), 1),
    ]


def test_distribution_counts_latest_status_preserving_nulls_and_case(spark, extracts):
    responses = [
        detail_response("A", status="new"),
        detail_response("A", status="open"),
        detail_response("B", status="OPEN"),
    ]
    responses += [detail_response("C"), detail_response("D", status=1)]
    counts = alerts.alert_distribution(
        spark, extracts(alert_response=responses)
    ).filter("dimension = 'status'")
    assert values(counts, "value", "n") == [(None, 2), ("OPEN", 1), ("open", 1)]


def test_sla_groups_empty_and_missing_owners_and_has_inclusive_deadline(
    spark, extracts
):
    sla_fields = {"creation_date": "2025-10-01T00:00:00Z", "sla_hours": 24}
    responses = [
        detail_response(
            "A",
            assigned_to={"name": ""},
            resolution_date="2025-10-02T00:00:00Z",
            **sla_fields,
        ),
        detail_response("B", resolution_date="2025-10-02T20:00:00Z", **sla_fields),
        detail_response("C", **sla_fields),
    ]
    [owner] = alerts.alert_sla_by_owner(
        spark, extracts(alert_response=responses)
    ).collect()
    assert tuple(owner) == (None, 3, 1, 1, 34.0, pytest.approx(43.0))


def test_transitions_skip_invalid_responses_and_count_unchanged_statuses(
    spark, extracts
):
    later = {**detail_response("A"), "fetched_at": "2025-10-15 13:30"}
    responses = [
        detail_response("A", status="open"),
        {"alert_id": "A", "body": "{}"},
        detail_response("A", status="open"),
        later,
        detail_response("B"),
    ]
    transitions = alerts.alert_status_transitions(
        spark, extracts(alert_response=responses)
    )
    assert values(transitions, *transitions.columns) == [
        ("open", None, 1, 1, 1.5),
        ("open", "open", 1, 1, 0.0),
    ]


def test_mismatch_is_confirmed_at_two_cents(spark, extracts):
    responses = [
        detail_response(name, type_of_alert="INVOICE_AMOUNT_MISMATCH", order_id=name)
        for name in "abc"
    ]
    payment_rows = build_order_rows("paid_amount", a="0.01", b="0.02", c=9)
    data = extracts(
        alert_response=responses, order_header=orders("a", "b"), payment=payment_rows
    )
    result = values(
        alerts.alert_evidence_check(spark, data), "alert_id", "abs_diff", "verdict"
    )
    assert result == [
        ("a", CENT, "UNFOUNDED"),
        ("b", 2 * CENT, "CONFIRMED"),
        ("c", None, "NO_ORDER"),
    ]


def test_alert_age_equal_to_sla_hours_is_within_sla(spark, extracts):
    times = {
        "OPEN": ("2025-11-09T00:00:00Z", None),
        "OVERDUE": ("2025-11-08T23:59:59Z", None),
        "MET": ("2025-10-01T00:00:00Z", "2025-10-01T21:00:00-03:00"),
        "BREACHED": ("2025-10-01T00:00:00Z", "2025-10-02T00:00:01Z"),
    }
    responses = [
        detail_response(name, creation_date=start, resolution_date=end, sla_hours=24)
        for name, (start, end) in times.items()
    ]
    result = values(
        alerts.alerts_status(spark, extracts(alert_response=responses)),
        "alert_id",
        "sla_state",
    )
    assert result == [(state, state) for state in sorted(times)]
