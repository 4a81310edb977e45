"""Test reconciliation, seller risk and payments against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyward import Ledger, Store, open_ledger
from tallyward.operators import reconciliation as operators
from tallyward.operators.quality import QualityError
from tallyward.plans import payments, reconciliation, reconciliation_sql, sellers
from tests.builders import build_arrow_table, append_extract_file, values
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at_commit


def test_instalments_and_split_invoices_do_not_cause_join_fanout(spark, extracts):
    data = extracts(
        order_header=[{}],
        payment=[{"paid_amount": 60}, {"payment_id": "Y2", "paid_amount": 40}],
        invoice=[{"total_invoiced": 70}, {"invoice_id": "V2", "total_invoiced": 30}],
    )
    result = reconciliation.order_recon(spark, data)
    assert values(result, "total_paid", "total_invoiced", "is_discrepant") == [
        (100, 100, 0)
    ]


def test_flags_only_differences_above_tolerance(spark, extracts):
    paid_amounts = {"A": "100.01", "B": "100.02", "C": "99.98"}
    orders = [{"order_id": order_id} for order_id in paid_amounts]
    charges = [
        {"order_id": order_id, "paid_amount": amount}
        for order_id, amount in paid_amounts.items()
    ]
    data = extracts(order_header=orders, invoice=orders, payment=charges)
    assert values(
        reconciliation.order_recon(spark, data).filter("is_discrepant = 1"), "order_id"
    ) == ["B", "C"]
    assert values(
        reconciliation.order_recon(spark, data, tolerance=Decimal("0.02")),
        "is_discrepant",
    ) == [0, 0, 0]


def test_reversals_affect_only_net_reconciliation(spark, extracts):
    reversals = [
        {"payment_status": status, "paid_amount": 10}
        for status in ("REFUNDED", "CHARGEBACK", "approved")
    ]
    data = extracts(
        order_header=[{}],
        payment=[{}, *reversals],
        invoice=[{}, {"invoice_status": "VOIDED"}],
    )
    assert values(reconciliation.order_recon(spark, data), "diff") == [0]
    assert values(
        reconciliation.order_recon_net(spark, data), "total_reversed", "diff"
    ) == [(20, -20)]


def test_top_discrepancies_cover_last_full_months(spark, extracts):
    timestamps = [
        "2025-07-31 23:59:59.999999",
        "2025-08-01",
        "2025-10-31 23:59:59.999999",
        "2025-11-01",
    ]
    data = extracts(
        order_header=[{"order_id": ts, "created_at": ts} for ts in timestamps]
    )
    assert (
        values(reconciliation.top_discrepancies(spark, data), "order_id")
        == timestamps[1:3]
    )
    november_df = reconciliation.top_discrepancies(
        spark, data, as_of=date(2025, 12, 1), months=1
    )
    assert values(november_df, "order_id") == timestamps[3:]


def test_invoice_coverage_counts_each_order_once(spark, extracts):
    data = extracts(
        order_header=[{}, {}, {"order_id": "O2"}], invoice=[{}, {"invoice_id": "V2"}]
    )
    assert values(
        reconciliation.invoice_coverage_month(spark, data),
        "orders",
        "invoice_coverage_rate",
    ) == [(2, 0.5)]


def test_risk_bucket_lower_bounds_are_inclusive(spark, extracts):
    orders = [
        {"order_id": f"{seller}-{n}", "seller_id": f"S{seller}"}
        for seller in range(3)
        for n in range(10)
    ]
    data = extracts(
        order_header=orders,
        payment=[{"order_id": order_id} for order_id in ("1-0", "2-0", "2-1")],
    )
    buckets = values(sellers.seller_risk_month(spark, data), "seller_id", "risk_bucket")
    assert buckets == [("S0", "Baixa"), ("S1", "Média"), ("S2", "Alta")]


def test_month_without_orders_ends_risk_streak(spark, extracts):
    order_dates = ["2024-11-05", "2024-12-05", "2025-01-05", "2025-03-05"]
    data = extracts(
        order_header=[{"created_at": day} for day in order_dates], payment=[{}]
    )
    streaks = values(
        sellers.seller_risk_streaks(spark, data), "first_month", "last_month", "months"
    )
    assert streaks == [(date(2024, 11, 1), date(2025, 1, 1), 3)]


def test_payments_are_allocated_to_invoices_fifo_with_carryover(spark, extracts):
    data = extracts(
        payment=[{"paid_amount": 80}, {"payment_id": "Y2", "paid_amount": 50}],
        invoice=[
            {"total_invoiced": 70},
            {"invoice_id": "V2", "total_invoiced": 30, "issue_date": "2025-10-01"},
        ],
    )
    allocation = values(
        payments.payment_invoice_allocation(spark, data),
        "payment_id",
        "invoice_id",
        "amount",
    )
    assert allocation == [
        ("Y1", "V1", 50),
        ("Y1", "V2", 30),
        ("Y2", None, 30),
        ("Y2", "V1", 20),
    ]


def test_redelivered_payment_is_not_flagged_as_double_charge(spark, extracts):
    charges = [
        ("Y1", "12:00"),
        ("Y1", "12:01"),
        ("Y2", "12:10"),
        ("Y3", "12:20:00.000001"),
    ]
    data = extracts(
        payment=[
            {"payment_id": key, "paid_at": f"2025-10-15 {time}"}
            for key, time in charges
        ]
    )
    flagged = values(
        payments.double_charges(spark, data),
        "payment_id",
        "previous_payment_id",
        "seconds_apart",
    )
    assert flagged == [("Y2", "Y1", 600.0)]


def test_orphan_payment_matches_nearest_invoice_within_tolerances(spark, extracts):
    candidates = [
        ("V1", "100.01", "2025-10-22 12:00"),
        ("V2", "99.99", "2025-10-08 12:00"),
        ("V3", "100.00", "2025-10-22 12:00:00.000001"),
        ("V4", "100.02", "2025-10-15 12:00"),
    ]
    data = extracts(
        payment=[
            {"order_id": "typo"},
            {"payment_id": "Y2", "order_id": "typo", "paid_amount": 7},
        ],
        invoice=[
            {"invoice_id": key, "total_invoiced": amount, "created_at": ts}
            for key, amount, ts in candidates
        ],
    )
    matches = values(
        payments.stray_payment_matching(spark, data),
        "payment_id",
        "candidates",
        "invoice_id",
    )
    assert matches == [("Y1", 2, "V1"), ("Y2", 0, None)]


def assert_balances_match_rebuild(spark, data_dir: str, output_dir: str) -> None:
    rebuilt_df = operators.combine_balances(
        operators.build_balance_entries(open_ledger(spark, data_dir))
    )
    assert_same_rows(
        reconciliation.ORDER_BALANCES.read(Store(spark, output_dir)).collect(),
        rebuilt_df.collect(),
    )


def test_incremental_run_is_idempotent_after_interruption_or_rerun(
    spark, messy_dir, out
):
    with stopped_at_commit(1):
        reconciliation.order_recon_incremental(spark, messy_dir, out)
    for _ in range(2):
        changes = reconciliation.order_recon_incremental(spark, messy_dir, out)
        assert_matches_sql(
            changes, messy_dir, reconciliation_sql.ORDER_RECON_INCREMENTAL
        )
    assert_balances_match_rebuild(spark, messy_dir, out)


def test_balances_reflect_new_late_duplicate_and_retracted_files(spark, tmp_path, out):
    input_dir = tmp_path / "in box"

    def ingest_payments(*payments: dict) -> list[tuple]:
        append_extract_file(
            input_dir, "payment", build_arrow_table("payment", payments)
        )
        changes = reconciliation.order_recon_incremental(spark, str(input_dir), out)
        assert_balances_match_rebuild(spark, str(input_dir), out)
        return values(changes, "old_diff", "new_diff", "change_type")

    for table in ("order_header", "invoice"):
        append_extract_file(input_dir, table, build_arrow_table(table, [{}]))
    late_payment = {"payment_id": "Y2", "paid_amount": 60, "paid_at": "2025-01-01"}
    assert ingest_payments({"paid_amount": 40, "paid_at": "2025-11-02"}) == [
        (-100, -60, "CHANGED")
    ]
    assert ingest_payments(late_payment) == [(-60, 0, "CLEARED")]
    assert ingest_payments(late_payment) == [(0, 60, "OPENED")]
    pq.write_table(
        build_arrow_table("payment", []), input_dir / "payment.parquet" / "2.parquet"
    )
    assert ingest_payments() == [(60, 0, "CLEARED")]


def test_resumed_nightly_run_skips_completed_stages(spark, messy_dir, empty_dir, out):
    with stopped_at_commit(2):
        reconciliation.nightly_compliance_run(spark, messy_dir, out, run_id="monday")
    assert "order_recon" not in Store(spark, out)

    # Resume with empty input, so a correct result can only come from the persisted stage output.
    resumed_df = reconciliation.nightly_compliance_run(
        spark, empty_dir, out, run_id="monday"
    )
    assert_matches_sql(resumed_df, messy_dir, reconciliation_sql.NIGHTLY_COMPLIANCE_RUN)
    stages = Store(spark, out).note(reconciliation.NIGHTLY_PROGRESS)["stages"]
    assert (
        stages["publish"]["order_recon"]
        == stages["deduplicate"]["current_order_header"]
        > 0
    )
    assert reconciliation.nightly_compliance_run(
        spark, empty_dir, out, run_id="tuesday"
    ).isEmpty()


def test_nightly_run_does_not_publish_duplicate_keys(spark, extracts, out, monkeypatch):
    monkeypatch.setattr(Ledger, "current", lambda ledger: ledger)
    with pytest.raises(QualityError, match="payment.duplicate_key"):
        reconciliation.nightly_compliance_run(spark, extracts(payment=[{}, {}]), out)
    assert "order_recon" not in Store(spark, out)
