from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyward import Period
from tallyward.cli import build_parser, main
from tallyward.jobs import discover_jobs
from tallyward.operators.tax_rates import NetBasis
from tests.builders import values


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        ("order_recon in --tolerance 0.05", "tolerance", Decimal("0.05")),
        ("orphan_report in --as-of 2026-01-31", "as_of", date(2026, 1, 31)),
        (
            "category_tax_anomalies in --basis invoice_line",
            "basis",
            NetBasis.INVOICE_LINE,
        ),
        ("alerts_flow_daily in --opening-balance", "opening_balance", True),
        ("alert_sweep_report in --limit 150", "limit", 150),
        (
            'alert_extract_live in --base-url u --sweep-id 1 --headers {"Accept":"*"}',
            "headers",
            {"Accept": "*"},
        ),
        (
            "invoice_upsert in --output-dir out --updated 2025-10-01..",
            "updated",
            [Period(date(2025, 10, 1))],
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(command, name, value):
    assert getattr(build_parser().parse_args(command.split()), name) == value


def test_every_job_is_documented():
    job_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in job_docs] == []


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["warehouse_load", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_save_result_writes_parquet(spark, extracts, out):
    assert (
        main(
            [
                "order_recon",
                extracts(order_header=[{}], payment=[{}]),
                "--save-result",
                out,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(out), "order_id", "diff") == [("O1", 100)]


@pytest.mark.usefixtures("spark")
def test_failed_quality_gate_returns_nonzero_exit_code(extracts, out, capsys):
    assert (
        main(["quality_gate", extracts(payment=[{}]), "--output-dir", out, "--strict"])
        == 1
    )
    assert "payment.foreign_key" in capsys.readouterr().err


def test_catalog_tables_stay_in_sync_across_writes(spark, extracts, out, tmp_path):
    def run_audit(price: int, snapshot_date: str, *options: str) -> list[tuple]:
        data = extracts(item_scd=[{"price": price}] if price else [])
        assert (
            main(
                [
                    "audit_item_daily",
                    data,
                    "--output-dir",
                    out,
                    "--snapshot-date",
                    snapshot_date,
                    *options,
                ]
            )
            == 0
        )
        stored = spark.newSession().sql(
            "SELECT day(snapshot_date) AS day, price FROM books.audit_item_daily"
        )
        return values(stored, "day", "price")

    spark.sql(f"CREATE DATABASE books LOCATION '{tmp_path / 'books'}'")
    assert run_audit(0, "2025-10-30", "--database", "books") == []
    assert run_audit(1, "2025-10-30") == [(30, 1)]
    assert run_audit(2, "2025-10-31") == [(30, 1), (31, 2)]
    assert run_audit(3, "2025-10-30") == [(30, 3), (31, 2)]
    assert [
        path.name for path in Path(out).iterdir() if not path.name.startswith("_")
    ] == []
