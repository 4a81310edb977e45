"""Tests for alert parsing, queue reports and exports. All assignees and malformed bodies are synthetic."""

from __future__ import annotations

import csv
from collections import defaultdict
from pathlib import Path

import pytest

from tallyward import Period, Store
from tallyward.operators.alert_documents import ALERT_COLUMNS
from tallyward.plans import alert_extraction, alerts, alerts_sql
from tallyward.plans.common_sql import ALERTS
from tests.builders import detail_response, parse_utc_timestamp, page_response, values
from tests.comparison import assert_matches_sql, run_sql
from tests.stops import stopped_at_commit

FIELD_PARSING_CASES = {
    "monetary_exposure": [
        (12.5, 12.5),
        (10**30, 1e30),
        (" 7 ", 7.0),
        ("+1.5e2", 150.0),
        (True, 1.0),
        *(
            (invalid, None)
            for invalid in (
                "12.500,00",
                "1d",
                "0x1p3",
                "1_000",
                "Infinity",
                "1e999",
                {"amount": 1},
            )
        ),
    ],
    "sla_hours": [
        (48, 48),
        ("048", 48),
        *((invalid, None) for invalid in (48.0, "48\n", "-1", True, 2**31)),
    ],
    "creation_date": [
        (
            "2025-10-15T09:00:00.000001-03:00",
            parse_utc_timestamp("2025-10-15 12:00:00.000001"),
        ),
        ("2025-10-15T12:00Z", parse_utc_timestamp("2025-10-15 12:00")),
        ("2025-10-15T14:00:00+0200", parse_utc_timestamp("2025-10-15 12:00")),
        *(
            (invalid, None)
            for invalid in (
                "2025-10-15T12:00:00",
                "2025-13-01T00:00:00Z",
                "now",
                1760529600,
            )
        ),
    ],
    "has_invoice_linked": [(False, False), ("true", None), (1, None)],
    "status": [
        ("", ""),
        (" Open ", " Open "),
        (1, None),
        (True, None),
        (["open"], None),
    ],
}


@pytest.mark.parametrize("field", FIELD_PARSING_CASES)
def test_parses_valid_field_values_and_returns_null_for_invalid_ones(
    spark, extracts, field
):
    raw_values, expected = zip(*FIELD_PARSING_CASES[field])
    data = extracts(
        alert_response=[detail_response("A", **{field: value}) for value in raw_values]
    )
    assert values(alerts.normalize_alerts(spark, data), "response_id", field) == list(
        enumerate(expected, start=1)
    )


def test_document_must_be_single_non_empty_json_object(spark, extracts):
    valid = '{"status": "first", "status": "last"}'
    invalid = [
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        "{'a': 1}",
        '{"a": NaN}',
        '"{}"',
        "[" * 5000,
    ]
    invalid += [f'{valid},{{"end of document":0}}', f'{valid},{{"end of document":0}}]']
    data = extracts(
        alert_response=[
            {"alert_id": "A", "body": body} for body in [f"\n {valid} ", *invalid]
        ]
    )
    assert values(alerts.normalize_alerts(spark, data), "response_id", "status") == [
        (1, "last")
    ]


def test_oversized_number_does_not_drop_document(spark, extracts):
    data = extracts(
        alert_response=[
            detail_response(
                "A", status="open", unknown=10**1200, monetary_exposure=10**1200
            )
        ]
    )
    assert values(
        alerts.normalize_alerts(spark, data), "status", "monetary_exposure"
    ) == [("open", None)]


def test_oversized_field_name_does_not_drop_document_or_long_value(spark, extracts):
    long_text = 'é\\"📚' * 60_000
    malformed = {"alert_id": "B", "body": f'{{"{"x" * 60_000}\\q": 1}}'}
    data = extracts(
        alert_response=[
            detail_response(
                "A", **{long_text: {long_text: 1}, "x" * 60_000: 2}, status=long_text
            ),
            malformed,
        ]
    )
    assert values(alerts.normalize_alerts(spark, data), "status") == [long_text]


def test_summary_csv_handles_high_cardinality_statuses(spark, extracts, out):
    data = extracts(
        alert_response=[
            detail_response(f"A{n}", status=f's,"{n}"\n') for n in range(25_000)
        ]
    )
    metrics = dict(
        values(
            alert_extraction.alert_summary_csv(spark, data, out), "column_name", "value"
        )
    )
    [exported_row] = read_export(out, "summary")
    assert metrics == {name: float(text) for name, text in exported_row.items()}
    assert len(metrics) == 25_008 and metrics['status_s,"7"\n'] == 1


def test_summary_skips_null_exposures_and_counts_unparseable_resolution_date_as_resolved(
    spark, extracts
):
    log = [
        detail_response(f"A{n}", monetary_exposure=exposure)
        for n, exposure in enumerate([1, 2, 3, 10])
    ]
    data = extracts(
        alert_response=[
            *log,
            detail_response("B", resolution_date="soon", assigned_to={"name": "Ana"}),
        ]
    )
    assert tuple(alerts.alert_summary(spark, data).first()) == (
        5,
        1,
        4,
        4,
        4.0,
        pytest.approx(8.95),
    )


def test_wide_summary_disambiguates_column_names_differing_only_in_case(
    spark, extracts
):
    statuses = ["open", "open", "OPEN", "a.b", "None", None]
    log = [
        detail_response(f"A{n}", status=status, monetary_exposure=0.5)
        for n, status in enumerate(statuses)
    ]
    wide_summary = alerts.alert_summary_wide(spark, extracts(alert_response=log))
    assert list(wide_summary.first().asDict().items())[4:] == [
        ("monetary_exposure_mean", 0.5),
        ("monetary_exposure_p95", 0.5),
        ("status_None", 2),
        ("status_OPEN#2", 1),
        ("status_a.b", 1),
        ("status_open", 2),
        ("type_None", 6),
        ("impact_None", 6),
    ]


def test_backlog_includes_earlier_alerts_only_with_opening_balance(spark, extracts):
    earlier_alert = detail_response(
        "A",
        creation_date="2025-01-01T00:00:00Z",
        resolution_date="2025-08-12T00:00:00Z",
    )
    data = extracts(alert_response=[earlier_alert])
    for opening_balance, initial_backlog in ((False, 0), (True, 1)):
        flow = alerts.alerts_flow_daily(spark, data, opening_balance=opening_balance)
        assert [backlog for _, backlog in values(flow, "day", "backlog_open")] == [
            initial_backlog
        ] + [initial_backlog - 1] * 90


def test_approximate_quantiles_are_within_rank_tolerance(
    spark, data_root, messy_dir, empty_dir
):
    for data in (str(data_root / "sf0.1"), messy_dir, empty_dir):
        groups = defaultdict(list)
        query = f"WITH {ALERTS} SELECT type_of_alert, monetary_exposure AS e FROM alerts WHERE e NOT NULL"
        for alert_type, exposure in run_sql(data, query)[1]:
            groups["TYPE", alert_type].append(exposure)
            groups["ALL", None].append(exposure)
        estimates = alerts.exposure_quantiles_approx(spark, data).collect()
        assert {row[:2]: row.n for row in estimates} == {
            key: len(group) for key, group in groups.items()
        }
        for row in estimates:
            ranked = list(enumerate(sorted(groups[row[:2]]), start=1))
            for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
                assert estimate in [
                    value
                    for rank, value in ranked
                    if abs(rank - quantile * row.n) <= row.n / 1000 + 1
                ]


def test_upsert_is_idempotent_across_overlapping_and_interrupted_batches(
    spark, messy_dir, out
):
    batches = [Period.parse("2025-09-01.."), Period.parse("..2025-10-15")]
    with stopped_at_commit(2):
        alerts.alerts_table_upsert(spark, messy_dir, out, fetched=batches)
    table = alerts.alerts_table_upsert(spark, messy_dir, out, fetched=batches)
    assert_matches_sql(table, messy_dir, alerts_sql.ALERTS_TABLE_UPSERT)
    assert set(ALERT_COLUMNS) < set(Store(spark, out).read(alerts.ALERTS).columns)


def test_missing_alert_is_raised_only_once(spark, extracts, out):
    orders = [
        {"order_id": order_id} for order_id in ("reported", "missed", "missed later")
    ]
    log = [
        detail_response(
            "A", order_id="reported", type_of_alert="MISSING_INVOICE", status="closed"
        )
    ]
    for known_orders in (orders[:2], orders):
        data = extracts(
            order_header=known_orders, payment=known_orders, alert_response=log
        )
        outbox = alerts.raise_missing_alerts(spark, data, out)
    assert values(outbox, "order_id") == ["missed", "missed later"]


CRAWL_WITH_ERRORS = [
    page_response(0, "A", "B"),
    {**page_response(2), "http_status": 429},
    page_response(2, "gone", "down"),
    page_response(4, "A", "beyond the limit"),
    detail_response("A"),
    {"alert_id": "B", "http_status": None},
    detail_response("B"),
    {"alert_id": "gone", "http_status": 404},
    *[{"alert_id": "down", "http_status": 500}] * 4,
    detail_response("down"),
]


def test_incomplete_listing_is_valid_only_when_limit_is_reached(spark, extracts, out):
    data = extracts(alert_response=CRAWL_WITH_ERRORS)
    feed = alert_extraction.alert_feed_fetch(spark, data, page_size=2, limit=5)
    assert values(feed, "position", "alert_id", "outcome", "attempts") == [
        (0, "A", "OK", 1),
        (1, "B", "OK", 2),
        (2, "gone", "NOT_FOUND", 1),
        (3, "down", "FAILED", 4),
        (4, "A", "OK", 1),
    ]
    assert alert_extraction.alert_feed_fetch(spark, data, out, page_size=2).isEmpty()
    assert values(
        Store(spark, out).read(alert_extraction.SWEEPS), "sweep_id", "is_void"
    ) == [(1, True)]


def read_export(out: str, export_name: str) -> list[dict]:
    rows = []
    for path in Path(out, f"compliance_{export_name}_20251109").glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_export_reports_failures_and_sweep_status(spark, extracts, out):
    data = extracts(
        alert_response=[
            *CRAWL_WITH_ERRORS,
            {**page_response(0, "elsewhere"), "sweep_id": 2},
        ]
    )
    alert_extraction.alert_extract_csv(
        spark, data, out, sweep_id=1, page_size=2, limit=5
    )
    assert {
        (row["alert_id"], row["outcome"]) for row in read_export(out, "failures")
    } == {
        ("gone", "NOT_FOUND"),
        ("down", "FAILED"),
    }
    assert [(row["is_void"], row["ok"]) for row in read_export(out, "sweeps")] == [
        ("false", "3")
    ]


def test_special_characters_round_trip_through_csv_export(spark, extracts, out):
    texts = [
        "a,b",
        '"',
        '""',
        ' x "y" ',
        "\n",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "\t",
        '"\0',
        "ã📚",
        "é" * 50_000,
    ]
    log = [
        page_response(0, *texts),
        page_response(50),
        *(detail_response(text, status=text, invoice_id=text) for text in texts),
    ]
    result = alert_extraction.alert_extract_csv(
        spark, extracts(alert_response=log), out
    )
    assert values(result, "alert_id", "status", "invoice_id") == [
        (text,) * 3 for text in sorted(texts)
    ]
    rows = read_export(out, "alerts")
    assert list(rows[0]) == list(ALERT_COLUMNS)
    assert sorted((row["status"], row["order_id"]) for row in rows) == [
        (text, "") for text in sorted(texts)
    ]
    [summary] = read_export(out, "summary")
    assert list(summary)[6:] == [
        *(f"status_{text}" for text in sorted(texts)),
        "type_None",
        "impact_None",
    ]
    assert next(iter(summary.items())) == ("total_alerts", str(len(texts)))
