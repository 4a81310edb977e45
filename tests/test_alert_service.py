"""Tests for the live crawl using an in-process fake service. No network connections are opened."""

from __future__ import annotations

import io
import json
import sys
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from tallyward import open_ledger
from tallyward.operators.alert_feed import FeedConfig
from tallyward.plans import alert_extraction, alerts
from tallyward.sources import alert_service
from tallyward.sources.alert_service import AlertService
from tallyward.sources.response_log import ResponseLog
from tallyward.streaming.alerts import stream_alert_queue
from tests.builders import (
    build_arrow_table,
    append_extract_file,
    detail_response,
    page_response,
    values,
)
from tests.comparison import get_query_plan
from tests.stops import stopped_at_commit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://alerts.invalid/"
ALERT_IDS = [*(f"A{n}" for n in range(7)), "flaky", "gone", "down", "A0"]
EXPECTED_OUTCOMES = [
    *[("OK", 1)] * 7,
    ("OK", 3),
    ("NOT_FOUND", 1),
    ("FAILED", 4),
    ("OK", 1),
]


@dataclass(frozen=True)
class FakeService(AlertService):
    requests_per_second: float | None = None
    backoff_seconds: float = 0
    announced_total: int = len(ALERT_IDS)
    broken_offset: int | None = None

    def send(self, request, attempt):
        if (offset := request.get("page_offset")) is not None:
            page = {
                "total": self.announced_total,
                "data": ALERT_IDS[offset : offset + request["page_size"]],
            }
            return (
                (403, "") if offset == self.broken_offset else (200, json.dumps(page))
            )
        error_statuses = {"gone": [404], "down": [500] * 9, "flaky": [None, 429]}.get(
            request["alert_id"], []
        )
        return (
            (error_statuses[attempt], None)
            if attempt < len(error_statuses)
            else (200, '{"status": "open"}')
        )


def crawl(spark, out, service, **options):
    sweeps = spark.range(1).toDF("sweep_id")
    feed = alert_extraction.crawl(
        ResponseLog(spark, out), service, sweeps, FeedConfig(page_size=4), **options
    )
    return [row[1:] for row in values(feed, "position", "outcome", "attempts")]


def read_response_log(spark, out):
    return open_ledger(spark, out).table("alert_response")


def test_interrupted_crawl_resumes_without_duplicate_requests(spark, out):
    service = FakeService(URL)
    with stopped_at_commit(4):
        crawl(spark, out, service, requests_per_commit=5)
    assert 0 < read_response_log(spark, out).filter("alert_id IS NOT NULL").count() < 15
    assert crawl(spark, out, service) == EXPECTED_OUTCOMES
    ids = values(read_response_log(spark, out), "response_id")
    assert len(ids) == len(set(ids)) == 4 + 15


def test_failed_page_invalidates_sweep_until_later_crawl_fetches_it(spark, out):
    assert crawl(spark, out, FakeService(URL, broken_offset=4, announced_total=1)) == []
    assert values(read_response_log(spark, out), "page_offset") == [0, 4, 4, 4, 4]
    assert crawl(spark, out, FakeService(URL)) == EXPECTED_OUTCOMES


def test_live_job_resumes_from_response_log_extract(spark, extracts, monkeypatch):
    monkeypatch.setattr(alert_extraction, "AlertService", FakeService)
    failed_attempts = [{"alert_id": "down", "http_status": 500}] * 3
    data = extracts(
        alert_response=[
            page_response(0, "A", "B", "down"),
            detail_response("A", status="closed"),
            *failed_attempts,
        ]
    )
    feed = alert_extraction.alert_extract_live(
        spark, data, base_url=URL, sweep_id=1, limit=3, requests_per_second=99
    )
    assert values(feed, "alert_id", "attempts") == [("A", 1), ("B", 1), ("down", 4)]
    assert read_response_log(spark, data).count() == 7
    assert values(alerts.alerts_status(spark, data), "alert_id", "status") == [
        ("A", "closed"),
        ("B", "open"),
    ]


@dataclass(frozen=True)
class ConfigCheckingService(FakeService):
    def send(self, request, attempt):
        is_configured = (self.headers, self.timeout_seconds, self.backoff_seconds) == (
            {"X-Team": "audit"},
            3,
            0,
        )
        return super().send(request, attempt) if is_configured else (401, "")


def test_reports_and_streams_read_responses_from_crawls_and_extracts(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(alert_extraction, "AlertService", ConfigCheckingService)
    input_dir = tmp_path / "inbox"
    client_options = {
        "headers": {"X-Team": "audit"},
        "timeout_seconds": 3,
        "backoff_seconds": 0,
    }
    append_extract_file(
        input_dir,
        "alert_response",
        build_arrow_table(
            "alert_response", [detail_response("early", status="closed")]
        ),
    )
    stream_alert_queue(spark, str(input_dir), out)
    alert_extraction.alert_extract_live(
        spark, str(input_dir), base_url=URL, sweep_id=2, limit=2, **client_options
    )
    late_response = {**detail_response("late", status="closed"), "response_id": 99}
    append_extract_file(
        input_dir,
        "alert_response",
        build_arrow_table("alert_response", [late_response]),
    )
    assert values(alerts.alerts_status(spark, str(input_dir)), "alert_id") == [
        "A0",
        "A1",
        "early",
        "late",
    ]
    assert values(
        stream_alert_queue(spark, str(input_dir), out), "status", "alerts"
    ) == [("closed", 2), ("open", 2)]


@dataclass(frozen=True)
class LabelCheckingService(FakeService):
    def send(self, request, attempt):
        return (
            super().send(request, attempt)
            if request.get("label") == "audit"
            else (400, "")
        )


def test_requests_are_prepared_once_across_commits_and_documents_are_not_broadcast(
    spark, out
):
    service = LabelCheckingService(URL)
    prepare_calls = []

    def prepare(requests):
        prepare_calls.append("alert_id" in requests.columns)
        return requests.withColumn("label", lit("audit"))

    client = SimpleNamespace(prepare=prepare, fetch=service.fetch)
    sweeps = spark.range(1).toDF("sweep_id")
    feed = alert_extraction.crawl(
        ResponseLog(spark, out),
        client,
        sweeps,
        FeedConfig(limit=11),
        requests_per_commit=4,
    )
    assert "BroadcastHashJoin LeftOuter" not in get_query_plan(feed)
    assert [
        row[1:] for row in values(feed, "position", "outcome", "attempts")
    ] == EXPECTED_OUTCOMES
    assert prepare_calls.count(True) == 1


def test_commit_does_not_read_existing_responses(spark, extracts):
    data = extracts(alert_response=[detail_response("A")])
    log = ResponseLog(spark, data)
    Path(data, "alert_response.parquet").write_text("made unreadable by the test")
    log.append(
        spark.createDataFrame(
            build_arrow_table("alert_response", [{"response_id": log.next_id + 5}])
        )
    )
    assert log.next_id == 8


def test_rate_limit_is_shared_across_workers(spark):
    requests = spark.range(40).selectExpr(
        "1L AS sweep_id", "string(id) AS alert_id", "1 AS attempts_left"
    )
    responses = FakeService(URL, requests_per_second=20, workers=4).fetch(requests, 1)
    timestamps = values(
        responses.select(col("fetched_at").cast("double")), "fetched_at"
    )
    assert len(timestamps) == 40
    assert (
        max(
            sum(start <= timestamp < start + 0.99 for timestamp in timestamps)
            for start in timestamps
        )
        <= 20
    )


def test_retries_use_exponential_backoff(spark):
    requests = spark.sql(
        "SELECT 1L AS sweep_id, 'down' AS alert_id, 4 AS attempts_left"
    )
    timestamps = values(
        FakeService(URL, backoff_seconds=0.05).fetch(requests, 1), "fetched_at"
    )
    delays = [
        (later - earlier).total_seconds()
        for earlier, later in zip(timestamps, timestamps[1:])
    ]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.05, 0.1, 0.2], strict=True)
    )


@pytest.mark.parametrize(
    ("happening", "answer"),
    [
        (addinfourl(io.BytesIO("ação".encode()), {}, URL, 200), (200, "ação")),
        (HTTPError(URL, 503, "busy", {}, io.BytesIO(b"later")), (503, "later")),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_maps_responses_and_errors_to_status_and_body(
    monkeypatch, happening, answer
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (f"{URL}compliance_alerts/a%2Fb", 3)
        assert request.get_header("Accept") == "application/json"
        if isinstance(happening, Exception):
            raise happening
        return happening

    monkeypatch.setattr(alert_service, "urlopen", fake_urlopen)
    service = AlertService(
        URL, timeout_seconds=3, headers={"Accept": "application/json"}
    )
    assert service.send({"alert_id": "a/b"}, 0) == answer


def test_listing_url_includes_status_and_pagination_parameters():
    url = AlertService(URL).url({"page_offset": 100, "page_size": 50})
    assert url == f"{URL}compliance_alerts?status=open&limit=50&offset=100"
