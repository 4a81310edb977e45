"""Jobs that extract data from the alert service into tables and files.

Every request and response is recorded in the response log, from which all outputs are derived. As a result,
only ``alert_extract_live`` needs the service, an interrupted crawl resumes from the log, and any export
can be rerun without refetching.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from tallyward.defaults import REPORT_DATE
from tallyward.model import RESPONSE_LOG
from tallyward.operators import alert_feed, alert_queue
from tallyward.operators.alert_documents import ALERT_COLUMNS, get_current_alerts
from tallyward.operators.alert_feed import OK, PAGE_SIZE, FeedConfig
from tallyward.operators.running import detect_hot_groups
from tallyward.scratch import materialize, scratch_scope
from tallyward.session import run_concurrently
from tallyward.sources.alert_service import AlertService
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.ledger import open_ledger
from tallyward.sources.response_log import ResponseLog
from tallyward.sources.store import open_output_store

log = logging.getLogger(__name__)

FEED = "alert_feed"
SWEEPS = "alert_sweeps"

REQUESTS_PER_COMMIT = 10_000

_ALERT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ALERT_COLUMNS.items()
)


def alert_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
    limit: int | None = None,
) -> DataFrame:
    """Write and return every listed alert ID with its fetch outcome and payload.

    Void sweeps (those with an incomplete listing) are flagged in a separate table.
    """
    responses = open_ledger(spark, data_dir).table(RESPONSE_LOG.name)
    config = FeedConfig(page_size, limit)
    pages = alert_feed.get_listing_pages(responses, config)
    store = open_output_store(spark, output_dir, "alert-feed")
    with store.transaction() as txn:
        txn.replace(FEED, alert_feed.build_feed(responses, pages, config))
        txn.replace(
            SWEEPS, alert_feed.build_sweep_report(responses, pages, txn.read(FEED))
        )
    if void_count := store.read(SWEEPS).filter("is_void").count():
        log.warning(
            "%d sweeps are void because their listing broke off; see table %s",
            void_count,
            SWEEPS,
        )
    return store.read(FEED)


def alert_sweep_report(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    limit: int | None = None,
) -> DataFrame:
    """Report whether each sweep's listing completed, with alert ID counts by fetch outcome."""
    responses = open_ledger(spark, data_dir).table(RESPONSE_LOG.name)
    config = FeedConfig(page_size, limit)
    pages = alert_feed.get_listing_pages(responses, config)
    return alert_feed.build_sweep_report(
        responses, pages, alert_feed.build_feed(responses, pages, config)
    )


def alert_extract_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = REPORT_DATE,
    sweep_id: int | None = None,
    page_size: int = PAGE_SIZE,
    limit: int | None = None,
) -> DataFrame:
    """Export the fetched alerts and their summary as dated CSV files, and return the alerts read from the export.

    Two more files with the same date list the IDs that returned no alert, and all sweeps with void ones flagged.
    Pass ``sweep_id`` to export a single sweep instead of the whole log.
    """
    responses = open_ledger(spark, data_dir).table(RESPONSE_LOG.name)
    config = FeedConfig(page_size, limit)
    if sweep_id is not None:
        responses = responses.filter(col("sweep_id") == sweep_id)
    pages = alert_feed.get_listing_pages(responses, config)
    feed = materialize(alert_feed.build_feed(responses, pages, config, flattened=True))
    alerts = feed.filter(col("outcome") == OK).select("alert.*")

    exports = ExportDirectory(spark, output_dir)
    datasets = {
        "alerts": alerts.select(*ALERT_COLUMNS),
        "failures": feed.filter(col("outcome") != OK).drop("alert"),
        "sweeps": alert_feed.build_sweep_report(responses, pages, feed),
    }
    write_tasks = [
        partial(exports.write_csv, build_export_name(name, run_date), df)
        for name, df in datasets.items()
    ]
    run_concurrently(
        spark,
        operator.call,
        [partial(_export_summary, exports, alerts, run_date), *write_tasks],
    )
    return exports.read_csv(build_export_name("alerts", run_date), _ALERT_SCHEMA)


def alert_summary_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Export a one-row summary of the current alerts, and return the column names and values read from the export."""
    alerts = get_current_alerts(open_ledger(spark, data_dir))
    exports = ExportDirectory(spark, output_dir)
    _export_summary(
        exports, materialize(alerts.select(*alert_queue.SUMMARIZED_COLUMNS)), run_date
    )
    return exports.read_csv_row(build_export_name("summary", run_date))


def build_export_name(dataset_name: str, run_date: date) -> str:
    return f"compliance_{dataset_name}_{run_date:%Y%m%d}"


def _export_summary(
    exports: ExportDirectory, alerts: DataFrame, run_date: date
) -> None:
    long_summary = alert_queue.build_long_summary(alerts, hot=detect_hot_groups(alerts))
    exports.write_csv_row(build_export_name("summary", run_date), long_summary)


def alert_extract_live(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    sweep_id: int,
    status: str = "open",
    page_size: int = PAGE_SIZE,
    limit: int | None = None,
    requests_per_second: float = 5.0,
    workers: int = 4,
    timeout_seconds: float = 10.0,
    backoff_seconds: float = 0.5,
    headers: Mapping[str, str] | None = None,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> DataFrame:
    """Run or resume one sweep of the live service, appending to the log at ``data_dir``, and return its feed.

    ``headers`` are sent with every request; use them to supply an access token. On the command line, pass them
    as JSON.
    """
    sweeps = spark.range(sweep_id, sweep_id + 1, numPartitions=1).toDF("sweep_id")
    service = AlertService(
        base_url,
        status,
        requests_per_second,
        workers,
        timeout_seconds,
        backoff_seconds,
        dict(headers or {}),
    )
    return crawl(
        ResponseLog(spark, data_dir),
        service,
        sweeps,
        FeedConfig(page_size, limit),
        requests_per_commit,
    )


def crawl(
    response_log: ResponseLog,
    service: AlertService,
    sweeps: DataFrame,
    config: FeedConfig,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> DataFrame:
    """Fetch the pages and alert details missing from the log for the given sweeps, and return their feed.

    Responses are committed in batches, so an interruption loses at most about ``requests_per_commit`` of them.
    Each commit reads only its own requests and responses. A page that exhausts its retries leaves its sweep void
    until a later crawl fetches it. An alert ID that exhausts its retries is skipped.
    """
    is_from_this_crawl = col("response_id") >= response_log.next_id
    # A simple range predicate lets the scans skip files that belong to other sweeps.
    in_sweep_range = col("sweep_id").between(
        *sweeps.agg(F.min("sweep_id"), F.max("sweep_id")).first()
    )

    def read_responses() -> DataFrame:
        return (
            response_log.read()
            .filter(in_sweep_range)
            .join(sweeps, "sweep_id", "left_semi")
        )

    def fetch_and_commit(requests: DataFrame) -> bool:
        requests = materialize(requests)
        num_batches = math.ceil(requests.count() / requests_per_commit)
        batches = service.prepare(requests).withColumn(
            "share", pmod(xxhash64(*requests.columns), max(num_batches, 1))
        )
        if num_batches > 1:
            batches = materialize(batches.repartition("share"), partition_by="share")
        for batch_id in range(num_batches):
            response_log.append(
                service.fetch(
                    batches.filter(col("share") == batch_id).drop("share"),
                    response_log.next_id,
                )
            )
        return num_batches > 0

    is_paginating = True
    while is_paginating:
        with scratch_scope():
            pages = alert_feed.get_listing_pages(read_responses(), config)
            missing_pages = alert_feed.find_missing_pages(
                sweeps, pages, config, look_ahead=requests_per_commit
            )
            is_paginating = fetch_and_commit(
                missing_pages.join(
                    read_responses().filter(is_from_this_crawl),
                    ["sweep_id", "page_offset"],
                    "left_anti",
                )
            )
    pages = alert_feed.get_listing_pages(read_responses(), config)
    with scratch_scope():
        fetch_and_commit(
            alert_feed.find_missing_details(
                alert_feed.build_feed(read_responses(), pages, config), config
            )
        )
    return alert_feed.build_feed(read_responses(), pages, config)
