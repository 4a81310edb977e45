"""Jobs that report on the compliance alert queue and reconcile it with the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyward.defaults import ALERT_DAYS, FETCH_BATCHES, REPORT_DATE
from tallyward.functions.dates import Period, next_midnight_utc
from tallyward.model import ALERTS
from tallyward.operators import alert_documents, alert_evidence, alert_queue
from tallyward.operators.alert_documents import read_alert_source, get_current_alerts
from tallyward.operators.relational import lacking
from tallyward.operators.running import detect_hot_groups
from tallyward.scratch import materialize
from tallyward.sources.ledger import open_ledger
from tallyward.sources.merges import MergeOnReadTable, upsert
from tallyward.sources.store import TableLayout, Store, open_output_store

MERGED_RESPONSES = MergeOnReadTable("alerts_merged_responses")
OUTBOX = MergeOnReadTable("alert_outbox")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_ledger(spark, data_dir).table("alert_response")


def normalize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched alert document into fifteen typed columns."""
    return alert_documents.normalize(_read_responses(spark, data_dir))


def alert_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in alert service responses."""
    return alert_documents.detect_schema_drift(_read_responses(spark, data_dir))


def alerts_flow_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = ALERT_DAYS,
    opening_balance: bool = False,
) -> DataFrame:
    """Count the alerts created and resolved on each recent day, with their cumulative difference."""
    alerts = get_current_alerts(open_ledger(spark, data_dir))
    return alert_queue.compute_daily_flow(
        alerts, Period.days_through(as_of, days), opening_balance=opening_balance
    )


def alerts_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = ALERT_DAYS,
) -> DataFrame:
    """Compute the full open backlog at the end of each recent day, with its overdue count and exposure."""
    return alert_queue.compute_daily_backlog(
        get_current_alerts(open_ledger(spark, data_dir)),
        Period.days_through(as_of, days),
    )


def alerts_status(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each alert's age and SLA status at the end of the ``as_of`` day."""
    return alert_queue.compute_sla_status(
        get_current_alerts(open_ledger(spark, data_dir)), next_midnight_utc(as_of)
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert totals, assignment counts, and the mean and exact 95th percentile of exposure."""
    ledger = open_ledger(spark, data_dir)
    return alert_queue.summary(
        get_current_alerts(ledger), hot=detect_hot_groups(read_alert_source(ledger))
    )


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by status, by type and by impact."""
    return alert_queue.count_by_dimension(
        get_current_alerts(open_ledger(spark, data_dir))
    )


def alert_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary and distribution as one row, with a count column per observed value."""
    alerts = materialize(
        get_current_alerts(open_ledger(spark, data_dir)).select(
            *alert_queue.SUMMARIZED_COLUMNS
        )
    )
    return alert_queue.build_wide_summary(alerts, hot=detect_hot_groups(alerts))


def alert_sla_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize workload, SLA breaches and resolution time by owner."""
    ledger = open_ledger(spark, data_dir)
    return alert_queue.summarize_sla_by_owner(
        get_current_alerts(ledger), hot=detect_hot_groups(read_alert_source(ledger))
    )


def alert_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions between consecutive fetched versions of each alert."""
    responses = alert_documents.filter_successful_details(
        _read_responses(spark, data_dir)
    )
    alert_versions = alert_documents.extract_alert_versions(responses)
    return alert_queue.summarize_status_transitions(
        alert_versions, hot=detect_hot_groups(responses, "alert_id")
    )


def exposure_quantiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median and tail quantiles of exposure, per alert type and overall."""
    return alert_queue.approximate_exposure_quantiles(
        get_current_alerts(open_ledger(spark, data_dir)), accuracy
    )


def alert_evidence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each billing alert against the ledger to determine whether it is confirmed or unfounded."""
    ledger = open_ledger(spark, data_dir)
    return alert_evidence.validate_billing_alerts(get_current_alerts(ledger), ledger)


def raise_missing_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    days: int = ALERT_DAYS,
) -> DataFrame:
    """Idempotently add recent discrepancies not reported by the service to the outbox, and return the outbox."""
    ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "alert-outbox")
    alerts = get_current_alerts(ledger)
    unreported = alert_evidence.find_unreported_discrepancies(
        alerts, ledger, Period.days_through(as_of, days)
    )
    with store.transaction() as txn:
        if OUTBOX.name in txn:
            unreported = lacking(
                unreported, txn.read(OUTBOX.name), *alert_evidence.ALERT_MATCH_KEY
            )
        OUTBOX.add(txn, unreported)
    return store.read(OUTBOX.name)


def alerts_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetched: Sequence[Period] = FETCH_BATCHES,
) -> DataFrame:
    """Upsert the responses fetched in each period into the alerts table, and return its state and tracking columns.

    Reports later run against ``output_dir`` read this table instead of parsing the response log.
    """
    ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "alerts")
    for period in fetched:
        merge_responses(store, ledger.table("alert_response", during=period))
    state_columns = (
        "status",
        "assigned_to_name",
        "resolution_date",
        "monetary_exposure",
    )
    return store.read(ALERTS).select(
        "alert_id",
        "response_id",
        *state_columns,
        "documents",
        "first_seen",
        "last_seen",
    )


def merge_responses(store: Store, responses: DataFrame) -> None:
    """Upsert the latest state of each alert into the alerts table in a single commit.

    Merged response IDs are stored alongside the table, so overlapping or replayed batches are deduplicated.
    """
    new_responses = alert_documents.filter_successful_details(responses)
    with store.transaction() as txn:
        if MERGED_RESPONSES.name in txn:
            # Response IDs increase monotonically, so this filter prunes nearly all stored IDs.
            in_batch_range = (
                col("response_id") >= new_responses.agg(F.min("response_id")).first()[0]
            )
            new_responses = new_responses.join(
                txn.read(MERGED_RESPONSES.name).filter(in_batch_range),
                "response_id",
                "left_anti",
            )
        upsert(
            txn,
            ALERTS,
            alert_documents.to_alert_records(
                alert_documents.extract_alert_versions(new_responses)
            ),
            key=["alert_id"],
            combine=alert_documents.combine_records,
            layout=TableLayout("first_seen_date", ("alert_id",)),
        )
        MERGED_RESPONSES.add(txn, new_responses.select("response_id"))
