"""Compliance dashboard datasets, registered as views or published in a single commit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallyward.defaults import ALERT_DAYS, ORPHAN_MONTHS, REPORT_DATE
from tallyward.functions.dates import Period, next_midnight_utc
from tallyward.functions.money import zero_if_null
from tallyward.model import MODEL_TABLES
from tallyward.operators import alert_queue, orphans, reconciliation, sellers, tax_rates
from tallyward.operators.alert_documents import ALERT_COLUMNS, get_current_alerts
from tallyward.operators.relational import union_all
from tallyward.plans.quality import quality_gate
from tallyward.scratch import materialize
from tallyward.session import run_concurrently, sized_for_reports
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.folders import Folder
from tallyward.sources.ledger import Ledger, open_ledger
from tallyward.sources.store import open_output_store
from tallyward.sources.warehouse import split_party_roles


def create_report_views(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> list[str]:
    """Register the model tables, alerts and dashboard datasets as lazily evaluated temporary views."""
    ledger = open_ledger(spark, data_dir)
    alerts = get_current_alerts(ledger).select(*ALERT_COLUMNS)
    recon = reconciliation.order_recon(ledger)
    views = {spec.name: ledger.table(spec.name) for spec in MODEL_TABLES}
    views.update(
        split_party_roles(views["party_role"]), alerts=alerts, order_recon=recon
    )
    views.update(dashboard_datasets(ledger, recon, alerts, as_of))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    require_clean: bool = False,
) -> DataFrame:
    """Publish the eight dashboard datasets in one commit, and return a control total for each.

    Each dataset is also exported as plain Parquet to ``<output_dir>/<name>`` for external readers and registered as
    a view in this session. With ``require_clean``, nothing is published unless the input passes the quality gate.
    """
    ledger = open_ledger(spark, data_dir)
    store = open_output_store(spark, output_dir, "dashboard")
    if require_clean:
        quality_gate(spark, data_dir, store.folder.location, strict=True)
    # Each of these inputs feeds two datasets, so materialize them to avoid recomputation.
    shared_inputs = [
        reconciliation.order_recon(ledger).select(
            "order_date", "seller_id", "abs_diff", "is_discrepant"
        ),
        get_current_alerts(ledger).select(*alert_queue.SLA_COLUMNS),
    ]
    with sized_for_reports(
        spark, Folder(spark, data_dir).size("")
    ), store.transaction() as txn:
        datasets = dashboard_datasets(
            ledger, *run_concurrently(spark, materialize, shared_inputs), as_of
        )
        run_concurrently(
            spark, lambda name: txn.replace(name, datasets[name]), datasets
        )
        txn.set_note("dashboard_as_of", str(as_of))
    exports = ExportDirectory(spark, store.folder.location)
    run_concurrently(
        spark, lambda name: exports.write_parquet(name, store.read(name)), datasets
    )
    store.create_views(*datasets)
    return union_all(
        store.read(name).agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            zero_if_null(total_expr).alias("control_total"),
        )
        for name, total_expr in control_totals().items()
    )


def dashboard_datasets(
    ledger: Ledger, recon: DataFrame, alerts: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    return {
        "orphan_report": orphans.orphan_report(
            ledger, Period.months_through(as_of, ORPHAN_MONTHS)
        ),
        "tax_incidents_by_category": tax_rates.count_tax_incidents(ledger),
        "jurisdiction_tax_drift": tax_rates.compute_jurisdiction_drift(ledger),
        "invoice_coverage_month": reconciliation.compute_invoice_coverage(ledger),
        "discrepancy_trend_month": reconciliation.compute_discrepancy_trend(recon),
        "seller_risk_month": sellers.compute_seller_risk(recon),
        "alerts_flow_daily": alert_queue.compute_daily_flow(
            alerts, Period.days_through(as_of, ALERT_DAYS)
        ),
        "alerts_status": alert_queue.compute_sla_status(
            alerts, next_midnight_utc(as_of)
        ),
    }


def control_totals() -> dict[str, Column]:
    return {
        "orphan_report": count_distinct("order_id"),
        "tax_incidents_by_category": F.sum("incidents"),
        "jurisdiction_tax_drift": count_distinct("jurisdiction"),
        "invoice_coverage_month": F.sum("invoiced_orders"),
        "discrepancy_trend_month": F.sum("discrepant_orders"),
        "seller_risk_month": F.sum("discrepant_orders"),
        "alerts_flow_daily": F.sum("created_cnt"),
        "alerts_status": count_if(col("sla_state") == "OVERDUE"),
    }
