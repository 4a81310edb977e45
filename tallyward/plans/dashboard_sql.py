"""SQL equivalent of the dashboard control totals."""

from tallyward.plans import (
    alerts_sql,
    orphans_sql,
    reconciliation_sql,
    sellers_sql,
    tax_sql,
)

_DATASETS = {
    "discrepancy_trend_month": (
        reconciliation_sql.DISCREPANCY_TREND_MONTH,
        "sum(discrepant_orders)",
    ),
    "seller_risk_month": (sellers_sql.SELLER_RISK_MONTH, "sum(discrepant_orders)"),
    "invoice_coverage_month": (
        reconciliation_sql.INVOICE_COVERAGE_MONTH,
        "sum(invoiced_orders)",
    ),
    "tax_incidents_by_category": (tax_sql.TAX_INCIDENTS_BY_CATEGORY, "sum(incidents)"),
    "jurisdiction_tax_drift": (
        tax_sql.JURISDICTION_TAX_DRIFT,
        "count(DISTINCT jurisdiction)",
    ),
    "orphan_report": (orphans_sql.ORPHAN_REPORT, "count(DISTINCT order_id)"),
    "alerts_flow_daily": (alerts_sql.ALERTS_FLOW_DAILY, "sum(created_cnt)"),
    "alerts_status": (
        alerts_sql.ALERTS_STATUS,
        "count(*) FILTER (sla_state = 'OVERDUE')",
    ),
}

DASHBOARD_REFRESH = "UNION ALL".join(f"""
SELECT '{name}' AS dataset, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS control_total
FROM ({query})
""" for name, (query, total_expr) in _DATASETS.items())
