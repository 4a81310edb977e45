"""DuckDB reference queries for the alert jobs."""

from tallyward.plans.common_sql import (
    ALERTS,
    DOCUMENTS,
    FLATTENED_ALERT_COLUMNS,
    RECONCILED,
    ALERT_OBSERVATIONS,
    PAYLOAD_ALERT_ID,
)

_DAYS_CTE = """days AS (
    SELECT day::DATE AS day, (day + INTERVAL 1 DAY)::TIMESTAMPTZ AS day_end
    FROM generate_series(DATE '2025-08-11', DATE '2025-11-09', INTERVAL 1 DAY) AS series(day)
)"""


def _hours_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


NORMALIZE_ALERTS = f"""
WITH {DOCUMENTS} SELECT response_id, {PAYLOAD_ALERT_ID} AS alert_id, {FLATTENED_ALERT_COLUMNS} FROM documents_fetched
"""

ALERT_SCHEMA_DRIFT = f"""
WITH {DOCUMENTS}, named AS (
    SELECT *, ['alert_id', 'type_of_alert', 'status', 'assigned_to', 'creation_date', 'resolution_date',
               'impact_level', 'sla_hours', 'jurisdiction', 'category', 'tax_code', 'monetary_exposure',
               'has_invoice_linked', 'order_id', 'invoice_id'] AS expected,
           unnest(list_distinct(json_keys(body) || expected)) AS field_name
    FROM documents_fetched
), typed AS (
    SELECT *, coalesce(json_type(body, '$."' || field_name || '"'), 'missing') AS kind FROM named
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       list_contains(expected, field_name) AS is_expected, count(*) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM typed GROUP BY ALL
"""

ALERTS_FLOW_DAILY = f"""
WITH {ALERTS}, {_DAYS_CTE}, counts AS (
    SELECT day, (SELECT count(*) FROM alerts WHERE creation_date::DATE = day) AS created_cnt,
           (SELECT count(*) FROM alerts WHERE resolution_date::DATE = day) AS resolved_cnt
    FROM days
)
SELECT *, (sum(created_cnt - resolved_cnt) OVER (ORDER BY day))::BIGINT AS backlog_open FROM counts
"""

ALERTS_BACKLOG_DAILY = f"""
WITH {ALERTS}, {_DAYS_CTE}
SELECT day, count(alert_id) AS open_alerts,
       count(*) FILTER ({_hours_between("creation_date", "day_end")} > sla_hours) AS overdue_alerts,
       coalesce(sum(monetary_exposure), 0) AS open_exposure
FROM days LEFT JOIN alerts ON creation_date < day_end AND coalesce(resolution_date >= day_end, true)
GROUP BY day
"""

ALERTS_STATUS = f"""
WITH {ALERTS}
SELECT alert_id, status, impact_level, creation_date, resolution_date, sla_hours,
       {_hours_between("creation_date", "coalesce(resolution_date, '2025-11-10 00:00:00Z')")} AS age_hours,
       CASE WHEN age_hours > sla_hours THEN if(resolution_date IS NULL, 'OVERDUE', 'BREACHED')
            WHEN age_hours <= sla_hours THEN if(resolution_date IS NULL, 'OPEN', 'MET') END AS sla_state
FROM alerts
"""

ALERT_SUMMARY = f"""
WITH {ALERTS}
SELECT count(*) AS total_alerts, count(nullif(assigned_to_name, '')) AS assigned_present,
       total_alerts - assigned_present AS assigned_missing,
       total_alerts - count(nullif(resolution_text, '')) AS unresolved_count,
       coalesce(round(avg(monetary_exposure), 2), 0) AS monetary_exposure_mean,
       coalesce(quantile_cont(monetary_exposure, 0.95), 0) AS monetary_exposure_p95
FROM alerts
"""

ALERT_DISTRIBUTION = f"""
WITH {ALERTS}
SELECT 'status' AS dimension, status AS value, count(*) AS n FROM alerts GROUP BY status
UNION ALL SELECT 'type', type_of_alert, count(*) FROM alerts GROUP BY type_of_alert
UNION ALL SELECT 'impact', impact_level, count(*) FROM alerts GROUP BY impact_level
"""

ALERT_SLA_BY_OWNER = f"""
WITH {ALERTS}
SELECT nullif(assigned_to_name, '') AS owner_name, count(*) AS alerts,
       count(*) - count(resolution_date) AS unresolved, count(*) FILTER (hours > sla_hours) AS breached,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM (SELECT *, {_hours_between("creation_date", "resolution_date")} AS hours FROM alerts) GROUP BY 1
"""

ALERT_STATUS_TRANSITIONS = f"""
WITH {ALERT_OBSERVATIONS}, steps AS (
    SELECT *, lead(status) OVER history AS to_status, lead(fetched_at) OVER history AS next_at
    FROM sightings WINDOW history AS (PARTITION BY alert_id ORDER BY response_id)
)
SELECT status AS from_status, to_status, count(*) AS transitions, count(DISTINCT alert_id) AS alerts,
       avg({_hours_between("fetched_at", "next_at")}) AS mean_hours
FROM steps WHERE next_at IS NOT NULL GROUP BY status, to_status
"""

ALERT_EVIDENCE_CHECK = f"""
WITH {ALERTS}, {RECONCILED}
SELECT DISTINCT alert_id, type_of_alert, status, alerts.order_id, abs_diff,
       CASE WHEN reconciled.order_id IS NULL THEN 'NO_ORDER'
            WHEN type_of_alert = 'MISSING_INVOICE' AND NOT is_invoiced THEN 'CONFIRMED'
            WHEN type_of_alert = 'INVOICE_AMOUNT_MISMATCH' AND abs_diff > 0.01 THEN 'CONFIRMED'
            ELSE 'UNFOUNDED' END AS verdict
FROM alerts LEFT JOIN reconciled ON reconciled.order_id = alerts.order_id
WHERE type_of_alert IN ('MISSING_INVOICE', 'INVOICE_AMOUNT_MISMATCH')
"""

RAISE_MISSING_ALERTS = f"""
WITH {ALERTS}, {RECONCILED}, due AS (
    SELECT DISTINCT order_id, if(is_invoiced, 'INVOICE_AMOUNT_MISMATCH', 'MISSING_INVOICE') AS type_of_alert,
           abs_diff AS monetary_exposure
    FROM reconciled WHERE is_discrepant = 1 AND created_at::DATE BETWEEN '2025-08-11' AND '2025-11-09'
)
SELECT * FROM due ANTI JOIN alerts USING (order_id, type_of_alert)
"""

ALERTS_TABLE_UPSERT = f"""
WITH {ALERTS}
SELECT alert_id, response_id, status, assigned_to_name, resolution_date, monetary_exposure,
       documents, first_seen, last_seen
FROM alerts JOIN (
    SELECT alert_id, count(*) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM sightings GROUP BY alert_id
) USING (alert_id)
"""
