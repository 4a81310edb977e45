"""DuckDB reference queries for the expected result of each stream once all files have been processed."""

from tallyward.plans.common_sql import ALERTS, CURRENT_PAYMENT, IS_DOCUMENT

ALERT_INGEST = f"""
SELECT fetched_at::DATE AS fetch_date,
       CASE WHEN alert_id IS NULL THEN 'LISTING' WHEN http_status = 404 THEN 'NOT_FOUND'
            WHEN http_status IS DISTINCT FROM 200 THEN 'HTTP_ERROR'
            WHEN {IS_DOCUMENT} THEN 'ACCEPTED' ELSE 'BAD_BODY' END AS route,
       count(*) AS responses, count(DISTINCT alert_id) AS alerts
FROM alert_response GROUP BY ALL
"""

ALERT_QUEUE = f"""
WITH {ALERTS}
SELECT status, impact_level, count(*) AS alerts, count(*) - count(nullif(assigned_to_name, '')) AS unassigned,
       coalesce(sum(monetary_exposure), 0) AS exposure
FROM alerts GROUP BY status, impact_level
"""

PAYMENT_UPSERT = f"WITH {CURRENT_PAYMENT} SELECT * FROM current_payment"

ORDER_RECON = """
WITH paid AS (
    SELECT order_id, sum(paid_amount) AS amount
    FROM (SELECT DISTINCT * FROM payment) WHERE payment_status = 'APPROVED' GROUP BY ALL
), invoiced AS (
    SELECT order_id, sum(total_invoiced) AS amount
    FROM (SELECT DISTINCT * FROM invoice) WHERE invoice_status = 'ISSUED' GROUP BY ALL
)
SELECT order_id, coalesce(paid.amount, 0) AS total_paid, coalesce(invoiced.amount, 0) AS total_invoiced,
       total_paid - total_invoiced AS diff
FROM paid FULL JOIN invoiced USING (order_id) WHERE abs(diff) > 0.01
"""

UNINVOICED_PAYMENTS = """
SELECT DISTINCT payment_id, order_id, paid_amount, paid_at, paid_at + INTERVAL 72 HOUR AS deadline
FROM payment p
WHERE payment_status = 'APPROVED' AND deadline < '2025-11-10 00:00:00Z'
  AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.order_id = p.order_id AND invoice_status = 'ISSUED'
                                            AND i.created_at <= p.paid_at + INTERVAL 72 HOUR)
"""

TAX_RATE_WINDOWS = """
WITH spread AS (SELECT *, created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM tax_calculation)
SELECT first_day::TIMESTAMPTZ AS window_start, (first_day + 7)::TIMESTAMPTZ AS window_end,
       coalesce(jurisdiction, 'UNK') AS jurisdiction, tax_type, count(*) AS tax_rows,
       sum(taxable_base) AS taxable_base, sum(tax_amount) AS tax_amount,
       sum(tax_amount) / nullif(sum(taxable_base), 0) AS applied_rate
FROM spread GROUP BY 1, 2, 3, 4
"""

INACTIVE_ITEM_SALES = """
SELECT order_id, order_item_id, item_id, created_at, item_status, valid_from
FROM order_item l, LATERAL (
    SELECT status AS item_status, valid_from FROM item_scd v
    WHERE v.item_id = l.item_id AND valid_from <= created_at AND coalesce(valid_to > created_at, true)
    ORDER BY valid_from DESC, status DESC LIMIT 1
)
WHERE item_status <> 'ACTIVE'
"""

ORDER_BURSTS = """
WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS pause
    FROM order_header
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY created_at) AS session
    FROM paused
)
SELECT customer_id, min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT order_id) AS orders, count(DISTINCT seller_id) AS sellers
FROM numbered GROUP BY customer_id, session HAVING count(DISTINCT order_id) >= 3
"""
