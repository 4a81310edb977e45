"""SQL equivalents of the reconciliation jobs."""

from tallyward.plans.common_sql import CURRENT_RECONCILED, RECONCILED

ORDER_RECON = f"""
WITH {RECONCILED}
SELECT order_id, created_at::DATE AS order_date, seller_id, customer_id,
       total_paid, total_invoiced, diff, abs_diff, is_discrepant
FROM reconciled
"""

ORDER_RECON_NET = f"""
WITH {RECONCILED}, netted AS (
    SELECT * EXCLUDE (diff, abs_diff, is_discrepant),
           (SELECT coalesce(sum(paid_amount), 0) FROM payment p
            WHERE p.order_id = r.order_id AND payment_status IN ('REFUNDED', 'CHARGEBACK')) AS total_reversed
    FROM reconciled r
)
SELECT order_id, created_at::DATE AS order_date, seller_id, customer_id,
       total_paid, total_reversed, total_invoiced, total_paid - total_reversed - total_invoiced AS diff,
       abs(diff) AS abs_diff, (abs_diff > 0.01)::INT AS is_discrepant
FROM netted
"""

TOP_DISCREPANCIES = f"""
WITH {RECONCILED}
SELECT DISTINCT order_id, total_paid, total_invoiced, diff, abs_diff
FROM reconciled WHERE created_at::DATE BETWEEN '2025-08-01' AND '2025-10-31'
ORDER BY abs_diff DESC, order_id LIMIT 10
"""

DISCREPANCY_TREND_MONTH = f"""
WITH {RECONCILED}
SELECT month, count(*) AS orders, sum(is_discrepant)::BIGINT AS discrepant_orders,
       avg(is_discrepant) AS discrepant_rate, sum(abs_diff) AS sum_abs_diff
FROM reconciled GROUP BY month
"""

INVOICE_COVERAGE_MONTH = f"""
WITH {RECONCILED}
SELECT month, count(*) AS orders, count(*) FILTER (is_invoiced) AS invoiced_orders,
       avg(is_invoiced::INT) AS invoice_coverage_rate
FROM (SELECT DISTINCT month, order_id, is_invoiced FROM reconciled) GROUP BY month
"""

DISCREPANCY_CAUSES = f"""
WITH {RECONCILED}, repeated AS (
    SELECT order_id FROM payment WHERE payment_status = 'APPROVED'
    GROUP BY order_id, payment_id HAVING count(*) > 1
    UNION
    SELECT order_id FROM invoice WHERE invoice_status = 'ISSUED'
    GROUP BY order_id, invoice_id HAVING count(*) > 1
), explained AS (
    SELECT month, abs_diff,
           CASE WHEN order_id IN (SELECT order_id FROM repeated) THEN 'REPEATED_ROWS'
                WHEN order_id NOT IN (SELECT order_id FROM invoice) THEN 'NO_INVOICE'
                WHEN NOT is_invoiced THEN 'INVOICE_NOT_ISSUED'
                WHEN NOT is_paid THEN 'NO_PAYMENT'
                WHEN diff > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END AS cause
    FROM reconciled WHERE is_discrepant = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
)
SELECT month, cause, count(*) AS orders, sum(abs_diff) AS sum_abs_diff FROM explained GROUP BY month, cause
"""

MONTH_CLOSE_RESTATEMENT = f"""
WITH {CURRENT_RECONCILED}, late AS (
    SELECT month, diff,
           (SELECT coalesce(sum(paid_amount), 0) FROM current_payment p
            WHERE p.order_id = r.order_id AND payment_status = 'APPROVED'
              AND paid_at::DATE > last_day(r.month)) AS paid,
           (SELECT coalesce(sum(i.total_invoiced), 0) FROM current_invoice i
            WHERE i.order_id = r.order_id AND invoice_status = 'ISSUED'
              AND i.created_at::DATE > last_day(r.month)) AS invoiced
    FROM reconciled r
)
SELECT month, count(*) AS orders, count(*) FILTER (at_close) AS discrepant_at_close,
       count(*) FILTER (finally) AS discrepant_final, count(*) FILTER (at_close AND NOT finally) AS cleared,
       count(*) FILTER (finally AND NOT at_close) AS opened,
       sum(paid) AS late_paid, sum(invoiced) AS late_invoiced
FROM (SELECT *, abs(diff - paid + invoiced) > 0.01 AS at_close, abs(diff) > 0.01 AS finally FROM late)
GROUP BY month
"""

INVOICING_DELAY_MONTH = """
WITH delays AS (
    SELECT date_trunc('month', min(o.created_at))::DATE AS month,
           (epoch_us(min(i.created_at)) - epoch_us(min(o.created_at))) / 3600e6 AS hours
    FROM order_header o LEFT JOIN invoice i ON i.order_id = o.order_id AND i.invoice_status = 'ISSUED'
    GROUP BY o.order_id
)
SELECT month, count(*) AS orders, count(hours) AS invoiced_orders, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.95) AS p95_hours, max(hours) AS max_hours
FROM delays GROUP BY month
"""

ORDER_RECON_INCREMENTAL = f"""
WITH {RECONCILED}, compared AS (
    SELECT DISTINCT order_id,
           CASE WHEN order_id IN (SELECT order_id FROM order_header WHERE created_at < '2025-11-01') THEN
               (SELECT coalesce(sum(paid_amount), 0) FROM payment p
                WHERE p.order_id = r.order_id AND payment_status = 'APPROVED' AND paid_at < '2025-11-01')
             - (SELECT coalesce(sum(i.total_invoiced), 0) FROM invoice i
                WHERE i.order_id = r.order_id AND invoice_status = 'ISSUED' AND i.updated_at < '2025-11-01')
           END AS old_diff,
           diff AS new_diff
    FROM reconciled r
)
SELECT *, CASE WHEN old_diff IS NULL THEN 'NEW'
               WHEN abs(new_diff) > 0.01 AND abs(old_diff) <= 0.01 THEN 'OPENED'
               WHEN abs(old_diff) > 0.01 AND abs(new_diff) <= 0.01 THEN 'CLEARED'
               ELSE 'CHANGED' END AS change_type
FROM compared WHERE old_diff IS DISTINCT FROM new_diff
"""

NIGHTLY_COMPLIANCE_RUN = f"""
WITH {CURRENT_RECONCILED}, per_seller AS (
    SELECT month, count(*) AS n, sum(is_discrepant) AS gaps, sum(abs_diff) AS size
    FROM reconciled GROUP BY month, seller_id
)
SELECT month, sum(n)::BIGINT AS orders, sum(gaps)::BIGINT AS discrepant_orders, sum(size) AS sum_abs_diff,
       count(*) AS sellers, count(*) FILTER (gaps * 5 >= n) AS high_risk_sellers,
       count(*) FILTER (gaps * 10 >= n AND gaps * 5 < n) AS medium_risk_sellers
FROM per_seller GROUP BY month
"""
