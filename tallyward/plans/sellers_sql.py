"""SQL equivalents of the seller jobs."""

from tallyward.plans.common_sql import ALERTS, RECONCILED

SELLER_RISK_MONTH = f"""
WITH {RECONCILED}
SELECT month, seller_id, count(*) AS orders, sum(is_discrepant)::BIGINT AS discrepant_orders,
       sum(abs_diff) AS sum_abs_diff, avg(is_discrepant) AS discrepant_rate,
       avg(abs_diff) AS avg_abs_diff_per_order,
       CASE WHEN sum(is_discrepant) * 5 >= count(*) THEN 'Alta'
            WHEN sum(is_discrepant) * 10 >= count(*) THEN 'Média' ELSE 'Baixa' END AS risk_bucket
FROM reconciled GROUP BY month, seller_id
"""

SELLER_RISK_STREAKS = f"""
WITH risky AS (
    SELECT *, lag(month) OVER (PARTITION BY seller_id ORDER BY month)
                  IS DISTINCT FROM (month - INTERVAL 1 MONTH)::DATE AS starts
    FROM ({SELLER_RISK_MONTH}) WHERE risk_bucket = 'Alta'
), streaks AS (
    SELECT *, max(month) FILTER (starts) OVER (PARTITION BY seller_id ORDER BY month) AS first_month
    FROM risky
)
SELECT seller_id, first_month, max(month) AS last_month, count(*)::INT AS months,
       sum(orders)::BIGINT AS orders, sum(discrepant_orders)::BIGINT AS discrepant_orders,
       sum(sum_abs_diff) AS sum_abs_diff
FROM streaks GROUP BY seller_id, first_month HAVING count(*) >= 2
"""

SELLER_COMPLIANCE_SCORECARD = f"""
WITH {RECONCILED}, {ALERTS}, sales AS (
    SELECT DISTINCT seller_id, order_id, is_discrepant, is_invoiced, abs_diff,
           order_id IN (SELECT order_id FROM payment
                        WHERE payment_status IN ('REFUNDED', 'CHARGEBACK')) AS is_reversed,
           (SELECT count(*) FROM alerts a
            WHERE a.order_id = r.order_id AND status IN ('open', 'in_progress')) AS alerted
    FROM reconciled r WHERE created_at::DATE BETWEEN '2024-11-09' AND '2025-11-09'
)
SELECT seller_id, count(*) AS orders, sum(is_discrepant)::BIGINT AS discrepant_orders,
       count(*) FILTER (NOT is_invoiced) AS uninvoiced_orders,
       count(*) FILTER (is_reversed) AS reversed_orders, sum(abs_diff) AS sum_abs_diff,
       sum(alerted)::BIGINT AS open_alerts, rank() OVER (ORDER BY sum(abs_diff) DESC) AS risk_rank
FROM sales GROUP BY seller_id
"""
