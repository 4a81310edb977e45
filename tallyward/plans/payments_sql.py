"""SQL equivalents of the payment jobs."""

from tallyward.plans.common_sql import CURRENT_BILLING

RECEIVABLES_AGING = f"""
WITH {CURRENT_BILLING}, owed AS (
    SELECT order_id, DATE '2025-11-09' - min(issue_date) AS age,
           sum(total_invoiced) - (SELECT coalesce(sum(paid_amount), 0) FROM current_payment p
                                  WHERE p.order_id = i.order_id AND payment_status = 'APPROVED'
                                    AND paid_at::DATE <= '2025-11-09') AS balance
    FROM current_invoice i WHERE invoice_status = 'ISSUED' AND issue_date <= '2025-11-09' GROUP BY order_id
)
SELECT seller_id, count(*) AS open_orders, max(age)::INT AS oldest_days,
       sum(if(age <= 30, balance, 0)) AS due_0_30, sum(if(age BETWEEN 31 AND 60, balance, 0)) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0)) AS due_61_90, sum(if(age > 90, balance, 0)) AS due_over_90
FROM owed JOIN current_order_header USING (order_id) WHERE balance > 0.01 GROUP BY seller_id
"""

PAYMENT_INVOICE_ALLOCATION = f"""
WITH {CURRENT_BILLING}, paying AS (
    SELECT *, sum(paid_amount) OVER (PARTITION BY order_id ORDER BY paid_at, payment_id) AS paid_through
    FROM current_payment WHERE payment_status = 'APPROVED' AND paid_amount > 0
), billing AS (
    SELECT *, sum(total_invoiced) OVER (PARTITION BY order_id ORDER BY issue_date, invoice_id) AS due_through
    FROM current_invoice WHERE invoice_status = 'ISSUED' AND total_invoiced > 0
), settled AS (
    SELECT order_id, payment_id, invoice_id,
           least(paid_through, due_through)
               - greatest(paid_through - paid_amount, due_through - total_invoiced) AS amount
    FROM paying JOIN billing USING (order_id) WHERE amount > 0
), everything AS (
    SELECT * FROM settled
    UNION ALL
    SELECT order_id, payment_id, NULL,
           paid_amount - (SELECT coalesce(sum(amount), 0) FROM settled s WHERE s.payment_id = p.payment_id)
    FROM paying p
    UNION ALL
    SELECT order_id, NULL, invoice_id,
           total_invoiced - (SELECT coalesce(sum(amount), 0) FROM settled s WHERE s.invoice_id = b.invoice_id)
    FROM billing b
)
SELECT * REPLACE (amount::DECIMAL(18, 2) AS amount) FROM everything WHERE amount > 0
"""

DOUBLE_CHARGES = """
WITH charges AS (
    SELECT order_id, payment_id, paid_amount, min(paid_at) AS paid_at
    FROM payment WHERE payment_status = 'APPROVED' AND paid_amount > 0 GROUP BY ALL
)
SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
       (epoch_us(paid_at) - epoch_us(lag(paid_at) OVER alike)) / 1e6 AS seconds_apart
FROM charges WINDOW alike AS (PARTITION BY order_id, paid_amount ORDER BY paid_at, payment_id)
QUALIFY seconds_apart <= 600
"""

STRAY_PAYMENT_MATCHING = f"""
WITH {CURRENT_BILLING}, approved AS (
    SELECT * FROM current_payment WHERE payment_status = 'APPROVED'
), strays AS (
    SELECT * FROM approved
    WHERE order_id NOT IN (SELECT order_id FROM order_header UNION SELECT order_id FROM current_invoice)
), unpaid AS (
    SELECT * FROM current_invoice
    WHERE invoice_status = 'ISSUED' AND order_id NOT IN (SELECT order_id FROM approved)
)
SELECT payment_id, paid_amount, count(invoice_id) OVER (PARTITION BY payment_id) AS candidates,
       invoice_id, unpaid.order_id AS proposed_order_id
FROM strays LEFT JOIN unpaid
  ON abs(total_invoiced - paid_amount) <= 0.01
 AND abs(epoch_us(created_at) - epoch_us(paid_at)) <= 168 * 3600e6
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY abs(epoch_us(created_at) - epoch_us(paid_at)), invoice_id) = 1
"""
