"""SQL equivalents of the audit jobs."""

from tallyward.plans.common_sql import (
    CURRENT_INVOICE,
    CURRENT_ORDER_HEADER,
    CURRENT_ORDER_ITEM,
    CURRENT_PAYMENT,
    CURRENT_TAXES,
)

ORDER_LINE_MATCH = f"""
WITH {CURRENT_TAXES}, {CURRENT_ORDER_ITEM}, ordered AS (
    SELECT order_id, order_item_id, coalesce(quantity, 0) AS ordered_quantity,
           coalesce(unit_price::DECIMAL(38, 2) * quantity, 0) - coalesce(discount_amount, 0) AS ordered_value
    FROM current_order_item
), billed AS (
    SELECT order_id, order_item_id, sum(quantity) AS units, sum(net_amount) AS net,
           count(DISTINCT invoice_id) AS n
    FROM current_invoice_item JOIN current_invoice USING (invoice_id, order_id)
    WHERE invoice_status = 'ISSUED' GROUP BY ALL
)
SELECT order_id, order_item_id, ordered_quantity, ordered_value,
       coalesce(units, 0)::BIGINT AS billed_quantity, coalesce(net, 0) AS billed_value,
       coalesce(n, 0) AS invoices,
       CASE WHEN ordered_value IS NULL THEN 'NOT_ORDERED' WHEN n IS NULL THEN 'NOT_BILLED'
            WHEN units <> ordered_quantity THEN 'QUANTITY_DIFFERS'
            WHEN abs(net - ordered_value) > 0.01 THEN 'VALUE_DIFFERS' END AS finding
FROM ordered FULL JOIN billed USING (order_id, order_item_id) WHERE finding IS NOT NULL
"""

AUDIT_SAMPLE_MONETARY_UNIT = f"""
WITH {CURRENT_INVOICE}, laid_out AS (
    SELECT invoice_id, seller_party_id, total_invoiced,
           sum(total_invoiced) OVER (ORDER BY invoice_id) AS running_total
    FROM current_invoice WHERE invoice_status = 'ISSUED' AND total_invoiced > 0
), points AS (
    SELECT unnest(generate_series(5000, ceil(max(running_total))::BIGINT, 10000)) AS point FROM laid_out
)
SELECT laid_out.*, count(*) AS hits
FROM laid_out JOIN points ON point > running_total - total_invoiced AND point <= running_total GROUP BY ALL
"""

ORDER_AUDIT_DOSSIER = f"""
WITH {CURRENT_TAXES}, {CURRENT_ORDER_HEADER}, {CURRENT_ORDER_ITEM}, {CURRENT_PAYMENT}, lines AS (
    SELECT i.order_id, invoice_id, invoice_item_id
    FROM current_invoice i JOIN current_invoice_item USING (invoice_id)
), taxes AS (
    SELECT order_id, tax_amount FROM lines JOIN current_tax_calculation USING (invoice_id, invoice_item_id)
)
SELECT order_id, order_status,
       (SELECT count(*) FROM current_order_item c WHERE c.order_id = o.order_id) AS order_lines,
       (SELECT count(*) FROM current_payment c WHERE c.order_id = o.order_id) AS payments,
       (SELECT count(*) FROM current_invoice c WHERE c.order_id = o.order_id) AS invoices,
       (SELECT count(*) FROM lines c WHERE c.order_id = o.order_id) AS invoice_lines,
       (SELECT count(*) FROM taxes c WHERE c.order_id = o.order_id) AS tax_rows,
       (SELECT coalesce(sum(tax_amount), 0) FROM taxes c WHERE c.order_id = o.order_id) AS tax_total
FROM current_order_header o
"""
