"""SQL equivalents of the orphan record jobs."""

_IS_INVOICED = (
    "order_id IN (SELECT order_id FROM invoice WHERE invoice_status = 'ISSUED')"
)
_LINE_VALUE = "coalesce(unit_price, 0)::DECIMAL(38, 2) * coalesce(quantity, 0) - coalesce(discount_amount, 0)"


def _build_orphan_query(
    orphan_type: str, id_columns: str, detail_column: str, source_query: str
) -> str:
    """Project a query onto the common orphan report schema.

    ``source_query`` must provide the ID columns, the detail column, ``happened`` (event date) and ``worth`` (amount).
    """
    id_select_list = ", ".join(
        name if name in id_columns.split() else f"NULL::VARCHAR AS {name}"
        for name in ("order_item_id", "invoice_id", "invoice_item_id", "payment_id")
    )
    return f"""
SELECT '{orphan_type}' AS orphan_type, order_id, {id_select_list}, seller_id, customer_id,
       happened::DATE AS occurred_date, coalesce(worth, 0)::DECIMAL(38, 2) AS amount_hint,
       json_object('{detail_column}', {detail_column})::VARCHAR AS details_json
FROM ({source_query}) WHERE happened::DATE BETWEEN '2024-11-09' AND '2025-11-09'
"""


ORDERS_WITHOUT_INVOICE = _build_orphan_query(
    "ORDER_NO_INVOICE",
    "",
    "order_status",
    f"""SELECT DISTINCT order_id, seller_id, customer_id, order_status, created_at::DATE AS happened,
               (SELECT sum({_LINE_VALUE}) FROM order_item l WHERE l.order_id = o.order_id) AS worth
        FROM order_header o WHERE NOT {_IS_INVOICED}""",
)

PAYMENTS_WITHOUT_INVOICE = _build_orphan_query(
    "PAYMENT_NO_INVOICE",
    "payment_id",
    "payment_status",
    f"""SELECT *, paid_at AS happened, paid_amount AS worth FROM payment JOIN order_header USING (order_id)
        WHERE payment_status = 'APPROVED' AND NOT {_IS_INVOICED}""",
)

ORDER_ITEMS_NOT_INVOICED = _build_orphan_query(
    "ORDER_ITEM_NO_INVOICE_ITEM",
    "order_item_id",
    "item_id",
    f"""SELECT order_id, order_item_id, item_id, seller_id, customer_id,
               order_header.created_at AS happened, {_LINE_VALUE} AS worth
        FROM order_item ANTI JOIN invoice_item USING (order_id, order_item_id)
        JOIN order_header USING (order_id) WHERE {_IS_INVOICED}""",
)

INVOICE_ITEMS_WITHOUT_ORDER_ITEM = _build_orphan_query(
    "INVOICE_ITEM_NO_ORDER_ITEM",
    "invoice_id invoice_item_id",
    "item_id",
    """SELECT order_id, invoice_id, invoice_item_id, item_id, seller_id, customer_id,
              invoice.created_at AS happened, net_amount AS worth
       FROM invoice_item ANTI JOIN order_item USING (order_id, order_item_id)
       JOIN invoice USING (invoice_id, order_id) LEFT JOIN order_header USING (order_id)
       WHERE invoice_status = 'ISSUED'""",
)

INVOICES_WITHOUT_TAX = _build_orphan_query(
    "INVOICE_NO_TAX",
    "invoice_id",
    "issue_date",
    """SELECT DISTINCT order_id, invoice_id, issue_date, seller_id, customer_id,
              invoice.created_at::DATE AS happened, total_invoiced AS worth
       FROM invoice
       ANTI JOIN (FROM invoice_item SEMI JOIN tax_calculation USING (invoice_id, invoice_item_id))
           USING (invoice_id, order_id)
       LEFT JOIN order_header USING (order_id) WHERE invoice_status = 'ISSUED'""",
)

ORPHAN_REPORT = "UNION ALL".join(
    [
        ORDERS_WITHOUT_INVOICE,
        PAYMENTS_WITHOUT_INVOICE,
        ORDER_ITEMS_NOT_INVOICED,
        INVOICE_ITEMS_WITHOUT_ORDER_ITEM,
        INVOICES_WITHOUT_TAX,
    ]
)
