"""Common table expressions shared by the SQL equivalents of the jobs.

The queries target DuckDB in a UTC session, with each extract registered as a view named after its table. They are
written for clarity, not for scale, and use the jobs' default parameters.
"""


def _build_latest_record_cte(
    table_name: str, key_columns: str, sort_columns: str
) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns.split())
    return f"""current_{table_name} AS (
    SELECT * FROM {table_name} QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {order_by}) = 1
)"""


CURRENT_PARTY = _build_latest_record_cte(
    "party",
    "party_id",
    "updated_at party_type tax_id_type tax_id country_code created_at",
)
CURRENT_PARTY_ROLE = _build_latest_record_cte(
    "party_role", "role_id, role_type", "updated_at party_id created_at"
)
CURRENT_CATEGORY = _build_latest_record_cte(
    "category", "category_id", "updated_at category_name parent_id created_at"
)
CURRENT_ITEM = _build_latest_record_cte(
    "item",
    "item_id",
    "updated_at seller_id category_id title status price currency created_at",
)
CURRENT_ITEM_SCD = _build_latest_record_cte(
    "item_scd",
    "item_id, valid_from",
    "seller_id category_id status price currency valid_to is_current",
)
CURRENT_ORDER_HEADER = _build_latest_record_cte(
    "order_header",
    "order_id",
    "updated_at customer_id seller_id order_status created_at",
)
CURRENT_ORDER_ITEM = _build_latest_record_cte(
    "order_item",
    "order_id, order_item_id",
    "updated_at item_id quantity unit_price discount_amount created_at",
)
CURRENT_PAYMENT = _build_latest_record_cte(
    "payment", "payment_id", "paid_at order_id paid_amount currency payment_status"
)
CURRENT_INVOICE = _build_latest_record_cte(
    "invoice",
    "invoice_id",
    "updated_at order_id buyer_party_id seller_party_id issue_date invoice_status total_invoiced created_at",
)
CURRENT_INVOICE_ITEM = _build_latest_record_cte(
    "invoice_item",
    "invoice_id, invoice_item_id",
    "updated_at order_id order_item_id item_id quantity net_amount gross_amount created_at",
)
CURRENT_TAX_CALCULATION = _build_latest_record_cte(
    "tax_calculation",
    "invoice_id, invoice_item_id, tax_type",
    "created_at taxable_base tax_rate tax_amount jurisdiction",
)

CURRENT_BILLING = f"{CURRENT_ORDER_HEADER}, {CURRENT_PAYMENT}, {CURRENT_INVOICE}"
CURRENT_TAXES = f"{CURRENT_INVOICE}, {CURRENT_INVOICE_ITEM}, {CURRENT_TAX_CALCULATION}"


def _build_reconciled_cte(prefix: str) -> str:
    return f"""reconciled AS (
    SELECT o.*, date_trunc('month', o.created_at)::DATE AS month,
           coalesce(p.paid, 0) AS total_paid, coalesce(i.invoiced, 0) AS total_invoiced,
           total_paid - total_invoiced AS diff, abs(diff) AS abs_diff,
           (abs_diff > 0.01)::INT AS is_discrepant,
           p.order_id IS NOT NULL AS is_paid, i.order_id IS NOT NULL AS is_invoiced
    FROM {prefix}order_header o
    LEFT JOIN (SELECT order_id, sum(paid_amount) AS paid FROM {prefix}payment
               WHERE payment_status = 'APPROVED' GROUP BY ALL) p ON p.order_id = o.order_id
    LEFT JOIN (SELECT order_id, sum(total_invoiced) AS invoiced FROM {prefix}invoice
               WHERE invoice_status = 'ISSUED' GROUP BY ALL) i ON i.order_id = o.order_id
)"""


RECONCILED = _build_reconciled_cte("")
CURRENT_RECONCILED = f"{CURRENT_BILLING}, {_build_reconciled_cte('current_')}"

IS_DOCUMENT = """coalesce(CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false)"""


def _extract_json_string(path: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN json_extract_string(body, '$.{path}') END"


def _extract_json_timestamp(path: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    string_expr = _extract_json_string(path)
    return f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN try_cast({string_expr} AS TIMESTAMPTZ) END"


# SELECT list that flattens the ``body`` column, which must contain a valid JSON document.
FLATTENED_ALERT_COLUMNS = rf"""
    {_extract_json_string("type_of_alert")} AS type_of_alert,
    {_extract_json_string("status")} AS status,
    {_extract_json_string("assigned_to.name")} AS assigned_to_name,
    {_extract_json_timestamp("creation_date")} AS creation_date,
    {_extract_json_timestamp("resolution_date")} AS resolution_date,
    {_extract_json_string("impact_level")} AS impact_level,
    CASE WHEN json_type(body, '$.sla_hours') IN ('BIGINT', 'UBIGINT')
           OR regexp_full_match({_extract_json_string("sla_hours")}, '\d+')
         THEN try_cast(json_extract_string(body, '$.sla_hours') AS INT) END AS sla_hours,
    {_extract_json_string("jurisdiction")} AS jurisdiction,
    {_extract_json_string("category")} AS category,
    {_extract_json_string("tax_code")} AS tax_code,
    CASE WHEN json_type(body, '$.monetary_exposure') = 'BOOLEAN'
         THEN (json_extract_string(body, '$.monetary_exposure') = 'true')::DOUBLE
         WHEN isfinite(try_cast(json_extract_string(body, '$.monetary_exposure') AS DOUBLE))
         THEN try_cast(json_extract_string(body, '$.monetary_exposure') AS DOUBLE) END AS monetary_exposure,
    CASE WHEN json_type(body, '$.has_invoice_linked') = 'BOOLEAN'
         THEN json_extract_string(body, '$.has_invoice_linked') = 'true' END AS has_invoice_linked,
    {_extract_json_string("order_id")} AS order_id,
    {_extract_json_string("invoice_id")} AS invoice_id"""

PAYLOAD_ALERT_ID = _extract_json_string("alert_id")

DOCUMENTS = f"""documents_fetched AS MATERIALIZED (
    SELECT * FROM alert_response WHERE alert_id IS NOT NULL AND http_status = 200 AND {IS_DOCUMENT}
)"""

ALERT_OBSERVATIONS = f"""{DOCUMENTS}, sightings AS (
    SELECT response_id, fetched_at, alert_id, {_extract_json_string("resolution_date")} AS resolution_text, {FLATTENED_ALERT_COLUMNS}
    FROM documents_fetched
)"""

ALERTS = f"""{ALERT_OBSERVATIONS}, alerts AS (
    SELECT * FROM sightings QUALIFY response_id = max(response_id) OVER (PARTITION BY alert_id)
)"""
