"""Plain SQL queries that reproduce the results of the warehouse jobs."""

from tallyward.model import MODEL_TABLES, TableSpec
from tallyward.plans import common_sql
from tallyward.plans.quality_sql import has_missing_required_values


def _load_stats_sql(spec: TableSpec) -> str:
    reject_condition = has_missing_required_values(spec)
    if spec.name == "party_role":
        reject_condition += " OR role_type NOT IN ('CUSTOMER', 'SELLER')"
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in [spec.version, *spec.columns]
    )
    date_expr = f"{spec.dated_by or 'NULL'}::DATE"
    return f"""
SELECT '{spec.name}' AS table_name, count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected,
       count(*) FILTER (NOT rejected AND NOT kept) AS rows_superseded, count(*) FILTER (kept) AS rows_written,
       min({date_expr}) FILTER (kept) AS first_date, max({date_expr}) FILTER (kept) AS last_date
FROM (SELECT *, ({reject_condition}) AS rejected, NOT rejected AND row_number() OVER (
          PARTITION BY ({reject_condition}), {", ".join(spec.key)} ORDER BY {order_by}) = 1 AS kept
      FROM {spec.name})
"""


WAREHOUSE_LOAD = "UNION ALL".join(map(_load_stats_sql, MODEL_TABLES))

INVOICE_UPSERT = f"WITH {common_sql.CURRENT_INVOICE} SELECT * FROM current_invoice"

STAR_SCHEMA_BUILD = f"""
WITH {common_sql.CURRENT_RECONCILED}, {common_sql.CURRENT_ORDER_ITEM}, {common_sql.CURRENT_INVOICE_ITEM},
{common_sql.CURRENT_TAX_CALCULATION}, facts AS (
    SELECT 'f_order' AS table_name, count(*) AS row_count, min(created_at)::DATE AS first_date,
           max(created_at)::DATE AS last_date, NULL::DECIMAL(38, 2) AS amount_total
    FROM current_order_header
    UNION ALL
    SELECT 'f_order_item', count(*), min(created_at)::DATE, max(created_at)::DATE,
           coalesce(sum(unit_price::DECIMAL(38, 2) * quantity), 0) - coalesce(sum(discount_amount), 0)
    FROM current_order_item
    UNION ALL
    SELECT 'f_payment', count(*), min(paid_at)::DATE, max(paid_at)::DATE, coalesce(sum(paid_amount), 0)
    FROM current_payment
    UNION ALL
    SELECT 'f_invoice_item', count(*), min(created_at)::DATE, max(created_at)::DATE,
           coalesce(sum(net_amount), 0)
    FROM current_invoice_item
    UNION ALL
    SELECT 'f_tax', count(*), min(created_at)::DATE, max(created_at)::DATE, coalesce(sum(tax_amount), 0)
    FROM current_tax_calculation
    UNION ALL
    SELECT 'f_order_recon', count(*), min(created_at)::DATE, max(created_at)::DATE, coalesce(sum(diff), 0)
    FROM reconciled
), dimensions AS (
    SELECT 'dim_party', count(DISTINCT party_id) FROM party
    UNION ALL SELECT 'dim_customer', count(DISTINCT role_id) FROM party_role WHERE role_type = 'CUSTOMER'
    UNION ALL SELECT 'dim_seller', count(DISTINCT role_id) FROM party_role WHERE role_type = 'SELLER'
    UNION ALL SELECT 'dim_category', count(DISTINCT category_id) FROM category
    UNION ALL SELECT 'dim_item_scd', count(DISTINCT (item_id, valid_from)) FROM item_scd
)
SELECT * FROM facts
UNION ALL SELECT *, NULL, NULL, NULL FROM dimensions
UNION ALL
SELECT 'dim_date', coalesce(max(last_date) - min(first_date) + 1, 0), min(first_date), max(last_date), NULL
FROM facts
"""
