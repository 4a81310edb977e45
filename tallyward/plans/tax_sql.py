"""SQL equivalents of the tax jobs."""

from tallyward.plans.common_sql import (
    CURRENT_CATEGORY,
    CURRENT_ITEM,
    CURRENT_ITEM_SCD,
    CURRENT_PAYMENT,
    CURRENT_TAXES,
)


def _tax_ctes(prefix: str) -> str:
    """Build the tax CTEs: ``tax_rows`` (one row per tax) and ``taxed_lines`` (taxes summed per invoice line)."""
    return f"""issued_lines AS (
    SELECT l.*, i.seller_party_id, date_trunc('month', i.issue_date)::DATE AS month
    FROM {prefix}invoice_item l JOIN {prefix}invoice i USING (invoice_id, order_id)
    WHERE invoice_status = 'ISSUED'
), tax_rows AS (
    SELECT l.*, tax_type, taxable_base, tax_rate, tax_amount, coalesce(jurisdiction, 'UNK') AS jurisdiction
    FROM issued_lines l JOIN {prefix}tax_calculation USING (invoice_id, invoice_item_id)
), taxed_lines AS (
    SELECT * FROM issued_lines
    JOIN (SELECT invoice_id, invoice_item_id, sum(tax_amount) AS tax_amount
          FROM {prefix}tax_calculation GROUP BY ALL) USING (invoice_id, invoice_item_id)
)"""


def _rate(condition: str = "true") -> str:
    return f"sum(tax_amount) FILTER ({condition}) / nullif(sum(net_amount) FILTER ({condition}), 0)"


def _zero_if_negligible(expr: str) -> str:
    return f"if(abs({expr}) < 1e-12, 0, {expr})"


_TAX_CTES = _tax_ctes("")
_CURRENT_TAX_CTES = f"{CURRENT_TAXES}, {_tax_ctes('current_')}"
_LAST_MONTH = "month = '2025-10-01'"
_HISTORY = "month BETWEEN '2024-10-01' AND '2025-09-01'"

CATEGORY_TAX_RATE = f"""
WITH {_TAX_CTES}, per_row AS (
    SELECT category_id, sum(tax_amount) AS tax_amount, sum(net_amount) AS net_amount
    FROM tax_rows JOIN item USING (item_id) WHERE month BETWEEN '2024-11-01' AND '2025-10-01' GROUP BY ALL
), per_line AS (
    SELECT category_id, sum(net_amount) AS line_net_amount
    FROM taxed_lines JOIN item USING (item_id) WHERE month BETWEEN '2024-11-01' AND '2025-10-01' GROUP BY ALL
)
SELECT *, tax_amount / nullif(net_amount, 0) AS tax_rate,
       tax_amount / nullif(line_net_amount, 0) AS line_tax_rate
FROM per_row JOIN per_line USING (category_id)
"""

_RATE_CHANGES = f"""
WITH {_TAX_CTES}, rates AS (
    SELECT category_id,
           (SELECT min(category_name) FROM category c WHERE c.category_id = i.category_id) AS category_name,
           sum(net_amount) FILTER ({_LAST_MONTH}) AS lm_net_amount,
           {_rate(_LAST_MONTH)} AS lm_tax_rate, {_rate(_HISTORY)} AS hist_tax_rate
    FROM tax_rows JOIN item i USING (item_id) WHERE {_LAST_MONTH} OR {_HISTORY} GROUP BY category_id
)
SELECT *, coalesce(lm_tax_rate, 0) - coalesce(hist_tax_rate, 0) AS diff_rate,
       diff_rate / nullif(hist_tax_rate, 0) AS pct_change
FROM rates
"""
_TOP_THREE_BY_RATE_CHANGE = (
    "ORDER BY round(abs(diff_rate), 12) DESC, category_id LIMIT 3"
)

CATEGORY_TAX_ANOMALIES = f"SELECT * EXCLUDE (lm_net_amount) FROM ({_RATE_CHANGES}) {_TOP_THREE_BY_RATE_CHANGE}"

CATEGORY_TAX_ANOMALIES_MIN_VOLUME = f"""
SELECT * FROM ({_RATE_CHANGES}) WHERE lm_net_amount >= 1000 {_TOP_THREE_BY_RATE_CHANGE}
"""

TAX_RATE_CHANGE_ATTRIBUTION = f"""
WITH {_CURRENT_TAX_CTES}, {CURRENT_ITEM}, sums AS (
    SELECT coalesce(category_id, 'UNK') AS category_id,
           coalesce({_rate(_LAST_MONTH)}, 0) AS lm_rate, coalesce({_rate(_HISTORY)}, 0) AS hist_rate,
           sum(net_amount) FILTER ({_LAST_MONTH}) AS lm_net, sum(net_amount) FILTER ({_HISTORY}) AS hist_net
    FROM taxed_lines LEFT JOIN current_item USING (item_id) WHERE {_LAST_MONTH} OR {_HISTORY} GROUP BY 1
), shares AS (
    SELECT category_id, lm_rate, hist_rate, coalesce(lm_net / nullif(sum(lm_net) OVER (), 0), 0) AS lm_share,
           coalesce(hist_net / nullif(sum(hist_net) OVER (), 0), 0) AS hist_share
    FROM sums
)
SELECT *, {_zero_if_negligible("lm_share * (lm_rate - hist_rate)")} AS rate_effect,
       {_zero_if_negligible("(lm_share - hist_share) * hist_rate")} AS mix_effect
FROM shares
"""

TAX_INCIDENTS_BY_CATEGORY = f"""
WITH {_TAX_CTES}
SELECT month, coalesce(category_name, 'UNK') AS category_name, tax_type,
       count(*) AS incidents, count(DISTINCT invoice_id) AS invoices
FROM tax_rows JOIN item USING (item_id) LEFT JOIN category USING (category_id) GROUP BY ALL
"""

_DRIFT = f"""
SELECT *, {_zero_if_negligible("tax_rate - hist_tax_rate")} AS diff_rate,
       diff_rate / nullif({_zero_if_negligible("hist_tax_rate")}, 0) AS pct_change
FROM compared
"""

JURISDICTION_TAX_DRIFT = f"""
WITH {_TAX_CTES}, monthly AS (
    SELECT month, jurisdiction, {_rate()} AS tax_rate FROM tax_rows GROUP BY month, jurisdiction
), compared AS (
    SELECT *, (SELECT avg(tax_rate)
               FROM (FROM monthly e WHERE e.jurisdiction = m.jurisdiction AND e.month < m.month
                     ORDER BY e.month DESC LIMIT 12)) AS hist_tax_rate
    FROM monthly m
)
{_DRIFT}
"""

JURISDICTION_TAX_DRIFT_CALENDAR = f"""
WITH {_CURRENT_TAX_CTES}, monthly AS (
    SELECT month, jurisdiction, {_rate()} AS tax_rate
    FROM (SELECT month, jurisdiction, invoice_id, invoice_item_id, net_amount, sum(tax_amount) AS tax_amount
          FROM tax_rows GROUP BY ALL)
    GROUP BY month, jurisdiction
), compared AS (
    SELECT m.*, count(e.tax_rate) AS hist_months, avg(e.tax_rate) AS hist_tax_rate
    FROM monthly m LEFT JOIN monthly e
      ON e.jurisdiction = m.jurisdiction AND date_diff('month', e.month, m.month) BETWEEN 1 AND 12
    GROUP BY ALL
)
{_DRIFT}
"""

TAX_BY_CATEGORY_AT_SALE = f"""
WITH {_CURRENT_TAX_CTES}, {CURRENT_ITEM_SCD}, dated AS (
    SELECT month, coalesce(category_id, 'UNK') AS category_id, net_amount, tax_amount
    FROM taxed_lines l LEFT JOIN current_item_scd v
      ON v.item_id = l.item_id AND valid_from <= created_at AND coalesce(valid_to > created_at, true)
    QUALIFY row_number() OVER (PARTITION BY invoice_id, invoice_item_id ORDER BY valid_from DESC) = 1
)
SELECT month, category_id, count(*) AS line_count, sum(net_amount) AS net_amount,
       sum(tax_amount) AS tax_amount, {_rate()} AS tax_rate
FROM dated GROUP BY month, category_id
"""

_CATEGORY_ANCESTOR_CTES = f"""{CURRENT_CATEGORY}, chains AS (
    SELECT category_id, category_id AS top_id, parent_id, [category_id] AS visited, category_name AS path
    FROM current_category
    UNION ALL
    SELECT c.category_id, p.category_id, p.parent_id, list_append(visited, p.category_id),
           p.category_name || ' > ' || path
    FROM chains c JOIN current_category p ON p.category_id = c.parent_id
    WHERE NOT list_contains(visited, p.category_id)
)"""

CATEGORY_TREE = f"""
WITH RECURSIVE {_CATEGORY_ANCESTOR_CTES}
SELECT category_id,
       CASE WHEN parent_id IS NULL THEN 'ROOTED'
            WHEN parent_id IN (SELECT category_id FROM category) THEN 'CYCLE'
            ELSE 'DANGLING' END AS chain_state,
       if(parent_id IS NULL, top_id, NULL) AS root_id,
       if(parent_id IS NULL, len(visited) - 1, NULL)::INT AS depth,
       if(parent_id IS NULL, path, NULL) AS name_path
FROM chains QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY category_id)
"""

CATEGORY_SUBTREE_TAX = f"""
WITH RECURSIVE {_CATEGORY_ANCESTOR_CTES}, {_CURRENT_TAX_CTES}, {CURRENT_ITEM}
SELECT top_id AS category_id, count(DISTINCT chains.category_id) AS subtree_categories,
       count(net_amount) AS line_count, coalesce(sum(net_amount), 0) AS net_amount,
       coalesce(sum(tax_amount), 0) AS tax_amount, {_rate()} AS tax_rate
FROM chains LEFT JOIN (FROM taxed_lines JOIN current_item USING (item_id)) USING (category_id)
GROUP BY top_id
"""

TAX_RECALCULATION = """
SELECT invoice_id, invoice_item_id, tax_type, taxable_base, tax_rate, tax_amount,
       round(taxable_base::DECIMAL(38, 2) * tax_rate, 2) AS expected_amount,
       tax_amount - expected_amount AS gap,
       CASE WHEN tax_rate < 0 OR tax_rate > 1 THEN 'RATE_OUT_OF_RANGE'
            WHEN abs(gap) > 0.01 THEN 'AMOUNT_DIFFERS' END AS finding
FROM tax_calculation WHERE finding IS NOT NULL
"""

INVOICE_ARITHMETIC_CHECK = f"""
WITH {CURRENT_TAXES}, line_sums AS (
    SELECT invoice_id, count(*) AS n, sum(net_amount) AS net, sum(gross_amount) AS gross
    FROM current_invoice_item GROUP BY ALL
), tax_sums AS (
    SELECT invoice_id, sum(tax_amount) AS tax
    FROM current_tax_calculation JOIN current_invoice_item USING (invoice_id, invoice_item_id) GROUP BY ALL
)
SELECT invoice_id, total_invoiced, coalesce(n, 0) AS line_count, coalesce(net, 0) AS lines_net,
       coalesce(gross, 0) AS lines_gross, coalesce(tax, 0) AS tax_total,
       total_invoiced - lines_gross AS header_gap, lines_gross - lines_net - tax_total AS tax_gap
FROM current_invoice LEFT JOIN line_sums USING (invoice_id) LEFT JOIN tax_sums USING (invoice_id)
WHERE invoice_status = 'ISSUED' AND (abs(header_gap) > 0.01 OR abs(tax_gap) > 0.01)
"""

NONSTANDARD_RATE_TAX_ROWS = f"""
WITH {_CURRENT_TAX_CTES}, {CURRENT_ITEM}, rated AS (
    SELECT tax_rows.*, category_id FROM tax_rows JOIN current_item USING (item_id)
), usual AS (
    SELECT category_id, tax_type, month, tax_rate AS usual_rate FROM rated GROUP BY 1, 2, 3, 4
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY category_id, tax_type, month)
)
SELECT invoice_id, invoice_item_id, tax_type, category_id, month, tax_rate, usual_rate,
       round((usual_rate - tax_rate)::DECIMAL(38, 9) * taxable_base, 2) AS tax_at_stake
FROM rated JOIN usual USING (category_id, tax_type, month) WHERE tax_rate <> usual_rate
"""

SELLER_TAX_STATEMENT = f"""
WITH {_CURRENT_TAX_CTES}
SELECT seller_party_id, month, jurisdiction, count(DISTINCT invoice_id) AS invoices,
       sum(if(tax_type = 'ICMS', tax_amount, 0)) AS icms, sum(if(tax_type = 'IPI', tax_amount, 0)) AS ipi,
       sum(if(tax_type = 'PIS', tax_amount, 0)) AS pis, sum(if(tax_type = 'COFINS', tax_amount, 0)) AS cofins,
       sum(if(tax_type = 'ISS', tax_amount, 0)) AS iss,
       sum(tax_amount) - icms - ipi - pis - cofins - iss AS other_tax, sum(tax_amount) AS total_tax
FROM tax_rows GROUP BY seller_party_id, month, jurisdiction
"""

# Exact distinct counts for comparison with the sketch-based estimates.
EXACT_ACTIVE_BUYERS = """
WITH taxed AS (
    SELECT DISTINCT coalesce(jurisdiction, 'UNK') AS jurisdiction,
           date_trunc('month', issue_date)::DATE AS month, buyer_party_id, invoice_id
    FROM tax_calculation JOIN invoice USING (invoice_id) WHERE invoice_status = 'ISSUED'
)
SELECT m.*, count(DISTINCT buyer_party_id) AS buyers_12m, count(DISTINCT invoice_id) AS invoices_12m
FROM (SELECT DISTINCT jurisdiction, month FROM taxed) m
JOIN taxed t ON t.jurisdiction = m.jurisdiction AND date_diff('month', t.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
"""

REVERSAL_TAX_ADJUSTMENTS = f"""
WITH {CURRENT_TAXES}, {CURRENT_PAYMENT}, issued AS (
    SELECT * FROM current_invoice WHERE invoice_status = 'ISSUED'
), totals AS (
    SELECT order_id, (100 * sum(total_invoiced))::HUGEINT AS total FROM issued GROUP BY ALL HAVING total > 0
), taxes AS (
    SELECT order_id, tax_type, coalesce(jurisdiction, 'UNK') AS jurisdiction, (100 * sum(tax_amount))::HUGEINT AS tax
    FROM issued JOIN current_tax_calculation USING (invoice_id) GROUP BY ALL
), reversals AS (
    SELECT *, (100 * sum(paid_amount) OVER (PARTITION BY order_id ORDER BY paid_at, payment_id))::HUGEINT AS upto
    FROM current_payment WHERE payment_status IN ('REFUNDED', 'CHARGEBACK') AND paid_amount > 0
)
SELECT payment_id, tax_type, jurisdiction, order_id, paid_at::DATE AS reversal_date, ((sign(tax) * (
           (2 * abs(tax) * least(upto - (100 * paid_amount)::HUGEINT, total) + total) // (2 * total)
           - (2 * abs(tax) * least(upto, total) + total) // (2 * total)
       ))::BIGINT * 0.01)::DECIMAL(38, 2) AS tax_adjustment
FROM reversals JOIN totals USING (order_id) JOIN taxes USING (order_id)
"""

TAX_JURISDICTION_CONFLICTS = f"""
WITH {CURRENT_TAXES}, coded AS (
    SELECT invoice_id, invoice_item_id, tax_type, order_id, jurisdiction, tax_amount, nullif(nullif(regexp_extract(
        translate(trim(jurisdiction, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^-]*(-[^-]*)?'
    ), ''), 'UNK') AS state
    FROM current_tax_calculation JOIN current_invoice USING (invoice_id) WHERE invoice_status = 'ISSUED'
), majorities AS (
    SELECT invoice_id, state AS invoice_state FROM coded WHERE state IS NOT NULL GROUP BY invoice_id, state
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY invoice_id)
)
SELECT invoice_id, invoice_item_id, tax_type, order_id, jurisdiction, state, invoice_state, tax_amount,
       CASE WHEN state IS NULL THEN 'NO_JURISDICTION' WHEN invoice_state IS NULL THEN 'NO_MAJORITY'
            WHEN state <> invoice_state THEN 'OTHER_STATE' END AS finding
FROM coded LEFT JOIN majorities USING (invoice_id) WHERE finding IS NOT NULL
"""
