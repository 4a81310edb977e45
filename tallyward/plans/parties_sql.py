"""SQL equivalents of the party jobs."""

from tallyward.plans.common_sql import (
    CURRENT_BILLING,
    CURRENT_INVOICE,
    CURRENT_PARTY,
    CURRENT_PARTY_ROLE,
)

_IDENTITY_CTES = f"""{CURRENT_PARTY}, identities AS (
    SELECT party_id, created_at, tax_id_type,
           upper(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g')) AS clean_tax_id
    FROM current_party WHERE regexp_matches(tax_id, '[1-9]')
)"""


def _build_links_cte(invoice_table: str) -> str:
    return f"""links AS (
    SELECT DISTINCT seller_party_id AS seller, buyer_party_id AS buyer FROM {invoice_table}
    WHERE invoice_status = 'ISSUED' AND seller_party_id <> buyer_party_id
)"""


INVOICE_PARTY_MISMATCH = f"""
WITH {CURRENT_BILLING}, {CURRENT_PARTY_ROLE}, sides AS (
    SELECT invoice_id, order_id, unnest(['BUYER', 'SELLER']) AS side,
           unnest([buyer_party_id, seller_party_id]) AS invoiced_party_id,
           unnest(['CUSTOMER', 'SELLER']) AS role_type, unnest([customer_id, seller_id]) AS role_id
    FROM current_invoice JOIN current_order_header USING (order_id) WHERE invoice_status = 'ISSUED'
)
SELECT invoice_id, side, order_id, invoiced_party_id, party_id AS expected_party_id
FROM sides LEFT JOIN current_party_role USING (role_id, role_type)
WHERE invoiced_party_id IS DISTINCT FROM party_id
"""

SHARED_TAX_IDS = f"""
WITH {_IDENTITY_CTES}, {CURRENT_PARTY_ROLE}
SELECT party_id, tax_id_type, clean_tax_id, count(*) OVER alike AS parties,
       first_value(party_id) OVER (alike ORDER BY created_at, party_id) AS master_party_id,
       party_id IN (SELECT party_id FROM current_party_role WHERE role_type = 'SELLER') AS is_seller
FROM identities WINDOW alike AS (PARTITION BY tax_id_type, clean_tax_id) QUALIFY parties > 1
"""

SELF_DEALING_INVOICES = f"""
WITH {_IDENTITY_CTES}, {CURRENT_INVOICE}
SELECT invoice_id, buyer_party_id, seller_party_id, issue_date, total_invoiced,
       CASE WHEN buyer_party_id = seller_party_id THEN 'SAME_PARTY'
            WHEN b.tax_id_type = s.tax_id_type AND b.clean_tax_id = s.clean_tax_id THEN 'SAME_TAX_ID'
       END AS reason
FROM current_invoice
LEFT JOIN identities b ON b.party_id = buyer_party_id LEFT JOIN identities s ON s.party_id = seller_party_id
WHERE invoice_status = 'ISSUED' AND reason IS NOT NULL
"""

RELATED_PARTY_GROUPS = f"""
WITH RECURSIVE {_IDENTITY_CTES}, {CURRENT_INVOICE}, {_build_links_cte("current_invoice")}, ties AS (
    SELECT a.party_id AS one, b.party_id AS other
    FROM identities a JOIN identities b USING (tax_id_type, clean_tax_id) WHERE a.party_id <> b.party_id
    UNION (SELECT seller, buyer FROM links INTERSECT SELECT buyer, seller FROM links)
), reached AS (
    SELECT one AS party_id, one AS member FROM ties
    UNION SELECT party_id, other FROM reached JOIN ties ON one = member
)
SELECT party_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY party_id
"""

CIRCULAR_INVOICING = f"""
WITH RECURSIVE {_build_links_cte("invoice")}, walks AS (
    SELECT seller AS party_id, buyer AS place, 1 AS steps FROM links
    UNION SELECT party_id, buyer, steps + 1 FROM walks JOIN links ON seller = place WHERE steps < 6
)
SELECT party_id, min(steps) AS circle_length, (SELECT count(*) FROM links WHERE seller = party_id) AS buyers,
       (SELECT count(*) FROM links WHERE buyer = party_id) AS suppliers
FROM walks WHERE place = party_id GROUP BY party_id
"""

PARTY_RISK_PROPAGATION = f"""
WITH RECURSIVE {_build_links_cte("invoice")}, partners AS (
    SELECT seller AS party_id, buyer AS partner FROM links UNION SELECT buyer, seller FROM links
), traders AS (
    SELECT party_id, count(*) AS neighbours,
           party_id IN (SELECT buyer_party_id FROM invoice JOIN payment USING (order_id)
                        WHERE invoice_status = 'ISSUED' AND payment_status = 'CHARGEBACK') AS flagged
    FROM partners GROUP BY party_id
), scores AS (
    SELECT party_id, 0 AS step, flagged::DOUBLE AS score FROM traders
    UNION ALL
    SELECT t.party_id, step + 1, 0.15 * flagged::DOUBLE + 0.85 * avg(score)
    FROM traders t JOIN partners p ON p.party_id = t.party_id JOIN scores s ON s.party_id = p.partner
    WHERE step < 10 GROUP BY t.party_id, step, flagged
)
SELECT traders.*, score AS risk_score FROM traders JOIN scores USING (party_id) WHERE step = 10
"""
