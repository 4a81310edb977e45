"""SQL equivalents of the item history jobs."""

from tallyward.plans.common_sql import CURRENT_ITEM, CURRENT_ITEM_SCD

# America/Sao_Paulo is UTC-3 throughout this date range.
_SNAPSHOT_CTES = """days AS (
    SELECT day::DATE AS snapshot_date, (day + INTERVAL '26:59:59')::TIMESTAMPTZ AS closing
    FROM generate_series(DATE '2025-09-30', DATE '2025-10-31', INTERVAL 1 DAY) AS series(day)
), snapshots AS (
    SELECT * FROM days JOIN item_scd ON valid_from <= closing AND coalesce(valid_to > closing, true)
)"""

ITEMS_AS_OF = f"""
WITH {_SNAPSHOT_CTES}
SELECT item_id, seller_id, category_id, price, status FROM snapshots WHERE snapshot_date = '2025-10-31'
"""

AUDIT_ITEM_DAILY = rf"""
SELECT DATE '2025-10-31' AS snapshot_date, *, 'run-1' AS run_id,
       sha256(json_object('item_id', item_id, 'seller_id', seller_id, 'category_id', category_id,
                          'price', regexp_replace(price::VARCHAR, '\.?0+$', ''), 'status', status,
                          'snapshot_date', '2025-10-31')::VARCHAR) AS row_hash
FROM ({ITEMS_AS_OF})
"""

ROW_HASH = r"""sha256(json_object(
    'item_id', item_id, 'seller_id', seller_id, 'category_id', category_id,
    'price', regexp_replace(price::VARCHAR, '\.?0+$', ''), 'status', status, 'snapshot_date', snapshot_date
)::VARCHAR)"""

AUDIT_ITEM_CHECK = f"""
WITH days AS (
    SELECT day::DATE AS snapshot_date, (day + INTERVAL '26:59:59')::TIMESTAMPTZ AS closing
    FROM generate_series(DATE '2025-11-01', DATE '2025-11-09', INTERVAL 1 DAY) AS series(day)
), stored AS (
    SELECT snapshot_date, item_id, row_hash FROM audit_item_stored
), rebuilt AS (
    SELECT snapshot_date, item_id, {ROW_HASH}
    FROM days JOIN item_scd ON valid_from <= closing AND coalesce(valid_to > closing, true)
), findings AS (
    SELECT snapshot_date, 'row' AS kind FROM stored
    UNION ALL SELECT snapshot_date, 'altered' FROM audit_item_stored WHERE row_hash <> {ROW_HASH}
    UNION ALL SELECT snapshot_date, 'missing' FROM (FROM rebuilt EXCEPT ALL FROM stored)
    UNION ALL SELECT snapshot_date, 'stale' FROM (FROM stored EXCEPT ALL FROM rebuilt)
    UNION ALL SELECT snapshot_date, 'dangling' FROM audit_item_stored ANTI JOIN item USING (item_id)
    UNION ALL SELECT snapshot_date, 'dangling' FROM audit_item_stored ANTI JOIN category USING (category_id)
    UNION ALL SELECT snapshot_date, 'dangling' FROM audit_item_stored
              WHERE seller_id NOT IN (SELECT role_id FROM party_role WHERE role_type = 'SELLER')
    UNION ALL SELECT snapshot_date, 'repeated' FROM stored GROUP BY snapshot_date, item_id HAVING count(*) > 1
)
SELECT snapshot_date, count(*) FILTER (kind = 'row') AS row_count, count(*) FILTER (kind = 'altered') AS altered_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows, count(*) FILTER (kind = 'stale') AS stale_rows,
       count(*) FILTER (kind = 'dangling') AS dangling_keys, count(*) FILTER (kind = 'repeated') AS repeated_items
FROM days LEFT JOIN findings USING (snapshot_date) GROUP BY snapshot_date
"""

AUDIT_ITEM_BACKFILL = f"""
WITH {_SNAPSHOT_CTES}
SELECT snapshot_date, count(item_id) AS row_count, count(DISTINCT item_id) AS item_count,
       count(*) FILTER (status = 'ACTIVE') AS active_rows, coalesce(sum(price), 0) AS price_total
FROM days LEFT JOIN snapshots USING (snapshot_date) WHERE snapshot_date >= '2025-10-01' GROUP BY ALL
"""

AUDIT_SNAPSHOT_CHANGES = f"""
WITH {_SNAPSHOT_CTES}, states AS (
    SELECT snapshot_date, item_id, price, status FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, item_id ORDER BY valid_from DESC, price DESC, status DESC) = 1
)
SELECT snapshot_date, item_id,
       CASE WHEN was.price IS NULL THEN 'ADDED' WHEN now.price IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_type,
       was.price AS old_price, now.price AS new_price, was.status AS old_status, now.status AS new_status
FROM states now
FULL JOIN (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM states) was
    USING (snapshot_date, item_id)
WHERE snapshot_date BETWEEN '2025-10-01' AND '2025-10-31'
  AND (was.price IS DISTINCT FROM now.price OR was.status IS DISTINCT FROM now.status)
"""

ITEM_HISTORY_INTEGRITY = """
WITH intervals AS (
    SELECT DISTINCT item_id, valid_from, valid_to, coalesce(valid_to, 'infinity') AS ends FROM item_scd
), covered AS (
    SELECT *, max(ends) OVER (PARTITION BY item_id ORDER BY valid_from, ends
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
    FROM intervals WHERE ends > valid_from
)
SELECT item_id, valid_from, valid_to, if(valid_from < until, 'OVERLAP', 'GAP') AS finding,
       nullif(until, 'infinity') AS covered_until
FROM covered WHERE valid_from <> until
UNION ALL
SELECT item_id, valid_from, valid_to, 'EMPTY', NULL FROM intervals WHERE ends <= valid_from
"""

ITEM_SCD_MERGE = f"""
WITH {CURRENT_ITEM}, {CURRENT_ITEM_SCD}, newest AS (
    SELECT * FROM current_item_scd QUALIFY valid_from = max(valid_from) OVER (PARTITION BY item_id)
), changed AS (
    SELECT i.* FROM current_item i LEFT JOIN newest v ON v.item_id = i.item_id
    WHERE v.item_id IS NULL
       OR (i.updated_at > v.valid_from
           AND (i.seller_id, i.category_id, i.status, i.price, i.currency)
            <> (v.seller_id, v.category_id, v.status, v.price, v.currency))
)
SELECT * FROM current_item_scd ANTI JOIN changed USING (item_id)
UNION ALL
SELECT v.* REPLACE (if(v.valid_to <= c.updated_at, v.valid_to, c.updated_at) AS valid_to, false AS is_current)
FROM current_item_scd v JOIN changed c ON c.item_id = v.item_id
UNION ALL
SELECT item_id, seller_id, category_id, status, price, currency, updated_at, NULL, true FROM changed
"""

ORDER_PRICE_AUDIT = """
WITH priced AS (
    SELECT order_id, order_item_id, item_id, unit_price,
           (SELECT price FROM item_scd v
            WHERE v.item_id = l.item_id AND valid_from <= created_at AND coalesce(valid_to > created_at, true)
            ORDER BY valid_from DESC, price DESC LIMIT 1) AS list_price
    FROM order_item l
)
SELECT *, unit_price::DECIMAL(38, 2) - list_price AS price_gap,
       CASE WHEN list_price IS NULL THEN 'NO_VERSION' WHEN unit_price IS NULL THEN 'NO_PRICE'
            WHEN price_gap > 0.01 THEN 'ABOVE_LIST' WHEN price_gap < -0.01 THEN 'BELOW_LIST' END AS finding
FROM priced WHERE finding IS NOT NULL
"""
