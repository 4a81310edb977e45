"""DuckDB reference queries for the alert extraction jobs."""

from tallyward.plans.alerts_sql import ALERT_DISTRIBUTION, ALERT_SUMMARY
from tallyward.plans.common_sql import (
    FLATTENED_ALERT_COLUMNS,
    IS_DOCUMENT,
    PAYLOAD_ALERT_ID,
)

_FEED_CTES = f"""pages_answered AS (
    SELECT sweep_id, page_offset,
           coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data[*]') END, []) AS ids
    FROM alert_response WHERE page_offset IS NOT NULL AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY sweep_id, page_offset ORDER BY response_id) = 1
), paged AS (
    SELECT *, 0::BIGINT AS listed_before FROM pages_answered WHERE page_offset = 0
    UNION ALL
    SELECT following.*, listed_before + len(paged.ids)
    FROM paged JOIN pages_answered following
      ON following.sweep_id = paged.sweep_id AND following.page_offset = paged.page_offset + 50
    WHERE len(paged.ids) > 0
), complete AS (
    SELECT sweep_id FROM paged WHERE len(ids) = 0
), listed AS (
    SELECT sweep_id, listed_before + generate_subscripts(ids, 1) - 1 AS position, unnest(ids) AS alert_id
    FROM paged SEMI JOIN complete USING (sweep_id)
), tries AS (
    SELECT *, row_number() OVER (PARTITION BY sweep_id, alert_id ORDER BY response_id) AS attempt
    FROM alert_response WHERE alert_id IS NOT NULL QUALIFY attempt <= 4
), last_tries AS (
    SELECT * FROM tries WINDOW request AS (PARTITION BY sweep_id, alert_id)
    QUALIFY attempt = coalesce(min(attempt) FILTER (http_status IN (200, 404)) OVER request,
                               max(attempt) OVER request)
), feed AS MATERIALIZED (
    SELECT sweep_id, position, alert_id,
           CASE WHEN http_status = 200 THEN if({IS_DOCUMENT}, 'OK', 'BAD_BODY')
                WHEN http_status = 404 THEN 'NOT_FOUND' ELSE 'FAILED' END AS outcome,
           coalesce(attempt, 0)::INT AS attempts, if(outcome = 'OK', body, NULL) AS payload
    FROM listed LEFT JOIN last_tries USING (sweep_id, alert_id)
)"""

ALERT_FEED_FETCH = f"WITH RECURSIVE {_FEED_CTES} SELECT * FROM feed"

ALERT_SWEEP_REPORT = f"""
WITH RECURSIVE {_FEED_CTES}, sweeps AS (
    SELECT sweep_id, min(fetched_at) AS started_at, count(*) AS requests,
           sweep_id NOT IN (SELECT sweep_id FROM complete) AS is_void
    FROM alert_response GROUP BY sweep_id
)
SELECT sweeps.*, count(outcome) AS listed, count(*) FILTER (outcome = 'OK') AS ok,
       count(*) FILTER (outcome = 'BAD_BODY') AS bad_body,
       count(*) FILTER (outcome = 'NOT_FOUND') AS not_found, count(*) FILTER (outcome = 'FAILED') AS failed
FROM sweeps LEFT JOIN feed USING (sweep_id) GROUP BY ALL
"""

_TEXT_COLUMNS = (
    "alert_id type_of_alert status assigned_to_name impact_level jurisdiction category tax_code "
    "order_id invoice_id"
)

ALERT_EXTRACT_CSV = f"""
WITH RECURSIVE {_FEED_CTES}, flattened AS (
    SELECT {PAYLOAD_ALERT_ID} AS alert_id, {FLATTENED_ALERT_COLUMNS}
    FROM (SELECT payload AS body FROM feed WHERE outcome = 'OK')
)
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS.split())})
FROM flattened
"""

ALERT_SUMMARY_CSV = f"""
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({ALERT_SUMMARY}))
      ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL
SELECT dimension || '_' || coalesce(value, 'None'), sum(n)::DOUBLE FROM ({ALERT_DISTRIBUTION}) GROUP BY 1
"""
