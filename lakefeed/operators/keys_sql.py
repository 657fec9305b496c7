"""Expected-result SQL (DuckDB dialect) for the key operators, used as independent tests."""

from __future__ import annotations

from lakefeed.operators.responses_sql import DETAIL_OUTCOMES_CTE

SELECT_KEYS_SQL = "SELECT name FROM listing_snapshot"

KEY_VALIDATION_SQL = r"""
SELECT name, count(*)::BIGINT AS n_rows,
       name IS NULL AS is_null,
       coalesce(name = '', false) AS is_empty,
       coalesce(regexp_matches(name, '^[ \t\r\n]|[ \t\r\n]$'), false) AS has_outer_space,
       coalesce(regexp_matches(name, '[^A-Za-z0-9._~-]'), false) AS needs_encoding,
       name IS NOT NULL AND count(*) > 1 AS repeated
FROM listing_snapshot GROUP BY name
"""

# Each key's answer: its latest landed detail response.
ANSWERS_CTE = f"""
{DETAIL_OUTCOMES_CTE},
answers AS (
  SELECT req_key, a.response_id, a.outcome, a.body FROM (
    SELECT req_key,
           arg_max(struct_pack(response_id := response_id, outcome := outcome, body := body),
                   (received_at, response_id)) AS a
    FROM detail_classified WHERE req_key IS NOT NULL GROUP BY req_key))
"""

KEYED_FETCH_SQL = f"""
WITH {ANSWERS_CTE}
SELECT l.name, a.response_id, a.body
FROM listing_snapshot l JOIN answers a ON l.name = a.req_key
WHERE l.name <> '' AND a.outcome = 'ok'
"""

RAW_TABLE_SQL = f"""
WITH {ANSWERS_CTE}
SELECT l.name, a.body AS data
FROM listing_snapshot l JOIN answers a ON l.name = a.req_key
WHERE l.name <> '' AND a.outcome = 'ok'
"""

LISTED_KEY_STATUS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE},
keys AS (SELECT DISTINCT name FROM listing_snapshot WHERE name IS NOT NULL AND name <> ''),
per_key AS (
  SELECT req_key, count(*)::BIGINT AS n_requests,
         arg_max(outcome, (received_at, response_id)) AS latest_outcome,
         bool_or(outcome = 'ok') AS has_ok
  FROM detail_classified WHERE req_key IS NOT NULL AND req_key <> '' GROUP BY req_key)
SELECT k.name, coalesce(p.n_requests, 0)::BIGINT AS n_requests, p.latest_outcome,
       coalesce(p.has_ok, false) AS has_ok
FROM keys k LEFT JOIN per_key p ON k.name = p.req_key
"""

RESUME_DETAIL_KEYS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT DISTINCT name AS req_key FROM listing_snapshot
WHERE name IS NOT NULL AND name <> ''
  AND name NOT IN (SELECT req_key FROM detail_classified WHERE outcome = 'ok')
"""

REQUEST_URLS_SQL = """
SELECT name,
       CASE WHEN name IS NULL OR name = '' THEN NULL
            ELSE 'https://catalog.example.test/api/v2/creature/' || url_encode(name) END AS request_url
FROM listing_snapshot
"""
