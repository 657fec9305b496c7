"""Expected-result SQL (DuckDB dialect) for the response operators, used as independent tests.

Each statement reads the landed tables as views of the same names and states the same result as
the Spark operator beside it, without sharing its code.
"""

from __future__ import annotations


def falsy_sql(x: str) -> str:
    """SQL truth test of a valid JSON text: {}, [], null, false, 0 (any zero) or ""."""
    return (
        f"CASE json_type({x}::json) "
        f"WHEN 'OBJECT' THEN json_array_length(json_keys({x}::json)) = 0 "
        f"WHEN 'ARRAY' THEN json_array_length({x}::json) = 0 "
        f"WHEN 'NULL' THEN true "
        f"WHEN 'BOOLEAN' THEN NOT ({x}::json)::boolean "
        f"WHEN 'VARCHAR' THEN ({x}::json->>'$') = '' "
        f"ELSE TRY_CAST({x}::json::varchar AS DOUBLE) = 0 END"
    )


# Distinct detail responses with their fetch outcome.
DETAIL_OUTCOMES_CTE = f"""
detail_once AS (SELECT DISTINCT ON (response_id) * FROM detail_responses),
detail_classified AS (
  SELECT *, CASE
    WHEN req_key IS NULL OR req_key = '' THEN 'bad_request'
    WHEN status IS NULL THEN 'network_error'
    WHEN status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
    WHEN {falsy_sql('body')} THEN 'empty'
    ELSE 'ok' END AS outcome
  FROM detail_once)
"""

# Distinct detail responses with `body_ok`: a document was received, whatever the key.
DETAIL_BODY_OK_CTE = f"""
detail_once_b AS (SELECT DISTINCT ON (response_id) * FROM detail_responses),
detail_bodies AS (
  SELECT *, CASE
    WHEN status IS NULL OR status >= 400 THEN false
    WHEN body IS NULL OR NOT json_valid(body) THEN false
    WHEN {falsy_sql('body')} THEN false
    ELSE true END AS body_ok
  FROM detail_once_b)
"""

# Distinct page responses with their outcome and number of results.
PAGE_OUTCOMES_CTE = """
page_once AS (SELECT DISTINCT ON (response_id) * FROM page_responses),
page_classified AS (
  SELECT *, CASE
    WHEN status IS NULL THEN 'network_error'
    WHEN status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(body::json) <> 'OBJECT' OR coalesce(json_type(body::json, '$.results'), '') <> 'ARRAY'
      THEN 'no_results'
    ELSE 'ok' END AS outcome
  FROM page_once),
page_counted AS (
  SELECT *, CASE WHEN outcome = 'ok' THEN json_array_length(body::json, '$.results') END AS n_results
  FROM page_classified)
"""

FETCH_OUTCOMES_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT response_id, req_key, status, outcome FROM detail_classified
"""

OK_PAYLOADS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT response_id, req_key, body FROM detail_classified WHERE outcome = 'ok'
"""

FAILED_REQUESTS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}, {PAGE_OUTCOMES_CTE}
SELECT 'listing' AS stage, response_id, run_id, request_url, outcome, status, error
FROM page_classified WHERE outcome <> 'ok'
UNION ALL
SELECT 'details', response_id, run_id, request_url, outcome, status, error
FROM detail_classified WHERE outcome <> 'ok'
"""

STAGE_COUNTS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}, {PAGE_OUTCOMES_CTE},
both_stages AS (
  SELECT run_id, outcome, CASE WHEN outcome = 'ok' THEN n_results ELSE 0 END AS n FROM page_counted
  UNION ALL
  SELECT run_id, outcome, CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END FROM detail_classified)
SELECT run_id, outcome, count(*)::BIGINT AS n_responses, sum(n)::BIGINT AS n_records
FROM both_stages GROUP BY run_id, outcome
"""

SETTLED_OUTCOMES_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT run_id, req_key, n_attempts, final.outcome AS final_outcome, final.status AS final_status
FROM (SELECT run_id, req_key, count(*)::BIGINT AS n_attempts,
             arg_max(struct_pack(outcome := outcome, status := status), (attempt, received_at, response_id)) AS final
      FROM detail_classified GROUP BY run_id, req_key)
"""

RETRY_RECOVERIES_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT run_id, req_key, n_attempts, first.outcome AS first_outcome, first.status AS first_status
FROM (SELECT run_id, req_key, count(*)::BIGINT AS n_attempts,
             arg_min(struct_pack(outcome := outcome, status := status), (attempt, received_at, response_id)) AS first
      FROM detail_classified
      WHERE req_key IS NOT NULL AND req_key <> ''
      GROUP BY run_id, req_key
      HAVING arg_max(outcome, (attempt, received_at, response_id)) = 'ok'
         AND bool_or(outcome IN ('network_error', 'http_error')))
"""

PAYLOAD_SIZE_STATS_SQL = f"""
WITH {DETAIL_OUTCOMES_CTE}
SELECT outcome, count(*)::BIGINT AS n_responses, count(body)::BIGINT AS n_bodies,
       sum(strlen(body))::BIGINT AS total_bytes, max(strlen(body))::BIGINT AS max_bytes,
       avg(strlen(body))::DOUBLE AS avg_bytes
FROM detail_classified GROUP BY outcome
"""

LARGEST_DOCUMENTS_SQL = f"""
WITH {DETAIL_BODY_OK_CTE},
ranked AS (
  SELECT row_number() OVER (ORDER BY strlen(body) DESC, response_id ASC)::INTEGER AS rank,
         response_id, req_key, strlen(body)::BIGINT AS body_bytes
  FROM detail_bodies WHERE body_ok)
SELECT * FROM ranked WHERE rank <= 20
"""

TOP_REQUESTED_KEYS_SQL = """
WITH per_key AS (
  SELECT req_key, count(DISTINCT response_id)::BIGINT AS n_requests
  FROM detail_responses WHERE req_key IS NOT NULL GROUP BY req_key),
ranked AS (
  SELECT row_number() OVER (ORDER BY n_requests DESC, encode(req_key) ASC)::INTEGER AS rank, req_key, n_requests
  FROM per_key)
SELECT * FROM ranked WHERE rank <= 10
"""
