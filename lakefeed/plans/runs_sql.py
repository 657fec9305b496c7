"""Expected-result SQL (DuckDB dialect) for the run reports, used as independent tests."""

from __future__ import annotations

from lakefeed.operators.responses_sql import DETAIL_BODY_OK_CTE, PAGE_OUTCOMES_CTE

RUN_OUTCOMES_SQL = f"""
WITH {DETAIL_BODY_OK_CTE}, {PAGE_OUTCOMES_CTE},
per_run AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE ok) AS n_ok FROM (
    SELECT run_id, outcome = 'ok' AS ok FROM page_classified
    UNION ALL SELECT run_id, body_ok FROM detail_bodies) GROUP BY run_id)
SELECT r.run_id, r.job, r.state, coalesce(p.n, 0)::BIGINT AS n_responses,
       coalesce(p.n_ok, 0)::BIGINT AS n_ok,
       (epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6 AS duration_s
FROM harvest_runs r LEFT JOIN per_run p USING (run_id)
"""

INTERRUPTED_RUNS_SQL = """
WITH restarts AS (
  SELECT parent_run_id, n, first.run_id AS restart_run_id, first.state AS restart_state FROM (
    SELECT parent_run_id, count(*)::BIGINT AS n,
           arg_min({'run_id': run_id, 'state': state}, (started_at, run_id)) AS first
    FROM harvest_runs WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id))
SELECT r.run_id, r.job, r.started_at, coalesce(s.n, 0)::BIGINT AS n_restarts,
       s.restart_run_id, s.restart_state
FROM harvest_runs r LEFT JOIN restarts s ON s.parent_run_id = r.run_id
WHERE r.state = 'stopped'
"""

RUN_THROUGHPUT_SQL = """
WITH stages AS (
  SELECT 'listing' AS stage, * FROM (SELECT DISTINCT ON (response_id) run_id, response_id, request_url,
                                            received_at, elapsed_ms FROM page_responses)
  UNION ALL
  SELECT 'details', * FROM (SELECT DISTINCT ON (response_id) run_id, response_id, request_url,
                                   received_at, elapsed_ms FROM detail_responses)),
per_run AS (
  SELECT run_id, stage, count(*)::BIGINT AS n_responses, count(DISTINCT request_url)::BIGINT AS n_urls,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         avg(elapsed_ms)::DOUBLE AS mean_elapsed_ms
  FROM stages GROUP BY run_id, stage)
SELECT run_id, stage, n_responses, n_urls, first_received_at, last_received_at,
       CASE WHEN epoch_us(last_received_at) > epoch_us(first_received_at)
            THEN n_responses / ((epoch_us(last_received_at) - epoch_us(first_received_at)) / 1e6) END
         AS responses_per_s,
       mean_elapsed_ms
FROM per_run
"""
