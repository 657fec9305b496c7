"""Expected-result SQL (DuckDB dialect) for the listing operators, used as independent tests."""

from __future__ import annotations

from lakefeed.operators.responses_sql import PAGE_OUTCOMES_CTE

PAGE_PLAN_SQL = """
SELECT run_id, o::INTEGER AS req_offset, page_size AS req_limit
FROM harvest_runs, LATERAL (SELECT unnest(range(start_offset, max_offset + 1, page_size)) AS o)
WHERE job = 'listing' AND page_size > 0 AND start_offset IS NOT NULL AND max_offset IS NOT NULL
  AND max_offset >= start_offset
"""

RESUME_LISTING_PAGES_SQL = f"""
WITH {PAGE_OUTCOMES_CTE},
planned AS (
  SELECT run_id, o::INTEGER AS req_offset, page_size AS req_limit
  FROM harvest_runs, LATERAL (SELECT unnest(range(start_offset, max_offset + 1, page_size)) AS o)
  WHERE job = 'listing' AND state = 'stopped' AND page_size > 0 AND start_offset IS NOT NULL
    AND max_offset IS NOT NULL AND max_offset >= start_offset)
SELECT p.* FROM planned p
WHERE NOT EXISTS (SELECT 1 FROM page_classified c
                  WHERE c.outcome = 'ok' AND c.run_id = p.run_id AND c.req_offset = p.req_offset)
"""

# Elements of the `results` array of every usable page response, with their position, and the
# string `name` and `url` members of object elements.
PAGE_ELEMENTS_CTE = f"""
{PAGE_OUTCOMES_CTE},
usable AS (SELECT * FROM page_counted WHERE outcome = 'ok'),
positions AS (SELECT *, unnest(range(n_results::BIGINT)) AS pos FROM usable),
elements AS (
  SELECT *, json_extract(body, '$.results[' || pos || ']') AS e FROM positions),
records AS (
  SELECT response_id, run_id, req_offset, req_limit, attempt, received_at, pos::INTEGER AS position,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
         CASE WHEN json_type(e, '$.url') = 'VARCHAR' THEN json_extract_string(e, '$.url') END AS url
  FROM elements WHERE json_type(e) = 'OBJECT')
"""

PAGED_SCAN_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
chosen AS (
  SELECT req_offset, req_limit, arg_max(response_id, (received_at, response_id)) AS response_id
  FROM usable GROUP BY req_offset, req_limit)
SELECT r.req_offset, r.req_limit, r.position, r.name, r.url
FROM records r JOIN chosen c USING (response_id)
"""

LISTING_RECORDS_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
chosen AS (
  SELECT run_id, req_offset, arg_max(response_id, (attempt, received_at, response_id)) AS response_id
  FROM usable GROUP BY run_id, req_offset)
SELECT r.run_id, r.req_offset, r.position, r.name, r.url
FROM records r JOIN chosen c USING (response_id)
"""

LISTING_OVERLAPS_SQL = f"""
WITH listed AS ({LISTING_RECORDS_SQL})
SELECT run_id, name, count(DISTINCT req_offset)::BIGINT AS n_pages, min(req_offset) AS first_offset
FROM listed WHERE name IS NOT NULL
GROUP BY run_id, name HAVING count(DISTINCT req_offset) >= 2
"""

LISTING_CHANGES_SQL = f"""
WITH {PAGE_ELEMENTS_CTE},
new_names AS (SELECT DISTINCT name FROM records WHERE name IS NOT NULL AND name <> ''),
old_names AS (SELECT DISTINCT name FROM listing_snapshot WHERE name IS NOT NULL AND name <> '')
SELECT name, 'added' AS change FROM new_names WHERE name NOT IN (SELECT name FROM old_names)
UNION ALL
SELECT name, 'removed' FROM old_names WHERE name NOT IN (SELECT name FROM new_names)
"""
