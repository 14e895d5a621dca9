"""Reference SQL for the streaming jobs' final results, for DuckDB."""

from snowform.plans.archive_sql import STAGING_TABLE
from snowform.plans.publish_sql import LANDED_RESPONSES, PUBLISH_FEED_USERS

STREAM_LANDED_RESPONSES = LANDED_RESPONSES
STREAM_STAGED_ARCHIVE = STAGING_TABLE
STREAM_NORMALIZED_USERS = PUBLISH_FEED_USERS

STATUS_WINDOWS = """
SELECT date_trunc('hour', fetched_at) AS window_start, status_code, count(*) AS responses
FROM (SELECT DISTINCT request_id, fetched_at, status_code FROM profile_pages)
GROUP BY ALL"""

FETCHED_PAGES = """
WITH sent AS (
  SELECT page_id, request_id, row_number() OVER (PARTITION BY page_id ORDER BY request_id) AS attempt
  FROM (SELECT DISTINCT page_id, request_id FROM page_requests)
  WHERE page_id IS NOT NULL AND request_id IS NOT NULL),
answered AS (
  SELECT s.page_id, s.attempt, s.request_id, p.status_code, p.body,
         coalesce(p.status_code = 200 AND json_valid(p.body)
                  AND json_type(CASE WHEN json_valid(p.body) THEN p.body END, '$.results') = 'ARRAY', false) AS usable
  FROM sent s LEFT JOIN (SELECT DISTINCT request_id, status_code, body FROM profile_pages) p USING (request_id))
SELECT page_id, CAST(attempt AS INTEGER) AS attempt, request_id, status_code, body, usable
FROM answered a
WHERE NOT EXISTS (FROM answered b WHERE b.page_id = a.page_id AND b.attempt < a.attempt AND b.usable)"""
