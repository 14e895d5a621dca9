"""Reference SQL for the recovery of bad pages, for DuckDB."""

from snowform.plans.feed_sql import FEED_RECORDS, good_body
from snowform.plans.publish_sql import GOOD_FEED

_OF_RESPONSE = FEED_RECORDS[FEED_RECORDS.index("good_pages AS"):] + GOOD_FEED.removeprefix(FEED_RECORDS)

RECOVERED_PAGES = f"""
WITH answers AS (
  SELECT DISTINCT page_id, request_id, body, {good_body()} AS good FROM profile_pages WHERE status_code = 200),
bad_pages AS (SELECT page_id FROM answers GROUP BY page_id HAVING NOT arg_min(good, request_id)),
page_resp AS (
  SELECT page_id, min(request_id) AS request_id, arg_min(body, request_id) AS body
  FROM answers WHERE good AND page_id IN (FROM bad_pages) GROUP BY page_id),
{_OF_RESPONSE}
SELECT b.page_id, r.request_id IS NOT NULL AS recovered, r.request_id,
       CASE WHEN r.request_id IS NOT NULL THEN (SELECT count(*) FROM feed_good g WHERE g.page_id = b.page_id) END AS records_published,
       CASE WHEN r.request_id IS NOT NULL THEN (SELECT count(*) FROM feed_flat f WHERE f.page_id = b.page_id)
         - (SELECT count(*) FROM feed_good g WHERE g.page_id = b.page_id) END AS records_quarantined
FROM bad_pages b LEFT JOIN page_resp r USING (page_id)"""
