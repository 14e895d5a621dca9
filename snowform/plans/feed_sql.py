"""Reference SQL for the feed jobs, for DuckDB over the landed tables."""

from snowform.model import DOTTED_PATHS, FLAT_FIELDS, PATH_OF

_GOOD_BODY = (
    "CASE WHEN json_valid({b}) THEN json_type({b}) = 'OBJECT' "
    "AND coalesce(json_type({b}, '$.results') = 'ARRAY', false) ELSE false END"
)


def good_body(b: str = "body") -> str:
    return _GOOD_BODY.format(b=b)


# Per page: its response (smallest status-200 request_id), whether it is good,
# and one row per record of good pages.
FEED_RECORDS = f"""
page_resp AS (
  SELECT DISTINCT p.page_id, p.request_id, p.body
  FROM profile_pages p
  JOIN (SELECT page_id, min(request_id) AS request_id FROM profile_pages
        WHERE status_code = 200 GROUP BY page_id) f USING (page_id, request_id)
),
good_pages AS (SELECT * FROM page_resp WHERE {good_body()}),
idx AS (
  SELECT page_id, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
  FROM good_pages
),
recs AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, page_id * 1048576 + pos AS seq,
         json_extract(body, '$.results[' || pos || ']') AS rec
  FROM idx
)"""

RESPONSE_FILTER = """
SELECT DISTINCT request_id, page_id, run_id, fetched_at, body
FROM profile_pages WHERE status_code = 200"""

DECODE_BODIES = f"""
SELECT request_id, page_id, {good_body()} AS parsed,
       CASE WHEN {good_body()} THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS records
FROM (SELECT DISTINCT request_id, page_id, body FROM profile_pages WHERE status_code = 200)"""

EXPLODE_RECORDS = "WITH " + FEED_RECORDS + """
SELECT page_id, pos, seq,
       CASE WHEN json_type(rec) = 'OBJECT' THEN CAST(len(json_keys(rec)) AS INTEGER) END AS fields
FROM recs"""

FLATTEN_PATHS = "WITH " + FEED_RECORDS + "\nSELECT seq, " + ", ".join(
    f"json_extract_string(rec, '$.{PATH_OF[f]}') AS {f}" for f in FLAT_FIELDS
) + " FROM recs"

REQUIRED_PATH_VIOLATIONS = "WITH " + FEED_RECORDS + "\n" + "\nUNION ALL\n".join(
    f"SELECT page_id, pos, '{p}' AS path FROM recs WHERE json_extract(rec, '$.{p}') IS NULL"
    for p in DOTTED_PATHS
)

SHORT_PAGES = "WITH " + FEED_RECORDS + """
SELECT g.page_id, g.request_id, r.page_size,
       CAST(json_array_length(g.body, '$.results') AS INTEGER) AS records
FROM good_pages g JOIN page_requests r USING (request_id)
WHERE json_array_length(g.body, '$.results') < r.page_size"""

_USABLE = f"SELECT DISTINCT request_id, page_id FROM profile_pages WHERE status_code = 200 AND {good_body()}"

FETCH_RUN_COMPLETENESS = f"""
WITH ok AS (
  SELECT r.run_id, count(DISTINCT r.page_id) AS pages_ok
  FROM ({_USABLE}) u JOIN page_requests r USING (request_id) GROUP BY r.run_id),
asked AS (
  SELECT run_id, count(*) AS requests, count(DISTINCT page_id) AS pages_requested
  FROM page_requests GROUP BY run_id)
SELECT a.run_id, a.requests, a.pages_requested, coalesce(o.pages_ok, 0) AS pages_ok,
       a.pages_requested - coalesce(o.pages_ok, 0) AS pages_failed
FROM asked a LEFT JOIN ok o USING (run_id)"""

RESUME_AFTER_STOP = f"""
WITH last AS (
  SELECT page_id, status_code,
         row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM profile_pages)
SELECT r.page_id, count(*) AS attempts, max(r.run_id) AS last_run_id,
       any_value(l.status_code) AS last_status
FROM page_requests r
LEFT JOIN last l ON l.page_id = r.page_id AND l.rn = 1
WHERE r.page_id NOT IN (SELECT page_id FROM ({_USABLE}))
GROUP BY r.page_id"""

LANDING_LAG_BY_DAY = """
SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS responses,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM (SELECT DISTINCT request_id, fetched_at, landed_at FROM profile_pages)
GROUP BY fetch_day"""
