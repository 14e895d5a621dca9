"""Reference SQL for the jobs over time and across sources, for DuckDB."""

from snowform.plans.archive_analytics_sql import _RULES, _USER17, _broken
from snowform.plans.archive_sql import FLAT_RECORDS, _levels
from snowform.plans.publish_sql import _FEED_FLAT, GOOD_FEED

ACCOUNT_HISTORY = "WITH " + FLAT_RECORDS + f""",
ids AS (SELECT seq, fetched_at, min(seq) OVER (PARTITION BY {_USER17}) AS first_seq FROM flat),
numbered AS (SELECT *, CAST(dense_rank() OVER (ORDER BY first_seq) AS INT) AS user_id FROM ids),
seen AS (
  SELECT a.uuid, n.* FROM numbered n
  JOIN (SELECT DISTINCT page_id * 1048576 + pos AS seq, login.uuid AS uuid FROM profile_records) a USING (seq)
  WHERE a.uuid IS NOT NULL),
marked AS (SELECT *, lag(user_id) OVER (PARTITION BY uuid ORDER BY fetched_at, seq) IS DISTINCT FROM user_id AS changed FROM seen),
runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY uuid ORDER BY fetched_at, seq) AS version FROM marked),
versions AS (
  SELECT uuid AS account_id, CAST(version AS INT) AS version, min(user_id) AS user_id, min(fetched_at) AS valid_from,
         count(*) AS sightings
  FROM runs GROUP BY ALL)
SELECT account_id, version, user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY version) AS valid_to, sightings
FROM versions"""


def _page_counts(source: str, records: str, missing: str) -> str:
    rules = {"required_path": missing} | {
        rule: " OR ".join(f"coalesce({_broken(f, r, n)}, false)" for f, r, n in _RULES if r == rule)
        for rule in ("length", "integer", "date")
    }
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, page_id, '{reason}' AS reason, count(*) FILTER (WHERE {broken}) AS records, "
        f"count(*) AS page_records FROM {records} GROUP BY page_id HAVING count(*) FILTER (WHERE {broken}) > 0"
        for reason, broken in rules.items()
    )


QUARANTINE_BY_PAGE = "WITH " + FLAT_RECORDS + "," + _FEED_FLAT + f"""
{_page_counts('archive', 'flat', 'null_parent')}
UNION ALL {_page_counts('feed', 'feed_flat', 'missing')}
UNION ALL SELECT 'feed', page_id, 'bad_body', NULL, NULL FROM page_resp
WHERE page_id NOT IN (SELECT page_id FROM good_pages)"""

_KEYS = {
    "gender": ("gender_k", "gender_id", "gender"),
    "title": ("title_k", "title_id", "name_title"),
    "country": ("country_k", "country_id", "location_country"),
    "state": ("state_k", "state_id", "location_state, location_country"),
    "city": ("city_k", "city_id", "location_city, location_state, location_country"),
    "address": ("address_k", "address_id", "street_number, street_name, location_postcode, location_city, location_state, location_country"),
    "user_table": ("user_k", "user_id", _USER17),
}


def _members(pages: str) -> str:
    """Ids and keys of all members, built from the responses that ``pages`` selects."""
    levels = "WITH " + GOOD_FEED.replace("FROM profile_pages", f"FROM {pages}") + "," + _levels("feed_good", "seq")
    return levels + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {id_col} AS id, CAST(to_json([{key}]) AS VARCHAR) AS member FROM {source}"
        for t, (source, id_col, key) in _KEYS.items()
    )


IDS_ACROSS_REFRESHES = f"""
SELECT coalesce(o.table_name, n.table_name) AS table_name, o.id AS old_id, n.id AS new_id
FROM ({_members("(SELECT * FROM profile_pages WHERE landed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00')")}) o
FULL JOIN ({_members("profile_pages")}) n ON o.table_name = n.table_name AND o.member = n.member"""

USERS_BY_COUNTRY_AND_VERSION = "WITH " + FLAT_RECORDS + f""",
months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS version
  FROM (SELECT DISTINCT date_trunc('month', landed_at) AS month FROM flat WHERE landed_at IS NOT NULL)),
landed AS (SELECT version, flat.* FROM flat JOIN months ON date_trunc('month', landed_at) <= month)
SELECT CAST(version AS INT) AS version,
       CAST(row_number() OVER (PARTITION BY version ORDER BY min(seq)) AS INT) AS country_id,
       nullif(location_country, '') AS country, count(DISTINCT [{_USER17}]) AS users
FROM landed GROUP BY version, location_country"""
