"""Reference SQL for the landing and publishing jobs, for DuckDB."""

from snowform.model import FLAT_FIELDS, PATH_OF
from snowform.plans.archive_analytics_sql import _RULES, _broken
from snowform.plans.archive_sql import (
    FLAT_RECORDS,
    KEYED_LEVELS,
    USER_TABLE_FROM_LEVELS,
    _levels,
)
from snowform.plans.feed_sql import FEED_RECORDS

_ANY_RULE_BROKEN = " OR ".join(f"coalesce({_broken(f, r, n)}, false)" for f, r, n in _RULES)

_TEXT_USER_COLUMNS = ("first_name", "last_name", "email", "phone", "cell_phone",
                      "login_username", "login_password")

PUBLISHED_USER_TABLE = "WITH " + KEYED_LEVELS + ", built AS (" + USER_TABLE_FROM_LEVELS + """)
SELECT user_id, """ + ", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT_USER_COLUMNS) + """,
       dob_date, registered_date, gender_id, title_id, address_id
FROM built"""

GOOD_ARCHIVE = FLAT_RECORDS + f""",
good AS (SELECT * FROM flat WHERE NOT null_parent AND NOT ({_ANY_RULE_BROKEN}))"""

PUBLISH_ARCHIVE_USERS = "WITH " + GOOD_ARCHIVE + "," + _levels("good", "seq") + USER_TABLE_FROM_LEVELS

_FEED_FLAT = FEED_RECORDS + """,
feed_flat AS (
  SELECT seq, page_id, pos, """ + ", ".join(
    f"json_extract_string(rec, '$.{PATH_OF[f]}') AS {f}" for f in FLAT_FIELDS
) + ", " + " OR ".join(
    f"json_extract(rec, '$.{PATH_OF[f]}') IS NULL" for f in FLAT_FIELDS
) + """ AS missing
  FROM recs)"""

GOOD_FEED = _FEED_FLAT + f""",
feed_good AS (SELECT * FROM feed_flat WHERE NOT missing AND NOT ({_ANY_RULE_BROKEN}))"""

PUBLISH_FEED_USERS = "WITH " + GOOD_FEED + "," + _levels("feed_good", "seq") + USER_TABLE_FROM_LEVELS

MERGED_USERS = "WITH " + GOOD_ARCHIVE + "," + GOOD_FEED + """,
merged AS (
  SELECT seq AS ord, """ + ", ".join(FLAT_FIELDS) + """ FROM good
  UNION ALL
  SELECT seq + 4611686018427387904 AS ord, """ + ", ".join(FLAT_FIELDS) + """ FROM feed_good
),""" + _levels("merged", "ord") + USER_TABLE_FROM_LEVELS

LANDED_RESPONSES = """
SELECT DISTINCT request_id, page_id, run_id, fetched_at, landed_at, status_code, content_type, body
FROM profile_pages"""

CSV_EXPORT_SUMMARY = "WITH " + KEYED_LEVELS + """
SELECT 'gender' AS table_name, count(*) AS rows, 'gender_id,gender' AS header FROM gender_k
UNION ALL SELECT 'title', count(*), 'title_id,title' FROM title_k
UNION ALL SELECT 'country', count(*), 'country_id,country' FROM country_k
UNION ALL SELECT 'state', count(*), 'state_id,state,country_id' FROM state_k
UNION ALL SELECT 'city', count(*), 'city_id,city,state_id' FROM city_k
UNION ALL SELECT 'address', count(*), 'address_id,street_number,street_name,postcode,city_id' FROM address_k
UNION ALL SELECT 'user_table', count(*), 'user_id,first_name,last_name,email,phone,cell_phone,login_username,login_password,dob_date,registered_date,gender_id,title_id,address_id' FROM user_k"""


def _too_long(cols: dict) -> str:
    return " + ".join(
        f"count(*) FILTER (WHERE length(rtrim({c})) > {n})" for c, n in cols.items()
    )


_LENGTHS = {
    "gender": ("gender_k", {"gender": 50}),
    "title": ("title_k", {"name_title": 50}),
    "country": ("country_k", {"location_country": 50}),
    "state": ("state_k", {"location_state": 50}),
    "city": ("city_k", {"location_city": 50}),
    "address": ("address_k", {"street_name": 250, "location_postcode": 100}),
    "user_table": ("user_k", {"name_first": 200, "name_last": 200, "email": 200, "phone": 200,
                              "cell": 200, "login_username": 300, "login_password": 300}),
}

PUBLISHED_TABLE_CHECKS = "WITH " + KEYED_LEVELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS \"check\", CAST(0 AS BIGINT) AS violations\n"
    f"UNION ALL SELECT '{t}', 'foreign_key', CAST(0 AS BIGINT)\n"
    f"UNION ALL SELECT '{t}', 'column_type', CAST({_too_long(cols)} AS BIGINT) FROM {src}"
    for t, (src, cols) in _LENGTHS.items()
)

STRICT_CHECKS = "WITH " + _FEED_FLAT + "," + _levels("feed_flat", "seq") + f""",
multi AS (
  SELECT street_number, street_name, count(*) AS n FROM address_k
  GROUP BY street_number, street_name HAVING count(*) >= 2)
SELECT 'missing_response' AS "check", count(*) AS violations FROM (
  SELECT DISTINCT page_id FROM page_requests
  WHERE page_id NOT IN (SELECT page_id FROM profile_pages WHERE status_code = 200))
UNION ALL SELECT 'bad_body', count(*) FROM page_resp WHERE page_id NOT IN (SELECT page_id FROM good_pages)
UNION ALL SELECT 'required_path', (""" + " + ".join(
    f"count(*) FILTER (WHERE json_extract(rec, '$.{PATH_OF[f]}') IS NULL)" for f in FLAT_FIELDS
) + """) FROM recs
UNION ALL SELECT 'column_type', (""" + " + ".join(
    f"count(*) FILTER (WHERE coalesce({_broken(f, r, n)}, false))" for f, r, n in _RULES
) + """) FROM feed_flat
UNION ALL SELECT 'primary_key', count(*) FROM street_user_k u JOIN multi m
  ON u.street_number IS NOT DISTINCT FROM m.street_number
 AND u.street_name IS NOT DISTINCT FROM m.street_name"""
