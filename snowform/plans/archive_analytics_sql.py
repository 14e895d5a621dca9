"""Reference SQL for the archive analytics, for DuckDB over the landed tables."""

from snowform.plans.archive_sql import FLAT_RECORDS, KEYED_LEVELS

_USER17 = ("name_title, name_first, name_last, gender, email, phone, cell, login_username, "
           "login_password, dob_date, registered_date, street_number, street_name, "
           "location_postcode, location_city, location_state, location_country")

PROFILE_SIGHTINGS = "WITH " + FLAT_RECORDS + f"""
SELECT CAST(row_number() OVER (ORDER BY min(seq)) AS INT) AS user_id, count(*) AS sightings,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM flat GROUP BY {_USER17}"""

TIME_OF_DAY_VARIANTS = "WITH " + KEYED_LEVELS + """,
g AS (
  SELECT user_id, count(*) OVER (PARTITION BY name_title, name_first, name_last, gender, email,
           phone, cell, login_username, login_password, substr(dob_date, 1, 10),
           substr(registered_date, 1, 10), street_number, street_name, location_postcode,
           location_city, location_state, location_country) AS twins
  FROM user_k)
SELECT user_id, twins FROM g WHERE twins >= 2"""

ADDRESS_STREET_COLLISIONS = "WITH " + KEYED_LEVELS + """
SELECT street_number, street_name, count(*) AS addresses,
       count(DISTINCT coalesce(location_country, '\x00null')) AS countries
FROM address_k GROUP BY street_number, street_name HAVING count(*) >= 2"""

AMBIGUOUS_PLACE_NAMES = "WITH " + KEYED_LEVELS + """
SELECT 'state' AS level, location_state AS name, count(*) AS parents
FROM state_k WHERE location_state IS NOT NULL GROUP BY location_state HAVING count(*) >= 2
UNION ALL
SELECT 'city', location_city, count(*)
FROM city_k WHERE location_city IS NOT NULL GROUP BY location_city HAVING count(*) >= 2"""

SHARED_LOGIN_USERNAMES = "WITH " + KEYED_LEVELS + """
SELECT login_username, count(*) AS users FROM user_k
WHERE login_username IS NOT NULL GROUP BY login_username HAVING count(*) >= 2"""

_STREET_MATCHES = "WITH " + KEYED_LEVELS + """,
m AS (
  SELECT u.user_id, count(*) AS n
  FROM street_user_k u JOIN address_k a
    ON u.street_number IS NOT DISTINCT FROM a.street_number
   AND u.street_name IS NOT DISTINCT FROM a.street_name
  GROUP BY u.user_id)
"""

STREET_JOIN_MATCHES = _STREET_MATCHES + "SELECT user_id, n AS addresses FROM m WHERE n >= 2"
STREET_KEYED_DUPLICATE_USER_IDS = _STREET_MATCHES + "SELECT user_id, n AS rows FROM m WHERE n >= 2"

_RULES = [
    ("gender", "length", 50), ("name_title", "length", 50), ("name_first", "length", 200),
    ("name_last", "length", 200), ("street_number", "integer", None),
    ("street_name", "length", 250), ("location_city", "length", 50),
    ("location_state", "length", 50), ("location_country", "length", 50),
    ("location_postcode", "length", 100), ("email", "length", 200),
    ("login_username", "length", 300), ("login_password", "length", 300),
    ("dob_date", "date", None), ("registered_date", "date", None),
    ("phone", "length", 200), ("cell", "length", 200),
]


def _broken(field: str, rule: str, limit) -> str:
    if rule == "length":
        return f"length(rtrim({field})) > {limit}"
    if rule == "integer":
        return f"{field} IS NOT NULL AND TRY_CAST({field} AS INTEGER) IS NULL"
    return (f"{field} IS NOT NULL AND {field} <> '' AND "
            f"TRY_STRPTIME(substr({field}, 1, 10), '%Y-%m-%d') IS NULL")


COLUMN_TYPE_VIOLATIONS = "WITH " + FLAT_RECORDS + "\n" + "\nUNION ALL\n".join(
    f"SELECT page_id, pos, '{f}' AS field, '{r}' AS rule FROM flat WHERE {_broken(f, r, n)}"
    for f, r, n in _RULES
)

QUARANTINE_REASONS = "WITH " + FLAT_RECORDS + ", flags AS (SELECT null_parent, " + ", ".join([
    "(" + " OR ".join(f"coalesce({_broken(f, r, n)}, false)" for f, r, n in _RULES if r == rule) + f") AS {rule}"
    for rule in ("length", "integer", "date")
]) + """ FROM flat)
SELECT 'null_parent' AS reason, count(*) FILTER (WHERE null_parent) AS records FROM flags
UNION ALL SELECT 'length', count(*) FILTER (WHERE length) FROM flags
UNION ALL SELECT 'integer', count(*) FILTER (WHERE integer) FROM flags
UNION ALL SELECT 'date', count(*) FILTER (WHERE date) FROM flags"""

FOREIGN_KEY_ORPHANS = "WITH " + KEYED_LEVELS + """
SELECT 'state' AS child_table, state_id AS child_id, 'country_id' AS fk_column
FROM state_k s JOIN country_k c ON s.location_country IS NOT DISTINCT FROM c.location_country
WHERE c.country_id = (SELECT max(country_id) FROM country_k)
UNION ALL
SELECT 'address', a.address_id, 'city_id'
FROM address_k a JOIN city_k c
  ON a.location_city IS NOT DISTINCT FROM c.location_city
 AND a.location_state IS NOT DISTINCT FROM c.location_state
 AND a.location_country IS NOT DISTINCT FROM c.location_country
WHERE c.city_id = (SELECT max(city_id) FROM city_k)"""
