"""Reference SQL for the archive jobs, as independent statements of what they
return.  Written for DuckDB over the landed tables registered as views under
their own names; the test suite compares each job with its statement.
"""

# The archive flattened to one row per seq, the 17 fields as text.
FLAT_RECORDS = """
flat AS (
  SELECT DISTINCT
    page_id * 1048576 + pos AS seq, page_id, pos, fetched_at, landed_at,
    gender, name.title AS name_title, name.first AS name_first, name.last AS name_last,
    location.street.number AS street_number, location.street.name AS street_name,
    location.city AS location_city, location.state AS location_state,
    location.country AS location_country, location.postcode AS location_postcode,
    email, login.username AS login_username, login.password AS login_password,
    dob.date AS dob_date, registered.date AS registered_date, phone, cell,
    name IS NULL OR location IS NULL OR location.street IS NULL OR login IS NULL
      OR dob IS NULL OR registered IS NULL AS null_parent
  FROM profile_records
)"""

# Date cut: first ten characters as yyyy-MM-dd, null when not a valid date.
_CUT = "TRY_CAST(TRY_STRPTIME(substr({c}, 1, 10), '%Y-%m-%d') AS DATE)"


def cut(c: str) -> str:
    return _CUT.format(c=c)


def _levels(source: str, order: str) -> str:
    """CTEs numbering the members of every level of ``source`` by ``order``."""
    def dim(keys: str) -> str:
        return f"SELECT {keys}, min({order}) AS first_seq FROM {source} GROUP BY ALL"

    return f"""
gender_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS gender_id, *
             FROM ({dim('gender')})),
title_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS title_id, *
            FROM ({dim('name_title')})),
country_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS country_id, *
              FROM ({dim('location_country')})),
state_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS state_id, *
            FROM ({dim('location_state, location_country')})),
city_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS city_id, *
           FROM ({dim('location_city, location_state, location_country')})),
address_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS address_id, *
              FROM ({dim('street_number, street_name, location_postcode, location_city, location_state, location_country')})),
user_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS user_id, *
           FROM ({dim('name_title, name_first, name_last, gender, email, phone, cell, login_username, login_password, dob_date, registered_date, street_number, street_name, location_postcode, location_city, location_state, location_country')})),
street_user_k AS (SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INT) AS user_id, *
           FROM ({dim('name_title, name_first, name_last, gender, email, phone, cell, login_username, login_password, dob_date, registered_date, street_number, street_name')}))
"""


# Dense, first-seen ids of every level, keyed by natural key.
KEYED_LEVELS = FLAT_RECORDS + "," + _levels("flat", "seq")

STAGING_TABLE = "WITH " + FLAT_RECORDS + """
SELECT seq, gender, name_title, name_first, name_last,
       TRY_CAST(street_number AS INTEGER) AS street_number, street_name,
       location_city, location_state, location_country, location_postcode,
       email, login_username, login_password, dob_date, registered_date, phone, cell
FROM flat"""

CUT_DATES = "WITH " + FLAT_RECORDS + f"""
SELECT seq, {cut('dob_date')} AS dob_date, {cut('registered_date')} AS registered_date
FROM flat"""

DIM_GENDER = "WITH " + KEYED_LEVELS + "SELECT gender_id, gender FROM gender_k"
DIM_TITLE = "WITH " + KEYED_LEVELS + "SELECT title_id, name_title AS title FROM title_k"
TITLE_EMPTY_AS_NULL = "WITH " + KEYED_LEVELS + "SELECT title_id, nullif(name_title, '') AS title FROM title_k"
DIM_COUNTRY = "WITH " + KEYED_LEVELS + "SELECT country_id, location_country AS country FROM country_k"
DIM_STATE = "WITH " + KEYED_LEVELS + """
SELECT s.state_id, s.location_state AS state, c.country_id
FROM state_k s JOIN country_k c ON s.location_country IS NOT DISTINCT FROM c.location_country"""
DIM_CITY = "WITH " + KEYED_LEVELS + """
SELECT c.city_id, c.location_city AS city, s.state_id
FROM city_k c JOIN state_k s
  ON c.location_state IS NOT DISTINCT FROM s.location_state
 AND c.location_country IS NOT DISTINCT FROM s.location_country"""
DIM_ADDRESS = "WITH " + KEYED_LEVELS + """
SELECT a.address_id, TRY_CAST(a.street_number AS INTEGER) AS street_number, a.street_name,
       a.location_postcode AS postcode, c.city_id
FROM address_k a JOIN city_k c
  ON a.location_city IS NOT DISTINCT FROM c.location_city
 AND a.location_state IS NOT DISTINCT FROM c.location_state
 AND a.location_country IS NOT DISTINCT FROM c.location_country"""

_USER_COLUMNS = f"""u.user_id, u.name_first AS first_name, u.name_last AS last_name, u.email,
       u.phone, u.cell AS cell_phone, u.login_username, u.login_password,
       {cut('u.dob_date')} AS dob_date, {cut('u.registered_date')} AS registered_date,
       g.gender_id, t.title_id, a.address_id"""

USER_TABLE_FROM_LEVELS = f"""
SELECT {_USER_COLUMNS}
FROM user_k u
JOIN gender_k g ON u.gender IS NOT DISTINCT FROM g.gender
JOIN title_k t ON u.name_title IS NOT DISTINCT FROM t.name_title
JOIN address_k a
  ON u.street_number IS NOT DISTINCT FROM a.street_number
 AND u.street_name IS NOT DISTINCT FROM a.street_name
 AND u.location_postcode IS NOT DISTINCT FROM a.location_postcode
 AND u.location_city IS NOT DISTINCT FROM a.location_city
 AND u.location_state IS NOT DISTINCT FROM a.location_state
 AND u.location_country IS NOT DISTINCT FROM a.location_country"""

USER_TABLE_FULL = "WITH " + KEYED_LEVELS + USER_TABLE_FROM_LEVELS

USER_TABLE_STREET = "WITH " + KEYED_LEVELS + f"""
SELECT {_USER_COLUMNS}
FROM street_user_k u
JOIN gender_k g ON u.gender IS NOT DISTINCT FROM g.gender
JOIN title_k t ON u.name_title IS NOT DISTINCT FROM t.name_title
JOIN address_k a
  ON u.street_number IS NOT DISTINCT FROM a.street_number
 AND u.street_name IS NOT DISTINCT FROM a.street_name"""

NORMALIZED_FROM_LEVELS = f"""
SELECT {_USER_COLUMNS}, g.gender, t.name_title AS title,
       TRY_CAST(a.street_number AS INTEGER) AS street_number, a.street_name,
       a.location_postcode AS postcode, c.city_id, c.location_city AS city,
       s.state_id, s.location_state AS state, n.country_id, n.location_country AS country
FROM user_k u
JOIN gender_k g ON u.gender IS NOT DISTINCT FROM g.gender
JOIN title_k t ON u.name_title IS NOT DISTINCT FROM t.name_title
JOIN address_k a
  ON u.street_number IS NOT DISTINCT FROM a.street_number
 AND u.street_name IS NOT DISTINCT FROM a.street_name
 AND u.location_postcode IS NOT DISTINCT FROM a.location_postcode
 AND u.location_city IS NOT DISTINCT FROM a.location_city
 AND u.location_state IS NOT DISTINCT FROM a.location_state
 AND u.location_country IS NOT DISTINCT FROM a.location_country
JOIN city_k c
  ON u.location_city IS NOT DISTINCT FROM c.location_city
 AND u.location_state IS NOT DISTINCT FROM c.location_state
 AND u.location_country IS NOT DISTINCT FROM c.location_country
JOIN state_k s
  ON u.location_state IS NOT DISTINCT FROM s.location_state
 AND u.location_country IS NOT DISTINCT FROM s.location_country
JOIN country_k n ON u.location_country IS NOT DISTINCT FROM n.location_country"""

NORMALIZE_USERS = "WITH " + KEYED_LEVELS + NORMALIZED_FROM_LEVELS

LOOKUP_USER_ATTRIBUTE_IDS = "WITH " + KEYED_LEVELS + """
SELECT f.seq, g.gender_id, t.title_id
FROM flat f
JOIN gender_k g ON f.gender IS NOT DISTINCT FROM g.gender
JOIN title_k t ON f.name_title IS NOT DISTINCT FROM t.name_title"""

RESOLVE_LOCATION_IDS = "WITH " + KEYED_LEVELS + """
SELECT f.seq, n.country_id, s.state_id, c.city_id, a.address_id
FROM flat f
JOIN country_k n ON f.location_country IS NOT DISTINCT FROM n.location_country
JOIN state_k s ON f.location_state IS NOT DISTINCT FROM s.location_state
              AND f.location_country IS NOT DISTINCT FROM s.location_country
JOIN city_k c ON f.location_city IS NOT DISTINCT FROM c.location_city
             AND f.location_state IS NOT DISTINCT FROM c.location_state
             AND f.location_country IS NOT DISTINCT FROM c.location_country
JOIN address_k a
  ON f.street_number IS NOT DISTINCT FROM a.street_number
 AND f.street_name IS NOT DISTINCT FROM a.street_name
 AND f.location_postcode IS NOT DISTINCT FROM a.location_postcode
 AND f.location_city IS NOT DISTINCT FROM a.location_city
 AND f.location_state IS NOT DISTINCT FROM a.location_state
 AND f.location_country IS NOT DISTINCT FROM a.location_country"""

FIRST_SEEN_VALUES = "WITH " + FLAT_RECORDS + """
SELECT 'gender' AS field, gender AS value, min(seq) AS first_seq, count(*) AS sightings FROM flat GROUP BY gender
UNION ALL
SELECT 'name.title', name_title, min(seq), count(*) FROM flat GROUP BY name_title
UNION ALL
SELECT 'location.country', location_country, min(seq), count(*) FROM flat GROUP BY location_country"""
