"""Reference SQL for merging daily increments, for DuckDB."""

from snowform.plans.archive_sql import FLAT_RECORDS, NORMALIZED_FROM_LEVELS, USER_TABLE_FROM_LEVELS


def _level(id_col: str, keys: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY first_day, first_seq) AS INT) AS {id_col}, *
  FROM (SELECT {keys}, min(day) AS first_day, arg_min(day_seq, day) AS first_seq
        FROM (SELECT {keys}, CAST(landed_at AS DATE) AS day, min(seq) AS day_seq
              FROM flat GROUP BY ALL) GROUP BY ALL)"""


_PLACE = "location_city, location_state, location_country"
_ADDRESS = f"street_number, street_name, location_postcode, {_PLACE}"
_LEVELS = "WITH " + FLAT_RECORDS + f""",
gender_k AS ({_level('gender_id', 'gender')}),
title_k AS ({_level('title_id', 'name_title')}),
country_k AS ({_level('country_id', 'location_country')}),
state_k AS ({_level('state_id', 'location_state, location_country')}),
city_k AS ({_level('city_id', _PLACE)}),
address_k AS ({_level('address_id', _ADDRESS)}),
user_k AS ({_level('user_id', 'name_title, name_first, name_last, gender, email, phone, cell, login_username, login_password, dob_date, registered_date, ' + _ADDRESS)})
"""

DAILY_MERGED_USERS = _LEVELS + USER_TABLE_FROM_LEVELS

_TEXTS = ("first_name", "last_name", "email", "phone", "cell_phone", "login_username", "login_password",
          "gender", "title", "street_name", "postcode", "city", "state", "country")

# The published tables joined back: empty text is null there.
MERGED_USERS_WITH_DAY = _LEVELS + f""", wide AS ({NORMALIZED_FROM_LEVELS})
SELECT w.* REPLACE ({', '.join(f"nullif(w.{c}, '') AS {c}" for c in _TEXTS)}), k.first_day AS added_on
FROM wide w JOIN user_k k ON w.user_id = k.user_id"""
