"""Declarative model of the user-profile snowflake schema.

Everything the builders, checks and sinks need to know about the seven target
tables lives here: the wanted record paths and their flat names, the natural
key of every table, its parent, its output columns and the column limits of
the target database.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 17 record paths the job extracts, in extraction order.
WANTED_PATHS: tuple[tuple[str, ...], ...] = (
    ("gender",),
    ("name", "title"),
    ("name", "first"),
    ("name", "last"),
    ("location", "street", "number"),
    ("location", "street", "name"),
    ("location", "city"),
    ("location", "state"),
    ("location", "country"),
    ("location", "postcode"),
    ("email",),
    ("login", "username"),
    ("login", "password"),
    ("dob", "date"),
    ("registered", "date"),
    ("phone",),
    ("cell",),
)


def flat_name(path: tuple[str, ...]) -> str:
    """A top-level field keeps its name; a nested one joins its last two segments."""
    return path[0] if len(path) == 1 else f"{path[-2]}_{path[-1]}"


FLAT_FIELDS: tuple[str, ...] = tuple(flat_name(p) for p in WANTED_PATHS)
DOTTED_PATHS: tuple[str, ...] = tuple(".".join(p) for p in WANTED_PATHS)
PATH_OF: dict[str, str] = dict(zip(FLAT_FIELDS, DOTTED_PATHS))
if len(set(FLAT_FIELDS)) != len(FLAT_FIELDS):
    raise ValueError("wanted paths produce colliding flat names")

# Parent objects whose absence makes an archive record unusable.
REQUIRED_PARENTS: tuple[str, ...] = (
    "name", "location", "location.street", "login", "dob", "registered",
)

# Target column sizes, in characters, of the text columns (trailing spaces
# are not counted, as in a VARCHAR column).
TEXT_LIMITS: dict[str, int] = {
    "gender": 50,
    "name_title": 50,
    "location_city": 50,
    "location_state": 50,
    "location_country": 50,
    "street_name": 250,
    "location_postcode": 100,
    "name_first": 200,
    "name_last": 200,
    "email": 200,
    "phone": 200,
    "cell": 200,
    "login_username": 300,
    "login_password": 300,
}
INTEGER_FIELDS: tuple[str, ...] = ("street_number",)
DATE_FIELDS: tuple[str, ...] = ("dob_date", "registered_date")

# The six fields that identify an address, the whole path up to the country.
ADDRESS_FIELDS: tuple[str, ...] = (
    "street_number", "street_name", "location_postcode",
    "location_city", "location_state", "location_country",
)
# The eleven personal fields of a user.
PERSONAL_FIELDS: tuple[str, ...] = (
    "name_title", "name_first", "name_last", "gender", "email", "phone", "cell",
    "login_username", "login_password", "dob_date", "registered_date",
)
# A user is distinct on all 17 fields ("full") or, under the street-only rule
# kept for comparison with loads built that way, on the personal fields plus
# street number and name only ("street").
USER_KEY_FULL: tuple[str, ...] = PERSONAL_FIELDS + ADDRESS_FIELDS
USER_KEY_STREET: tuple[str, ...] = PERSONAL_FIELDS + ("street_number", "street_name")
STREET_FIELDS: tuple[str, ...] = ("street_number", "street_name")


@dataclass(frozen=True)
class Dimension:
    """One keyed table: members are distinct values of ``key``."""

    name: str
    id_col: str
    key: tuple[str, ...]
    parent: str | None = None
    parent_key: tuple[str, ...] = ()


GENDER = Dimension("gender", "gender_id", ("gender",))
TITLE = Dimension("title", "title_id", ("name_title",))
COUNTRY = Dimension("country", "country_id", ("location_country",))
STATE = Dimension(
    "state", "state_id", ("location_state", "location_country"),
    parent="country", parent_key=("location_country",),
)
CITY = Dimension(
    "city", "city_id", ("location_city", "location_state", "location_country"),
    parent="state", parent_key=("location_state", "location_country"),
)
ADDRESS = Dimension(
    "address", "address_id", ADDRESS_FIELDS,
    parent="city", parent_key=("location_city", "location_state", "location_country"),
)
DIMENSIONS: tuple[Dimension, ...] = (GENDER, TITLE, COUNTRY, STATE, CITY, ADDRESS)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

# Tables in load order (parents first) with their output columns in order.
TABLE_ORDER: tuple[str, ...] = (
    "gender", "title", "country", "state", "city", "address", "user_table",
)
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "gender": ("gender_id", "gender"),
    "title": ("title_id", "title"),
    "country": ("country_id", "country"),
    "state": ("state_id", "state", "country_id"),
    "city": ("city_id", "city", "state_id"),
    "address": ("address_id", "street_number", "street_name", "postcode", "city_id"),
    "user_table": (
        "user_id", "first_name", "last_name", "email", "phone", "cell_phone",
        "login_username", "login_password", "dob_date", "registered_date",
        "gender_id", "title_id", "address_id",
    ),
}
TABLE_SCHEMAS: dict[str, str] = {
    "gender": "gender_id int, gender string",
    "title": "title_id int, title string",
    "country": "country_id int, country string",
    "state": "state_id int, state string, country_id int",
    "city": "city_id int, city string, state_id int",
    "address": "address_id int, street_number int, street_name string, "
               "postcode string, city_id int",
    "user_table": "user_id int, first_name string, last_name string, email string, "
                  "phone string, cell_phone string, login_username string, "
                  "login_password string, dob_date date, registered_date date, "
                  "gender_id int, title_id int, address_id int",
}
PRIMARY_KEYS: dict[str, str] = {t: cols[0] for t, cols in TABLE_COLUMNS.items()}
# (child table, foreign key column, parent table)
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("state", "country_id", "country"),
    ("city", "state_id", "state"),
    ("address", "city_id", "city"),
    ("user_table", "gender_id", "gender"),
    ("user_table", "title_id", "title"),
    ("user_table", "address_id", "address"),
)
# Column sizes of the published text columns.
PUBLISHED_TEXT_LIMITS: dict[str, dict[str, int]] = {
    "gender": {"gender": 50},
    "title": {"title": 50},
    "country": {"country": 50},
    "state": {"state": 50},
    "city": {"city": 50},
    "address": {"street_name": 250, "postcode": 100},
    "user_table": {
        "first_name": 200, "last_name": 200, "email": 200, "phone": 200,
        "cell_phone": 200, "login_username": 300, "login_password": 300,
    },
}
# How the user table's personal columns are named from the flat fields.
USER_COLUMN_SOURCES: tuple[tuple[str, str], ...] = (
    ("first_name", "name_first"),
    ("last_name", "name_last"),
    ("email", "email"),
    ("phone", "phone"),
    ("cell_phone", "cell"),
    ("login_username", "login_username"),
    ("login_password", "login_password"),
)
