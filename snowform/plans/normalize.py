"""The normaliser: one flat record table in, seven keyed tables out.

Members of every table are distinct natural-key tuples; a state or city is
identified by its whole ancestor path, never by its name alone.  Ids are
dense 1..N in order of first appearance (smallest ``seq``).

Plan shape.  Users and addresses are found, numbered and linked by digests of
their keys and by ``seq`` alone; their texts are then taken from the record at
which a user first occurs, so texts are shuffled once at most, and not at all if
the records lie in buckets of their order column.  Cities, states and countries
are rolled up from addresses (``min`` of ``first_seq`` over a smaller set).
Genders and titles are written before they are looked up: Spark then knows their
size and broadcasts them instead of shuffling users by a handful of values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowform.functions.columns import cut_date, int32_or_null
from snowform.model import (
    ADDRESS,
    ADDRESS_FIELDS,
    CITY,
    COUNTRY,
    FLAT_FIELDS,
    GENDER,
    STATE,
    STREET_FIELDS,
    TABLE_ORDER,
    TITLE,
    USER_COLUMN_SOURCES,
    USER_KEY_FULL,
    USER_KEY_STREET,
)
from snowform.operators.keys import dense_ids, first_seen
from snowform.operators.lookups import lookup_id, null_safe_join
from snowform.session import fresh_folder
from snowform.sinks.keyed_store import key_digest, scratch_table

ADDRESS_MODES = ("full", "street")


@dataclass
class KeyedTables:
    """Keyed members of all seven tables, natural keys kept for lookups."""

    gender: DataFrame
    title: DataFrame
    country: DataFrame
    state: DataFrame
    city: DataFrame
    address: DataFrame
    users: DataFrame
    address_match: str

    def outputs(self) -> dict[str, DataFrame]:
        """The seven tables with their published columns, in load order."""
        return {
            "gender": gender_output(self.gender),
            "title": title_output(self.title),
            "country": country_output(self.country),
            "state": state_output(self.state),
            "city": city_output(self.city),
            "address": address_output(self.address),
            "user_table": user_output(self.users),
        }


Stage = Callable[[DataFrame], DataFrame]


def _same(df: DataFrame) -> DataFrame:
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Used as ``stage`` by jobs that read the keyed levels several times: the
    level is computed once, its lineage is cut, and a lost executor is
    recovered from storage.  A written table is used rather than
    ``DataFrame.checkpoint``, which runs the plan outside whole-stage code
    generation and was far slower on nested record data.
    """
    path = fresh_folder(df.sparkSession, "stage")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_buckets(df: DataFrame, column: str, sorted_by: str | None = None) -> DataFrame:
    """Write ``df`` in buckets of ``column``, so that joins and groups by it do not move the rows again."""
    spark = df.sparkSession
    return scratch_table(df, column, int(spark.conf.get("spark.sql.shuffle.partitions")), sorted_by)


def user_members(flat: DataFrame, order_col: str = "seq") -> DataFrame:
    """Users distinct on all 17 fields with their ``first_seq``, written once."""
    return checkpointed(first_seen(flat, USER_KEY_FULL, order_col))


def key_location(flat: DataFrame, order_col: str = "seq", stage: Stage = _same) -> dict[str, DataFrame]:
    """Keyed country, state, city and address members with parent ids.

    ``stage`` is applied to every keyed level as soon as it is built, parents
    first; a job that reuses the levels passes a materialising step so each
    level is computed once.
    """
    address_m = stage(first_seen(flat, ADDRESS.key, order_col))
    return _key_places(address_m, dense_ids(address_m, ADDRESS.id_col), stage)


def _key_places(members: DataFrame, numbered: DataFrame, stage: Stage) -> dict[str, DataFrame]:
    """Keyed country, state, city and address members from address ``members``, which ``numbered`` has with their ids."""
    city_m = stage(first_seen(members, CITY.key, "first_seq"))
    state_m = first_seen(city_m, STATE.key, "first_seq")
    country_m = first_seen(state_m, COUNTRY.key, "first_seq")

    country = stage(dense_ids(country_m, COUNTRY.id_col))
    state = stage(lookup_id(dense_ids(state_m, STATE.id_col), country, STATE.parent_key, COUNTRY.id_col))
    city = stage(lookup_id(dense_ids(city_m, CITY.id_col), state, CITY.parent_key, STATE.id_col))
    address = stage(lookup_id(numbered, city, ADDRESS.parent_key, CITY.id_col))
    return {"country": country, "state": state, "city": city, "address": address}


def user_keys(flat: DataFrame, order_col: str = "seq", by: Sequence[str] = ()) -> DataFrame:
    """Digests of user and address of every record, with its place in the order and the columns ``by``.

    Keys travel as the first 16 bytes of their digests.
    """
    user, address = (F.substring(key_digest(key), 1, 16) for key in (USER_KEY_FULL, ADDRESS.key))
    return flat.select(F.col(order_col).alias("first_seq"), user.alias("_user"), address.alias("_address"), *by)


@dataclass
class Sightings:
    """Where users, cities, genders and titles first occur in each part of the records.

    Several builds over some of the parts find their members here instead of
    reading and hashing the records' texts again.
    """

    users: DataFrame
    cities: DataFrame
    attributes: DataFrame

    def where(self, condition: Column) -> Sightings:
        """The sightings in the parts for which ``condition`` holds."""
        return Sightings(self.users.where(condition), self.cities.where(condition), self.attributes.where(condition))


def sightings(flat: DataFrame, by: str, order_col: str = "seq") -> Sightings:
    """Write where members first occur for each value of the column ``by``."""
    return Sightings(
        users=in_buckets(user_keys(flat, order_col, [by]), "_address", sorted_by=by),
        cities=checkpointed(first_seen(flat, [*CITY.key, by], order_col)),
        attributes=checkpointed(first_seen(flat, [*GENDER.key, *TITLE.key, by], order_col)),
    )


def number_users(keys: DataFrame) -> DataFrame:
    """``user_id`` and ``address_id`` of every user, with where the user (``first_seq``) and its address first occur.

    ``keys`` are ``user_keys``, dealt out by address.  All users of an address
    meet in one task, as a few bytes each.
    """
    users = keys.groupBy("_address", "_user").agg(F.min("first_seq").alias("first_seq"))
    addresses = users.groupBy("_address").agg(F.min("first_seq").alias("address_seq"))
    places = checkpointed(users.join(addresses, "_address").select("first_seq", "address_seq"))
    address_ids = dense_ids(places.where("first_seq = address_seq").select("address_seq"), ADDRESS.id_col, "address_seq")
    return checkpointed(dense_ids(places, "user_id").join(address_ids, "address_seq"))


def numbered_users(flat: DataFrame, order_col: str = "seq", seen: Sightings | None = None) -> DataFrame:
    """Users distinct on all 17 fields, with what ``number_users`` gives.

    Copies of a record share their place in the order, so one of them is kept.
    """
    keys = seen.users if seen else user_keys(flat, order_col).repartition("_address")
    texts = flat.select(F.col(order_col).alias("first_seq"), *FLAT_FIELDS)
    return texts.join(number_users(keys), "first_seq").dropDuplicates(["first_seq"])


def key_attributes(flat: DataFrame, order_col: str = "seq") -> dict[str, DataFrame]:
    """Keyed gender and title members, written so that lookups know their size."""
    return {
        "gender": checkpointed(dense_ids(first_seen(flat, GENDER.key, order_col), GENDER.id_col)),
        "title": checkpointed(dense_ids(first_seen(flat, TITLE.key, order_col), TITLE.id_col)),
    }


def key_users(
    members: DataFrame,
    gender: DataFrame,
    title: DataFrame,
    address: DataFrame,
    address_match: str = "full",
) -> DataFrame:
    """Keyed users with gender, title and address ids, from ``user_members``.

    ``"full"``: a user is distinct on all 17 fields and matched to the one
    address with the same six fields.  ``"street"``: a user is distinct on the
    personal fields plus street number and name, and matched to every address
    with the same street number and name (the street-only rule); a street
    shared by several addresses then repeats the user.
    """
    if address_match not in ADDRESS_MODES:
        raise ValueError(f"address_match must be one of {ADDRESS_MODES}")
    if address_match == "street":
        members = first_seen(members, USER_KEY_STREET, "first_seq")
    users = dense_ids(members, "user_id")
    users = lookup_id(users, gender, GENDER.key, GENDER.id_col)
    users = lookup_id(users, title, TITLE.key, TITLE.id_col)
    if address_match == "full":
        return lookup_id(users, address, ADDRESS_FIELDS, ADDRESS.id_col)
    return null_safe_join(users, address, STREET_FIELDS, keep=[ADDRESS.id_col])


def key_all(
    flat: DataFrame, address_match: str = "full", order_col: str = "seq", stage: Stage = _same,
    seen: Sightings | None = None,
) -> KeyedTables:
    """Keyed members of all seven tables from one flat input, parents first.

    ``seen`` are the sightings of ``flat`` if they are known already.
    """
    if address_match == "full":
        users = stage(numbered_users(flat, order_col, seen))
        address = users.where("first_seq = address_seq").select(ADDRESS.id_col, *ADDRESS.key, "first_seq")
        loc = _key_places(seen.cities if seen else address, address, stage)
        attrs = key_attributes(seen.attributes, "first_seq") if seen else key_attributes(flat, order_col)
        users = lookup_id(users.drop("address_seq"), attrs["gender"], GENDER.key, GENDER.id_col)
        users = lookup_id(users, attrs["title"], TITLE.key, TITLE.id_col)
        return KeyedTables(users=users, address_match=address_match, **loc, **attrs)
    members = user_members(flat, order_col)
    loc = key_location(members, "first_seq", stage)
    attrs = key_attributes(members, "first_seq")
    users = stage(key_users(members, attrs["gender"], attrs["title"], loc["address"], address_match))
    return KeyedTables(users=users, address_match=address_match, **loc, **attrs)


def build_tables(
    flat: DataFrame, address_match: str = "full", order_col: str = "seq", stage: Stage = _same,
    seen: Sightings | None = None,
) -> dict[str, DataFrame]:
    """The seven published tables, keyed from one flat input."""
    return key_all(flat, address_match, order_col, stage, seen).outputs()


# Output projections -------------------------------------------------------

def gender_output(gender: DataFrame) -> DataFrame:
    return gender.select("gender_id", "gender")


def title_output(title: DataFrame) -> DataFrame:
    return title.select("title_id", F.col("name_title").alias("title"))


def country_output(country: DataFrame) -> DataFrame:
    return country.select("country_id", F.col("location_country").alias("country"))


def state_output(state: DataFrame) -> DataFrame:
    return state.select("state_id", F.col("location_state").alias("state"), "country_id")


def city_output(city: DataFrame) -> DataFrame:
    return city.select("city_id", F.col("location_city").alias("city"), "state_id")


def address_output(address: DataFrame) -> DataFrame:
    return address.select(
        "address_id",
        int32_or_null("street_number").alias("street_number"),
        "street_name",
        F.col("location_postcode").alias("postcode"),
        "city_id",
    )


def user_output(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        *[F.col(src).alias(out) for out, src in USER_COLUMN_SOURCES],
        cut_date("dob_date").alias("dob_date"),
        cut_date("registered_date").alias("registered_date"),
        "gender_id",
        "title_id",
        "address_id",
    )


def join_back(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per user: the user's columns, then every referenced row.

    Joins follow the foreign keys (user -> gender, title, address -> city ->
    state -> country), so a missing parent would drop the row.
    """
    u = tables["user_table"]
    g = tables["gender"]
    t = tables["title"]
    a = tables["address"]
    c = tables["city"]
    s = tables["state"]
    n = tables["country"]
    wide = (
        u.join(g, "gender_id")
        .join(t, "title_id")
        .join(a, "address_id")
        .join(c, "city_id")
        .join(s, "state_id")
        .join(n, "country_id")
    )
    return wide.select(
        "user_id", "first_name", "last_name", "email", "phone", "cell_phone",
        "login_username", "login_password", "dob_date", "registered_date",
        "gender_id", "title_id", "address_id", "gender", "title",
        "street_number", "street_name", "postcode", "city_id", "city",
        "state_id", "state", "country_id", "country",
    )


__all__ = [
    "ADDRESS_MODES",
    "KeyedTables",
    "TABLE_ORDER",
    "build_tables",
    "join_back",
    "key_all",
    "key_attributes",
    "key_location",
    "key_users",
]
