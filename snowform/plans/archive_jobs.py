"""Jobs over the landed archive of nested profile records.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame.  They share the same reading rules: a record's order is
``seq = page_id * 2^20 + pos``; copies of a page that landed twice count once;
text compares exactly, and null and empty text are members of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.functions.columns import cut_date, empty_to_null
from snowform.model import ADDRESS, CITY, COUNTRY, GENDER, STATE, TITLE
from snowform.operators.keys import dense_ids, first_seen
from snowform.operators.lookups import lookup_id, null_safe_join
from snowform.plans import normalize as N
from snowform.sources.archive import flatten_archive, read_archive, stage_archive, staging_output


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def archive_flat(
    spark: SparkSession, root: str, extra: tuple[str, ...] = (), with_null_parent: bool = False
) -> DataFrame:
    """Flat archive records; page copies are still present (harmless for keys)."""
    return flatten_archive(
        read_archive(spark, table_path(root, "profile_records")), extra, with_null_parent
    )


def archive_staged(
    spark: SparkSession, root: str, extra: tuple[str, ...] = (), with_null_parent: bool = False
) -> DataFrame:
    """Flat archive records, one row per seq."""
    return stage_archive(
        read_archive(spark, table_path(root, "profile_records")), extra, with_null_parent
    )


# Staging -------------------------------------------------------------------

def staging_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed, ordered flat table every builder reads: one row per seq."""
    return staging_output(archive_staged(spark, root))


def cut_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth and registration dates cut to the written calendar day, per record."""
    staged = archive_staged(spark, root)
    return staged.select(
        "seq",
        cut_date("dob_date").alias("dob_date"),
        cut_date("registered_date").alias("registered_date"),
    )


# Dimensions -----------------------------------------------------------------

def dim_gender(spark: SparkSession, root: str) -> DataFrame:
    """One row per gender value, dense ids in first-seen order."""
    flat = archive_flat(spark, root)
    return N.gender_output(dense_ids(first_seen(flat, GENDER.key), GENDER.id_col))


def dim_title(spark: SparkSession, root: str) -> DataFrame:
    """One row per name title, dense ids in first-seen order."""
    flat = archive_flat(spark, root)
    return N.title_output(dense_ids(first_seen(flat, TITLE.key), TITLE.id_col))


def empty_title(spark: SparkSession, root: str) -> DataFrame:
    """The title table as a database receives it: empty text becomes null
    after keys are assigned, so the empty and the null member keep their ids."""
    t = dim_title(spark, root)
    return t.select("title_id", empty_to_null("title").alias("title"))


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """One row per country value, dense ids in first-seen order."""
    flat = archive_flat(spark, root)
    return N.country_output(dense_ids(first_seen(flat, COUNTRY.key), COUNTRY.id_col))


def _location(spark: SparkSession, root: str, upto: str) -> dict[str, DataFrame]:
    """Keyed location levels down to ``upto``, each rolled up from the level below."""
    flat = archive_flat(spark, root)
    levels = ["country", "state", "city", "address"]
    lowest = {"country": COUNTRY, "state": STATE, "city": CITY, "address": ADDRESS}[upto]
    members = {upto: first_seen(flat, lowest.key)}
    dims = {"country": COUNTRY, "state": STATE, "city": CITY, "address": ADDRESS}
    for lvl in reversed(levels[: levels.index(upto)]):
        members[lvl] = first_seen(members[levels[levels.index(lvl) + 1]], dims[lvl].key, "first_seq")
    keyed = {}
    for lvl in levels[: levels.index(upto) + 1]:
        d = dims[lvl]
        k = dense_ids(members[lvl], d.id_col)
        if d.parent:
            k = lookup_id(k, keyed[d.parent], d.parent_key, dims[d.parent].id_col)
        keyed[lvl] = k
    return keyed


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per (state, country), with the id of its country."""
    return N.state_output(_location(spark, root, "state")["state"])


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """One row per (city, state, country), with the id of its state."""
    return N.city_output(_location(spark, root, "city")["city"])


def dim_address(spark: SparkSession, root: str) -> DataFrame:
    """One row per six-part address, with the id of its city."""
    return N.address_output(_location(spark, root, "address")["address"])


# Users ----------------------------------------------------------------------

def _users(spark: SparkSession, root: str, address_match: str) -> DataFrame:
    members = N.user_members(archive_flat(spark, root))
    # The user table needs address ids only, not the address's parents.
    address = dense_ids(first_seen(members, ADDRESS.key, "first_seq"), ADDRESS.id_col)
    attrs = N.key_attributes(members, "first_seq")
    return N.key_users(members, attrs["gender"], attrs["title"], address, address_match)


def user_table_full(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users (17 fields) with gender, title and full-address ids."""
    return N.user_output(_users(spark, root, "full"))


def user_table_street(spark: SparkSession, root: str) -> DataFrame:
    """Users keyed and matched to addresses by street number and name only.

    A user repeats once per address sharing its street number and name.
    """
    return N.user_output(_users(spark, root, "street"))


def normalize_users(spark: SparkSession, root: str) -> DataFrame:
    """All seven tables from one pass over the archive, joined back per user."""
    # One action reads every level; Spark reuses each level's exchange, so
    # the location levels need no staging.
    return N.join_back(N.build_tables(archive_flat(spark, root), "full"))


# Lookups per record ---------------------------------------------------------

def lookup_user_attribute_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per record, the ids of its gender and title (null matches the null member)."""
    staged = archive_staged(spark, root)
    attrs = N.key_attributes(archive_flat(spark, root))
    out = lookup_id(staged.select("seq", "gender", "name_title"), attrs["gender"], GENDER.key, GENDER.id_col)
    out = lookup_id(out, attrs["title"], TITLE.key, TITLE.id_col)
    return out.select("seq", "gender_id", "title_id")


def resolve_location_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per record, the ids of its country, state, city and address.

    The keyed address carries its city id; the city carries its state id and
    the state its country id.  Those member-level joins are small; the
    records then need a single join on the six address fields.
    """
    staged = archive_staged(spark, root)
    loc = N.key_location(staged)
    full_address = (
        loc["address"]
        .join(loc["city"].select("city_id", "state_id"), "city_id")
        .join(loc["state"].select("state_id", "country_id"), "state_id")
        .select(*ADDRESS.key, "address_id", "city_id", "state_id", "country_id")
    )
    recs = staged.select("seq", *ADDRESS.key)
    joined = null_safe_join(
        recs, full_address, ADDRESS.key,
        keep=["country_id", "state_id", "city_id", "address_id"],
    )
    return joined.select("seq", "country_id", "state_id", "city_id", "address_id")


def first_seen_values(spark: SparkSession, root: str) -> DataFrame:
    """For gender, title and country values: where each first appears and how often."""
    staged = archive_staged(spark, root)
    stacked = staged.select(
        "seq",
        F.expr(
            "stack(3, 'gender', gender, 'name.title', name_title, "
            "'location.country', location_country) AS (field, value)"
        ),
    )
    return stacked.groupBy("field", "value").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("sightings")
    )
