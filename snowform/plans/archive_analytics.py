"""Analytics and checks over the landed archive.

These jobs explain what the normaliser will do with the archive: how often a
profile recurs, which members are easy to confuse, which records break a
column rule, and how large each table will be.  None of them materialises
pairs of members; collisions are counted per key and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.model import (
    ADDRESS,
    CITY,
    COUNTRY,
    FOREIGN_KEYS,
    GENDER,
    PRIMARY_KEYS,
    STATE,
    STREET_FIELDS,
    TITLE,
    USER_KEY_FULL,
    USER_KEY_STREET,
)
from snowform.operators.checks import (
    RULE_DATE,
    RULE_INTEGER,
    RULE_LENGTH,
    column_type_violations,
    foreign_key_violations,
    rule_flags,
)
from snowform.operators.keys import dense_ids, first_seen
from snowform.operators.lookups import null_safe_join
from snowform.operators.sketches import approx_members
from snowform.plans import normalize as N
from snowform.plans.archive_jobs import archive_flat, archive_staged, table_path
from snowform.sources.archive import flatten_archive, read_archive


def profile_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct user: how many records carry it and over what fetch span."""
    staged = archive_staged(spark, root, extra=("fetched_at",))
    users = first_seen(
        staged, USER_KEY_FULL, aggs=[
            F.count(F.lit(1)).alias("sightings"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        ],
    )
    return dense_ids(users, "user_id").select(
        "user_id", "sightings", "first_fetched_at", "last_fetched_at"
    )


def time_of_day_variants(spark: SparkSession, root: str) -> DataFrame:
    """Users kept apart only by the time of day in their date texts.

    Users are grouped by their 17 fields with both dates cut to ten
    characters; every user of a group of two or more is reported with the
    group's size.  Group sizes are counted and joined back, so a large group
    never has to sit in one task as a list.
    """
    users = dense_ids(first_seen(archive_flat(spark, root), USER_KEY_FULL), "user_id")
    cut = users.withColumns({
        "dob_day": F.substring("dob_date", 1, 10),
        "registered_day": F.substring("registered_date", 1, 10),
    })
    group_key = [c for c in USER_KEY_FULL if c not in ("dob_date", "registered_date")]
    group_key += ["dob_day", "registered_day"]
    sizes = cut.groupBy(*group_key).agg(F.count(F.lit(1)).alias("twins")).where("twins >= 2")
    return null_safe_join(cut, sizes, group_key, keep=["twins"]).select("user_id", "twins")


def address_street_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Street number and name pairs carried by two or more addresses."""
    addresses = first_seen(archive_flat(spark, root), ADDRESS.key)
    return (
        addresses.groupBy(*STREET_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("addresses"),
            (
                F.count_distinct("location_country")
                + F.max(F.col("location_country").isNull().cast("long"))
            ).alias("countries"),
        )
        .where("addresses >= 2")
    )


def ambiguous_place_names(spark: SparkSession, root: str) -> DataFrame:
    """State and city names found under more than one parent."""
    cities = first_seen(archive_flat(spark, root), CITY.key)
    states = first_seen(cities, STATE.key, "first_seq")
    city_names = (
        cities.where(F.col("location_city").isNotNull())
        .groupBy(F.col("location_city").alias("name"))
        .agg(F.count(F.lit(1)).alias("parents"))
        .where("parents >= 2")
        .select(F.lit("city").alias("level"), "name", "parents")
    )
    state_names = (
        states.where(F.col("location_state").isNotNull())
        .groupBy(F.col("location_state").alias("name"))
        .agg(F.count(F.lit(1)).alias("parents"))
        .where("parents >= 2")
        .select(F.lit("state").alias("level"), "name", "parents")
    )
    return state_names.unionByName(city_names)


def approx_distinct_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per country, from mergeable sketches."""
    flat = archive_flat(spark, root)
    return flat.groupBy(F.col("location_country").alias("country")).agg(
        approx_members(USER_KEY_FULL, 0.01).alias("approx_users")
    )


def approx_dimension_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated row count of each of the seven tables, in one pass."""
    flat = archive_flat(spark, root)
    keys = {
        "gender": GENDER.key,
        "title": TITLE.key,
        "country": COUNTRY.key,
        "state": STATE.key,
        "city": CITY.key,
        "address": ADDRESS.key,
        "user_table": USER_KEY_FULL,
    }
    wide = flat.agg(*[approx_members(k, 0.005).alias(t) for t, k in keys.items()])
    return wide.unpivot([], list(keys), "table_name", "approx_rows")


def shared_login_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Login usernames carried by two or more distinct users."""
    users = first_seen(archive_flat(spark, root), USER_KEY_FULL)
    return (
        users.where(F.col("login_username").isNotNull())
        .groupBy("login_username")
        .agg(F.count(F.lit(1)).alias("users"))
        .where("users >= 2")
    )


def _street_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Street-keyed users with the number of addresses sharing their street."""
    flat = archive_flat(spark, root)
    users = dense_ids(first_seen(flat, USER_KEY_STREET), "user_id")
    per_street = (
        first_seen(flat, ADDRESS.key)
        .groupBy(*STREET_FIELDS)
        .agg(F.count(F.lit(1)).alias("addresses"))
        .where("addresses >= 2")
    )
    return null_safe_join(users, per_street, STREET_FIELDS, keep=["addresses"])


def street_join_matches(spark: SparkSession, root: str) -> DataFrame:
    """Users whom a street-only address match gives more than one address."""
    return _street_multiplicity(spark, root).select("user_id", "addresses")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """User ids that repeat in the user table built with street-only matching.

    A user occurs once per address sharing its street number and name, so
    the repetition count is the number of such addresses.  It is computed
    from per-street counts instead of expanding the many-to-many join.
    """
    return _street_multiplicity(spark, root).select(
        "user_id", F.col("addresses").alias("rows")
    )


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Every (record, field) that would not fit its target column."""
    # few fields break a rule, so copies are removed after the check
    records = flatten_archive(read_archive(spark, table_path(root, "profile_records")))
    return column_type_violations(records).distinct()


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Records that would be quarantined, counted per reason (all four present)."""
    staged = rule_flags(archive_staged(spark, root, with_null_parent=True))
    counts = staged.agg(
        F.count_if("null_parent").alias("null_parent"),
        F.count_if(f"_breaks_{RULE_LENGTH}").alias(RULE_LENGTH),
        F.count_if(f"_breaks_{RULE_INTEGER}").alias(RULE_INTEGER),
        F.count_if(f"_breaks_{RULE_DATE}").alias(RULE_DATE),
    )
    reasons = ["null_parent", RULE_LENGTH, RULE_INTEGER, RULE_DATE]
    return counts.unpivot([], reasons, "reason", "records")


def _drop_largest(table: DataFrame, key: str) -> DataFrame:
    largest = table.agg(F.max(key).alias(key))
    return table.join(largest, key, "left_anti")


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Orphans after removing the newest country and the newest city.

    Demonstrates the foreign-key check on the seven archive tables: the
    states of the removed country and the addresses of the removed city are
    reported.
    """
    tables = N.build_tables(archive_flat(spark, root), "full", stage=N.checkpointed)
    tables["country"] = _drop_largest(tables["country"], "country_id")
    tables["city"] = _drop_largest(tables["city"], "city_id")
    return foreign_key_report(tables)


FK_CHILD_NAMES = {"state": "state", "city": "city", "address": "address", "user_table": "user"}


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All foreign-key violations of a table set: child_table, child_id, fk_column."""
    parts = []
    for child, fk, parent in FOREIGN_KEYS:
        v = foreign_key_violations(
            tables[child], PRIMARY_KEYS[child], fk, tables[parent], PRIMARY_KEYS[parent]
        )
        parts.append(v.select(
            F.lit(FK_CHILD_NAMES[child]).alias("child_table"),
            "child_id",
            F.lit(fk).alias("fk_column"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

