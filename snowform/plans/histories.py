"""Jobs that follow profiles, ids and quality problems over time and across sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.functions.columns import utc_day
from snowform.model import ADDRESS, CITY, COUNTRY, GENDER, STATE, TITLE, USER_KEY_FULL
from snowform.operators.checks import rule_flags
from snowform.operators.keys import dense_ids
from snowform.operators.lookups import null_safe_join
from snowform.plans import normalize as N
from snowform.plans.archive_jobs import archive_flat, archive_staged, table_path
from snowform.plans.publish import ARCHIVE_FLAGS, FEED_FLAGS, checked_feed, split_feed
from snowform.session import fresh_folder
from snowform.sinks.versions import OutdatedVersionError, latest_version, publish_version, read_version
from snowform.sources.feed import FEED_TABLE, read_feed


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each account's profile with the time it was valid.

    An account is a login uuid.  A version is a run of sightings, in order of
    fetch time, that show the same 17 fields, which is the same user id; a
    profile that changes back starts a new version with its earlier id.
    """
    users = dense_ids(N.user_members(archive_flat(spark, root)), "user_id")
    records = archive_staged(spark, root, extra=("fetched_at", "login.uuid")).where("uuid is not null")
    sightings = null_safe_join(records, users, USER_KEY_FULL, keep=["user_id"]).select(
        F.col("uuid").alias("account_id"), "fetched_at", "seq", "user_id"
    )
    by_time = Window.partitionBy("account_id").orderBy("fetched_at", "seq")
    changed = F.coalesce(F.lag("user_id").over(by_time) != F.col("user_id"), F.lit(True)).cast("int")
    versions = (
        sightings.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("account_id", "version")
        .agg(F.min("user_id").alias("user_id"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "account_id", "version", "user_id", "valid_from", "valid_to", "sightings"
    )


def _page_summary(flagged: DataFrame, flags: list[tuple[str, str]], source: str) -> DataFrame:
    """Records of each page that break each rule; only pages with any give rows."""
    pages = flagged.groupBy("page_id").agg(
        F.count("*").alias("page_records"), *[F.count_if(flag).alias(reason) for reason, flag in flags]
    )
    return (
        pages.unpivot(["page_id", "page_records"], [reason for reason, _ in flags], "reason", "records")
        .where("records > 0")
        .select(F.lit(source).alias("source"), "page_id", "reason", "records", "page_records")
    )


def quarantine_summary_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Per page of archive and feed, the number of records quarantined for each reason."""
    archive = rule_flags(archive_flat(spark, root, with_null_parent=True))
    archive_flags = [("required_path" if r == "null_parent" else r, flag) for r, flag in ARCHIVE_FLAGS]
    # page copies are removed on the flags alone, not on whole records
    narrow = archive.select("page_id", "pos", *[flag for _, flag in ARCHIVE_FLAGS]).distinct()
    records, bad_pages = checked_feed(read_feed(spark, table_path(root, FEED_TABLE)))
    unknown = F.lit(None).cast("bigint")
    return (
        _page_summary(narrow, archive_flags, "archive")
        .unionByName(_page_summary(records, FEED_FLAGS, "feed"))
        .unionByName(bad_pages.select(
            F.lit("feed").alias("source"), "page_id", F.lit("bad_body").alias("reason"),
            unknown.alias("records"), unknown.alias("page_records")))
    )


def id_changes(old: N.KeyedTables, new: N.KeyedTables) -> DataFrame:
    """Per table and member, its id in two refreshes; null where a refresh lacks the member."""
    levels = [(d.name, d.id_col, d.key) for d in (GENDER, TITLE, COUNTRY, STATE, CITY, ADDRESS)]
    out = None
    for name, id_col, key in [*levels, ("user_table", "user_id", USER_KEY_FULL)]:
        before, after = (getattr(t, "users" if name == "user_table" else name) for t in (old, new))
        same = None
        for c in key:
            same = before[c].eqNullSafe(after[c]) if same is None else same & before[c].eqNullSafe(after[c])
        ids = before.join(after, same, "full").select(
            F.lit(name).alias("table_name"), before[id_col].alias("old_id"), after[id_col].alias("new_id")
        )
        out = ids if out is None else out.unionByName(ids)
    return out


def map_ids_across_refreshes(
    spark: SparkSession, root: str,
    previous_until: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Translate ids of the refresh over responses landed before ``previous_until`` to those over all.

    A full refresh numbers every table anew, so references stored elsewhere
    need this mapping to follow.
    """
    pages = read_feed(spark, table_path(root, FEED_TABLE))
    old, new = (
        N.key_all(split_feed(p)[0], "full", stage=N.checkpointed)
        for p in (pages.where(F.col("landed_at") < F.lit(previous_until)), pages)
    )
    return id_changes(old, new)


def _users_by_country(tables: dict[str, DataFrame]) -> DataFrame:
    """Every country of each ``version`` in a table set with the number of users that live there."""
    users = tables["user_table"].groupBy("version", "address_id").agg(F.count("*").alias("users"))
    for level, parent in (("address", "city_id"), ("city", "state_id"), ("state", "country_id")):
        parents = tables[level].select("version", f"{level}_id", parent)
        users = users.join(parents, ["version", f"{level}_id"]).groupBy("version", parent).agg(F.sum("users").alias("users"))
    return tables["country"].join(users, ["version", "country_id"], "left").select(
        "version", "country_id", "country", F.coalesce("users", F.lit(0)).alias("users"))


def _read_versions(spark: SparkSession, root: str, versions: Sequence[int]) -> dict[str, DataFrame]:
    """The tables of several versions, each with its ``version``."""
    sets = [{t: df.withColumn("version", F.lit(v)) for t, df in read_version(spark, root, v).items()} for v in versions]
    return {t: reduce(DataFrame.unionByName, [s[t] for s in sets]) for t in sets[0]}


def _places_above_addresses(df: DataFrame) -> DataFrame:
    """Write a table that is read several times; addresses and users are read once, when they are published."""
    return df if "address_id" in df.columns else N.checkpointed(df)


def publish_versions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the state of the archive at the end of each UTC month of landing as a version of its own.

    A publisher that began before the first of them is refused in the end, or the job fails.
    Returns the users of each country in every version, read back from storage.
    """
    out_root = out_root or fresh_folder(spark, "versions")
    month = F.trunc(utc_day("landed_at"), "month")
    # in buckets of seq, every version takes the texts of its users from where they lie
    records = N.in_buckets(
        archive_flat(spark, root, extra=("landed_at",)).withColumn("month", month).drop("landed_at"), "seq", sorted_by="month")
    seen = N.sightings(records, by="month")
    # one value for each month, so their number is bounded by the calendar
    months = sorted(r["month"] for r in seen.attributes.where("month is not null").select("month").distinct().collect())

    began_from = first = latest_version(spark, out_root)
    for last in months:
        landed = F.col("month") <= F.lit(last)
        tables = N.build_tables(records.where(landed), "full", stage=_places_above_addresses, seen=seen.where(landed))
        began_from = publish_version(tables, out_root, began_from)
    if months:
        try:
            publish_version(read_version(spark, out_root, first + 1), out_root, first)
        except OutdatedVersionError:
            pass
        else:
            raise RuntimeError("an outdated publisher was let through")
    if not months:
        return spark.createDataFrame([], "version int, country_id int, country string, users bigint")
    return _users_by_country(_read_versions(spark, out_root, range(first + 1, began_from + 1)))
