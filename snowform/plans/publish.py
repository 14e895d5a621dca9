"""Whole jobs: land, validate, quarantine and publish the seven tables.

Every job stages its input once, keeps bad pages and records out of the
tables (writing them to a quarantine with page_id, pos and reason), checks
keys, references and column sizes of the built tables, and only then
publishes the seven tables together as a new run.  A failed check raises
before the commit, so the previous set stays current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.functions.columns import record_seq, utc_day
from snowform.model import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    PUBLISHED_TEXT_LIMITS,
    TABLE_COLUMNS,
    TABLE_ORDER,
)
from snowform.operators.checks import (
    RULE_DATE,
    RULE_INTEGER,
    RULE_LENGTH,
    foreign_key_violations,
    length_violation_count,
    primary_key_violations,
    rule_flags,
)
from snowform.plans import normalize as N
from snowform.plans.archive_jobs import archive_flat, table_path
from snowform.session import fresh_folder
from snowform.sinks.landing import land
from snowform.sinks.table_set import (
    as_loaded,
    mark_invalid,
    publish,
    read_header,
    read_published,
    read_table,
)
from snowform.sources.archive import read_archive
from snowform.model import FLAT_FIELDS, PATH_OF
from snowform.sources.feed import (
    FEED_TABLE,
    REQUEST_TABLE,
    explode_pages,
    flatten_records,
    any_path_missing,
    leaf_text,
    required_path_violations,
    successful,
    page_responses,
    parse_pages,
    read_feed,
)

RESPONSE_COLUMNS = (
    "request_id", "page_id", "run_id", "fetched_at", "landed_at",
    "status_code", "content_type", "body",
)
ARCHIVE_COLUMNS = (
    "page_id", "pos", "fetched_at", "landed_at", "gender", "name", "location",
    "email", "login", "dob", "registered", "phone", "cell", "nat",
)


# Landing ---------------------------------------------------------------------

def land_responses(responses: DataFrame, store: str) -> None:
    """Land raw responses once each, partitioned by UTC fetch day."""
    land(responses.withColumn("fetch_day", utc_day("fetched_at")), store, ["request_id"], "fetch_day")


def land_archive(records: DataFrame, store: str) -> None:
    """Land archive records once each, partitioned by UTC landing day."""
    land(records.withColumn("landing_day", utc_day("landed_at")), store, ["page_id", "pos"], "landing_day")


def land_raw_responses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store every response once, as received; return the landed rows."""
    store = store or fresh_folder(spark, "landed-responses")
    land_responses(read_feed(spark, table_path(root, FEED_TABLE)), store)
    return spark.read.parquet(store).select(*RESPONSE_COLUMNS)


def land_archive_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land archive records once each, dropping pages that arrived twice."""
    store = store or fresh_folder(spark, "landed-archive")
    land_archive(read_archive(spark, table_path(root, "profile_records")), store)
    return spark.read.parquet(store).select(*ARCHIVE_COLUMNS)


# Validation ------------------------------------------------------------------

def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, check): primary_key, foreign_key and column_type violations."""
    parts = []
    for t in TABLE_ORDER:
        pk = primary_key_violations(tables[t], PRIMARY_KEYS[t]).agg(
            F.count(F.lit(1)).cast("long").alias("violations")
        )
        parts.append(pk.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("check"), "violations"))
        fk_parts = [
            foreign_key_violations(tables[c], PRIMARY_KEYS[c], fk, tables[p], PRIMARY_KEYS[p])
            for c, fk, p in FOREIGN_KEYS if c == t
        ]
        if fk_parts:
            fk_all = fk_parts[0]
            for x in fk_parts[1:]:
                fk_all = fk_all.unionByName(x)
            fk = fk_all.agg(F.count(F.lit(1)).cast("long").alias("violations"))
        else:
            fk = tables[t].sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
        parts.append(fk.select(F.lit(t).alias("table_name"), F.lit("foreign_key").alias("check"), "violations"))
        ln = length_violation_count(tables[t], PUBLISHED_TEXT_LIMITS[t])
        parts.append(ln.select(F.lit(t).alias("table_name"), F.lit("column_type").alias("check"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class InvalidTableSet(RuntimeError):
    """The built tables break a key, reference or column rule."""


def require_valid(tables: dict[str, DataFrame], allow_column_type: bool = False) -> None:
    """Raise unless every key and reference check of ``tables`` is zero.

    The report holds counts only, never values.
    """
    bad = [
        (r["table_name"], r["check"], r["violations"])
        for r in validation_report(tables).collect()
        if r["violations"] and (r["check"] != "column_type" or not allow_column_type)
    ]
    if bad:
        raise InvalidTableSet(f"table set not published: {bad}")


def validate_published_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the archive tables, read them back and count violations per check."""
    out_root = out_root or fresh_folder(spark, "published")
    tables = _archive_tables(spark, root)
    return validate_run(spark, out_root, publish(tables, out_root, "parquet"))


def validate_run(spark: SparkSession, out_root: str, run_id: str) -> DataFrame:
    """Count violations in the current table set; a broken key or reference marks it invalid."""
    back = {t: read_published(spark, out_root, t) for t in TABLE_ORDER}
    report = validation_report(back)
    counts = [tuple(r) for r in report.collect()]  # one row for each table and check
    if any(n for _, check, n in counts if check != "column_type"):
        mark_invalid(spark, out_root, run_id)
    return spark.createDataFrame(counts, "table_name string, check string, violations bigint")


# Sinks -------------------------------------------------------------------------

def _archive_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return N.build_tables(archive_flat(spark, root), "full", stage=N.checkpointed)


def csv_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export the seven archive tables as headed CSV folders; report what was written."""
    out_root = out_root or fresh_folder(spark, "csv-export")
    run_id = publish(_archive_tables(spark, root), out_root, "csv")
    rows = []
    for t in TABLE_ORDER:
        path = f"{out_root}/runs/{run_id}/{t}"
        n = read_table(spark, path, "csv", t).count()
        rows.append((t, n, read_header(spark, path)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, header string")


def csv_typed_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export to CSV, then read the user table back with declared column types."""
    out_root = out_root or fresh_folder(spark, "csv-export")
    publish(_archive_tables(spark, root), out_root, "csv")
    return read_published(spark, out_root, "user_table")


def parquet_publish(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the seven archive tables as one Parquet set; read the users back."""
    out_root = out_root or fresh_folder(spark, "published")
    publish(_archive_tables(spark, root), out_root, "parquet")
    return read_published(spark, out_root, "user_table")


# Quarantine ----------------------------------------------------------------------

QUARANTINE_SCHEMA = "page_id bigint, pos int, reason string"


def split_records(flagged: DataFrame, flags: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Good rows (no flag set) and one quarantine row per (record, set flag)."""
    any_bad = None
    for _, c in flags:
        any_bad = F.col(c) if any_bad is None else (any_bad | F.col(c))
    good = flagged.where(~any_bad)
    reasons = F.array(*[
        F.struct(F.lit(name).alias("reason"), F.col(c).alias("set")) for name, c in flags
    ])
    bad = (
        flagged.where(any_bad)
        .select("page_id", "pos", F.explode(reasons).alias("_r"))
        .where("_r.set")
        .select("page_id", "pos", F.col("_r.reason").alias("reason"))
    )
    return good, bad


_RULE_FLAGS = [
    (RULE_LENGTH, f"_breaks_{RULE_LENGTH}"),
    (RULE_INTEGER, f"_breaks_{RULE_INTEGER}"),
    (RULE_DATE, f"_breaks_{RULE_DATE}"),
]


ARCHIVE_FLAGS = [("null_parent", "null_parent"), *_RULE_FLAGS]
FEED_FLAGS = [("required_path", "_missing"), *_RULE_FLAGS]


def split_archive(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good flat records, quarantine rows) of flat archive records.

    Page copies stay among the good records, where they change no member; few
    records are bad, so copies are removed from the quarantine after the checks.
    """
    good, bad = split_records(rule_flags(flat), ARCHIVE_FLAGS)
    return good, bad.distinct()


#: Pages whose parsed records lie in one folder of a store.
PAGE_GROUP = 1024


def parse_records(pages: DataFrame) -> DataFrame:
    """The records of every page's response as flat text, with ``page_group`` and the ``request_id`` they came with.

    A page without records gives one row without position.  Write the result before
    any rule is checked: each body is then parsed once, every leaf is read from the
    record variant in one pass, and the checks work on plain text columns.
    """
    parsed = parse_pages(page_responses(pages))
    return (
        parsed.select("page_id", "request_id", "parsed", F.posexplode_outer("results").alias("pos", "rec"))
        .select("page_id", "request_id", "parsed", "pos", *_leaf_columns(), any_path_missing("rec").alias("_missing"),
                F.floor(F.col("page_id") / PAGE_GROUP).alias("page_group"))
    )


def feed_records(rows: DataFrame) -> DataFrame:
    """Written rows of ``parse_records`` that are records, with a flag for each broken rule."""
    return rule_flags(rows.where("pos is not null").withColumn("seq", record_seq("page_id", "pos")))


def checked_feed(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flat records with a flag for each broken rule, ids of bad pages) of a response feed."""
    rows = N.checkpointed(parse_records(pages))
    return feed_records(rows), rows.where("not parsed").select("page_id")


def split_feed_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good flat records, quarantine rows) of written rows of ``parse_records``."""
    good, bad = split_records(feed_records(rows), FEED_FLAGS)
    return good, bad.unionByName(rows.where("not parsed").select(
        "page_id", F.lit(None).cast("int").alias("pos"), F.lit("bad_body").alias("reason")))


def split_feed(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good flat records, quarantine rows) of a response feed."""
    return split_feed_rows(N.checkpointed(parse_records(pages)))


def _leaf_columns() -> list[F.Column]:
    return [leaf_text("rec", PATH_OF[f]).alias(f) for f in FLAT_FIELDS]


def _write_quarantine(bad: DataFrame, out_root: str) -> str:
    path = fresh_folder_under(out_root, "quarantine")
    bad.select("page_id", "pos", "reason").write.mode("errorifexists").parquet(path)
    return path


def fresh_folder_under(root: str, purpose: str) -> str:
    import uuid

    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def _publish_good(
    good: DataFrame, out_root: str, allow_empty: bool, order_col: str = "seq"
) -> dict[str, DataFrame]:
    tables = N.build_tables(good, "full", order_col=order_col, stage=N.checkpointed)
    require_valid(tables)
    publish(tables, out_root, "parquet", allow_empty=allow_empty)
    return tables


# Whole jobs ------------------------------------------------------------------------

def publish_archive_profiles(
    spark: SparkSession, root: str, out_root: str | None = None, allow_empty: bool = False
) -> DataFrame:
    """Archive records to the seven published tables; bad records quarantined.

    Returns the built user table (before empty text is written as null).
    """
    out_root = out_root or fresh_folder(spark, "archive-publish")
    good, bad = split_archive(N.checkpointed(archive_flat(spark, root, with_null_parent=True)))
    _write_quarantine(bad, out_root)
    return _publish_good(good, out_root, allow_empty)["user_table"]


def publish_profiles_quarantine(
    spark: SparkSession, root: str, out_root: str | None = None, allow_empty: bool = False
) -> DataFrame:
    """Responses to the seven published tables at scale.

    Raw responses are landed once and everything after reads the landed
    copy; bad pages and records go to the quarantine, good records are
    keyed, validated and published together.  Returns the built user table.
    """
    out_root = out_root or fresh_folder(spark, "feed-publish")
    store = f"{out_root.rstrip('/')}/landed"
    land_responses(read_feed(spark, table_path(root, FEED_TABLE)), store)
    landed = spark.read.parquet(store).select(*RESPONSE_COLUMNS)
    good, bad = split_feed(landed)
    _write_quarantine(bad, out_root)
    return _publish_good(good, out_root, allow_empty)["user_table"]


def strict_report(pages: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Counts of the five all-or-nothing checks: check, violations."""
    from snowform.operators.checks import column_type_violations
    from snowform.model import ADDRESS, STREET_FIELDS, USER_KEY_STREET
    from snowform.operators.keys import first_seen
    from snowform.operators.lookups import null_safe_join

    answered = successful(pages).select("page_id").distinct()
    missing = requests_df.select("page_id").distinct().join(answered, "page_id", "left_anti")
    parsed = parse_pages(page_responses(pages))
    records = N.checkpointed(explode_pages(parsed))
    flat = N.checkpointed(records.select("seq", "page_id", "pos", *_leaf_columns()))
    per_street = (
        first_seen(flat, ADDRESS.key).groupBy(*STREET_FIELDS)
        .agg(F.count(F.lit(1)).alias("addresses")).where("addresses >= 2")
    )
    users = first_seen(flat, USER_KEY_STREET)
    repeated = null_safe_join(users, per_street, STREET_FIELDS, keep=["addresses"])

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("check"), "violations"
        )

    parts = [
        counted(missing, "missing_response"),
        counted(parsed.where(~F.col("parsed")), "bad_body"),
        counted(required_path_violations(records), "required_path"),
        counted(column_type_violations(flat), "column_type"),
        counted(repeated, "primary_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_profiles_strict(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """The all-or-nothing refresh: publish only when all five checks are zero.

    Returns the check counts; when any is above zero nothing is written and
    the previous set stays current.
    """
    out_root = out_root or fresh_folder(spark, "strict-publish")
    pages = read_feed(spark, table_path(root, FEED_TABLE))
    reqs = spark.read.parquet(table_path(root, REQUEST_TABLE))
    rows = [tuple(r) for r in strict_report(pages, reqs).collect()]
    if all(v == 0 for _, v in rows):
        good, _ = split_feed(pages)
        _publish_good(good, out_root, allow_empty=False)
    return spark.createDataFrame(rows, "check string, violations bigint")


# Records of the feed are ordered after every archive record.
FEED_ORDER_OFFSET = 1 << 62


def merge_archive_and_feed(
    spark: SparkSession, root: str, out_root: str | None = None, allow_empty: bool = False
) -> DataFrame:
    """One set of seven tables over the landed archive followed by the live feed.

    Good records of both sources are flattened to the same 17 text fields.
    Order is every archive record first, then the feed, each by seq, so a
    backfilled member keeps the smaller id.  Returns the built user table.
    """
    out_root = out_root or fresh_folder(spark, "merged-publish")
    a_good, a_bad = split_archive(N.checkpointed(archive_flat(spark, root, with_null_parent=True)))
    f_good, f_bad = split_feed(read_feed(spark, table_path(root, FEED_TABLE)))
    too_big = F.raise_error(F.lit("seq does not fit below the feed offset"))
    cols = ["seq", "page_id", "pos", *FLAT_FIELDS]
    a = a_good.select(*cols, F.when(F.col("seq") < FEED_ORDER_OFFSET, F.col("seq")).otherwise(too_big).alias("ord"))
    f = f_good.select(*cols, F.when(F.col("seq") < FEED_ORDER_OFFSET, F.col("seq") + FEED_ORDER_OFFSET).otherwise(too_big).alias("ord"))
    union = a.unionByName(f)
    _write_quarantine(a_bad.withColumn("reason", F.concat(F.lit("archive:"), "reason")).unionByName(
        f_bad.withColumn("reason", F.concat(F.lit("feed:"), "reason"))), out_root)
    return _publish_good(union, out_root, allow_empty, order_col="ord")["user_table"]
