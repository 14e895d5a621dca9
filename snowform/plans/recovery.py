"""Publishing pages that were bad at first and usable once they were fetched again.

Bad pages and records stay out of the published tables.  A ledger beside the tables
says why: an entry is opened when a page or record is put into quarantine, and released
when its page is recovered.  Entries are only ever added, so the ledger is also the
history of every page.

A recovered page's good records are merged into the keyed members (see ``increments``):
published ids stay as they are, and new members get the next ones.  The ledger is
written last, so a run that fails on the way is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.plans import normalize as N
from snowform.plans.archive_jobs import table_path
from snowform.plans.increments import merge_increment, open_store, state_outputs, stored_members
from snowform.plans.publish import FEED_FLAGS, QUARANTINE_SCHEMA, checked_feed, require_valid, split_feed, split_records
from snowform.session import fresh_folder
from snowform.sinks.landing import read_store
from snowform.sinks.table_set import publish
from snowform.sources.feed import FEED_TABLE, parse_pages, read_feed, successful

LEDGER_SCHEMA = f"{QUARANTINE_SCHEMA}, event string, request_id bigint, records_published bigint, records_quarantined bigint"
OPENED, RELEASED = "opened", "released"


def _merge_and_publish(good: DataFrame, out_root: str) -> None:
    store = open_store(good.sparkSession, out_root)
    merge_increment(store, good.withColumn("landing_day", F.lit(dt.datetime.now(dt.timezone.utc).date())))
    tables = state_outputs(stored_members(store))
    require_valid(tables)
    publish(tables, out_root, allow_empty=True)


def _write_entries(entries: DataFrame, out_root: str) -> None:
    names = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    missing = [F.lit(None).alias(c) for c in names if c not in entries.columns]
    entries.select("*", *missing).selectExpr(*[f"CAST({c} AS {t}) AS {c}" for c, t in map(str.split, LEDGER_SCHEMA.split(", "))]).write.mode("append").parquet(f"{out_root}/ledger")


def publish_with_ledger(spark: SparkSession, pages: DataFrame, out_root: str) -> None:
    """Publish the good records of a response feed, and open an entry for every bad page and record."""
    good, bad = split_feed(pages)
    _merge_and_publish(good, out_root)
    _write_entries(bad.withColumn("event", F.lit(OPENED)), out_root)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """What is in quarantine now: ``page_id``, ``pos`` (null for a whole page) and ``reason``."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_root}/ledger")
    released = ledger.where(F.col("event") == RELEASED).select("page_id", "reason")
    return (
        ledger.where((F.col("event") == OPENED) & F.col("pos").isNotNull())
        .unionByName(ledger.where((F.col("event") == OPENED) & F.col("pos").isNull()).join(released, ["page_id", "reason"], "left_anti"))
        .select("page_id", "pos", "reason")
    )


def release_refetched(spark: SparkSession, pages: DataFrame, out_root: str) -> int:
    """Publish the quarantined pages for which ``pages`` holds a usable response; return their number."""
    open_pages = quarantined(spark, out_root).where("pos is null").select("page_id")
    answers = successful(pages).join(open_pages, "page_id", "left_semi")
    usable = N.checkpointed(
        parse_pages(answers).where("parsed").groupBy("page_id").agg(F.min("request_id").alias("request_id")))
    found = usable.count()
    if not found:
        return 0
    records, _ = checked_feed(pages.join(usable, ["page_id", "request_id"], "left_semi"))
    good, bad = split_records(records, FEED_FLAGS)
    if not good.isEmpty():
        _merge_and_publish(good, out_root)
    good, bad_records = (df.select("page_id", "pos").distinct().groupBy("page_id").agg(F.count("*").alias(name))
                         for df, name in ((good, "records_published"), (bad, "records_quarantined")))
    released = usable.join(good, "page_id", "left").join(bad_records, "page_id", "left").fillna(0).withColumns(
        {"reason": F.lit("bad_body"), "event": F.lit(RELEASED)})
    opened = bad.withColumn("event", F.lit(OPENED))
    _write_entries(released.unionByName(opened, allowMissingColumns=True), out_root)
    return found


def page_recoveries(spark: SparkSession, out_root: str) -> DataFrame:
    """Every page that was ever bad, and what became of it."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_root}/ledger").where("pos is null")
    released = F.col("event") == RELEASED
    return ledger.groupBy("page_id").agg(
        F.bool_or(released).alias("recovered"),
        *[F.max(c).alias(c) for c in ("request_id", "records_published", "records_quarantined")])


def recover_refetched_pages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the feed, then recover its bad pages from their other responses.

    With an ``out_root`` that holds the published feed already, only pages still in
    quarantine are looked at.  Returns one row for each page that was bad.
    """
    out_root = out_root or fresh_folder(spark, "recovery")
    pages = read_feed(spark, table_path(root, FEED_TABLE))
    if read_store(spark, f"{out_root}/ledger") is None:
        publish_with_ledger(spark, pages, out_root)
    release_refetched(spark, pages, out_root)
    return page_recoveries(spark, out_root)
