"""Streaming versions of landing, staging, normalising and monitoring.

Every job reads its source as a file stream and writes through
``foreachBatch`` into an idempotent sink: a micro-batch that is replayed
after a restart finds its rows already landed and adds nothing, and the
checkpoint records which input has been consumed.  Together this gives
exactly-once results without keeping unbounded deduplication state.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.functions.columns import SEQ_POS_BITS, utc_day, utc_hour
from snowform.plans import normalize as N
from snowform.plans.archive_jobs import table_path
from snowform.plans.increments import merge_increment, open_store, state_outputs, stored_members
from snowform.plans.publish import (
    FEED_FLAGS,
    PAGE_GROUP,
    RESPONSE_COLUMNS,
    feed_records,
    land_responses,
    parse_records,
    require_valid,
    split_feed_rows,
    split_records,
)
from snowform.session import fresh_folder
from snowform.sinks.landing import land, read_store
from snowform.sinks.table_set import publish
from snowform.sources.archive import flatten_archive, staging_output
from snowform.sources.feed import FEED_TABLE, REQUEST_TABLE, distinct_responses, read_feed, successful
from snowform.sources.http import ReplayTransport, Transport, holds_results, land_pages, read_responses, record_requests


def _is_folder(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/*")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder, a single file, or ``folder/pattern`` naming files in it.

    A table may be one file or a folder of files, whatever its name ends with.  New
    files arriving in the folder are picked up by later triggers.
    """
    path = path.rstrip("/")
    folder, _, pattern = path.rpartition("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(ch in pattern for ch in "*?[") or not _is_folder(spark, path):
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process all input available now through ``sink(batch, epoch_id)``, then stop."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# Fetching --------------------------------------------------------------------

def fetch_pages_stream(
    spark: SparkSession, source: str, transport: Transport, store: str, checkpoint: str,
    max_files: int | None = None, **options,
) -> None:
    """Fetch the pages that ``source`` names as they come in, storing every response.

    A micro-batch that failed midway runs again and asks only for what its tasks had
    not stored.  ``options`` are those of ``land_pages``.
    """
    run_to_end(
        _stream(spark, source, max_files),
        lambda batch, _epoch: land_pages(batch, transport, store, **options),
        checkpoint,
    )


def numbered_requests(log: DataFrame) -> DataFrame:
    """The requests of a log in the order they were sent for each page: ``page_id``, ``attempt``, ``request_id``."""
    sent = log.where("page_id is not null and request_id is not null").select("page_id", "request_id").distinct()
    order = Window.partitionBy("page_id").orderBy("request_id")
    return sent.withColumn("attempt", F.row_number().over(order)).select("page_id", "attempt", "request_id")


def stream_fetch_pages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fetch every page of the request log as a stream, until it gives a usable response or no more answers.

    The recorded answers are replayed in their order, failures and lost connections
    included.  With the same ``out_root``, a run that failed goes on where it stopped.
    Returns one row for each request sent, with the recorded request that answered it.
    """
    out_root = (out_root or fresh_folder(spark, "stream-fetch")).rstrip("/")
    log = table_path(root, REQUEST_TABLE)
    numbered = numbered_requests(spark.read.parquet(log))
    recorded, store = f"{out_root}/recorded", f"{out_root}/responses"
    if read_store(spark, recorded) is None:
        record_requests(numbered, distinct_responses(read_feed(spark, table_path(root, FEED_TABLE))), recorded)
    fetch_pages_stream(spark, log, ReplayTransport(recorded), store, f"{out_root}/checkpoint",
                       attempts=None, pause=0, usable=holds_results)
    return read_responses(spark, store).join(numbered, ["page_id", "attempt"]).select(
        "page_id", "attempt", "request_id", "status_code", "body", "usable")


# Landing ---------------------------------------------------------------------

def land_responses_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Land every response of ``source`` once, continuously."""
    run_to_end(
        _stream(spark, source, max_files),
        lambda batch, _epoch: land_responses(batch, store),
        checkpoint,
    )


def stream_land_responses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the feed into the landed store; return the landed rows."""
    out_root = out_root or fresh_folder(spark, "stream-land")
    store = f"{out_root}/landed"
    land_responses_stream(spark, table_path(root, FEED_TABLE), store, f"{out_root}/checkpoint")
    return spark.read.parquet(store).select(*RESPONSE_COLUMNS)


# Staging -------------------------------------------------------------------

def stage_archive_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Flatten archive records as they land into a staged store, one row per seq."""
    flat = flatten_archive(_stream(spark, source, max_files), extra=("landed_at",))
    run_to_end(
        flat,
        lambda batch, _epoch: land(
            batch.withColumn("landing_day", utc_day("landed_at")), store, ["seq"], "landing_day"
        ),
        checkpoint,
    )


def stream_archive_staging(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the archive into the staged table; return it once all input is read."""
    out_root = out_root or fresh_folder(spark, "stream-stage")
    store = f"{out_root}/staged"
    stage_archive_stream(
        spark, table_path(root, "profile_records"), store, f"{out_root}/checkpoint"
    )
    return staging_output(spark.read.parquet(store))


# Normalising -----------------------------------------------------------------

def _page_answers(spark: SparkSession, out_root: str) -> DataFrame | None:
    """For every page, the response that counts so far: ``page_id``, ``request_id``."""
    pages = read_store(spark, f"{out_root}/pages")
    return None if pages is None else pages.groupBy("page_id").agg(F.min("request_id").alias("request_id"))


def normalize_responses(batch: DataFrame, out_root: str) -> None:
    """Bring the keyed tables under ``out_root`` up to date with some more responses.

    Only bodies that now count for their page are parsed, each once; their records are
    stored.  Ids follow seq, not arrival, so members are numbered again from the first
    page that changed on, out of the stored records; those before it are not touched.
    The pages are written last: a batch that failed and runs again does all of it again.
    """
    spark = batch.sparkSession
    answers = successful(batch)
    first = answers.groupBy("page_id").agg(F.min("request_id").alias("request_id"))
    known = _page_answers(spark, out_root)
    if known is not None:
        held = known.withColumnRenamed("request_id", "held")
        first = first.join(held, "page_id", "left").where("held is null or request_id < held").drop("held")
    first = N.checkpointed(first)
    start = first.agg(F.min("page_id")).first()[0]
    if start is None:
        return
    parse_records(answers.join(first, ["page_id", "request_id"], "left_semi")).write.mode("append").partitionBy(
        "page_group").parquet(f"{out_root}/records")

    start -= start % PAGE_GROUP
    counting = first if known is None else first.unionByName(known.join(first, "page_id", "left_anti"))
    rows = spark.read.parquet(f"{out_root}/records").where(F.col("page_group") >= start // PAGE_GROUP)
    rows = rows.join(counting.where(F.col("page_id") >= start), ["page_id", "request_id"], "left_semi")
    good, _ = split_records(feed_records(rows), FEED_FLAGS)
    today = dt.datetime.now(dt.timezone.utc).date()
    merge_increment(open_store(spark, out_root), good.withColumn("landing_day", F.lit(today)), since=start << SEQ_POS_BITS)
    first.write.mode("append").parquet(f"{out_root}/pages")


def quarantined_responses(spark: SparkSession, out_root: str) -> DataFrame:
    """Bad pages and records of the responses that count now: ``page_id``, ``pos``, ``reason``."""
    rows = spark.read.parquet(f"{out_root}/records").join(_page_answers(spark, out_root), ["page_id", "request_id"], "left_semi")
    return split_feed_rows(rows)[1].distinct()


def normalize_responses_stream(
    spark: SparkSession, source: str, out_root: str, max_files: int | None = None,
) -> dict[str, DataFrame]:
    """Keep the seven tables current while responses stream in, and publish them once all input is read.

    ``increments.stored_members`` gives the members as of the last micro-batch at any time.
    """
    def on_batch(batch: DataFrame, _epoch: int) -> None:
        land_responses(batch, f"{out_root}/landed")
        normalize_responses(batch, out_root)

    run_to_end(_stream(spark, source, max_files), on_batch, f"{out_root}/checkpoint")
    tables = state_outputs(stored_members(open_store(spark, out_root)))
    require_valid(tables)
    publish(tables, out_root, "parquet", allow_empty=True)
    return tables


def stream_normalize_responses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the feed through landing and normalising; return the final users."""
    out_root = out_root or fresh_folder(spark, "stream-normalize")
    return normalize_responses_stream(spark, table_path(root, FEED_TABLE), out_root)["user_table"]


# Monitoring -----------------------------------------------------------------

def write_epoch(df: DataFrame, out: str, epoch: int) -> None:
    """Write the result of one trigger; a trigger that runs again adds a newer attempt."""
    df.write.parquet(f"{out}/epoch={epoch}/attempt={time.time_ns()}")


def latest_epoch(spark: SparkSession, out: str, key: str | None = None) -> DataFrame:
    """The result written last, or for every value of ``key`` the last one that holds it.

    A new checkpoint counts triggers from 0 again, so only the time of writing tells.
    """
    df = spark.read.parquet(out)
    keys = [key] if key else []
    newest = df.groupBy(*keys).agg(F.max("attempt").alias("attempt"))
    return df.join(newest, [*keys, "attempt"], "left_semi").drop("epoch", "attempt")


def status_windows_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Responses per UTC fetch hour and status, updated as responses land.

    Each trigger lands its responses once and counts the fetch days that they
    touch again from the landed store, so a response counts in its own hour
    however late it lands, and a trigger that runs again changes nothing.
    """
    store = f"{out}-landed"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        days = [r[0] for r in batch.select(utc_day("fetched_at")).distinct().collect()]
        if not days:
            return
        land_responses(batch, store)
        counts = (
            read_store(spark, store).where(F.col("fetch_day").isin(days))
            .groupBy("fetch_day", utc_hour("fetched_at").alias("window_start"), "status_code")
            .agg(F.count(F.lit(1)).alias("responses"))
        )
        write_epoch(counts, out, epoch)

    run_to_end(_stream(spark, source, max_files), on_batch, checkpoint)


def response_status_windows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Streaming monitor of the feed: responses per fetch hour and status."""
    out_root = out_root or fresh_folder(spark, "stream-status")
    status_windows_stream(
        spark, table_path(root, FEED_TABLE), f"{out_root}/windows", f"{out_root}/checkpoint"
    )
    return latest_epoch(spark, f"{out_root}/windows", "fetch_day").select(
        "window_start", "status_code", F.col("responses").cast("long")
    )
