"""Jobs over the raw response feed and the request log.

They answer operational questions about fetching: which responses are
usable, what each page holds, which pages still need fetching, how late
responses land, and whether the record shape drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.functions.columns import utc_day
from snowform.model import DOTTED_PATHS
from snowform.plans.archive_jobs import table_path
from snowform.plans.normalize import checkpointed
from snowform.session import fresh_folder
from snowform.sinks.landing import read_store
from snowform.sources.feed import (
    FEED_TABLE,
    REQUEST_TABLE,
    distinct_responses,
    explode_pages,
    flatten_records,
    page_responses,
    parse_pages,
    read_feed,
    record_fields,
    required_path_violations,
    results_of,
    successful,
)
from snowform.sources.http import ReplayTransport, land_pages, record_pages

_MICROS_PER_HOUR = 3_600_000_000


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, table_path(root, FEED_TABLE))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, REQUEST_TABLE))


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every good page: page_id, pos, seq, rec (variant)."""
    return explode_pages(parse_pages(page_responses(feed(spark, root))))


def response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses only, one per request, body untouched."""
    return distinct_responses(successful(feed(spark, root))).select(
        "request_id", "page_id", "run_id", "fetched_at", "body"
    )


def decode_bodies(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per successful response: whether its body parses, and its record count.

    Responses whose body does not parse are written to the folder ``quarantine``.
    """
    ok = distinct_responses(successful(feed(spark, root)))
    parsed = parse_pages(ok)
    decoded = checkpointed(parsed.select(
        "request_id", "page_id", "parsed",
        F.when(F.col("parsed"), F.size("results")).cast("int").alias("records"),
    ))
    bad = decoded.where(~F.col("parsed")).select("request_id", "page_id", F.lit("bad_body").alias("reason"))
    bad.write.mode("errorifexists").parquet(quarantine or fresh_folder(spark, "undecodable"))
    return decoded


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every good page, keeping page and position."""
    return feed_records(spark, root).select(
        "page_id", "pos", "seq", record_fields("rec").cast("int").alias("fields")
    )


def flatten_paths(spark: SparkSession, root: str) -> DataFrame:
    """The 17 wanted fields of every feed record as flat text."""
    return flatten_records(feed_records(spark, root))


def check_required_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every (record, path) of the feed whose path is absent or under a null parent."""
    return required_path_violations(feed_records(spark, root))


def _is_object(v) -> F.Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def leaf_paths(records: DataFrame) -> DataFrame:
    """Every leaf path of every record: seq, path.

    Objects are expanded level by level with built-in variant functions; a
    member whose value is not an object (null and arrays included) is a leaf.
    Each level is a narrow step.  Expansion stops at the first level holding
    no object.
    """
    level = records.select(
        "seq",
        F.explode(F.map_entries(F.try_variant_get("rec", "$", "map<string,variant>"))).alias("e"),
    ).select("seq", F.col("e.key").alias("path"), F.col("e.value").alias("v"))
    leaves = []
    while True:
        obj = _is_object(F.col("v"))
        leaves.append(level.where(~obj | F.col("v").isNull()).select("seq", "path"))
        nested = level.where(obj)
        if nested.isEmpty():
            break
        level = nested.select(
            "seq", "path",
            F.explode(F.map_entries(F.try_variant_get("v", "$", "map<string,variant>"))).alias("e"),
        ).select(
            "seq", F.concat_ws(".", "path", F.col("e.key")).alias("path"), F.col("e.value").alias("v")
        )
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out


def schema_drift_keys(spark: SparkSession, root: str) -> DataFrame:
    """Leaf paths the feed delivers beyond the 17 wanted ones, with record counts."""
    # Staged once: the expansion looks at each nesting level separately.
    records = checkpointed(feed_records(spark, root).select("seq", "rec"))
    paths = leaf_paths(records)
    wanted = list(DOTTED_PATHS)
    return (
        paths.where(~F.col("path").isin(wanted))
        .groupBy("path")
        .agg(F.count_distinct("seq").alias("records"))
    )


def short_pages(spark: SparkSession, root: str) -> DataFrame:
    """Good pages that returned fewer records than their request asked for."""
    parsed = parse_pages(page_responses(feed(spark, root))).where("parsed")
    sizes = parsed.select("page_id", "request_id", F.size("results").cast("int").alias("records"))
    req = requests(spark, root).select("request_id", "page_size")
    return (
        sizes.join(req, "request_id")
        .where(F.col("records") < F.col("page_size"))
        .select("page_id", "request_id", "page_size", "records")
    )


def _usable(pages: DataFrame) -> DataFrame:
    """Responses with status 200 and a body holding a results array."""
    return successful(pages).where(results_of("body").isNotNull())


def fetch_run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run: requests, pages asked for, pages answered usably, pages failed."""
    req = requests(spark, root)
    asked = req.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("page_id").alias("pages_requested"),
    )
    answered = (
        _usable(feed(spark, root)).select("request_id").distinct()
        .join(req.select("request_id", "run_id", "page_id"), "request_id")
        .groupBy("run_id")
        .agg(F.count_distinct("page_id").alias("pages_ok"))
    )
    return (
        asked.join(answered, "run_id", "left")
        .select(
            "run_id", "requests", "pages_requested",
            F.coalesce("pages_ok", F.lit(0)).cast("long").alias("pages_ok"),
        )
        .withColumn("pages_failed", F.col("pages_requested") - F.col("pages_ok"))
    )


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Pages still lacking a usable response, with their fetch history."""
    req = requests(spark, root)
    pages = feed(spark, root)
    done = _usable(pages).select("page_id").distinct()
    history = req.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("run_id").alias("last_run_id")
    )
    last = pages.groupBy("page_id").agg(
        F.max_by("status_code", F.struct("fetched_at", "request_id")).alias("last_status")
    )
    return (
        history.join(done, "page_id", "left_anti")
        .join(last, "page_id", "left")
        .select("page_id", "attempts", "last_run_id", F.col("last_status").cast("int"))
    )


def landing_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC fetch day: responses, late arrivals (over an hour) and the worst lag."""
    pages = distinct_responses(feed(spark, root))
    lag = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (
        pages.select(utc_day("fetched_at").alias("fetch_day"), lag.alias("_lag"))
        .groupBy("fetch_day")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("_lag") > _MICROS_PER_HOUR).alias("late"),
            F.floor(F.max("_lag") / 1_000_000).cast("long").alias("max_lag_seconds"),
        )
    )


def fetch_pages_parallel(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fetch every page of the request log in parallel and land each response as received.

    The recorded responses of the feed are replayed; pages without one come back as
    404 rows and are asked for again.  With the same ``out_root``, a restart requests
    only the pages that still lack a good response.  Returns one raw row per request.
    """
    out_root = (out_root or fresh_folder(spark, "fetched-pages")).rstrip("/")
    recorded = f"{out_root}/recorded"
    if read_store(spark, recorded) is None:
        record_pages(page_responses(feed(spark, root)).where(F.col("body").isNotNull()), recorded)
    return land_pages(requests(spark, root), ReplayTransport(recorded), f"{out_root}/responses", pause=0)
