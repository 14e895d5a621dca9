"""The raw response feed: one row per recorded HTTP response.

Bodies are parsed once into Spark's VARIANT type.  Unlike a fixed JSON
schema, a variant tells a missing key from a JSON null, which is what the
required-path check needs, and it lets records of any shape be explored
(schema drift) without a Python parser.  Leaves are read as text: JSON
strings unchanged, JSON integers as their decimal text.

Reading rules:

* copies of a delivery are identical rows; one row per ``request_id`` counts;
* a page's response is its status-200 row with the smallest ``request_id``;
* a page is bad unless that body is a JSON object whose ``results`` is an
  array; records are its elements, ``pos`` from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.functions.columns import record_seq
from snowform.model import DOTTED_PATHS, FLAT_FIELDS, PATH_OF

FEED_TABLE = "profile_pages"
REQUEST_TABLE = "page_requests"
OK_STATUS = 200


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return pages.dropDuplicates(["request_id"])


def successful(pages: DataFrame) -> DataFrame:
    """Rows whose status is exactly 200; null and other statuses are dropped."""
    return pages.where(F.col("status_code") == OK_STATUS)


def page_responses(pages: DataFrame) -> DataFrame:
    """Per page, the status-200 response with the smallest request_id.

    ``min_by`` keeps one body per page and partition during the partial
    aggregation, so repeated deliveries are combined before the shuffle.
    """
    return (
        successful(pages)
        .groupBy("page_id")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min_by("body", "request_id").alias("body"),
            F.min_by("fetched_at", "request_id").alias("fetched_at"),
        )
    )


def results_of(body: str | Column) -> Column:
    """The ``results`` array of a body as ARRAY<VARIANT>; null for a bad body."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add ``results`` (array of record variants) and ``parsed``."""
    return responses.withColumn("results", results_of("body")).withColumn(
        "parsed", F.col("results").isNotNull()
    )


def explode_pages(parsed: DataFrame) -> DataFrame:
    """One row per record of every good page: page_id, pos, seq, rec.

    Pages without results give a row without position, dropped afterwards; a
    filter on ``parsed`` before the generator would parse every body again.
    """
    return (
        parsed.select("page_id", F.posexplode_outer("results").alias("pos", "rec"))
        .where("pos is not null")
        .withColumn("seq", record_seq("page_id", "pos"))
    )


def leaf_text(rec: str | Column, dotted: str) -> Column:
    """A record leaf as text; null when it is null, absent or under a null parent."""
    rec = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(rec, f"$.{dotted}", "string")


def path_present(rec: str | Column, dotted: str) -> Column:
    """True when every object on the path exists and is not null.

    A null leaf counts as present; an absent key, or a null or absent parent,
    does not.
    """
    rec = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(rec, f"$.{dotted}", "variant").isNotNull()


def flatten_records(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The 17 wanted leaves of every record as flat text columns."""
    return records.select(
        *keep, *[leaf_text("rec", PATH_OF[f]).alias(f) for f in FLAT_FIELDS]
    )


def any_path_missing(rec: str = "rec") -> Column:
    """True when any wanted path is absent from a record or under a null parent."""
    cond = None
    for p in DOTTED_PATHS:
        term = ~path_present(rec, p)
        cond = term if cond is None else (cond | term)
    return cond


def required_path_violations(records: DataFrame) -> DataFrame:
    """One row per (page_id, pos, path) whose path is absent or under a null parent.

    Each record is expanded into its 17 (path, present) pairs by a generator
    and only absent ones are kept; every step stays in generated code.
    """
    pairs = F.array(*[
        F.struct(F.lit(p).alias("path"), path_present("rec", p).alias("present"))
        for p in DOTTED_PATHS
    ])
    return (
        records.select("page_id", "pos", F.explode(pairs).alias("_p"))
        .where(~F.col("_p.present"))
        .select("page_id", "pos", F.col("_p.path").alias("path"))
    )


def record_fields(rec: str = "rec") -> Column:
    """Number of members of a record object; null if the element is not an object."""
    as_map = F.try_variant_get(F.col(rec), "$", "map<string,variant>")
    return F.when(as_map.isNotNull(), F.size(as_map))
