"""The landed archive of nested profile records.

Each archive row is one record of a page, with the profile as nested structs.
``flatten_archive`` projects the 17 wanted fields into flat text columns and
adds ``seq``; it is a narrow step (no shuffle) and reads only the needed
nested fields from Parquet.  ``stage_archive`` also removes the copies left by
pages that landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.functions.columns import int32_or_null, record_seq
from snowform.model import FLAT_FIELDS, PATH_OF, REQUIRED_PARENTS

ARCHIVE_TABLE = "profile_records"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive table (a Parquet folder or file)."""
    return spark.read.parquet(path)


def flatten_archive(
    records: DataFrame, extra: tuple[str, ...] = (), with_null_parent: bool = False
) -> DataFrame:
    """One row per archive row: seq, page_id, pos and the 17 fields as text.

    A leaf under a null parent struct is null.  ``extra`` names further
    top-level columns to carry (``fetched_at``, ``landed_at``).
    ``street_number`` stays text here, because addresses are identified by
    the number as delivered; it is read as an integer only on output.
    """
    cols = [
        record_seq("page_id", "pos").alias("seq"),
        F.col("page_id"),
        F.col("pos"),
    ]
    cols += [F.col(c) for c in extra]
    cols += [F.col(PATH_OF[f]).cast("string").alias(f) for f in FLAT_FIELDS]
    if with_null_parent:
        cols.append(null_parent_flag().alias("null_parent"))
    return records.select(*cols)


def null_parent_flag():
    """Column that is true when a required parent object of a record is null."""
    cond = None
    for p in REQUIRED_PARENTS:
        term = F.col(p).isNull()
        cond = term if cond is None else (cond | term)
    return cond


def stage_archive(
    records: DataFrame, extra: tuple[str, ...] = (), with_null_parent: bool = False
) -> DataFrame:
    """Flatten and keep one row per seq.

    Rows equal in (page_id, pos) are identical copies of a page that landed
    twice, so distinct rows are distinct records.
    """
    return flatten_archive(records, extra, with_null_parent).distinct()


def staging_output(staged: DataFrame) -> DataFrame:
    """The typed staging table: street number as a 32-bit integer or null."""
    cols = [F.col("seq")]
    for f in FLAT_FIELDS:
        cols.append(int32_or_null(f).alias(f) if f == "street_number" else F.col(f))
    return staged.select(*cols)
