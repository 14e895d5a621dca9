"""Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record's order is carried as seq = page_id * 2^20 + pos.
SEQ_POS_BITS = 20
MAX_RECORDS_PER_PAGE = 1 << SEQ_POS_BITS

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_seq(page_id: str | Column, pos: str | Column) -> Column:
    """Order of a record across pages: page first, then position in the page.

    Fails the query for a page holding more than 2^20 records, which would
    make sequence numbers of neighbouring pages overlap.
    """
    pos = _col(pos)
    checked = F.when(
        pos < MAX_RECORDS_PER_PAGE, pos
    ).otherwise(F.raise_error(F.lit("page holds more than 2^20 records")))
    return F.shiftleft(_col(page_id).cast("long"), SEQ_POS_BITS) + checked.cast("long")


def cut_date(c: str | Column) -> Column:
    """First ten characters of a timestamp text read as ``yyyy-MM-dd``.

    No time-zone conversion happens, so ``1990-12-31T23:30:00-05:00`` stays on
    1990-12-31.  Null, empty or invalid text (February 30th, MM/DD/YYYY)
    gives null.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def int32_or_null(c: str | Column) -> Column:
    """Text read as a 32-bit integer; null when it is not one (``12A``, 2^31)."""
    return _col(c).try_cast("int")


def empty_to_null(c: str | Column) -> Column:
    """Empty text becomes null, as a bulk loader reads an empty CSV field."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def text_too_long(c: str | Column, limit: int) -> Column:
    """True when text, without trailing spaces, exceeds ``limit`` characters."""
    return F.length(F.rtrim(_col(c))) > F.lit(limit)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
