"""Approximate distinct counts with HyperLogLog++ sketches.

Sketches merge map-side, so a hot group costs no more than any other and the
shuffle carries one small sketch per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def member_token(cols: Sequence[str]) -> Column:
    """A non-null value equal for equal tuples, null included.

    ``approx_count_distinct`` skips nulls, and a struct's hash skips null
    fields; pairing each field with its null flag keeps the null member and
    keeps (null, x) apart from (x, null).
    """
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(*parts)


def approx_members(cols: Sequence[str], rsd: float = 0.01) -> Column:
    """Estimated number of distinct tuples of ``cols`` (relative std. error ``rsd``)."""
    return F.approx_count_distinct(member_token(cols), rsd).cast("double")
