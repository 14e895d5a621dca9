"""Null-safe lookups of surrogate ids.

Null is a member of every dimension, so lookups compare with ``<=>``
(``eqNullSafe``); plain equality would silently drop records with a null
value.  Spark still plans ``<=>`` conjunctions as hash or sort-merge equi-joins.

No broadcast is forced: adaptive query execution converts a join to a
broadcast join only after measuring the small side at run time, and splits
skewed partitions of a sort-merge join when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
    how: str = "inner",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Join on pairwise ``<=>`` of the key columns.

    Returns every left column plus ``keep`` columns of the right side (all
    non-key right columns by default).  The right key columns are dropped.
    """
    right_on = list(right_on or left_on)
    left_on = list(left_on)
    if len(left_on) != len(right_on):
        raise ValueError("key lists differ in length")
    keep = [c for c in right.columns if c not in right_on] if keep is None else list(keep)
    r = right.select(
        *[F.col(c).alias(f"_rk{i}") for i, c in enumerate(right_on)],
        *[F.col(c) for c in keep],
    )
    cond = None
    for i, c in enumerate(left_on):
        term = left[c].eqNullSafe(r[f"_rk{i}"])
        cond = term if cond is None else (cond & term)
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_rk{i}" for i in range(len(right_on))])


def lookup_id(
    df: DataFrame,
    dim: DataFrame,
    key: Sequence[str],
    id_col: str,
    dim_key: Sequence[str] | None = None,
) -> DataFrame:
    """Attach ``id_col`` of the dimension member whose key equals ``key``."""
    return null_safe_join(df, dim, key, dim_key or key, keep=[id_col])
