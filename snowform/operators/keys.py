"""First-seen members and dense surrogate ids.

A member of a table is a distinct tuple of its natural key.  Its place in
the id order is the smallest ``seq`` at which it occurs.  Ids run 1..N
without gaps in that order.

A global ``row_number()`` would send every member through one task, and
``monotonically_increasing_id`` is neither dense nor independent of the
partitioning.  ``dense_ids`` instead numbers members within buckets of the
order column and adds to each bucket the number of members in all earlier
buckets.  Only per-bucket counts are ever gathered, and those are summed in
two levels so that no single task sees more than a bounded number of rows:

1. bucket = order >> bucket_bits; count members per bucket;
2. group = bucket >> group_bits; total per group, running sum over groups
   (one small partition: number of groups rows);
3. running sum over the buckets of each group, plus the group's offset;
4. id = bucket offset + row_number() within the bucket.

Members are distinct per seq value, so no ties arise and the result equals
``row_number() OVER (ORDER BY order)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans 2^24 sequence numbers: 16 pages of records.
DEFAULT_BUCKET_BITS = 24
# A group spans 2^12 buckets; the number of groups is what one task sums.
DEFAULT_GROUP_BITS = 12


#: The largest id a 32-bit column holds.
MAX_ID = (1 << 31) - 1


def as_id(number: Column) -> Column:
    """A number as 32-bit id; raises where it does not fit, whatever the session's overflow rule."""
    too_large = F.raise_error(F.lit("more members than 32-bit ids can number"))
    return F.when(number <= MAX_ID, number).otherwise(too_large).cast("int")


def first_seen(
    df: DataFrame,
    key: Sequence[str],
    order_col: str = "seq",
    aggs: Sequence = (),
) -> DataFrame:
    """Distinct tuples of ``key`` with the smallest ``order_col`` as ``first_seq``.

    Null is an ordinary member (grouping treats nulls as equal).  ``min`` of a
    long keeps the aggregation a partial hash aggregation, so a hot key is
    combined map-side before the shuffle.  Exact copies of a record do not
    change the result.
    """
    return df.groupBy(*key).agg(F.min(order_col).alias("first_seq"), *aggs)


def dense_ids(
    members: DataFrame,
    id_col: str,
    order_col: str = "first_seq",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    group_bits: int = DEFAULT_GROUP_BITS,
    major: Sequence[str] = (),
) -> DataFrame:
    """Prepend ``id_col``: 1..N in ascending (``major``..., ``order_col``).

    ``order_col`` is a long, unique within each ``major`` tuple and never
    null; ``major`` columns (for example a landing day) sort before it.
    """
    major = list(major)
    b = members.withColumn("_bucket", F.shiftright(F.col(order_col), bucket_bits))
    counts = (
        b.groupBy(*major, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_group", F.shiftright("_bucket", group_bits))
    )
    group_totals = counts.groupBy(*major, "_group").agg(F.sum("_n").alias("_gn"))
    over_groups = Window.orderBy(*major, "_group").rowsBetween(Window.unboundedPreceding, 0)
    group_offsets = group_totals.select(
        *major, "_group", (F.sum("_gn").over(over_groups) - F.col("_gn")).alias("_goff")
    )
    within_group = (
        Window.partitionBy(*major, "_group").orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offsets = counts.join(group_offsets, [*major, "_group"]).select(
        *major, "_bucket",
        (F.col("_goff") + F.sum("_n").over(within_group) - F.col("_n")).alias("_off"),
    )
    in_bucket = Window.partitionBy(*major, "_bucket").orderBy(order_col)
    numbered = b.join(bucket_offsets, [*major, "_bucket"]).withColumn(
        "_number", F.col("_off") + F.row_number().over(in_bucket)
    )
    rest = [c for c in members.columns if c != id_col]
    return numbered.select(as_id(F.col("_number")).alias(id_col), *rest)


def keyed(
    df: DataFrame,
    key: Sequence[str],
    id_col: str,
    order_col: str = "seq",
    aggs: Sequence = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Members of ``key`` numbered by first appearance: id, key..., first_seq."""
    return dense_ids(first_seen(df, key, order_col, aggs), id_col, bucket_bits=bucket_bits)
