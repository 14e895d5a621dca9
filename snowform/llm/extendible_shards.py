"""Shards under a byte limit by extendible hashing, written as one folder for each.

A directory maps the leading bits of a row's hash to shards.  It starts with no
bits; every bucket that holds more than the limit is split on its next bit, and only
those are.  Sums are taken per hash prefix, combined before they are shuffled, so the
directory is built from one row for each prefix and never from the rows themselves.
The rows are then shuffled once, by the bits that all shards have, so each shard lies
in one task and becomes one file.

Defined results: a single row beyond the limit gets a shard of its own; rows with equal
id and text cannot be told apart and share a shard, whatever its size; a null or empty
text counts no bytes; rows with a null id are dealt like any others; an empty table has
no shards.  All columns are written; one named ``_shard`` is written as ``_shard_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from snowform.llm.staging import read_table, staged
from snowform.session import fresh_folder

SHARD_BYTES = 8 << 20
#: Bits by which oversized buckets are looked at in one pass over the rows.
BITS_AT_ONCE = 8
HASH_BITS = 60


def _size(text_col: str) -> F.Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def _hash_bits(id_col: str, text_col: str) -> F.Column:
    """A row's hash as text of zeros and ones, whose prefixes name shards."""
    return F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)), HASH_BITS, "0")


def _directory(rows: DataFrame, limit: int) -> DataFrame:
    """``shard``, ``shard_rows`` and ``shard_bytes`` of all shards, from the ``hash`` and ``bytes`` of rows."""
    directory, depth, waiting = None, 0, rows
    sums = [F.sum("rows").alias("shard_rows"), F.sum("bytes").alias("shard_bytes")]
    while True:
        # one pass counts the next bits of all oversized buckets; splitting then works on these counts
        following = min(depth + BITS_AT_ONCE, HASH_BITS)
        cells = staged(waiting.groupBy(F.substring("hash", 1, following).alias("cell")).agg(
            F.count("*").alias("rows"), F.sum("bytes").alias("bytes")), "cells")
        for bits in range(depth, following):
            buckets = cells.groupBy(F.substring("cell", 1, bits).alias("shard")).agg(*sums)
            fits = staged(buckets.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)), "directory")
            directory = fits if directory is None else directory.unionByName(fits)
            cells = cells.join(fits.select("shard"), F.substring("cell", 1, bits) == F.col("shard"), "left_anti")
            if cells.isEmpty():
                return staged(directory, "directory")
        if following == HASH_BITS:
            return staged(directory.unionByName(cells.groupBy(F.col("cell").alias("shard")).agg(*sums)), "directory")
        depth = following
        waiting = rows.join(cells.select("cell"), F.substring("hash", 1, depth) == F.col("cell"), "left_semi")


def write_shards(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Write all rows under ``folder``; return the manifest: ``shard`` (its hash prefix), ``shard_rows``, ``shard_bytes``."""
    narrow = staged(df.select(_hash_bits(id_col, text_col).alias("hash"), _size(text_col).alias("bytes")), "sizes")
    directory = _directory(narrow, limit)
    shared = directory.agg(F.min(F.length("shard"))).first()[0] or 0
    # packed, so that no column of the documents can clash with those of the directory
    columns = [F.col(c).alias("_shard_" if c == "_shard" else c) for c in df.columns]
    packed = df.select(F.struct(*columns).alias("row"), _hash_bits(id_col, text_col).alias("hash"))
    packed = packed.withColumn("cell", F.substring("hash", 1, shared)).repartition("cell")
    shards = directory.select("shard", F.substring("shard", 1, shared).alias("cell"))
    dealt = packed.join(shards, (packed["cell"] == shards["cell"]) & packed["hash"].startswith(shards["shard"]))
    # a letter before the bits keeps the empty prefix, that of a single shard, a valid folder name
    dealt.select("row.*", F.concat(F.lit("s"), "shard").alias("_shard")).write.partitionBy("_shard").parquet(folder)
    return directory


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows written, with ``_shard``; ``schema`` is that of the table before."""
    renamed = StructType([f if f.name != "_shard" else type(f)("_shard_", f.dataType, f.nullable) for f in schema.fields])
    rows = spark.read.schema(renamed.add("_shard", StringType())).parquet(folder)
    return rows.withColumn("_shard", F.substring("_shard", 2, HASH_BITS))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most ``SHARD_BYTES`` of text, then list what the files hold.

    ``shard_rows`` and ``shard_bytes`` are counted in the files and must agree with the manifest.
    """
    out, docs = fresh_folder(spark, "shards"), read_table(spark, folder, "documents")
    manifest = write_shards(docs, out)
    found = staged(read_shards(spark, out, docs.schema).select("doc_id", _size("text").alias("bytes"), F.col("_shard").alias("shard")), "found")
    counted = found.groupBy("shard").agg(F.count("*").alias("shard_rows"), F.sum("bytes").alias("shard_bytes"))
    if not counted.exceptAll(manifest.select(counted.columns)).isEmpty() or counted.count() != manifest.count():
        raise RuntimeError(f"the shards under {out} do not hold what their manifest says")
    return found.join(counted, "shard").select("doc_id", "bytes", "shard", "shard_rows", "shard_bytes")
