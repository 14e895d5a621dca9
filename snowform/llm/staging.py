"""Helpers shared by the operators: written intermediate tables and text bytes."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.session import fresh_folder

#: Words whose hashes a Python process remembers, some 35 MB.
KNOWN_WORDS = 200_000
#: Has Spark delete the shuffle files of a query as soon as it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Limits what Spark and a Python process hand each other at a time, which both hold in memory.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bits of the filter that keeps rows without a match from being shuffled, 4 MB for tables of any size.
FILTER_BITS = 1 << 25


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read stable rows, and a lost executor costs no recomputation
    of what stands before.  Nothing needs the shuffle files of the write once the
    table stands, so they go at once instead of filling the executors' disks.  Rows
    pass through Python in batches of a few MB, however long their texts are.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    settings = {CLEAN_SHUFFLES: "true", BATCH_BYTES: str(4 << 20)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def with_possible(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``possible``, which is true where ``key`` is among the keys of ``keys``, and false for most other rows.

    Both tables have a column ``key`` of one type.  Rows stay where they are: they meet
    a filter with one bit for each of ``FILTER_BITS`` hashes of a key.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    bits = (
        keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bitmap_bit_position(place) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    possible = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0, F.lit(False))
    return (
        rows.withColumn("place", place).withColumn("bucket", F.bitmap_bucket_number("place"))
        .join(F.broadcast(bits), "bucket", "left").select(*rows.columns, possible.alias("possible"))
    )


def without_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in the only column of ``keys``, with all their columns.

    Only rows that may have to go are shuffled, so the texts of the others do not travel.
    """
    keys = keys.toDF("key")
    named = with_possible(rows.select(F.struct("*").alias("row"), key.cast(keys.schema["key"].dataType).alias("key")), keys)
    looked_up = named.where("possible").join(keys, "key", "left_anti")
    return named.where("not possible").select("row.*").unionByName(looked_up.select("row.*"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks_for(total_bytes: int | None, block_bytes: int) -> int:
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of every text, null as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold ``most_bytes`` at most, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first = total = 0
    for k, size in enumerate(sizes.tolist()):
        if k > first and total + size > most_bytes:
            yield batch.slice(first, k - first)
            first, total = k, 0
        total += size
    yield batch.slice(first)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the ``KNOWN_WORDS`` latest ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of_texts(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts, one text after the other, and where each text ends."""
        parts, ends = [], [0]
        for text in texts:
            words = text.split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
            ends.append(ends[-1] + len(words))
        return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(ends[1:], np.int64)


def give_back_memory() -> None:
    """Hand the memory of freed texts back to the system, as a Python process serves later stages too."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_parts(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches of a task, cut so that few texts are held at a time, and their memory given back in between."""
    for batch in batches:
        for part in text_slices(batch, column, most_bytes):
            # a copy, as a slice keeps all of its batch
            yield part.take(pa.array(np.arange(part.num_rows)))
        del batch, part
        give_back_memory()
