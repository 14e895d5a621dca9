"""Exact top-k inner products over a bit-sliced vector index.

Components are quantised to integers.  The index cuts the rows into blocks and
keeps each block as bitmaps, one for every binary digit of every component.  A
query's scores for a whole block are added up as bitmaps with carry-save adders,
which gives one bitmap for each binary digit of the score.  The best rows are then
selected from the most significant digit downwards; rows that tie at the end are
taken by smallest id.  Blocks hand on k rows for each query at most.

Defined results: vectors that are null or hold null or non-finite components take
no part; vectors of different lengths are not compared; of rows that share an id
one counts, that with the smallest vector; rows without id take no part; a component
or a score that does not fit a long is an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.llm.staging import blocks_for, read_table, staged

#: Rows of a block of the index, and queries answered together.
BLOCK_ROWS = 8192
CHUNK_QUERIES = 256
_BOUND = float(1 << 62)


def quantised(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that takes no part."""
    good = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    too_large = F.raise_error(F.lit("a vector component is too large to be quantised"))
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    digits = F.transform(scaled, lambda x: F.when(F.abs(x) < _BOUND, F.floor(x)).otherwise(too_large).cast("long"))
    return F.when(good, digits)


def slices(rows: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest component, and packed bitmaps [component, digit, row] of what exceeds it."""
    low = int(rows.min()) if rows.size else 0
    above = (rows - low).astype(np.uint64)
    digits = int(above.max()).bit_length() if rows.size else 0
    bits = (above.T[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    width = -(-len(rows) // 64) * 64
    bits = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, width - len(rows))))
    return low, np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def _signed_digits(value: int) -> list[tuple[int, int]]:
    """Powers of two and signs that add up to ``value``, with few terms."""
    out, power = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            out.append((power, sign))
            value -= sign
        value >>= 1
        power += 1
    return out


def score_slices(query: np.ndarray, low: int, bitmaps: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """Scores of all rows as a constant and one bitmap for each binary digit of the rest."""
    constant, columns = low * int(query.sum()), {}
    for component, value in enumerate(query.tolist()):
        for power, sign in _signed_digits(value):
            for digit, bitmap in enumerate(bitmaps[component]):
                # subtracting a bit is adding its complement, less one
                columns.setdefault(power + digit, []).append(bitmap if sign > 0 else ~bitmap)
                constant -= (1 << power + digit) * (sign < 0)
    out, level = [], 0
    while columns:
        column = np.array(columns.pop(level, []), np.uint64).reshape(-1, bitmaps.shape[2])
        carried = []
        while len(column) > 2:
            n = len(column) // 3
            a, b, c = column[:n], column[n:2 * n], column[2 * n:3 * n]
            either = a ^ b
            carried.append(a & b | either & c)
            column = np.concatenate([either ^ c, column[3 * n:]])
        if len(column) == 2:
            carried.append(column[:1] & column[1:])
            column = column[:1] ^ column[1:]
        out.append(column[0] if len(column) else np.zeros(bitmaps.shape[2], np.uint64))
        if carried:
            columns.setdefault(level + 1, []).extend(np.concatenate(carried))
        level += 1
    return constant, out


def best_rows(digits: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` allowed rows of highest score, ties to the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    for digit in reversed(digits):
        high = open_ & digit
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~digit
            if n == k:
                break
    def places(b):
        return np.flatnonzero(np.unpackbits(b.view(np.uint8), bitorder="little"))

    certain = places(sure)
    return np.concatenate([certain, places(open_)[:max(0, k - len(certain))]]).astype(np.int64)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every row of ``queries`` its ``k`` best rows of ``rows``, itself excepted.

    Both have ``id`` (long) and ``digits`` (array of long).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by id.
    """
    def one_each(df):
        return df.where("id is not null and digits is not null").groupBy("id").agg(F.min("digits").alias("digits"))

    rows, queries = staged(one_each(rows), "vectors"), staged(one_each(queries), "queries")
    blocks, chunks = blocks_for(rows.count(), block_rows), blocks_for(queries.count(), CHUNK_QUERIES)

    def pack(table: pa.Table):
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        return ids[order], np.array(table["digits"].to_pylist(), np.int64).reshape(len(ids), -1)[order]

    def index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, values = pack(table)
        low, bitmaps = slices(values)
        return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                         "ids": [ids.tobytes()], "low": [low], "bitmaps": [bitmaps.tobytes()]})

    def bundle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, values = pack(table)
        return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "query_ids": [ids.tobytes()], "queries": [values.tobytes()]})

    def dealt(df, n):
        return df.withColumns({"size": F.size("digits"), "part": F.pmod(F.xxhash64("id"), F.lit(n))}).groupBy("size", "part")

    indexed = dealt(rows, blocks).applyInArrow(index, "size int, block long, ids binary, low long, bitmaps binary")
    bundles = (
        dealt(queries, chunks).applyInArrow(bundle, "size int, query_ids binary, queries binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )

    def answer(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), row["size"])
                words = -(-len(ids) // 64)
                bitmaps = np.frombuffer(row["bitmaps"], np.uint64)
                bitmaps = bitmaps.reshape(row["size"], -1, words) if row["size"] else np.zeros((0, 0, words), np.uint64)
                everyone = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, words * 64 - len(ids))), bitorder="little").view(np.uint64)
                out = []
                for query_id, query in zip(query_ids.tolist(), queries):
                    allowed = everyone.copy()
                    own = int(np.searchsorted(ids, query_id))
                    if own < len(ids) and ids[own] == query_id:
                        allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                    constant, digits = score_slices(query, row["low"], bitmaps)
                    for at in best_rows(digits, allowed, k).tolist():
                        score = constant + sum(int(d[at // 64] >> np.uint64(at % 64) & np.uint64(1)) << n for n, d in enumerate(digits))
                        if not -1 << 63 <= score < 1 << 63:
                            raise OverflowError("a score does not fit a long")
                        out.append((query_id, int(ids[at]), score))
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    # every block meets all queries, which Spark's size estimate does not count: sent to every task whole, they would
    # not fit the driver's memory
    found = bundles.join(indexed.hint("merge"), ["size", "block"]).mapInArrow(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), quantised("embedding").alias("digits"))
    return top_k(rows.where("id % 50 = 0"), rows)
