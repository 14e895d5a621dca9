"""Find passages that a document with a smaller id holds already, and cut them out.

A passage is a run of at least ``length`` consecutive words.  The search seeds and
extends:

* **Seed.** Of the short word runs (anchors) within every window of ``length`` words, the
  one with the smallest hash is kept.  Equal windows keep equal anchors, and a text keeps
  about one anchor for five words.  Documents are joined on these anchors.
* **Extend.** An anchor travels with hashes of the windows that keep it, which reach
  ``REACH`` words to either side.  Where anchors meet, they tell how far the match goes.
* **Keep.** Matching windows are merged into maximal passages.

No pairs are formed: occurrences are sorted, and each is compared with the earliest equal
one.  A passage that very many documents share is settled within each task's own texts
first, so one occurrence for each stretch of text is sent on.  A short phrase that is
common in otherwise different texts is dealt again by its windows.

Defined results: words are runs of anything but ASCII white space, compared as they are; a
null or empty text has none.  Rows that share an id take nothing from each other; rows
without id come after all others.  Repeats within one document stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.llm.staging import WordHashes, read_table, shuffle_partitions, staged, text_bytes, text_slices

#: Words that a window can reach beyond its anchor.
REACH = 8
#: Text of which one task settles common passages by itself.
SLICE_BYTES = 6 << 20
#: Bytes of a window's hash that travel; windows are only compared under equal 64-bit anchors.
HASH_BYTES = 6
LAST_ID = (1 << 63) - 1

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_word_hashes = WordHashes()

# ``place`` packs 23 bits that tell texts of one id apart, and a position in words
_PLACE_BITS = 40
_SEEDS = "anchor long, id long, place long, windows binary, settled int"
_FOUND = "id long, place long, windows int, anchor long, window long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _ODD
    return x ^ (x >> _U(29))


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    out = np.zeros(max(0, len(words) - width + 1), _U)
    for k in range(width):
        out = out * _ODD + words[k:k + len(out)]
    return _mix(out)


def windows_of(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows of texts whose word hashes lie one after the other, each text up to its ``ends``.

    Returns, for each window, its text, its first word's position there, its hash, and the
    place and hash of the anchor it keeps.
    """
    window, anchor = _runs(words, length), _runs(words, length - REACH)
    least, offset = anchor[:len(window)].copy(), np.zeros(len(window), np.int64)
    for k in range(1, REACH + 1):
        other = anchor[k:k + len(window)]
        smaller = other < least
        least[smaller], offset[smaller] = other[smaller], k
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    start = np.flatnonzero(text[:len(window)] == text[length - 1:]) if len(window) else np.empty(0, np.int64)
    text = text[start]
    return text, start - (ends - sizes)[text], window[start] & _U((1 << 8 * HASH_BYTES) - 1), start + offset[start], least[start]


def seen_before(ids: np.ndarray, anchor: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same window; windows of equal anchors must stand in the order of their ids."""
    order = np.argsort(_mix(window) ^ anchor, kind="stable")
    anchor, window = anchor[order], window[order]
    new = np.ones(len(order), bool)
    new[1:] = (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])
    found = np.empty(len(order), bool)
    found[order] = ids[order] > ids[order[new]][np.cumsum(new) - 1]
    return found


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places, and lengths, of runs in which every column stays the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _stretches(found: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge found windows that follow each other: the first one of each stretch, and how many there are."""
    at = np.flatnonzero(found)
    first, count = _groups(owner[at], start[at] - np.arange(len(at)))
    return at[first], count


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    n = len(columns[0])
    arrays = []
    for column, (_, kind) in zip(columns, fields):
        if isinstance(column, np.ndarray):
            column = pa.array(column.view(np.int64) if column.dtype == _U else column).cast(kinds[kind])
        arrays.append(pa.nulls(n, kinds[kind]) if column is None else column)
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _seed_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids = part.column("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                ids, tags = ids[order], part.column("tag").to_numpy()[order] << _PLACE_BITS
                words, ends = _word_hashes.of_texts(text_bytes(part.column("text").take(pa.array(order))))
                text, start, window, at, anchor = windows_of(words, ends, length)
                found = seen_before(ids[text], anchor, window)
                # what is settled passes through the shuffle, dealt evenly
                row, count = _stretches(found, text, start)
                known = ids[text[row]], tags[text[row]] | start[row]
                yield _batch(_SEEDS, _mix(known[0].astype(_U) + known[1].astype(_U)), *known, None, count)
                ask = np.flatnonzero(~found)
                first, count = _groups(at[ask], start[ask] - np.arange(len(ask)))
                row = ask[first]
                data = window[ask].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                sizes = np.append(0, np.cumsum(count * HASH_BYTES)).astype(np.int32)
                hashes = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(sizes), pa.py_buffer(data)])
                yield _batch(_SEEDS, anchor[row], ids[text[row]], tags[text[row]] | start[row], hashes, None)
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare anchors, which come sorted by hash and id, and pass on what was settled before."""
    for batch in batches:
        known = batch.filter(pc.is_valid(batch.column("settled")))
        yield _batch(_FOUND, known.column("id"), known.column("place"), known.column("settled"), None, None)
        batch = batch.filter(pc.is_null(batch.column("settled")))
        if not batch.num_rows:
            continue
        count = pc.binary_length(batch.column("windows")).to_numpy() // HASH_BYTES
        row = np.repeat(np.arange(len(count)), count)
        data = np.zeros((len(row), 8), np.uint8)
        data[:, :HASH_BYTES] = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        window = data.view(_U)[:, 0]
        anchor, ids, place = (batch.column(k).to_numpy()[row] for k in range(3))
        place = place + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        found = seen_before(ids, anchor.view(_U), window)
        at, stretch = _stretches(found, row, place)
        yield _batch(_FOUND, ids[at], place[at], stretch, None, None)
        # the first and last anchor may go on in other batches: what is open there is dealt again, by window
        at = np.flatnonzero(~found & ((anchor == anchor[0]) | (anchor == anchor[-1])))
        yield _batch(_FOUND, ids[at], place[at], np.ones(len(at), np.int64), anchor[at], window[at])


def _keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows told apart by id and a part of their text's hash."""
    return df.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.xxhash64(text_col).bitwiseAND(0x7FFFFF), F.lit(0)).alias("tag"), F.col(text_col).alias("text"))


def repeated_windows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Stretches of windows that a smaller id holds too: ``id``, ``tag`` of the text, ``start``, ``windows``.

    ``windows`` windows of ``length`` words begin at word ``start`` and the words after it.
    """
    if length <= REACH:
        raise ValueError(f"passages must be longer than {REACH} words")
    texts = _keyed(df, id_col, text_col).select("id", "tag", "text")
    met = staged(
        texts.mapInArrow(_seed_rows(length), _SEEDS)
        .repartition(shuffle_partitions(df.sparkSession), "anchor").sortWithinPartitions("anchor", "id")
        .mapInArrow(_extend, _FOUND), "matches")
    least = F.min("id").over(Window.partitionBy("anchor", "window"))
    late = met.where("anchor is not null").withColumn("least", least).where("id > least")
    return met.where("anchor is null").unionByName(late.drop("least")).select(
        "id", F.shiftright("place", _PLACE_BITS).alias("tag"),
        F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int").alias("start"), "windows")


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Cut repeated passages: ``id_col``, ``n_words``, ``n_removed`` and the words ``kept``, joined by spaces."""
    found = staged(
        repeated_windows(df, id_col, text_col, length)
        .groupBy("id", "tag").agg(F.collect_list("start").alias("start"), F.collect_list("windows").alias("windows")),
        "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, windows in zip(
                    text_bytes(batch.column("text")), batch.column("start").to_pylist(), batch.column("windows").to_pylist()):
                words = text.split()
                counts.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.add(starts, windows) + length - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept"])

    kind = df.schema[id_col].dataType.simpleString()
    return (
        _keyed(df, id_col, text_col).join(found, ["id", "tag"], "left").select("doc", "text", "start", "windows")
        .mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")
    )


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 13 words or more that earlier ones hold."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
