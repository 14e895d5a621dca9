"""Byte-level BPE encoding and decoding that merges each distinct word once.

A word here is a stretch of text up to the next space that stands before a
visible character.  The split pattern never matches across such a place, so a
text's ids are the ids of its words in order.

Texts are dealt to blocks of about ``BLOCK_BYTES`` by a hash.  Every block sends
its distinct words, packed, to the partitions of a shuffle by word; each
partition merges every word that reaches it once and sends the ids back to the
blocks, which put them in the place of their words.  What travels is each text
once, and each distinct word of a block once in either direction; a word that
occurs everywhere costs no more than one entry for each block.

Decoding joins the table of token bytes, which has a fixed size, to the ids.

Defined results: a null or empty text has no ids; ids decode to the text's
UTF-8 bytes; repeated rows and null ids of rows are kept as they are; only the
two named columns are read, so others may have any name.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.staging import blocks_for, give_back_memory, read_table, shuffle_partitions, staged, text_bytes, text_parts

#: How the published rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text dealt to one block.
BLOCK_BYTES = 12 << 20
#: Texts of a block whose ids are put together at a time.
TEXTS_AT_ONCE = 500
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


#: A space before a character that may be white space, or before nothing: the text is not cut there.
_UNCUT = re.compile(rb" (?:[\x00-\x20\xc2\xe1-\xe3]|$)")
_CUT = re.compile(rb" (?=[\x21-\xc1\xc3-\xe0\xe4-\xff])")


def split_words(text: bytes) -> list[bytes]:
    """Cut at every space that stands before a visible character.

    Words come without that space; the first, which has none, is marked by one
    (see ``word_text``).
    """
    words = text.split(b" ") if _UNCUT.search(text) is None else _CUT.split(text)
    words[0] = b" " + words[0]
    return words


def word_text(word: bytes) -> bytes:
    """The stretch of text that a word from ``split_words`` stands for."""
    return word[1:] if word[:1] == b" " else b" " + word


def _pack(items: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, items), np.uint32, len(items))
    return zstandard.compress(np.uint32(len(items)).tobytes() + lengths.tobytes() + b"".join(items), 1)


def _unpack(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    n = int(np.frombuffer(data, np.uint32, 1)[0])
    ends = 4 + 4 * n + np.cumsum(np.frombuffer(data, np.uint32, n, 4), dtype=np.int64)
    cuts = [4 + 4 * n, *ends.tolist()]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _words_by_part(texts: Iterable[bytes], parts: int) -> list[list[bytes]]:
    """Distinct words in the order of their bytes, dealt to the partitions of the shuffle by word."""
    dealt: list[list[bytes]] = [[] for _ in range(parts)]
    for word in sorted(set(chain.from_iterable(map(split_words, texts)))):
        dealt[xxhash.xxh32_intdigest(word) % parts].append(word)
    return dealt


def encode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``id_col`` and ``ids``, the token ids of every whole text."""
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0]
    blocks, parts = blocks_for(size, block_bytes), shuffle_partitions(spark)
    id_type = df.schema[id_col].dataType.simpleString()
    texts = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).alias("block"),
    )

    def shrink(batches):
        for batch in text_parts(batches):
            packed = [zstandard.compress(t, 1) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("block"), pa.array(packed, pa.binary())], ["id", "block", "packed"])

    packed = texts.mapInArrow(shrink, f"id {id_type}, block long, packed binary")

    def block_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dealt = _words_by_part([zstandard.decompress(t) for t in table["packed"].to_pylist()], parts)
        rows = [(part, _pack(words)) for part, words in enumerate(dealt) if words]
        del dealt
        give_back_memory()
        return pa.table({
            "part": pa.array([r[0] for r in rows], pa.int32()),
            "block": pa.array([key[0].as_py()] * len(rows), pa.int64()),
            "words": pa.array([r[1] for r in rows], pa.binary()),
        })

    def merge(batches):
        encoding, known = _encoding(ranks_path), {}
        for batch in batches:
            out = []
            for words in map(_unpack, batch.column("words").to_pylist()):
                for word in words:
                    if word not in known:
                        ids = encoding.encode_ordinary(word_text(word).decode("utf-8", "replace"))
                        known[word] = np.array(ids, np.uint32).tobytes()
                out.append(_pack([known[word] for word in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("block"), pa.array(out, pa.binary())], ["part", "block", "merged"])
        del known
        give_back_memory()

    merged = (
        packed.groupBy("block").applyInArrow(block_words, "part int, block long, words binary")
        .repartition(parts, "part").mapInArrow(merge, "part int, block long, merged binary")
    )

    def reassemble(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        rows = left["packed"].to_pylist()
        words = _words_by_part(map(zstandard.decompress, rows), parts)
        ids = {}
        for part, found in zip(right["part"].to_pylist(), right["merged"].to_pylist()):
            ids.update(zip(words[part], _unpack(found)))
            words[part] = []
        chunks = []
        for first in range(0, len(rows), TEXTS_AT_ONCE):  # so that few texts are held unpacked
            texts = map(zstandard.decompress, rows[first:first + TEXTS_AT_ONCE])
            joined = [b"".join(map(ids.__getitem__, split_words(t))) for t in texts]
            ends = np.cumsum([0, *map(len, joined)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(joined))])
            chunks.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
        del rows, words, ids, joined
        give_back_memory()
        return pa.table({"id": left["id"], "ids": pa.chunked_array(chunks, pa.list_(pa.int32()))})

    return (
        packed.groupBy("block").cogroup(merged.groupBy("block"))
        .applyInArrow(reassemble, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)
    )


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that a column of id arrays stands for; a null array has none."""
    @F.pandas_udf("binary")
    def token_bytes(column: pd.Series) -> pd.Series:
        table = _token_bytes(ranks_path)
        give_back_memory()
        return column.map(lambda row: b"" if row is None else b"".join(map(table.__getitem__, row.tolist())))

    return token_bytes(ids)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode(docs, path).withColumn("decoded", decode("ids", path))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both."""
    coded = encode_and_decode(read_table(spark, folder, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that reaches this stage, with the decoded text.

    Ids are written before they are decoded: a task then needs one Python process, not two.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = staged(encode(docs, path), "tokens")
    return coded.withColumn("decoded", decode("ids", path).cast("string"))
