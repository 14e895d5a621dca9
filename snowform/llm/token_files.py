"""Token ids in binary files of independent, checksummed zstandard frames.

A file holds, in this order:

* frames of whole documents' ids, little-endian unsigned 32-bit, about ``FRAME_IDS``
  in each, every frame with its own checksum;
* a skippable frame with the document index, an Arrow table of ``id``, ``n_tokens``
  and ``frame``;
* a skippable frame with the seek table: compressed and decompressed size and a
  checksum of every frame, in the layout of the seekable zstandard format.

A reader takes the seek table and the index from the end of the file and then
decompresses only the frames of the documents it is asked for.  Documents stand in
ascending order of id, nulls first, within and across files.

The tokenizer drops white space, so only the distinct words of some
``ENCODED_BYTES`` of text are encoded, and their ids put in the place of every word.
Each Python process remembers about ``KNOWN_WORDS`` words for the texts that follow.

Defined results: a null or empty text holds the end id alone; rows that share an id
are ordered by text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.shared_files import existing_file, new_file
from snowform.llm.staging import read_table, shuffle_partitions, staged, text_bytes
from snowform.session import fresh_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FRAME_IDS = 1 << 16
KNOWN_WORDS = 1_200_000
#: Text encoded in one go; a longer text is encoded alone.
ENCODED_BYTES = 16 << 20
_INDEX_MAGIC, _SEEK_MAGIC, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


#: A word with punctuation behind it; the dotted capital I gains a mark in lower case.
_LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:;=?@\[-`{-~]+)")


class WordEncoder:
    """Ids of whole texts, as bytes, from the ids of their distinct words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode_letters(self, words: list[str]) -> None:
        """Encode words of letters in one go; each has one token that ends a word, its last."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):  # the tokenizer takes a character for something else than a letter
            return self._encode_each(words)
        data = ids.tobytes()
        self.known.update((word, data[a:b]) for word, a, b in zip(words, [0, *ends], ends))

    def _encode_each(self, words: list[str]) -> None:
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words, those of letters with marks behind them in two parts."""
        parts = [_parts(w) for w in words]
        new = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in self.known]
        letters = [p for p in new if p.isalpha() and "\u0130" not in p]
        for at in range(0, len(letters), 10_000):
            self._encode_letters(letters[at:at + 10_000])
        self._encode_each([p for p in new if p not in self.known])
        for word, both in zip(words, parts):
            self.known[word] = b"".join([self.known[p] for p in both])

    def __call__(self, texts: list[str]) -> list[bytes]:
        spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def _parts(word: str) -> tuple[str, ...]:
    """Stretches that the tokenizer encodes apart from each other; it knows lower case only."""
    if word.isalpha():
        return (word.lower() if word.isascii() else word,)
    cut = _LETTERS_AND_MARKS.fullmatch(word)
    if cut is None or "\u0130" in word:
        return (word,)
    letters, marks = cut.groups()
    return letters.lower() if letters.isascii() else letters, marks


def _by_size(texts: list[bytes]) -> Iterator[slice]:
    """Stretches of ``texts`` that are encoded together."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > ENCODED_BYTES:
            yield slice(start, at)
            start, size = at, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_frames(out, documents: Iterator[tuple[object, bytes]], id_type: pa.DataType) -> tuple[int, int]:
    """Write one file; return its number of documents and of ids."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames, index, held, size = [], [], [], 0

    def close():
        data = b"".join(held)
        frame = compressor.compress(data)
        out.write(frame)
        frames.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        held.clear()

    for doc_id, ids in documents:
        held.append(ids)
        size += len(ids)
        index.append((doc_id, len(ids) // 4, len(frames)))
        if size >= 4 * FRAME_IDS:
            close()
            size = 0
    if held:
        close()
    columns = list(zip(*index)) or [(), (), ()]
    table = pa.table({"id": pa.array(columns[0], id_type), "n_tokens": pa.array(columns[1], pa.int64()), "frame": pa.array(columns[2], pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    packed = zstandard.compress(sink.getvalue().to_pybytes(), 1)
    out.write(struct.pack("<II", _INDEX_MAGIC, len(packed)) + packed)
    frames.append((8 + len(packed), 0, 0))
    entries = b"".join(struct.pack("<III", *f) for f in frames)
    out.write(struct.pack("<II", _SEEK_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0x80, _SEEKABLE))
    return len(index), sum(columns[1])


def read_frames(file, wanted: set | None = None) -> Iterator[tuple[object, int, bytes]]:
    """Documents of a file as (id, ids before it in the file, its ids); all, or those in ``wanted``."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a file of token frames")
    file.seek(end - 9 - 12 * count)
    sizes = list(struct.iter_unpack("<III", file.read(12 * count)))
    starts = [0, *accumulate(s[0] for s in sizes)]
    file.seek(starts[-2] + 8)
    index = pa.ipc.open_stream(zstandard.decompress(file.read(sizes[-1][0] - 8))).read_all()
    current, data, at, before = -1, b"", 0, 0
    for doc_id, n, frame in zip(*(index[c].to_pylist() for c in ("id", "n_tokens", "frame"))):
        if frame != current:
            current, data, at = frame, None, 0
        if wanted is None or doc_id in wanted:
            if data is None:
                file.seek(starts[frame])
                data = zstandard.decompress(file.read(sizes[frame][0]))
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != sizes[frame][2]:
                    raise ValueError(f"frame {frame} is damaged")
            yield doc_id, before, data[at:at + 4 * n]
        at += 4 * n
        before += n


def write_token_files(df: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the files; return the manifest: ``part``, ``file``, ``documents``, ``ids``."""
    ending = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encode = _encoder(tokenizer_path)
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}.ids.zst"

        def documents():
            batch = first
            while batch is not None:
                ids, texts = batch.column("id").to_pylist(), text_bytes(batch.column("text"))
                for part in _by_size(texts):
                    for doc_id, coded in zip(ids[part], encode([t.decode("utf-8", "replace") for t in texts[part]])):
                        yield doc_id, coded + ending
                batch = next(batches, None)

        with new_file(folder, name) as out:
            n, ids = write_frames(out, documents(), first.schema.field("id").type)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([name]), pa.array([n], pa.int64()), pa.array([ids], pa.int64())],
            ["part", "file", "documents", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(df.sparkSession), "id").sortWithinPartitions("id", "text")
    return staged(ordered.mapInArrow(write, "part long, file string, documents long, ids long").where("documents > 0"), "manifest")


def read_token_files(manifest: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """All documents of the files: ``id``, ``start`` (ids of all documents before it) and ``ids`` as bytes."""
    spark = manifest.sparkSession
    files = manifest.orderBy("part").collect()  # one row for each file
    bases = [0, *accumulate(f["ids"] for f in files)]
    table = spark.createDataFrame([(f["file"], b) for f, b in zip(files, bases)], "file string, base long")

    def read(batches):
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                with existing_file(folder, name) as file:
                    rows = []
                    for row in read_frames(file):
                        rows.append(row)
                        if len(rows) == 1000:
                            yield _documents(rows, base, batch_type)
                            rows = []
                    yield _documents(rows, base, batch_type)

    batch_type = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return table.repartition(max(1, len(files)), "file").mapInArrow(read, f"id {id_type}, start long, ids binary")


def _documents(rows: list, base: int, id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], id_type), pa.array([base + s for s in columns[1]], pa.int64()), pa.array(columns[2], pa.binary())],
        ["id", "start", "ids"])


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back, and give each document's place and checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    out = fresh_folder(spark, "token-files")
    manifest = write_token_files(read_table(spark, folder, "documents"), out, path)
    return read_token_files(manifest, out).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
