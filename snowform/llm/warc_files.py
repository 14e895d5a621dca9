"""Deterministic, deduplicated WARC archives of web pages.

Pages are range-sorted by id and written by one task for each range, which rolls to a
new file once the compressed size passes a limit.  All headers are made anew from the
page: ids, digests, lengths and a date that the caller gives, so the same page always
gives the same record.  Of records with equal payloads that with the smallest id holds
the payload; the others are ``revisit`` records that name it and keep its HTTP header,
and with it the payload's length.  Files appear under their names only when whole, and
readers take those that the manifest lists.

Defined results: a null payload counts as empty; payloads under ``MIN_REVISIT`` bytes
are always stored; rows that share the smallest id of a payload all hold it; rows with
a null id are sorted first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.shared_files import existing_file, new_file
from snowform.llm.staging import read_table, shuffle_partitions, staged
from snowform.session import fresh_folder

FILE_BYTES = 64 << 20
MIN_REVISIT = 100
_URN = "urn:page:"


def warc_record(page_id, url: str | None, size: int, digest: str, payload: bytes, original, date: str) -> bytes:
    """One record; ``original`` is the id of the page that holds the payload, or null for this one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"\s", "%20", url or "about:blank"), f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{_URN}{original}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file):
    """Records of an archive as (page id, payload size, payload digest, type, id referred to)."""
    with gzip.GzipFile(fileobj=file) as data:
        while data.readline():
            head = {}
            while line := data.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = data.read(int(head["Content-Length"]))
            data.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            digest, kind = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"]
            if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{head['WARC-Record-ID']} is damaged")
            ids = [head.get(k, "").strip("<>").removeprefix(_URN) or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
            yield ids[0], int(http.rpartition(b"Content-Length: ")[2]), digest, kind, ids[1]


def write_warc_files(df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                     date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages; return the manifest: ``file``, ``records`` and ``bytes``."""
    pages = df.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    repeated = staged(
        pages.where(F.col("size") >= MIN_REVISIT).groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies"), "payloads")
    # ids find their original on narrow rows, so a payload with many copies moves no payloads
    revisits = staged(
        pages.where(F.col("size") >= MIN_REVISIT).select("id", "digest").join(repeated, "digest")
        .where("not id <=> original").select("id", "digest", "original").distinct(), "revisits")
    held = pages.join(revisits.withColumnsRenamed({"id": "copy", "digest": "copied"}),
                      F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copied")), "left")
    ordered = (
        held.select("id", "url", "size", "digest", "original", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"))
        .repartitionByRange(shuffle_partitions(df.sparkSession), "id").sortWithinPartitions("id", "url", "digest")
    )

    def write(batches):
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("id", "url", "size", "digest", "payload", "original"))))
        part, roll, row = TaskContext.get().partitionId(), 0, next(rows, None)
        while row is not None:
            name, records, size = f"part-{part:06d}-{roll:04d}.warc.gz", 0, 0
            with new_file(folder, name) as out:
                while row is not None and size < file_bytes:
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = packer.compress(warc_record(*row, date)) + packer.flush()
                    out.write(member)
                    records, size, row = records + 1, size + len(member), next(rows, None)
            roll += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([records], pa.int64()), pa.array([size], pa.int64())], ["file", "records", "bytes"])

    return staged(ordered.mapInArrow(write, "file string, records long, bytes long"), "manifest")


def read_warc_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives, ids as text."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def read(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with existing_file(folder, name) as file:
                    columns = list(zip(*read_records(file)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return manifest.select("file").repartition(shuffle_partitions(manifest.sparkSession), "file").mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    out = fresh_folder(spark, "warc-files")
    manifest = write_warc_files(read_table(spark, folder, "pages"), out)
    return read_warc_files(manifest, out).withColumns(
        {"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})
