"""Paged HTTP source: fetch many pages of profiles in parallel on executors.

The pages to fetch are rows of a table, so a first run and a restart that asks only
for missing pages work alike.  Every request gives one raw row as received; nothing
is parsed on the way in.  A transport fetches one page: ``HttpTransport`` over the
network, ``ReplayTransport`` from responses recorded in shared storage.

Tasks store responses as they arrive, in files of their own.  What a failed task, job
or run has received therefore stays, and whoever goes on asks only for the rest.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.sinks.landing import read_store

#: ``raw_body`` holds the bytes of a body that is not valid UTF-8; ``body`` is then null.
RAW_SCHEMA = (
    "page_id bigint, attempt int, requested_at timestamp, fetched_at timestamp, "
    "status_code int, content_type string, body string, raw_body binary, usable boolean"
)
_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("attempt", pa.int32()), ("requested_at", pa.timestamp("us", "UTC")),
    ("fetched_at", pa.timestamp("us", "UTC")), ("status_code", pa.int32()), ("content_type", pa.string()),
    ("body", pa.string()), ("raw_body", pa.binary()), ("usable", pa.bool_()),
])
#: Pages recorded in one replay folder; a task holds the bodies of one folder at a time.
RECORDED_PAGES = 64
#: Pages whose responses are stored in one folder.
STORED_PAGES = 1024
#: A task writes what it has received after so many bytes or seconds, and whenever it ends.
WRITE_BYTES, WRITE_SECONDS = 16 << 20, 10

#: Status (None for a connection error), content type and body of one request.
Response = tuple[int | None, str | None, bytes | None]
#: Takes a page and the number of the request for it; None says that nothing more is to be had.
Transport = Callable[[int, int], Response | None]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    is_uri = "://" in folder or folder.startswith("file:")
    return fs.FileSystem.from_uri(folder) if is_uri else (fs.LocalFileSystem(), folder)


def is_ok(status: int | None, body: str | None) -> bool:
    return status == 200


def holds_results(status: int | None, body: str | None) -> bool:
    """Whether a response is good and its body a JSON object with an array of results."""
    try:
        page = json.loads(body) if status == 200 and body is not None else None
    except (ValueError, RecursionError):
        return False
    return isinstance(page, dict) and isinstance(page.get("results"), list)


class HttpTransport:
    """GET ``url``, with ``{page}`` and ``{page_size}`` filled in."""

    def __init__(self, url: str, page_size: int = 50, timeout: float = 30):
        self.url, self.page_size, self.timeout = url, page_size, timeout

    def __call__(self, page: int, attempt: int = 1) -> Response:
        try:
            with urllib.request.urlopen(self.url.format(page=page, page_size=self.page_size), timeout=self.timeout) as reply:
                return reply.status, reply.headers.get("Content-Type"), reply.read()
        except urllib.error.HTTPError as error:
            try:
                body = error.read()
            except (http.client.HTTPException, OSError):
                body = None
            return error.code, error.headers.get("Content-Type"), body
        except (http.client.HTTPException, OSError):  # a reply that was cut off, or none
            return None, None, None


class ReplayTransport:
    """Responses written by ``record_pages`` or ``record_requests``; 404 for a page that was not recorded."""

    def __init__(self, folder: str):
        self.folder, self.held, self.answers = folder.rstrip("/"), None, {}

    def _load(self, group: int) -> None:
        store, path = _open(self.folder)
        if store.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(f"no recorded pages under {self.folder}")
        files = store.get_file_info(fs.FileSelector(f"{path}/page_group={group}", allow_not_found=True))
        self.held, self.answers = group, {}
        for file in files:
            if file.base_name.endswith(".parquet"):
                with store.open_input_file(file.path) as source:
                    rows = pq.ParquetFile(source).read(["page_id", "attempt", "status_code", "content_type", "body"])
                rows = rows.set_column(4, "body", rows["body"].cast(pa.binary()))
                for page, attempt, *response in zip(*(column.to_pylist() for column in rows.columns)):
                    self.answers.setdefault(page, {})[attempt] = tuple(response)

    def __call__(self, page: int, attempt: int = 1) -> Response | None:
        if self.held != page // RECORDED_PAGES:
            self._load(page // RECORDED_PAGES)
        answers = self.answers.get(page)
        return (404, "text/plain", b"not recorded") if answers is None else answers.get(attempt)


def _record(answers: DataFrame, folder: str) -> None:
    group = F.floor(F.col("page_id") / RECORDED_PAGES).alias("page_group")
    answers.select("page_id", "attempt", "status_code", "content_type", "body", group).repartition(
        "page_group").write.partitionBy("page_group").parquet(folder)


def record_pages(responses: DataFrame, folder: str) -> None:
    """Write the bodies of ``responses`` (``page_id``, ``body``), one per page, for replay."""
    _record(responses.select("page_id", F.lit(1).alias("attempt"), F.lit(200).alias("status_code"),
                             F.lit("application/json").alias("content_type"), "body"), folder)


def record_requests(numbered: DataFrame, responses: DataFrame, folder: str) -> None:
    """Write what every request was answered, for replay in the same order.

    ``numbered`` holds ``page_id``, ``attempt`` and ``request_id``, ``responses`` one row for each
    ``request_id`` that got an answer; the others replay as connection errors.
    """
    answers = responses.select("request_id", "status_code", "content_type", "body")
    _record(numbered.join(answers, "request_id", "left"), folder)


def _ask(transport: Transport, page: int, first: int, attempts: int | None, pause: float, usable: Callable) -> Iterator[dict]:
    """Rows of the requests for one page, numbered from ``first``, up to the first usable response."""
    attempt = first
    while attempts is None or attempt < first + attempts:
        if attempt > first:
            time.sleep(pause * 2 ** min(attempt - first - 1, 8))
        requested = dt.datetime.now(dt.timezone.utc)
        response = transport(page, attempt)
        if response is None:
            return
        status, kind, raw = response
        row = {"page_id": page, "attempt": attempt, "requested_at": requested,
               "fetched_at": dt.datetime.now(dt.timezone.utc), "status_code": status, "content_type": kind}
        try:
            row["body"] = None if raw is None else raw.decode("utf-8")
        except UnicodeDecodeError:
            row["raw_body"] = raw
        row["usable"] = usable(status, row.get("body"))
        yield row
        if row["usable"]:
            return
        attempt += 1


class _StoredGroup:
    """The stored responses of ``STORED_PAGES`` neighbouring pages, as one task sees and extends them."""

    def __init__(self, folder: str, group: int):
        self.store, path = _open(folder)
        self.path = f"{path}/page_group={group}"
        self.asked: dict[int, int] = {}
        self.answered: set[int] = set()
        for file in self.store.get_file_info(fs.FileSelector(self.path, allow_not_found=True)):
            if file.base_name.endswith(".parquet") and not file.base_name.startswith("."):
                with self.store.open_input_file(file.path) as source:
                    rows = pq.ParquetFile(source).read(["page_id", "attempt", "usable"])
                for page, attempt, usable in zip(*(column.to_pylist() for column in rows.columns)):
                    self.asked[page] = max(attempt, self.asked.get(page, 0))
                    if usable:
                        self.answered.add(page)
        self._start()

    def _start(self) -> None:
        self.rows, self.bytes, self.since = [], 0, time.monotonic()

    def add(self, row: dict) -> None:
        self.rows.append(row)
        self.bytes += len(row.get("body") or row.get("raw_body") or "")
        if self.bytes >= WRITE_BYTES or time.monotonic() - self.since >= WRITE_SECONDS:
            self.write()

    def write(self) -> None:
        """Write the rows held under a temporary name, and rename the file when it is whole."""
        if self.rows:
            self.store.create_dir(self.path, recursive=True)
            name = f"{uuid.uuid4().hex}.parquet"
            with self.store.open_output_stream(f"{self.path}/.{name}") as out:
                pq.write_table(pa.Table.from_pylist(self.rows, _ARROW_SCHEMA), out, compression="zstd")
            self.store.move(f"{self.path}/.{name}", f"{self.path}/{name}")
        self._start()


def _wanted(pages: DataFrame, tasks: int | None) -> DataFrame:
    tasks = tasks or 4 * pages.sparkSession.sparkContext.defaultParallelism
    wanted = pages.where("page_id is not null").select(F.col("page_id").cast("long")).distinct()
    return wanted.repartitionByRange(tasks, "page_id").sortWithinPartitions("page_id")


def fetch_pages(pages: DataFrame, transport: Transport, attempts: int | None = 3, pause: float = 1,
                tasks: int | None = None, usable: Callable[[int | None, str | None], bool] = is_ok) -> DataFrame:
    """Request every ``page_id`` of ``pages`` until its answer is usable, ``attempts`` times at most.

    ``tasks`` bounds the requests under way at once; ``pause`` seconds, doubled each time,
    pass before a page is asked for again.
    """
    def fetch(batches):
        for batch in batches:
            for page in batch.column("page_id").to_pylist():
                for row in _ask(transport, page, 1, attempts, pause, usable):
                    yield pa.RecordBatch.from_pylist([row], _ARROW_SCHEMA)

    return _wanted(pages, tasks).mapInArrow(fetch, RAW_SCHEMA)


def read_responses(spark: SparkSession, store: str) -> DataFrame:
    """All responses that ``store`` holds; a request sent by two copies of a task counts once."""
    landed = read_store(spark, store)
    if landed is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return landed.select(*_ARROW_SCHEMA.names).dropDuplicates(["page_id", "attempt"])


def land_pages(pages: DataFrame, transport: Transport, store: str, attempts: int | None = 3, pause: float = 1,
               tasks: int | None = None, usable: Callable[[int | None, str | None], bool] = is_ok) -> DataFrame:
    """Fetch the pages that ``store`` has no usable response for, add every response to it, and return all it holds.

    The options are those of ``fetch_pages``.  Requests for a page are numbered on from those stored.
    With ``attempts`` None, a page is asked for until the transport has nothing more.
    """
    def fetch(batches):
        number, group, received = None, None, 0
        try:
            for batch in batches:
                for page in batch.column("page_id").to_pylist():
                    if number != page // STORED_PAGES:
                        if group is not None:
                            group.write()
                        number = page // STORED_PAGES
                        group = _StoredGroup(store, number)
                    if page not in group.answered:
                        for row in _ask(transport, page, group.asked.get(page, 0) + 1, attempts, pause, usable):
                            group.add(row)
                            received += 1
        finally:  # an error must not lose what has been received before it
            if group is not None:
                group.write()
        yield pa.RecordBatch.from_pydict({"received": [received]})

    _wanted(pages, tasks).mapInArrow(fetch, "received long").agg(F.sum("received")).collect()
    return read_responses(pages.sparkSession, store)


def unanswered_pages(responses: DataFrame) -> DataFrame:
    """Pages that were asked for and never gave a usable response: ``page_id``, ``requests``, ``last_status``."""
    return responses.groupBy("page_id").agg(
        F.count("*").alias("requests"), F.max_by("status_code", "attempt").alias("last_status"),
        F.bool_or("usable").alias("answered")).where("not answered").drop("answered")
