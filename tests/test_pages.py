"""The page source over recorded responses, and what happens to bad bodies and bad table sets."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path

import pytest
from snowform.sources.http import ReplayTransport, fetch_pages, land_pages, record_pages, unanswered_pages
from snowform.streaming.jobs import fetch_pages_stream


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_a_restart_fetches_only_what_is_missing(spark, scratch, scheme):
    root = f"{scheme}{scratch}/pages-{len(scheme)}"
    record_pages(spark.createDataFrame([(1, "one"), (2, "é"), (700, "far")], "page_id long, body string"), f"{root}/recorded")
    transport = ReplayTransport(f"{root}/recorded")
    asked = spark.createDataFrame([(1,), (2,), (2,), (None,)], "page_id long")
    first = land_pages(asked, transport, f"{root}/landed", pause=0)
    assert sorted((r.page_id, r.attempt, r.status_code, r.body) for r in first.collect()) == [(1, 1, 200, "one"), (2, 1, 200, "é")]
    more = spark.createDataFrame([(2,), (3,), (700,)], "page_id long")
    again = land_pages(more, transport, f"{root}/landed", pause=0, attempts=2)
    assert sorted((r.page_id, r.attempt, r.status_code) for r in again.collect()) == [
        (1, 1, 200), (2, 1, 200), (3, 1, 404), (3, 2, 404), (700, 1, 200)]


class FailsOnce:
    """A made-up source that notes every request, refuses page 9 at first and breaks down once at page 1,030."""

    def __init__(self, folder: str):
        self.folder = Path(folder)

    def __call__(self, page: int, attempt: int):
        (self.folder / f"{page}-{attempt}-{uuid.uuid4().hex}").touch()
        if page == 1030 and not (self.folder / "broken").exists():
            (self.folder / "broken").touch()
            raise OSError("made-up breakdown")
        return (503, None, None) if page == 9 and attempt < 3 or page == 11 else (200, "text/plain", str(page).encode())


@pytest.mark.parametrize("streamed", [False, True])
def test_a_fetch_that_breaks_down_keeps_what_it_received(spark, scratch, streamed):
    root = Path(scratch) / f"breakdown-{streamed}"
    (root / "asked").mkdir(parents=True)
    spark.range(1, 1041).withColumnRenamed("id", "page_id").write.parquet(f"{root}/wanted")
    transport, options = FailsOnce(f"{root}/asked"), {"pause": 0, "attempts": 3, "tasks": 2}

    def run():
        if streamed:
            fetch_pages_stream(spark, f"{root}/wanted", transport, f"{root}/landed", f"{root}/checkpoint", max_files=2, **options)
        return land_pages(spark.read.parquet(f"{root}/wanted").where("page_id <> 11"), transport, f"{root}/landed", **options)

    with pytest.raises(Exception, match="made-up breakdown"):
        run()
    assert spark.read.parquet(f"{root}/landed").where("page_id < 1030").count() > 0
    rows = run().where("page_id <> 11")
    assert rows.where("usable").count() == 1040 - 1
    assert sorted((r.attempt, r.status_code) for r in rows.where("page_id = 9").collect()) == [(1, 503), (2, 503), (3, 200)]
    requests = Counter(tuple(map(int, f.name.split("-")[:2])) for f in (root / "asked").iterdir() if f.name != "broken")
    assert {request for request, times in requests.items() if times > 1} == {(1030, 1)}
    if streamed:
        lost = unanswered_pages(spark.read.parquet(f"{root}/landed")).collect()
        assert [(r.page_id, r.last_status) for r in lost] == [(11, 503)]


def test_bodies_that_are_not_text_are_kept_as_bytes(spark):
    row = fetch_pages(spark.createDataFrame([(1,)], "page_id long"), lambda page, attempt: (200, None, b"\xff\x00")).first()
    assert row.body is None and bytes(row.raw_body) == b"\xff\x00"


def test_a_missing_folder_of_recorded_pages_is_an_error(scratch):
    with pytest.raises(FileNotFoundError):
        ReplayTransport(f"{scratch}/nowhere")(1)
