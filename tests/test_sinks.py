"""Round trips through the sinks and the all-or-nothing publishing rules."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from snowform.plans import normalize as N
from snowform.plans.publish import InvalidTableSet, publish_profiles_strict, require_valid, split_feed
from snowform.sinks import versions as V
from snowform.streaming import jobs as ST
from tests.fixtures import feed_pages, golden, table_rows


def _tables(spark, recs):
    good, _ = split_feed(feed_pages(spark, [recs]))
    return N.build_tables(good, "full")


def test_orphan_blocks_publishing(spark, scratch):
    tables = _tables(spark, golden())
    tables["country"] = tables["country"].where(F.col("country_id") != 3)
    with pytest.raises(InvalidTableSet):
        require_valid(tables)


def _strict(spark, folder, out, recs):
    pages = feed_pages(spark, [recs])
    pages.write.parquet(f"{folder}/profile_pages.parquet")
    pages.select("request_id", "page_id").write.parquet(f"{folder}/page_requests.parquet")
    return {r["check"]: r["violations"] for r in publish_profiles_strict(spark, folder, out).collect()}


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src = tempfile.mkdtemp(prefix="feed-src-", dir=scratch)
    out = f"{scratch}/stream-restart"
    pages = feed_pages(spark, [golden()[:3], golden()[3:], golden()[:2]])
    # Deliveries arrive as files; the third repeats the first request.
    pages.where("request_id = 1").write.parquet(f"{src}/part1")
    pages.where("request_id = 2").write.parquet(f"{src}/part2")
    for name in os.listdir(f"{src}/part1"):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/part1/{name}", f"{src}/a-{name}")
    ST.land_responses_stream(spark, f"{src}/a-*.parquet", f"{out}/landed", f"{out}/ckpt")
    for name in os.listdir(f"{src}/part2"):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/part2/{name}", f"{src}/b-{name}")
    for name in os.listdir(f"{src}/part1"):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/part1/{name}", f"{src}/c-{name}")
    ST.land_responses_stream(spark, f"{src}/[abc]-*.parquet", f"{out}/landed", f"{out}/ckpt")
    landed = spark.read.parquet(f"{out}/landed")
    assert sorted(r[0] for r in landed.select("request_id").collect()) == [1, 2]


def test_of_two_publishers_one_wins(spark, scratch, monkeypatch):
    root, tables = f"{scratch}/versions", _tables(spark, golden())
    assert V.latest_version(spark, root) == 0
    assert V.publish_version(tables, root, began_from=0) == 1
    with pytest.raises(V.OutdatedVersionError):
        V.publish_version(tables, root, began_from=0)
    fewer = tables | {"title": tables["title"].limit(1)}
    assert V.publish_version(fewer, root, began_from=1) == 2
    # a publisher that looked just before version 2 came out is stopped when it claims the number
    monkeypatch.setattr(V, "latest_version", lambda *_: 1)
    with pytest.raises(V.OutdatedVersionError):
        V.publish_version(tables, root, began_from=1)
    monkeypatch.undo()
    assert V.latest_version(spark, root) == 2
    assert table_rows(V.read_version(spark, root, 1)["title"]) == table_rows(tables["title"])
    assert V.read_version(spark, root)["title"].count() == 1
    with pytest.raises(FileNotFoundError):
        V.read_version(spark, root, 3)
