"""Streams over several micro-batches, with late rows, bad pages and restarts."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from snowform.sinks import keyed_store
from snowform.streaming import jobs as ST
from tests.compare import spark_rows
from tests.conftest import data_dir

SCHEMA = (
    "request_id long, page_id long, run_id long, fetched_at timestamp, landed_at timestamp, "
    "status_code int, content_type string, body string"
)
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows):
    """Write one source file; rows are (request_id, page_id, hour, body), made up for the test."""
    spark.createDataFrame([
        (r, p, 1, START + dt.timedelta(hours=h), START + dt.timedelta(hours=h), 200, "application/json", body)
        for r, p, h, body in rows
    ], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_status_windows_count_late_rows_and_survive_a_repeated_trigger(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    for n, hour in enumerate((50, 51, 0, 52)):
        _land(spark, f"{root}/in", [(n, n, hour, "{}")])
    ST.status_windows_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck", max_files=1)
    once = ST.latest_epoch(spark, f"{root}/out", "fetch_day")
    assert once.agg({"responses": "sum"}).first()[0] == 4
    # a new checkpoint makes every trigger run again over the same landed rows
    ST.status_windows_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck2", max_files=1)
    again = ST.latest_epoch(spark, f"{root}/out", "fetch_day")
    assert again.agg({"responses": "sum"}).first()[0] == 4


def _in_files(spark, scratch, table):
    """A copy of a small table as a folder of several files, named like a table of one file."""
    root = f"{scratch}/{uuid.uuid4().hex}"
    spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def test_status_windows_read_a_table_of_several_files(spark, scratch):
    split = ST.response_status_windows(spark, _in_files(spark, scratch, "profile_pages"))
    assert spark_rows(split) == spark_rows(ST.response_status_windows(spark, data_dir("sf0.001"))) != []


def test_staging_reads_an_archive_of_several_files(spark, scratch):
    split = ST.stream_archive_staging(spark, _in_files(spark, scratch, "profile_records"))
    assert spark_rows(split) == spark_rows(ST.stream_archive_staging(spark, data_dir("sf0.001"))) != []


def test_landing_reads_a_feed_of_several_files(spark, scratch):
    split = ST.stream_land_responses(spark, _in_files(spark, scratch, "profile_pages"))
    assert spark_rows(split) == spark_rows(ST.stream_land_responses(spark, data_dir("sf0.001"))) != []


def test_normalising_goes_on_after_bad_pages_in_several_batches(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    empty = json.dumps({"results": []})
    _land(spark, f"{root}/in", [(10, 1, 1, "{cut"), (11, 2, 1, "{cut")])
    ST.normalize_responses_stream(spark, f"{root}/in", f"{root}/out", max_files=1)
    _land(spark, f"{root}/in", [(12, 3, 2, "{cut"), (5, 1, 2, empty)])
    ST.normalize_responses_stream(spark, f"{root}/in", f"{root}/out", max_files=1)
    bad = ST.quarantined_responses(spark, f"{root}/out")
    assert sorted(r["page_id"] for r in bad.collect()) == [2, 3]


def test_many_merges_are_put_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_store, "MOST_MERGES", 2)
    store = keyed_store.KeyedStore(spark, f"{scratch}/{uuid.uuid4().hex}", ["t"])
    columns = "id int, first_seq long, digest binary"
    for n in range(5):
        seq = n << keyed_store.COUNT_BITS
        store.append("t", spark.createDataFrame([(n, seq, b"a"), (n + 100, seq + 5, b"b")], columns))
        store.commit({}, since=seq if n != 3 else 1 << keyed_store.COUNT_BITS)
        store.put_together({"t": columns})
        ids = sorted(r["id"] for r in store.members("t", columns).collect())
        assert ids == sorted(x for k in ([0, 1, 2][:n + 1] if n < 3 else [0, 3, 4][:n - 1]) for x in (k, k + 100))
        assert store.sizes() == {"t": len(ids)} and store.sizes(before=1 << keyed_store.COUNT_BITS) == {"t": 2}
    assert keyed_store.KeyedStore(spark, store.root, ["t"]).sizes() == store.sizes()


def test_staged_members_are_joined_in_their_bucket(spark, scratch):
    store = keyed_store.KeyedStore(spark, f"{scratch}/{uuid.uuid4().hex}", ["t"])
    texts = store.staged(spark.createDataFrame([(b"a", "x"), (b"b", None)], "digest binary, text string"))
    ids = spark.createDataFrame([(b"a", 1), (b"b", 2)], "digest binary, id int").repartition(store.buckets, "digest")
    joined = texts.join(ids.hint("merge"), "digest")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # that of the ids
    assert sorted(r["id"] for r in joined.collect()) == [1, 2]


def test_results_written_last_count_whatever_the_trigger(spark, scratch):
    out = f"{scratch}/{uuid.uuid4().hex}"
    for epoch, value in ((0, 1), (7, 4), (0, 5)):
        ST.write_epoch(spark.createDataFrame([(value,)], "value int"), out, epoch)
    assert [r["value"] for r in ST.latest_epoch(spark, out).collect()] == [5]
