"""Properties of the core operators, and checks without a reference statement."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from snowform.model import DOTTED_PATHS
from snowform.operators.keys import dense_ids, first_seen
from snowform.plans import archive_analytics as AA
from snowform.plans import feed_jobs as FJ
from snowform.plans import publish as PB
from snowform.sources.archive import read_archive
from tests.conftest import data_dir, duck


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    seqs=st.lists(st.integers(min_value=0, max_value=(1 << 44)), min_size=0, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=7),
    bucket_bits=st.integers(min_value=0, max_value=30),
)
def test_dense_ids_equal_a_global_row_number(spark, seqs, parts, bucket_bits):
    df = spark.createDataFrame([(s, s % 5) for s in seqs], "first_seq bigint, k int").repartition(parts)
    got = sorted((r["first_seq"], r["id"]) for r in dense_ids(df, "id", bucket_bits=bucket_bits, group_bits=2).collect())
    want = sorted((s, i + 1) for i, s in enumerate(sorted(seqs)))
    assert got == want


def test_first_seen_ignores_partitioning_and_copies(spark):
    rows = [(s, f"v{s % 3}" if s % 4 else None) for s in range(40)]
    df = spark.createDataFrame(rows + rows[:10], "seq bigint, v string")
    a = sorted(map(tuple, first_seen(df.repartition(7), ["v"]).collect()), key=str)
    b = sorted(map(tuple, first_seen(df.coalesce(1), ["v"]).collect()), key=str)
    assert a == b
    assert dict((r[0], r[1]) for r in a) == {None: 0, "v1": 1, "v2": 2, "v0": 3}


def _exact_counts(scale):
    con = duck(scale)
    from snowform.plans.archive_sql import KEYED_LEVELS
    sql = "WITH " + KEYED_LEVELS + " SELECT " + ", ".join(
        f"(SELECT count(*) FROM {t}_k) AS {t}" for t in ("gender", "title", "country", "state", "city", "address", "user")
    )
    return dict(zip(("gender", "title", "country", "state", "city", "address", "user_table"), con.execute(sql).fetchall()[0]))


def test_approx_dimension_sizes_within_three_percent(spark):
    exact = _exact_counts("odd")
    got = {r["table_name"]: r["approx_rows"] for r in AA.approx_dimension_sizes(spark, data_dir("odd")).collect()}
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.03 * n, (t, got[t], n)


def test_approx_users_by_country_within_five_percent(spark):
    con = duck("odd")
    from snowform.plans.archive_sql import FLAT_RECORDS
    exact = dict(con.execute("WITH " + FLAT_RECORDS + """
      SELECT location_country, count(*) FROM (SELECT DISTINCT name_title, name_first, name_last,
        gender, email, phone, cell, login_username, login_password, dob_date, registered_date,
        street_number, street_name, location_postcode, location_city, location_state,
        location_country FROM flat) GROUP BY location_country""").fetchall())
    got = {r["country"]: r["approx_users"] for r in AA.approx_distinct_users_by_country(spark, data_dir("odd")).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_schema_drift_matches_a_walk_of_every_record(spark):
    pages = duckdb.sql(
        f"SELECT page_id, request_id, status_code, body FROM '{data_dir('odd')}/profile_pages.parquet'"
    ).fetchall()
    best = {}
    for pid, rid, status, body in pages:
        if status == 200 and (pid not in best or rid < best[pid][0]):
            best[pid] = (rid, body)

    def walk(obj, prefix, acc):
        for k, v in obj.items():
            p = f"{prefix}.{k}" if prefix else k
            if isinstance(v, dict):
                walk(v, p, acc)
            else:
                acc.add(p)

    want = {}
    for _, body in best.values():
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for rec in doc["results"]:
            acc = set()
            if isinstance(rec, dict):
                walk(rec, "", acc)
            for p in acc - set(DOTTED_PATHS):
                want[p] = want.get(p, 0) + 1
    got = {r["path"]: r["records"] for r in FJ.schema_drift_keys(spark, data_dir("odd")).collect()}
    assert got == want


def test_landing_twice_adds_nothing(spark, scratch):
    store = f"{scratch}/archive-store"
    first = PB.land_archive_pages(spark, data_dir("odd"), store).count()
    second = PB.land_archive_pages(spark, data_dir("odd"), store).count()
    distinct = read_archive(spark, f"{data_dir('odd')}/profile_records.parquet").select("page_id", "pos").distinct().count()
    assert first == second == distinct
