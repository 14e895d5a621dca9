"""The golden page and its edge cases, through the feed and the archive paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snowform.operators.checks import column_type_violations, primary_key_violations
from snowform.plans import normalize as N
from snowform.plans.publish import split_feed
from snowform.sources.archive import flatten_archive
from snowform.sources.feed import explode_pages, page_responses, parse_pages, required_path_violations
from tests.fixtures import EXPECTED, archive_records, feed_pages, golden, table_rows


def feed_tables(spark, pages, mode="full"):
    good, _ = split_feed(feed_pages(spark, pages))
    return N.build_tables(good, mode)


@pytest.mark.parametrize("mode", ["full", "street"])
def test_golden_feed_tables(spark, mode):
    tables = feed_tables(spark, [golden()], mode)
    for name, rows in EXPECTED.items():
        assert table_rows(tables[name]) == rows, name


def test_golden_archive_tables(spark):
    flat = flatten_archive(archive_records(spark, [golden()]))
    tables = N.build_tables(flat, "full")
    for name, rows in EXPECTED.items():
        assert table_rows(tables[name]) == rows, name


def test_split_pages_same_tables(spark):
    recs = golden()
    tables = feed_tables(spark, [recs[0:2], recs[2:4], recs[4:6]])
    for name, rows in EXPECTED.items():
        assert table_rows(tables[name]) == rows, name


def test_reversed_input_changes_first_seen_order(spark):
    tables = feed_tables(spark, [list(reversed(golden()))])
    assert table_rows(tables["country"]) == [(1, "United States"), (2, "Belgium"), (3, "Netherlands")]


def test_letter_case_makes_a_new_country(spark):
    recs = golden()
    recs[5]["location"]["country"] = "united states"
    assert len(table_rows(feed_tables(spark, [recs])["country"])) == 4


def test_street_collision(spark):
    recs = golden()
    recs[5]["location"]["street"] = {"number": 12, "name": "Oak Road"}
    street = feed_tables(spark, [recs], "street")["user_table"]
    assert street.count() == 8
    dup = sorted(r["user_id"] for r in primary_key_violations(street, "user_id").collect())
    assert dup == [1, 3, 5]
    assert feed_tables(spark, [recs], "full")["user_table"].count() == 5


def test_time_of_day_keeps_users_apart(spark):
    recs = golden()
    recs[2]["dob"]["date"] = "1980-02-29T08:00:00.000Z"
    users = table_rows(feed_tables(spark, [recs])["user_table"])
    assert len(users) == 6
    assert users[0][1:] == users[2][1:]


def test_null_member_has_its_own_id(spark):
    recs = golden()
    recs[1]["name"]["title"] = None
    tables = feed_tables(spark, [recs])
    assert table_rows(tables["title"])[1] == (2, None)
    users = table_rows(tables["user_table"])
    assert len(users) == 5 and users[1][11] == 2


def test_empty_date_gives_null(spark):
    recs = golden()
    recs[1]["dob"]["date"] = ""
    users = table_rows(feed_tables(spark, [recs])["user_table"])
    assert users[1][8] is None


def test_quoted_postcode_is_the_same_member(spark):
    recs = golden()
    recs[2]["location"]["postcode"] = "62701"
    tables = feed_tables(spark, [recs])
    for name, rows in EXPECTED.items():
        assert table_rows(tables[name]) == rows, name


def test_null_street_number(spark):
    recs = golden()
    recs[1]["location"]["street"]["number"] = None
    tables = feed_tables(spark, [recs])
    assert table_rows(tables["address"])[1][1] is None
    assert tables["user_table"].count() == 5


def test_empty_and_null_titles_are_separate_members(spark):
    recs = golden()
    recs[1]["name"]["title"] = ""
    recs[3]["name"]["title"] = None
    titles = table_rows(feed_tables(spark, [recs])["title"])
    assert titles[:3] == [(1, "Ms"), (2, ""), (3, None)]


def _records(spark, recs):
    return explode_pages(parse_pages(page_responses(feed_pages(spark, [recs]))))


def test_missing_key_is_one_violation(spark):
    recs = golden()
    del recs[1]["email"]
    v = required_path_violations(_records(spark, recs)).collect()
    assert [(r["pos"], r["path"]) for r in v] == [(1, "email")]


def test_null_parent_gives_a_row_per_path(spark):
    recs = golden()
    recs[1]["login"] = None
    v = sorted(r["path"] for r in required_path_violations(_records(spark, recs)).collect())
    assert v == ["login.password", "login.username"]


def test_null_leaf_is_not_a_violation(spark):
    recs = golden()
    recs[1]["email"] = None
    assert required_path_violations(_records(spark, recs)).count() == 0


def test_type_rules(spark):
    recs = golden()
    recs[0]["login"]["password"] = "x" * 301
    recs[1]["location"]["city"] = "c" * 50
    recs[2]["location"]["city"] = "c" * 51
    recs[3]["location"]["street"]["number"] = "12A"
    recs[4]["location"]["street"]["number"] = 2147483648
    recs[5]["dob"]["date"] = "1990-02-30T00:00:00.000Z"
    flat = explode_pages(parse_pages(page_responses(feed_pages(spark, [recs]))))
    from snowform.plans.publish import _leaf_columns
    flat = flat.select("page_id", "pos", *_leaf_columns())
    got = sorted((r["pos"], r["field"], r["rule"]) for r in column_type_violations(flat).collect())
    assert got == [
        (0, "login_password", "length"),
        (2, "location_city", "length"),
        (3, "street_number", "integer"),
        (4, "street_number", "integer"),
        (5, "dob_date", "date"),
    ]


def test_bad_pages_are_quarantined(spark):
    good, bad = split_feed(feed_pages(spark, [golden(), '{"results": [', "[1, 2]"]))
    assert sorted((r["page_id"], r["reason"]) for r in bad.collect()) == [(1, "bad_body"), (2, "bad_body")]
    assert good.count() == 6


def test_empty_results_build_empty_tables(spark):
    good, bad = split_feed(feed_pages(spark, [[]]))
    tables = N.build_tables(good, "full")
    assert bad.count() == 0
    assert all(t.count() == 0 for t in tables.values())
    assert tables["user_table"].columns[0] == "user_id"


def test_dates_are_not_shifted(spark):
    df = spark.createDataFrame([("1990-12-31T23:30:00-05:00",), ("09/13/1971",), ("",), (None,)], "d string")
    from snowform.functions.columns import cut_date
    got = [r[0] for r in df.select(cut_date("d").cast("string")).collect()]
    assert got == ["1990-12-31", None, None, None]


def test_record_sequence_rejects_oversized_pages(spark):
    from snowform.functions.columns import record_seq
    df = spark.createDataFrame([(1, 1 << 20)], "page_id bigint, pos int")
    with pytest.raises(Exception):
        df.select(record_seq("page_id", "pos")).collect()
    ok = spark.createDataFrame([(3, 7)], "page_id bigint, pos int")
    assert ok.select(record_seq("page_id", "pos")).first()[0] == 3 * 1048576 + 7


def test_leaf_under_null_parent_is_null(spark):
    recs = golden()
    recs[0]["location"] = None
    flat = flatten_archive(archive_records(spark, [recs]))
    row = flat.where(F.col("pos") == 0).first()
    assert row["location_city"] is None and row["street_number"] is None


def test_texts_stay_in_their_bucket_while_users_are_numbered(spark):
    flat = flatten_archive(archive_records(spark, [golden()[:3], golden()[3:]]))
    records = N.in_buckets(flat.unionByName(flat), "seq")  # each page landed twice
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        users = N.numbered_users(records)
        plan = users._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # of the ids alone
        assert table_rows(users.select("user_id", "name_first", "address_id")) == [
            (row[0], row[1], row[-1]) for row in EXPECTED["user_table"]]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_builds_over_parts_of_the_records_share_their_sightings(spark):
    recs = golden()
    recs[1]["name"]["title"] = recs[1]["location"]["city"] = None
    recs[3]["gender"] = recs[3]["location"]["state"] = ""
    flat = flatten_archive(archive_records(spark, [recs[:3], recs[3:]]))
    part = F.expr("CASE WHEN page_id = 1 THEN 2 WHEN pos < 2 THEN 1 END")  # later pages came first, one record at no time
    records = N.in_buckets(flat.unionByName(flat).withColumn("part", part), "seq", sorted_by="part")
    seen = N.sightings(records, by="part")
    for last in (0, 1, 2):
        came = F.col("part") <= last
        alone = N.build_tables(records.where(came), "full")
        shared = N.build_tables(records.where(came), "full", seen=seen.where(came))
        assert {t: table_rows(df) for t, df in shared.items()} == {t: table_rows(df) for t, df in alone.items()}
    keys = seen.users.groupBy("_address", "_user").agg(F.min("first_seq"))
    assert "Exchange" not in keys._jdf.queryExecution().executedPlan().toString()
