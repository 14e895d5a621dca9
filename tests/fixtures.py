"""Small hand-built inputs: a golden page of six profiles and its variants.

All names, addresses, e-mails and passwords below are made up for the tests.
"""

from __future__ import annotations

import copy
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _rec(gender, title, first, last, number, street, city, state, country, postcode,
         email, username, password, dob, registered, phone, cell, **extra):
    r = {
        "gender": gender,
        "name": {"title": title, "first": first, "last": last},
        "location": {"street": {"number": number, "name": street}, "city": city,
                     "state": state, "country": country, "postcode": postcode},
        "email": email, "login": {"username": username, "password": password},
        "dob": {"date": dob}, "registered": {"date": registered},
        "phone": phone, "cell": cell,
    }
    r.update(extra)
    return r


GOLDEN = [
    _rec("female", "Ms", "Ada", "Stone", 12, "Oak Road", "Springfield", "Illinois",
         "United States", 62701, "ada@example.com", "ada", "pw1",
         "1980-02-29T23:59:59.000Z", "2015-06-01T00:15:00.000Z", "P-1", "C-1"),
    _rec("male", "Mr", "Bram", "Visser", 7, "Kerkstraat", "Venlo", "Limburg",
         "Netherlands", "5911 AB", "bram@example.com", "bram", "pw2",
         "1955-07-04T08:00:00.000Z", "2008-01-20T12:00:00.000Z", "P-2", "C-2",
         unlisted="ignored"),
    _rec("female", "Ms", "Ada", "Stone", 12, "Oak Road", "Springfield", "Illinois",
         "United States", 62701, "ada@example.com", "ada", "pw1",
         "1980-02-29T23:59:59.000Z", "2015-06-01T00:15:00.000Z", "P-1", "C-1"),
    _rec("male", "Mr", "Carl", "Stone", 12, "Oak Road", "Springfield", "Illinois",
         "United States", 62701, "carl@example.com", "carl", "pw3",
         "1978-11-05T10:00:00.000Z", "2016-03-15T09:30:00.000Z", "P-3", "C-3"),
    _rec("female", "Mrs", "Zoë", "Maes", 3, "Markt, Oost", "Hasselt", "Limburg",
         "Belgium", 3500, "zoe@example.com", "zoe", "pw4",
         "1990-12-31T23:30:00-05:00", "2020-10-10T10:10:10.000Z", "P-4", "C-4"),
    _rec("female", "Ms", "Eve", "O'Neil", 40, "Elm Street", "Springfield", "Massachusetts",
         "United States", "01103", "eve@example.com", "eve", "pw5",
         "2000-01-01T00:00:00.000Z", "2021-12-31T23:59:59.999Z", "P-5", "C-5"),
]

EXPECTED = {
    "gender": [(1, "female"), (2, "male")],
    "title": [(1, "Ms"), (2, "Mr"), (3, "Mrs")],
    "country": [(1, "United States"), (2, "Netherlands"), (3, "Belgium")],
    "state": [(1, "Illinois", 1), (2, "Limburg", 2), (3, "Limburg", 3), (4, "Massachusetts", 1)],
    "city": [(1, "Springfield", 1), (2, "Venlo", 2), (3, "Hasselt", 3), (4, "Springfield", 4)],
    "address": [(1, 12, "Oak Road", "62701", 1), (2, 7, "Kerkstraat", "5911 AB", 2),
                (3, 3, "Markt, Oost", "3500", 3), (4, 40, "Elm Street", "01103", 4)],
    "user_table": [
        (1, "Ada", "Stone", "ada@example.com", "P-1", "C-1", "ada", "pw1", "1980-02-29", "2015-06-01", 1, 1, 1),
        (2, "Bram", "Visser", "bram@example.com", "P-2", "C-2", "bram", "pw2", "1955-07-04", "2008-01-20", 2, 2, 2),
        (3, "Carl", "Stone", "carl@example.com", "P-3", "C-3", "carl", "pw3", "1978-11-05", "2016-03-15", 2, 2, 1),
        (4, "Zoë", "Maes", "zoe@example.com", "P-4", "C-4", "zoe", "pw4", "1990-12-31", "2020-10-10", 1, 3, 3),
        (5, "Eve", "O'Neil", "eve@example.com", "P-5", "C-5", "eve", "pw5", "2000-01-01", "2021-12-31", 1, 1, 4),
    ],
}


def golden() -> list[dict]:
    return copy.deepcopy(GOLDEN)


def feed_pages(spark: SparkSession, pages: list[list[dict] | str], status: int = 200) -> DataFrame:
    """A response feed: one status-200 response per page, bodies as JSON text."""
    rows = []
    for i, page in enumerate(pages):
        body = page if isinstance(page, str) else json.dumps({"results": page, "info": {"page": i}})
        rows.append((i + 1, i, 1, status, "application/json", body))
    return spark.createDataFrame(
        rows, "request_id bigint, page_id bigint, run_id bigint, status_code int, "
              "content_type string, body string",
    ).withColumn("fetched_at", F.timestamp_micros(F.lit(1_772_409_600_000_000) + F.col("request_id"))) \
     .withColumn("landed_at", F.col("fetched_at"))


ARCHIVE_SCHEMA = (
    "gender string, name struct<title:string, first:string, last:string>, "
    "location struct<street:struct<number:string, name:string>, city:string, state:string, "
    "country:string, postcode:string>, email string, "
    "login struct<username:string, password:string>, dob struct<date:string>, "
    "registered struct<date:string>, phone string, cell string"
)


def archive_records(spark: SparkSession, pages: list[list[dict]], first_page: int = 1) -> DataFrame:
    """Archive rows (nested structs) for the given pages of records."""
    rows = [
        (first_page + p, pos, json.dumps(r))
        for p, page in enumerate(pages) for pos, r in enumerate(page)
    ]
    df = spark.createDataFrame(rows, "page_id bigint, pos int, j string")
    parsed = df.select("page_id", "pos", F.from_json("j", ARCHIVE_SCHEMA).alias("r"))
    return parsed.select(
        "page_id", "pos",
        F.timestamp_micros(F.lit(1_772_409_600_000_000) + F.col("page_id") * 86_400_000_000).alias("fetched_at"),
        F.timestamp_micros(F.lit(1_772_409_600_000_000) + F.col("page_id") * 86_400_000_000).alias("landed_at"),
        "r.*",
    )


def table_rows(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.orderBy(df.columns[0]).collect():
        out.append(tuple(str(v) if hasattr(v, "isoformat") else v for v in r))
    return out
