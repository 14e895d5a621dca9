"""Keyed tables that grow by merges, matched against new members without moving what is stored.

Every member is stored with a digest of its natural key and with ``first_seq``, its place
in the order of ids.  The large tables are kept in buckets of the digest, so a merge
shuffles only its own new members to where their bucket lies; of the stored side it reads
digests and ids.

A merge appends its members under its own number and is committed by a row in
``merges``.  Readers take committed merges only, so a merge that failed half-way leaves
nothing behind that counts.  A merge can replace all members from some ``first_seq`` on,
as a late page does that renumbers what follows it: what stands before stays where it is,
and how many members that is follows from stored counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.session import fresh_folder
from snowform.sinks.landing import read_store

_LOG = "merge_id string, buckets int, since bigint, batches map<string,string>"
#: Members are counted for every ``2 ** COUNT_BITS`` places, that is 16 pages of records.
COUNT_BITS = 24
#: Merges whose members are read side by side before they are put together.
MOST_MERGES = 64


def key_digest(key: Sequence[str]) -> Column:
    """A digest of a natural key; null, empty text and every other value differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*key)), 256))


def point_at(spark: SparkSession, path: str, name: str, columns: str, bucketed_by: str | None, buckets: int,
             sorted_by: str | None = None) -> str:
    """Name of a table in the session catalog, which only points at its folder."""
    table = f"{name}_{sha256(path.encode()).hexdigest()[:16]}"
    order = f"SORTED BY ({sorted_by})" if sorted_by else ""
    clustered = f"CLUSTERED BY ({bucketed_by}) {order} INTO {buckets} BUCKETS" if bucketed_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet OPTIONS (compression 'zstd') "
              f"{clustered} LOCATION '{path}'")
    return table


def scratch_table(rows: DataFrame, column: str, buckets: int, sorted_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch in buckets of ``column``, so that joins by it do not move them.

    Reads of a range of ``sorted_by`` skip the other parts of each bucket.
    """
    spark = rows.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    table = point_at(spark, fresh_folder(spark, "stage"), "stage", columns, column, buckets, sorted_by)
    rows.repartition(buckets, column).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


class KeyedStore:
    """The members of several tables under ``root``, each with ``digest`` and an id column."""

    def __init__(self, spark: SparkSession, root: str, bucketed: Sequence[str]):
        self.spark, self.root, self.bucketed = spark, root.rstrip("/"), set(bucketed)
        log = read_store(spark, f"{self.root}/merges")
        rows = [] if log is None else log.orderBy("merge_id").collect()  # one row for each merge
        self.committed = [(r["merge_id"], r["since"]) for r in rows]
        self.buckets = rows[0]["buckets"] if rows else int(spark.conf.get("spark.sql.shuffle.partitions"))
        #: What each merged batch of records looked like, by its name.
        self.batches = {name: mark for r in rows for name, mark in r["batches"].items()}
        self.merge_id = self._new_merge()

    @staticmethod
    def _new_merge() -> str:
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"

    def _table(self, name: str, columns: str) -> str:
        bucketed_by = "digest" if name in self.bucketed else None
        return point_at(self.spark, f"{self.root}/members/{name}", f"members_{name}", columns, bucketed_by, self.buckets)

    def staged(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to scratch in the buckets of the large tables."""
        return scratch_table(rows, "digest", self.buckets)

    def _live(self, first_seq: str, before: int | None = None) -> Column:
        """Whether a row is committed and was not replaced by a later merge."""
        limit, limits = before, {}
        for merge, since in reversed(self.committed):
            if limit is None or since is None or since < limit:
                limits.setdefault(limit, []).append(merge)
            limit = limit if since is None else since if limit is None else min(limit, since)
        live = F.lit(False)
        for limit, merges in limits.items():
            held = F.col("merge_id").isin(merges)
            live = live | (held if limit is None else held & (F.col(first_seq) < limit))
        return live

    def members(self, name: str, columns: str, before: int | None = None) -> DataFrame:
        """All members of a table, or those ``before`` some ``first_seq``; ``columns`` is its schema."""
        table = self._table(name, f"{columns}, merge_id string")
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table).where(self._live("first_seq", before)).drop("merge_id")

    def sizes(self, before: int | None = None) -> dict[str, int]:
        """Number of members of every table, or of those ``before`` some ``first_seq``."""
        if not self.committed:
            return {}
        counts = self.spark.read.parquet(f"{self.root}/counts").where(self._live("first_seq", before))
        return {r["name"]: r["n"] for r in counts.groupBy("name").agg(F.sum("n").alias("n")).collect()}

    def append(self, name: str, members: DataFrame) -> DataFrame:
        """Add the open merge's members to a table, and return them as stored."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
        table = self._table(name, f"{columns}, merge_id string")
        rows = members.withColumn("merge_id", F.lit(self.merge_id))
        if name in self.bucketed:
            rows = rows.repartition(self.buckets, "digest")
        rows.write.insertInto(table)
        self.spark.catalog.refreshTable(table)
        stored = self.spark.table(table).where(F.col("merge_id") == self.merge_id)
        place = F.shiftleft(F.shiftright("first_seq", COUNT_BITS), COUNT_BITS).alias("first_seq")
        counts = stored.groupBy("merge_id", F.lit(name).alias("name"), place).agg(F.count("*").alias("n"))
        counts.coalesce(1).write.mode("append").parquet(f"{self.root}/counts")
        return stored.drop("merge_id")

    def commit(self, batches: Mapping[str, str], since: int | None = None) -> None:
        """Make the open merge count, in place of all members from ``since`` on, and open the next one."""
        if since is not None and since % (1 << COUNT_BITS):
            raise ValueError(f"members can only be replaced from a multiple of 2^{COUNT_BITS} on")
        row = (self.merge_id, self.buckets, since, dict(batches))
        self.spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        self.committed.append((self.merge_id, since))
        self.batches |= batches
        self.merge_id = self._new_merge()

    def put_together(self, tables: Mapping[str, str]) -> None:
        """Copy the live members of all ``tables`` (names and schemas) into one merge, if they are in many."""
        since_last = next((n for n, (_, since) in enumerate(reversed(self.committed)) if since == 0), len(self.committed))
        if since_last > MOST_MERGES:
            for name, columns in tables.items():
                self.append(name, self.members(name, columns))
            self.commit({}, since=0)
