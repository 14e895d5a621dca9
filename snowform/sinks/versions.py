"""Table sets kept as numbered versions, for several publishers.

A publisher names the version it began from.  It writes its tables into a new
folder, then claims the next number by renaming its marker to that number, which
fails if another publisher was faster.  So of two publishers one wins, the other
gets ``OutdatedVersionError``, and no version mixes tables of both.  Earlier
versions are never touched.

The storage must refuse to rename onto an existing folder in one step, as HDFS does.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snowform.model import TABLE_ORDER, TABLE_SCHEMAS
from snowform.sinks.landing import read_store
from snowform.sinks.table_set import as_loaded

_MARKER = "version int, tables_folder string"


class OutdatedVersionError(RuntimeError):
    """Raised when a publisher began from a version that is no longer the latest."""


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each version; one row for each, so as few as there were refreshes."""
    markers = read_store(spark, f"{root.rstrip('/')}/versions/*")
    return {} if markers is None else {r["version"]: r["tables_folder"] for r in markers.collect()}


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the latest version, 0 before the first."""
    return max(_versions(spark, root), default=0)


def _claim(spark: SparkSession, marker: str, target: str) -> bool:
    """Rename ``marker`` to ``target`` unless that exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, goal = hadoop.Path(marker), hadoop.Path(target)
    files = source.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    context.mkdir(goal.getParent(), None, True)
    try:
        context.rename(source, goal, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Exception as error:
        if "FileAlreadyExistsException" in str(error):
            return False
        raise
    return True


def publish_version(tables: Mapping[str, DataFrame], root: str, began_from: int) -> int:
    """Write the seven ``tables`` as the version after ``began_from`` and return its number.

    Empty text is written as null.
    """
    spark, root = next(iter(tables.values())).sparkSession, root.rstrip("/")
    version, outdated = began_from + 1, f"version {began_from} is not the latest under {root}; build the tables from it anew"
    if latest_version(spark, root) != began_from:
        raise OutdatedVersionError(outdated)
    folder = f"{root}/sets/{uuid.uuid4().hex}"
    for name in TABLE_ORDER:
        as_loaded(tables[name]).write.parquet(f"{folder}/{name}")
    spark.createDataFrame([(version, folder)], _MARKER).coalesce(1).write.parquet(f"{folder}/marker")
    if not _claim(spark, f"{folder}/marker", f"{root}/versions/{version:08d}"):
        raise OutdatedVersionError(outdated)
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The seven tables of a version, the latest if none is named."""
    versions = _versions(spark, root)
    number = version if version is not None else max(versions, default=0)
    if number not in versions:
        raise FileNotFoundError(f"no version {number} under {root}")
    return {t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{versions[number]}/{t}") for t in TABLE_ORDER}
