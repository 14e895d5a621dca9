"""Allow and block rules for web addresses, matched by a sort-merge range join.

The labels of a host are reversed (``www.example.org`` becomes ``org.example.www.``),
so all subdomains of a rule's host lie in one interval of keys.  Addresses are dealt
to key ranges, every rule goes to the ranges that its interval meets, and each range
is swept once in key order with a stack of the rules whose interval is open.
Intervals nest, so the stack is no deeper than a host has labels.

A rule (host, path, verdict) fits its host and all subdomains if the address's path
starts with the rule's.  The longest fitting rule decides; without one the verdict
is ``allow``.  Defined results: a null address, or one without ``://``, has an empty
host and path and fits no rule; repeated addresses are judged one by one; equal
rules with different verdicts block.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.staging import read_table, shuffle_partitions

#: Keys sampled for each range when bounds are chosen.
SAMPLED_KEYS = 50
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column | str) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    """Labels in reverse, each closed by a dot."""
    return "".join(f"{label}." for label in reversed(host.split(".")))


def judge_urls(df: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return ``id_col``, ``host``, ``path``, the deciding ``rule`` (or null) and ``verdict``."""
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType.simpleString()
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    urls = (
        df.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        # equal hosts, however many, are spread by path and a hash of the id
        .withColumn("key", F.concat_ws("\x01", key, "path", F.hex(F.xxhash64("id"))))
    )
    parts = shuffle_partitions(spark)
    share = min(1.0, SAMPLED_KEYS * parts / max(1, urls.count()))
    sample = sorted(r["key"] for r in urls.select("key").sample(share, seed=3).collect())
    bounds = sorted({sample[len(sample) * k // parts] for k in range(1, parts)}) if sample else []

    opened = []
    for host, path, verdict in set(rules):
        start = host_key(host)
        # the interval ends before the key whose last dot is a slash, the next character
        for part in range(bisect_right(bounds, start), bisect_right(bounds, start[:-1] + "/") + 1):
            opened.append((part, start, host, path, verdict))
    starts = spark.createDataFrame(opened, "part int, key string, host string, path string, verdict string")

    def place(batches):
        for batch in batches:
            at = [bisect_right(bounds, k) for k in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "part"])

    placed = urls.mapInArrow(place, f"id {id_type}, host string, path string, key string, part int")
    both = placed.withColumn("verdict", F.lit(None).cast("string")).unionByName(starts, allowMissingColumns=True)

    def sweep(batches):
        part, stack = None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("part", "key", "host", "path", "verdict")]
            rows, found, verdicts = [], [], []
            for n, (at, key, host, path, verdict) in enumerate(zip(*columns)):
                if at != part:
                    part, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}))
                    known = stack[-1][2]
                    known[path] = "block" if "block" in (verdict, known.get(path)) else verdict
                    continue
                best = None
                for _, rule_host, known in stack:
                    for length in {len(p) for p in known}:
                        if len(path) >= length and path[:length] in known:
                            candidate = (len(rule_host) + length, rule_host + path[:length], known[path[:length]])
                            best = max(best or candidate, candidate)
                rows.append(n)
                found.append(best and best[1])
                verdicts.append(best[2] if best else "allow")
            kept = batch.select(["id", "host", "path"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])

    return (
        both.repartition(parts, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
        .mapInArrow(sweep, f"id {id_type}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by ``RULES``."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
