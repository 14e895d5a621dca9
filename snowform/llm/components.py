"""Connected components of a table of links, by alternating star contraction.

Each round points every node at the smallest node it can see, first through its
larger neighbours and then through its smaller ones, until nothing changes; the
number of rounds grows with the logarithm of the longest chain.  Links stay in
tables throughout, minima are combined before they are shuffled, and each round
is written to the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowform.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``), return (``node``, ``root``) for every node but the roots.

    A root is the smallest node of its component.  Repeated links, links of a
    node to itself and links with a null end change nothing.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = staged(_towards_smaller(_towards_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def _towards_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node the node sees."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
