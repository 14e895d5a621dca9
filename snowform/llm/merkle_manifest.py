"""A Merkle tree over a table's rows, with the proof of every row.

Each group of rows, such as a language, is a tree of its own, and the groups' roots are
joined in the same way to one root.  In every tree, runs of ``FANOUT`` consecutive nodes
become one node until a single one is left; a last run may be shorter.

Rows are dealt to partitions that each cover one aligned subtree of ``FANOUT ** levels`` leaves.
A partition hashes its own subtree.  Above it, partitions trade roots like the wires of a
butterfly: in each round, those that stand at the same place of neighbouring groups swap
the roots they hold and all hash the common ancestor.  Every partition so ends up with the
root and with the upper part of its rows' proofs, and nothing has to be sent down again.
A round moves one row for each partition and is written to the shared folder.

Defined results: null is a value of its own in every column; rows without a group form the
first group, and rows without id come first in theirs; rows that share an id are ordered by
their digest, so equal rows stand side by side; an empty table has no rows to prove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.llm.staging import read_table, shuffle_partitions, staged

FANOUT = 2
#: A partition holds the digests of up to ``FANOUT ** LEVELS`` rows.
LEVELS = 14

#: A node's siblings on one level: those before it and those after it.
Siblings = tuple[str, str]


def node(digests: str) -> str:
    """Digest of the joined hexadecimal digests of a run."""
    return sha256(digests.encode()).hexdigest()


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values; each is led by its length, so values cannot run into each other."""
    def framed(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


def subtree(leaves: list[str], levels: int | None = None) -> list[list[str]]:
    """All levels above some leaves: ``levels`` of them, or up to a single node."""
    out = [leaves]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        below = out[-1]
        out.append([node("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return out


def siblings_of(tree: list[list[str]], place: int) -> list[Siblings]:
    """Siblings of a leaf on every level below the top of its subtree."""
    out = []
    for level in tree[:-1]:
        first = place - place % FANOUT
        out.append(("".join(level[first:place]), "".join(level[place + 1:first + FANOUT])))
        place //= FANOUT
    return out


def fold(digest: str, siblings: list[Siblings]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in siblings:
        digest = node(before + digest + after)
    return digest


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each group from 0 by id, without passing a group through one task."""
    spark = rows.sparkSession
    # the last key parts rows that are equal in all else
    dealt = staged(
        rows.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(shuffle_partitions(spark), "group", "id", "leaf", "tie")
        .withColumn("part", F.spark_partition_id()), "leaves")
    counts = dealt.groupBy("group", "part").agg(F.count("*").alias("n"))  # some rows for each partition
    before = Window.partitionBy("group").orderBy("part")
    counts = staged(counts.select(
        F.col("group").alias("counted"), F.col("part").alias("counted_part"),
        (F.sum("n").over(before) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("group")).alias("rows")), "counts")
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("id", "leaf", "tie"))
    same = F.col("group").eqNullSafe(F.col("counted")) & (F.col("part") == F.col("counted_part"))
    return (
        dealt.withColumn("place", place).join(counts, same)
        .withColumn("place", F.col("place") + F.col("before") - 1).drop("counted", "counted_part", "before", "tie", "part")
    )


def _partitions(numbered: DataFrame, id_type: str, levels: int) -> DataFrame:
    """One row for each aligned subtree: its leaves in order, their suspects, and its root."""
    size = FANOUT ** levels

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["rows"][0].as_py()
        root = subtree(rows["leaf"].to_pylist(), levels if total > size else None)[-1][0]
        columns = [pa.array([rows[name].to_pylist()], pa.list_(rows.schema.field(name).type)) for name in ("id", "leaf", "suspect")]
        return pa.table([pa.array([k.as_py()], k.type) for k in key] + [pa.array([-(-total // size)], pa.int64()), *columns, pa.array([root])],
                        names=["group", "number", "members", "ids", "leaves", "suspects", "digest"])

    return staged(
        numbered.withColumn("number", F.floor(F.col("place") / size)).groupBy("group", "number").applyInArrow(
            pack, f"group string, number long, members long, ids array<{id_type}>, leaves array<string>, "
                  "suspects array<string>, digest string"), "subtrees")


def butterfly(members: DataFrame) -> DataFrame:
    """Trade digests among the ``members`` of every group until each has its group's root.

    ``members`` has ``group``, ``number`` from 0, their number ``members``, and ``digest``.
    Returns these with ``digest`` now the root, and ``upper``, the siblings on the way to it.
    """
    state = staged(members.select("group", "number", "members", "digest", F.array().cast("array<struct<before:string,after:string>>").alias("upper")), "round")
    most = state.agg(F.max("members")).first()[0] or 0
    width = 1  # members under each node so far
    while width < most:
        own = F.floor(F.col("number") / width) % FANOUT
        # the node at each place of the run, and the member that speaks for it: the last one, if the run ends early
        first = F.floor(F.col("number") / (width * FANOUT)) * (width * FANOUT)
        asked = (
            state.where(F.col("members") > width)
            .select("group", "number", "members", own.alias("own"), first.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("place"))
            .withColumn("node", F.col("first") + F.col("place") * width).where("node < members")
            .withColumn("partner", F.least(F.col("node") + F.col("number") % width, F.col("members") - 1))
        )
        held = state.select(F.col("group").alias("its"), F.col("number").alias("partner"), "digest")
        run = asked.join(held, asked["group"].eqNullSafe(held["its"]) & (asked["partner"] == held["partner"])).groupBy("group", "number").agg(
            F.first("own").alias("own"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
        run = run.withColumnsRenamed({"group": "its", "number": "whose"})

        def joined(keep: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda x: x["digest"]), "")

        siblings = F.struct(joined(lambda x: x["place"] < F.col("own")).alias("before"), joined(lambda x: x["place"] > F.col("own")).alias("after"))
        traded = F.col("run").isNotNull()
        state = staged(
            state.join(run, state["group"].eqNullSafe(run["its"]) & (state["number"] == run["whose"]), "left").select(
                "group", "number", "members",
                F.when(traded, F.sha2(joined(lambda x: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
                F.when(traded, F.concat("upper", F.array(siblings))).otherwise(F.col("upper")).alias("upper")), "round")
        width *= FANOUT
    return state


def manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Prove every row of a table with ``id``, ``group`` (text), ``leaf`` and ``suspect``.

    ``leaf`` is the digest of the row as it was, ``suspect`` that of the row to be checked, or
    null if it is the same.  Returns ``id``, ``leaf``, ``subroot`` of the row's group, ``root``,
    ``proof``, the digest of all siblings from the leaf up, and ``folded``, the root that
    follows from the row to be checked.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    parts = _partitions(_numbered(rows), id_type, levels)
    groups = butterfly(parts)
    roots = groups.where("number = 0").select("group", F.col("digest").alias("subroot"))
    # one row for each group
    ranked = roots.withColumn("number", F.row_number().over(Window.orderBy("group")) - 1)
    ranked = staged(ranked.withColumn("members", F.count("*").over(Window.partitionBy())), "groups")
    tops = butterfly(ranked.select(F.lit("").alias("group"), "number", "members", F.col("subroot").alias("digest")))
    tops = ranked.join(tops.select("number", F.col("digest").alias("root"), F.col("upper").alias("top")), "number").select(
        F.col("group").alias("ranked"), "subroot", "root", "top")
    upper = groups.join(tops, groups["group"].eqNullSafe(tops["ranked"])).select(
        F.col("group").alias("its"), F.col("number").alias("whose"), "subroot", "root", F.concat("upper", "top").alias("above"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                leaves, suspects = row.column("leaves")[0].as_py(), row.column("suspects")[0].as_py()
                above = [(s["before"], s["after"]) for s in row.column("above")[0].as_py()]
                tree = subtree(leaves, levels if row.column("members")[0].as_py() > 1 else None)
                proofs, folded = [], []
                for place, (leaf, suspect) in enumerate(zip(leaves, suspects)):
                    siblings = siblings_of(tree, place) + above
                    proofs.append(node("".join(before + after for before, after in siblings)))
                    folded.append(fold(suspect or leaf, siblings))
                same = [pa.array([row.column(name)[0].as_py()] * len(leaves), pa.string()) for name in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), pa.array(leaves), *same, pa.array(proofs), pa.array(folded)],
                    ["id", "leaf", "subroot", "root", "proof", "folded"])

    return parts.join(upper, parts["group"].eqNullSafe(upper["its"]) & (parts["number"] == upper["whose"])).select(
        "ids", "leaves", "suspects", "members", "subroot", "root", "above",
    ).mapInArrow(prove, f"id {id_type}, leaf string, subroot string, root string, proof string, folded string")


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, after the character count of about every seventh one was changed."""
    documents = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    fields = ("doc_id", "source", "lang")
    rows = documents.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), row_digest(*fields, "n_chars", "text").alias("leaf"),
        F.when(changed, row_digest(*fields, F.col("n_chars") + 1, "text")).alias("suspect"))
    return manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
