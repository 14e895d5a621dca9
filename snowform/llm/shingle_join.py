"""Near-duplicate classes by an exact Jaccard join over word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
(shingles) reaches a threshold.  Sets of one size band can then differ in no more
than ``H`` shingles.  A hash deals the shingles of a set to more than ``H``
segments, so at least one segment of two linked sets is equal (pigeonhole):

* A set indexes the ``H + 1`` segments that cost least, that is those holding the
  rarest shingles.  Both sets of a pair rank equal segments alike, so both index
  the cheapest one they share; segments that a common passage fills, or that are
  empty, are left out.
* Where segments would get very short, sets index half as many, each with its
  one-deletion neighbourhood, which tolerates one difference in each.

Sets that share an index entry are joined to one of them, never to all others.
This gives clusters that contain every linked pair; inside them all pairs are
compared exactly, in blocks, and only the links that join components are kept.
Exact copies count as one set throughout.

Defined results: a text with fewer words than a shingle is one shingle; a text
without words, or a null text, links with nothing; a row without id gets no
component; rows that share an id count as one document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.components import connected_components
from snowform.llm.staging import (
    give_back_memory, read_table, shuffle_partitions, staged, text_bytes, text_parts, with_possible, without_keys,
)

#: Counters, by hash, of the sets that hold a shingle.
COUNTERS = 1 << 20
_SLICES = 16
#: Sets of up to so many shingles index one-deletion neighbourhoods where segments would be shorter, on average,
#: than ``SHORT_SEGMENT``.  Larger sets would pay for every shingle, and their segments tell enough.
SHORT_SET, SHORT_SEGMENT = 32, 4
#: Hashes by which a set can be dealt to segments.
DEALS = 8
#: Shingles, on average, in a block of sets; one task compares two blocks.
BLOCK_SHINGLES = 1 << 19
#: Words whose hashes a task remembers, some 35 MB.
KNOWN_WORDS = 200_000
_U = np.uint64
_MIX = tuple(map(_U, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mix(x: np.ndarray, k: int) -> np.ndarray:
    x = x * _MIX[k]
    return x ^ (x >> _U(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; words are compared with A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return np.empty(0, _U)
    h = np.fromiter(map(_word_hashes.__getitem__, words), _U, len(words))
    n = max(1, len(h) - width + 1)
    out = np.full(n, _U(min(len(h), width)))
    for k in range(min(len(h), width)):
        out = _mix(out + h[k:k + n], k % 4)
    return np.unique(out)


def _set_id(shingles: np.ndarray) -> tuple[int, int]:
    digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
    return int(digest[0]), int(digest[1])


@lru_cache(maxsize=4)
def _band_edges(percent: int) -> np.ndarray:
    """Smallest set size of every band; a set's partners are in its own band or a neighbouring one."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def _segment_entries(shingles: np.ndarray, cost: np.ndarray, segments: int, deal: int,
                     cheapest: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a set, what they add up to, and how many shingles that covers.

    These are the ``cheapest`` segments, or all of them, whole and with each one of their shingles left out.
    """
    value, place = _mix(shingles, 1), _mix(shingles, 2)
    for _ in range(deal):
        place = _mix(place, 2)
    where = ((place >> _U(32)) % _U(segments)).astype(np.int64)
    total, size = np.zeros(segments, _U), np.bincount(where, minlength=segments)
    np.add.at(total, where, value)
    if cheapest is None:
        return (np.concatenate([np.arange(segments), where]), np.concatenate([total, total[where] - value]),
                np.concatenate([size, size[where] - 1]))
    rarest = np.full(segments, np.iinfo(np.int64).max)
    np.minimum.at(rarest, where, cost)
    segment = np.lexsort((total, rarest))[:cheapest]
    return segment, total[segment], size[segment]


def index_entries(shingles: np.ndarray, cost: np.ndarray, percent: int) -> np.ndarray:
    """64-bit index entries of a set; two sets that reach the threshold share one at least.

    ``cost`` holds, for every shingle, how common it is.
    """
    n, edges, found = len(shingles), _band_edges(percent), []
    partner = n * 100 // percent
    if partner == n and (100 - percent) * (2 * n) // (100 + percent) == 0:
        return np.empty(0, _U)  # only an equal set can reach the threshold
    own = int(np.searchsorted(edges, n, side="right")) - 1
    for band in (own, own + 1):
        lowest, highest = int(edges[band]), int(edges[band + 1]) - 1
        if partner < lowest:
            continue
        most = (100 - percent) * 2 * highest // (100 + percent)
        segments = (most + 1) * 5 // 4
        neighbours = lowest < min(SHORT_SET, SHORT_SEGMENT * segments)
        if neighbours:
            segments = most // 2 + 1
        differ = (100 - percent) * (n + min(highest, partner)) // (100 + percent)
        for deal in range(DEALS):
            segment, total, size = _segment_entries(shingles, cost, segments, deal, None if neighbours else differ + 1)
            kept = size > 0 if deal < DEALS - 1 else size >= 0
            key = segment[kept].astype(_U) + _U((band << 40) + (deal << 32))
            found.append(_mix(total[kept] + _mix(key, 3), 0))
            if kept.all():
                break
    return np.concatenate(found) if found else np.empty(0, _U)


def _describe(width: int):
    """Sizes and ids of every row's set, and at the end of a task how many sets hold each shingle."""
    def run(batches):
        counts, seen = np.zeros(COUNTERS, np.int64), set()
        for part in text_parts(batches):
            sets = [shingle_set(t, width) for t in text_bytes(part.column("text"))]
            ids = [_set_id(s) for s in sets]
            for key, shingles in zip(ids, sets):
                if key not in seen:
                    seen.add(key)
                    np.add.at(counts, (shingles >> _U(44)).astype(np.int64), 1)
            empty = pa.nulls(part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array([i[0] for i in ids], pa.int64()),
                 pa.array([i[1] for i in ids], pa.int64()), empty.cast(pa.int32()), empty.cast(pa.binary())],
                ["id", "size", "set_a", "set_b", "slice", "counts"])
        _word_hashes.clear()
        if counts.any():
            parts = [zstandard.compress(c.astype(np.uint32).tobytes(), 1) for c in np.split(counts, _SLICES)]
            none = [None] * _SLICES
            yield pa.RecordBatch.from_arrays(
                [pa.array(none, pa.int64()) for _ in range(4)] + [pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())],
                ["id", "size", "set_a", "set_b", "slice", "counts"])
    return run


def _sum_counts(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, data in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(zstandard.decompress(data), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])


def _join_equal(entries: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by entry; of equal entries keep the first, and link the other sets to it."""
    order = np.lexsort((sets, entries))
    entries, sets = entries[order], sets[order]
    first = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.empty(0, np.int64)
    head = np.repeat(sets[first], np.diff(np.append(first, len(sets))))
    other = head != sets
    return first, order, np.unique(np.stack([sets[other], head[other]], axis=1), axis=0)


def _rows(entries, a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(entries, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["entry", "a", "b"])


def candidate_links(texts: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between set ids whose components hold every pair that reaches the threshold."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(common)  # COUNTERS numbers, whatever the size of the corpus

    def index(batches):
        seen = set()
        for part in text_parts(batches):
            entries, owners = [np.empty(0, _U)], []
            for text in text_bytes(part.column("text")):
                shingles = shingle_set(text, width)
                key = _set_id(shingles)[0]
                if len(shingles) and key not in seen:
                    seen.add(key)
                    entries.append(index_entries(shingles, known.value[(shingles >> _U(44)).astype(np.int64)], percent))
                    owners.append((key, len(entries[-1])))
            sets = np.repeat(np.array([o[0] for o in owners], np.int64), [o[1] for o in owners]) if owners else np.empty(0, np.int64)
            entries = np.concatenate(entries).view(np.int64)
            # equal entries within a slice are joined here, so a large group sends few rows
            first, order, links = _join_equal(entries, sets)
            # rows of one set stay together, which compresses them better
            kept = np.sort(order[first])
            yield _rows(entries[kept], sets[kept], np.full(len(kept), -1))
            yield _rows(links[:, 0], links[:, 0], links[:, 1])
        _word_hashes.clear()

    def join(batches):
        last, head = None, 0
        for batch in batches:
            entry, a, b = (batch.column(k).to_numpy() for k in range(3))
            link = b != -1
            yield _rows(entry[link], a[link], b[link])
            entry, a = entry[~link], a[~link]
            if not len(entry):
                continue
            if last is not None:  # entries that go on from the batch before
                entry, a = np.concatenate([[last], entry]), np.concatenate([[head], a])
            first = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
            heads = np.repeat(a[first], np.diff(np.append(first, len(a))))
            last, head = entry[-1], heads[-1]
            links = np.unique(np.stack([a, heads], axis=1)[a != heads], axis=0)
            yield _rows(links[:, 0], links[:, 0], links[:, 1])

    schema = "entry long, a long, b long"
    return (
        texts.mapInArrow(index, schema).repartition(shuffle_partitions(spark), "entry").sortWithinPartitions("entry")
        .mapInArrow(join, schema).select("a", "b")
    )


def linked_pairs(sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """Exact links among ``sets`` that join components, as pairs of positions.

    With ``left`` below the number of sets, only pairs across that position are compared.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(flat, return_inverse=True)
    order = np.argsort(token, kind="stable")
    posting = owner[order]
    start = np.searchsorted(token[order], np.arange(token.max() + 2 if len(token) else 1))
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    links = []
    for k in range(left if left < len(sets) else len(sets)):
        mine = token[ends[k] - sizes[k]: ends[k]]
        lengths = start[mine + 1] - start[mine]
        at = np.repeat(start[mine] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(posting[at], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes[k] + sizes - shared)
        linked[: left if left < len(sets) else k + 1] = False
        for other in np.flatnonzero(linked & (root != root[k])):
            if root[other] != root[k]:
                root[root == root[other]] = root[k]
                links.append((k, int(other)))
    return links


def near_duplicate_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                           percent: int = 80) -> DataFrame:
    """Return ``id_col``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that is reachable over links, itself included.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = staged(texts.mapInArrow(
        _describe(width), "id long, size long, set_a long, set_b long, slice int, counts binary"), "sets")
    sums = (
        described.where("slice is not null").select("slice", "counts")
        .repartition(_SLICES, "slice").mapInArrow(_sum_counts, "slice int, counts binary").collect()
    )
    common = np.zeros(COUNTERS, np.int64)
    for row in sums:
        common.reshape(_SLICES, -1)[row["slice"]] = np.frombuffer(row["counts"], np.int64)

    rows = described.where("slice is null").drop("slice", "counts")
    classes = staged(
        rows.where("id is not null and size > 0").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("first"), F.min("size").alias("size"), F.count("*").alias("copies")), "classes")

    clusters = connected_components(candidate_links(texts, common, width, percent))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = staged(
        classes.join(clusters.withColumnRenamed("node", "set_a"), "set_a").select("set_a", "set_b", "first", "size", "root"), "members")
    links = _exact_links(texts, members, width, percent)

    # a document with several rows stands for all of their sets
    components = connected_components(links)
    found = (
        classes.join(components.select(F.col("node").alias("first"), "root"), "first", "left")
        .where("copies > 1 or root is not null")
        .select("set_a", "set_b", F.coalesce("root", "first").alias("component_id"))
    )
    return (
        rows.join(staged(found, "components"), ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    )


def _exact_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare all sets of a cluster; clusters of many sets are cut into blocks, compared two by two."""
    sizes = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        members.join(sizes, "root")
        .withColumn("block", F.pmod(F.xxhash64("set_a", "set_b"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("first").alias("id"), "root", "block", F.least("block", "other").alias("i"),
                F.greatest("block", "other").alias("j"), "set_a", "set_b")
    )

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, i, j = table["id"].to_pylist(), key[1].as_py(), key[2].as_py()
        rows = {}
        wanted = zip(table["set_a"].to_pylist(), table["set_b"].to_pylist())
        for id_, block, want, text in zip(ids, table["block"].to_pylist(), wanted, text_bytes(table["text"])):
            shingles = shingle_set(text, width)
            if _set_id(shingles) == want:  # else another row of the same document
                rows[want] = (block, id_, shingles)
        order = sorted(rows.values(), key=lambda r: (r[0], r[1]))
        left = len(order) if i == j else sum(r[0] == i for r in order)
        links = linked_pairs([r[2] for r in order], left, percent) if len(order) > 1 and 0 < left else []
        found = pa.table({"a": pa.array([order[a][1] for a, _ in links], pa.int64()),
                          "b": pa.array([order[b][1] for _, b in links], pa.int64())})
        del rows, order, table
        give_back_memory()
        return found

    return dealt.join(_only_members(texts, members), "id").groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")


def _only_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most texts that are in no cluster, before texts are shuffled."""
    named = texts.select(F.col("id").alias("key"), "text")
    return with_possible(named, members.select(F.col("first").alias("key"))).where("possible").select(F.col("key").alias("id"), "text")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles reach a similarity of 0.85."""
    return near_duplicate_classes(read_table(spark, folder, "documents"), width=4, percent=85)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that repeat another one, which has a smaller id.

    If ids repeat or are missing, rows are told apart by their place instead, so
    different texts stay whatever their ids are.  Missing ids count as the largest.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        classes = staged(near_duplicate_classes(docs), "duplicates")
        return without_keys(docs, F.col("doc_id"), classes.where("component_id <> doc_id").select("doc_id"))
    place = "place"
    while place in docs.columns:
        place += "_"
    placed = staged(docs.withColumn(place, F.monotonically_increasing_id()), "placed")
    classes = staged(near_duplicate_classes(placed, id_col=place), "duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", place))
    rows = placed.select(place, "doc_id").join(classes, place)
    kept = rows.groupBy("component_id").agg(first.alias("first")).select(f"first.{place}")
    repeats = staged(rows.select(place).join(kept, place, "left_anti"), "repeats")
    # texts without words are in classes of their own
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    wordless = placed.where(~has_words).dropDuplicates(["doc_id", "text"])
    return without_keys(placed.where(has_words), F.col(place), repeats).unionByName(wordless).select(docs.columns)
