"""Rank texts by their words for a set of queries, exactly, over bit-sliced Bloom signatures.

``signature_index`` writes the index once.  Texts of like size share a block.  Each has a
Bloom signature of its terms, and of how often they occur, doubling by doubling; the
signatures of a block are stored as slices, one bit of every text side by side.

``ranked`` reads the index.  Joining the slices of a term gives the texts that may hold it,
and how often at most, never too few.  The sums over a query's terms, weighted, are upper
bounds of the scores.  Texts are rescored exactly from their term counts, those with the
highest bounds first, until no bound left reaches the scores found.

A term is a run of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased.  Scores are integers: a term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``,
and counts the more the oftener it occurs and the shorter the text is.

Defined results: texts and queries without terms, or null, match nothing; equal scores rank
by ascending id, and texts without id come last; rows that share an id rank separately;
queries that share an id are joined to one, and those without id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowform.llm.staging import WordHashes, blocks_for, read_table, staged, text_bytes, text_slices

#: Text that is indexed together.
SLICE_BYTES = 6 << 20
#: Bits of a signature for each entry of the fullest text in its block, and bits that an entry sets.
BITS, HASHES = 8, 3
#: Texts whose bounds are computed together.
TEXTS_AT_ONCE = 256
#: Query text that one pass over the index answers.
QUERY_BYTES = 256 << 10
LAST_ID = (1 << 63) - 1

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_word_hashes = WordHashes()

_INDEX = {"ids": "<i8", "sizes": "<i8", "slices": "<u1", "terms": "<u8", "texts": "<i4", "owners": "<i4", "counts": "<i4"}


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, one text after the other, and where each text ends."""
    return _word_hashes.of_texts(t.translate(_TERM_BYTES) for t in texts)


def _slice_numbers(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices of terms that occur ``2 ** level`` times at least, a column for each term."""
    x = terms + _U((level + 1) * int(_ODD) % 2**64)
    out = []
    for _ in range(HASHES):
        x = (x ^ (x >> _U(31))) * _ODD
        out.append((x >> _U(20)) % _U(width))
    return np.array(out, np.int64)


def _blocks(ids: np.ndarray, words: np.ndarray, ends: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(words, kind="stable")
    term, text = words[order], text[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(term)))
    term, text = term[first], text[first]
    level = np.frexp(count)[1] - 1  # how often the first occurrence was doubled
    entries = np.bincount(text, weights=level + 1, minlength=len(ids)).astype(np.int64)
    kind = np.frexp(entries)[1] // 2  # texts of a block differ in size by a factor of four at most
    for k in np.unique(kind[sizes > 0]):
        members = np.flatnonzero((kind == k) & (sizes > 0))
        place = np.zeros(len(ids), np.int64)
        place[members] = np.arange(len(members))
        mine = kind[text] == k
        width = int(entries[members].max()) * BITS
        bits = np.zeros((width, len(members)), bool)
        for step in range(int(level[mine].max()) + 1):
            often = mine & (level >= step)
            bits[_slice_numbers(term[often], step, width), place[text[often]]] = True
        terms, owner = np.unique(term[mine], return_inverse=True)
        yield {"ids": ids[members], "sizes": sizes[members], "slices": np.packbits(bits, axis=1, bitorder="little"),
               "terms": terms, "texts": place[text[mine]], "owners": owner, "counts": count[mine]}


def signature_index(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the signatures and term counts of all texts, a row for each block of texts."""
    def index(batches):
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                blocks = list(_blocks(part.column("id").to_numpy(), *term_hashes(text_bytes(part.column("text")))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b[name].astype(kind).tobytes() for b in blocks], pa.binary()) for name, kind in _INDEX.items()],
                    list(_INDEX))

    texts = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"))
    return staged(texts.mapInArrow(index, ", ".join(f"{name} binary" for name in _INDEX)), "signatures")


def _read(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    names = batch.schema.names
    for k in range(batch.num_rows):
        yield {name: np.frombuffer(batch.column(name)[k].as_py(), _INDEX[name]) for name in names}


def term_statistics(index: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of texts with terms, number of all their terms, and for each of ``terms`` the texts that hold it."""
    def count(batches):
        texts = total = 0
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            for block in _read(batch):
                texts += len(block["sizes"])
                total += int(block["sizes"].sum())
                at = np.minimum(np.searchsorted(block["terms"], terms), len(block["terms"]) - 1)
                holders = np.bincount(block["owners"], minlength=len(block["terms"]))
                found += np.where(block["terms"][at] == terms, holders[at], 0)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *some.tolist()], pa.int64()), pa.array([texts, total, *found[some].tolist()], pa.int64())],
            ["term", "n"])

    sums = index.select("sizes", "terms", "owners").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    out = np.zeros(len(terms) + 2, np.int64)
    for term, n in sums.collect():  # one row for each term of the queries
        out[term] = n
    return int(out[-2]), int(out[-1]), out[:-2]


class Queries:
    """Terms and weights of the queries of one pass, and the scores they give."""

    def __init__(self, terms: np.ndarray, parts: list[np.ndarray], texts: int, total: int, holders: np.ndarray):
        self.terms, self.count = terms, len(parts)
        self.parts = np.concatenate(parts)
        self.starts = np.cumsum([0, *map(len, parts)])[:-1]
        self.lengths = np.array([len(p) for p in parts])
        self.texts, self.total = texts, total
        self.weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(n) + 1))) for n in holders], np.int64)

    def penalty(self, sizes: np.ndarray) -> np.ndarray:
        return 50 + 50 * sizes * self.texts // self.total

    @staticmethod
    def gain(count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // np.maximum(1000 * count + 20 * penalty, 1)

    def bounds(self, block: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """Upper bounds of the scores, queries by texts, and the number of the first text."""
        texts = len(block["ids"])
        row = (texts + 7) // 8
        slices = block["slices"].reshape(-1, row)
        level = np.zeros((len(self.terms), texts), np.uint8)
        alive = np.arange(len(self.terms))
        most = int(np.frexp(block["counts"].max())[1])
        joined = np.full((len(alive), row), 255, np.uint8)
        for step in range(most):
            joined = joined & np.bitwise_and.reduce(slices[_slice_numbers(self.terms[alive], step, len(slices))], axis=0)
            some = joined.any(axis=1)
            alive, joined = alive[some], joined[some]
            level[alive] += np.unpackbits(joined, axis=1, count=texts, bitorder="little")
        penalty = self.penalty(block["sizes"])
        for first in range(0, texts, TEXTS_AT_ONCE):
            part = slice(first, first + TEXTS_AT_ONCE)
            gains = self.gain((1 << np.arange(most + 1))[:, None] - 1, penalty[part])
            sums = np.take_along_axis(gains, level[:, part].astype(np.int64), axis=0) * self.weight[:, None]
            yield first, np.add.reduceat(sums[self.parts], self.starts, axis=0)

    def scores(self, block: dict[str, np.ndarray], query: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of queries and texts."""
        terms, texts = block["terms"], len(block["ids"])
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        at = np.where(terms[at] == self.terms, at, -1)
        held = block["owners"].astype(np.int64) * texts + block["texts"]  # ascending
        penalty, out = self.penalty(block["sizes"]), np.zeros(len(query), np.int64)
        for k in range(0, len(query), 20_000):
            q, t = query[k:k + 20_000], text[k:k + 20_000]
            n = self.lengths[q]
            pair = np.repeat(np.arange(len(q)), n)
            term = self.parts[np.arange(len(pair)) + np.repeat(self.starts[q] - np.cumsum(n) + n, n)]
            known = at[term] >= 0
            pair, term = pair[known], term[known]
            wanted = at[term] * texts + t[pair]
            found = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            hit = held[found] == wanted
            pair, term, found = pair[hit], term[hit], found[hit]
            gain = self.weight[term] * self.gain(block["counts"][found].astype(np.int64), penalty[t[pair]])
            np.add.at(out, k + pair, gain)
        return out


class _Best:
    """The ``k`` best texts of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.score, self.id = k, *(np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # scores that could still enter

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        keep = score >= self.least[query]
        query, score, ids = (np.concatenate([a, b[keep]]) for a, b in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id = (x[rank < self.k] for x in (query, score, ids))
        full = rank == self.k - 1
        self.least[query[full]] = score[full]


def ranked(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best texts of each query with a score above 0: ``query``, ``rank``, ``id``, ``score``."""
    wanted = staged(queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("text"))
                    .where("query is not null and text is not null"), "queries")
    passes = blocks_for(wanted.agg(F.sum(F.octet_length("text"))).first()[0], QUERY_BYTES)
    found = None
    for n in range(passes):
        part = _answer(index, wanted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == n), k)
        found = part if found is None else found.unionByName(part)
    return found


def _answer(index: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    spark, kind = index.sparkSession, wanted.schema["query"].dataType.simpleString()
    texts: dict = {}
    for query, text in wanted.collect():  # some QUERY_BYTES
        texts[query] = texts.get(query, b"") + b" " + text.encode()
    words, ends = term_hashes(list(texts.values()))
    terms = np.unique(words)
    parts = [np.searchsorted(terms, np.unique(p)) for p in np.split(words, ends[:-1])]
    names = [name for name, part in zip(texts, parts) if len(part)]
    if not names:
        return spark.createDataFrame([], f"query {kind}, rank int, id long, score long")
    asked = Queries(terms, [p for p in parts if len(p)], *term_statistics(index, terms))

    def search(batches):
        best = _Best(asked.count, k)
        for batch in batches:
            for block in _read(batch):
                for first, bound in asked.bounds(block):
                    if bound.shape[1] > k:  # the likeliest texts first, to leave out more of the others
                        text = np.argpartition(-bound, k - 1, axis=1)[:, :k].ravel()
                        query = np.repeat(np.arange(asked.count), k)
                        likely = bound[query, text] >= best.least[query]
                        query, text = query[likely], text[likely]
                        best.add(query, asked.scores(block, query, first + text), block["ids"][first + text])
                        bound[query, text] = 0
                    query, text = np.nonzero(bound >= best.least[:, None])
                    best.add(query, asked.scores(block, query, first + text), block["ids"][first + text])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], ["number", "id", "score"])

    found = index.mapInArrow(search, "number long, id long, score long")
    best_first = (F.desc("score"), F.asc("id"))
    # two steps, so that what all tasks found for a query does not meet in one
    some = Window.partitionBy("number", F.pmod("id", F.lit(64))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*best_first))).where(F.col("rank") <= k)
    numbered = spark.createDataFrame(list(enumerate(names)), f"number long, query {kind}")
    return found.join(F.broadcast(numbered), "number").select(
        "query", "rank", F.nullif("id", F.lit(LAST_ID)).alias("id"), "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = signature_index(read_table(spark, folder, "documents"))
    return ranked(index, read_table(spark, folder, "benchmark")).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
