"""Find texts that quote or paraphrase benchmark items or parts of them, and leave them out.

A text holds an item if it holds the item as a whole, one of the overlapping passages
of ``PASSAGE`` words that longer items are cut into, or ``RUN`` consecutive words of it.
Runs are looked up as they are.  Candidates for the rest come from latent semantic
retrieval: items, their passages and overlapping windows of every text are weighted by
TF-IDF over the items' words, with document counts of the whole corpus, and projected on
the leading right singular vectors of the items' matrix, found by a distributed
randomised SVD.  A window whose cosine to an item or passage reaches ``MIN_COSINE`` is
then compared with it word by word: the longest common subsequence must hold
``MIN_SHARE`` of it, or, for a paraphrase, ``PARAPHRASE_SHARE`` of it along with most of
its answer, which is the answer column if there is one and else the rarest words.
Either way some of its rarest words stand close together in the text, so only windows
around such places are projected.

The items are handled in passes of some ``PASSAGES_PER_PASS`` passages, so what every
task holds is bounded however long the benchmark is.

Defined results: null or empty texts and items match nothing; repeated items give
one match for each item id; words are compared with A-Z lower-cased and without
ASCII punctuation.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.staging import blocks_for, read_table, staged, text_bytes, text_parts, without_keys

WINDOW, STEP = 40, 20
PASSAGE, PASSAGE_STEP = 20, 10
#: Texts that have nothing to do with an item share shorter runs of words with it.
RUN = 13
#: Dimensions of the latent space, and passages whose windows are searched for in one scan of the texts.
RANK, PASSAGES_PER_PASS = 200, 5000
MIN_COSINE = 0.2
MIN_SHARE = 0.7
PARAPHRASE_SHARE = 0.5
ANSWER_SHARE = 0.8

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(None, _MARKS).split()


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    at: dict = {}
    for k, word in enumerate(a):
        at[word] = at.get(word, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & at.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def passages_of(words: list) -> list[list]:
    """Overlapping passages that cover a long item; none for one that is no longer than a passage."""
    last = len(words) - PASSAGE
    return [words[k:k + PASSAGE] for k in (*range(0, last, PASSAGE_STEP), last)] if last > 0 else []


class RunIndex:
    """All runs of ``RUN`` consecutive words of the items, given as word numbers."""

    _POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(RUN, dtype=np.uint64)

    def __init__(self, items: list[np.ndarray]):
        runs = [np.lib.stride_tricks.sliding_window_view(n, RUN) for n in items if len(n) >= RUN]
        self.runs = np.concatenate(runs) if runs else np.zeros((0, RUN), np.int64)
        self.items = np.repeat([k for k, n in enumerate(items) if len(n) >= RUN], [len(r) for r in runs]).astype(np.int64)
        keys = self._keys(self.runs)
        order = np.argsort(keys, kind="stable")
        self.keys, self.runs, self.items = keys[order], self.runs[order], self.items[order]

    def _keys(self, runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * self._POWERS).sum(axis=1, dtype=np.uint64)

    def find(self, number: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
        """Places in a text and items that have a run in common; ``at`` are the places of known words."""
        if len(at) < RUN or not len(self.keys):
            return []
        starts = at[: len(at) - RUN + 1][at[RUN - 1:] - at[: len(at) - RUN + 1] == RUN - 1]
        runs = np.lib.stride_tricks.sliding_window_view(number, RUN)[starts]
        keys = self._keys(runs)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        return [(int(starts[p]), int(self.items[r])) for p in np.flatnonzero(high > low)
                for r in range(low[p], high[p]) if np.array_equal(self.runs[r], runs[p])]


class RareWords:
    """Finds the places of a text where a match of an item or passage is possible at all.

    A match leaves out a bounded number of words.  So of the rarest words, taken as many
    as that and some more, these some more at least stand within the compared region.
    """

    def __init__(self, rows: list[np.ndarray], weight: np.ndarray, answers: list[int], given: list[bool]):
        """``answers`` has the number of answer words of each row, ``given`` whether they are others than its rarest."""
        length = np.array([len(n) for n in rows])
        more = np.maximum(1, length // 5)
        missing = length - np.ceil(length * np.where(given, PARAPHRASE_SHARE, MIN_SHARE) - 1e-9).astype(np.int64)
        rare = [np.unique(n[np.argsort(-weight[n], kind="stable")[:m]]) for n, m in zip(rows, missing + more)]
        self.needed = np.where(given, more, np.minimum(more, np.maximum(1, np.ceil(np.array(answers) * ANSWER_SHARE - 1e-9)))).astype(np.int64)
        self.length = length
        words, owners = np.concatenate(rare), np.repeat(np.arange(len(rows)), [len(r) for r in rare])
        self.owners = owners[np.argsort(words, kind="stable")]
        self.ends = np.cumsum(np.bincount(words, minlength=len(weight)))
        self.counts = np.diff(self.ends, prepend=0)

    def windows(self, number: np.ndarray, at: np.ndarray, n_windows: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of windows, and of the rows that may match there."""
        words = number[at]
        counts = self.counts[words]
        total = np.cumsum(counts)
        where = np.repeat(at, counts)
        row = self.owners[np.arange(len(where)) + np.repeat(self.ends[words] - total, counts)]
        order = np.argsort(row, kind="stable")
        where, row = where[order], row[order]
        first = np.arange(len(row))
        last = first + self.needed[row] - 1
        first, last = first[last < len(row)], last[last < len(row)]
        close = (row[first] == row[last]) & (where[last] - where[first] < WINDOW + 2 * self.length[row[first]])
        row, start, end = row[first[close]], where[first[close]], where[last[close]]
        low = np.maximum(0, -(-(end + 1 - WINDOW - self.length[row]) // STEP))
        count = np.maximum(0, np.minimum(n_windows - 1, (start + self.length[row]) // STEP) - low + 1)
        window = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        pairs = np.unique(np.repeat(row, count) * n_windows + window)
        return pairs % n_windows, pairs // n_windows


def document_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of texts, and for each word of the vocabulary the number of texts that hold it."""
    def count(batches):
        found, rows = np.zeros(len(vocabulary), np.int64), 0
        known = vocabulary.keys()
        for batch in text_parts(batches):
            rows += batch.num_rows
            hits = [vocabulary[w] for text in text_bytes(batch.column("text")) for w in known & set(words_of(text))]
            found += np.bincount(np.array(hits, np.int64), minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1), pa.int64()), pa.array(np.append(found[some], rows), pa.int64())], ["word", "texts"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)  # the last one counts all texts
    for row in texts.mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect():
        counts[row["word"]] = row["texts"]
    return int(counts[-1]), counts[:-1]


def singular_vectors(rows: DataFrame, width: int, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of a sparse matrix, by randomised subspace iteration.

    ``rows`` has an array of column numbers ``words`` and one of values ``weights`` for each row of the matrix.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((width, min(rank, width))))[0]
    for _ in range(rounds):
        def multiply(batches, basis=basis):
            product = np.zeros(basis.shape)
            for batch in batches:
                for words, weights in zip(batch.column("words").to_pylist(), batch.column("weights").to_pylist()):
                    np.add.at(product, words, np.outer(weights, np.asarray(weights) @ basis[words]))
            some = np.flatnonzero(product.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), pa.array([x.tobytes() for x in product[some]], pa.binary())], ["word", "sums"])

        product = np.zeros(basis.shape)
        for row in rows.mapInArrow(multiply, "word long, sums binary").toLocalIterator():
            product[row["word"]] += np.frombuffer(row["sums"])
        basis = np.linalg.qr(product)[0]
    return basis


def benchmark_matches(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """One row for each text and benchmark item it holds: ``id_col``, ``item_col``, ``cosine``, ``share``."""
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = staged(benchmark.select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"), answer.cast("string").alias("answer")
    ).where("text is not null and item is not null"), "items")
    length = F.size(F.split("text", r"\s+"))
    passages = items.agg(F.sum(F.ceil(length / PASSAGE_STEP))).first()[0]
    passes = blocks_for(passages, PASSAGES_PER_PASS)
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        more = _match(texts, part, df.schema[id_col].dataType.simpleString())
        found = more if found is None else found.unionByName(more)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _match(texts: DataFrame, items: DataFrame, id_type: str) -> DataFrame:
    spark = texts.sparkSession
    item_type = items.schema["item"].dataType.simpleString()
    rows = [(r["item"], words_of(r["text"].encode()), words_of((r["answer"] or "").encode())) for r in items.collect()]
    rows = [r for r in rows if r[1]]
    vocabulary = {w: k for k, w in enumerate(sorted({w for r in rows for w in r[1]}))}
    schema = f"id {id_type}, item {item_type}, cosine double, share double"
    if not rows:
        return spark.createDataFrame([], schema)
    total, counts = document_counts(texts, vocabulary)
    weight = np.log((total + 2) / (counts + 1)) + 0.05
    # the items themselves come first, then their passages
    parts = [(k, r[1]) for k, r in enumerate(rows)] + [(k, part) for k, r in enumerate(rows) for part in passages_of(r[1])]
    numbers = [np.array([vocabulary[w] for w in part]) for _, part in parts]
    matrix = spark.createDataFrame(
        [(n.tolist(), weight[n].tolist()) for n in numbers], "words array<int>, weights array<double>")
    basis = (singular_vectors(matrix, len(vocabulary)) * weight[:, None]).astype(np.float32)

    def unit(x):
        return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)

    latent = unit(np.stack([basis[n].sum(axis=0) for n in numbers]))
    given = [p < len(rows) and bool(rows[p][2]) for p in range(len(parts))]
    answers = [set(rows[k][2]) if own else {part[j] for j in np.argsort(-weight[n], kind="stable")[: max(2, len(n) // 3)]}
               for (k, part), n, own in zip(parts, numbers, given)]
    rare = RareWords(numbers, weight, [len(a) for a in answers], given)
    shared = spark.sparkContext.broadcast(
        (vocabulary, basis, latent, [r[0] for r in rows], parts, answers, rare, RunIndex(numbers[: len(rows)])))

    def matches(words: list[bytes]):
        vocabulary, basis, latent, names, parts, answers, rare, runs = shared.value
        number = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(number >= 0)
        n_windows = len(range(0, max(1, len(words) - WINDOW + STEP), STEP))

        def cosines(window, part):
            used, place = np.unique(window, return_inverse=True)
            first, end = np.searchsorted(at, used * STEP), np.searchsorted(at, used * STEP + WINDOW)
            projected = unit(np.stack([basis[number[at[a:b]]].sum(axis=0) for a, b in zip(first, end)]))
            return np.concatenate([np.einsum("ij,ij->i", projected[place[k:k + 1000]], latent[part[k:k + 1000]]) for k in range(0, len(part), 1000)])

        def region(window, wanted):
            return words[max(0, window * STEP - len(wanted)): window * STEP + WINDOW + len(wanted)]

        def share_of_item(window, item):
            wanted = parts[item][1]
            return common_words(wanted, region(window, wanted)) / len(wanted)

        seen = set()
        window, part = rare.windows(number, at, n_windows)
        if len(window):
            cosine = cosines(window, part)
            close = np.flatnonzero(cosine >= MIN_COSINE)
            for c in close[np.lexsort((part[close], window[close], part[close] >= len(names)))]:
                item, wanted = parts[part[c]]
                if item in seen:
                    continue
                near = region(window[c], wanted)
                share = common_words(wanted, near) / len(wanted)
                if share >= MIN_SHARE or share >= PARAPHRASE_SHARE and len(answers[part[c]] & set(near)) >= ANSWER_SHARE * len(answers[part[c]]):
                    seen.add(item)
                    yield names[item], float(cosine[c]), share_of_item(window[c], item)
        for place, item in runs.find(number, at):
            if item not in seen:
                seen.add(item)
                window = min(place // STEP, n_windows - 1)
                yield names[item], float(cosines(np.array([window]), np.array([item]))[0]), share_of_item(window, item)

    def search(batches):
        for batch in text_parts(batches):
            out = [(i, *m) for i, t in zip(batch.column("id").to_pylist(), text_bytes(batch.column("text"))) for m in matches(words_of(t))]
            columns = list(zip(*out)) or [()] * 4
            kinds = [batch.schema.field("id").type, pa.from_numpy_dtype(np.int64) if item_type in ("bigint", "int") else pa.string(),
                     pa.float64(), pa.float64()]
            if item_type == "int":
                kinds[1] = pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "item", "cosine", "share"])

    found = staged(texts.mapInArrow(search, schema), "matches")
    shared.destroy()
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def keep_clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns.

    A row without id is told by its text.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.md5(F.col("text").cast("binary")))
    matches = benchmark_matches(docs.select(name.alias("name"), "text"), read_table(spark, folder, "benchmark"), id_col="name")
    held = staged(matches.select(F.col("name").alias("held")).distinct(), "held")
    return without_keys(docs, name, held)
