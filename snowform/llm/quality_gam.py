"""Document quality by a generalised additive model with pairwise interactions.

Every text is described by a few counts and shares (``FEATURES``).  The model
is a sum of lookup tables, one per feature and one per chosen pair of features,
over quantile bins.  The tables are learned by cyclic gradient boosting: each
step fits one very shallow tree to one feature (or pair), so no feature can
explain away another.  Scoring looks up each text's bins and adds the entries.

Defined results: a null or empty text has all features zero and is scored like
any other; rows with a null label are not learned from; with labels of a
single kind, or none, every text gets the same score.  Repeated rows are scored
one by one, and columns of any name pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowform.llm.staging import give_back_memory, read_table

FEATURES = (
    "log_words", "mean_word", "longest_word", "distinct_words", "repeated_neighbour",
    "repeated_lines", "line_length", "upper", "digit", "sentence_marks", "other_marks",
    "shouting", "bars", "non_ascii", "sentence_length",
)
#: Rows of labelled text that a model is learned from, at most.
TRAINING_ROWS = 20_000
#: A document is kept from this score on.
KEEP_SCORE = 0.3

_CLASSES = np.zeros((256, 8))
for _k, _chars in enumerate((
    range(65, 91), range(48, 58), b".,;:?", b"#$%&*+/<=>@[\\]^_`{}~", b"!", b"|", range(128, 256), b".?!",
)):
    _CLASSES[list(_chars), _k] = 1


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, total = len(words), len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    upper, digit, marks, other, shout, bars, high, ends = (counts / total).tolist()
    lines = [x for x in data.split(b"\n") if x]
    return [
        float(np.log1p(n)), total / n, float(max(map(len, words))), len(set(words)) / n ** 0.8,
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / max(1, len(lines)),
        float(np.log1p(total / max(1, len(lines)))), upper, digit, marks, other, shout, bars, high,
        float(np.log1p(n / (1 + ends * total))),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and log-odds tables; ``score`` turns a feature matrix into probabilities."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        if self.edges and len(x):
            b = self.bins(x)
            for f, table in enumerate(self.tables):
                total += table[b[:, f]]
            for (f, g), table in self.pairs.items():
                total += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-total))


def _leaf(g, h):
    return g / (h + 1.0)


def _gain(g, h):
    return g * g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin for the best tree of ``depth`` cuts along one feature."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1), _shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _cross_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a pair of features into four quadrants: its gain and the leaf of every cell."""
    def corners(m):
        c = m.cumsum(0).cumsum(1)
        a, right, down = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return a, right - a, down - a, c[-1, -1] - right - down + a

    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    gs, hs = corners(g), corners(h)
    gain = sum(_gain(a, b) for a, b in zip(gs, hs))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [_leaf(a[i, j], b[i, j]) for a, b in zip(gs, hs)]
    leaf = np.empty(g.shape)
    leaf[: i + 1, : j + 1], leaf[: i + 1, j + 1:], leaf[i + 1:, : j + 1], leaf[i + 1:, j + 1:] = values
    return float(gain[i, j]), leaf


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 80, pair_rounds: int = 30, pair_count: int = 6,
        rate: float = 0.2, bins: int = 32) -> AdditiveModel:
    """Learn the lookup tables from features ``x`` and labels ``y`` (0 or 1)."""
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    # cut at quantiles of the rows and of the distinct values, so that rare values get bins as well
    quantiles = np.linspace(0, 1, bins // 2 + 1)[:-1]
    model.edges = []
    for column in x.T:
        above = column[column > column.min()]
        values = [np.quantile(v, quantiles, method="higher") for v in (above, np.unique(above)) if len(v)]
        model.edges.append(np.unique(values))
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(s) for s in sizes]
    total = np.full(len(y), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, size in enumerate(sizes):
            g, h = slopes()
            step = rate * _shallow_tree(np.bincount(b[:, f], g, size), np.bincount(b[:, f], h, size), 2)
            model.tables[f] += step
            total += step[b[:, f]]

    def cross(pair):
        g, h = slopes()
        shape = sizes[pair[0]], sizes[pair[1]]
        cell = b[:, pair[0]] * shape[1] + b[:, pair[1]]
        return _cross_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    best = sorted(combinations(range(len(sizes)), 2), key=lambda p: (-cross(p)[0], p))[:pair_count]
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in best}
    for _ in range(pair_rounds):
        for p in best:
            step = rate * cross(p)[1]
            model.pairs[p] += step
            total += step[b[:, p[0]], b[:, p[1]]]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled texts, chosen by a hash of their id."""
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    )

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(text_features)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the sample holds at most max_rows pairs of numbers, whatever the size of the corpus
    rows = texts.join(F.broadcast(sample), "id").select("id", "label", features("text").alias("x"))
    # ids may repeat in the texts too
    rows = rows.orderBy("id", "label", "x").limit(max_rows).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy(dtype=float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Probability, from 0 to 1, that a text is of good quality."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
        give_back_memory()
        return pd.Series(model.score(x))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that is kept apart for testing a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning only from labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    score = quality_score("text", learn_quality(documents, labels))
    return (
        documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model does not reject, with all their columns."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(quality_score("text", learn_quality(docs, labels)) >= KEEP_SCORE)
