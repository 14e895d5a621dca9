"""Ranked search, repeated passages and Merkle proofs against plain versions of their own, on made-up rows.

The rows include nulls, empty and repeated texts, ties, a very long text, rows without id,
and columns whose names clash with those that the operators use inside.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from snowform.llm import merkle_manifest, ranked_search, repeats

DOCS = "doc_id long, text string, id string, anchor int, window int, tag int, ids int, level int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of several lengths, in an order unlike that of their ids."""
    rng = random.Random(11)
    words = [f"W{n}" if n % 9 else f"é{n}" for n in range(300)]
    shared = [rng.choices(words, k=k) for k in (12, 13, 14, 40, 200)]
    texts = [None, "", " \n ", "one", "One, TWO\tthree-four", "x" * 50_000 + " end", "a " * 60, "a " * 30, "＿ ٣ Ⅷ"]
    for _ in range(90):
        text = rng.choices(words, k=rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            text[rng.randrange(len(text) + 1):0] = passage
        texts.append(" ".join(text))
    texts += texts[20:30] + [" ".join(rng.choices(words, k=30_000))]
    ids = rng.sample(range(-50, 1000), len(texts))
    ids[12], ids[14] = ids[13], None
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1, 2, 3, 4, 5) for i, t in rows], DOCS).repartition(5)


@pytest.fixture(scope="module")
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _remains(rows, length):
    words = [(math.inf if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, text in words:
        for k in range(len(text) - length + 1):
            window = tuple(text[k:k + length])
            first[window] = min(first.get(window, i), i)
    for (doc_id, _), (i, text) in zip(rows, words):
        gone = {k + j for k in range(len(text) - length + 1) if first[tuple(text[k:k + length])] < i for j in range(length)}
        yield doc_id, len(text), len(gone), " ".join(w for k, w in enumerate(text) if k not in gone)


@pytest.mark.parametrize("length", [9, 13, 40])
def test_repeated_passages_are_cut_like_by_a_plain_search(docs, rows, small_batches, length):
    got = repeats.without_repeats(docs, length=length).collect()
    want = list(_remains(rows, length))
    assert sum(r[2] for r in want)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def _ranking(rows, queries, k):
    def terms(text):
        lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return [t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    texts = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    n, total = len(texts), sum(c.total() for _, c in texts)
    holders = Counter(t for _, c in texts for t in c)
    for query, text in queries:
        scores = []
        for i, counts in texts:
            size = 50 + 50 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * size))
                        for t in set(terms(text)) if t in counts)
            if score:
                scores.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1):
            yield query, rank, i, -score


@pytest.mark.parametrize("k", [3, 50])
def test_rankings_match_scores_of_all_texts(spark, docs, rows, small_batches, monkeypatch, k):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)  # several passes over the index
    queries = [(n, " ".join((t or "").split()[:25])) for n, (_, t) in enumerate(rows[9:40])] + [(77, "W1 w1 é9 nothing"), (78, ""), (79, None), (80, "?!")]
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item_id long, text string, query string")
    got = ranked_search.ranked(ranked_search.signature_index(docs), asked, k=k).collect()
    assert sorted(map(tuple, got)) == sorted(_ranking(rows, queries, k))


def _proofs(rows):
    """Levels of every group's tree as plain lists, and from them the proofs."""
    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha256("".join(levels[-1][k:k + 2]).encode()).hexdigest() for k in range(0, len(levels[-1]), 2)])
        return levels

    def siblings(levels, place):
        return [level[place >> k ^ 1] if place >> k ^ 1 < len(level) else "" for k, level in enumerate(levels[:-1])]

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: tree([r[2] for r in members[g]]) for g in groups}
    top = tree([trees[g][-1][0] for g in groups])
    for n, g in enumerate(groups):
        for place, (i, _, leaf, _) in enumerate(members[g]):
            path = siblings(trees[g], place) + siblings(top, n)
            yield i, leaf, trees[g][-1][0], top[-1][0], sha256("".join(path).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 3, 14])
def test_every_row_is_proved_and_changed_rows_are_not(spark, levels):
    rng = random.Random(2)
    rows = [(None if n % 40 == 7 else n // 2, g, sha256(str(n // 3).encode()).hexdigest(), None)
            for g, size in ((None, 5), ("", 1), ("a", 70), ("é", 33), ("z", 8)) for n in range(size)]
    changed = {rng.randrange(len(rows)) for _ in range(20)}
    rows = [(*r[:3], sha256(b"changed").hexdigest() if n in changed else None) for n, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, group string, leaf string, suspect string").repartition(4)
    got = merkle_manifest.manifest(df, levels).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(_proofs(rows), key=str)
    assert sum(r["folded"] != r["root"] for r in got) == len(changed)


def test_values_of_a_row_cannot_run_into_each_other(spark):
    rows = [("1", "2"), ("12", ""), ("", "12"), ("12", None), (None, "12"), ("1:1", "2")]
    df = spark.createDataFrame(rows, "a string, b string").select(merkle_manifest.row_digest("a", "b"))
    assert df.distinct().count() == len(rows)
    assert merkle_manifest.node("1:é-".replace("1", "2")) == spark.createDataFrame([("é", None)], "a string, b string").select(
        merkle_manifest.row_digest("a", "b")).first()[0]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert repeats.without_repeats(none).count() == 0
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.ranked(ranked_search.signature_index(none), queries).count() == 0
    assert ranked_search.ranked(ranked_search.signature_index(none), queries.limit(0)).count() == 0
    assert merkle_manifest.manifest(spark.createDataFrame([], "id long, group string, leaf string, suspect string")).count() == 0
