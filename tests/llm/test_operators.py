"""Training-data operators against brute force and exact round trips, on small made-up rows.

The rows include nulls, empty and repeated texts, very long ones, and columns
whose names clash with those that the operators use inside.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snowform.llm import (
    bit_sliced, bpe_codec, decontaminate, extendible_shards, license_scan, quality_gam, shingle_join, token_files,
    url_filter, warc_files,
)
from snowform.llm.staging import staged
from snowform.session import fresh_folder

DOCS = "doc_id long, text string, id string, block int, entry int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of a few bases, odd white space, and one very long text."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    rows = [None, "", " ", "one", "One  TWO\nthree", "a b 　c  d ", "x" * 70_000 + " end", "same words here now", "same words here now"]
    for _ in range(6):
        base = rng.choices(words, k=rng.choice((8, 30, 120, 600)))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(n, t, "clash", n, None) for n, t in enumerate(texts)], DOCS)


def plain_shingles(text, width):
    """Distinct word n-grams as tuples; a shorter text is one."""
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
    words = re.findall(rb"[^\x20\x09-\x0D]+", words)
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent,block_shingles", [(4, 85, 1 << 19), (5, 80, 1 << 19), (5, 80, 500)])
def test_jaccard_classes_match_brute_force(docs, texts, monkeypatch, width, percent, block_shingles):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block_shingles)
    sets = [plain_shingles(t, width) for t in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = shingle_join.near_duplicate_classes(docs, width=width, percent=percent).collect()
    assert sorted(map(tuple, got)) == [(n, len(s), root[n]) for n, s in enumerate(sets)]


def test_index_entries_meet_for_every_pair_above_the_threshold():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        for _ in range(400):
            n = int(rng.integers(4, 300))
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            b = np.unique(np.concatenate([a[int(rng.integers(0, 1 + n // 8)):], rng.integers(0, 1 << 63, int(rng.integers(0, 1 + n // 8))).astype(np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and len(a) != both:
                entries = [shingle_join.index_entries(s, (s % np.uint64(7)).astype(np.int64), percent) for s in (a, b)]
                assert len(np.intersect1d(*entries)), (percent, len(a), len(b), both)


def test_unrelated_short_sets_share_hardly_any_index_entry():
    rng = np.random.default_rng(4)
    for size in (6, 8, 9, 34):
        entries = [np.unique(shingle_join.index_entries(np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64)), np.zeros(size, np.int64), 80))
                   for _ in range(4000)]
        assert np.unique(np.concatenate(entries), return_counts=True)[1].max() <= 3


def test_of_copies_the_smallest_id_stays_even_where_ids_repeat(spark):
    same, other = "these five words and more of them", "quite another text of some seven words"
    rows = [(9, same, 1), (4, same, 2), (None, same, 3), (7, other, 4), (7, "a third text that shares its id only", 5), (2, " ", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, place int").coalesce(1)
    assert sorted(r["place"] for r in shingle_join.keep_one_of_each_class(spark, df, "").collect()) == [2, 4, 5, 6]


def test_a_block_of_many_short_texts_keeps_each_with_its_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.RANK_FILE)
    rows = [(n, f"text {n} of many" if n % 7 else None) for n in range(2 * bpe_codec.TEXTS_AT_ONCE + 100)]
    coded = bpe_codec.encode(spark.createDataFrame(rows, "doc_id long, text string"), path)
    assert dict(map(tuple, coded.collect())) == {n: bpe_codec._encoding(path).encode_ordinary(t or "") for n, t in rows}


def test_ids_equal_the_tokenizers_and_decode_to_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.RANK_FILE)
    encoding = bpe_codec._encoding(path)
    coded = bpe_codec.encode(docs, path, block_bytes=20_000).withColumn("back", bpe_codec.decode("ids", path))
    got = {r["doc_id"]: (r["ids"], bytes(r["back"])) for r in coded.collect()}
    assert got == {n: (encoding.encode_ordinary(t or ""), (t or "").encode()) for n, t in enumerate(texts)}


def test_token_files_hold_every_document_in_order(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    folder = fresh_folder(spark, "token-test")
    manifest = token_files.write_token_files(docs, folder, path)
    rows = sorted(map(tuple, token_files.read_token_files(manifest, folder).collect()))
    tokenizer, start = token_files.WordEncoder(path).tokenizer, 0
    for (doc_id, before, ids), text in zip(rows, texts, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (before, np.frombuffer(ids, "<u4").tolist()) == (start, want), doc_id
        start += len(want)


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (90, 5)) / 256
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [0.5])]
    df = spark.createDataFrame(rows + odd + rows[:2], "id long, v array<double>").select("id", bit_sliced.quantised("v").alias("digits"))
    got = sorted(map(tuple, bit_sliced.top_k(df.where("id % 10 = 0"), df, k=4, block_rows=20).collect()))
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 90, 10):
        scores = whole @ whole[q]
        best = [n for n in np.lexsort((np.arange(90), -scores)) if n != q][:4]
        want += [(q, rank, int(n), int(scores[n])) for rank, n in enumerate(best, 1)]
    assert got == want


def test_queries_of_all_blocks_do_not_pass_through_the_driver(spark, capsys):
    rows = spark.range(100).select("id", F.array("id", F.lit(1).cast("long")).alias("digits"))
    bit_sliced.top_k(rows, rows, block_rows=10).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_large_components_give_exact_scores_or_an_error(spark):
    def best(x):
        df = spark.createDataFrame([(1, [x, 1.0]), (2, [1.0, 0.0]), (3, [-x, 2.0])], "id long, v array<double>")
        df = df.select("id", bit_sliced.quantised("v").alias("digits"))
        return sorted(map(tuple, bit_sliced.top_k(df.where("id = 2"), df, k=2).collect()))

    for x in (600_000.0, 2.0**40 + 0.5):
        assert best(x) == [(2, 1, 1, 256 * int(256 * x)), (2, 2, 3, -256 * int(256 * x))]
    for x in (2.0**50, 1e300):
        with pytest.raises(Exception, match="does not fit a long|too large"):
            best(x)


def test_longest_rule_decides(spark):
    urls = [None, "no scheme", "http://A.net/x", "http://example.net/en/1", "http://m.example.net/en/", "https://example.net/de/",
            "http://xexample.com/de/", "http://example.com/de/?q", "http://a.org/fr/", "http://net", "http://net/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, url_filter.RULES).collect()}
    assert [got[n] for n in range(len(urls))] == [
        (None, "allow"), (None, "allow"), ("net/", "block"), ("example.net/en/", "allow"), ("example.net/en/", "allow"), ("net/", "block"),
        (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), ("net/", "block")]


def test_shards_hold_all_rows_under_the_limit(spark, docs):
    # rows that differ in their text only, a text beyond the limit, and a column named like the one added
    more = spark.createDataFrame([(None, f"{n:04d}" * 300, "x", n, None) for n in range(12)] + [(7, "é" * 4000, "x", 0, None)], docs.schema)
    rows = docs.unionByName(more).withColumn("_shard", F.lit(3))
    folder = fresh_folder(spark, "shards-test")
    manifest = {r["shard"]: (r["shard_rows"], r["shard_bytes"]) for r in extendible_shards.write_shards(rows, folder, limit=5_000).collect()}
    assert all(size <= 5_000 or n == 1 for n, size in manifest.values())
    assert not any(a != b and b.startswith(a) for a in manifest for b in manifest)
    back = extendible_shards.read_shards(spark, folder, rows.schema)
    key = lambda r: tuple(map(str, r))
    assert sorted(back.drop("_shard").collect(), key=key) == sorted(rows.collect(), key=key)
    held = {}
    for r in back.select("_shard", "text").collect():
        n, size = held.get(r["_shard"], (0, 0))
        held[r["_shard"]] = (n + 1, size + len((r["text"] or "").encode()))
    assert held == manifest
    files = [len([f for f in os.listdir(f"{folder}/_shard=s{shard}") if f.endswith(".parquet")]) for shard in manifest]
    assert set(files) == {1}


def test_archives_store_equal_payloads_once(spark):
    long = "<p>\r\n\r\n</p>" * 20
    pages = [(3, "http://a.example/ b", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = fresh_folder(spark, "warc-test")
    rows = warc_files.read_warc_files(warc_files.write_warc_files(df, folder, file_bytes=300), folder).collect()
    got = {int(r["page_id"]): (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in rows}
    n = len(long)
    assert got == {1: (n, "response", None), 2: (0, "response", None), 3: (n, "revisit", "1"), 4: (5, "response", None),
                   5: (5, "response", None), 6: (n, "revisit", "1")}


def test_quotes_and_paraphrases_of_items_are_found(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(20)] for _ in range(12)]
    filler = lambda n: [word() for _ in range(n)]
    changed = [w if n % 6 else word() for n, w in enumerate(items[1])]
    texts = [filler(50) + items[0] + filler(200), filler(9) + changed + filler(9), filler(300), [], items[2][:5] + filler(100)]
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = decontaminate.benchmark_matches(df, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 1)]


def test_parts_of_long_items_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    filler = lambda n: [word() for _ in range(n)]
    items = [filler(200), filler(50), filler(50)]
    changed = [w if n % 8 else word() for n, w in enumerate(items[0][40:140])]
    # made-up texts: half an item, a changed part of one, a run across two passages, a few words only
    texts = [filler(70) + items[0][:100] + filler(90), filler(33) + changed + filler(5), filler(8) + items[1][8:21] + filler(300),
             items[2][5:12] + filler(60), items[1][:25] + filler(50) + items[2][25:]]
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    got = decontaminate.benchmark_matches(df, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 0), (2, 1), (4, 1), (4, 2)]


def test_quality_model_tells_held_out_texts_apart():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    good = [" ".join(word() for _ in range(rng.randrange(5, 200))) + "." for _ in range(300)]
    bad = [" | ".join(word() for _ in range(rng.randrange(5, 200))) for _ in range(100)]
    x = np.array([quality_gam.text_features(t) for t in good + bad])
    y = np.array([1.0] * 300 + [0.0] * 100)
    test = np.arange(400) % 5 == 0
    score = quality_gam.fit(x[~test], y[~test]).score(x[test])
    assert ((score >= quality_gam.KEEP_SCORE) == y[test]).mean() > 0.97
    assert quality_gam.fit(x[:0], y[:0]).score(x).std() == 0
    assert quality_gam.text_features(None) == quality_gam.text_features("")


def test_files_inherit_the_nearest_licence(spark):
    mit, gpl = (next(text for name, text in license_scan.TEMPLATES if name == wanted) for wanted in ("MIT", "GPL-3.0"))
    files = [(1, "a/LICENSE", mit), (2, "a/b/COPYING", gpl), (3, "a/b/c/x.txt", "plain"), (4, "a/y.txt", None), (5, "z/q.txt", ""),
             (6, "z/r.txt", "text\n" + mit), (7, None, "plain")]
    df = spark.createDataFrame(files, "doc_id long, path string, text string")
    got = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(df).collect()}
    assert got == {1: "MIT", 2: "GPL-3.0", 3: "GPL-3.0", 4: "MIT", 5: None, 6: "MIT", 7: None}


def test_notices_inside_other_text_are_found():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    prose = "the tool reads a table and writes it again in another order "
    wrapped = license_scan.SENTENCES[0][1].replace(" and ", " and\n * ").replace(" to ", "\n * to ")
    # made-up file texts
    want = {
        "# Copyright 2021 A. Writer. Licensed under the MIT license. See LICENSE in the project root for details.": "MIT",
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "/* SPDX-License-Identifier: Apache-2.0 */ " + prose: "Apache-2.0",
        prose * 3 + "and is released under the MIT License while " + prose * 3: "MIT",
        prose + wrapped + prose: "MIT",
        prose + "licensed under the GNU General Public License, version 3, " + prose: "GPL-3.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Licensed under the GNU General Public License, version 2. " + prose: "GPL-2.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 3.0.": None,
        "SPDX-License-Identifier: EUPL-1.2": None,
        prose + "copyright and permission are words of a licence " + prose: None,
    }
    assert {text: index.scan(text, False) for text in want} == want
    assert all(index.scan(f"{prose}{text} {prose}", False) == name for name, text in license_scan.TEMPLATES)


#: Openings of licence texts as they stand in licence files; holders and years are made up.
LICENSE_FILES = {
    "MIT": "Copyright (c) 2019 A. Holder\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation",
    "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software "
               "Foundation, Inc.\n Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software "
                "Foundation, Inc.\n\n  This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
                "GNU General Public License, supplemented by the additional permissions listed below.",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.",
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n\n   TERMS AND CONDITIONS FOR USE, "
                  "REPRODUCTION, AND DISTRIBUTION\n\n   1. Definitions.",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike 4.0 International\n\nCreative Commons Corporation is not a law firm. Creative Commons "
                       "Attribution-NonCommercial-ShareAlike 4.0 International Public License",
    "BSD-2-Clause": "Copyright (c) 2019, A. Holder\n\nRedistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list "
                    "of conditions and the following disclaimer.",
    "BSD-3-Clause": "Copyright (c) 2019, A. Holder\n\nRedistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met: retain the following disclaimer. Neither the name of the copyright holder nor the "
                    "names of its contributors may be used to endorse or promote products derived from this software.",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
    None: "All rights reserved. Ask the author before you copy anything.",
}


@pytest.mark.parametrize("name", LICENSE_FILES)
def test_licence_files_are_told_apart(name):
    text = LICENSE_FILES[name]
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    assert index.scan(text, True) == name
    assert index.scan(text + " and so on with other words" * 400, True) == name


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicate_classes(none).count() == 0
    assert extendible_shards.write_shards(none, fresh_folder(none.sparkSession, "no-shards")).count() == 0
    assert bpe_codec.encode(none, os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.RANK_FILE)).count() == 0


def test_words_encode_as_in_their_texts():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    # made-up text: contractions, marks, control and combining characters, special tokens spelled out
    texts = ["", " ", "İstanbul İ É́ é.", "don't we'll 12ab A,b  c <|endoftext|> x<|startoftext|>",
             "\t a\r\nb c d", "ΣΑΣ ª ǅ 가", "\x00 \x1c a�b", "x" * 5000, "The end. the END, end!"]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # with words unknown, then known
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == want


def test_stages_keep_clean_rows_without_id(spark):
    item = " ".join(f"item{n}" for n in range(20))
    plain = [" ".join(f"{c}{n}" for n in range(30)) for c in "abc"]
    rows = [(None, plain[0], 1), (None, plain[1], 2), (None, f"{plain[2]} {item}", 3), (4, plain[2], 4), (4, plain[2], 4), (5, plain[2], 5), (6, item, 6), (7, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held int")
    folder = fresh_folder(spark, "stage-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    once = shingle_join.keep_one_of_each_class(spark, docs, folder)
    assert sorted(r["held"] for r in once.collect()) == [1, 2, 3, 4, 6, 7]
    clean = decontaminate.keep_clean_documents(spark, once, folder)
    assert clean.columns == docs.columns
    assert sorted(r["held"] for r in clean.collect()) == [1, 2, 4, 7]


def test_different_texts_that_share_an_id_stay(spark):
    plain = [" ".join(f"{c}{n}" for n in range(30)) for c in "abc"]
    rows = [(1, plain[0], 1), (1, plain[1], 2), (1, plain[0], 3), (None, plain[2], 4), (None, plain[2], 5), (2, plain[1], 6), (3, None, 7), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held int").coalesce(1)
    assert sorted(r["held"] for r in shingle_join.keep_one_of_each_class(spark, docs, "").collect()) == [1, 2, 4, 7]


@pytest.mark.parametrize("first_id", [0, None])
def test_texts_that_stay_are_not_shuffled(spark, first_id):
    """However many rows go, the others keep their partition."""
    item = " ".join(f"item{n}" for n in range(20))
    plain = [" ".join(f"w{n}x{k}" for k in range(30)) for n in range(60)]
    rows = [(n or first_id, t) for n, t in enumerate([*plain, *plain[:20], *(f"{t} {item}" for t in plain[:20])])]
    folder = fresh_folder(spark, "stay-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = staged(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "stay")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for stage, stay in ((shingle_join.keep_one_of_each_class, 80), (decontaminate.keep_clean_documents, 80)):
            parts = [r[0] for r in stage(spark, docs, folder).select(F.spark_partition_id()).collect()]
            assert len(parts) == stay and len(set(parts)) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_staging_passes_long_texts_through_python_in_small_batches(spark):
    """40 made-up texts of 1 MB each."""
    def sizes(batches):
        for batch in batches:
            yield batch.select([]).from_pydict({"mb": [batch.nbytes >> 20]})

    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert max(r["mb"] for r in staged(long.mapInArrow(sizes, "mb long"), "sizes").collect()) <= 8
