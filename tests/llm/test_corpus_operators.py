"""Corpus operators on small made-up rows: nulls, empty and long texts, ties,
repeated rows, empty tables and extra columns with the operators' own names."""

import hashlib
import itertools
import os
import random
import re
import time

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wharf.llm import byte_bpe, exact_dedup, fingerprints, licenses, near_duplicates, packing, quality, token_counts, url_filter, warc
from wharf.llm.common import table, tokenizer_file
from wharf.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, content string, n_tokens string, node int"
WORDS = [f"w{i}" for i in range(400)]
BASE = WORDS[:120]


def edited(words, *places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


TEXTS = [
    None,
    "",
    " \n\t ",
    "One two",
    "one  TWO",
    "ÉTÉ one",
    "été one",
    " ".join(BASE),
    edited(BASE, 60),
    edited(BASE, 60, 20),
    edited(BASE, 5, 30, 60, 90, 110),
    " ".join(BASE).upper(),
    "a, b!  it's (x)  　y <|endoftext|> z \x1c q",
    "x" * 30_000 + " " * 20_000 + "y",
    " ".join(WORDS * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", i, "x", "y", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library_and_decodes_back(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        library = byte_bpe.ByteBpe(file.read())._codec
    assert isinstance(library, tiktoken.Encoding)
    rows = byte_bpe.encode(docs, path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        if len(text) < 40_000:
            assert row.ids == library.encode_ordinary(text)
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, path).collect()}
    for row in rows:
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
    assert byte_bpe.encode(no_docs, path).count() == 0


def test_token_counts_equal_the_library(docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path, limit=100).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False))
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 100)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_copy_groups_equal_the_sql(spark, small_dir, docs, no_docs):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    expected = sorted(con.sql(exact_dedup.COPY_GROUPS_SQL).fetchall())
    whole = table(spark, small_dir, "documents")
    assert sorted(map(tuple, exact_dedup.copy_groups(whole).collect())) == expected
    # A digest that collides for all texts must not join them.
    assert sorted(map(tuple, exact_dedup.copy_groups(whole, hashed=lambda c: F.substring(F.md5(c), 1, 0)).collect())) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    assert exact_dedup.copy_groups(no_docs).count() == 0 and exact_dedup.drop_copies(no_docs).count() == 0


def similar_groups(texts):
    """Component and set size of each text by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs):
    rng = random.Random(5)
    texts = dict(enumerate(TEXTS))
    for size in (5, 9, 30, 36, 44, 150, 170, 330, 1500):
        words = [f"s{size}x{i}" for i in range(size)]
        for _ in range(14):
            changed = [w if rng.random() > 0.02 * rng.random() * 3 else "z" + str(rng.random()) for w in words]
            texts[len(texts)] = " ".join(changed[: size - rng.randrange(max(size // 5, 1))])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == similar_groups(texts)
    assert near_duplicates.near_duplicate_groups(docs).count() == len(TEXTS) + 1
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_packing_keeps_all_tokens_and_no_conflicts(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    lengths = {r.doc_id: r.n_tokens for r in byte_bpe.token_lengths(docs, path).collect()}
    pieces = packing.pack_documents(docs, path, capacity=256).toPandas()
    whole = pieces.groupby("doc_id")["length"].sum()
    assert all(whole[i] == n * (2 if i == 7 else 1) for i, n in lengths.items())
    used = pieces[pieces["length"] > 0]
    assert used.groupby("bin")["length"].sum().max() <= 256
    sourced = used[(used["doc_id"] % 4 == 0) & (used["length"] < 256)]
    assert not sourced.duplicated("bin").any()
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packing_keeps_near_duplicates_apart(spark, tmp_path):
    # Two similar texts of different sources, a third one, and blank copies.
    texts = [" ".join(BASE), edited(BASE, 60), " ".join(WORDS[200:300]), " \n ", " \n "]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r.doc_id: r.bin for r in packing.document_bins(spark, str(tmp_path)).collect()}
    assert len(bins) == len(texts) and bins[0] != bins[1] and bins[3] != bins[4]
    assert len(set(bins.values())) == 2


def test_best_fit_takes_the_tightest_compatible_bin():
    # Rooms of 4 and 3 are open when the item of 3 comes; the tighter one conflicts.
    assert packing.best_fit([7, 6, 3], [1, 2, 1], [0, 0, 0], 10) == [0, 1, 1]
    assert packing.best_fit([7, 6, 3], [0, 0, 0], [0, 0, 0], 10) == [0, 1, 0]


def test_quality_on_held_out_labels(spark, no_docs):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    every, labels = table(spark, base, "documents"), table(spark, base, "labels")
    seen = labels.where("xxhash64(doc_id) % 3 != 0")
    scored = quality.score_documents(every, seen).join(labels.where("xxhash64(doc_id) % 3 = 0").select("doc_id", F.col("quality").alias("good")), "doc_id")
    right = scored.agg(F.avg((F.col("keep") == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    assert quality.score_documents(no_docs, labels).count() == 0


def test_quality_learns_from_every_document_without_label(spark, small_dir, monkeypatch):
    every, labels = table(spark, small_dir, "documents"), table(spark, small_dir, "labels")
    read, whole = [], quality.corpus_lessons
    monkeypatch.setattr(quality, "corpus_lessons", lambda pool, *models: read.append(pool.count()) or whole(pool, *models))
    quality.train(every, labels, sample_rows=40)
    assert set(read) == {every.count() - 40}


def test_quality_without_labels_keeps_everything(docs, spark):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.keep_good(docs, none).count() == len(TEXTS) + 1


def test_url_verdicts_follow_rules_then_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://Sub.Example.ORG/en/12?x", None, "x"),
        (2, "http://a.net/1", canonical.format("https://a.com/de/x"), "x"),
        (3, "http://b.net/1", '<meta http-equiv="refresh" content="0; url=http://a.net/1">', "x"),
        (4, "http://c.net/1", canonical.format("http://b.net/1"), "x"),
        (5, "http://d.net/1", canonical.format("/2"), "x"),
        (6, None, None, "x"),
        (7, "no url", "", "x"),
        (8, "http://e.org", None, "x"),
        (10, "http://i.net/1?a=1&b=2", canonical.format("http://j.com/de/1?a=1&amp;b=2"), "x"),
        (11, "http://k.net/1", canonical.format("http://i.net/1?a=1&amp;b=2"), "x"),
        (12, "http://l.net/1", '<meta http-equiv="refresh" content="0; url=http://i.net/1?a=1&#38;b=2">', "x"),
        (9, "http://f.net/1", canonical.format("http://g.com/de/1") + '<meta http-equiv=refresh content="0;url=http://h.org/">', "x"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(frame, url_filter.rule_table(spark)).collect()}
    assert found == {
        1: ("sub.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("a.net", "/1", None, "block"),
        3: ("b.net", "/1", None, "block"),
        4: ("c.net", "/1", None, "block"),
        5: ("d.net", "/1", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("e.org", "", None, "allow"),
        9: ("f.net", "/1", None, "allow"),
        10: ("i.net", "/1", None, "block"),
        11: ("k.net", "/1", None, "block"),
        12: ("l.net", "/1", None, "block"),
    }
    assert url_filter.judge(frame.limit(0), url_filter.rule_table(spark)).count() == 0


def test_unclosed_tags_take_little_time(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "<link rel=canonical " * 20_000 + "<meta http-equiv=refresh " * 20_000)], "page_id long, url string, html string")
    began = time.monotonic()
    assert url_filter.judge(pages, url_filter.rule_table(spark)).count() == 1
    assert time.monotonic() - began < 30


def test_archives_return_every_payload(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nrest"
    html = {1: "q" * 300 + "\r\n\r\n" + inner, 2: None, 3: "é" * 80, 4: "é" * 80, 5: "small", 6: "small", 7: "WARC/1.1\r\n" * 3}
    pages = spark.createDataFrame([(i, "http://x/\r\ny", h, "z") for i, h in html.items()], "page_id long, url string, html string, digest string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages.coalesce(1), str(tmp_path / "archives")).collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        kind = ("revisit", 3) if i == 4 else ("response", None)
        assert found[i] == (len(payload), hashlib.sha256(payload).hexdigest(), *kind)
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_revisits_of_a_page_with_two_payloads(spark, tmp_path):
    rows = [(1, "u", "a" * 200), (1, "u", "b" * 300), (2, "u", "b" * 300), (3, "u", "a" * 200), (3, "u", "a" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages, str(tmp_path / "archives")).collect())
    assert found == [(1, 200, "response", None), (1, 300, "response", None), (2, 300, "revisit", 1), (3, 200, "revisit", 1), (3, 200, "revisit", 1)]


def test_fingerprints_compare_edited_texts(docs, no_docs):
    rows = fingerprints.fingerprint_documents(docs.dropDuplicates(["doc_id"])).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text, following = TEXTS[row.doc_id] or "", TEXTS[row.doc_id - 1] or ""
        half = len(text) // 2
        other = text[: len(text) - half] + following[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(other.encode()).hexdigest()
        assert row.unchanged_chars == len(os.path.commonprefix([text, other]))
        assert 0 <= row.near_edited <= 1 and (row.near_edited == 1) >= (text == other)
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_span_hashes_and_common_extensions():
    one, other = fingerprints.PrefixHashes("xx hello world"), fingerprints.PrefixHashes("hello word")
    assert one.span(3, 9) == other.span(0, 9) and one.span(3, 10) != other.span(0, 10)
    assert one.common_extension(other, 3, 0) == 9 and one.common_extension(other) == 0


def test_license_notices(spark, no_docs):
    notice = dict(licenses.TEMPLATES[::-1])["MIT"]
    long_notice = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100)
    texts = [
        "Intro. " + notice + ". More",
        " ".join(WORDS) + "\n" + long_notice.replace("Software", "Program", 1) + " " + " ".join(WORDS),
        "This work is licensed under the GNU General Public License, version 3.",
        " ".join(WORDS),
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(rows).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT"), (1, "MIT"), (2, "GPL-3.0")]
    assert texts[0][found[0].start : found[0].end] == notice
    assert licenses.scan_licenses(no_docs).count() == 0


def test_sibling_licenses_are_told_apart(spark):
    # Notices as projects use them, put together for this test.
    header = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    clauses = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation. "
    )
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software. "
    disclaimer = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AS IS. "
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100) + ", and to permit persons to whom the Software is furnished to do so"
    under = "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    cases = [
        (header.format("General", 2), {"GPL-2.0-or-later"}),
        (header.format("General", 3), {"GPL-3.0-or-later"}),
        (header.format("Lesser General", 2.1), {"LGPL-2.1-or-later"}),
        (header.format("Lesser General", 3), {"LGPL-3.0-or-later"}),
        (header.format("Affero General", 3), {"AGPL-3.0-or-later"}),
        (header.format("General", 2) + "\n" + header.format("Lesser General", 2.1), {"GPL-2.0-or-later", "LGPL-2.1-or-later"}),
        ("It is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("It is licensed under the GNU General Public License, version 1.", {"GPL-1.0"}),
        (clauses + disclaimer, {"BSD-2-Clause"}),
        (clauses + third + disclaimer, {"BSD-3-Clause"}),
        (clauses + disclaimer + "\n" + clauses + third + disclaimer, {"BSD-2-Clause", "BSD-3-Clause"}),
        (clauses.partition("1.")[0], {"LicenseRef-BSD"}),
        (use + ", provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        (use + ". THE SOFTWARE IS PROVIDED AS IS", {"0BSD"}),
        (mit + ", subject to the following conditions:", {"MIT"}),
        (mit + ". THE SOFTWARE IS PROVIDED AS IS", {"MIT-0"}),
        ('Licensed under the Apache License, Version 2.0 (the "License"); ' + under + "http://www.apache.org/licenses/LICENSE-2.0", {"Apache-2.0"}),
        ("The contents of this file are subject to the Mozilla Public License Version 1.1; " + under + "http://www.mozilla.org/MPL/", {"MPL-1.1"}),
        ("Licensed under the Educational Community License, Version 2.0; " + under + "http://www.osedu.org/licenses/ECL-2.0", set()),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", {"CC-BY-NC-ND-3.0"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
        ("The author has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
    ]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(rows).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(cases) for name in names}
