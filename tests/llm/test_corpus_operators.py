"""The corpus operators against brute force on small tables with odd rows:
NULLs, empty texts, repeated rows, ties, empty tables and extra columns. All
texts are made up."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrkit.llm import (decontaminate, language, licenses, mixing, sharding, simhash, simple8b, token_files, top_k,
                        toxicity, warc)
from mrrkit.llm.tables import new_shared_folder

DOCS = "doc_id long, text string, source string, size string, label string"
WORDS = ["alpha", "Bravo", "charlie", "écho", "ÉCHO", "delta,", "golf", "x1", "42", "mike."]


def text_of(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = text_of(1, 3000)
    out = [(i, text_of(i, 30 + i), f"s{i % 3}", "x", "y") for i in range(2, 40)]
    out += [(50, text_of(5, 35), "s0", None, None), (51, text_of(5, 35) + " end", "s1", "x", "y"), (52, None, None, "x", "y"),
            (53, "", "s1", "x", "y"), (54, " \n\t ", "s2", "x", "y"), (55, "one", None, "x", "y"), (56, long, "s0", "x", "y"),
            (57, long, "s0", "x", "y"), (None, "no id here", "s2", "x", "y"), (7, text_of(7, 37), "s1", "x", "y")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 600
    pages = [(1, "http://a.example/\r\nX: 1", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", "")]
    planned = warc.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = warc.write_archives(planned, new_shared_folder(spark, "test-warc"), archive_bytes=200)
    got = {(r["record_id"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"]), r["payload_bytes"], r["problem"])
           for r in warc.read_archives(archives).collect()}
    data = big.encode()
    assert got == {("urn:page:1", "revisit", "urn:page:2", None, len(data), None), ("urn:page:2", "response", None, data, len(data), None),
                   ("urn:page:3", "response", None, b"", 0, None), ("urn:page:4", "response", None, b"small", 5, None),
                   ("urn:page:5", "response", None, b"small", 5, None), ("urn:page:", "response", None, b"", 0, None)}


def test_damaged_records_are_reported():
    record = warc.encode_record(1, "u", b"body", hashlib.sha1(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.decode_record(record)["problem"] is None
    assert "digest" in warc.decode_record(record.replace(b"body", b"b0dy"))["problem"]
    assert "length" in warc.decode_record(record[:-5])["problem"]
    assert "header" in warc.decode_record(b"")["problem"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(700)]
    vectors[10:60] = [(i, vectors[0][1]) for i in range(10, 60)]  # ties
    odd = [(800, None), (801, [None] * 16), (802, [float("nan")] * 16), (803, []), (None, vectors[1][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = top_k.top_k(df, F.col("vec_id") % 20 == 0, k=5, query_block=16, vector_block=200).collect()
    v = np.floor(64 * np.array([x for _, x in vectors])).astype(int)
    want = set()
    for q in range(0, 700, 20):
        best = sorted((-int(v[q] @ v[j]), j) for j in range(700) if j != q)[:5]
        want |= {(q, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_lists_settle_clear_searches_early():
    """Negative and zero components, large numbers, and equal vectors beyond k."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (900, 6))
    vectors[:300] = vectors[0]
    for factor in (1, 10**6):
        v, ids = vectors * factor, np.arange(900) * 3
        queries = np.vstack([v[:2], np.zeros((1, 6), int), v[700:710]])
        query_ids = np.array([0, 3, -1, *range(2100, 2130, 3)])
        at, who, score = top_k.search_lists(queries, query_ids, v, ids, 7)
        for i, q in enumerate(queries):
            want = sorted((-int(v[j] @ q), j) for j in range(900) if ids[j] != query_ids[i])[:7]
            assert list(zip(-score[at == i], who[at == i])) == want
    clear = np.vstack([np.full((3, 6), 60), vectors])
    able = top_k.SortedLists(clear).contenders(np.full((1, 6), 5), np.zeros((903, 1), bool), 3)
    assert list(np.flatnonzero(able[:, 0])) == [0, 1, 2]


def test_lists_are_read_for_many_queries_at_once():
    """Time per query stays far below that of adding up list entries one by one."""
    vectors = np.random.default_rng(2).integers(-30, 30, (8192, 64))
    start = time.process_time()
    at, who, score = top_k.search_lists(vectors[:512], np.arange(512), vectors, np.arange(8192), 20)
    assert time.process_time() - start < 5
    exact = vectors[:512] @ vectors.T
    exact[np.arange(512), np.arange(512)] = exact.min()
    assert np.array_equal(score.reshape(512, 20), -np.sort(-exact, axis=1)[:, :20])


def test_near_pairs_link_everything_within_three_bits(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(300)]
    prints = set(seeds)
    for s in seeds[:40]:
        for _ in range(30):
            s ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(s)
    values = np.array(sorted(prints), np.uint64)
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def join(i, j):
        a, b = find(i), find(j)
        parent[max(a, b)] = min(a, b)

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            join(i, int(j))
    want = {frozenset(int(values[i]) for i in range(len(values)) if find(i) == r) for r in {find(i) for i in range(len(values))}}
    df = spark.createDataFrame([(int(v.astype(np.int64)),) for v in values], "fingerprint long")
    parent = list(range(len(values)))
    place = {int(v.astype(np.int64)): i for i, v in enumerate(values)}
    for r in simhash.near_pairs(df).collect():
        join(place[r["a"]], place[r["b"]])
    assert {frozenset(int(values[i]) for i in range(len(values)) if find(i) == r) for r in {find(i) for i in range(len(values))}} == want


@pytest.mark.parametrize("most", [0, 3, 4, 6])
def test_near_pairs_meet_at_any_distance(spark, most):
    rng = random.Random(most)
    pairs = set()
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), most))
        pairs.add(frozenset(int(np.uint64(x).astype(np.int64)) for x in (a, b)))
    df = spark.createDataFrame([(x,) for pair in pairs for x in pair], "fingerprint long")
    got = {frozenset((r["a"], r["b"])) for r in simhash.near_pairs(df, most).collect()}
    assert got == {pair for pair in pairs if len(pair) > 1}


def test_one_document_of_each_group_stays(spark, docs, nothing):
    kept = simhash.without_near_duplicates(spark, docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert 57 not in ids and 56 in ids and 50 not in ids and ids.count(7) == 1
    # Texts without words share fingerprint 0.
    assert {52, 53, 54} & set(ids) == {52}
    assert simhash.without_near_duplicates(spark, nothing).count() == 0


def test_different_documents_without_own_ids_stay(spark):
    # Made-up texts: 20 without an id, two under id 1, each of them twice.
    rows = [(None if i < 20 else 1, text_of(1000 + i, 80)) for i in range(22)]
    kept = simhash.without_near_duplicates(spark, spark.createDataFrame(rows * 2, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


def test_contamination_equals_brute_force(spark, docs, rows, nothing):
    items = [(1, " ".join(text_of(5, 35).split()[4:19])), (2, text_of(9, 39).upper()), (3, "one"), (4, None), (5, "..."),
             (6, " ".join(text_of(1, 3000).split()[100:103])), (1, "not found anywhere at all in any of these texts here")]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))

    want = []
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            k = min(10, len(p))
            for j in range(len(p) - k + 1 if k else 0):
                for i in range(len(w) - k + 1):
                    if w[i:i + k] == p[j:j + k]:
                        hit.update(range(i, i + k))
                        found.add(item)
        want.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    got = [(r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in decontaminate.contamination(docs, bench).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(h for _, _, h, _ in want)
    clean = decontaminate.without_contamination(spark, docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(h == 0 for _, _, h, _ in want)
    assert decontaminate.contamination(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.contamination(nothing, bench).count() == 0


@pytest.mark.parametrize("values", [[], [0] * 5000, [7], [2**64 - 1, 0, 2**60, 2**60 - 1, 5] * 700, list(range(3000))])
def test_simple8b_round_trip(values):
    data = np.array(values, np.uint64)
    assert (simple8b.decode(*simple8b.encode(data), len(data)) == data).all()


def test_token_files_hold_all_ids_in_order(spark, docs, rows, nothing):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    whole = Tokenizer.from_file(path)
    got = token_files.tokenized(docs, path).orderBy("start").collect()
    start, by_id = 0, {}
    for doc_id, text, *_ in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        by_id[doc_id] = (len(ids), zlib.crc32(ids.tobytes()))
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    for r in got:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, *by_id[r["doc_id"]])
        start += r["n_tokens"]
    assert token_files.tokenized(nothing, path).count() == 0


def test_shards_are_even_and_a_new_shard_moves_little(docs, rows, nothing):
    got = sharding.ring_shards(docs, 5).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(5)}
    assert len(got) == len(rows) and all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.ring_shards(nothing, 5).count() == 0
    counts = [(a, 1) for a in range(0, sharding.ARCS, 16)]
    before, after = ({p[0]: p[3] for p in sharding.place_arcs(counts, n, slack=0.25)} for n in (10, 11))
    assert sum(before[a] != after[a] for a in before) < 0.3 * len(before)


def test_mix_meets_its_targets(docs, nothing):
    plan = {r["source"]: r for r in mixing.mix_plan(docs, budget=1.5).collect()}
    total = sum(r["source_size"] for r in plan.values())
    assert sum(r["target"] for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r["target"] <= 2 * r["source_size"] + 1e-6 for r in plan.values())
    free = [r["target"] / w for r, w in zip((plan[s] for s in ("s0", "s1", "s2", None)), (3, 1, 2, 3)) if r["target"] < 2 * r["source_size"] - 1e-6]
    assert free and max(free) == pytest.approx(min(free))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mixed_documents(docs).collect()))
    assert mixing.mixed_documents(nothing).count() == 0


def test_toxicity_is_learned_and_clean_documents_stay(spark, nothing):
    rng = random.Random(2)
    texts = [(i, text_of(i, 60) + (f" zorgle{rng.randrange(9)} {text_of(i, 5)}" if i % 4 == 0 else ""), "s", "x", "y") for i in range(600)]
    df = spark.createDataFrame(texts + [(900, None, "s", "x", "y"), (901, "", "s", "x", "y")], DOCS)
    labels = spark.createDataFrame([(i, i % 3 and 1, int(i % 4 == 0)) for i in range(400)] + [(900, 1, None)], "doc_id long, quality int, toxic int")
    chain = toxicity.train_toxicity(df, labels)
    got = {r["doc_id"] for r in df.filter(toxicity.toxicity_of(spark, chain, F.col("text"))["toxic"] >= 0.3).collect()}
    assert got == {i for i in range(600) if i % 4 == 0}
    assert toxicity.train_toxicity(df, labels.limit(0)) is None and toxicity.train_toxicity(nothing, labels) is None


def test_languages_are_told_apart(spark):
    parts = {"aa": ["lor", "mip", "sut"], "bb": ["ghe", "kra", "wox"], "cc": ["çé", "ñu", "àb"]}
    rng = random.Random(3)
    texts = [(lang, " ".join("".join(rng.choices(p, k=3)) for _ in range(20))) for lang, p in parts.items() for _ in range(40)]
    model = language.fit_languages([t for _, t in texts[::2]], [x for x, _ in texts[::2]])
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)] + [(900, None), (901, "12 !"), (902, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(spark, model, df).collect()}
    assert all(got[i]["lang_pred"] == x and 0 <= got[i]["score"] <= 1 for i, (x, _) in enumerate(texts))
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    code = language.codewords(20)
    assert len({tuple(x) for x in code.tolist()}) == 20


def test_licenses(spark, nothing):
    mit = "\n".join(licenses.SENTENCES[k].capitalize() + "." for k in ("mit-grant", "mit-notice", "as-is"))
    cases = {"Text. Licensed under the Apache License, Version 2.0.\nMore": ["Apache-2.0"], mit: ["MIT"], "All rights reserved. All Rights Reserved.": ["all-rights-reserved"] * 2,
             licenses.SENTENCES["mit-notice"]: ["sentence:mit-notice"], "A license to thrill.": [], "": []}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)] + [(99, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values()) and got[99] == []
    assert all(re.search(licenses.CUE, s) for s in [*licenses.SENTENCES.values(), *licenses.OPENINGS])
    assert licenses.scan_licenses(nothing).count() == 0


def test_original_licence_headers(spark):
    gnu = """    This {what} is free software{a} you can redistribute it and/or modify
    it under the terms of the GNU {kind}General Public License as published by
    the Free Software Foundation{b} either version {version} of the License, or
    (at your option) any later version.

    This {what} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
    apache = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    asf = """/*
 * The ASF licenses this file to You under the Apache License, Version 2.0
 * (the "License"); you may not use this file except in compliance with
 * the License.  You may obtain a copy of the License at
 */"""
    cases = [(gnu.format(what="program", a=":", b=",", kind="", version=3), ["GPL-3.0-or-later"]),
             (gnu.format(what="program", a=";", b=";", kind="", version=2), ["GPL-2.0-or-later"]),
             (gnu.format(what="library", a=";", b=";", kind="Lesser ", version=2.1), ["LGPL-2.1-or-later"]),
             (gnu.format(what="program", a=":", b=",", kind="Affero ", version=3), ["AGPL-3.0-or-later"]),
             (apache, ["Apache-2.0"]), (asf, ["Apache-2.0"]),
             ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0"]),
             ("Licensed under the GNU Lesser General Public License version 2.\n1. Terms", []),
             ("This is free and unencumbered software released into the public\ndomain.", ["Unlicense"])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(df).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_notices_inside_sentences_and_names_in_them(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. {names} to endorse or promote products derived from this software without specific prior written permission."""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    kernel = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation."""
    cases = [(bsd.format(names="Neither the name of Example Inc. nor the names of its contributors may be used"), ["BSD-3-Clause"]),
             (bsd.format(names="Neither the name of the copyright holder nor the names of its\ncontributors may be used"), ["BSD-3-Clause"]),
             (bsd.format(names="The name of the author may not be used"), ["BSD-3-Clause"]),
             ("This project is licensed under the MIT License - see the LICENSE.md file for details", ["MIT"]),
             ("The code is released under the MIT license.", ["MIT"]), (mozilla, ["MPL-2.0"]), (kernel, ["GPL-2.0"]),
             ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
             ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", ["MIT", "Apache-2.0"]),
             ("Example is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
              "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["GPL-3.0-or-later"]),
             ("Distributed under the terms of the GNU General Public License version 2 or later", ["GPL-2.0-or-later"]),
             ("Available under an MIT-style license, or licensed under MIT-like terms. Permitted under mitigation.", [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(df).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_wrapped_and_single_line_notices_in_one_text(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    texts = ["Licensed under MIT\nSee the notes below\n\n" + bsd, "Licensed under MIT\n" + bsd + "Released under MPL 2.0\nThe end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(df).collect()}
    assert got == {0: ["MIT", "BSD-2-Clause"], 1: ["MIT", "BSD-2-Clause", "MPL-2.0"]}
