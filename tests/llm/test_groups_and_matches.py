"""Near copies, top matches, languages and license notices against brute force; all rows are made up."""

import numpy as np
import pytest

from caremart.llm import knn
from caremart.llm.components import components
from caremart.llm.languages import predict_languages, train_languages
from caremart.llm.licenses import find_licenses
from caremart.llm.simhash import fingerprint, near_copies, near_links

DOCS = "doc_id bigint, text string, component_id string"  # the last column clashes with a result


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (5, 4), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_near_copies_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t ", "one", "ONE", "two words"]
    for _ in range(40):
        base = random.choice(words, 300).tolist()
        texts += [" ".join(base), " ".join([*base[:-1], "end"]), " ".join(base).upper()]
    bits = [fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_copies(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(int(r.fingerprint, 16), r.component_id) for r in rows] == list(zip(bits, group))
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_near_links_count_the_highest_bit(spark):
    bits = [0, 0x8000000000000001, 0xE000000000000000]  # two and three bits from the first
    points = spark.createDataFrame([(b - (b >> 63 << 64), node) for node, b in enumerate(bits)], "bits bigint, node bigint")
    assert {frozenset(link) for link in near_links(points, 2).collect()} == {frozenset((0, 1))}


@pytest.mark.parametrize("queries, vectors", [(4096, 32768), (7, 50)])
def test_top_matches_equal_all_products(spark, monkeypatch, queries, vectors):
    monkeypatch.setattr(knn, "GROUP_QUERIES", queries)
    monkeypatch.setattr(knn, "SLICE_VECTORS", vectors)
    random = np.random.default_rng(2)
    table = random.integers(-4, 5, (300, 6)) + 20 * random.integers(0, 3, (300, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(table)] + [(300, None), (301, [1, None]), (None, [1] * 6)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = knn.top_matches(df, df.where("vec_id % 20 = 0 or vec_id is null"), 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        scores = table @ table[q]
        best = sorted((k for k in range(300) if k != q), key=lambda k: (-scores[k], k))[:5]
        want += [(q, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert list(map(tuple, got)) == want
    assert knn.top_matches(df.limit(0), df.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_languages(docs)
    truth = {r.doc_id: r.lang for r in docs.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").collect()}
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs, model).collect()}
    assert np.mean([found[k] == lang for k, lang in truth.items()]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $$"), (None, "the thing and the other"), (5, "日本")], "doc_id bigint, text string")
    names = [r.lang_pred for r in predict_languages(odd, model).collect()]
    assert names[:3] == ["und"] * 3 and set(names[3:]) <= set(model.languages)
    assert predict_languages(odd, train_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_mixed_documents_have_several_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_languages(docs)
    text = {lang: " ".join(r.text for r in docs.where(f"lang = '{lang}'").limit(5).collect())[:4000] for lang in ("en", "de")}
    mixed = spark.createDataFrame([(1, text["en"] + " " + text["de"]), (2, text["en"])], "doc_id bigint, text string")
    first, second = predict_languages(mixed, model).orderBy("doc_id").collect()
    assert set(first.shares) == {"en", "de"} and min(first.shares.values()) > 0.3 and set(second.shares) == {"en"}


def test_a_document_may_have_every_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_languages(docs)
    parts = [" ".join(r.text for r in docs.where(f"lang = '{lang}'").limit(9).collect())[:4000] for lang in model.languages]
    row = predict_languages(spark.createDataFrame([(1, " ".join(parts))], "doc_id bigint, text string"), model).first()
    assert len(parts) == 4 and set(row.shares) == set(model.languages) and min(row.shares.values()) > 0.1


def test_license_notices(spark):
    rows = [(1, None), (2, ""), (3, "license"), (4, "x " * 5000 + "released UNDER the\nMIT (license)! " + "y " * 999),
            (5, "Licensed under the Apache License, Version 2.0. All rights reserved"), (5, "All rights are reserved"),
            (None, "Licensed under the GNU General Public License, version 3"), (7, "GNU General Public License, version 2"),
            (8, "İstanbul: Released under the MIT License")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {
        (4, "MIT"), (5, "Apache-2.0"), (5, "LicenseRef-all-rights-reserved"), (None, "GPL-3.0-only"),
        (8, "MIT")}
    mit = {r.doc_id: r for r in found if r.license == "MIT"}
    assert rows[3][1][mit[4].start:mit[4].end] == "released UNDER the\nMIT (license"
    assert rows[-1][1][mit[8].start:mit[8].end] == "Released under the MIT License"
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_wordings_of_licenses(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or"
    wordings = [
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("All rights reserved.", "LicenseRef-all-rights-reserved"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Released under the MIT License.", "MIT"),
        ("a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", "CC-BY-NC-SA-3.0"),
        ("a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        *((f"redistribute it and/or modify it {gnu.format(kind, version)}", name) for kind, version, name in (
            ("General", "2", "GPL-2.0-or-later"), ("General", "3", "GPL-3.0-or-later"),
            ("Lesser General", "2.1", "LGPL-2.1-or-later"), ("Affero General", "3", "AGPL-3.0-or-later"))),
        ("BSD 2-Clause License", "BSD-2-Clause"), ("SPDX-License-Identifier: ISC", "ISC")]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(wordings)], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    assert found == [(k, name) for k, (_, name) in enumerate(wordings)]
