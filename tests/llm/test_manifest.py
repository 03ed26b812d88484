"""The Merkle manifest against a plain recursive tree; all documents are made up."""

from hashlib import sha256

from pyspark.sql import functions as F

from caremart.llm.merkle import verify_received

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, root string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(nodes):
    """The root of ``nodes`` and for each the digests left and right of its ancestors."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified`` by document."""
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5])))
        trees[lang] = own, *grow([leaf_of(r[:5]) for r in own])
    root, above = grow([trees[lang][1] for lang in langs])
    out = []
    for lang, upper in zip(langs, above):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            folded = leaf_of((*row[:4], row[5]))
            for left, right in path + upper:
                folded = digest(left, folded, right)
            proof = digest(*(side for both in path + upper for side in both))
            out.append((row[0], leaf_of(row[:5]), subroot, root, proof, folded, folded == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA).repartition(5)
    found = [tuple(row) for row in verify_received(docs, {"text": "received"}).collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted(found, key=key) == sorted(expected(rows), key=key)


def test_proofs_equal_a_plain_tree(spark):
    rows = [(k, "web", ["en", "en", "en", "Zz", "é", None][k % 6] if k < 600 else "en", k, f"Text {k}",
             f"Text {k}" if k % 3 else f"text {k}") for k in range(0, 1400, 2)]
    rows += [(1, None, "lone", None, "only one", "only one"), (3, "x", "", 0, "", ""), (5, "x", "en", 0, None, None),
             (7, "x", "en", 0, "é" * 5000, None), (9, "x", "en", 1, "same", "same"), (9, "x", "en", 1, "same", "same"),
             (None, "x", "en", 1, "no id", "no id")]
    check(spark, rows)


def test_small_and_empty_corpora(spark):
    check(spark, [(4, "x", "en", 3, "abc", "abd")])
    check(spark, [(k, "x", "en", 3, "abc", "abc") for k in range(9)])
    check(spark, [(k, "x", f"l{k:02}", 3, "abc", "abc") for k in range(70)])
    assert verify_received(spark.createDataFrame([], SCHEMA), {"text": "received"}).count() == 0


def test_numbering_spreads_a_large_group(spark):
    from caremart.llm.merkle import numbered
    rows = spark.range(5000).select(F.lit("one").alias("group"), F.pmod(F.col("id") * 7919, 5000).alias("value"))
    placed = numbered(rows, ["group"], ["value"])
    assert placed.where("place <> value or members <> 5000").count() == 0 and placed.count() == 5000
