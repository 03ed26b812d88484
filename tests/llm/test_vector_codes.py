"""Vector codes against plain k-means in whole numbers; all vectors are made up."""

import hashlib
import math
import random

import numpy as np

from caremart.llm.vector_codes import compress_vectors, nearest

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string, whole int"


def plain_codes(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * width:(p + 1) * width]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    assign = lambda v, p: min(range(len(books[p])), key=lambda e: (gap(cut(v, p), books[p][e]), e))
    for _ in range(6):
        for p in range(8):
            codes = [assign(v, p) for _, v, _ in kept]
            for e in set(codes):
                own = [cut(v, p) for (_, v, _), c in zip(kept, codes) if c == e]
                books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    out, labels = [], {}
    for i, v, label in kept:
        codes = [assign(v, p) for p in range(8)]
        error = sum(gap(cut(v, p), books[p][c]) for p, c in enumerate(codes))
        labels[label] = labels.get(label, 0) + error
        out.append((i, "".join(f"{c:02x}" for c in codes), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, code, error, labels[label], digest) for i, code, error, label in out]


def check(spark, rows):
    vectors = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, compress_vectors(vectors).collect())) == sorted(plain_codes(rows))


def test_codes_equal_plain_k_means(spark):
    draw = random.Random(7)
    rows = [(k, [draw.choice([0.0, 0.5, -1.0]) + draw.gauss(0, 0.2) for _ in range(16)], draw.choice([1, 2, None]))
            for k in range(300)]
    rows += [(400 + k, [0.25] * 16, 1) for k in range(50)]  # many equal vectors: ties
    rows += [(500, None, 1), (501, [None] + [0.0] * 15, 1), (502, [math.nan] * 16, 2), (503, [math.inf] * 16, 2)]
    check(spark, rows)


def test_few_and_no_vectors(spark):
    check(spark, [(k, [float(k % 2)] * 8, None) for k in range(5)])
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA)).count() == 0


def test_balls_leave_out_no_nearer_entry():
    random = np.random.default_rng(1)
    for _ in range(200):
        rows, entries = random.integers(-6, 6, (40, 2)), random.integers(-6, 6, (7, 2))
        code, best = nearest(rows, entries, random.integers(0, 7, 40))
        gaps = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (code == gaps.argmin(axis=1)).all() and (best == gaps.min(axis=1)).all()
