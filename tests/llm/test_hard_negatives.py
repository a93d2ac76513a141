"""Mined negatives equal those found by scoring every pair."""

import math
import random

import pytest

from clickloom.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchor_ids, k=5, least=80):
    own = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
           if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchor_ids & own.keys():
        scores = sorted((-sum(x * y for x, y in zip(own[a][1], v)), i, label) for i, (label, v) in own.items())
        for p, i in [(-s, i) for s, i, label in scores if label == own[a][0] and i != a][:k]:
            near = [(-s, n) for s, n, label in scores if label != own[a][0] and least * p <= -100 * s <= 100 * p][:k]
            out += [(a, i, r + 1, n, p, s) for r, (s, n) in enumerate(near)]
    return sorted(out)


def made_up_vectors(n, spread, seed):
    """Vectors around a few centres, with halves so that scores tie, and odd rows."""
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, [round(2 * (c + rnd.gauss(0, spread))) / 2 for c in rnd.choice(centres)], rnd.randint(0, 2), "x") for i in range(n)]
    nan = float("nan")
    return rows + [(n, None, 1, None), (n + 1, [0.0] * 8, 1, None), (n + 2, [nan] + [0.0] * 7, 1, None), (n + 3, [None] + [1.0] * 7, 1, None), (n + 4, [1.0] * 8, None, None)]


@pytest.mark.parametrize("spread", [0.1, 0.6, 3.0])
def test_equals_brute_force(spark, spread):
    rows = made_up_vectors(300, spread, 7)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = mine_negatives(vectors, vectors.filter("vec_id % 10 = 0"))
    want = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert sorted(map(tuple, got.collect())) == want and want


def test_blocks_don_t_matter(spark, monkeypatch):
    monkeypatch.setattr("clickloom.llm.hard_negatives.ROW_BLOCK", 40)
    monkeypatch.setattr("clickloom.llm.hard_negatives.ANCHOR_BLOCK", 7)
    rows = made_up_vectors(200, 0.4, 3)
    vectors = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = mine_negatives(vectors, vectors.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, {i for i, *_ in rows if i % 10 == 0})


def test_large_numbers_stay_exact(spark):
    big = 3e5
    rows = [(0, [big, 1.0], 0, ""), (1, [big, 2.0], 0, ""), (2, [big, 1.0], 1, ""), (3, [big, 1.00390625], 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, mine_negatives(vectors, vectors.filter("vec_id = 0")).collect())) == brute_force(rows, {0})


def test_without_rows_or_anchors(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(made_up_vectors(5, 1, 1), SCHEMA)
    assert mine_negatives(empty, empty).count() == 0
    assert mine_negatives(some, empty).count() == 0
