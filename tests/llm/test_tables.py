"""Mixing, sharding, vectors, preferences and toxicity on small made-up tables with odd rows."""

import numpy as np
import pytest

from clickloom.llm import mixing, neighbours, preferences, sharding, toxicity

DOCS = "doc_id long, text string, source string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (i % 17 + 1), [None, "a", "b", "c"][i % 4], "x") for i in range(400)]
    return spark.createDataFrame([*rows, (400, None, "a", None), (401, "", "empty", None)], DOCS)


def test_shards_are_even_and_gapless(spark, docs):
    placed = sharding.shard_documents(docs, 5)
    assert placed.columns == ["doc_id", "text", "source", "shard", "slot"]
    rows = placed.collect()
    assert len(rows) == docs.count()
    sizes = [sum(len((r.text or "").encode()) + 16 for r in rows if r.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 2 * 101
    for k in range(5):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), 5).count() == 0


def test_mix_meets_targets(spark, docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (9, None), (None, 1)], "doc_id long, quality int")
    taken = mixing.mix_documents(docs, labels).collect()
    total = sum(len((r.text or "").split()) for r in docs.collect())
    # Weights by source in order: a 1, b 2, c 3, empty 1, null 2; the empty one can take nothing.
    for source, weight in {"a": 1, "b": 2, "c": 3, None: 2}.items():
        words = sum(len((r.text or "").split()) for r in taken if r.source == source)
        assert abs(words - total * weight / 8) <= 17
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix_documents(docs, labels).collect()))
    assert mixing.mix_documents(spark.createDataFrame([], DOCS), labels).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(600)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 3"), 5).collect()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:600] + rows[604:]}
    hits = total = 0
    for q in range(3, 600, 20):
        best = sorted((i for i in good if i != q), key=lambda i: (-good[i] @ good[q], i))[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert len(own) == 5
        hits, total = hits + len({r.vec_id for r in own} & set(best)), total + 5
    assert hits / total >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_preferences(spark):
    # Chat turns made up for the test.
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "hello"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, None, "same"), (2, "rejected", 0, None, "same"), (3, "chosen", 0, "user", "alone")]
    rows = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert rows[1].prompt == "<|user|>\nhi\n" and rows[1].chosen == ["<|assistant|>\nhello\n"] and rows[1].rejected == ["<|assistant|>\n\n"]
    assert rows[1].chosen_mask == [True] and rows[2].chosen == rows[2].rejected == [] and rows[2].n_shared == 1
    assert rows[3].prompt == "" and rows[3].rejected == []


def test_toxicity_restores_disguised_words(spark):
    # Insults are part of what the scorer has to find; all texts are made up.
    texts = [" ".join(f"w{i}x{k}" for k in range(12)) + (" idiot" if i % 4 == 0 else "") for i in range(400)]
    odd = ["you 1d10t there", "an iiidiot there", "i d i o t", None, "", "all is well"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[i] for i in range(400)] == [int(i % 4 == 0) for i in range(400)]
    assert [got[400 + k] for k in range(6)] == [1, 1, 1, 0, 0, 0]
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
