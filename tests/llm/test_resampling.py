"""Resampling equals plain Python, draws texts like the target, and ranks exactly."""

import hashlib
import math
import random
import re
import zlib

from clickloom.llm import resampling as R

SCHEMA = "doc_id long, text string, rank string"


def plain_ranks(docs, target, share=0.1, longest=1, buckets=R.BUCKETS):
    def features(text):
        lowered = (text or "").translate(str.maketrans(R.UPPER, R.LOWER))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = [0] * buckets, [0] * buckets
    for table, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for b in features(text)[1]:
                table[b] += 1
    s_all, t_all = sum(s) + buckets, sum(t) + buckets
    gains = [math.floor(1000 * math.log((y + 1) * s_all / ((x + 1) * t_all))) for x, y in zip(s, t)]
    rows = []
    for i, text, *_ in docs:
        words, own = features(text)
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{R.SEED}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    taking = sorted((r for r in rows if r[5] >= R.LEAST_WORDS), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(taking[: math.floor(len(taking) * share + 1e-9)]):
        r[4] = k + 1
    return sorted(tuple(r[:5]) for r in rows)


def made_up_texts(n):
    """Half of the texts share their words with the target."""
    rnd = random.Random(2)
    word = lambda kind: f"{kind}{rnd.randint(0, 40)}É"
    docs = [(i, " ".join(word("Alpha" if i % 2 else "beta") for _ in range(rnd.randint(15, 60))), "x") for i in range(n)]
    return docs, [" ".join(word("alpha") for _ in range(200)) for _ in range(5)]


def test_equals_plain_python(spark):
    docs, target = made_up_texts(600)
    docs += [(1000, None, None), (1001, "", None), (1002, "--- !!", None), (1003, "word " * 100_000, None)]
    tables = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target] + [(None,)], "text string")
    for longest in (1, 3):
        got = R.rank_by_target(*tables, share=0.25, longest=longest)
        assert sorted(map(tuple, got.collect())) == plain_ranks(docs, target, 0.25, longest)
    drawn = R.resample(*tables, share=0.25)
    assert drawn.columns == tables[0].columns
    ids = {r.doc_id for r in drawn.collect()}
    assert ids == {r[0] for r in plain_ranks(docs, target, 0.25) if r[4]}
    assert sum(i % 2 for i in ids) > 0.7 * len(ids)


def test_ranks_cover_every_segment(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(0, 30), i, "x") for i in range(5_000)] + [(None, i, "y") for i in range(20)]
    table = spark.createDataFrame(rows, "a long, b long, other string").repartition(7)
    got = R.rank_first(table, ["a", "b"], 1.0).filter("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 5_001))
    assert [(r.a, r.b) for r in got] == sorted((a, b) for a, b, _ in rows if a is not None)


def test_empty_tables_and_null_ids(spark):
    empty, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert R.rank_by_target(empty, target).count() == 0 and R.resample(empty, target).count() == 0
    text = "one two three four five " * 5
    some = spark.createDataFrame([(None, text, None), (None, text, None), (1, text, None)], SCHEMA)
    ranks = [r["rank"] for r in R.rank_by_target(some, target, share=1.0).collect()]
    assert sorted(ranks) == [1, 2, 3]
    assert R.resample(some, target, share=1.0).count() == 3
