"""Benchmark windows in documents against a plain search, with one set of windows and with several."""

import re
from hashlib import sha256

import pytest

from clickloom.llm import decontamination as D

ITEMS = [("a", "One two three, four five six seven eight nine TEN eleven"), ("b", "short item"), ("c", None), ("d", "?!"), (None, "no name here"), ("e", "short item")]
LONG = "one two three four five six seven eight nine ten eleven"
DOCS = [
    (1, f"x {LONG} y"), (1, "clean text under the same id"), (None, f"{LONG}!"), (None, "clean text without an id"), (2, None), (3, ""),
    (4, "a short-item, and SHORT ITEM; no name here"), (5, LONG[:40]), (6, "é " * 3000 + LONG), (6, "é " * 3000 + LONG), (7, "short itém"),
]


def plain(text, items, n=10):
    """Words, words hit and items found, by looking at every window at every place."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, own = set(), set(), words(text)
    for item, passage in items:
        w = words(passage)
        size = min(n, len(w))
        windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(own), hit, found


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id string, text string")


@pytest.mark.parametrize("set_windows", [D.SET_WINDOWS, 2])
def test_spans_and_items(tables, set_windows):
    got = [(r.doc_id, r.n_words, tuple(k for s in r.spans for k in range(s.start, s.end)), tuple(r["items"])) for r in D.find_leaks(*tables, set_windows=set_windows).collect()]
    want = []
    for doc_id, text in DOCS:
        n, hit, found = plain(text, ITEMS)
        want.append((doc_id, n, tuple(sorted(hit)), tuple(sorted(found, key=lambda v: v or ""))))
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("set_windows", [D.SET_WINDOWS, 2])
def test_rows_are_judged_by_their_own_text(tables, set_windows):
    docs, items = tables
    more = docs.selectExpr("doc_id", "text", "1 spans", "'x' key", "array(2) items")
    got = D.drop_contaminated(more, items, set_windows=set_windows)
    assert got.columns == more.columns
    assert sorted([tuple(r)[:2] for r in got.collect()], key=str) == sorted([d for d in DOCS if not plain(d[1], ITEMS)[1]], key=str)
    left = D.remove_spans(docs, items, set_windows=set_windows).collect()
    assert len(left) == len(DOCS) and not any(plain(r.text, ITEMS[:1])[1] for r in left)


def test_digest_columns(spark, odd_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = D.document_leaks(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    some = [r for r in rows if r.contaminated][:8] + [r for r in rows if not r.contaminated][:8]
    for r in some:
        n, hit, found = plain(docs[r.doc_id], items) if len(docs[r.doc_id] or "") < 20_000 else (r.n_words, None, None)
        if hit is not None:
            digest = sha256(",".join(sorted(str(i) for i in found if i is not None)).encode()).hexdigest()
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, len(hit), len(found), digest, bool(hit))
