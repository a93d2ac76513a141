"""Text operators against plain Python versions, on small made-up rows with odd ones among them."""

import os
import re
from base64 import b64encode
from collections import Counter
from hashlib import sha384
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import decontamination, near_duplicates, repeated_text, secrets, token_counts

SCHEMA = "doc_id long, text string, size int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def story(seed, n):
    return " ".join(WORDS[(seed * 7 + k * k * (seed + 3)) % len(WORDS)] + str((seed * k) % 13) for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = story(1, 200)
    texts = [base, base, base.replace("alpha0", "other"), story(2, 150), story(3, 2), "", None, "  \n ", story(2, 60) + " " + story(5, 90), "É" * 500 + "ß", "ab" * 450]
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    for r in token_counts.count_tokens(docs, definition).join(docs, "doc_id").collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode())
    assert token_counts.count_tokens(empty, definition).count() == 0
    machine = token_counts.compiled(definition)
    for text in ["it's <|endoftext|>x", "ΑΣ ΣΑ", "1²½ 漢字!!", "\x1c\x85 a b", "<|ENDOFTEXT|>", "école"]:
        assert machine.counts(pa.array([text]))[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_chunks_compose(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        machine = token_counts.compiled(file.read())
    text = story(4, 40) + "   " + "x" * 50
    whole = machine.counts(pa.array([text]))[0]
    for size in (1, 7, 64):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert machine.long_text(text) == whole


def test_repeated_bytes(docs, empty):
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    length = repeated_text.LENGTH
    seen = Counter(t[p : p + length] for t in raw.values() for p in range(len(t) - length + 1))
    for r in repeated_text.remove_repeats(docs).collect():
        text, gone = raw[r.doc_id], set()
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone |= set(range(p, p + length))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    assert repeated_text.remove_repeats(empty).count() == 0


def test_near_duplicate_groups(docs, empty):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_are_dealt_to_blocks(docs, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(docs, 4).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    assert sorted(near_duplicates.near_duplicates(docs, 4).collect()) == want


def test_benchmark_windows(spark, docs, empty):
    items = spark.createDataFrame([(1, story(1, 12)), (2, story(3, 2)), (3, None), (4, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert found[0]["items"] == ["1"] and tuple(found[0].spans[0]) == (0, 12)
    assert found[4]["items"] == ["2"] and found[3]["items"] == [] and found[6].n_words == 0
    several = {r.doc_id: r for r in decontamination.find_leaks(docs, items, set_windows=1).collect()}
    assert {i: (r.spans, r["items"]) for i, r in several.items()} == {i: (r.spans, r["items"]) for i, r in found.items()}
    left = {r.doc_id: r.text for r in decontamination.remove_spans(docs, items).collect()}
    covered = {k for s in found[0].spans for k in range(s.start, s.end)}
    assert left[0].split() == [w for k, w in enumerate(story(1, 200).split()) if k not in covered] and left[6] is None
    assert decontamination.drop_contaminated(docs, empty.selectExpr("doc_id item_id", "text")).columns == docs.columns
    assert decontamination.find_leaks(empty, items).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    random = b64encode(sha384(b"made up").digest()).decode()
    texts = [f"é token: secret: 'abcdefgh12345678' {'0f' * 10}", f"AKIA{'Q7' * 8} Password=short", None, "", f"see {random} there", "x" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.find_secrets(docs).collect():
        text = texts[r.doc_id] or ""
        value = [m for m in re.finditer(secrets.ASSIGNMENT, text, re.ASCII) if len(m[2]) >= 12]
        assert [tuple(s) for s in r["assign"]] == [m.span() for m in value]
        assert [tuple(s) for s in r["hex"]] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
        assert [text[a:b] for a, b in r["random"]] == ([random] if r.doc_id == 4 else [])


def test_short_random_strings_are_found_among_ordinary_ones(spark):
    # All keys here are made up for the test.
    words = """the people of this small town have always known that nothing about weather could ever change their daily work because every morning
    brings another question from children who want to understand where rivers begin and why mountains stand still under heavy winter snow while
    travellers passing through number request buffer window message service account handler should return value without further delay""".split()
    draw = Random(7)
    pick = lambda n: [draw.choice(words) for _ in range(n)]
    name = [lambda w: "_".join(w), lambda w: "/".join(w), lambda w: "".join(x.title() for x in w), lambda w: "_".join(w).upper(), lambda w: "-".join(w) + "/2024/07/15"]
    ordinary = [name[i % 5](pick(5)) for i in range(3000)] + ["-" * 40, "=" * 25, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ACGT" * 8, "x" * 30]
    alphabets = {"hex": "0123456789ABCDEF", "base32": ascii_uppercase + "234567", "base64": ascii_letters + digits + "+/"}
    keys = ["".join(draw.choices(letters, k=n)) for letters in alphabets.values() for n in (20, 24, 32, 40) for _ in range(25)]
    texts = [" ".join([*pick(20), s, *pick(20)]) for s in ordinary + keys]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shown = {texts[r.doc_id][a:b] for r in found for a, b in r["random"]}
    assert not shown & set(ordinary)
    assert len(shown & set(keys)) >= 0.98 * len(keys)


def test_places_of_long_strings_in_odd_texts(spark):
    # All strings here are made up for the test.
    run = "aB3/" * 6
    texts = [run, f"é{run}😀{run}x é", f"{run[:19]} {run[:20]}", f"{run}.{run}\n{run}", "", None, "no long string", f"AKIA{'Z9' * 8}{run} aPi_KEY= '{run}' stoken:{run}"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, run)], "doc_id long, text string")
    kinds = {"assign": secrets.ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}", "unbroken": "[A-Za-z0-9+/_=-]{20,}"}
    patterns = {**secrets.FORMATS, "unbroken": secrets.UNBROKEN}
    searched = docs.select("doc_id", "text", *[secrets.hits(F.coalesce("text", F.lit("")), patterns[k]).alias(k) for k in kinds])
    for r in searched.select("doc_id", *[secrets.matches(F.coalesce("text", F.lit("")), patterns[k], F.col(k)).alias(k) for k in kinds]).collect():
        for kind, plain in kinds.items():
            assert [tuple(m) for m in r[kind]] == [(*m.span(), m[0]) for m in re.finditer(plain, texts[r.doc_id] or "", re.ASCII)]


def test_texts_without_matches_are_not_cut(spark):
    # An incomplete pattern fails as soon as a text is cut by it.
    docs = spark.createDataFrame([("some text", [])], "text string, found array<string>")
    assert docs.select(secrets.matches(F.col("text"), "(", F.col("found")).alias("m")).first().m == []
