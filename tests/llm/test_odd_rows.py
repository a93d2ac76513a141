"""Null ids, repeated rows, a very long text and extra columns whose names the operators use themselves."""

import os

import pytest

from clickloom.llm import decontamination, mixing, near_duplicates, repeated_text, secrets, sharding, token_counts, toxicity

EXTRA = ["_row", "_dropped", "_leaked", "_toxic", "_id", "_source", "_copies", "node", "root", "key", "spans", "items", "score", "shard", "SLOT"]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA)


def sentence(seed, n=40):
    return " ".join(f"w{(seed * 31 + k * k) % 97}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(i), "a") for i in range(20)]
    rows += [(3, sentence(3), "a"), (None, sentence(50), None), (None, None, None), (30, sentence(60, 200_000), "b"), (31, "", "b")]
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")


def test_filters_keep_clean_rows_as_they_are(spark, docs, labels):
    items = spark.createDataFrame([(1, sentence(5)), (None, None)], "item_id long, text string")
    want = sorted(map(str, docs.collect()))
    assert sorted(map(str, toxicity.drop_toxic(docs, labels).collect())) == want
    # Rows of one id are one document, so a repeated row is no duplicate of another document.
    assert sorted(map(str, near_duplicates.drop_near_duplicates(docs).collect())) == want
    clean = sorted(str(r) for r in docs.collect() if r.doc_id != 5)
    assert sorted(map(str, decontamination.drop_contaminated(docs, items).collect())) == clean


def test_every_row_is_mixed_and_placed(docs, labels):
    mixed = mixing.mix_documents(docs, labels)
    assert mixed.columns == docs.columns and mixed.count() > 0
    placed = sharding.shard_documents(docs, 3)
    assert placed.columns == [c for c in docs.columns if c not in ("shard", "SLOT")] + ["shard", "slot"]
    assert placed.count() == docs.count() and placed.distinct().count() == docs.count()


def test_texts_under_one_id_or_none_lose_only_their_own_repeats(spark):
    passage = sentence(7, 150)
    texts = [(1, passage + " first"), (1, "short"), (None, "x " + passage), (None, sentence(8, 150)), (2, None)]
    left = repeated_text.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(passage) >= repeated_text.LENGTH
    assert sorted(bytes(r.kept).decode().strip() for r in left) == sorted(["first", "short", "x", sentence(8, 150), ""])


def test_every_row_is_scanned(docs):
    n = docs.count()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert token_counts.count_tokens(docs, file.read()).count() == n
    assert secrets.find_secrets(docs).count() == n
    assert repeated_text.remove_repeats(docs).count() == n
