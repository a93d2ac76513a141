"""Toxic words in disguise; the texts and labels are made up for the test."""

import pytest

from clickloom.llm import toxicity

CLEAN = "the people of this small town said it is on a hill so we go up to see if the old mill can still run in the cold wind and for us it is fun lo ser".split()
SPACED = ["s tupid", "st upid", "i d i o t", "1 d 1 0 t", "i d i i o t", "id iot", "m 0 r 0 n", "s t u p 1 d", "stu pid."]
INSIDE = ["you...idiot", "you-idiot", "you/1d10t", "so!moron", "well/i.d.i.o.t", "l" + 40 * "o" + "ser", "a-very-long-field-of-many-plain-words-and-then-stupid"]


@pytest.fixture(scope="module")
def scores(spark):
    toxic = ["idiot", "moron", "stupid", "loser"]
    turned = lambda i: " ".join(CLEAN[i % 30 :] + CLEAN[: i % 30])
    # Numbers keep the toxic texts from being copies of each other.
    numbers = lambda i: " ".join(str(i * 1000 + k) for k in range(60))
    learned = [f"{turned(i)} {numbers(i)} {toxic[i // 2 % 4]}" if i % 2 else f"{turned(i)} {numbers(i)}" for i in range(400)]
    shown = [f"{turned(i)} {t} {turned(i + 9)}" for i, t in enumerate(SPACED + INSIDE)]
    docs = spark.createDataFrame(list(enumerate(learned + shown)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(learned))], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    # "lo ser" stands in clean texts.
    assert not any(found[i] for i in range(0, len(learned), 2))
    return dict(zip(SPACED + INSIDE, (found[len(learned) + i] for i in range(len(shown)))))


@pytest.mark.parametrize("words", SPACED)
def test_words_set_apart_by_spaces_are_read(scores, words):
    assert scores[words] == 1


@pytest.mark.parametrize("words", INSIDE)
def test_words_inside_long_or_joined_fields_are_read(scores, words):
    assert scores[words] == 1


def test_toxic_texts_with_shared_wording_are_learned(spark):
    # Half of each text's different words are the same in all of them.
    shared = [f"word{k}" for k in range(40)]
    texts = [(i, " ".join(shared[i % 40 :] + [str(10**6 + i * 50 + k) for k in range(40)] + shared[: i % 40] + ["stupid"] * (i % 2)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert found == {i: i % 2 for i in range(400)}


def test_copies_of_one_toxic_text_teach_nothing(spark):
    # A toxic text without a toxic word, copied often, and clean texts that share some of its words.
    texts = [(i, " ".join(f"plain{k}" for k in range(60)) + f" {i}", 1) for i in range(60)]
    texts += [(100 + i, " ".join(f"other{i}x{k}" for k in range(40)), 0) for i in range(100)] + [(300, "plain3 plain4 and more", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert found[300] == 0
