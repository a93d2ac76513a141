"""Toxicity scores for documents, on text restored from disguises.

Abuse is often disguised: digits and signs for letters (``1d10t``), stretched
letters (``iiidiot``), or letters set apart (``i.d.i.o.t``, ``i d 1 0 t``, ``id iot``).
A disguised word is read as the output of a noisy channel: every character may
stand for one of several letters or for none, and a Viterbi search finds the
likeliest letters under a character model counted over all documents. Disguised
fields, and short fields in a row, are also searched for whole words among the
marks; rows of fields that clean documents use, like "lo se", don't count.

A word, plain or restored, is scored by its beginnings and its whole form. Which
of these mark toxic documents is learned from labelled rows: a mark's weight is
its share of toxic documents, drawn towards zero while it is rare. All marks of a
document add to its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table
from clickloom.llm.words import ALPHANUMERIC, BASE, LOWER, SPACED, Words, mix, parts, text_bytes
from clickloom.session import materialize

#: About the most labelled rows from which the marks are learned.
SAMPLE_ROWS = 20_000
#: A mark's weight is toxic / (toxic + CLEAN * clean + RARITY), in texts: a word of 18 toxic texts convicts by
#: itself, rarer ones only together. Marks beyond chance have this log likelihood ratio at least.
RARITY, CLEAN, EVIDENCE = 40, 5, 9
LEAST_WEIGHT = 0.05
#: Values by which texts are compared, and the share of them that copies have in common.
SKETCH, COPIED = 128, 0.8
THRESHOLD = 0.3
NO_MARK = 0.05
BEGINNINGS = range(4, 9)
SLOTS = 1 << 20

#: Letters that a digit or sign can stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Where a field is split: at all punctuation, and at what can't stand for a letter.
BREAKS = [re.compile(r"[\W_]+"), re.compile(r"(?:(?![@$!|+(])[\W_])+")]
#: Most letters of the pieces of a word set apart; one piece can be longer.
SHORT = 3
KEPT, CHANGED, DROPPED, REPEATED = log(0.9), log(0.5), log(0.05), log(0.3)
LETTERS = np.zeros(256, np.int64)
LETTERS[97:123] = np.arange(1, 27)
LETTERS[128:] = 27


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """Log chances of each letter after each other one (28 by 28: none, a to z, other), over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28 * 28, np.int64)
        for batch in batches:
            for part in parts(batch):
                kinds = LETTERS[LOWER[text_bytes(part["text"])[0]]]
                total += np.bincount(kinds[:-1] * 28 + kinds[1:], minlength=28 * 28)
        yield pa.record_batch({"pair": pa.array(np.arange(28 * 28)), "n": pa.array(total)})

    counts = np.ones(28 * 28)
    for r in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] += r["n"]
    table = counts.reshape(28, 28)
    return np.log(table / table.sum(1, keepdims=True))


def restore(word: str, pairs: np.ndarray) -> str:
    """The likeliest letters behind ``word``, which is in lower case."""
    # A state is the last letter; its text is a chain of letters, so that long words take time in proportion.
    best: dict[str, tuple[float, tuple | None]] = {"": (0.0, None)}
    code = lambda c: int(LETTERS[ord(c)]) if c and ord(c) < 128 else 27 if c else 0
    # Each further repeat of a character is decided like the second one.
    for c in re.sub(r"(.)\1{2,}", r"\1\1", word):
        step: dict[str, tuple[float, tuple | None]] = {}
        options = [(c, KEPT)] if c.isalpha() else [(x, CHANGED) for x in DISGUISES.get(c, "")]
        for last, (score, text) in best.items():
            ways = [(x, score + cost + pairs[code(last), code(x)], (text, x)) for x, cost in options]
            if not c.isalpha():
                ways.append((last, score + DROPPED, text))
            elif c == last:
                ways.append((last, score + REPEATED, text))
            for x, s, t in ways:
                if x not in step or s > step[x][0]:
                    step[x] = (s, t)
        best = step
    text, letters = max(best.values(), key=lambda way: way[0])[1], []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def signs(word: str) -> list[str]:
    """The beginnings of a word, and its whole form."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + "."]


def readings(word: str, pairs: np.ndarray) -> set[str]:
    """A word and its parts between punctuation, without the signs around them, and restored where they look disguised."""
    word = word.lower()
    found = reading(word, pairs)
    if not word.isalnum():
        for part in {p for at in BREAKS for p in at.split(word)} - {word}:
            if len(part) > SHORT or sum(map(str.isalpha, part)) > 1:
                found |= reading(part, pairs)
    return found


def reading(word: str, pairs: np.ndarray) -> set[str]:
    bare = word.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    found = {bare}
    if word[:1] in DISGUISES and word[1:2].isalpha():
        bare = word[0] + bare.removeprefix(word[0])
    stretched = re.search(r"(.)\1\1", bare)
    if len(bare) > 3 and (stretched or not bare.isalpha()) and any(c.isalpha() for c in bare):
        found.add(restore(bare, pairs))
    return found


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row``, ``text`` and ``toxic`` of at most about ``SAMPLE_ROWS`` labelled documents, written once.

    The few chosen ids go to the texts, not the texts to them.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.filter(~held_out(F.col("doc_id")))
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return materialize(rows.select(F.monotonically_increasing_id().alias("row"), "text", "toxic"), "labelled-texts")


def copies(rows: DataFrame) -> set[int]:
    """Rows of toxic texts that nearly copy another one; copies share all their words, which says nothing about each word."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                words = Words(part["text"], SPACED)
                own = [np.unique(words.hash[words.doc == k])[:SKETCH].view(np.int64) for k in range(part.num_rows)]
                yield pa.record_batch({"row": part["row"], "sketch": pa.array(own, pa.list_(pa.int64()))})

    seen: dict[int, list[int]] = {}
    found = set()
    for r in sorted(rows.filter("toxic = 1").select("row", "text").mapInArrow(sketch, "row long, sketch array<long>").collect()):
        shared = Counter(k for value in r["sketch"] for k in seen.get(value, ()))
        if shared and max(shared.values()) >= COPIED * len(r["sketch"]):
            found.add(r["row"])
        else:
            for value in r["sketch"]:
                seen.setdefault(value, []).append(r["row"])
    return found


def learn_marks(docs: DataFrame, labels: DataFrame, pairs: np.ndarray) -> dict[str, float]:
    """Weights of the signs that mark toxic documents, learned from ``labelled_texts``."""
    rows = labelled_texts(docs, labels)
    left_out = copies(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, toxic = Counter(), Counter()
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            for row, text, mark in zip(*(batch[c].to_pylist() for c in ("row", "text", "toxic"))):
                if row in left_out:
                    continue
                words = set((text or "").lower().split())
                for w in words - known.keys():
                    known[w] = tuple(s for r in readings(w, pairs) for s in signs(r))
                own = set().union(*(known[w] for w in words))
                total.update(own)
                if mark:
                    toxic.update(own)
        # Signs of no toxic document in this part only matter if they occur in one elsewhere.
        yield pa.record_batch({"sign": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64()), "toxic": pa.array([toxic[s] for s in total], pa.int64())})

    counts = rows.mapInArrow(count, "sign string, n long, toxic long").groupBy("sign").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    toxic, clean = F.col("toxic"), F.col("n") - F.col("toxic")
    share = (1 + rows.filter("toxic = 1").count()) / (2 + rows.count())
    gain = lambda part, usual_: F.when(part > 0, part * F.log(part / F.col("n") / usual_)).otherwise(0.0)
    beyond_chance = (toxic > share * F.col("n")) & (gain(toxic, share) + gain(clean, 1 - share) >= EVIDENCE)
    weighed = counts.filter(beyond_chance).select("sign", (toxic / (toxic + CLEAN * clean + RARITY)).alias("weight"))
    marks = without_shared_beginnings({r["sign"]: r["weight"] for r in weighed.filter(F.col("weight") >= LEAST_WEIGHT).collect()})

    def usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(marks, pairs)
        for batch in batches:
            for part in parts(batch):
                yield pa.record_batch({"phrase": pa.array({phrase for _, phrase, _ in scorer.set_apart(Words(part["text"], SPACED))}, pa.string())})

    # A phrase of clean texts has no weight; its spaces keep it apart from the signs.
    clean = rows.filter("toxic = 0").select("text").mapInArrow(usual, "phrase string").distinct()
    return marks | {r["phrase"]: 0.0 for r in clean.collect()}


def without_shared_beginnings(marks: dict[str, float]) -> dict[str, float]:
    """``marks`` without beginnings that are clearly weaker than a longer mark: it is the longer one that is toxic, not what shares its beginning."""
    strongest: dict[str, float] = {}
    for sign, weight in marks.items():
        for n in BEGINNINGS:
            strongest[sign[:n]] = max(weight, strongest.get(sign[:n], 0.0))
    return {s: w for s, w in marks.items() if s.endswith(".") or w >= 0.8 * strongest[s]}


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from learning, a quarter of all."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


class Known:
    """Values of hashes seen before, in a table of fixed size."""

    def __init__(self):
        self.keys, self.values = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS)

    def get(self, hashes: np.ndarray, value: Callable[[int], float]) -> np.ndarray:
        """The value of each hash; ``value`` gives it from the place of a hash that is new."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        values = self.values[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            own, first, of = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = np.array([value(i) for i in new[first].tolist()], float)
            values[new] = found[of]
            at = slot[new[first]]
            self.keys[at], self.values[at] = own, found
        return values


class Scorer:
    """Scores of texts by their marks."""

    def __init__(self, marks: dict[str, float], pairs: np.ndarray):
        self.marks, self.pairs = marks, pairs
        self.words, self.beginnings, self.openings = Known(), Known(), Known()
        self.whole = {m[:-1]: w for m, w in marks.items() if m.endswith(".") and " " not in m and len(m) > 4}
        self.begun = {m[:n] for m in self.whole for n in range(len(m) + 1)}

    def word(self, word: str) -> float:
        found = max((self.marks.get(s, 0.0) for r in readings(word, self.pairs) for s in signs(r)), default=0.0)
        pieces = [p for p in BREAKS[1].split(word.lower()) if p]
        for k, piece in enumerate(pieces):
            if not piece.isalpha() and any(map(str.isalpha, piece)):
                found = max([found, *(self.whole.get(b, 0.0) for b in self.spelled({""}, piece))])
            if k < len(pieces) - 1:
                found = max(found, self.joined(pieces[k:])[1])
        return found

    def spelled(self, begun: set[str], field: str) -> set[str]:
        """The beginnings of marks that ``field`` can carry on from those in ``begun``."""
        for c in field:
            letters = c if c.isalpha() else DISGUISES.get(c, "")
            stay = {b for b in begun if not c.isalpha() or b.endswith(c)}
            begun = stay | {b + x for b in begun for x in letters if b + x in self.begun}
            if not begun:
                break
        return begun - {""}

    def joined(self, fields: Iterable[str]) -> tuple[str, float]:
        """The first fields that spell a marked word together, all but one of them short, and its weight."""
        begun, seen, own, lettered, long = {""}, set(), [], False, 0
        for field in fields:
            begun = self.spelled(begun, field)
            long += len(field.rstrip(".,;:!?")) > SHORT
            if not begun or long > 1:
                break
            own.append(field)
            lettered = lettered or any(map(str.isalpha, field))
            # A word spelled by fewer fields isn't spelled anew by digits and signs after it.
            weight = max((self.whole.get(b, 0.0) for b in begun - seen), default=0.0)
            seen |= begun & self.whole.keys()
            if weight and lettered and len(own) > 1 and (phrase := " ".join(own)) not in self.marks:
                return phrase, weight
        return "", 0.0

    def set_apart(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """Row, fields and weight of the words set apart by spaces."""
        data = words.data.tobytes()
        field = lambda i: data[words.start[i] : words.end[i]].decode().lower()
        # They begin where two fields in a row, one of them short, can begin a mark.
        short = words.end - words.start - (~ALPHANUMERIC[words.data[words.end - 1]]).astype(int) <= SHORT
        first = np.flatnonzero((short[:-1] | short[1:]) & (words.doc[:-1] == words.doc[1:]))
        first = first[self.beginnings.get(words.hash[first], lambda i: bool(self.spelled({""}, field(first[i])))) > 0]
        opens = self.openings.get(mix(words.hash[first] * BASE + words.hash[first + 1]), lambda i: bool(self.spelled(self.spelled({""}, field(first[i])), field(first[i] + 1))))
        ends = np.cumsum(words.counts)
        for k in first[opens > 0].tolist():
            phrase, weight = self.joined(map(field, range(k, ends[words.doc[k]])))
            if weight:
                yield words.doc[k], phrase, weight

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that at least one of a text's different marks is right, each taken by itself."""
        words = Words(texts, SPACED)
        data = words.data.tobytes()
        weights = self.words.get(words.hash, lambda i: self.word(data[words.start[i] : words.end[i]].decode()))
        wrong = np.full(len(texts), 1 - NO_MARK)
        marked = np.flatnonzero(weights)
        for doc, _, weight in {(words.doc[i], words.hash[i], weights[i]) for i in marked} | set(self.set_apart(words)):
            wrong[doc] *= 1 - weight
        return 1 - wrong


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) of every document.

    Null and empty texts, and texts without a mark, score ``NO_MARK``. Without
    labels nothing is marked. Only the text enters the score.
    """
    pairs = letter_pairs(docs)
    sent = docs.sparkSession.sparkContext.broadcast((learn_marks(docs, labels, pairs), pairs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*sent.value)
        for batch in batches:
            for part in parts(batch):
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "score": pa.array(scorer.scores(part["text"]), pa.float64())})

    scored = docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic, all columns as they are."""
    toxic = materialize(score_toxicity(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("_toxic")), "toxic")
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic"], "left_anti")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was held out from learning."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
