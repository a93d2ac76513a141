"""Find personal data: mail addresses, network addresses, card and phone numbers.

Data in the usual spelling is found by format and always reported. Beyond it there are
looser spellings, such as "jane (at) example dot com" or "0171 234 56 78", which may just
as well be a version or an order number. There are no labels to learn the difference from,
so several rough labelers vote on every candidate: its format, its check digits or number
plan, a gazetteer of endings and prefixes, the words around it, and how it is set in the
text. Each says yes, no or nothing.

How far each labeler can be trusted is estimated by expectation-maximisation from how
often their votes agree, on the counts of vote patterns over the whole corpus. Every
candidate then has a chance of being personal data. These chances are the labels of a
naive Bayes classifier on the candidate's shape and neighbouring words, which decides on
the looser spellings, also where no labeler had a say.

Texts are scanned once. What is learned comes from counts over all documents with a fixed
number of rows: vote patterns and hashed features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table
from clickloom.session import materialize

KINDS = ["email", "ip", "card", "phone"]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Text that can hold numbers of any kind; each number lies in one such zone.
ZONE = re.compile(r"[0-9+(][\x20().0-9+-]{6,}")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Looser spellings: "at" and "dot" as words or in brackets, and numbers in groups without a country code.
AT = re.compile(r"\s?[\[({<]\s?(?:[Aa][Tt]|@)\s?[\])}>]\s?|\s[Aa][Tt]\s(?=[A-Za-z0-9-]+\s[Dd][Oo][Tt]\s)")
DOT = r"(?:\.|\s?[\[({<]\s?(?:[Dd][Oo][Tt]|\.)\s?[\])}>]\s?|\s[Dd][Oo][Tt]\s)"
SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+")
GROUPED = re.compile(r"(?<![0-9.])\(?[0-9]{2,5}\)?(?:[\x20.-]{1,2}\(?[0-9]{2,6}\)?){1,5}(?![0-9])")

#: Gazetteer: common endings of mail hosts, first digits of card issuers, and trunk prefixes of phone numbers.
ENDINGS = {"com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "it", "uk", "nl", "pl", "ch", "at", "eu", "io", "cn", "jp", "br", "us", "ca"}
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "62")
TRUNKS = ("+", "00", "(0", "0")
#: Words that speak for a kind of personal data, and words that speak against any.
SPEAKS_FOR = {
    "email": {"mail", "email", "e-mail", "write", "contact", "correo", "courriel", "kontakt", "schreib", "reach"},
    "ip": {"ip", "host", "address", "server", "client", "login", "from", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "tarjeta", "carte", "amex", "paid"},
    "phone": {"phone", "call", "tel", "telephone", "telefon", "mobile", "cell", "fax", "text", "ring", "anruf", "llama", "appelez", "whatsapp", "dial"},
}
SPEAKS_AGAINST = {"version", "v", "release", "build", "section", "chapter", "isbn", "issn", "order", "invoice", "item", "part", "model", "license", "page", "pages", "figure", "serial", "ticket", "lot", "sku", "article"}

LABELERS, FEATURES, AROUND = 5, 4096, 40
PATTERNS = 3**LABELERS
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")
#: Rounds of the estimate, and how many agreeing candidates each labeler's good repute is worth at its start.
ROUNDS, REPUTE = 50, 10.0


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def fits(kind: str, value: str) -> bool:
    """Whether a number in the format of ``kind`` has the right size and check digit."""
    digits = _digits(value)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in value.split("."))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _addresses(text: str, signs: Iterator[tuple[int, int]], domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each sign that stands for "at": the longest name before it, and a domain after it."""
    free = 0
    for at, after in signs:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        if at >= free and start < at and (found := domain.match(text, after)):
            yield start, found.end()
            free = found.end()
        else:
            free = max(free, after)


def usual_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind``, start and end of all data in the usual spelling, leftmost first and not overlapping within a kind."""
    signs = ((m.start(), m.end()) for m in re.finditer("@", text))
    found = [("email", *span) for span in _addresses(text, signs, DOMAIN)]
    for zone in ZONE.finditer(text):
        for kind, pattern in NUMBERS.items():
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text, *zone.span()) if fits(kind, m[0])]
    return found


def loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates in looser spellings that don't touch the spans in ``taken``."""
    found = [("email", *span) for span in _addresses(text, ((m.start(), m.end()) for m in AT.finditer(text)), SPELLED_DOMAIN)]
    for zone in ZONE.finditer(text):
        for m in GROUPED.finditer(text, *zone.span()):
            digits = _digits(m[0])
            if 8 <= len(digits) <= 19:
                found.append(("card" if len(digits) > 12 and luhn(digits) else "phone", m.start(), m.end()))
    taken = sorted((start, end) for _, start, end in taken)
    return [f for f in found if not any(start < f[2] and f[1] < end for start, end in taken)] if found else []


def votes(kind: str, value: str, usual: bool, before: list[str], after: list[str], edges: str) -> list[int]:
    """What each labeler says: 0 nothing, 1 yes, 2 no."""
    digits = _digits(value)
    near = {w.lower() for w in before[-4:] + after[:1]}
    ending = re.split(r"[^A-Za-z0-9-]+", value.rstrip(")]}> "))[-1].lower()
    if kind == "email":
        plan, listed = 1 if ending.isalpha() and len(ending) > 1 else 2, ending in ENDINGS
    elif kind == "ip":
        plan, listed = 2 if value.split(".")[0] in ("0", "127", "255") else 1, False
    elif kind == "card":
        plan, listed = 1 if luhn(digits) else 2, digits.startswith(ISSUERS)
    else:
        plan, listed = 1 if 9 <= len(digits) <= 13 else 2, value.startswith(TRUNKS)
    context = 2 if near & SPEAKS_AGAINST else 1 if near & SPEAKS_FOR[kind] else 0
    free = 2 if any(c.isalnum() or c in "_#/=&%" for c in edges) else 1
    return [int(usual), plan, int(listed), context, free]


def _features(kind: str, value: str, before: list[str], after: list[str], edges: str) -> list[int]:
    shape = re.sub("[0-9]+", lambda m: str(len(m[0])), re.sub("[A-Za-z]+", "a", value)) if kind != "email" else re.sub("[A-Za-z0-9-]+", "a", value)
    words = {w.lower() for w in before[-4:]}
    named = [f"{kind} {shape[:30]}", f"{kind} starts {value[:1] if kind != 'email' else ''}", f"edges {''.join('a' if c.isalnum() else c for c in edges)}"]
    named += [f"before {w}" for w in words] + [f"after {w.lower()}" for w in after[:1]]
    return sorted({crc32(n.encode()) % FEATURES for n in named})


def candidates(text: str) -> list[dict]:
    """All spans of a text with their votes (as one number, the kind included) and features."""
    usual = usual_spans(text)
    found = []
    for own, spans in ((True, usual), (False, loose_spans(text, usual))):
        for kind, start, end in spans:
            before, after = (WORD.findall(t) for t in (text[max(0, start - AROUND) : start], text[end : end + AROUND]))
            edges, value = text[max(0, start - 1) : start] + text[end : end + 1], text[start:end]
            pattern = KINDS.index(kind)
            for vote in votes(kind, value, own, before, after, edges):
                pattern = pattern * 3 + vote
            found.append({"kind": KINDS.index(kind), "start": start, "end": end, "usual": own, "pattern": pattern, "features": _features(kind, value, before, after, edges)})
    return found


SPAN = "struct<kind:int,start:int,end:int,usual:boolean,pattern:int,features:array<int>>"
_ARROW_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_()), ("pattern", pa.int32()), ("features", pa.list_(pa.int32()))])


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            found = [candidates(text.as_py() or "") for text in part["text"]]
            yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "found": pa.array(found, pa.list_(_ARROW_SPAN))})


def pattern_chances(counts: dict[int, int]) -> list[float]:
    """Chance that a candidate with each pattern of votes is personal data.

    Expectation-maximisation over two hidden classes: a labeler's votes are independent
    within a class, each kind of data has a share of its own. Labelers start in good repute.
    """
    said = {p: [p // 3**k % 3 for k in reversed(range(LABELERS))] for p in counts}
    start = {1: [0.2, 0.7, 0.1], 0: [0.2, 0.1, 0.7]}
    trust = {y: [list(start[y]) for _ in range(LABELERS)] for y in (0, 1)}
    share = [0.5] * len(KINDS)

    def chance(p: int, votes_: list[int]) -> float:
        odds = log(share[p // PATTERNS] / (1 - share[p // PATTERNS]))
        odds += sum(log(trust[1][k][v] / trust[0][k][v]) for k, v in enumerate(votes_))
        return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))

    for _ in range(ROUNDS):
        chances = {p: chance(p, v) for p, v in said.items()}
        for y in (0, 1):
            for k in range(LABELERS):
                own = [REPUTE * s for s in start[y]]
                for p, v in said.items():
                    own[v[k]] += counts[p] * (chances[p] if y else 1 - chances[p])
                trust[y][k] = [n / sum(own) for n in own]
        for kind in range(len(KINDS)):
            own = [p for p in said if p // PATTERNS == kind]
            share[kind] = (1 + sum(counts[p] * chances[p] for p in own)) / (2 + sum(counts[p] for p in own))
    return [chance(p, said[p]) if p in said else 0.5 for p in range(len(KINDS) * PATTERNS)]


def feature_weights(spans: DataFrame, chances: list[float]) -> tuple[float, list[float]]:
    """Log odds of personal data: before anything is known, and what each feature adds."""
    rows = spans.select("features", _look_up(chances, F.col("pattern")).alias("yes"))
    yes, all_ = rows.agg(F.sum("yes"), F.count("yes")).first()
    yes, no = (yes or 0.0) + 1, (all_ or 0) - (yes or 0.0) + 1
    weights = [0.0] * FEATURES
    for r in rows.select(F.explode("features").alias("f"), "yes").groupBy("f").agg(F.sum("yes").alias("yes"), F.count("yes").alias("n")).collect():
        weights[r["f"]] = log((r["yes"] + yes / (yes + no)) / yes) - log((r["n"] - r["yes"] + no / (yes + no)) / no)
    return log(yes / no), weights


def _look_up(values: list[float], at: Column) -> Column:
    return F.get(F.split(F.lit(",".join(f"{v:.9g}" for v in values)), ",").cast("array<double>"), at)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: ``kind``, ``start``, ``end``, ``usual`` and ``score`` (log odds) of each.

    Places count characters, ends are exclusive; spans are in the order of ``KINDS`` and
    then of the text. Data in the usual spelling (``usual``) is always reported, looser
    spellings where the classifier favours them. Null and empty texts have no spans, an
    empty table gives an empty result, repeated rows are reported one by one, and other
    columns are ignored.
    """
    found = materialize(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, found array<{SPAN}>"), "personal-data")
    spans = found.select(F.inline("found"))
    counts = {r["pattern"]: r["count"] for r in spans.groupBy("pattern").count().collect()}
    prior, weights = feature_weights(spans, pattern_chances(counts))
    score = lambda s: F.aggregate(s["features"], F.lit(prior), lambda sum_, f: sum_ + _look_up(weights, f))
    judged = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["usual"].alias("usual"), score(s).alias("score")))
    kept = F.array_sort(F.filter(judged, lambda s: s["usual"] | (s["score"] > 0)))
    named = lambda s: F.struct(F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"), *[s[c].alias(c) for c in ("start", "end", "usual", "score")])
    return found.select("doc_id", F.transform(kept, named).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, checksum and places of the personal data in each document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    usual = F.filter("spans", lambda s: s["usual"])
    number = lambda kind: F.size(F.filter("spans", lambda s: s["usual"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in KINDS], F.sha2(span_list(usual).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
