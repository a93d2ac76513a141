"""Personal data in usual spellings is found exactly, and looser spellings are told from numbers of other kinds."""

import random
import re

from clickloom.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if k == "email" or P.fits(k, m[0])]


def test_usual_spellings_equal_plain_patterns():
    # Random strings of the characters that matter, made up for the test.
    rnd = random.Random(5)
    found = 0
    for _ in range(20_000):
        text = "".join(rnd.choice("a.b@c-d_e.f%+1 2(3)-4.5+6@é0123456789..--  ") for _ in range(rnd.randint(0, 60)))
        want = plain_spans(text)
        assert sorted(P.usual_spans(text), key=lambda s: (P.KINDS.index(s[0]), s[1])) == want, text
        found += len(want)
    assert found > 500


def test_check_digit():
    assert P.luhn("4111111111111111") and not P.luhn("4111111111111112")


def made_up_corpus():
    """Texts with data in loose spellings, texts with other numbers, and texts with usual spellings. All of it is made up."""
    rnd = random.Random(11)
    digits = lambda n: "".join(rnd.choice("123456789") for _ in range(n))
    name = lambda: "".join(rnd.choice("aeioulmnrst") for _ in range(6))
    filler = lambda: " ".join(name() for _ in range(8))
    rows = []
    for i in range(900):
        number = f"0{digits(3)} {digits(3)} {digits(2)} {digits(2)}"
        other = f"{digits(3)}-{digits(3)}-{digits(4)}"
        kind, value = [
            ("email", f"write to {name()} (at) {name()} (dot) com"), ("email", f"contact {name()} at {name()} dot org"),
            ("phone", f"please call {number}"), ("none", f"see order {other}"), ("none", f"in version {other} of"),
            ("usual", f"mail {name()}@{name()}.com or phone +49 {digits(3)} {digits(6)}"),
        ][i % 6]
        rows.append((i, kind, f"{filler()} {value} {filler()}"))
    return rows


def test_loose_spellings(spark):
    rows = made_up_corpus()
    found = {r.doc_id: r.spans for r in P.find_personal_data(spark.createDataFrame(rows, "doc_id long, kind string, text string")).collect()}
    for kind, least in (("email", 0.95), ("phone", 0.95)):
        own = [i for i, k, _ in rows if k == kind]
        assert sum(any(s.kind == kind for s in found[i]) for i in own) >= least * len(own)
    others = [i for i, k, _ in rows if k == "none"]
    assert sum(bool(found[i]) for i in others) <= 0.05 * len(others)
    assert all(len([s for s in found[i] if s.usual]) == 2 for i, k, _ in rows if k == "usual")


def test_odd_rows(spark):
    long_text = "lorem " * 200_000 + "a@b.com"
    rows = [(1, None, "x"), (2, "", "x"), (3, long_text, "x"), (3, long_text, "x"), (None, "a@b.com", None)]
    got = P.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((r.doc_id or 0, [(s.start, s.end) for s in r.spans]) for r in got) == [
        (0, [(0, 7)]), (1, []), (2, []), (3, [(1_200_000, 1_200_007)]), (3, [(1_200_000, 1_200_007)])]
    assert P.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_of_the_report(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in P.document_personal_data(spark, odd_dir).collect():
        want = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in want) for k in P.KINDS]
        assert {f"{k}:{s}:{e}" for k, s, e in want} <= set(r.spans.split(","))
