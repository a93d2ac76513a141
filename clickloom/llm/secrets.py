"""Find credentials in documents: known formats, and strings that look random.

Three formats are found by pattern: values assigned to a name like ``password``,
cloud access ids and long runs of hex digits. Beyond them, every long unbroken
string is tested. Its encoding (hex, base32 or base64) is inferred from its
characters. Its p-value compares two chances of writing just this string: by
ordinary text, whose letter pairs are counted over all documents, and by drawing
each character evenly from the encoding. Ordinary strings reach a quotient below
``p`` with a chance of at most ``p``, whatever their encoding and length.

Patterns such as rulers and counters are unlikely in text, but not random
either. So a string also has to pass a battery of tests for randomness:

* chi-squared: its characters are spread evenly over the alphabet;
* runs: lower case, upper case, digits and signs are mixed, not in blocks;
* serial correlation: neighbouring characters don't depend on each other.

Thresholds follow from all strings of the corpus: within each class of length,
the false discovery rate is held at ``FALSE_RATE`` (Benjamini and Hochberg), on
counts of p-values that have a fixed number of rows.

Only built-in functions run on the executors.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table
from clickloom.session import materialize

# The names are only compared at letters with which one of them begins.
ASSIGNMENT = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern of each known format, in the order in which they are listed. The value of an assignment is
#: measured afterwards: a short one still takes up its text.
FORMATS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
LEAST_VALUE = 12
# A match takes up its whole run of characters, so the search can pass over places inside a run.
UNBROKEN = "(?<![a-zA-Z0-9+/_=-])[a-zA-Z0-9+/_=-]{20,}"

FALSE_RATE = 0.01
#: Lengths from which a new class begins.
LENGTH_CLASSES = [32, 64]
P_STEPS = 4
P_LIMIT = 15

#: Chance that a character of an ordinary name or path begins a new word or changes its kind.
KIND_CHANGE = 0.15
#: Standard deviations from the mean up to which a string passes as random; fewer than one random string in 1,000 lies beyond.
DEVIATION = 6
SIGNS = "+/_=-"
LOWER_CASE, UPPER_CASE, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Texts are cut into pieces of this many characters for counting.
PIECE = 4096


def hits(text: Column, pattern: str) -> Column:
    """The texts of all matches of ``pattern``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def matches(text: Column, pattern: str, found: Column) -> Column:
    """The matches of ``pattern``, whose ``hits`` are ``found``, as ``start``, ``end`` (in characters, end exclusive) and ``text``.

    The texts between the matches give their places. Most texts have no match and are not cut for them.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(between, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    empty = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def add(placed: Column, pair: Column) -> Column:
        start = placed["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        hit = F.array(F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text")))
        return F.struct(end.alias("at"), F.concat(placed["out"], hit).alias("out"))

    placed = F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda placed: placed["out"])
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def known_spans(text: Column) -> dict[str, Column]:
    """The spans of each known format that are long enough, from columns with its ``hits``; an assignment is measured by its value."""
    spans = {kind: matches(text, pattern, F.col(kind)) for kind, pattern in FORMATS.items()}
    spans["assign"] = F.filter(spans["assign"], lambda m: F.length(F.regexp_extract(m["text"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    return spans


def letter_chances(text: Column, docs: DataFrame) -> list[float]:
    """Log chances of the letters a to z in ordinary text: at the start of a word, then after a, after b and so on."""
    pieces = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece"))
    pairs = pieces.select(F.explode(F.regexp_extract_all(F.lower("piece"), F.lit("[a-z]{2}"), F.lit(0))).alias("pair"))
    counts = {a + b: 1 for a in LOWER_CASE for b in LOWER_CASE}
    for r in pairs.groupBy("pair").count().collect():
        counts[r["pair"]] += r["count"]
    after = [[counts[a + b] for b in LOWER_CASE] for a in LOWER_CASE]
    return [log(n / sum(row)) for row in [list(map(sum, after)), *after] for n in row]


def _kinds(text: Column) -> Column:
    return F.translate(text, LOWER_CASE + UPPER_CASE + DIGITS + SIGNS, "a" * 26 + "A" * 26 + "0" * 10 + "-" * 5)


def _runs(kinds: Column) -> Column:
    return F.length(F.regexp_replace(kinds, r"(.)\1*", "x")).cast("double")


def _text_chance(text: Column, chances: list[float]) -> Column:
    """Log chance that ordinary text writes ``text``: of its kinds of characters, and of each character within its kind."""
    # "fileNameID" is read as "file", "Name" and "ID"; a capital before small letters counts as one of them.
    words = F.regexp_replace(text, "(?<=[a-z])(?=[A-Z][a-z])", " ")
    breaks = F.length(words) - F.length(text)
    changes = _runs(_kinds(F.regexp_replace(words, "[A-Z](?=[a-z])", "a"))) - 1 - breaks
    kinds = -log(5) + changes * log(KIND_CHANGE / 4) + (F.length(text) - 1 - changes) * log(1 - KIND_CHANGE)
    table = F.array(*map(F.lit, chances))

    def add(a: Column, c: Column) -> Column:
        letter = F.when(c.between("a", "z"), F.ascii(c) - 96).otherwise(0)
        chance = F.when(letter > 0, F.get(table, a["last"] * 26 + letter - 1)).when(c == " ", 0.0).when(c.between("0", "9"), -log(10)).otherwise(-log(len(SIGNS)))
        return F.struct(letter.alias("last"), (a["sum"] + chance).alias("sum"))

    letters = F.filter(F.split(F.lower(words), ""), lambda c: c != "")
    return kinds + F.aggregate(letters, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), add, lambda a: a["sum"])


def _figures(text: Column, chances: list[float]) -> Column:
    """What the tests need of a string, each gathered in one pass over its characters."""
    zero = F.lit(0.0)
    start = F.struct(F.lit(None).cast("double").alias("last"), zero.alias("sum"), zero.alias("squares"), zero.alias("steps"))

    def add(a: Column, c: Column) -> Column:
        code = F.ascii(c).cast("double")
        return F.struct(code.alias("last"), (a["sum"] + code).alias("sum"), (a["squares"] + code * code).alias("squares"), (a["steps"] + F.coalesce(a["last"] * code, zero)).alias("steps"))

    count = lambda t, c: (F.length(t) - F.length(F.replace(t, c, F.lit("")))).cast("double")
    return F.struct(
        F.length(text).cast("double").alias("n"),
        F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(text.rlike("^[A-Z2-7=]+$"), 32.0).otherwise(64.0).alias("symbols"),
        _text_chance(text, chances).alias("text_chance"),
        F.aggregate(F.array_distinct(F.split(text, "")), zero, lambda a, c: a + F.when(c == "", 0.0).otherwise(F.pow(count(text, c), F.lit(2.0)))).alias("equal"),
        _runs(_kinds(text)).alias("runs"),
        F.transform(F.array(*map(F.lit, "aA0-")), lambda c: count(_kinds(text), c)).alias("kinds"),
        F.ascii(text).cast("double").alias("first"),
        F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), start, add).alias("codes"),
    )


def passes_as_random(f: Column) -> Column:
    """Whether the string behind ``_figures`` passes the battery of tests for randomness."""
    n, codes, free = f["n"], f["codes"], f["symbols"] - 1
    even = f["symbols"] / n * f["equal"] - n <= free + DEVIATION * F.sqrt(2 * free * (n - 1) / n)
    power = lambda k: F.aggregate(f["kinds"], F.lit(0.0), lambda a, c: a + F.pow(c, F.lit(float(k))))
    squares, cubes = power(2), power(3)
    spread = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n * n * n) / (n * n * (n - 1))
    mixed = f["runs"] >= n + 1 - squares / n - DEVIATION * F.sqrt(F.greatest(spread, F.lit(0.0))) - 1e-6
    m, before, after = n - 1, codes["sum"] - codes["last"], codes["sum"] - f["first"]
    spreads = (m * (codes["squares"] - codes["last"] * codes["last"]) - before * before) * (m * (codes["squares"] - f["first"] * f["first"]) - after * after)
    correlation = F.when(spreads > 0, F.abs(m * codes["steps"] - before * after) / F.sqrt(spreads)).otherwise(1.0)
    return even & mixed & (F.atanh(F.least(correlation, F.lit(1 - 1e-12))) * F.sqrt(n - 4) <= DEVIATION)


def text_likeness(f: Column) -> Column:
    """p-value from a string's ``_figures``: a bound on the chance that ordinary text looks as random; 1 for patterns."""
    return F.when(passes_as_random(f), F.exp(F.least(f["text_chance"] + f["n"] * F.log(f["symbols"]), F.lit(0.0)))).otherwise(1.0)


def _step(p: Column) -> Column:
    """The p-value's bin, from 0 (1.0) in quarters of a decade."""
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(10.0**-P_LIMIT))) * P_STEPS), F.lit(P_LIMIT * P_STEPS)).cast("int")


def discovery_limits(candidates: DataFrame) -> dict[int, int]:
    """For each length class, the lowest p-value bin in which strings count as secrets.

    ``candidates`` has ``length_class`` and ``step``; bins are taken from the
    smallest p-values on, as long as the share of false ones stays in bounds.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in candidates.groupBy("length_class", "step").count().collect():
        counts.setdefault(r["length_class"], {})[r["step"]] = r["count"]
    limits = {}
    for kind, own in counts.items():
        total, found = sum(own.values()), 0
        for step in sorted(own, reverse=True):
            found += own[step]
            if 10 ** (-step / P_STEPS) * total <= FALSE_RATE * found:
                limits[kind] = step
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each known format, and those of random strings outside them (``random``).

    Spans count characters, their ends are exclusive. Null and empty texts have
    none; an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    chances = letter_chances(text, docs)
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    length_class = lambda t: reduce(lambda a, b: a + b, [(F.length(t) >= n).cast("int") for n in LENGTH_CLASSES])
    measured = lambda spans: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), length_class(s["text"]).alias("length_class"), _figures(s["text"], chances).alias("figures"))
    )
    tested = lambda spans: F.transform(
        measured(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["length_class"].alias("length_class"), _step(text_likeness(s["figures"])).alias("step"))
    )
    searched = docs.select("doc_id", text.alias("text"), *[hits(text, p).alias(k) for k, p in FORMATS.items()], hits(text, UNBROKEN).alias("unbroken"))
    known, unbroken = known_spans(F.col("text")), matches(F.col("text"), UNBROKEN, F.col("unbroken"))
    scanned = searched.select("doc_id", *[bare(c).alias(k) for k, c in known.items()], tested(unbroken).alias("candidates"))
    scanned = materialize(scanned, "secret-spans")
    limits = discovery_limits(scanned.select(F.explode("candidates").alias("c")).select("c.length_class", "c.step"))
    known = F.concat(*[F.col(k) for k in FORMATS])
    passes = lambda c: reduce(lambda a, b: a | b, [(c["length_class"] == k) & (c["step"] >= s) for k, s in limits.items()], F.lit(False))
    apart = lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    return scanned.select("doc_id", *FORMATS, bare(F.filter("candidates", lambda c: passes(c) & apart(c))).alias("random"))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans in the named columns, by start and then in the order of the names."""

    def ranked(i: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    written = F.transform(F.array_sort(F.concat(*[ranked(i, k) for i, k in enumerate(kinds)])), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(written, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, checksum and places of the secrets in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(span_list(*FORMATS).cast("binary"), 256).alias("base_sha256"), span_list(*FORMATS, "random").alias("spans"),
    )
