"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast to all tasks;
every window of the documents is looked up in it, hits are verified on their
words, and the covered words can be removed or the documents dropped. One
broadcast set holds at most ``SET_WINDOWS`` windows: a larger benchmark is
searched in several sets, one after the other, and the spans found are united
by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clickloom.llm.tables import ROW, packed, read_table, unpacked
from clickloom.llm.words import ALPHANUMERIC, Words, parts
from clickloom.session import materialize

WINDOW = 10
SET_WINDOWS = 1_000_000
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    StructField("items", ArrayType(StringType())),
])
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FILTER_BITS = 22


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct ``phrase``, ``n`` and ``item_id`` of every window in ``benchmark``.

    Words are lower-cased (A to Z) and joined by single spaces. An item with
    fewer than ``window`` words is one window; null and wordless texts have none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                words, rows = Words(part["text"], ALPHANUMERIC), []
                first = np.concatenate([[0], np.cumsum(words.counts)])
                for i, item in enumerate(part["item_id"].to_pylist()):
                    n = min(window, int(words.counts[i]))
                    rows += [(words.phrase(k, n), n, item) for k in range(first[i], first[i + 1] - n + 1) if n]
                phrase, n, item = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch({"phrase": pa.array(phrase, pa.binary()), "n": pa.array(n, pa.int32()), "item_id": pa.array(item, pa.string())})

    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return texts.mapInArrow(cut, "phrase binary, n int, item_id string").distinct()


class PhraseSet:
    """Looks up the windows of many words at once: by hash first, then word for word."""

    def __init__(self, rows: list):
        self.items: dict[bytes, set[str]] = {}
        lengths: dict[int, list[bytes]] = {}
        for phrase, n, item in rows:
            phrase = bytes(phrase)
            if phrase not in self.items:
                lengths.setdefault(n, []).append(phrase)
            self.items.setdefault(phrase, set()).add(item)
        self.hashes = {}
        for n, phrases in lengths.items():
            h = np.unique(Words(pa.array([p.decode() for p in phrases]), ALPHANUMERIC).windows(n)[1])
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[h >> np.uint64(64 - _FILTER_BITS)] = True
            self.hashes[n] = (h, seen)

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window of ``words`` in the set."""
        for n, (known, seen) in self.hashes.items():
            at, h = words.windows(n)
            near = np.flatnonzero(seen[h >> np.uint64(64 - _FILTER_BITS)])
            at, h = at[near], h[near]
            place = np.minimum(np.searchsorted(known, h), len(known) - 1)
            for k in at[known[place] == h]:
                if items := self.items.get(words.phrase(k, n)):
                    yield int(k), n, items


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def _search(docs: DataFrame, rows: list) -> DataFrame:
    """``ROW`` of every document with the word spans (end exclusive) that windows in ``rows`` cover, and their items.

    The text is read from the packed row, so rows need no id and no join.
    """
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PhraseSet(sent.value)
        for batch in batches:
            for part in parts(pa.record_batch({ROW: batch[ROW], "text": batch[ROW].field("text")})):
                words = Words(part["text"], ALPHANUMERIC)
                first = np.concatenate([[0], np.cumsum(words.counts)])
                spans: list[list] = [[] for _ in range(part.num_rows)]
                items: list[set] = [set() for _ in range(part.num_rows)]
                for k, n, found in known.hits(words):
                    i = int(words.doc[k])
                    spans[i].append((k - int(first[i]), k - int(first[i]) + n))
                    items[i] |= found
                yield pa.record_batch({ROW: part[ROW], "n_words": pa.array(words.counts, pa.int64()), **_tidy(spans, items)})

    return docs.mapInArrow(scan, StructType([docs.schema[ROW], *FOUND.fields]))


def _tidy(spans: list, items: list) -> dict[str, pa.Array]:
    """Columns of united spans and of sorted, distinct items."""
    return {
        "spans": pa.array([[{"start": s, "end": e} for s, e in _united(x)] for x in spans], _SPANS),
        "items": pa.array([sorted(set(x), key=lambda v: v or "") for x in items], pa.list_(pa.string())),
    }


def _unite_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[(s["start"], s["end"]) for s in x] for x in batch["spans"].to_pylist()]
        yield pa.record_batch({"key": batch["key"], **_tidy(spans, batch["items"].to_pylist())})


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int, set_windows: int) -> DataFrame:
    """``ROW`` of each document (see ``packed``) with ``n_words``, ``spans`` and ``items``."""
    windows = benchmark_windows(benchmark, window)
    sets = max(1, -(-windows.count() // set_windows))
    if sets == 1:
        return _search(docs, [tuple(r) for r in windows.collect()])
    windows = materialize(windows.withColumn("set", F.pmod(F.xxhash64("phrase"), F.lit(sets))), "benchmark-windows")
    # Rows are numbered once and written, so that what the sets find can be put together by row.
    keyed = materialize(docs.withColumn("key", F.monotonically_increasing_id()), "benchmark-documents")
    texts = keyed.select(F.struct("key", F.col(ROW)["text"].alias("text")).alias(ROW))
    found = []
    for k in range(sets):
        hits = _search(texts, [tuple(r) for r in windows.filter(F.col("set") == k).drop("set").collect()])
        # Written at once: one set is in memory at a time.
        found.append(materialize(hits.select(F.col(ROW)["key"].alias("key"), "n_words", "spans", "items").filter((F.size("spans") > 0) | F.lit(k == 0)), "benchmark-hits"))
    counts = found[0].select("key", "n_words")
    hits = reduce(DataFrame.unionAll, found).filter(F.size("spans") > 0).groupBy("key").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")
    )
    united = hits.mapInArrow(_unite_sets, StructType([StructField("key", LongType()), *FOUND.fields[1:]]))
    none = lambda name: F.coalesce(name, F.array().cast(FOUND[name].dataType)).alias(name)
    return keyed.join(counts, "key").join(united, "key", "left").select(ROW, "n_words", none("spans"), none("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_windows: int = SET_WINDOWS) -> DataFrame:
    """Word spans of each document that repeat a benchmark window, and the items they come from.

    One row for each document, also where ids are null or repeated: ``doc_id``,
    ``n_words``, ``spans`` (united, end exclusive, in words) and ``items``. Null and
    empty texts have no words. With an empty benchmark nothing is found.
    """
    found = _leaks(packed(docs.select("doc_id", "text")), benchmark, window, set_windows)
    return found.select(F.col(ROW)["doc_id"].cast("long").alias("doc_id"), "n_words", "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_windows: int = SET_WINDOWS) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark window; other rows and all columns stay as they are.

    Each row is judged by its own text, whatever its id.
    """
    return unpacked(_leaks(packed(docs), benchmark, window, set_windows).filter(F.size("spans") == 0), docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_windows: int = SET_WINDOWS) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, each covered run of words cut out of the text."""
    found = _leaks(packed(docs.select("doc_id", "text")), benchmark, window, set_windows).select(f"{ROW}.*", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                if spans:
                    raw, words = text.as_py().encode(), Words(pa.array([text.as_py()]), ALPHANUMERIC)
                    for s in reversed(spans):
                        raw = raw[: words.start[s["start"]]] + raw[words.end[s["end"] - 1] :]
                    out.append(raw.decode())
                else:
                    out.append(text.as_py())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(out, pa.string())})

    return found.mapInArrow(cut, docs.select("doc_id", "text").schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark windows, with the number and checksum of the items hit."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
