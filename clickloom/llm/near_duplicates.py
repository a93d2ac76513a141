"""Groups of near-duplicate documents, by a multi-index join of MinHash signatures.

A document is the set of its word shingles. Its signature has ``CHUNKS`` chunks
of ``WIDTH`` MinHash values. Two signatures that differ in fewer than
``2 * CHUNKS`` values have, by the pigeonhole principle, a chunk with at most one
difference; so each chunk is indexed with each one of its values left out, and
every pair under that distance shares a key. (At a similarity of 0.8 a pair
differs in 8 of 40 values on average, and shares no key once in 40,000 times.)

Keys only propose. Documents with equal sets are joined first, documents that
share keys are gathered into candidate groups, and inside a group links are
decided on the full sets. A group is searched from document to document, and
whatever is reached leaves the pool, so large groups of copies are settled in a
few steps and no pairs are ever written out. A group beyond ``BLOCK`` shingles is
dealt to blocks, each pair of blocks to one task, and the parts are joined after.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.components import components
from clickloom.llm.tables import read_table
from clickloom.llm.words import Words, mix, parts
from clickloom.session import materialize

CHUNKS, WIDTH = 8, 5
PERCENT = 80
BLOCK = 4_000_000
#: Most rows of the table that tells which texts to move; each stands for 64 hash values.
FILTER_ROWS = 1 << 20
_SALTS = np.random.default_rng(5).integers(0, 2**63, (2, CHUNKS * WIDTH), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text in rising order, and the size of each text's set.

    A text with fewer than ``n`` words has one shingle, one without words none.
    """
    words = Words(texts)
    at, h = words.windows(n)
    doc = words.doc[at]
    for k in range(1, n):
        short, own = words.windows(k)
        whole = words.counts[words.doc[short]] == k
        doc, h = np.concatenate([doc, words.doc[short[whole]]]), np.concatenate([h, own[whole]])
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return h[new], np.bincount(doc[new], minlength=len(texts))


def index_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The index keys of each nonempty set: one for every chunk and value left out."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = np.stack([np.minimum.reduceat((shingles ^ x) * m, starts) for x, m in _SALTS.T], 1).reshape(-1, CHUNKS, WIDTH)
    keys = []
    for chunk in range(CHUNKS):
        for out in range(WIDTH):
            key = np.full(len(starts), np.uint64(chunk * WIDTH + out + 1))
            for k in range(WIDTH):
                if k != out:
                    key = mix(key + values[:, chunk, k])
            keys.append(key)
    return np.stack(keys, 1).astype(np.int64)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, set size, a fingerprint of the set, and its index keys (null for an empty set)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                shingles, sizes = shingle_sets(part["text"], n)
                some = sizes > 0
                prints, keys = np.zeros(len(sizes), np.int64), np.zeros((0, CHUNKS * WIDTH), np.int64)
                if some.any():
                    starts = (np.cumsum(sizes) - sizes)[some]
                    prints[some] = mix(np.add.reduceat(mix(shingles), starts) + sizes[some].astype(np.uint64)).astype(np.int64)
                    keys = index_keys(shingles, sizes)
                offsets = np.concatenate([[0], np.cumsum(some)]) * keys.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel()))
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "print": pa.array(prints), "keys": lists})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, print long, keys array<long>")


def linked_groups(shingles: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Number of the group of each set; sets are linked if ``percent`` of their union is shared.

    Sets are searched from one to the next. A set that is reached leaves the
    pool, and only sets of a fitting size are compared.
    """
    order = np.argsort(sizes, kind="stable")
    ids = np.unique(shingles, return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    pool = np.repeat(starts[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(len(ids))
    ids, sizes, left = ids[pool], sizes[order], order
    own = np.split(ids, np.cumsum(sizes)[:-1])
    group, marked = np.full(len(sizes), -1), np.zeros(ids.max() + 1, bool)
    place = np.arange(len(sizes))
    for first in range(len(own)):
        if group[first] >= 0:
            continue
        group[first], open_ = first, [first]
        kept = place != first
        ids, sizes, place = ids[np.repeat(kept, sizes)], sizes[kept], place[kept]
        while open_ and len(place):
            x = own[open_.pop()]
            low, high = np.searchsorted(sizes, -(-percent * len(x) // 100)), np.searchsorted(sizes, 100 * len(x) // percent, "right")
            if low == high:
                continue
            bounds = np.concatenate([[0], np.cumsum(sizes[:high])])
            marked[x] = True
            shared = np.add.reduceat(marked[ids[bounds[low] : bounds[high]]].astype(np.int64), bounds[low:high] - bounds[low])
            marked[x] = False
            near = low + np.flatnonzero(100 * shared >= percent * (len(x) + sizes[low:high] - shared))
            if len(near):
                group[place[near]] = first
                open_ += place[near].tolist()
                kept = np.ones(len(place), bool)
                kept[near] = False
                ids, sizes, place = ids[np.repeat(kept, sizes)], sizes[kept], place[kept]
    out = np.empty(len(left), np.int64)
    out[left] = group
    return out


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``nodes``, and of a few others.

    Every node sets one bit of a table of bounded size, which goes to all texts.
    The more nodes there are, the more other documents pass as well; none is missed.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(64 * FILTER_ROWS))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    row = F.floor(F.col("_slot") / 64)
    marked = nodes.select(slot("node").alias("_slot")).groupBy(row.alias("_marked")).agg(F.bit_or(bit).alias("_bits"))
    texts = docs.select("doc_id", "text", slot("doc_id").alias("_slot"))
    return texts.join(F.broadcast(marked), (row == F.col("_marked")) & (F.col("_bits").bitwiseAND(bit) != 0)).select("doc_id", "text")


def _confirmed(docs: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Links (``a``, ``b``) between documents of one candidate ``root`` that hold on their full sets.

    Only texts of candidates are moved.
    """
    sized = candidates.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    dealt = materialize(candidates.join(sized, "root").select("node", "root", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")), "near-dealt")
    texts = _texts_of(docs, dealt).join(dealt, F.col("doc_id") == F.col("node")).select("node", "root", "blocks", "block", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                shingles, sizes = shingle_sets(part["text"], n)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(shingles.astype(np.int64)))
                yield pa.record_batch([*(part[c] for c in ("node", "root", "blocks", "block")), lists], names=["node", "root", "blocks", "block", "shingles"])

    def links(group: pa.Table) -> pa.Table:
        nodes, lists = group["node"].to_numpy(), group["shingles"].combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
        found = linked_groups(values, lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, found, nodes)
        return pa.table({"a": nodes, "b": least[found]})

    full = texts.mapInArrow(sets, "node long, root long, blocks long, block long, shingles array<long>")
    pairs = full.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = materialize(cells.groupBy("root", "low", "high").applyInArrow(links, "a long, b long"), "near-links")
    return found if dealt.filter("blocks > 1").isEmpty() else components(found).select(F.col("node").alias("a"), F.col("root").alias("b"))


def near_duplicates(docs: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is its own).

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case. Null, empty and blank texts have no shingles and stay apart; the
    result of an empty table is empty; other columns are ignored.
    """
    signed = materialize(signatures(docs, n), "signatures")
    some = signed.filter("n_shingles > 0")
    first = materialize(some.groupBy("print").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "distinct-sets")
    keyed = first.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").select("key", "least")
    shared = materialize(shared, "shared-keys")
    proposed = components(keyed.join(shared, "key").select(F.col("node").alias("a"), F.col("least").alias("b")))
    candidates = materialize(proposed.join(first.select("node", "n_shingles"), "node"), "near-candidates")
    links = _confirmed(docs.select("doc_id", "text"), candidates, n)
    roots = first.select("print", "node").join(links, F.col("node") == F.col("a"), "left").select(F.col("print").alias("_print"), F.coalesce("b", "node").alias("_root"))
    joined = signed.drop("keys").join(roots, (F.col("print") == F.col("_print")) & (F.col("n_shingles") > 0), "left")
    component = F.coalesce("_root", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, n: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are."""
    dropped = near_duplicates(docs, n).filter("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 4)
