"""Token counts from a compiled finite-state tokenizer.

The tokenizer file (byte-pair merges with word ends) is compiled into a
transducer that emits numbers of tokens instead of the tokens. White space puts
it back into its start state, so its transitions can be labelled with whole
fields, the runs between white space; each is annotated with the number of
tokens it emits, worked out from the merges when the field first occurs. The
compiled transitions lie in a table of fixed size, so that memory stays bounded
however many different words a corpus has.

A chunk of text maps the state before it to the state after it: a field may be
open at both of its ends. ``ChunkMap`` holds such a map, and maps of adjacent
chunks compose, in any grouping, to the map of the joined text. Inside a chunk
the counts of all fields are summed with one scan.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table
from clickloom.llm.words import SPACED, Words, parts

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CHUNK = 1 << 20
SLOTS = 1 << 21
PIECES = 200_000


def _byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """The merges of a byte-pair vocabulary, applied to many pieces at once."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges] + [-1], np.int64)
        self.bits, self.tables, left = 21, [], np.arange(len(pairs))
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93):
            # Pairs that share a slot go to the next table.
            slot = self._slot(pairs[left], factor)
            _, first = np.unique(slot, return_index=True)
            keys, ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, len(pairs), np.int32)
            keys[slot[first]], ranks[slot[first]] = pairs[left[first]], left[first]
            self.tables.append((factor, keys, ranks))
            left = np.delete(left, first)
            if not len(left):
                break
        if len(left):
            raise ValueError("the merges do not fit the tables")

    def _slot(self, pairs: np.ndarray, factor: int) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges if it is none."""
        out = np.full(len(pairs), len(self.merged) - 1, np.int32)
        for factor, keys, ranks in self.tables:
            slot = self._slot(pairs, factor)
            out = np.where(keys[slot] == pairs, ranks[slot], out)
        return out

    def counts(self, pieces: list[str]) -> np.ndarray:
        """Tokens left of each piece when all merges are done, lowest rank first."""
        raw = [p.encode() for p in pieces]
        counts = np.array([len(r) for r in raw], np.int64)
        if not len(counts):
            return counts
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, piece = self.inner[data], np.repeat(np.arange(len(raw)), counts)
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.last[data[ends]]
        none = len(self.merged) - 1
        while len(symbols) > 1:
            rank = np.full(len(symbols), none, np.int32)
            rank[:-1] = np.where(piece[:-1] == piece[1:], self.ranks(symbols[:-1] * self.size + symbols[1:]), none)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lengths = np.diff(starts, append=len(piece))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            joins = (rank == best) & (rank < none)
            if not joins.any():
                break
            # In a row of equal symbols, every second pair is merged.
            at = np.arange(len(joins))
            run = np.maximum.accumulate(np.where(joins & ~np.concatenate([[False], joins[:-1]]), at, 0))
            joins &= (at - run) % 2 == 0
            left = np.flatnonzero(joins)
            symbols[left] = self.merged[rank[left]]
            kept = best < none
            counts -= np.bincount(piece[left], minlength=len(counts))
            kept[left + 1] = False
            symbols, piece = symbols[kept], piece[kept]
        return counts


class CountingTransducer:
    """Emits the number of tokens of each field; compiled from a tokenizer file's content."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model.get("type") != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("only byte-pair tokenizers with a word-end suffix can be compiled")
        self.end = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = MergeTable(model["vocab"], [tuple(m) for m in pairs], self.end)
        special = [regex.escape(t["content"]) for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.pieces: dict[str, int] = {}
        self.keys, self.emitted = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)

    def split(self, field: str) -> tuple[int, list[str]]:
        """Number of special strings in a field, each one token, and the pieces between them."""
        if self.special and self.special.search(field):
            texts = self.special.split(field)
        else:
            texts = [field]
        if not field.isascii():
            # Letters are lowered one by one, without the final form of sigma.
            texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ") for t in texts]
        return len(texts) - 1, [p for t in texts for p in PIECE.findall(t.lower())]

    def emit(self, fields: list[str]) -> np.ndarray:
        """Tokens of each field."""
        cut = [self.split(f) for f in fields]
        if len(self.pieces) > PIECES:
            self.pieces.clear()
        new = list({p for _, own in cut for p in own if p not in self.pieces})
        self.pieces.update(zip(new, self.merges.counts(new).tolist()))
        return np.array([n + sum([self.pieces[p] for p in own]) for n, own in cut], np.int32)

    def fields(self, words: Words) -> np.ndarray:
        """Emitted tokens of every field in ``words``."""
        slot = (words.hash & np.uint64(SLOTS - 1)).astype(np.int64)
        counts = self.emitted[slot]
        new = np.flatnonzero(self.keys[slot] != words.hash)
        hashes, first, of = np.unique(words.hash[new], return_index=True, return_inverse=True)
        at = new[first]
        data = words.data.tobytes()
        emitted = self.emit([data[s:e].decode() for s, e in zip(words.start[at].tolist(), words.end[at].tolist())])
        counts[new] = emitted[of]
        self.keys[slot[at]] = hashes
        self.emitted[slot[at]] = emitted
        return counts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text."""
        words = Words(texts, SPACED, lower=False)
        return np.bincount(words.doc, weights=self.fields(words), minlength=len(texts)).astype(np.int64)

    def chunk(self, text: bytes) -> ChunkMap:
        """The map of one chunk, which may begin and end inside a field."""
        spaces = np.flatnonzero(~SPACED[np.frombuffer(text, np.uint8)])
        if not len(spaces):
            return ChunkMap(text, None, b"")
        first, last = int(spaces[0]), int(spaces[-1])
        return ChunkMap(text[:first], int(self.counts(pa.array([text[first:last].decode()]))[0]), text[last + 1 :])

    def long_text(self, text: str) -> int:
        """Tokens of a text of any length, read in chunks."""
        raw = text.encode()
        maps = (self.chunk(raw[k : k + CHUNK]) for k in range(0, len(raw), CHUNK))
        *_, whole = accumulate(maps, lambda a, b: a.then(b, self))
        ends = self.emit([whole.head.decode(), whole.tail.decode()])
        return int(ends.sum()) + (whole.count or 0)


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the transducer: it ends the open field with ``head``, emits ``count`` and opens ``tail``.

    ``count`` is None if the whole chunk lies inside one field, kept in ``head``.
    """

    head: bytes
    count: int | None
    tail: bytes

    def then(self, after: ChunkMap, machine: CountingTransducer) -> ChunkMap:
        if self.count is None:
            return ChunkMap(self.head + after.head, after.count, after.tail)
        if after.count is None:
            return ChunkMap(self.head, self.count, self.tail + after.head)
        between = int(machine.emit([(self.tail + after.head).decode()])[0])
        return ChunkMap(self.head, self.count + between + after.count, after.tail)


@lru_cache(maxsize=1)
def compiled(definition: str) -> CountingTransducer:
    """The transducer of a tokenizer file's text; a worker keeps it, with its table, from task to task."""
    return CountingTransducer(json.loads(definition))


def count_tokens(docs: DataFrame, definition: str, over: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``definition`` is the text of the tokenizer's JSON file.
    Counts equal those of the tokenizer itself without added begin or end
    tokens. Null and empty texts have no tokens; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(sent.value)
        for batch in batches:
            for part in parts(batch):
                texts = part["text"]
                if part.num_rows == 1 and len(texts[0].as_py() or "") > CHUNK:
                    counts = [machine.long_text(texts[0].as_py())]
                else:
                    counts = machine.counts(texts)
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "n_bytes": part["n_bytes"], "n_tokens": pa.array(counts, pa.int64())})

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > over)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer's folder defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents"), file.read())
