"""Words of whole Arrow text columns as numpy arrays.

An Arrow text column keeps the UTF-8 bytes of all its texts in one buffer. The
functions here find and hash all words of that buffer with a few array
operations, with no Python step for each word. Words never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def powers(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of each value over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry for the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def parts(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``most`` bytes of text, so that working arrays stay small."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


class Words:
    """All words of some texts: ``doc`` (row number), ``start``, ``end`` (bytes) and ``hash`` of each."""

    def __init__(self, texts: pa.Array, kept: np.ndarray = SPACED, lower: bool = True):
        raw, self.at = text_bytes(texts)
        self.data = LOWER[raw] if lower else raw
        n = len(raw)
        inside = kept[raw]
        first = np.zeros(n + 1, bool)
        first[self.at] = True
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:] = inside[:-1] & ~first[1:-1]
        after[:-1] = inside[1:] & ~first[1:-1]
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers("up", BASE, n), out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * powers("down", INVERSE, n + 1)[self.start])
        self.doc = np.searchsorted(self.at, self.start, "right") - 1
        self.counts = np.bincount(self.doc, minlength=len(self.at) - 1)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word, and hash, of every run of ``n`` words in one text."""
        if len(self.hash) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = len(self.hash) - n + 1
        h = np.full(last, np.uint64(n))
        for k in range(n):
            h = h * BASE + self.hash[k : k + last]
        at = np.flatnonzero(self.doc[:last] == self.doc[n - 1 :])
        return at, mix(h[at])

    def phrase(self, first: int, n: int) -> bytes:
        """The words from number ``first`` on, lower-cased and joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[first : first + n], self.end[first : first + n]))
