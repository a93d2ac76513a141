"""Remove long strings that occur more than once, by anchored fingerprints.

Every place of a text is named by a hash of the string that begins there. Names
are doubled up to ``SHORT`` bytes within a text; strings of the full length
(``LENGTH`` bytes) are named by a rolling hash.

Comparing every place between documents would move many times the text, so
places are compared in cells. A string's anchor is the place in it with the smallest name of
``SHORT`` bytes, which is the same wherever the string occurs. Neighbouring
strings with one anchor form cells of at most ``CELL`` places; all of them
contain the cell's core. A cell whose core occurs nowhere else is settled, one
that occurs as a whole elsewhere too, and only at the ends of repeated passages
are places named one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table
from clickloom.llm.words import BASE, INVERSE, powers, mix, parts, text_bytes
from clickloom.session import materialize

LENGTH, SHORT, CELL = 400, 32, 100
#: Enough for any place in one string; names that agree in the bits left are ordered by place.
_PLACE_BITS = 31


class Names:
    """Names of all strings in the bytes ``data``: equal strings have equal names."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers("up", BASE, len(data)), out=self.sums[1:])
        self.down = powers("down", INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def doubled(self, length: int) -> np.ndarray:
        """Names of all strings of ``length`` (a power of two), each made from two of half the length."""
        names = mix(self.data.astype(np.uint64) + np.uint64(1))
        half = 1
        while half < length:
            names = (names[:-half] ^ (names[:-half] >> np.uint64(29))) * BASE + names[half:]
            half *= 2
        return mix(names)


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % reach, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, reach)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - reach + 1
    return np.minimum(back[:n], ahead[reach - 1 : reach - 1 + n])


def cells(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first place, number of places, core name and whole name of every cell."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    names = Names(data)
    short = names.doubled(SHORT)
    place = np.arange(len(short), dtype=np.uint64)
    order = (short >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place
    anchor = (_least_in_reach(order, LENGTH - SHORT + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    start = np.arange(len(anchor))
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchor)]
    inside = start + LENGTH <= at[doc + 1]
    kind = (anchor - start) // CELL
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (kind[1:] != kind[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(anchor))
    first, count = first[inside[first]], count[inside[first]]
    core = anchor[first] - kind[first] * CELL
    return doc[first], first - at[doc[first]], count, names.of(core, core + LENGTH - CELL + 1), names.of(first, first + count - 1 + LENGTH)


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``key`` that also tells apart different texts under one id, or under none."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def _all_cells(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                doc, first, count, core, whole = cells(*text_bytes(part["text"]))
                ids = part["key"].to_numpy()[doc]
                yield pa.record_batch({"id": pa.array(ids), "first": pa.array(first, pa.int32()), "places": pa.array(count, pa.int32()), "core": pa.array(core.astype(np.int64)), "whole": pa.array(whole.astype(np.int64))})

    return _keyed(docs).select("key", "text").mapInArrow(scan, "id long, first int, places int, core long, whole long")


def _place_names(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``name``, ``whole`` and ``step`` (from the cell's start) of every string that begins in the ``chosen`` cells."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                data, at = text_bytes(part["text"])
                own = part["cells"].to_pylist()
                first = np.array([at[i] + c["first"] for i, x in enumerate(own) for c in x], np.int64)
                count = np.array([c["places"] for x in own for c in x], np.int64)
                whole = np.array([c["whole"] for x in own for c in x], np.int64)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(first, count) + step
                yield pa.record_batch({"name": pa.array(Names(data).of(start, start + LENGTH).astype(np.int64)), "whole": pa.array(np.repeat(whole, count)), "step": pa.array(step, pa.int32())})

    own = chosen.groupBy("id").agg(F.collect_list(F.struct("first", "places", "whole")).alias("cells"))
    return _keyed(docs).join(own, F.col("key") == F.col("id")).select("text", "cells").mapInArrow(scan, "name long, whole long, step int")


def repeated_places(docs: DataFrame) -> DataFrame:
    """Runs of places (``id``, ``first``, ``places``) at which strings of ``LENGTH`` bytes begin that also begin elsewhere."""
    every = materialize(_all_cells(docs), "cells")
    cores = every.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).filter("n > 1").drop("n")
    # Written first, so that the join below can be split at run time where many cells share a core.
    cores = materialize(cores, "shared-cores")
    shared = materialize(every.join(cores, "core").drop("core"), "shared-cells")
    mixed = shared.filter("mixed")
    wholes = mixed.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "places")).alias("one"))
    wholes = materialize(wholes, "whole-cells")
    named = materialize(_place_names(docs.select("doc_id", "text"), wholes.select("one.*", "whole")), "place-names")
    again = named.groupBy("name").count().filter("count > 1").select("name")
    steps = named.join(again, "name").groupBy("whole").agg(F.collect_set("step").alias("steps"))
    # Written for the same reason: cells found as a whole elsewhere can be many, and meet this table too.
    steps = materialize(steps.join(wholes.filter("n = 1").select("whole"), "whole"), "repeated-steps")
    ends = mixed.join(steps, "whole")
    full = shared.filter("not mixed").unionByName(mixed.join(wholes.filter("n > 1").select("whole"), "whole"))
    return full.select("id", "first", "places").unionAll(ends.select("id", F.explode(F.transform("steps", lambda s: F.col("first") + s)).alias("first"), F.lit(1).alias("places")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Every byte inside a string of ``LENGTH`` bytes that also begins at another
    place, in the same document or another one, is removed. Null and empty texts
    keep nothing and lose nothing; other columns are ignored.
    """
    runs = repeated_places(docs).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "places"))).alias("runs"))
    joined = _keyed(docs).join(runs, F.col("key") == F.col("id"), "left").select("doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                data, at = text_bytes(part["text"])
                change = np.zeros(len(data) + 1, np.int64)
                runs = part["runs"].fill_null([])
                doc = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
                flat = runs.flatten()
                first = at[doc] + flat.field("first").to_numpy(zero_copy_only=False)
                np.add.at(change, first, 1)
                np.add.at(change, first + flat.field("places").to_numpy(zero_copy_only=False) - 1 + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
                edge = at[:-1][at[:-1] < len(data)]
                begins[edge] = gone[edge]
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[at])
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.record_batch({"doc_id": part["doc_id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(at)), "n_removed": pa.array(sums(gone)), "n_spans": pa.array(sums(begins))})

    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the checksum of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
