"""Nearest vectors by learned binary codes.

Vectors are turned by several learned rotations, and the signs of the turned
components form a binary code. A code is cut into substrings of 16 bits. If two
codes differ in at most ``r`` bits, one of the substrings differs in at most
``r // substrings`` bits, so no code within the radius is lost if only those are
measured in full. Each query is compared with all codes, without an index; what
is found is ranked by exact cosine.

Rotations and radius are learned from a bounded sample (``SAMPLE`` vectors).
Every vector has a code. Queries and vectors meet in cells, a block of each, so
that a task's memory stays the same however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.tables import read_table

SAMPLE, ROTATIONS, STEPS = 4_000, 4, 15
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000
PART = 16
_ONES = np.array([bin(v).count("1") for v in range(1 << PART)], np.uint8)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of all vectors that have a direction.

    Left out are null and zero vectors and those with null or non-finite parts.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select("vec_id", v.alias("vector")).filter(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Rotations (side by side) that keep signs close to the turned vectors, and the radius that holds the ``k`` nearest.

    Each rotation starts at random and alternates between taking signs and
    fitting the rotation to them. The radius covers 99 of 100 true neighbours
    within the sample.
    """
    unit, rng, turns = _unit(sample), np.random.default_rng(3), []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(unit.shape[1],) * 2))[0]
        for _ in range(STEPS):
            u, _, v = np.linalg.svd(unit.T @ np.where(unit @ turn >= 0, 1.0, -1.0))
            turn = u @ v
        turns.append(turn)
    rotation = np.hstack(turns)
    codes = unit @ rotation >= 0
    some = slice(0, min(500, len(unit)))
    near = unit[some] @ unit.T
    near[np.arange(len(near)), np.arange(len(near))] = -2
    best = np.argsort(-near, axis=1)[:, : min(k, len(unit) - 1)]
    apart = (codes[some][:, None] != codes[best]).sum(2) if best.size else np.zeros(1)
    return rotation, int(np.quantile(apart, 0.99))


def encode(unit: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The substrings of each vector's code, as numbers."""
    bits = unit @ rotation >= 0
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % PART)))
    return np.packbits(bits, axis=1).view(np.uint16)


def within(query: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``codes`` within ``radius`` bits of ``query``, and their distances."""
    apart = _ONES[codes ^ query]
    probed = np.flatnonzero((apart <= radius // codes.shape[1]).any(axis=1))
    distance = apart[probed].sum(axis=1, dtype=np.int64)
    return probed[distance <= radius], distance[distance <= radius]


def _search(rotation: np.ndarray, radius: int, k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and vectors.num_rows:
            table = lambda t: np.stack(t["vector"].to_numpy())
            ids, rows, asked = vectors["vec_id"].to_numpy(), table(vectors), table(queries)
            norms, codes, wanted = np.sqrt((rows * rows).sum(axis=1)), encode(_unit(rows), rotation), encode(_unit(asked), rotation)
            for query_id, q, code in zip(queries["vec_id"].to_pylist(), asked, wanted):
                reach = radius
                found, _ = within(code, codes, reach)
                # Where the radius holds too few vectors it grows, in the end over all.
                while (found := found[ids[found] != query_id]).size < k and reach < codes.shape[1] * PART:
                    reach = min(reach * 5 // 4 + PART, codes.shape[1] * PART)
                    found, _ = within(code, codes, reach)
                cosine = (rows[found] * q).sum(axis=1) / (norms[found] * np.sqrt((q * q).sum()))
                for at in np.lexsort((ids[found], -cosine))[:k]:
                    out.append((query_id, int(ids[found][at]), float(cosine[at])))
        query, found, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine to each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    A query is not its own neighbour. Ties go to the smaller id. Both tables have
    ``vec_id`` and ``embedding``; rows without a direction take no part, and all
    vectors have one length. Without vectors or queries the result is empty.
    """
    rows, asked = usable(vectors), usable(queries)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    blocks = lambda df, size: max(1, -(-df.count() // size))
    across, down = blocks(rows, VECTOR_BLOCK), blocks(asked, QUERY_BLOCK)
    rotation, radius = learn_codes(np.array([r["vector"] for r in sample]), k) if sample else (np.zeros((0, 0)), 0)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("q", block(down)).withColumn("v", every(across)).groupBy("q", "v")
    right = rows.withColumn("v", block(across)).withColumn("q", every(down)).groupBy("q", "v")
    found = left.cogroup(right).applyInArrow(_search(rotation, radius, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
