"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The score of two rows is the inner product of their components, rounded down to
1/``STEPS`` and taken as whole numbers. An anchor's positives are the best other rows of
its label. The negatives of a positive are the best rows of other labels whose score
lies in a window below the positive's.

Few pairs need a score. For each row the angles to a few reference directions are stored.
By the triangle inequality, the angle between two rows is at least the difference, and at
most the sum, of their angles to any direction. That bounds their cosine, and times their
norms their score; the bounds are widened by more than rounding can shift them. Only rows
whose bounds reach into a window are scored, in whole numbers, so results are exact. How
much this saves depends on the data: directionless vectors all lie near right angles.

Anchors and rows meet in cells, a block of each, so a task's memory is bounded. A cell
returns only its best rows for each anchor or positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import materialize

STEPS = 256
SAMPLE, REFERENCES = 2_000, 4
ROW_BLOCK, ANCHOR_BLOCK = 50_000, 5_000
#: Relative room for rounding in norms, angles and cosines.
ROOM = 1e-6
#: Sums of products up to this size are exact in doubles.
_EXACT = 2.0**53

MEASURED = "vec_id long, label long, vector array<double>, norm double, angles array<double>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``vector`` of the rows that take part.

    Left out are rows with a null label, a null or empty vector, or null or non-finite parts.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.filter(F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select("vec_id", F.col("label").cast("long").alias("label"), v.alias("vector"))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-300)


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Directions of rows far from each other: each is the one farthest from those before it."""
    unit = _unit(sample)
    chosen, near = [unit[0]], unit @ unit[0]
    while len(chosen) < min(REFERENCES, len(unit)):
        chosen.append(unit[near.argmin()])
        near = np.maximum(near, unit @ chosen[-1])
    return np.array(chosen)


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` with their norms and their angles to the reference directions, written once."""
    sample = rows.filter(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    directions = reference_directions(np.array([r["vector"] for r in sample])) if sample else None

    def measure(batches):
        for batch in filter(len, batches):
            table = np.array(batch["vector"].to_pylist(), float)
            angles = np.zeros((batch.num_rows, 1)) if directions is None else np.arccos(np.clip(_unit(table) @ directions.T, -1, 1))
            yield pa.record_batch({**{c: batch[c] for c in batch.schema.names}, "norm": np.linalg.norm(table, axis=1), "angles": pa.array(list(angles), pa.list_(pa.float64()))})

    return materialize(rows.mapInArrow(measure, MEASURED), "measured-vectors")


class Block:
    """The rows of one cell. Rows with equal ids are copies; one of them counts."""

    def __init__(self, table: pa.Table):
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        column = lambda name: np.stack(table[name].to_numpy())[first] if len(first) else np.zeros((0, 1))
        self.ids, self.labels, self.norms = ids, table["label"].to_numpy()[first], table["norm"].to_numpy()[first]
        self.rows, self.angles = column("vector"), column("angles")
        self.largest = self.norms.max(initial=0.0)

    def bounds(self, at: np.ndarray, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of the rows ``at`` with a vector of this norm and these angles."""
        own, size = self.angles[at], self.norms[at] * norm
        least = np.abs(own - angles).max(axis=1)
        most = np.minimum(own + angles, 2 * np.pi - own - angles).min(axis=1)
        return size * (np.cos(np.minimum(most, np.pi)) - ROOM), size * (np.cos(least) + ROOM)

    def scores(self, at: np.ndarray, vector: np.ndarray, norm: float) -> np.ndarray:
        if norm * self.largest < _EXACT:
            return (self.rows[at] @ vector).astype(np.int64)
        whole = lambda x: np.vectorize(int, otypes=[object])(x)
        return np.array([int(whole(r) @ whole(vector)) for r in self.rows[at]], np.int64)

    def best(self, at: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places in ``at`` of the ``k`` highest scores, ties to the smaller id."""
        return np.lexsort((self.ids[at], -scores))[:k]


def _find_positives(k: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, out = Block(rows), []
        for a in anchors.to_pylist():
            at = np.flatnonzero((block.labels == a["label"]) & (block.ids != a["vec_id"]))
            low, high = block.bounds(at, a["norm"], np.array(a["angles"]))
            if len(at) > k:
                at = at[high >= np.partition(low, -k)[-k]]
            scores = block.scores(at, np.array(a["vector"]), a["norm"])
            out += [(a["vec_id"], int(block.ids[at[i]]), int(scores[i])) for i in block.best(at, scores, k)]
        return _table(out, "anchor_id", "positive_id", "positive_score")

    return find


def _find_negatives(k: int, least: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, out = Block(rows), []
        for a in anchors.to_pylist():
            # The window of a positive below zero is empty.
            wanted = [p for p in a["positives"] if p["positive_score"] >= 0]
            if not wanted:
                continue
            at = np.flatnonzero(block.labels != a["label"])
            low, high = block.bounds(at, a["norm"], np.array(a["angles"]))
            reached = np.zeros(len(at), bool)
            for score in {p["positive_score"] for p in wanted}:
                reached |= (100 * high >= least * score) & (low <= score)
            at = at[reached]
            scores = block.scores(at, np.array(a["vector"]), a["norm"])
            for p in wanted:
                inside = np.flatnonzero((100 * scores >= least * p["positive_score"]) & (scores <= p["positive_score"]))
                for i in inside[block.best(at[inside], scores[inside], k)]:
                    out.append((a["vec_id"], p["positive_id"], p["positive_score"], int(block.ids[at[i]]), int(scores[i])))
        return _table(out, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return find


def _table(rows: list[tuple], *names: str) -> pa.Table:
    return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})


def _meet(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """Each block of anchors against each block of rows."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    down, across = blocks(anchors, ANCHOR_BLOCK), blocks(rows, ROW_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_a", block(down)).withColumn("_r", every(across)).groupBy("_a", "_r")
    right = rows.withColumn("_r", block(across)).withColumn("_a", every(down)).groupBy("_a", "_r")
    return left.cogroup(right).applyInArrow(find, schema)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """The hardest negatives of each anchor's positives.

    For each anchor and each of its ``positives`` best rows of the same label, up to
    ``negatives`` rows of other labels whose score is from ``least`` percent of the
    positive's up to all of it: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. Higher scores come first, ties
    go to the smaller id. Both tables have ``vec_id``, ``embedding`` (of one length) and
    ``label``; other columns are ignored. Rows equal in ``vec_id`` are copies. Without rows
    or anchors the result is empty. Scores must fit a long.
    """
    rows = measured(usable(vectors))
    ids = anchors.select(F.col("vec_id").alias("_id")).distinct()
    asked = materialize(rows.join(ids, F.col("vec_id") == F.col("_id"), "left_semi").dropDuplicates(["vec_id"]), "anchors")

    def first(found: DataFrame, keys: list[str], by: str, tie: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(by), tie)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    found = _meet(asked, rows, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    own = first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = materialize(asked.join(own, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    found = _meet(paired, rows, _find_negatives(negatives, least), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
