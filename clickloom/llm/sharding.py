"""Shards of near-equal bytes, by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id. The
borders between shards are found by counting exact bytes below candidate
borders over all partitions, round after round, each time only inside the
intervals that still hold a border. Once every border is within the tolerance,
all rows are exchanged once. Copies of a text are neighbours in this order, so
they share a shard unless a border has to cut through them to keep shards even.

Nothing here runs Python on the executors, and the histograms that reach the
driver have at most 4,096 rows in the first round and 256 for each border later.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.tables import packed, read_table, unpacked
from clickloom.session import materialize

KEY_BITS = 60
FIRST_BITS = 12
NEXT_BITS = 8
LANES = 16


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text (0 for null) plus 16 for the record around it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def sort_keys(text: Column, *row: Column) -> dict[str, Column]:
    """The two halves of the sort key, each from 0 to 2**60 - 1."""
    short = lambda h: F.shiftrightunsigned(h, 64 - KEY_BITS)
    return {"_text_key": short(F.xxhash64(F.coalesce(text, F.lit("")))), "_row_key": short(F.xxhash64(*row, F.lit(7)))}


class _Border:
    """One border between shards: rows before ``(text_key, row_key)`` lie below it."""

    def __init__(self, target: float):
        self.target, self.below = target, 0
        self.level, self.shift, self.prefix = "_text_key", KEY_BITS, 0
        self.text_key, self.row_key, self.done = 0, 0, False

    def place(self, key: int) -> None:
        if self.level == "_text_key":
            self.text_key, self.row_key = key, 0
        else:
            self.row_key = key
        self.done = True

    def refine(self, bins: list, shift: int, tolerance: float) -> None:
        """Settle on an edge of the counted bins, or go on inside the bin that holds the target."""
        edges, total = [], self.below
        for b in bins:
            edges.append(total)
            total += b["bytes"]
        edges.append(total)
        ends = [b["bin"] << shift for b in bins] + [(bins[-1]["bin"] + 1) << shift]
        at = min(range(len(edges)), key=lambda i: abs(edges[i] - self.target))
        inside = max(0, bisect_left(edges, self.target) - 1)
        held = bins[min(inside, len(bins) - 1)]
        if abs(edges[at] - self.target) <= tolerance or held["rows"] == 1 or (shift == 0 and self.level == "_row_key"):
            self.place(ends[at])
            return
        self.below = edges[min(inside, len(bins) - 1)]
        if self.level == "_text_key" and held["least"] == held["most"]:
            self.text_key, self.level, self.shift, self.prefix = held["least"], "_row_key", KEY_BITS, 0
        else:
            self.shift, self.prefix = shift, held["bin"]


def find_borders(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The ``shards - 1`` borders that share out the bytes in ``keys`` evenly.

    ``tolerance`` is the accepted distance from the exact border, as a share of
    one shard's bytes. A border that can't come as close, because one row is
    larger, takes the nearer edge of that row.
    """
    total = keys.agg(F.sum("_bytes")).first()[0] or 0
    borders = [_Border(total * k / shards) for k in range(1, shards)]
    while total and (open_ := [b for b in borders if not b.done]):
        groups: dict[tuple, list[_Border]] = {}
        for b in open_:
            groups.setdefault((b.level, b.shift, b.text_key if b.level == "_row_key" else 0, b.prefix), []).append(b)
        kinds = {(level, shift) for level, shift, _, _ in groups}
        for level, shift in kinds:
            step = FIRST_BITS if shift == KEY_BITS else NEXT_BITS
            own = {k: v for k, v in groups.items() if k[:2] == (level, shift)}
            rows, texts = keys, F.lit(0).cast("long")
            if level == "_row_key":
                texts = F.col("_text_key")
                rows = rows.filter(texts.isin([k[2] for k in own]))
            if shift < KEY_BITS:
                rows = rows.filter(F.shiftrightunsigned(level, shift).isin([k[3] for k in own]))
            counted = (
                rows.groupBy(texts.alias("text"), F.shiftrightunsigned(level, shift - step).alias("bin"))
                .agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"), F.min(level).alias("least"), F.max(level).alias("most"))
                .collect()
            )
            found: dict[tuple, list] = {}
            for r in sorted(counted, key=lambda r: r["bin"]):
                found.setdefault((r["text"], r["bin"] >> step), []).append(r)
            for (_, _, text, prefix), waiting in own.items():
                for b in waiting:
                    b.refine(found[text, prefix], shift - step, tolerance * total / shards)
    return sorted((b.text_key, b.row_key) for b in borders)


def _shard_of(borders: list[tuple[int, int]]) -> Column:
    text, row = F.col("_text_key"), F.col("_row_key")
    passed = [((text > t) | ((text == t) & (row >= r))).cast("int") for t, r in borders]
    return reduce(lambda a, b: a + b, passed, F.lit(0))


def assign_shards(rows: DataFrame, keys: DataFrame, shards: int, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    ``rows`` has the columns of ``sort_keys`` and ``_bytes``; ``keys`` has the
    same ones in a form that is cheap to read again. Each shard is numbered in
    ``LANES`` parts of its own, so that no task sorts a whole shard.
    """
    placed = {"shard": _shard_of(find_borders(keys, shards, tolerance)), "_lane": F.col("_row_key") % LANES}
    lanes = keys.withColumns(placed).groupBy("shard", "_lane").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.select("shard", "_lane", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_lane").orderBy("_text_key", "_row_key")
    numbered = rows.withColumns(placed).withColumn("_at", F.row_number().over(order) - 1)
    # One row for each shard and lane, so its size is bounded by the parameters.
    joined = numbered.join(F.broadcast(starts), ["shard", "_lane"])
    return joined.withColumn("slot", (F.col("_start") + F.col("_at")).cast("long"))


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = 0.005) -> DataFrame:
    """All columns of ``docs``, with ``shard`` and ``slot``.

    Every row gets a place: null and empty texts count 16 bytes, repeated rows
    are placed one by one, and an empty table gives an empty result. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    keyed = packed(docs, _bytes=text_size(docs["text"]), **sort_keys(docs["text"], docs["doc_id"]))
    keys = materialize(keyed.drop("_row"), "shard-keys")
    return unpacked(assign_shards(keyed, keys, shards, tolerance), docs.columns, "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 40 shards of near-equal bytes, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    keyed = read_table(spark, data_dir, "documents").select(
        "doc_id", F.crc32(text).alias("text_crc32"), text_size(F.col("text")).alias("_bytes"),
        *[c.alias(k) for k, c in sort_keys(F.col("text"), F.col("doc_id")).items()],
    )
    keys = materialize(keyed, "shard-keys")
    return assign_shards(keys, keys, 40).select(
        "doc_id", F.col("_bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
