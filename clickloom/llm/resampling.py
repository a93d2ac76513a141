"""Draw the documents that look most like a target collection.

Importance resampling: a text's words fall into hashed buckets, and each bucket has
a gain, the log ratio of its share in the target to its share in the corpus. A
document's weight is the mean gain of its words. Adding Gumbel noise, fixed by the
document's id and a seed, turns "the highest scores" into a random draw in proportion
to the weights, without replacement, that every rerun repeats.

Ranks are exact and come from sorting by regular sampling. Each scan task sorts its own
rows and writes them as a run. Keys at regular places of all runs give splitters, rows
between two splitters form a segment, and the segments' counts are added up in order.
Only the segments that reach into the draw are exchanged; each is sorted by itself, and
a row's rank is its place there after the rows of all earlier segments.

Only built-in functions run on the executors. What reaches the driver is bounded by
the number of buckets and of shuffle partitions.
"""

from __future__ import annotations

from math import floor, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.tables import ROW, packed, read_table, unpacked
from clickloom.session import materialize

#: What stands between words, after A-Z became a-z: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS, SEED, LEAST_WORDS = 10_000, 2024, 20
#: Keys looked at for each segment when splitters are chosen.
KEYS_A_SEGMENT = 100
_PLACES = (1 << 33) - 1


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def bucket_numbers(words: Column, longest: int, buckets: int) -> Column:
    """Buckets of all runs of 1 to ``longest`` words, repeats included."""
    runs = [words]
    for n in range(2, longest + 1):
        following = F.slice(words, n, 2**30)
        # The shorter list is filled up with nulls, which make a null run.
        runs.append(F.filter(F.zip_with(runs[-1], following, lambda run, word: F.concat(run, F.lit(" "), word)), lambda run: run.isNotNull()))
    return F.transform(F.concat(*runs), lambda run: F.pmod(F.crc32(run.cast("binary")), F.lit(buckets)).cast("int"))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How often each bucket occurs in all ``texts`` (column ``text``)."""
    counts = [0] * buckets
    found = texts.select(F.explode(bucket_numbers(words_of(F.col("text")), longest, buckets)).alias("bucket"))
    for r in found.groupBy("bucket").count().collect():
        counts[r["bucket"]] = r["count"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio between a bucket's share in the target and in the corpus, one added to each count."""
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [floor(1000 * log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus, target)]


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable drawn by the id and the seed; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def scored(docs: DataFrame, gains: list[int], longest: int, seed: int) -> DataFrame:
    """``docs`` packed into one column, with ``words``, ``n_features``, ``weight`` and ``score``."""
    # As one piece of text, the gains are a single constant of the plan.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    words = packed(docs, _id=F.col("doc_id"), _words=words_of(F.col("text")))
    found = words.select(ROW, "_id", F.size("_words").alias("words"), bucket_numbers(F.col("_words"), longest, len(gains)).alias("_buckets"))
    total = F.aggregate("_buckets", F.lit(0).cast("bigint"), lambda sum_, bucket: sum_ + F.get(table, bucket))
    n = F.size("_buckets")
    weighed = found.select(ROW, "_id", "words", n.cast("bigint").alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(F.lit(0).cast("bigint")).alias("weight"))
    return weighed.select(ROW, "_id", "words", "n_features", "weight", (F.col("weight") + noise(F.col("_id"), seed)).alias("score"))


def segment_of(key: Column, splitters: list[Column]) -> Column:
    """How many of the sorted splitters lie before ``key``, found by halving."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    table = F.array(*splitters)
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(table, at + step - 1) < key, step).otherwise(0)) if splitters else F.lit(0)


def rank_first(rows: DataFrame, order: list[str], share: float) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3... for the first ``share`` of them by ``order`` (ascending longs), else null.

    Rows whose first column in ``order`` is null take no part. Equal keys are ranked
    in any order. The number of ranks is rounded down.
    """
    spark = rows.sparkSession
    key = F.struct(*order)
    place = F.monotonically_increasing_id().bitwiseAND(_PLACES)
    runs = materialize(rows.sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_run"), place.alias("_place")), "sorted-runs")
    taking = F.col(order[0]).isNotNull()
    total = runs.filter(taking).count()
    drawn = floor(total * share + 1e-9)
    segments = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, total // KEYS_A_SEGMENT))
    gap = max(1, total // (segments * KEYS_A_SEGMENT))
    # Each run has a first place of its own, so that short runs are seen in proportion too.
    regular = F.pmod(F.col("_place") + F.xxhash64("_run"), F.lit(gap)) == 0
    keys = sorted((tuple(r) for r in runs.filter(taking & regular).select(*order).collect()), key=lambda k: [(v is not None, v) for v in k])
    chosen = [keys[len(keys) * i // segments] for i in range(1, segments)] if keys else []
    splitters = [F.struct(*[F.lit(v).cast("bigint").alias(c) for c, v in zip(order, k)]) for k in chosen]
    dealt = runs.drop("_run", "_place").withColumn("_segment", F.when(taking, segment_of(key, splitters)))

    sizes = {r["_segment"]: r["count"] for r in dealt.filter(taking).groupBy("_segment").count().collect()}
    before = [0]
    for k in range(segments):
        before.append(before[-1] + sizes.get(k, 0))
    last = max((k for k in range(segments) if before[k] < drawn), default=-1)
    near = F.coalesce(F.col("_segment") <= last, F.lit(False))
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    rank = F.get(F.array(*[F.lit(b).cast("bigint") for b in before]), F.col("_segment")) + within
    ranked = dealt.filter(near).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(dealt.filter(~near).withColumn("rank", F.lit(None).cast("bigint"))).drop("_segment")


def _ranked(docs: DataFrame, gains: list[int], share: float, longest: int, seed: int, least_words: int) -> DataFrame:
    found = scored(docs.select("doc_id", "text"), gains, longest, seed)
    key = F.when(F.col("words") >= least_words, -F.col("score"))
    rows = found.select(F.col("_id").alias("doc_id"), "n_features", "weight", "score", key.alias("_key"))
    return rank_first(rows, ["_key", "doc_id"], share)


def _gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> list[int]:
    return bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))


def rank_by_target(docs: DataFrame, target: DataFrame, share: float = 0.1, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``share`` of the documents with at least ``least_words`` words are drawn, those of
    the highest scores, ties to the smaller id; others have no rank. Null and empty texts
    have no features and weight 0. Repeated rows are ranked one by one. Both tables may be
    empty; other columns are ignored.
    """
    return _ranked(docs, _gains(docs, target, longest, buckets), share, longest, seed, least_words).drop("_key")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.1, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """The drawn documents with all their columns, in no order (see ``rank_by_target``).

    The last drawn score and id tell of every document whether it is drawn, so texts are
    not exchanged. Repeated rows of that last document are all kept.
    """
    gains = _gains(docs, target, longest, buckets)
    last = _ranked(docs, gains, share, longest, seed, least_words).filter("rank is not null").select("rank", "score", "doc_id").orderBy(F.desc("rank")).first()
    if last is None:
        return docs.limit(0)
    tied = F.col("_id").isNull() if last["doc_id"] is None else F.col("_id").isNull() | (F.col("_id") <= last["doc_id"])
    taken = (F.col("words") >= least_words) & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & tied))
    return unpacked(scored(docs, gains, longest, seed).filter(taken), docs.columns)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of each document, with the benchmark as the target."""
    return rank_by_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
