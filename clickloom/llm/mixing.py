"""Mix sources to target weights, by weighted sampling without replacement.

Each source gets a word budget. A budget above the source's own size is filled
with whole epochs first; the rest is drawn from the source by exponential keys
scaled with the documents' quality weights (Efraimidis and Spirakis): a
document's key is ``-ln(u) / weight``, and the smallest keys are taken until
their sizes add up to the budget. ``u`` is a hash of the document id, so reruns
draw the same documents.

The running sums are built from a histogram of the keys in each source, and
exact sums are only formed inside the one bin where the budget ends, so no task
sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.tables import packed, read_table, unpacked
from clickloom.session import materialize

BINS = 1024
MAX_EPOCHS = 3
WEIGHT_CYCLE = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw_key(doc_id: Column, weight: Column, seed: int = 11) -> Column:
    """Draw order in [0, 1): rises with ``-ln(u) / weight`` and is the same in every run."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12).cast("double") + 0.5) / F.lit(float(2**52))
    return F.lit(1.0) - F.pow(u, F.lit(1.0) / weight)


def source_targets(sizes: DataFrame, share: float = 1.0) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (``_source``, ``source_size``).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn, and
    divide ``share`` of all words by weight. No budget exceeds ``MAX_EPOCHS``
    times its source; what is cut off goes to the others by weight. That leaves
    one level for all sources below their limit: with sources ordered by limit
    over weight, it is the first quotient of remaining words and remaining
    weight that lies under the next source's own.
    """
    ranked = sizes.withColumn("_weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("_source"))) - 1) % WEIGHT_CYCLE + 1)
    limit = F.col("source_size") * MAX_EPOCHS
    order = Window.orderBy("_full_at", F.asc_nulls_last("_source"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        ranked.withColumn("_full_at", limit / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_capped", F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_level", (F.col("_total") - F.col("_capped")) / F.sum("_weight").over(rest))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"])
    )
    target = F.least(limit.cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), limit.cast("double")))
    return levels.select("_source", "source_size", target.alias("target"))


def mix_plan(keys: DataFrame, share: float = 1.0) -> DataFrame:
    """For each source: its budget, whole epochs, and the last key drawn after them.

    ``keys`` has ``_source``, ``_size`` and ``_key`` for every document.
    """
    spark = keys.sparkSession
    binned = keys.withColumn("_bin", F.floor(F.col("_key") * BINS))
    bins = materialize(binned.groupBy("_source", "_bin").agg(F.sum("_size").alias("_words")), "mix-bins")
    targets = source_targets(bins.groupBy("_source").agg(F.sum("_words").alias("source_size")), share)
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MAX_EPOCHS))).otherwise(0)
    plan = materialize(
        targets.withColumn("_epochs", epochs.cast("int")).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "mix-targets"
    )
    up_to = Window.partitionBy("_source").orderBy("_bin")
    same = lambda a, b: a["_source"].eqNullSafe(b["_source"])
    summed = bins.withColumn("_before", F.sum("_words").over(up_to) - F.col("_words"))
    last = (
        summed.join(plan, same(summed, plan))
        .filter((F.col("_rest") > 0) & (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words")))
        .select(summed["_source"], "_bin", (F.col("_rest") - F.col("_before")).alias("_left"))
    )
    last = materialize(last, "mix-borders")
    inside = binned.join(last, same(binned, last) & (binned["_bin"] == last["_bin"])).select(binned["_source"], "_key", "_size", "_left")
    running = F.sum("_size").over(Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = inside.withColumn("_running", running).filter(F.col("_running") - F.col("_size") / 2 <= F.col("_left"))
    cuts = drawn.groupBy("_source").agg(F.max("_key").alias("_last"))
    with_bin = plan.join(last, same(plan, last), "left").select(plan["*"], (F.col("_bin") / F.lit(float(BINS))).alias("_edge"))
    full = with_bin.join(cuts, same(with_bin, cuts), "left").select(
        with_bin["*"], F.greatest("_edge", "_last").alias("_cut"), F.coalesce("_last", F.lit(-1.0)).alias("_last")
    )
    # Without a border bin the rest is the whole source (rounding) or nothing.
    cut = F.coalesce("_cut", F.when(F.col("_rest") > 0, F.lit(2.0)).otherwise(F.lit(-1.0)))
    return materialize(full.select("_source", "source_size", "target", "_epochs", "_last", cut.alias("_cut")), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each row of ``rows`` how many ``_copies`` of it the mix takes, and its source's figures."""
    own = plan.withColumnRenamed("_source", "_planned")
    drawn = (F.col("_key") < F.col("_cut")) | (F.col("_key") == F.col("_last"))
    return rows.join(own, F.col("_source").eqNullSafe(F.col("_planned"))).withColumn("_copies", F.col("_epochs") + drawn.cast("int"))


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` packed, with ``_weight``: 2 for good documents, 0.5 for bad ones, 1 where no label says."""
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_quality"))
    weight = F.when(F.col("_quality") == 1, 2.0).when(F.col("_quality") == 0, 0.5).otherwise(1.0)
    return docs.join(marks, docs["doc_id"] == marks["_id"], "left").withColumn("_weight", weight).drop("_id", "_quality")


def mix_documents(docs: DataFrame, labels: DataFrame, share: float = 1.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Null texts and texts without words have size 0 and come with every whole
    epoch; a null source is a source of its own. Rows with the same id share a
    key and are drawn together. An empty table gives an empty mix.
    """
    columns = {"_doc": docs["doc_id"], "_source": docs["source"], "_size": word_count(docs["text"])}
    rows = packed(docs, **columns)
    weighted = lambda df: quality_weights(df.withColumnRenamed("_doc", "doc_id"), labels).withColumn("_key", draw_key(F.col("doc_id"), F.col("_weight")))
    keys = materialize(weighted(rows.drop("_row")).select("doc_id", "_source", "_size", "_key"), "mix-keys")
    plan = mix_plan(keys, share)
    taken = with_copies(weighted(rows), plan).filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return unpacked(taken, docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("_source"), word_count(F.col("text")).alias("_size")
    )
    weighted = quality_weights(docs, read_table(spark, data_dir, "labels"))
    keys = materialize(weighted.withColumn("_key", draw_key(F.col("doc_id"), F.col("_weight"))), "mix-keys")
    return with_copies(keys, mix_plan(keys)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_copies")).alias("taken")
    )
