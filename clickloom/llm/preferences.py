"""Format preference pairs for training on chosen and rejected answers.

A pair has two conversations. The turns that both share from the start are
rendered once as the prompt; what follows becomes the chosen and the rejected
completion, each a list of segments with a mask that says which ones are learned
from (the assistant's turns).

Only built-in functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ["chosen", "rejected"]


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair: ``pair_id``, ``prompt``, ``n_shared``, and for each side its completion and mask.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. Turns are ordered by number, null first, then by role
    and text; a null role reads as ``user`` and a null text as empty. Repeated
    rows stay repeated turns. A pair of equal conversations has empty
    completions; a side without turns gives an empty completion and prompt.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = lambda side: F.array_sort(F.collect_list(F.when(F.col("side") == side, turn)))
    bare = lambda side: F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.groupBy("pair_id").agg(*[ordered(s).alias(s) for s in SIDES]).select("pair_id", *[bare(s).alias(s) for s in SIDES])
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b))
    shared = F.coalesce(F.nullif(F.array_position(differs, True), F.lit(0)) - 1, F.size(differs).cast("long")).cast("int")
    cut = pairs.withColumn("n_shared", shared)
    rest = lambda side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
    text = lambda turns: F.array_join(F.transform(turns, _rendered), "")
    return cut.select(
        "pair_id", text(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"), "n_shared",
        *[c for s in SIDES for c in (F.transform(rest(s), _rendered).alias(s), F.transform(rest(s), lambda t: t["role"] == "assistant").alias(f"{s}_mask"))],
    )
