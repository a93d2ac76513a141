"""Category popularity: mentions, per-kind counts, candidates and ranking.

All counts come from one pass over the action table: each row is turned
into its category mentions (``category_mentions``), which one grouped
aggregate then reduces. Partial aggregation runs before the shuffle, so a
hot category costs one row per map task, not one per mention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import materialize

# A list token is an integer once spaces around it are dropped.
_ID_TOKEN_RE = r"^ *(-?[0-9]+) *\z"

def _non_empty(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > 0)


def list_id(token: Column) -> Column:
    """A list token as an id: an integer once spaces around it are
    dropped, within bigint range; otherwise null."""
    return F.regexp_extract(token, _ID_TOKEN_RE, 1).try_cast("bigint")


def _ids_from_texts(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per integer token of the comma lists in column ``text``."""
    tokens = df.select(*keep, F.explode(F.split(F.col(text), ",", -1)).alias("_token"))
    ids = tokens.select(*keep, list_id(F.col("_token")).alias("category_id"))
    return ids.filter(F.col("category_id").isNotNull())


def category_mentions(actions: DataFrame) -> DataFrame:
    """One row per category mention: ``category_id``, ``kind``, ``listed``.

    A click mention when ``click_category_id`` is neither null nor -1; one
    order (pay) mention per integer token of a non-empty order (pay) list.
    A row's winning source is its click, else its non-empty order list,
    else its pay list; ``listed`` marks mentions from the winning source.

    Each row is unfolded into its (up to three) sources with one generator
    and each source into its ids with a second; both run in generated code.
    """
    click = F.col("click_category_id")
    has_click = click.isNotNull() & (click != F.lit(-1))
    order_text = F.col("order_category_ids")
    pay_text = F.col("pay_category_ids")
    has_order = _non_empty(order_text)
    has_pay = _non_empty(pay_text)

    def source(kind: str, present: Column, text: Column, listed: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.when(present, text).alias("_ids"),
            listed.alias("listed"),
        )

    sources = F.array(
        source("click", has_click, click.cast("string"), F.lit(True)),
        source("order", has_order, order_text, ~has_click),
        source("pay", has_pay, pay_text, ~has_click & ~has_order),
    )
    present = actions.select(F.inline(sources)).filter(F.col("_ids").isNotNull())
    return _ids_from_texts(present, "_ids", ["kind", "listed"]).select("category_id", "kind", "listed")


def category_stats(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts of every candidate category.

    Candidates are categories mentioned by some row's winning source; their
    counts include mentions from losing sources too, 0 where none. This is
    the three-way left join of the per-kind counts onto the candidate list,
    computed as one aggregate.
    """
    kind = F.col("kind")
    return (
        category_mentions(actions)
        .groupBy("category_id")
        .agg(
            F.count_if(kind == "click").alias("clicks"),
            F.count_if(kind == "order").alias("orders"),
            F.count_if(kind == "pay").alias("pays"),
            F.bool_or("listed").alias("_candidate"),
        )
        .filter("_candidate")
        .drop("_candidate")
    )


def category_ids(actions: DataFrame) -> DataFrame:
    """Distinct categories named by some action's winning source."""
    return category_mentions(actions).filter("listed").select("category_id").distinct()


def category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per category; categories never clicked are absent."""
    click = F.col("click_category_id")
    return (
        actions.filter(click.isNotNull() & (click != F.lit(-1)))
        .groupBy(click.alias("category_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def category_orders(actions: DataFrame) -> DataFrame:
    """Order-list mentions per category."""
    return _list_counts(actions, "order_category_ids", "orders")


def category_pays(actions: DataFrame) -> DataFrame:
    """Pay-list mentions per category."""
    return _list_counts(actions, "pay_category_ids", "pays")


def _list_counts(actions: DataFrame, column: str, name: str) -> DataFrame:
    lists = actions.filter(_non_empty(F.col(column)))
    return (
        _ids_from_texts(lists, column, [])
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def _rank_order() -> list[Column]:
    return [
        F.col("clicks").desc(),
        F.col("orders").desc(),
        F.col("pays").desc(),
        F.col("category_id").asc(),
    ]


def category_ranking(stats: DataFrame) -> DataFrame:
    """All candidates ranked 1, 2, 3... by clicks, orders, pays (descending),
    ties broken by ascending ``category_id``.

    Categories are split into ranges of the ranking order and written out;
    rows are numbered within their range, after the rows of all ranges before
    it. No task sorts more than one range, and only the ranges' row counts are
    added up in one place.
    """
    ranges = stats.repartitionByRange(*_rank_order()).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "category_ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*_rank_order()))
    numbered = ranges.withColumn("_place", within).join(offsets, "_range")
    return numbered.select(
        (F.col("_before") + F.col("_place")).cast("int").alias("rank"), "category_id", "clicks", "orders", "pays"
    )


def top_categories(stats: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``category_ranking``, with their rank.

    Planned as a top-k (``TakeOrderedAndProject``-style limit) so each task
    keeps only ``n`` rows before the final merge.
    """
    top = stats.orderBy(*_rank_order()).limit(n)
    w = Window.orderBy(*_rank_order())
    return top.select(
        F.row_number().over(w).alias("rank"), "category_id", "clicks", "orders", "pays"
    )


def category_top_sessions(actions: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sessions that clicked most in each category of ``top`` (see ``top_categories``).

    Columns: ``category_rank``, ``category_id``, ``session_rank``, ``session_id``,
    ``clicks``; ties go to the smaller session id. The few top categories filter the
    clicks before these are counted, and each task sends on at most ``n`` sessions
    of a category, so a dominant one is never gathered whole.
    """
    wanted = top.select(F.col("rank").alias("category_rank"), "category_id")
    clicks = actions.select(F.col("click_category_id").alias("category_id"), "session_id").filter(F.col("category_id") != -1)
    counts = clicks.join(F.broadcast(wanted), "category_id").groupBy("category_rank", "category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("category_rank", "category_id").orderBy(F.desc("clicks"), "session_id")
    ranked = counts.withColumn("session_rank", F.row_number().over(order)).filter(F.col("session_rank") <= n)
    return ranked.select("category_rank", "category_id", "session_rank", "session_id", "clicks")
