"""What shoppers do in a session: steps from page to page, and searches that lead on."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickloom.functions.times import parse_action_time


def _timed(actions: DataFrame) -> DataFrame:
    return actions.withColumn("_ts", parse_action_time(F.col("action_time"))).filter(F.col("_ts").isNotNull())


def page_steps(actions: DataFrame) -> DataFrame:
    """How often each page leads directly to each other: ``from_page``, ``to_page``, ``steps`` and ``rate``.

    Rows equal in session, time and page are one view. Views are ordered by time, then page.
    ``rate`` is the share of all views of ``from_page``, those that end a session included.
    """
    views = _timed(actions).select("session_id", "_ts", "page_id").distinct()
    following = F.lead("page_id").over(Window.partitionBy("session_id").orderBy("_ts", "page_id"))
    steps = views.select(F.col("page_id").alias("from_page"), following.alias("to_page")).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("steps"))
    return steps.withColumn("rate", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page"))).filter("to_page is not null")


@F.arrow_udf(StringType())
def _compatible(texts: pa.Array) -> pa.Array:
    return pa.array([normalize("NFKC", t) if t is not None else None for t in texts.to_pylist()], pa.string())


def search_term(keyword: Column) -> Column:
    """A keyword in Unicode form NFKC and lower case, its runs of white space as single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(_compatible(keyword)), r"(?U)\s+", " "))


def search_terms(actions: DataFrame) -> DataFrame:
    """Searches per term, and how many of the searching sessions go on to click or pay.

    Columns: ``term``, ``searches``, ``sessions``, ``click_sessions`` and ``pay_sessions``. A
    session goes on if its last click (payment) isn't before its first search for the term.

    Rows are reduced to one for each keyword of a session before keywords are normalised,
    the only step that needs Python.
    """
    clicks, pays = F.col("click_category_id") != -1, F.col("pay_category_ids") != ""
    words = _timed(actions).groupBy("session_id", "search_keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.min("_ts").alias("first"),
        F.max(F.when(clicks, F.col("_ts"))).alias("click"), F.max(F.when(pays, F.col("_ts"))).alias("pay"),
    )
    session = Window.partitionBy("session_id")
    searched = words.select("session_id", "search_keyword", "searches", "first", F.max("click").over(session).alias("click"), F.max("pay").over(session).alias("pay"))
    terms = searched.filter("search_keyword is not null").withColumn("term", search_term(F.col("search_keyword"))).filter("term <> ''")
    each = terms.groupBy("session_id", "term").agg(F.sum("searches").alias("searches"), F.min("first").alias("first"), F.max("click").alias("click"), F.max("pay").alias("pay"))
    return each.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("click") >= F.col("first")).alias("click_sessions"), F.count_if(F.col("pay") >= F.col("first")).alias("pay_sessions"),
    )
