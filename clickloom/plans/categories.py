"""Category jobs: mentions, counts, candidates, ranking and the top-10 report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import categories as C
from clickloom.plans import inputs


def category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category mention with its kind and winning-source flag."""
    return C.category_mentions(inputs.actions(spark, data_dir))


def category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate categories: those named by some action's winning source."""
    return C.category_ids(inputs.actions(spark, data_dir))


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category."""
    return C.category_clicks(inputs.actions(spark, data_dir))


def category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-list mentions per category."""
    return C.category_orders(inputs.actions(spark, data_dir))


def category_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-list mentions per category."""
    return C.category_pays(inputs.actions(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and pay counts of every candidate category."""
    return C.category_stats(inputs.actions(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates ranked by clicks, orders, pays, then id."""
    return C.category_ranking(C.category_stats(inputs.actions(spark, data_dir)))


def category_top10_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` (default ten) candidates of the ranking."""
    return C.top_categories(C.category_stats(inputs.actions(spark, data_dir)), n)


def category_top_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each of the top ten categories, the ``n`` sessions that clicked in it most."""
    actions = inputs.actions(spark, data_dir)
    return C.category_top_sessions(actions, C.top_categories(C.category_stats(actions)), n)
