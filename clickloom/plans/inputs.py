"""Bound reads of the input tables kept as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import tables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_actions(spark, table_path(data_dir, "visit_actions"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_users(spark, table_path(data_dir, "user_profiles"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_products(spark, table_path(data_dir, "product_catalog"))


def start_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw start lines."""
    return tables.scan_raw_logs(spark, table_path(data_dir, "start_log_lines"))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines."""
    return tables.scan_raw_logs(spark, table_path(data_dir, "event_log_lines"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_feed(spark, table_path(data_dir, "log_feed"))


def feed_stream_path(data_dir: str) -> str:
    """Glob naming the feed file, as a streaming file source needs a folder or glob."""
    return f"{data_dir.rstrip('/')}/log_feed.parque[t]"
