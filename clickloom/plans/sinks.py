"""Jobs that write tables and archives: commerce tables, raw daily log
tables, one-day reruns, sequence-file archives and topic records."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.lines import topic_of, valid_log_line
from clickloom.plans import inputs
from clickloom.schemas import RAW_LOG_SCHEMA
from clickloom.session import work_dir
from clickloom.sources import archive, tables
from clickloom.sources.topics import topic_records
from clickloom.streaming.ingest import dedupe_feed

COMMERCE_TABLES = {
    "user_visit_action": inputs.actions,
    "user_info": inputs.users,
    "product_info": inputs.products,
}


def ensure_database(spark: SparkSession, name: str | None, prefix: str) -> str:
    """The database to write into; created under the shared work folder if missing.

    Without a name, a fresh database ``<prefix>_<id>`` is made for this run,
    so the returned read-back stays valid whatever later runs write.
    """
    if name is None:
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir(spark, name)}'")
    return name


def commerce_tables_replace(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the managed action, user and product tables with the inputs.

    Returns ``table_name`` and ``rows`` read back from each table.
    """
    database = ensure_database(spark, database, "commerce")
    counts = []
    for name, read in COMMERCE_TABLES.items():
        table = f"{database}.{name}"
        tables.replace_table(read(spark, data_dir), table)
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, counts)


RAW_TABLES = {"start": "ods_start_log", "event": "ods_event_log"}


def _read_raw_tables(spark: SparkSession, database: str) -> DataFrame:
    parts = [
        spark.table(f"{database}.{table}").select(F.lit(kind).alias("kind"), "dt", "line")
        for kind, table in RAW_TABLES.items()
    ]
    return parts[0].unionByName(parts[1])


def load_raw_logs(spark: SparkSession, data_dir: str, database: str | None) -> str:
    """Daily load of both raw log tables: first day overwrites, later days append.

    Returns the database written.
    """
    database = ensure_database(spark, database, "ods")
    tables.load_daily(inputs.start_lines(spark, data_dir), f"{database}.{RAW_TABLES['start']}")
    tables.load_daily(inputs.event_lines(spark, data_dir), f"{database}.{RAW_TABLES['event']}")
    return database


def raw_log_daily_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the raw start and event lines by day; return both tables read back."""
    database = load_raw_logs(spark, data_dir, database)
    return _read_raw_tables(spark, database)


def rerun_day(spark: SparkSession, data_dir: str, database: str, day: str) -> None:
    """Reload day ``day`` into both raw tables, replacing only that partition."""
    sources = {"start": inputs.start_lines, "event": inputs.event_lines}
    for kind, read in sources.items():
        lines = read(spark, data_dir)
        tables.replace_log_day(
            lines.filter(F.col("dt") == F.lit(day)), f"{database}.{RAW_TABLES[kind]}", day
        )


def raw_log_day_rerun(
    spark: SparkSession, data_dir: str, database: str | None = None, day: str | None = None
) -> DataFrame:
    """Daily load, then reload one day twice (default: the latest day).

    The result equals the plain daily load: the rerun day is replaced, not
    doubled, and other days are untouched.
    """
    database = load_raw_logs(spark, data_dir, database)
    if day is None:
        day = inputs.start_lines(spark, data_dir).agg(F.max("dt")).first()[0]
    rerun_day(spark, data_dir, database, day)
    rerun_day(spark, data_dir, database, day)
    return _read_raw_tables(spark, database)


def log_archive_sequence(
    spark: SparkSession, data_dir: str, codec: str = archive.DEFAULT_CODEC
) -> DataFrame:
    """Archive both raw log tables as sequence files per kind and day; read back.

    The inputs are first staged partitioned by day (one pass), so each
    day's archive job reads only its own partition.
    """
    root = work_dir(spark, "log_archive")
    folders = []
    for kind, table in {"start": "start_log_lines", "event": "event_log_lines"}.items():
        staged = f"{root}/_staged_{kind}"
        lines = tables.scan_raw_logs(spark, inputs.table_path(data_dir, table))
        lines.write.partitionBy("dt").parquet(staged)
        by_day = spark.read.schema(RAW_LOG_SCHEMA).parquet(staged)
        folders += archive.archive_log_days(by_day, root, kind, codec)
    return archive.read_archive(spark, folders)


def kept_feed_records(feed: DataFrame) -> DataFrame:
    """Distinct feed records that pass the collector check, with their topic."""
    value = F.col("value")
    kept = dedupe_feed(feed.filter(valid_log_line(value)))
    return kept.select(value.alias("line"), topic_of(value).alias("topic"))


def topics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless records the collector sends: ``topic`` and ``value``.

    ``clickloom.sources.topics.publish_topics`` sends the same records to a
    broker.
    """
    return topic_records(kept_feed_records(inputs.feed(spark, data_dir)))
