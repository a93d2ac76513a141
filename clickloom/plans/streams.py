"""Streaming jobs over the collector feed, run to completion on what is there.

Each job starts a streaming query with the ``availableNow`` trigger over the
feed files, waits for it to drain them, and returns its sink read back. The
same query run with a processing-time trigger is the always-on form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import inputs
from clickloom.session import work_dir
from clickloom.sources.topics import topic_lines
from clickloom.streaming import ingest as I


def run_landing(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Drain the feed at ``feed_path`` into landed text files under ``out``."""
    feed = I.read_feed_stream(spark, feed_path, max_files_per_trigger)
    query = I.land_logs(I.ingest_stream(feed), out, checkpoint, available_now=True)
    query.awaitTermination()


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the cleaned, routed feed by topic and arrival day; read the files back."""
    root = work_dir(spark, "topic_landing")
    run_landing(spark, inputs.feed_stream_path(data_dir), f"{root}/landed", f"{root}/checkpoint")
    return I.read_landed(spark, f"{root}/landed")


def _drain_to_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, name)
    query = I.append_table_stream(rows, f"{root}/table", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{root}/table").select(*rows.columns)


def log_collector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and route the feed in flight; the kept records with their topic.

    Kept lines are delivered into one folder per topic (``topic=...``).
    """
    feed = I.read_feed_stream(spark, inputs.feed_stream_path(data_dir))
    routed = I.ingest_stream(feed).select("feed_partition", "record_offset", "line", "topic")
    root = work_dir(spark, "log_collector_ingest")
    query = (
        routed.writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(routed.schema).parquet(f"{root}/table").select(*routed.columns)


def stream_event_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened events of the streamed feed, appended to a table by day."""
    feed = I.read_feed_stream(spark, inputs.feed_stream_path(data_dir))
    return _drain_to_table(spark, I.stream_events(I.ingest_stream(feed)), "stream_events")


def stream_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start-log rows of the streamed feed, appended to a table by day."""
    feed = I.read_feed_stream(spark, inputs.feed_stream_path(data_dir))
    return _drain_to_table(spark, I.stream_start_rows(I.ingest_stream(feed)), "stream_start")


def run_launch_monitor(spark: SparkSession, feed_path: str, out: str, checkpoint: str) -> None:
    """Count the launches of the feed at ``feed_path`` into the table ``out``, going on from ``checkpoint``."""
    counts = I.launches_by_hour(I.ingest_stream(I.read_feed_stream(spark, feed_path)))
    I.keep_launch_counts(counts, out, checkpoint, available_now=True).awaitTermination()


def stream_launch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches and failed launches per hour of arrival, counted as the feed is delivered."""
    root = work_dir(spark, "launch_monitor")
    run_launch_monitor(spark, inputs.feed_stream_path(data_dir), f"{root}/counts", f"{root}/checkpoint")
    return I.read_launch_counts(spark, f"{root}/counts")


def drain_topics(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the lines of both topics to the table ``out``, going on from ``checkpoint``; the table read back."""
    lines = topic_lines(feed)
    writer = lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(lines.schema).parquet(out)
