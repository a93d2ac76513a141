"""In-flight log collection: deduplicate, clean, route and land.

The same functions work on a streaming DataFrame (``readStream``) and on a
static one, so a batch backfill and the live stream give equal results.

Redelivered records carry the same ``(feed_partition, record_offset)`` and
identical rows. ``dedupe_feed`` drops them by that key alone, with no watermark:
feed partitions deliver at their own pace, so a record hours behind the newest
one may still be new. The state is a few bytes for each 65,536 records of a feed
without gaps (see ``clickloom.streaming.deliveries``).

Sinks are file sinks with a checkpoint: the offset log and the sink's commit
log make each micro-batch land exactly once across stops and restarts, and
readers only see committed files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.lines import topic_of, valid_log_line
from clickloom.functions.times import local_day, local_hour
from clickloom.operators.logs import flatten_event_logs, start_log_table
from clickloom.schemas import EVENT_TOPIC, FEED_SCHEMA, START_TOPIC
from clickloom.streaming.deliveries import first_deliveries

ARRIVAL_ZONE = "Asia/Shanghai"
FEED_KEY = ["feed_partition", "record_offset"]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the collector's Parquet feed files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Landed files end each line with a bare line feed, and readers split on it
# alone, so a carriage return at the end of a raw line survives the round trip.
LINE_SEP = "\n"


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Keep one row per ``(feed_partition, record_offset)``, however late it arrives.

    Records read from broker topics are numbered within their topic, so a ``topic``
    column is part of the key.
    """
    return first_deliveries(feed, [c for c in ("topic", "feed_partition") if c in feed.columns])


def ingest_stream(feed: DataFrame) -> DataFrame:
    """Clean and route delivered records.

    Keeps the records passing the collector's line check and tags each with
    its topic: ``feed_partition``, ``record_offset``, ``broker_time``,
    ``line`` (the value unchanged) and ``topic``. Rejected lines are emptied
    before the exchange that finds copies; only their offsets go through it.
    """
    value = F.col("value")
    kept = dedupe_feed(feed.withColumn("value", F.when(valid_log_line(value), value))).filter(value.isNotNull())
    return kept.select(
        *FEED_KEY, "broker_time", value.alias("line"), topic_of(value).alias("topic")
    )


def route_feed(feed: DataFrame) -> DataFrame:
    """Every distinct record with its topic; nothing is dropped.

    The topic is found first, so that lines don't travel with the keys.
    """
    return dedupe_feed(feed.select(*FEED_KEY, topic_of(F.col("value")).alias("topic")))


def landing_rows(routed: DataFrame, tz: str = ARRIVAL_ZONE) -> DataFrame:
    """``value``, ``topic`` and arrival day ``dt`` (broker time read as UTC, in ``tz``)."""
    return routed.select(
        F.col("line").alias("value"), "topic", local_day(F.col("broker_time"), tz).alias("dt")
    )


def _start(writer, trigger: str | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


#: Size at which a landed file is closed, and most text a task holds for its open files.
FILE_BYTES, OPEN_BYTES = 1 << 20, 64 << 20


def whole_files(rows: DataFrame, file_bytes: int) -> DataFrame:
    """Lines of each task joined to the text of whole files, about ``file_bytes`` long.

    ``rows`` has ``value``, ``topic`` and ``dt``. A text grows until the next line
    would take it past ``file_bytes``; a longer line has a text of its own.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[tuple[str, str], list[str]] = {}
        sizes: dict[tuple[str, str], int] = {}

        def closed(*folders: tuple[str, str]) -> pa.RecordBatch:
            done = [(LINE_SEP.join(texts.pop(f)), *f) for f in folders]
            for f in folders:
                del sizes[f]
            return pa.record_batch([pa.array(c, pa.string()) for c in zip(*done)], ["value", "topic", "dt"])

        for batch in batches:
            for line, *folder in zip(*(batch[c].to_pylist() for c in ("value", "topic", "dt"))):
                at, size = tuple(folder), len(line.encode()) + len(LINE_SEP)
                if at in texts and sizes[at] + size > file_bytes:
                    yield closed(at)
                texts.setdefault(at, []).append(line)
                sizes[at] = sizes.get(at, 0) + size
                if sum(sizes.values()) > OPEN_BYTES:
                    yield closed(*texts)
        if texts:
            yield closed(*texts)

    return rows.select("value", "topic", "dt").mapInArrow(gather, "value string, topic string, dt string")


def land_logs(
    routed: DataFrame,
    path: str,
    checkpoint: str,
    tz: str = ARRIVAL_ZONE,
    trigger: str = "30 seconds",
    file_bytes: int = FILE_BYTES,
    available_now: bool = False,
) -> StreamingQuery:
    """Land routed lines as text under ``path/topic=<topic>/dt=<day>``.

    A micro-batch runs (and progress is saved) every ``trigger``. Each batch
    starts new files, so none stays open for longer, and a file is closed at
    ``file_bytes``, whatever the length of its lines. ``available_now`` drains
    what is there and stops, for scheduled runs.
    """
    writer = (
        whole_files(landing_rows(routed, tz), file_bytes)
        .writeStream.format("text")
        .outputMode("append")
        .partitionBy("topic", "dt")
        .option("lineSep", LINE_SEP)
        .option("maxRecordsPerFile", "1")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, available_now)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines read back (committed files only): ``topic``, ``dt``, ``line``."""
    landed = spark.read.schema(LANDED_SCHEMA).option("lineSep", LINE_SEP).text(path)
    return landed.select("topic", "dt", F.col("value").alias("line"))


def stream_events(routed: DataFrame, tz: str = ARRIVAL_ZONE) -> DataFrame:
    """Flattened events of the kept ``topic_event`` lines, one row per event."""
    events = routed.filter(F.col("topic") == F.lit(EVENT_TOPIC)).withColumn(
        "dt", local_day(F.col("broker_time"), tz)
    )
    flat = flatten_event_logs(events.select(*FEED_KEY, "dt", "line"))
    return flat.select(*FEED_KEY, "dt", "mid", "uid", "server_time", "event_name", "event_json")


def stream_start_rows(routed: DataFrame, tz: str = ARRIVAL_ZONE) -> DataFrame:
    """Typed start-log rows of the kept ``topic_start`` lines."""
    starts = routed.filter(F.col("topic") == F.lit(START_TOPIC)).withColumn(
        "dt", local_day(F.col("broker_time"), tz)
    )
    return start_log_table(starts.select(*FEED_KEY, "dt", "line"))


def append_table_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append streaming rows to a Parquet table partitioned by ``dt``."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("dt")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, available_now)


def launches_by_hour(routed: DataFrame, tz: str = ARRIVAL_ZONE) -> DataFrame:
    """App launches per hour of arrival in ``tz``: ``hour``, ``launches`` and ``failures``.

    A launch is a kept ``topic_start`` line that parses as one JSON object; it failed
    when its action is ``2``. On a stream the counts are kept up to date by hour.
    """
    starts = routed.filter(F.col("topic") == F.lit(START_TOPIC)).withColumn("hour", local_hour(F.col("broker_time"), tz))
    launches = start_log_table(starts.select("hour", "line"))
    return launches.groupBy("hour").agg(
        F.count(F.lit(1)).alias("launches"), F.count_if(F.col("action") == F.lit("2")).alias("failures")
    )


def keep_launch_counts(
    counts: DataFrame, path: str, checkpoint: str, trigger: str = "30 seconds", available_now: bool = False
) -> StreamingQuery:
    """Append the counts of every changed hour to the Parquet table at ``path``.

    Counts only grow, so an hour's largest ones are its latest. A batch that is run
    again after a failure writes the same counts again, which changes nothing.
    The changed hours are sent to one file; they are still counted in a task for each
    partition of the state, as one task for all would hold the memory of all.
    """
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: changed.repartition(1).write.mode("append").parquet(path))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, available_now)


def read_launch_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest counts of every hour written by ``keep_launch_counts``."""
    kept = spark.read.schema("hour string, launches bigint, failures bigint").parquet(path)
    return kept.groupBy("hour").agg(F.max("launches").alias("launches"), F.max("failures").alias("failures"))
