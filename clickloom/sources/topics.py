"""Message-topic source and sink for the two app-log topics.

Records are keyless UTF-8 strings on ``topic_start`` and ``topic_event``.
The broker connector (``spark-sql-kafka``) must be on the classpath; the
record encoding itself is plain DataFrame work and is built separately by
``topic_records`` so it can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.schemas import EVENT_TOPIC, START_TOPIC
from clickloom.streaming.deliveries import first_deliveries


def feed_records(records: DataFrame) -> DataFrame:
    """Broker records in the collector feed's shape.

    Columns: ``feed_partition``, ``record_offset``, ``broker_time`` (the
    broker's timestamp as zone-less UTC, whatever the session's time zone),
    ``value`` (the line as text) and ``topic``.
    """
    seconds = F.col("timestamp").cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return records.select(
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("record_offset"),
        (epoch + F.make_dt_interval(secs=seconds)).alias("broker_time"),
        F.col("value").cast("string").alias("value"),
        "topic",
    )


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: tuple[str, ...] = (START_TOPIC, EVENT_TOPIC),
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream both log topics in the collector feed's shape (see ``feed_records``).

    Offsets are tracked in the streaming query's checkpoint, so a restarted
    query resumes where the last committed batch ended.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return feed_records(records)


def topic_lines(feed: DataFrame) -> DataFrame:
    """Every record of the topics once, as a line of text with its arrival time.

    ``feed`` comes from ``read_topics`` or ``feed_records``. Nothing is cleaned or
    dropped; repeated deliveries count once, however late they come. Columns: ``topic``,
    ``feed_partition``, ``record_offset``, ``arrival_time`` (UTC, without zone), ``line``.
    """
    once = first_deliveries(feed, ["topic", "feed_partition"])
    return once.select("topic", "feed_partition", "record_offset", F.col("broker_time").alias("arrival_time"), F.col("value").alias("line"))


def topic_records(routed: DataFrame, topic: str | None = None, line: str = "line") -> DataFrame:
    """Broker records ``(topic, value)`` for routed lines; no key.

    ``topic`` overrides the per-row topic when given.
    """
    target = F.col("topic") if topic is None else F.lit(topic)
    return routed.select(target.alias("topic"), F.col(line).cast("string").alias("value"))


def publish_topics(routed: DataFrame, servers: str, topic: str | None = None, line: str = "line") -> None:
    """Send routed lines to their topics (batch write)."""
    (
        topic_records(routed, topic, line)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )
