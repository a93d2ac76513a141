"""Broker record encoding (the broker itself is not contacted)."""

import datetime as dt

from pyspark.sql import functions as F

from clickloom.plans.streams import drain_topics
from clickloom.session import work_dir
from clickloom.sources.topics import feed_records, topic_records

RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_broker_time_is_utc_in_any_session_zone(spark):
    # Made-up broker record, in the connector's columns.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        records = spark.sql(
            "SELECT CAST(NULL AS BINARY) AS key, CAST('{}' AS BINARY) AS value, 'topic_start' AS topic, 3 AS partition, "
            "7L AS offset, timestamp_micros(1762065000123456) AS timestamp, 0 AS timestampType"
        )
        row = feed_records(records).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (3, 7, dt.datetime(2025, 11, 2, 6, 30, 0, 123456), "{}", "topic_start")


def test_records_are_keyless_and_topic_can_be_fixed(spark):
    # Made-up routed lines.
    routed = spark.createDataFrame(
        [("{}", "topic_start"), ("1|{}", "topic_event")], "line string, topic string"
    )
    per_row = sorted(tuple(r) for r in topic_records(routed).collect())
    assert per_row == [("topic_event", "1|{}"), ("topic_start", "{}")]
    assert topic_records(routed).columns == ["topic", "value"]
    fixed = {r.topic for r in topic_records(routed, topic="audit").collect()}
    assert fixed == {"audit"}


def test_topics_are_read_once_across_restarts_and_session_zones(spark):
    # Made-up broker records: both topics number their own, one record is delivered again, one text is empty.
    made = spark.sql(
        "SELECT CAST(NULL AS BINARY) AS key, CAST(IF(id = 3, '', concat('line ', id)) AS BINARY) AS value, "
        "IF(id % 2 = 0, 'topic_start', 'topic_event') AS topic, 0 AS partition, id DIV 2 AS offset, "
        "timestamp_micros(1743296400000000 + id * 1800000000) AS timestamp, 0 AS timestampType FROM range(10)"
    )
    root = work_dir(spark, "test_topics")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for k, tz in enumerate(["UTC", "Europe/Berlin", "America/New_York"]):
            spark.conf.set("spark.sql.session.timeZone", tz)
            made.filter((F.col("offset") % 3 == k) | (F.col("offset") == 4)).write.parquet(f"{root}/source/a={k}")
            stream = spark.readStream.schema(RECORD).parquet(f"{root}/source/a=*")
            got = drain_topics(spark, feed_records(stream), f"{root}/out", f"{root}/ckpt").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = dt.datetime(2025, 3, 30, 1)
    want = [(("topic_start", "topic_event")[i % 2], 0, i // 2, start + dt.timedelta(minutes=30 * i), "" if i == 3 else f"line {i}") for i in range(10)]
    assert sorted(map(tuple, got)) == sorted(want)
