"""Streaming jobs equal their batch form, and restarts add no duplicates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickloom.plans import inputs
from clickloom.plans.sinks import kept_feed_records
from clickloom.plans.streams import run_launch_monitor
from clickloom.schemas import FEED_SCHEMA
from clickloom.session import work_dir
from clickloom.streaming import ingest as I
from clickloom.streaming.deliveries import first_deliveries


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch(spark, odd_dir):
    feed = I.read_feed_stream(spark, inputs.feed_stream_path(odd_dir))
    root = work_dir(spark, "test_stream")
    query = I.land_logs(I.ingest_stream(feed), f"{root}/out", f"{root}/ckpt", available_now=True)
    query.awaitTermination()
    landed = I.read_landed(spark, f"{root}/out")
    batch = I.landing_rows(I.ingest_stream(inputs.feed(spark, odd_dir))).select(
        "topic", "dt", F.col("value").alias("line")
    )
    assert _same(landed, batch)
    assert _same(landed.select("topic", "line"), kept_feed_records(inputs.feed(spark, odd_dir)).select("topic", "line"))


def test_restart_with_redelivery(spark, odd_dir):
    feed = inputs.feed(spark, odd_dir)
    root = work_dir(spark, "test_restart")
    source, out, ckpt = f"{root}/source", f"{root}/out", f"{root}/ckpt"
    early = feed.filter(F.col("broker_time") < F.lit("2025-06-08").cast("timestamp_ntz"))
    early.write.parquet(f"{source}/a=1")

    def run():
        stream = I.read_feed_stream(spark, f"{source}/a=*")
        I.land_logs(I.ingest_stream(stream), out, ckpt, available_now=True).awaitTermination()

    run()
    first = I.read_landed(spark, out).count()
    # Second arrival: the rest of the feed plus a redelivery of the first part.
    feed.exceptAll(early).unionByName(early).write.parquet(f"{source}/a=2")
    run()
    run()
    landed = I.read_landed(spark, out)
    batch = I.landing_rows(I.ingest_stream(feed)).select("topic", "dt", F.col("value").alias("line"))
    assert first > 0
    assert _same(landed, batch)


def test_streamed_events_counted_once_across_restarts(spark, odd_dir):
    feed = inputs.feed(spark, odd_dir)
    root = work_dir(spark, "test_stream_events")
    source, out, ckpt = f"{root}/source", f"{root}/out", f"{root}/ckpt"
    early = feed.filter(F.col("broker_time") < F.lit("2025-06-07").cast("timestamp_ntz"))
    early.write.parquet(f"{source}/a=1")

    def run():
        stream = I.read_feed_stream(spark, f"{source}/a=*")
        rows = I.stream_events(I.ingest_stream(stream))
        I.append_table_stream(rows, out, ckpt, available_now=True).awaitTermination()

    run()
    feed.exceptAll(early).unionByName(early).write.parquet(f"{source}/a=2")
    run()
    run()
    got = spark.read.parquet(out).select("feed_partition", "record_offset", "event_name", "event_json")
    want = I.stream_events(I.ingest_stream(feed)).select(
        "feed_partition", "record_offset", "event_name", "event_json"
    )
    assert _same(got, want) and got.count() > 0


@pytest.mark.parametrize("length", [50, 3_000, 200_000])
def test_landed_files_roll_by_bytes(spark, length):
    # Made-up event lines of one length, and one line longer than a file.
    text = f"1749000000000|{{{'x' * length}}}"
    lines = [(0, k, dt.datetime(2025, 6, 5), text) for k in range(3_000_000 // len(text))]
    lines.append((0, len(lines), dt.datetime(2025, 6, 5), f"1749000000000|{{{'y' * 1_500_000}}}"))
    root = work_dir(spark, "test_roll")
    spark.createDataFrame(lines, FEED_SCHEMA).repartition(1).write.parquet(f"{root}/source")
    stream = I.read_feed_stream(spark, f"{root}/source")
    I.land_logs(I.ingest_stream(stream), f"{root}/out", f"{root}/ckpt", available_now=True).awaitTermination()
    landed = I.read_landed(spark, f"{root}/out")
    assert sorted(r.line for r in landed.collect()) == sorted(r[3] for r in lines)
    sizes = sorted(r[0] for r in spark.read.format("binaryFile").load(f"{root}/out/topic=topic_event/dt=2025-06-05").select("length").collect())
    assert len(sizes) == 4 and sizes[-1] > 1_500_000
    assert all(0.75 * I.FILE_BYTES <= size <= I.FILE_BYTES for size in sizes[1:-1])


def arrivals(spark, feed, folder, order):
    """Write ``feed`` as a sequence of arrivals, with some records delivered again later; yields after each."""
    part = F.pmod(F.xxhash64("feed_partition", "record_offset"), F.lit(3))
    for k in order:
        feed.filter((part == k) | ((part == (k + 1) % 3) & (F.col("record_offset") % 5 == 0))).write.parquet(f"{folder}/a={k}")
        yield f"{folder}/a=*"


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_launch_counts_in_any_order_and_across_restarts(spark, odd_dir, order):
    root = work_dir(spark, "test_launches")
    feed = inputs.feed(spark, odd_dir)
    for source in arrivals(spark, feed, f"{root}/source", order):
        run_launch_monitor(spark, source, f"{root}/counts", f"{root}/ckpt")
    run_launch_monitor(spark, source, f"{root}/counts", f"{root}/ckpt")
    want = I.launches_by_hour(I.ingest_stream(feed))
    assert want.count() > 0 and _same(I.read_launch_counts(spark, f"{root}/counts"), want)


def test_launches_are_counted_in_a_task_for_each_state_partition(spark, odd_dir):
    root = work_dir(spark, "test_launch_tasks")
    counts = I.launches_by_hour(I.ingest_stream(I.read_feed_stream(spark, inputs.feed_stream_path(odd_dir))))
    query = I.keep_launch_counts(counts, f"{root}/counts", f"{root}/ckpt", available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds}
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    # One stage finds repeated records, the next one counts.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2
    assert len(spark.read.parquet(f"{root}/counts").inputFiles()) == 1


def test_state_stays_small_and_late_records_are_kept(spark):
    root = work_dir(spark, "test_state")
    rows = spark.range(200_000).select(F.lit(0).alias("feed_partition"), F.col("id").alias("record_offset"))
    late = F.col("record_offset") == 7
    rows.filter(~late).write.parquet(f"{root}/source/a=1")

    def run():
        stream = spark.readStream.schema(rows.schema).parquet(f"{root}/source/a=*")
        query = first_deliveries(stream, ["feed_partition"]).writeStream.format("parquet").option("path", f"{root}/out")
        query = query.option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    assert run()["numRowsTotal"] == 4
    rows.write.parquet(f"{root}/source/a=2")
    state = run()
    assert state["numRowsTotal"] == 4 and state["memoryUsedBytes"] < 100_000
    assert _same(spark.read.parquet(f"{root}/out"), rows)


def test_slow_feed_partitions_lose_nothing(spark, sf001):
    feed = inputs.feed(spark, sf001)
    root = work_dir(spark, "test_slow")
    for k in sorted(r[0] for r in feed.select("feed_partition").distinct().collect()):
        feed.filter(F.col("feed_partition") == k).write.parquet(f"{root}/source/a={k}")
        stream = I.read_feed_stream(spark, f"{root}/source/a=*")
        I.land_logs(I.ingest_stream(stream), f"{root}/out", f"{root}/ckpt", available_now=True).awaitTermination()
    batch = I.landing_rows(I.ingest_stream(feed)).select("topic", "dt", F.col("value").alias("line"))
    assert _same(I.read_landed(spark, f"{root}/out"), batch)
