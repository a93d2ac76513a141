"""Managed tables, day partitions and sequence-file archives read back."""

from pyspark.sql import functions as F

from clickloom.plans import inputs, sinks
from clickloom.session import work_dir
from clickloom.sources import archive, tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_commerce_tables_replace_contents(spark, odd_dir):
    counts = {r.table_name: r.rows for r in sinks.commerce_tables_replace(spark, odd_dir, "t_commerce").collect()}
    assert counts["user_visit_action"] == inputs.actions(spark, odd_dir).count()
    assert _same(spark.table("t_commerce.user_info"), inputs.users(spark, odd_dir))
    assert _same(spark.table("t_commerce.product_info"), inputs.products(spark, odd_dir))
    sinks.commerce_tables_replace(spark, odd_dir, "t_commerce")
    assert _same(spark.table("t_commerce.user_visit_action"), inputs.actions(spark, odd_dir))


def test_rerun_replaces_one_day_only(spark, odd_dir):
    loaded = sinks.raw_log_daily_load(spark, odd_dir, "t_ods")
    before = loaded.collect()
    day = inputs.start_lines(spark, odd_dir).agg(F.min("dt")).first()[0]
    sinks.rerun_day(spark, odd_dir, "t_ods", day)
    sinks.rerun_day(spark, odd_dir, "t_ods", day)
    after = spark.table("t_ods.ods_start_log").unionByName(spark.table("t_ods.ods_event_log"))
    assert after.count() == len(before)
    raw = inputs.start_lines(spark, odd_dir).unionByName(inputs.event_lines(spark, odd_dir))
    assert _same(after.select("dt", "line"), raw.select("dt", "line"))


def test_write_log_partition_overwrite_and_append(spark):
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    tables.write_log_partition(lines, "t_raw", dt="2025-06-01", mode="overwrite")
    tables.write_log_partition(lines, "t_raw", dt="2025-06-02", mode="append")
    tables.write_log_partition(lines.limit(1), "t_raw", dt="2025-06-03", mode="overwrite")
    assert [tuple(r) for r in spark.table("t_raw").collect()] == [("a", "2025-06-03")]


def test_archive_round_trip_gzip(spark):
    # Made-up lines, one null and one with a tab.
    lines = spark.createDataFrame(
        [("x\ty", "2025-06-01"), (None, "2025-06-01"), ("z", "2025-06-02"), ("z", "2025-06-02")],
        "line string, dt string",
    )
    root = work_dir(spark, "test_archive")
    folders = archive.archive_log_days(lines, root, "start", "org.apache.hadoop.io.compress.GzipCodec")
    back = sorted(tuple(r) for r in archive.read_archive(spark, folders).collect())
    assert back == [("start", "2025-06-01", "x\ty"), ("start", "2025-06-02", "z"), ("start", "2025-06-02", "z")]


def test_daily_load_first_day_replaces_old_contents(spark, odd_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_ods_old")
    # Made-up old rows that the first day's overwrite must remove.
    old = spark.createDataFrame([("stale line", "2020-01-01")], "line string, dt string")
    for table in sinks.RAW_TABLES.values():
        tables.write_log_partition(old, f"t_ods_old.{table}", mode="overwrite")
    back = sinks.raw_log_daily_load(spark, odd_dir, "t_ods_old")
    raw = (
        inputs.start_lines(spark, odd_dir).select(F.lit("start").alias("kind"), "dt", "line")
        .unionByName(inputs.event_lines(spark, odd_dir).select(F.lit("event").alias("kind"), "dt", "line"))
    )
    assert back.filter(F.col("dt") == "2020-01-01").count() == 0
    assert _same(back, raw)
