"""Visits and version health on made-up log rows, and the lines that cleaning drops."""

from pyspark.sql import functions as F

from clickloom.operators import app_usage as A
from clickloom.operators import logs as L
from clickloom.plans import logs

T = 1749000000000


def test_visits_end_after_a_long_pause(spark):
    pause = A.PAUSE_MS
    launches = [("a", str(T)), ("a", str(T)), ("a", str(T + 2 * pause + 1)), ("b", str(T)), (None, str(T)), ("", str(T)), ("a", "1749000000"), ("a", None)]
    events = [("a", str(T + pause)), ("a", str(T + 4 * pause)), ("b", "x")]
    got = A.app_visits(spark.createDataFrame(launches, "mid string, t string"), spark.createDataFrame(events, "mid string, ett string"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", T, T + pause, 2, 1), ("a", T + 2 * pause + 1, T + 2 * pause + 1, 1, 0), ("a", T + 4 * pause, T + 4 * pause, 0, 1), ("b", T, T, 1, 0)]


def test_version_health(spark):
    launches = [("1", "a", "1", "10"), ("1", "a", "1", "20"), ("1", "b", "1", "40"), ("1", "", "1", "50"), ("1", "b", "2", "7"), ("1", None, "1", "x"), ("2", "c", "2", "3"), ("", "d", "1", "1"), (None, "d", "1", "1")]
    lines = [("1", "a", 2), ("1", "e", 0), ("1", None, 1), ("3", None, 0)]
    got = A.version_health(spark.createDataFrame(launches, "vn string, mid string, action string, loading_time string"), spark.createDataFrame(lines, "vn string, mid string, found int"))
    assert sorted(map(tuple, got.collect())) == [
        ("1", 3, 6, 1, 1 / 6, 30.0, 3, 1, 1 / 3), ("2", 1, 1, 1, 1.0, None, 0, 0, 0.0), ("3", 0, 0, 0, None, None, 0, 0, None)]


def test_reasons_of_dropped_lines(spark):
    # Made-up broken lines, one or two for each reason.
    lines = [
        (None, "null"), ("", "blank"), (" \t\r", "blank"), (f'{T}|{{"a":"restart"}}', "event_with_start"), ('{"en":"start"', "start_body"),
        ("abc", "parts"), (f"{T}|{{|}}", "parts"), (f"{T}||", "parts"), ("174900000000|{}", "server_time"), (f" {T}|{{}}", "server_time"), (f"{T}|{{", "body"),
    ]
    kept = [('{"en":"start"}',), (f"{T}|{{}}||",)]
    table = spark.createDataFrame([(line,) for line, _ in lines] + kept, "line string")
    assert sorted(map(tuple, L.dropped_logs(table).collect()), key=str) == sorted(lines, key=str)


def test_dropped_and_kept_lines_are_all_lines(spark, odd_dir):
    both = logs.log_quarantine(spark, odd_dir).select("dt", "line").unionAll(logs.log_line_clean(spark, odd_dir))
    count = lambda df: sorted(map(tuple, df.groupBy("dt", F.xxhash64("line")).count().collect()))
    assert count(both) == count(logs._all_lines(spark, odd_dir).select("dt", "line"))
