"""Jobs without exact expected SQL, checked against brute-force versions,
and zone independence of the time handling."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from clickloom.operators.sessions import step_length_histogram
from clickloom.schemas import EVENT_NAMES
from clickloom.operators import logs as L
from clickloom.plans import inputs
from clickloom.plans import logs as LP
from clickloom.plans import sessions as SP
from clickloom.plans import streams as ST


def _value_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _brute_base_fields(line, keys):
    """Plain-Python statement of the field function, for comparison."""
    if line is None:
        return None
    parts = line.rstrip("|").split("|")
    if len(parts) != 2:
        return ""
    try:
        body = json.loads(parts[1])
    except ValueError:
        return ""
    if not isinstance(body, dict) or not isinstance(body.get("cm"), dict):
        return ""
    cm = body["cm"]
    out = ""
    for k in keys.split(","):
        v = cm.get(k.strip())
        out += ("" if v is None else _value_text(v)) + "\t"
    if "et" in body:
        out += "\x00ET\x00" + "\t" + parts[0] + "\t"
    return out


def test_base_fields_sql_brute_force(spark, odd_dir):
    rows = inputs.event_lines(spark, odd_dir).select("dt", "line").collect()
    got = collections.Counter(
        (r.dt, r.fields) for r in LP.base_fields_sql(spark, odd_dir).collect()
    )
    want = collections.Counter()
    for r in rows:
        expected = _brute_base_fields(r.line, LP.BASE_FIELDS_KEYS)
        want[(r.dt, expected)] += 1
    # The et text is Spark's re-serialisation; compare it parsed.
    normalised = collections.Counter()
    for (dt, fields), n in got.items():
        if fields and fields.count("\t") > len(LP.BASE_FIELDS_KEYS.split(",")):
            parts = fields.split("\t")
            keys = len(LP.BASE_FIELDS_KEYS.split(","))
            json.loads(parts[keys])
            fields = "\t".join(parts[:keys]) + "\t\x00ET\x00\t" + parts[keys + 1] + "\t"
        normalised[(dt, fields)] += n
    assert normalised == want


def test_event_tables_daily_equals_single_tables(spark, sf001):
    summary = {r.event_name: (r.dt, r.rows) for r in LP.event_tables_daily(spark, sf001).collect()}
    day = inputs.event_lines(spark, sf001).agg(F.min("dt")).first()[0]
    flat = L.flatten_event_logs(inputs.event_lines(spark, sf001)).filter(F.col("dt") == day)
    counts = {r.event_name: r["count"] for r in flat.groupBy("event_name").count().collect()}
    for name, (dt, rows) in summary.items():
        assert dt == day
        assert rows == counts.get(name, 0)
    assert set(summary) == set(EVENT_NAMES)


def test_daily_counts_name_every_table_on_every_day(spark, odd_dir):
    counts = LP.event_name_daily_counts(spark, odd_dir)
    days = inputs.event_lines(spark, odd_dir).select("dt").distinct().count()
    assert counts.filter(F.col("event_name").isin(EVENT_NAMES)).count() == days * len(EVENT_NAMES)
    assert counts.agg(F.sum("events")).first()[0] == L.flatten_event_logs(inputs.event_lines(spark, odd_dir)).count()


def test_step_ranges(spark):
    rows = spark.createDataFrame([(n,) for n in (1, 3, 4, 9, 10, 30, 31, 60, 61)], "step_len long")
    assert {r.bucket: r.sessions for r in step_length_histogram(rows).collect()} == {"1_3": 2, "4_6": 1, "7_9": 1, "10_30": 2, "30_60": 2, "60": 1}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_zone(spark, odd_dir, zone):
    jobs = [SP.sessions_per_hour, SP.calendar_periods, SP.action_time_normalize, ST.topic_landing]
    base = [collections.Counter(map(tuple, j(spark, odd_dir).collect())) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = [collections.Counter(map(tuple, j(spark, odd_dir).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == other


def test_histogram_plus_unbucketed_equals_joined(spark, sf001):
    histogram = SP.session_visit_length_report(spark, sf001)
    joined = SP.sessions_with_users(spark, sf001)
    total = histogram.agg(F.sum("sessions")).first()[0]
    unbucketed = joined.filter(F.coalesce(F.col("visit_len"), F.lit(0)) <= 0).count()
    assert total + unbucketed == joined.count()


def test_each_hour_draws_its_quota(spark, sf001):
    drawn = SP.session_random_extract(spark, sf001).groupBy("hour").count()
    quota = SP.hourly_quota(spark, sf001)
    rows = quota.join(drawn, "hour", "left").select("quota", F.coalesce("count", F.lit(0)).alias("n"))
    assert rows.filter(F.col("quota") != F.col("n")).count() == 0
    assert SP.sample_size(spark, sf001).first().sessions == rows.agg(F.sum("n")).first()[0]
