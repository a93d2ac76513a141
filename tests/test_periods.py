"""Time parsing, labels, periods and duration labels."""

import datetime

import pytest

from clickloom.operators import periods as P


def test_normalize_times(spark):
    values = ["2025-06-01 9:03:07", "2025-06-01 09:03", "2025-06-01 9", "2025-06-31 1:00:00",
              "2025-06-01 9:03:07x", "", None, "2025-06-01 24:00:00", "2025-06-01 9:03:60"]
    df = spark.createDataFrame([(v,) for v in values], "action_time string")
    got = {r.action_time: (r.ts, r.epoch_ms, r.time_ok) for r in P.normalize_times(df).collect()}
    assert got["2025-06-01 9:03:07"] == (datetime.datetime(2025, 6, 1, 9, 3, 7), 1748768587000, True)
    assert got["2025-06-01 09:03"][0] == datetime.datetime(2025, 6, 1, 9, 3)
    assert got["2025-06-01 9"][0] == datetime.datetime(2025, 6, 1, 9)
    for bad in ["2025-06-31 1:00:00", "2025-06-01 9:03:07x", "", None, "2025-06-01 24:00:00", "2025-06-01 9:03:60"]:
        assert got[bad] == (None, None, False)


def test_calendar_periods_sunday(spark):
    df = spark.createDataFrame([("2020-03-01 13:00:00",)], "action_time string")
    r = P.calendar_periods(df, days=-1, months_back=1).first()
    assert r.week_start == datetime.date(2020, 2, 24)
    assert r.day_start == datetime.datetime(2020, 3, 1)
    assert r.shifted_day == datetime.datetime(2020, 2, 29)
    assert r.prev_month_start == datetime.date(2020, 2, 1)
    assert (r.back_month, r.back_month_start, r.back_month_end) == ("2020-02", datetime.date(2020, 2, 1), datetime.date(2020, 2, 29))


def test_duration_labels(spark):
    df = spark.createDataFrame([(1, 59499), (2, 59500), (3, 3661000), (4, 3600000), (5, 60000)], "user_id long, ms long")
    got = {r.user_id: r.label for r in P.duration_report(df, ["user_id"], "ms").collect()}
    assert got == {1: "59秒", 2: "1分0秒", 3: "1时1分1秒", 4: "1时0分0秒", 5: "1分0秒"}


def test_activity_grains(spark):
    df = spark.createDataFrame([("2025-06-01 9:03:07",), ("2025-06-01 9:59",)], "action_time string")
    assert {r.bucket: r.rows for r in P.activity_by_time(df, "hour").collect()} == {"2025-06-01 09": 2}
    assert {r.bucket for r in P.activity_by_time(df, "second").collect()} == {"2025-06-01 09:03:07", "2025-06-01 09:59:00"}
    assert {r.bucket for r in P.activity_by_time(df, "month").collect()} == {"2025-06"}
    with pytest.raises(ValueError):
        P.activity_by_time(df, "week")


def test_wall_clock_in_daylight_saving_gap(spark):
    # 02:30 on 2025-03-09 does not exist in New York; as a zone-less wall-clock
    # time it must keep its hour whatever the session zone.
    df = spark.createDataFrame([("2025-03-09 2:30:00",)], "action_time string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.bucket for r in P.activity_by_time(df, "hour").collect()] == ["2025-03-09 02"]
        r = P.normalize_times(df).first()
        assert r.ts == datetime.datetime(2025, 3, 9, 2, 30) and r.epoch_ms == 1741487400000
        assert P.calendar_periods(df).first().day_start == datetime.datetime(2025, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
