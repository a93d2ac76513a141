"""Device reports on made-up launches, and their laws on odd tables."""

from pyspark.sql import functions as F

from clickloom.operators import devices as D
from clickloom.plans import devices


def launches(spark, rows):
    return spark.createDataFrame(rows, "mid string, dt string")


def test_weeks_begin_on_monday_and_months_on_the_first(spark):
    # 2025-05-31 is a Saturday, 2025-06-02 a Monday.
    rows = [("a", "2025-05-31"), ("a", "2025-06-01"), ("b", "2025-06-01"), ("b", "2025-06-02"), ("a", "2025-06-04"), ("b", "2025-06-04")]
    odd = [(None, "2025-06-04"), ("", "2025-06-04"), ("c", "2025-02-30"), ("c", "2025-6-4"), ("c", None)]
    got = sorted(map(tuple, D.device_activity(launches(spark, rows + rows + odd)).collect()))
    assert got == [("2025-05-31", 1, 1, 1, 1), ("2025-06-01", 2, 2, 2, 1), ("2025-06-02", 1, 1, 2, 0), ("2025-06-04", 2, 2, 2, 0)]


def test_retention(spark):
    rows = [("a", "2025-06-01"), ("b", "2025-06-01"), ("a", "2025-06-03"), ("c", "2025-06-03"), ("a", "2025-06-03")]
    got = sorted(map(tuple, D.device_retention(launches(spark, rows)).collect()))
    assert got == [("2025-06-01", 0, 2, 1.0), ("2025-06-01", 2, 1, 0.5), ("2025-06-03", 0, 1, 1.0)]


def test_reports_agree(spark, odd_dir):
    daily = devices.device_activity_daily(spark, odd_dir)
    returning = devices.device_retention(spark, odd_dir)
    by_day = returning.groupBy(F.date_add(F.col("first_dt").cast("date"), F.col("days_after")).cast("string").alias("dt")).agg(F.sum("devices").alias("n"))
    assert sorted(map(tuple, by_day.collect())) == sorted((r.dt, r.day_devices) for r in daily.collect())
    new = returning.filter("days_after = 0").agg(F.sum("devices")).first()[0]
    assert new == daily.agg(F.sum("new_devices")).first()[0] > 0


def test_no_device_day_is_copied(spark):
    plan = D.device_activity(launches(spark, [("a", "2025-06-01")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan
