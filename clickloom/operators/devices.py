"""Reports on the devices that launch the app.

A device is a ``mid`` of the start-log table, compared as exact text. It is active on
every day with a launch of it. Days are real dates written ``yyyy-MM-dd``.

Launches are first reduced to device-days, so a device that sends a large share of all
lines has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def device_days(launches: DataFrame) -> DataFrame:
    """``mid`` and ``dt`` once for every day a device is active; rows without a device or a real date are left out."""
    day = F.when(F.col("dt").rlike(_DATE_RE), F.col("dt").try_cast("date"))
    return launches.filter(day.isNotNull() & (F.col("mid") != "")).select("mid", "dt").distinct()


def _first_in(*period: str | Column) -> Column:
    return F.min("dt").over(Window.partitionBy("mid", *period)) == F.col("dt")


def device_activity(launches: DataFrame) -> DataFrame:
    """Active devices per day: ``day_devices``, ``week_devices``, ``month_devices`` and ``new_devices``.

    Weeks count from Monday and months from the first, up to and including the day.
    A device adds to its week on its first day there only, so the week to date is a
    running sum over days, and no device is carried from day to day.
    """
    week, month = F.date_trunc("week", F.col("dt").cast("date")).cast("date").cast("string"), F.substring("dt", 1, 7)
    days = device_days(launches).select("mid", "dt", week.alias("week"), month.alias("month"))
    firsts = days.select("dt", "week", "month", _first_in("week").alias("in_week"), _first_in("month").alias("in_month"), _first_in().alias("ever"))
    daily = firsts.groupBy("dt", "week", "month").agg(
        F.count(F.lit(1)).alias("day_devices"),
        *[F.count_if(c).alias(c) for c in ("in_week", "in_month", "ever")],
    )
    to_date = lambda period: Window.partitionBy(period).orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "dt", "day_devices",
        F.sum("in_week").over(to_date("week")).alias("week_devices"),
        F.sum("in_month").over(to_date("month")).alias("month_devices"),
        F.col("ever").alias("new_devices"),
    )


def device_retention(launches: DataFrame) -> DataFrame:
    """Devices that come back, by first day and days since: ``first_dt``, ``days_after``, ``devices`` and ``rate``.

    ``rate`` is the share of all devices with that first day. Pairs without a device are absent.
    """
    first = F.min("dt").over(Window.partitionBy("mid"))
    days = device_days(launches).select("dt", first.alias("first_dt"))
    after = F.date_diff(F.col("dt").cast("date"), F.col("first_dt").cast("date"))
    counts = days.groupBy("first_dt", after.alias("days_after")).agg(F.count(F.lit(1)).alias("devices"))
    # Every device is active on its first day, so that day's row counts them all.
    all_ = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_dt"))
    return counts.withColumn("rate", F.col("devices") / all_)
