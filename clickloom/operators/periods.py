"""Time reports over the action table: cleaned times, activity per time
bucket, reporting periods and visit-time totals with a readable label.

All calendar arithmetic runs on ``timestamp_ntz`` and ``date`` values, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import epoch_millis, parse_flexible_time, time_label


def normalize_times(df: DataFrame, col: str = "action_time") -> DataFrame:
    """Add ``ts``, ``epoch_ms`` and ``time_ok`` for a text time column.

    Accepts ``yyyy-MM-dd H:mm:ss``, ``yyyy-MM-dd H:mm`` and ``yyyy-MM-dd H``
    (one- or two-digit hour, real date, nothing before or after), missing
    parts taken as zero. Anything else gives null ``ts`` and ``epoch_ms``
    and ``time_ok`` false.
    """
    ts = parse_flexible_time(F.col(col))
    return df.withColumn("ts", ts).withColumns(
        {"epoch_ms": epoch_millis(F.col("ts")), "time_ok": F.col("ts").isNotNull()}
    )


def activity_by_time(df: DataFrame, grain: str = "hour", col: str = "action_time") -> DataFrame:
    """Rows per time bucket at ``grain`` (second, minute, hour, day or month).

    Labels are zero-padded: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``,
    ``yyyy-MM-dd HH``, ``yyyy-MM-dd``, ``yyyy-MM``. Rows without a usable
    time are left out. An unknown grain raises ``ValueError``.
    """
    ts = parse_flexible_time(F.col(col))
    label = time_label(ts, grain)
    return (
        df.select(label.alias("bucket"))
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def calendar_periods(
    df: DataFrame, col: str = "action_time", days: int = -1, months_back: int = 1
) -> DataFrame:
    """Add reporting periods of each row's time.

    ``day_start`` (midnight), ``shifted_day`` (``day_start`` plus ``days``),
    ``week_start`` (the Monday on or before), ``month_start``,
    ``prev_month_start`` (first day of the previous calendar month), and the
    month ``months_back`` before: ``back_month`` (``yyyy-MM``),
    ``back_month_start`` and ``back_month_end``. All null without a usable
    time.
    """
    ts = parse_flexible_time(F.col(col))
    day = ts.cast("date")
    month_start = F.trunc(day, "month")
    back_start = F.add_months(month_start, -months_back)
    return df.withColumns(
        {
            "day_start": day.cast("timestamp_ntz"),
            "shifted_day": F.date_add(day, days).cast("timestamp_ntz"),
            "week_start": F.trunc(day, "week"),
            "month_start": month_start,
            "prev_month_start": F.add_months(month_start, -1),
            "back_month": F.substring(back_start.cast("string"), 1, 7),
            "back_month_start": back_start,
            "back_month_end": F.last_day(back_start),
        }
    )


def duration_label(total_ms: Column) -> Column:
    """``S秒``, ``M分S秒`` or ``H时M分S秒`` of a millisecond total.

    The total is rounded to whole seconds, 500 ms rounding up; numbers are
    unpadded. So 59,499 ms is ``59秒`` and 59,500 ms is ``1分0秒``.
    """
    secs = F.floor((total_ms + F.lit(500)) / F.lit(1000)).cast("bigint")
    h = F.floor(secs / 3600).cast("bigint")
    m = F.floor((secs % 3600) / 60).cast("bigint")
    s = secs % 60
    return (
        F.when(secs < 60, F.concat(s.cast("string"), F.lit("秒")))
        .when(secs < 3600, F.concat(m.cast("string"), F.lit("分"), s.cast("string"), F.lit("秒")))
        .otherwise(
            F.concat(
                h.cast("string"), F.lit("时"), m.cast("string"), F.lit("分"),
                s.cast("string"), F.lit("秒"),
            )
        )
    )


def duration_report(df: DataFrame, by: list[str], millis: str) -> DataFrame:
    """Per group of ``by``: ``sessions`` (rows), ``total_ms`` and its label."""
    return (
        df.filter(F.col(millis).isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum(millis).cast("bigint").alias("total_ms"))
        .withColumn("label", duration_label(F.col("total_ms")))
    )


def user_visit_duration(sessions: DataFrame) -> DataFrame:
    """Total visit time per user over sessions with a user and a visit length."""
    timed = sessions.filter(F.col("user_id").isNotNull()).select(
        "user_id", (F.col("visit_len") * F.lit(1000)).alias("visit_ms")
    )
    return duration_report(timed, ["user_id"], "visit_ms")
