"""Wall-clock time text: strict parsing and zone-free labels.

Action times are zone-less text such as ``2025-06-05 9:03:07`` with an
unpadded hour. They are validated with a regular expression and then cast to
``timestamp_ntz``; the cast rejects impossible dates and out-of-range fields.
Labels are cut from the cast text rather than produced by ``date_format``,
because formatting a ``timestamp_ntz`` goes through the session time zone and
shifts wall-clock times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, one- or two-digit hour, minutes and seconds; nothing before or after.
_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
_MINUTES_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
_HOURS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}\z"

# Grain name -> length of the zero-padded ``yyyy-MM-dd HH:mm:ss`` prefix that
# labels a bucket of that grain.
GRAIN_LABEL_LENGTH = {"second": 19, "minute": 16, "hour": 13, "day": 10, "month": 7}



def _cast_ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def parse_action_time(col: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text as ``timestamp_ntz``; null when unusable."""
    return F.when(col.rlike(_SECONDS_RE), _cast_ntz(col))


def parse_flexible_time(col: Column) -> Column:
    """Seconds, minutes or hours precision text as ``timestamp_ntz``.

    Missing minutes and seconds are taken as zero. Null for empty, null,
    impossible or trailing-junk text.
    """
    return (
        F.when(col.rlike(_SECONDS_RE), _cast_ntz(col))
        .when(col.rlike(_MINUTES_RE), _cast_ntz(F.concat(col, F.lit(":00"))))
        .when(col.rlike(_HOURS_RE), _cast_ntz(F.concat(col, F.lit(":00:00"))))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, read as UTC.

    Built from the day number and the clock fields, which do not involve the
    session time zone (``timestamp_diff`` on zone-less values does, and
    shifts by an hour across a daylight-saving change).
    """
    seconds = (
        F.unix_date(ts.cast("date")).cast("bigint") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
    )
    fraction = (F.extract(F.lit("SECOND"), ts) * F.lit(1000000)).cast("bigint")
    return seconds * F.lit(1000000) + fraction


def epoch_millis(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, read as UTC."""
    return F.floor(epoch_micros(ts) / F.lit(1000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``timestamp_ntz``, second precision)."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1000000)).cast("bigint")


def utc_instant(ts: Column) -> Column:
    """A zone-less UTC ``timestamp_ntz`` as a zoned timestamp, independent of the session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def time_label(ts: Column, grain: str) -> Column:
    """Zero-padded label of ``ts`` truncated to ``grain``.

    second ``yyyy-MM-dd HH:mm:ss``, minute ``yyyy-MM-dd HH:mm``, hour
    ``yyyy-MM-dd HH``, day ``yyyy-MM-dd``, month ``yyyy-MM``.
    """
    if grain not in GRAIN_LABEL_LENGTH:
        raise ValueError(
            f"unknown time grain {grain!r}; expected one of {sorted(GRAIN_LABEL_LENGTH)}"
        )
    return F.substring(ts.cast("string"), 1, GRAIN_LABEL_LENGTH[grain])


def hour_label(ts: Column) -> Column:
    return time_label(ts, "hour")


def day_label(ts: Column) -> Column:
    return time_label(ts, "day")


def local_day(utc_ts: Column, tz: str) -> Column:
    """``yyyy-MM-dd`` day in zone ``tz`` of a zone-less UTC ``timestamp_ntz``."""
    return day_label(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ts))


def local_hour(utc_ts: Column, tz: str) -> Column:
    """``yyyy-MM-dd HH`` hour in zone ``tz`` of a zone-less UTC ``timestamp_ntz``."""
    return hour_label(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ts))
