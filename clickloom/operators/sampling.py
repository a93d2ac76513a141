"""Per-hour session counts and the reproducible proportional sample.

Each day has a budget of sessions (100 by default) shared among its hours
in proportion to traffic: an hour with ``h`` joined rows in a day with ``d``
gets ``min(h, floor(h / d * budget))``, computed in double precision, and
remainders are not handed out. Within an hour, rows are drawn in the order
of ``md5('<seed>:' || session_id)``, then ``session_id`` (then the profile
columns, for a session joined to a user listed twice), so the sample is the
same on every run, partitioning and engine.

Scale: the hourly counts are an aggregate of at most 24 rows a day. The draw
is a per-hour top-k in two levels (see ``sample_sessions``); literal
``rank <= budget`` filters let Spark keep only ``budget`` rows per group in
each task before every shuffle (``WindowGroupLimit``), so a busy hour never
reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import day_label, hour_label

DAILY_BUDGET = 100
SEED = 42


def _timed(joined: DataFrame) -> DataFrame:
    return joined.filter(F.col("start_time").isNotNull()).withColumn(
        "hour", hour_label(F.col("start_time"))
    )


def sessions_per_hour(joined: DataFrame) -> DataFrame:
    """Joined session rows with a start time, counted by start hour ``yyyy-MM-dd HH``."""
    return (
        _timed(joined).groupBy("hour").agg(F.count(F.lit(1)).alias("sessions"))
    )


def sessions_per_day(joined: DataFrame) -> DataFrame:
    """Joined session rows with a start time, counted by start day ``yyyy-MM-dd``."""
    return (
        joined.filter(F.col("start_time").isNotNull())
        .groupBy(day_label(F.col("start_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def hourly_quota(joined: DataFrame, per_day: int = DAILY_BUDGET) -> DataFrame:
    """``day``, ``hour``, ``sessions`` and the hour's share ``quota`` of the day's budget."""
    hours = sessions_per_hour(joined).withColumn("day", F.substring("hour", 1, 10))
    day_total = F.sum("sessions").over(Window.partitionBy("day"))
    share = F.floor(F.col("sessions").cast("double") / day_total.cast("double") * F.lit(float(per_day)))
    return hours.select(
        "day", "hour", "sessions",
        F.least(F.col("sessions"), share.cast("bigint")).alias("quota"),
    )


# Columns that separate the rows of one session joined to a user listed
# twice, so that even those ties are drawn the same way on every run.
_TIE_BREAK = ["age", "city", "sex", "professional"]


def _draw_order(seed: int, columns: list[str]):
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))
    ties = [F.col(c).asc_nulls_first() for c in _TIE_BREAK if c in columns]
    return [key, F.col("session_id"), *ties]


def sample_sessions(
    joined: DataFrame,
    per_day: int = DAILY_BUDGET,
    seed: int = SEED,
    quota: DataFrame | None = None,
    salts: int = 64,
) -> DataFrame:
    """The drawn rows: the first ``quota`` rows of each hour in draw order.

    Returns the joined columns plus ``hour``. ``quota`` may be passed when
    the caller already holds ``hourly_quota(joined, per_day)``.

    The per-hour top-k runs in two levels so that a busy hour never lands
    whole on one task: first within (hour, salt) groups, the salt a hash of
    the session id, then within the hour over the survivors. The order is
    total, so every row of an hour's first ``per_day`` is among the first
    ``per_day`` of its group and the result is unchanged. Both levels carry
    a literal bound, which the planner turns into partial top-k before each
    shuffle.
    """
    quota = hourly_quota(joined, per_day) if quota is None else quota
    order = _draw_order(seed, joined.columns)
    salted = _timed(joined).withColumn("_salt", F.pmod(F.xxhash64("session_id"), F.lit(salts)))
    in_group = Window.partitionBy("hour", "_salt").orderBy(*order)
    survivors = salted.withColumn("_group_rank", F.row_number().over(in_group)).filter(
        F.col("_group_rank") <= F.lit(per_day)
    )
    in_hour = Window.partitionBy("hour").orderBy(*order)
    ranked = survivors.withColumn("_rank", F.row_number().over(in_hour))
    bounded = ranked.filter(F.col("_rank") <= F.lit(per_day)).drop("_salt", "_group_rank")
    drawn = bounded.join(quota.select("hour", "quota"), "hour").filter(
        F.col("_rank") <= F.col("quota")
    )
    return drawn.drop("_rank", "quota")


def sample_by_hour(
    joined: DataFrame, per_day: int = DAILY_BUDGET, seed: int = SEED
) -> DataFrame:
    """Per hour: ``quota`` and the drawn ``session_ids`` ascending.

    Every hour with at least one row appears; an hour whose quota is 0 has
    an empty list. A session drawn twice through a duplicated user appears
    twice. Lists hold at most ``per_day`` ids.
    """
    quota = hourly_quota(joined, per_day)
    drawn = sample_sessions(joined, per_day, seed, quota)
    lists = drawn.groupBy("hour").agg(F.sort_array(F.collect_list("session_id")).alias("session_ids"))
    return quota.join(lists, "hour", "left").select(
        "hour",
        "quota",
        F.coalesce(F.col("session_ids"), F.array().cast("array<string>")).alias("session_ids"),
    )


def sample_size(quota: DataFrame) -> DataFrame:
    """One row: ``sessions``, the total drawn, i.e. the sum of the hourly quotas."""
    return quota.agg(F.coalesce(F.sum("quota"), F.lit(0)).cast("bigint").alias("sessions"))
