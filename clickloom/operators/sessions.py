"""Sessions: summary, user join, visit-length buckets and exports.

A session is given by the site (``session_id``); its actions are spread
through the table. ``session_summary`` reduces them with one grouped
aggregate whose partial phase runs before the shuffle, so a session of
thousands of actions ships one partial row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import parse_action_time, seconds_between

SESSION_COLUMNS = [
    "session_id", "user_id", "keywords", "click_categories",
    "start_time", "end_time", "visit_len", "step_len",
]
PROFILE_COLUMNS = ["age", "city", "sex", "professional"]

# Visit-length buckets as inclusive ranges of whole seconds: (label, low,
# high), high None meaning no upper end. Zero and null have no bucket.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session id.

    ``user_id`` is the smallest non-null user; ``keywords`` the distinct
    non-null search keywords and ``click_categories`` the distinct non-null
    clicked categories (-1 included), both ascending; ``start_time`` and
    ``end_time`` the earliest and latest usable action time; ``visit_len``
    the whole seconds between them; ``step_len`` the number of rows.
    Unusable times still count as steps.
    """
    ts = parse_action_time(F.col("action_time"))
    rows = actions.select(
        "session_id", "user_id", "search_keyword", "click_category_id", ts.alias("_ts")
    )
    summary = rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set("search_keyword")).alias("keywords"),
        F.sort_array(F.collect_set("click_category_id")).alias("click_categories"),
        F.min("_ts").alias("start_time"),
        F.max("_ts").alias("end_time"),
        F.count(F.lit(1)).alias("step_len"),
    )
    return summary.select(
        "session_id", "user_id", "keywords", "click_categories", "start_time", "end_time",
        seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_len"),
        "step_len",
    )


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of sessions to user profiles on ``user_id``.

    Sessions of null or unknown users drop out; a user listed twice gives
    two rows per session. The join strategy is left to the planner: the
    profile side is broadcast only while its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``; beyond that it is a sort-merge
    join whose hot keys (one account can hold a large share of sessions) are
    split by adaptive skew-join handling.
    """
    profiles = users.select("user_id", *PROFILE_COLUMNS)
    return sessions.join(profiles, "user_id", "inner").select(*SESSION_COLUMNS, *PROFILE_COLUMNS)


#: Label and least number of actions of each range, the largest first.
STEP_BUCKETS = [("60", 61), ("30_60", 31), ("10_30", 10), ("7_9", 7), ("4_6", 4), ("1_3", 1)]


def visit_bucket(visit_len: Column) -> Column:
    """Label of a visit length in seconds; null for 0, negative or null."""
    expr = None
    for label, low, high in VISIT_BUCKETS:
        cond = visit_len >= low if high is None else visit_len.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def visit_length_bucket(sessions: DataFrame) -> DataFrame:
    """``session_id``, ``visit_len`` and its bucket label."""
    return sessions.select("session_id", "visit_len", visit_bucket(F.col("visit_len")).alias("bucket"))


def step_length_histogram(joined: DataFrame) -> DataFrame:
    """Joined session rows per range of their number of actions; empty ranges are absent."""
    steps = F.col("step_len")
    bucket = reduce(lambda found, b: found.when(steps >= b[1], F.lit(b[0])), STEP_BUCKETS[1:], F.when(steps >= STEP_BUCKETS[0][1], F.lit(STEP_BUCKETS[0][0])))
    return joined.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def session_tally(sessions: DataFrame, users: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Joined rows per session: the number of profile rows of its user.

    Above 1 flags a user listed more than once. Rows are joined first and
    counted per session afterwards: a join straight on the two inputs is one
    whose hot users Spark splits at run time, while one on per-user counts is
    not. ``keep`` names session columns to carry along.
    """
    keep = list(keep or [])
    joined = sessions.select("session_id", "user_id", *keep).join(users.select("user_id"), "user_id")
    return joined.groupBy("session_id", *keep).agg(F.count(F.lit(1)).alias("n")).select("session_id", "n", *keep)


def session_json(joined: DataFrame) -> DataFrame:
    """Each joined session row as a twelve-key JSON record.

    Keys: sessionId, userId, keyWords, click_category, startTime, endTime
    (``yyyy-MM-dd HH:mm:ss``, null if none), visitLen, stepLen, age, city,
    sex, professional. Null values are written as JSON nulls.
    """
    record = F.struct(
        F.col("session_id").alias("sessionId"),
        F.col("user_id").alias("userId"),
        F.col("keywords").alias("keyWords"),
        F.col("click_categories").alias("click_category"),
        F.col("start_time").cast("string").alias("startTime"),
        F.col("end_time").cast("string").alias("endTime"),
        F.col("visit_len").alias("visitLen"),
        F.col("step_len").alias("stepLen"),
        "age", "city", "sex", "professional",
    )
    return joined.select(
        "session_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json")
    )


#: The stages of a purchase in order.
FUNNEL_STAGES = ["search", "click", "order", "pay"]


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Sessions that get to each stage of a purchase: ``step``, ``stage``, ``sessions`` and ``rate``.

    A session reaches the first stage with a search, and each further one with a click,
    order or payment in the same second as the stage before or later. Actions without a
    usable time don't count. ``rate`` is the share of the previous stage's sessions, null
    for the first stage and after a stage without sessions. There are always four rows.

    Actions are first reduced to one row for each second of a session, which bounds the
    rows of even the busiest session. Each stage is then one running maximum over them.
    """
    click = F.col("click_category_id")
    listed = lambda c: F.length(c) > 0
    flags = [F.col("search_keyword").isNotNull(), click != -1, listed("order_category_ids"), listed("pay_category_ids")]
    timed = actions.select("session_id", parse_action_time(F.col("action_time")).alias("_ts"), *[F.coalesce(f, F.lit(False)).alias(s) for s, f in zip(FUNNEL_STAGES, flags)])
    reached = timed.filter(F.col("_ts").isNotNull()).groupBy("session_id", "_ts").agg(*[F.bool_or(s).alias(s) for s in FUNNEL_STAGES])
    so_far = Window.partitionBy("session_id").orderBy("_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for before, stage in zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]):
        reached = reached.withColumn(stage, F.col(stage) & F.bool_or(before).over(so_far))
    sessions = reached.groupBy("session_id").agg(*[F.bool_or(s).alias(s) for s in FUNNEL_STAGES])
    counts = sessions.agg(*[F.count_if(s).alias(s) for s in FUNNEL_STAGES])
    rows = []
    for step, (before, stage) in enumerate(zip([None, *FUNNEL_STAGES], FUNNEL_STAGES), 1):
        rate = F.try_divide(F.col(stage), F.col(before)) if before else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(step).alias("step"), F.lit(stage).alias("stage"), F.col(stage).alias("sessions"), rate.alias("rate")))
    return counts.select(F.inline(F.array(*rows)))
