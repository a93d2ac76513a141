"""Session jobs: summaries, the user join, visit-length report, sampling, export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import browsing, periods, sampling
from clickloom.operators import sessions as S
from clickloom.plans import inputs
from clickloom.session import materialize, work_dir

LOG = logging.getLogger(__name__)


def _joined_sessions(actions: DataFrame, users: DataFrame) -> DataFrame:
    return S.sessions_with_users(S.session_summary(actions), users)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined_sessions(inputs.actions(spark, data_dir), inputs.users(spark, data_dir))


def actions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action table bound to its declared schema."""
    return inputs.actions(spark, data_dir)


def users_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension bound to its declared schema."""
    return inputs.users(spark, data_dir)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, keywords, clicked categories, times, visit length, steps."""
    return S.session_summary(inputs.actions(spark, data_dir))


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions joined to every profile row of their user."""
    return _joined(spark, data_dir)


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sessions per range of their number of actions."""
    return S.step_length_histogram(_joined(spark, data_dir))


def visit_length_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's visit length and its bucket label."""
    return S.visit_length_bucket(S.session_summary(inputs.actions(spark, data_dir)))


def session_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per session (the profile count of its user)."""
    sessions = S.session_summary(inputs.actions(spark, data_dir))
    return S.session_tally(sessions, inputs.users(spark, data_dir))


def visit_length_report(actions: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visit-length histogram over joined sessions, and the per-session tally.

    The tally (joined rows per session; above 1 flags a user listed twice)
    is the side output, written once under the work folder. The histogram
    reads it back: each session adds its count to its bucket, which equals
    counting the joined rows.
    """
    sessions = S.session_summary(actions).select("session_id", "user_id", "visit_len")
    tally = materialize(S.session_tally(sessions, users, keep=["visit_len"]), "session_tally")
    histogram = (
        tally.select(S.visit_bucket(F.col("visit_len")).alias("bucket"), "n")
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.sum("n").cast("bigint").alias("sessions"))
    )
    return histogram, tally.select("session_id", "n")


def session_visit_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit-length histogram; the per-session tally is written beside it."""
    return visit_length_report(inputs.actions(spark, data_dir), inputs.users(spark, data_dir))[0]


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sessions with a start time, counted by start hour."""
    return sampling.sessions_per_hour(_joined(spark, data_dir))


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sessions with a start time, counted by start day."""
    return sampling.sessions_per_day(_joined(spark, data_dir))


def hourly_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's joined sessions and its share of the day's budget of 100."""
    return sampling.hourly_quota(_joined(spark, data_dir))


def session_sample_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: its quota and the drawn session ids (empty when the quota is 0)."""
    joined = _joined(spark, data_dir).select("session_id", "start_time", *S.PROFILE_COLUMNS)
    return sampling.sample_by_hour(materialize(joined, "joined_sessions"))


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sessions drawn by the daily proportional sample."""
    return sampling.sample_size(sampling.hourly_quota(_joined(spark, data_dir)))


SAMPLE_COLUMNS = [
    "hour", "session_id", "user_id", "start_time", "end_time", "visit_len", "step_len",
    "age", "city", "sex", "professional",
]


def random_extract(
    actions: DataFrame,
    users: DataFrame,
    per_day: int = sampling.DAILY_BUDGET,
    seed: int = sampling.SEED,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The daily proportional sample, its hourly quotas and its total size.

    The joined sessions feed both the quotas and the draw, so they are
    computed once and written with the sample's own columns only; keywords
    and categories are never gathered. The quotas are written once too.
    """
    joined = _joined_sessions(actions, users).select(*SAMPLE_COLUMNS[1:])
    joined = materialize(joined, "joined_sessions")
    quota = materialize(sampling.hourly_quota(joined, per_day), "hourly_quota")
    drawn = sampling.sample_sessions(joined, per_day, seed, quota).select(*SAMPLE_COLUMNS)
    return drawn, quota, sampling.sample_size(quota)


def session_random_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawn sessions; the hourly quotas are written beside them and the
    total drawn is logged."""
    drawn, _, size = random_extract(inputs.actions(spark, data_dir), inputs.users(spark, data_dir))
    LOG.info("sessions drawn: %d", size.first()["sessions"])
    return drawn


def export_session_json(joined: DataFrame, path: str) -> None:
    """Write every joined session as one JSON record per line of text files.

    Fails if ``path`` exists; nothing already there is replaced.
    """
    S.session_json(joined).select("json").write.text(path)


def read_session_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported session records read back: ``session_id`` and the JSON text."""
    records = spark.read.text(path)
    return records.select(
        F.get_json_object("value", "$.sessionId").alias("session_id"), F.col("value").alias("json")
    )


def session_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sessions exported as JSON text files, read back."""
    path = work_dir(spark, "session_json")
    export_session_json(_joined(spark, data_dir), path)
    return read_session_json(spark, path)


def user_visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total visit time per user with an hours/minutes/seconds label."""
    return periods.user_visit_duration(S.session_summary(inputs.actions(spark, data_dir)))


def action_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action time cleaned into a timestamp, epoch milliseconds and a flag."""
    return periods.normalize_times(inputs.actions(spark, data_dir).select("action_time"))


def activity_by_time(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Actions per time bucket at ``grain`` (default hour)."""
    return periods.activity_by_time(inputs.actions(spark, data_dir), grain)


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting periods of every action (one day back, one month back)."""
    return periods.calendar_periods(
        inputs.actions(spark, data_dir).select("action_time"), days=-1, months_back=1
    )


def session_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from search through click and order to payment, with the share passing each stage."""
    return S.purchase_funnel(inputs.actions(spark, data_dir))


def page_step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page leads directly to each other page, as a number and a share."""
    return browsing.page_steps(inputs.actions(spark, data_dir))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shoppers search for, and how many of the searching sessions go on to click or pay."""
    return browsing.search_terms(inputs.actions(spark, data_dir))
