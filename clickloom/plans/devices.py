"""Device jobs over the app logs: daily activity, retention, visits and the health of app versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import app_usage as A
from clickloom.operators import devices as D
from clickloom.operators import logs as L
from clickloom.plans import inputs


def device_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices of each day, week to date and month to date, and devices seen for the first time."""
    return D.device_activity(L.start_log_table(inputs.start_lines(spark, data_dir)))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new devices come back on each later day."""
    return D.device_retention(L.start_log_table(inputs.start_lines(spark, data_dir)))


def app_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each device, cut wherever its app activity pauses for more than 30 minutes."""
    return A.app_visits(L.start_log_table(inputs.start_lines(spark, data_dir)), L.event_times(inputs.event_lines(spark, data_dir)))


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, launches, failed launches, loading time and crashes of each app version."""
    return A.version_health(L.start_log_table(inputs.start_lines(spark, data_dir)), L.event_counts(inputs.event_lines(spark, data_dir), "error"))
