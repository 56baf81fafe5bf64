"""Queries for messaging activity over time."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators import activity
from chatstrata.sources.tables import read_archives, read_table


def contact_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received messages per contact and month, with the running total and month-over-month change."""
    return activity.compute_monthly_activity(read_archives(spark, data_dir))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's sent and received messages by local weekday and hour."""
    return activity.count_by_weekday_and_hour(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "archive_list"),
    )


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contact's messages, starting a new session after more than an hour of inactivity."""
    return activity.sessions(read_archives(spark, data_dir))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency per chat for both the owner and the other party."""
    return activity.reply_latency(read_archives(spark, data_dir))


def contact_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's longest daily messaging streak, longest inactivity gap and last active day."""
    return activity.compute_streaks(read_archives(spark, data_dir))
