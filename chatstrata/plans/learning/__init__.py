"""Queries that train a model on the archives and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatstrata.functions.dates import day_to_raw_date
from chatstrata.models import forecast, junk, replies, segments, topics
from chatstrata.sources.tables import read_archives, read_table


def junk_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the junk probability of each readable incoming message with a model trained on labelled messages."""
    return junk.junk_scores(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "message_labels"),
    )


def reply_likelihood(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the probability of an owner reply within an hour for each incoming message on or after ``start_date``."""
    return replies.predict_replies(
        read_archives(spark, data_dir), day_to_raw_date(start_date)
    )


def contact_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts into five segments by message volume and messaging patterns."""
    return segments.cluster_contacts(read_archives(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast daily message volume per service for four weeks from ``start_date``, alongside the actuals."""
    return forecast.daily_volume_forecast(
        read_table(spark, data_dir, "messages"), start_date
    )


def conversation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer conversation topics and each chat's topic distribution."""
    return topics.infer_chat_topics(read_archives(spark, data_dir))
