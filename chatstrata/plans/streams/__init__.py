"""Streaming queries that process all available input and return the resulting table.

When rerun with the same ``output_dir``, they process only files added to the data directory since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators.keywords import get_watch_terms
from chatstrata.plans import get_output_store
from chatstrata.schemas import ARCHIVE_KEY, CONTACT_KEY, MESSAGE_KEY
from chatstrata.sources.tables import read_archives, read_table, stream_table
from chatstrata.streaming import arrivals, feed


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest archive files as they arrive and profile each file's content."""
    store = get_output_store(spark, output_dir)
    arrivals.ingest_files(
        stream_table(spark, data_dir, "archive_files"), store
    ).awaitTermination()
    return store.read_current(arrivals.PROFILES, ARCHIVE_KEY)


def stream_timeline_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new messages to the timelines of all linked contacts."""
    store = get_output_store(spark, output_dir)
    archives = read_archives(spark, data_dir)
    arrivals.append_timelines(
        stream_table(spark, data_dir, "messages"), archives, store
    ).awaitTermination()
    return store.read(arrivals.TIMELINE_ENTRIES)


def stream_contact_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each contact's message counts and latest message as messages arrive."""
    store = get_output_store(spark, output_dir)
    archives = read_archives(spark, data_dir)
    arrivals.maintain_inbox(
        stream_table(spark, data_dir, "messages"), archives, store
    ).awaitTermination()
    return store.read_current(arrivals.INBOX, CONTACT_KEY)


def stream_message_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the message stream with the stream of chat placements (``chat_message_join`` rows)."""
    store = get_output_store(spark, output_dir)
    messages = stream_table(spark, data_dir, "messages")
    placements = stream_table(spark, data_dir, "chat_message_join")
    arrivals.join_message_placements(messages, placements, store).awaitTermination()
    return store.read(arrivals.PLACED_MESSAGES)


def stream_message_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of each message in the update feed."""
    store = get_output_store(spark, output_dir)
    feed.maintain_message_states(
        stream_table(spark, data_dir, "message_updates"), store
    ).awaitTermination()
    return store.read_current(feed.MESSAGE_STATES, MESSAGE_KEY).select(
        *MESSAGE_KEY,
        "update_id",
        "captured_us",
        "deleted",
        "display_text",
        "update_count"
    )


def stream_hourly_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly update feed metrics for volume, invalid updates and text recovery."""
    store = get_output_store(spark, output_dir)
    feed.maintain_hourly_metrics(
        stream_table(spark, data_dir, "message_updates"), store
    ).awaitTermination()
    return store.read_current(feed.HOURS, feed.HOUR_KEY)


def stream_chat_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track activity sessions per chat from the update feed."""
    store = get_output_store(spark, output_dir)
    feed.track_sessions(
        stream_table(spark, data_dir, "message_updates"), store
    ).awaitTermination()
    return store.read_current(feed.SESSIONS, feed.SESSION_KEY)


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a single alert when a new or edited message contains a watchlist phrase."""
    store = get_output_store(spark, output_dir)
    phrases = get_watch_terms(read_table(spark, data_dir, "watch_terms"), "text")
    feed.raise_alerts(
        stream_table(spark, data_dir, "message_updates"), phrases, store
    ).awaitTermination()
    return store.read(feed.ALERTS)
