"""Queries that reconstruct conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.functions.content import sender
from chatstrata.operators import links, threads, timeline
from chatstrata.schemas import CONTACT_KEY
from chatstrata.sources.tables import read_archives, read_table


def contact_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's full ordered timeline, with recovered text, formatted date and sender."""
    return timeline.build_timelines(read_archives(spark, data_dir)).select(
        *CONTACT_KEY,
        "seq",
        "message_id",
        "contact_identifier",
        "date",
        "readable_date",
        "sender",
        "service",
        "extracted_text",
        "display_text",
    )


def timeline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sequence number in each contact's timeline, without message content."""
    return timeline.build_timelines(read_archives(spark, data_dir)).select(
        *CONTACT_KEY, "seq", "message_id", "date"
    )


def sender_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender shown for each message in a contact's timeline: ``Me`` or that contact."""
    archives = read_archives(spark, data_dir)
    contact_messages_df = links.get_contact_messages(
        archives, archives.messages, "contact_identifier"
    )
    return contact_messages_df.select(
        *CONTACT_KEY, "message_id", sender().alias("sender")
    )


def timeline_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's first five messages as formatted lines."""
    return timeline.build_previews(read_archives(spark, data_dir))


def contact_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages of each request's selected contact, up to the request's limit."""
    requests_df = read_table(spark, data_dir, "search_requests")
    return timeline.get_requested_messages(
        read_archives(spark, data_dir), requests_df
    ).select(
        "request_id",
        "seq",
        *CONTACT_KEY,
        "message_id",
        "text",
        F.hex("attributedbody").alias("attributedbody_hex"),
        F.hex("payload_data").alias("payload_hex"),
        "date",
        "date_read",
        "date_delivered",
        "is_from_me",
        "service",
        "account",
        "subject",
        "cache_has_attachments",
        "balloon_bundle_id",
        "associated_message_type",
        F.hex("message_summary_info").alias("summary_hex"),
        "contact_identifier",
        "uncanonicalized_id",
    )


def merged_contact_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timeline per address, merging handles that differ only in service or formatting."""
    return timeline.merge_timelines(read_archives(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply with its parent, thread root, depth and thread size."""
    return threads.resolve_reply_threads(read_table(spark, data_dir, "messages"))


def reaction_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active reactions on each message, with that message's text."""
    return threads.reaction_tally(read_table(spark, data_dir, "messages"))
