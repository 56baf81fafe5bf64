"""Queries that track archive changes through snapshots and the update feed."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.functions.text import recover_text
from chatstrata.jobs import maintenance
from chatstrata.operators.keywords import get_watch_terms
from chatstrata.operators.snapshots import diff_snapshots
from chatstrata.plans import get_output_store
from chatstrata.schemas import MESSAGE_KEY
from chatstrata.sources.tables import read_archives, read_table


def snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all snapshots of each owner's archive into a single history that retains deleted messages."""
    messages = read_table(spark, data_dir, "messages")
    archive_list = read_table(spark, data_dir, "archive_list")
    return maintenance.merge_snapshots(
        messages, archive_list, get_output_store(spark, output_dir)
    ).select(
        "owner_id",
        *MESSAGE_KEY,
        "guid",
        "date",
        recover_text().alias("extracted_text"),
        "copy_count",
        "in_latest"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages added, removed or edited between consecutive snapshots of an owner's archive."""
    return diff_snapshots(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "archive_list"),
    )


def message_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the update feed to the messages, write the merged table and return its rows."""
    messages = read_table(spark, data_dir, "messages")
    feed = read_table(spark, data_dir, "message_updates")
    return maintenance.upsert_messages(
        messages, feed, get_output_store(spark, output_dir)
    ).select(
        *MESSAGE_KEY,
        "update_id",
        "guid",
        "date",
        "date_read",
        "is_from_me",
        recover_text().alias("extracted_text")
    )


def message_text_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edit and deletion history of each updated message, with each version's validity period."""
    messages = read_table(spark, data_dir, "messages")
    feed = read_table(spark, data_dir, "message_updates")
    return maintenance.record_text_history(
        messages, feed, get_output_store(spark, output_dir)
    )


def contact_stats_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored contact statistics from the update feed and report the changes."""
    feed = read_table(spark, data_dir, "message_updates")
    return maintenance.refresh_contact_stats(
        read_archives(spark, data_dir), feed, get_output_store(spark, output_dir)
    )


def contact_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of all archives excluding contacts with watchlist addresses, and count the removed rows."""
    terms = get_watch_terms(read_table(spark, data_dir, "watch_terms"), "address")
    return maintenance.erase_contacts(
        read_archives(spark, data_dir), terms, get_output_store(spark, output_dir)
    )
