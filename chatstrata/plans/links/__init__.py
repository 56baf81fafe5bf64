"""Queries over the links between contacts and messages."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators import audits, links
from chatstrata.schemas import CONTACT_KEY
from chatstrata.sources.tables import read_archives


def contact_message_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contact-chat-message join paths, including duplicates."""
    return links.paths(read_archives(spark, data_dir))


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all join paths, plus unmatched rows for contacts without chats or messages."""
    return links.compute_contact_coverage(read_archives(spark, data_dir))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct contact-message pairs with the number of join paths for each."""
    archives = read_archives(spark, data_dir)
    return links.get_contact_messages(archives, archives.messages).select(
        *CONTACT_KEY, "message_id", "path_count"
    )


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's dangling and duplicate links by finding."""
    return audits.audit_links(read_archives(spark, data_dir))


def unreachable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages missing from all timelines and exports, with the reason for each."""
    return audits.find_unreachable_messages(read_archives(spark, data_dir))
