"""Queries that count, rank and search contacts and chats."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators import contacts, search
from chatstrata.operators.keywords import get_watch_terms
from chatstrata.sources.tables import read_archives, read_table


def contact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's message count, count of messages with stored text and latest message date."""
    return contacts.contact_stats(read_archives(spark, data_dir))


def active_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for handles with at least one message."""
    return contacts.get_active_contacts(read_archives(spark, data_dir))


def top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 contacts by message count in each archive."""
    return contacts.get_top_contacts(read_archives(spark, data_dir))


def contact_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handles that match each watchlist contact term, across all archives."""
    terms = get_watch_terms(read_table(spark, data_dir, "watch_terms"), "contact")
    return search.filter_contacts(read_table(spark, data_dir, "handles"), terms)


def contact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching contacts by message count for each search request."""
    return search.search_contacts(
        read_archives(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact selected for each search request, or the reason none was selected."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.select_contacts(read_archives(spark, data_dir), requests).drop(
        "message_limit"
    )


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directory of addresses across all archives, with their message counts."""
    return contacts.build_contact_directory(read_archives(spark, data_dir))


def chat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chat's members, messages, attachments and active period."""
    return contacts.chat_summary(read_archives(spark, data_dir))


def group_sender_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the actual author of each group chat message, which timelines attribute to the selected contact."""
    return contacts.resolve_group_authors(read_archives(spark, data_dir))
