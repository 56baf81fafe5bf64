"""Queries that search and analyze message text."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.jobs.reports import export_passages
from chatstrata.operators import keywords
from chatstrata.plans import get_output_store
from chatstrata.sources.tables import read_archives, read_table


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose recovered text contains a watchlist phrase, including text stored only in blobs."""
    phrases = keywords.get_watch_terms(
        read_table(spark, data_dir, "watch_terms"), "text"
    )
    return keywords.find_phrase_matches(
        read_table(spark, data_dir, "messages"), phrases
    ).drop("term")


def keyword_context_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each watchlist phrase match with the two messages before and after it in its chat."""
    phrases = keywords.get_watch_terms(
        read_table(spark, data_dir, "watch_terms"), "text"
    )
    return export_passages(
        read_archives(spark, data_dir), phrases, get_output_store(spark, output_dir)
    )


def contact_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive words in each contact's conversation."""
    return keywords.find_distinctive_words(read_archives(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all recovered text."""
    return keywords.find_frequent_words(read_table(spark, data_dir, "messages"))


def shared_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link count and archive count for each URL host found in messages."""
    return keywords.aggregate_linked_hosts(read_table(spark, data_dir, "messages"))
