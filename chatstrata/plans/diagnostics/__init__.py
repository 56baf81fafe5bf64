"""Queries that profile message content and diagnose missing text."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.jobs.reports import analyze_contacts
from chatstrata.operators import diagnostics
from chatstrata.plans import get_output_store
from chatstrata.schemas import CONTACT_KEY, MESSAGE_KEY
from chatstrata.sources.tables import read_archives, read_table


def content_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's messages by where their content is stored."""
    messages = read_table(spark, data_dir, "messages")
    archive_list = read_table(spark, data_dir, "archive_list")
    return diagnostics.profile_content(messages, archive_list).drop("readable_messages")


def message_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each archive, including those not linked to a chat."""
    return content_profile(spark, data_dir).select("archive_id", "message_total")


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contact's messages with readable text, with a breakdown of the rest by kind."""
    return diagnostics.recovery_summary(read_archives(spark, data_dir))


def empty_text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose stored text is null or empty."""
    return diagnostics.filter_missing_text(
        read_table(spark, data_dir, "messages")
    ).select(*MESSAGE_KEY, "date", "text")


def payload_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flag and blob diagnostics for each message without stored text."""
    empty_messages = diagnostics.filter_missing_text(
        read_table(spark, data_dir, "messages")
    )
    return empty_messages.select("archive_id", *diagnostics.diagnostic_columns())


def empty_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostics for each contact's ten earliest messages without stored text."""
    return diagnostics.empty_message_report(read_archives(spark, data_dir))


def earliest_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and dates of each contact's ten earliest messages without stored text."""
    return empty_message_report(spark, data_dir).select(
        *CONTACT_KEY, "seq", "message_id", "date"
    )


def contact_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the counts, readable text rate and earliest empty messages for each request's most active match."""
    requests = read_table(spark, data_dir, "search_requests")
    return analyze_contacts(
        read_archives(spark, data_dir), requests, get_output_store(spark, output_dir)
    )


def missing_text_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize text sources and unreadable messages by month and service, with subtotals."""
    return diagnostics.compute_missing_text_trend(
        read_table(spark, data_dir, "messages")
    )


def payload_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payloads of messages without stored text by app and first byte."""
    return diagnostics.profile_payload_formats(read_table(spark, data_dir, "messages"))


def unreadable_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of 50 unreadable messages per service and kind for manual review."""
    return diagnostics.sample_unreadable_messages(
        read_table(spark, data_dir, "messages")
    )
