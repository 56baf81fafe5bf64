"""Queries that extract readable text from message text and blob columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.functions.text import strip_to_null
from chatstrata.operators import mentions, payloads, recovery, rich_text
from chatstrata.schemas import MESSAGE_KEY, TABLES
from chatstrata.sources.tables import read_table


def text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's extracted text and its source: stored text, rich text or payload."""
    recovered_df = recovery.with_text(read_table(spark, data_dir, "messages"))
    return recovered_df.select(*MESSAGE_KEY, "extracted_text", "text_source")


def display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's recovered text, falling back to a placeholder for its content kind."""
    display_df = recovery.with_display_text(read_table(spark, data_dir, "messages"))
    return display_df.select(*MESSAGE_KEY, "content_kind", "display_text")


def plain_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each message's stored text, converting empty results to null."""
    return read_table(spark, data_dir, "messages").select(
        *MESSAGE_KEY, strip_to_null("text").alias("clean_text")
    )


def blob_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the kind and text of each blob, even where stored text takes precedence in timelines."""
    return recovery.extract_blob_texts(read_table(spark, data_dir, "messages"))


def rich_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the longest run of printable characters from each rich-text blob."""
    return (
        blob_text_recovery(spark, data_dir)
        .filter(F.col("blob_kind") == "rich")
        .drop("blob_kind")
    )


def utf8_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the blobs that are valid UTF-8 and not rich text."""
    return (
        blob_text_recovery(spark, data_dir)
        .filter(F.col("blob_kind") == "utf8")
        .drop("blob_kind")
    )


def rich_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full string of each rich-text body, including text that printable-run recovery misses."""
    decoded_df = rich_text.with_decoded_text(read_table(spark, data_dir, "messages"))
    return decoded_df.select(*MESSAGE_KEY, "status", "decoded_text")


def rich_text_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much rich text printable-run recovery drops, truncates or adds noise to in each archive."""
    return rich_text.audit_text_loss(read_table(spark, data_dir, "messages"))


def rich_text_attributes(
    spark: SparkSession, data_dir: str, table: str = "messages"
) -> DataFrame:
    """Extract links, mentions and attachments from rich text, with the text span each applies to."""
    return rich_text.extract_attributes(read_table(spark, data_dir, table))


def app_payload_decode(
    spark: SparkSession, data_dir: str, table: str = "messages"
) -> DataFrame:
    """Decode link previews, payments, polls and other app payloads into readable content."""
    return payloads.decode_payloads(
        read_table(spark, data_dir, table).to(TABLES["messages"])
    )


def mentioned_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts mentioned in each archive's rich text, with mention count, name used and handle, if any."""
    return mentions.mentioned_contacts(
        _read_all_blobs(spark, data_dir), read_table(spark, data_dir, "handles")
    )


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target hosts of rich-text links, and how often the link text is a label or another host's URL."""
    return mentions.link_targets(_read_all_blobs(spark, data_dir))


def _read_all_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    rich_messages_df = read_table(spark, data_dir, "rich_messages")
    return (
        read_table(spark, data_dir, "messages")
        .select(rich_messages_df.columns)
        .union(rich_messages_df)
    )
