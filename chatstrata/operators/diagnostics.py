"""Diagnostics for message content: storage location, text recovery rates, and messages with missing text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import content, dates
from chatstrata.functions.basics import or_zero
from chatstrata.functions.text import recover_text
from chatstrata.operators import links
from chatstrata.operators.recovery import with_text
from chatstrata.operators.timeline import get_earliest_messages
from chatstrata.scaling.ranking import top_per_group
from chatstrata.schemas import ARCHIVE_KEY, CONTACT_KEY, MESSAGE_KEY

DEFAULT_EMPTY_LIMIT = 10

# Longer payloads are reported by size only.
MAX_SHOWN_PAYLOAD_BYTES = 199

# Maps each content kind to its count column in the recovery summary.
_KIND_COUNTS = {
    "text": "readable_messages",
    "attachment": "attachment_messages",
    "app": "app_messages",
    "reaction": "reaction_messages",
    "none": "blank_messages",
}


def profile_content(messages: DataFrame, archive_ids: DataFrame) -> DataFrame:
    """Count each archive's messages by where their content is stored. Listed archives with no messages get zeros."""
    counts = {
        "message_total": F.count("*"),
        "with_text": F.count_if(content.has_stored_text()),
        "null_text": F.count_if(F.col("text").isNull()),
        "empty_text": F.count_if(F.col("text") == ""),
        "with_attributedbody": F.count("attributedbody"),
        "with_payload": F.count("payload_data"),
        "readable_messages": F.count("extracted_text"),
    }
    return (
        messages.withColumn("extracted_text", recover_text())
        .groupBy(ARCHIVE_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(archive_ids.select(ARCHIVE_KEY), ARCHIVE_KEY, "full")
        .select("archive_id", *map(or_zero, counts))
    )


def kind_count_measures() -> dict[str, links.Measure]:
    """Return the count measures for the recovery summary. They require a ``content_kind`` column."""
    by_kind = {
        name: links.count_measure(F.col("content_kind") == kind)
        for kind, name in _KIND_COUNTS.items()
    }
    return {"timeline_messages": links.count_measure(), **by_kind}


def recovery_summary(archives: Archives) -> DataFrame:
    """Count readable messages and each other content kind for every contact that has messages."""
    content_kinds = archives.messages.select(
        *MESSAGE_KEY, content.content_kind().alias("content_kind")
    )
    return links.aggregate_by_contact(archives, content_kinds, **kind_count_measures())


def filter_missing_text(messages: DataFrame) -> DataFrame:
    """Return messages whose text column is null or empty, even if the text is recoverable from a blob."""
    return messages.filter(F.col("text").isNull() | (F.col("text") == ""))


def diagnostic_columns() -> list[Column | str]:
    """Return the columns used to diagnose messages with missing text."""
    payload_length = F.coalesce(F.length("payload_data"), F.lit(0)).cast("long")
    return [
        "message_id",
        "date",
        content.has_attachments().alias("has_attachments"),
        "balloon_bundle_id",
        "associated_message_type",
        "service",
        "text",
        F.hex("attributedbody").alias("attributedbody_hex"),
        payload_length.alias("payload_length"),
        F.when(
            payload_length.between(1, MAX_SHOWN_PAYLOAD_BYTES), F.hex("payload_data")
        ).alias("payload_hex"),
    ]


def empty_message_report(
    archives: Archives, limit: int | None = DEFAULT_EMPTY_LIMIT
) -> DataFrame:
    """Return diagnostics for each contact's earliest messages without stored text, counting every join path.

    A ``limit`` that is None or negative returns all rows.
    """
    limit = None if limit is None or limit < 0 else limit
    earliest = get_earliest_messages(
        archives, filter_missing_text(archives.messages), limit, count_repeats=True
    )
    return earliest.select(
        *CONTACT_KEY, F.col("seq").cast("int"), *diagnostic_columns()
    )


def compute_missing_text_trend(messages: DataFrame) -> DataFrame:
    """Count messages by text source per month and service, with a per-service rollup under the month ``all``."""
    source = F.col("text_source")
    counts = {
        "message_count": F.count("*"),
        "from_text": F.count_if(source == "text"),
        "from_attributedbody": F.count_if(source == "attributedbody"),
        "from_payload": F.count_if(source == "payload_data"),
        "unreadable": F.count_if(source.isNull()),
    }
    month = F.when(dates.is_known("date"), F.trunc(dates.utc_day(), "month"))
    monthly = (
        with_text(messages)
        .groupBy(month.alias("month"), content.service_name().alias("service"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    periods = F.array(
        F.coalesce(dates.month_label("month"), F.lit(dates.UNKNOWN_DATE)), F.lit("all")
    )
    return (
        monthly.withColumn("month", F.explode(periods))
        .groupBy("month", "service")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "readable_share",
            (F.col("message_count") - F.col("unreadable")) / F.col("message_count"),
        )
    )


def profile_payload_formats(messages: DataFrame) -> DataFrame:
    """Profile the payloads of messages without stored text by app and first byte, with a short example."""
    size = F.length("payload_data").cast("long")
    payloads = (
        filter_missing_text(messages)
        .filter(size > 0)
        .select(
            content.message_type().alias("message_type"),
            F.hex(F.substring("payload_data", 1, 1)).alias("signature"),
            "archive_id",
            recover_text().isNull().alias("unreadable"),
            size.alias("size"),
            F.when(
                size <= MAX_SHOWN_PAYLOAD_BYTES, F.struct(*MESSAGE_KEY, "payload_data")
            ).alias("example"),
        )
    )
    return payloads.groupBy("message_type", "signature").agg(
        F.count("*").alias("message_count"),
        F.count_distinct("archive_id").alias("archive_count"),
        F.count_if("unreadable").alias("unreadable_count"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.hex(F.min("example")["payload_data"]).alias("example_hex"),
    )


def sample_unreadable_messages(
    messages: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of unreadable messages, stratified by service and content kind.

    Sampling is uniform within each stratum, and the weights sum to the stratum size.
    """
    stratum_key = ["service", "content_kind"]
    unreadable = messages.filter(recover_text().isNull()).select(
        *MESSAGE_KEY,
        content.service_name().alias("service"),
        content.textless_kind().alias("content_kind")
    )
    sampling_hash = F.xxhash64(F.lit(seed), *MESSAGE_KEY)
    sample = top_per_group(
        unreadable, stratum_key, [sampling_hash, *MESSAGE_KEY], per_stratum
    )
    stratum_sizes = unreadable.groupBy(stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample.join(stratum_sizes, stratum_key).select(
        *unreadable.columns, "stratum_size", weight.alias("weight")
    )
