"""Operators for the change feed of inserted, updated and deleted messages.

Updates are delivered at least once and may arrive out of order. A ``put`` contains the full new row. Conflicts
are resolved per message by last-write-wins on capture time, so applying a feed is idempotent.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.dates import timestamp_to_unix_micros
from chatstrata.functions.text import recover_text
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.ordering import (
    next_row,
    position,
    previous_row,
    slice_large_groups,
    with_window_columns,
)
from chatstrata.scaling.ranking import first_per_group
from chatstrata.schemas import (
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_CONTENT_FIELDS,
    MESSAGE_KEY,
)
from chatstrata.sinks.scratch import materialize


def rejection_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    is_known_kind = F.coalesce(F.col("change_kind").isin("put", "delete"), F.lit(False))
    return F.when(F.col("message_id").isNull(), "missing_message_id").when(
        ~is_known_kind, "unknown_change_kind"
    )


def is_put() -> Column:
    """Return whether an update is a valid put."""
    return F.col("message_id").isNotNull() & (F.col("change_kind") == "put")


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates, including duplicate deliveries."""
    return updates.filter(rejection_reason().isNull())


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates with their rejection ``reason``, deduplicated by ``update_id``."""
    return (
        updates.withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .dropDuplicates(["update_id"])
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each message."""
    return first_per_group(
        get_valid_updates(updates),
        MESSAGE_KEY,
        [F.desc("captured_at"), F.desc("update_id")],
    )


def apply_to_messages(messages: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_updates``. ``update_id`` is a row's source put, if any."""
    columns = [*MESSAGE_KEY, *MESSAGE_CONTENT_FIELDS]
    unchanged = messages.select(columns).join(latest_updates, MESSAGE_KEY, "left_anti")
    return unchanged.unionByName(
        latest_updates.filter(is_put()).select(*columns, "update_id"),
        allowMissingColumns=True,
    )


def apply_to_archives(archives: Archives, latest_updates: DataFrame) -> Archives:
    """Apply the output of ``get_latest_updates`` to the archives. A put also links its message to the given chat."""
    placement_key = [*CHAT_KEY, "message_id"]
    put_placements = latest_updates.filter(is_put()).select(placement_key).dropna()
    existing = skew_join(
        archives.chat_message_join, put_placements, placement_key, "left_semi"
    ).distinct()
    return replace(
        archives,
        messages=apply_to_messages(archives.messages, latest_updates).drop("update_id"),
        chat_message_join=archives.chat_message_join.unionByName(
            put_placements.join(existing, placement_key, "left_anti")
        ),
    )


def find_affected_contacts(archives: Archives, latest_updates: DataFrame) -> DataFrame:
    """Return contacts whose timelines may change: the members of any chat affected by ``latest_updates``."""
    linked_chats = skew_join(
        archives.chat_message_join, latest_updates, MESSAGE_KEY, "left_semi"
    ).select(CHAT_KEY)
    affected_chats = linked_chats.unionByName(
        latest_updates.select(CHAT_KEY)
    ).distinct()
    return (
        skew_join(archives.chat_handle_join, affected_chats, CHAT_KEY, "left_semi")
        .select(CONTACT_KEY)
        .distinct()
    )


def text_history(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 text history of each updated message, starting from its ingested row.

    Updates that change neither the text nor the deleted flag do not create a new version.
    """
    changes = (
        get_valid_updates(updates)
        .select(
            *MESSAGE_KEY,
            timestamp_to_unix_micros("captured_at").alias("valid_from_us"),
            "update_id",
            (~is_put()).alias("deleted"),
            F.when(is_put(), recover_text()).alias("extracted_text"),
        )
        .distinct()
    )
    baseline = messages.select(
        *MESSAGE_KEY,
        F.lit(False).alias("deleted"),
        recover_text().alias("extracted_text"),
    )
    baseline = baseline.join(
        get_valid_updates(updates).select(MESSAGE_KEY).distinct(),
        MESSAGE_KEY,
        "left_semi",
    )
    order_by = ["valid_from_us", "update_id"]
    states = slice_large_groups(
        materialize(changes.unionByName(baseline, allowMissingColumns=True)),
        MESSAGE_KEY,
        order_by,
    )

    states = with_window_columns(
        states,
        MESSAGE_KEY,
        order_by,
        before=previous_row(*order_by, "deleted", "extracted_text"),
    )
    is_unchanged = F.col("deleted").eqNullSafe(F.col("before.deleted"))
    is_unchanged &= F.col("extracted_text").eqNullSafe(F.col("before.extracted_text"))
    return with_window_columns(
        states.filter(~is_unchanged),
        MESSAGE_KEY,
        order_by,
        version=position(),
        after=next_row(*order_by),
    ).select(
        *MESSAGE_KEY,
        "version",
        "deleted",
        "extracted_text",
        "valid_from_us",
        F.col("after.valid_from_us").alias("valid_to_us"),
    )
