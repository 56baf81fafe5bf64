"""Chat transcripts with resolved authors, complete text, replies and reactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chatstrata.archives import Archives
from chatstrata.functions.content import is_outgoing, sender
from chatstrata.functions.dates import readable_date
from chatstrata.operators import links, threads
from chatstrata.operators.rich_text import with_complete_text
from chatstrata.scaling.joins import KEY_HASH, skew_join, with_key_hash
from chatstrata.scaling.ordering import (
    SLICE,
    materialize_if_sliced,
    position,
    slice_large_groups,
    with_window_columns,
)
from chatstrata.schemas import (
    ARCHIVE_KEY,
    CHAT_KEY,
    CONTACT_KEY,
    INTEGER,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    TEXT,
    schema_of,
)
from chatstrata.sinks.scratch import materialize

ENTRY_SCHEMA = schema_of(
    archive_id=TEXT,
    chat_id=INTEGER,
    seq=INTEGER,
    message_id=INTEGER,
    readable_date=TEXT,
    sender=TEXT,
    message=TEXT,
    parent_id=INTEGER,
    reactions=ArrayType(schema_of(type=INTEGER, count=INTEGER)),
)


def transcripts(archives: Archives, zone: str = "UTC") -> DataFrame:
    """Return each chat's distinct messages with ``ENTRY_SCHEMA`` columns, numbered oldest first and sliced by chat.

    ``sender`` is ``Me`` or the address of the message's own handle, if it exists. ``parent_id`` is the message
    replied to, and ``reactions`` counts active reactions by type. Reactions also appear as messages.
    Each message is shuffled twice: by message key to join its details and chats, then by chat for numbering. Rows
    retain their ``KEY_HASH``, which avoids a third shuffle when writing them to files.
    """
    messages = with_complete_text(
        slice_large_groups(archives.messages, ARCHIVE_KEY, MESSAGE_ORDER)
    )
    enriched = messages.select(
        *MESSAGE_KEY,
        SLICE,
        "date",
        "is_from_me",
        F.col("complete_text").alias("message")
    )

    incoming = archives.messages.filter(~is_outgoing()).select(
        *MESSAGE_KEY, "handle_id"
    )
    authors = skew_join(
        incoming, archives.handles.select(*CONTACT_KEY, "id"), CONTACT_KEY
    ).drop("handle_id")
    targets = materialize(threads.find_referenced_messages(archives.messages))
    reaction = F.struct(
        F.col("reaction_type").alias("type"), F.col("reaction_count").alias("count")
    )
    reactions = (
        threads.count_active_reactions(archives.messages, targets)
        .dropna(subset="target_message_id")
        .groupBy("archive_id", F.col("target_message_id").alias("message_id"))
        .agg(F.sort_array(F.collect_list(reaction)).alias("reactions"))
    )
    # Replies and reactions are sparse. Pre-join them so the join with the text needs one extra sort buffer, not two.
    thread_details = threads.resolve_reply_parents(archives.messages, targets).join(
        reactions, MESSAGE_KEY, "full"
    )
    enriched = enriched.join(authors, MESSAGE_KEY, "left").join(
        thread_details, MESSAGE_KEY, "left"
    )
    enriched = enriched.withColumn("sender", sender("id")).drop("is_from_me", "id")

    chat_messages = materialize_if_sliced(
        links.get_chat_messages(archives, enriched, in_place=True)
    )
    sliced = with_key_hash(
        slice_large_groups(chat_messages, CHAT_KEY, MESSAGE_ORDER), [*CHAT_KEY, SLICE]
    )
    numbered = with_window_columns(sliced, CHAT_KEY, MESSAGE_ORDER, seq=position())
    display_columns = {
        "readable_date": readable_date(zone=zone),
        "reactions": F.coalesce("reactions", F.array()),
    }
    return numbered.withColumns(display_columns).select(
        *ENTRY_SCHEMA.names, "date", SLICE, KEY_HASH
    )


def get_chat_metadata(archives: Archives) -> DataFrame:
    """Return each chat with its ``display_name`` and a ``members`` array of handle IDs and addresses."""
    members_agg = F.sort_array(
        F.collect_set(F.struct("handle_id", "contact_identifier"))
    ).alias("members")
    members = (
        links.get_valid_memberships(archives, "contact_identifier")
        .groupBy(CHAT_KEY)
        .agg(members_agg)
    )
    return archives.chats.join(members, CHAT_KEY, "left").withColumn(
        "members", F.coalesce("members", F.array())
    )
