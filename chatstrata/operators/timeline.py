"""Chronological message timelines per contact.

A timeline contains the deduplicated messages from all of a contact's chats, oldest first. ``sender`` is ``Me`` or
the contact, so it may not be the actual author in group chats; use ``contacts.resolve_group_authors`` for that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import content
from chatstrata.functions.addresses import address
from chatstrata.functions.basics import div
from chatstrata.functions.dates import readable_date, unix_micros
from chatstrata.functions.text import recover_text
from chatstrata.operators import links
from chatstrata.operators.search import select_contacts
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.ordering import (
    SLICE,
    take_first_n_per_group,
    slice_large_groups,
)
from chatstrata.scaling.ranking import MAX_PUSHDOWN_LIMIT, top_per_group
from chatstrata.schemas import (
    ARCHIVE_KEY,
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_KEY,
    MESSAGE_ORDER,
)
from chatstrata.sinks.scratch import materialize

PREVIEW_LENGTH = 5

# Number of messages per page when joining requests to timelines.
_PAGE_SIZE = 256


def build_timelines(
    archives: Archives,
    limit: int | None = None,
    zone: str = "UTC",
    contact_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each contact's messages, numbered by ``seq``, with both raw and display columns.

    A positive ``limit`` keeps only the oldest messages. Dates are formatted in ``zone``.
    ``contact_columns`` lists handle columns, such as ``uncanonicalized_id``, to include alongside the identifier.

    Text is recovered once per message, before the fan-out to chat members. Select only the columns
    you need so that the rest, especially blobs, are pruned before the shuffle.
    """
    messages = slice_large_groups(archives.messages, ARCHIVE_KEY, MESSAGE_ORDER)
    messages = messages.withColumn("extracted_text", recover_text())
    entries = links.get_contact_messages(
        archives, messages, "contact_identifier", *contact_columns
    )
    return take_first_n_per_group(
        entries,
        CONTACT_KEY,
        MESSAGE_ORDER,
        limit if limit and limit > 0 else None,
        "seq",
    ).withColumns(
        {
            "display_text": content.display_text("extracted_text"),
            "sent_at": F.timestamp_micros(unix_micros("date")),
            "readable_date": readable_date(zone=zone),
            "sender": content.sender(),
        }
    )


def get_earliest_messages(
    archives: Archives, messages: DataFrame, limit: int | None, count_repeats: bool
) -> DataFrame:
    """Return each contact's earliest ``limit`` rows of ``messages`` (all if None), numbered by ``seq``.

    With ``count_repeats``, a message counts once per join path. A contact's earliest messages must also be
    among the earliest in their chats, so the limit can be pushed down to each chat before the fan-out to members.
    """
    placements = archives.chat_message_join
    members = links.get_valid_memberships(archives, "contact_identifier")
    placements = placements if count_repeats else placements.distinct()
    dated_placements = skew_join(
        placements, messages.select(*MESSAGE_KEY, "date"), MESSAGE_KEY
    )
    if limit is not None and limit <= MAX_PUSHDOWN_LIMIT:
        earliest_per_chat = top_per_group(
            dated_placements, CHAT_KEY, MESSAGE_ORDER, limit
        ).drop("rank")
        candidates = skew_join(members, earliest_per_chat, CHAT_KEY).drop("chat_id")
    else:
        candidates = links.fan_out_to_members(archives, dated_placements, members).drop(
            "chat_id"
        )
    earliest_per_contact = take_first_n_per_group(
        candidates if count_repeats else candidates.distinct(),
        CONTACT_KEY,
        MESSAGE_ORDER,
        limit,
        "seq",
    )
    return skew_join(
        earliest_per_contact.drop("date"), messages.drop("handle_id"), MESSAGE_KEY
    )


def format_preview_lines(entries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Format numbered timeline entries as ``[date] sender: text``."""
    sender = F.coalesce(content.sender(), F.lit(content.MISSING_NAME))
    line = F.concat(
        F.lit("["),
        readable_date(zone=zone),
        F.lit("] "),
        sender,
        F.lit(": "),
        "display_text",
    )
    return entries.select(
        *CONTACT_KEY, F.col("seq").cast("int"), "message_id", line.alias("line")
    )


def build_previews(
    archives: Archives, length: int = PREVIEW_LENGTH, zone: str = "UTC"
) -> DataFrame:
    """Return each contact's first ``length`` messages as formatted preview lines."""
    messages = archives.messages.withColumn("display_text", content.display_text())
    return format_preview_lines(
        get_earliest_messages(archives, messages, length, count_repeats=False), zone
    )


def get_requested_messages(archives: Archives, requests: DataFrame) -> DataFrame:
    """Return the timeline of each request's selected contact, capped at ``message_limit`` if it is positive.

    Each timeline is built once and joined to the requests on contact and page. This spreads a frequently
    requested contact across tasks and avoids joining a request with a small limit to the entire timeline.
    """
    archives = archives.narrowed_to(requests)
    selected = materialize(
        select_contacts(archives, requests).filter(F.col("status") == "selected")
    )
    # A contact's join path count is an upper bound on its number of distinct messages.
    effective_limit = F.least(
        F.when(F.col("message_limit") > 0, F.col("message_limit")), "message_count"
    )
    pages = selected.select(
        "request_id",
        *CONTACT_KEY,
        effective_limit.alias("_wanted"),
        F.explode(F.sequence(F.lit(0), div(effective_limit, _PAGE_SIZE))).alias(
            "_page"
        ),
    )
    entries = build_timelines(
        archives.only_contacts(selected), contact_columns=["uncanonicalized_id"]
    )
    joined = skew_join(
        pages,
        entries.withColumn("_page", div("seq", _PAGE_SIZE)),
        [*CONTACT_KEY, "_page"],
    )
    return joined.filter(F.col("seq") <= F.col("_wanted")).drop("_page", "_wanted")


def merge_timelines(archives: Archives) -> DataFrame:
    """Build one timeline per archive and address, merging handles that differ only in service or formatting."""
    address_key = ["archive_id", "address"]
    members = (
        links.get_valid_memberships(archives, "contact_identifier")
        .groupBy(*CHAT_KEY, address("contact_identifier").alias("address"))
        .agg(F.min("handle_id").alias("handle_id"))
        .dropna(subset="address")
    )
    address_messages = (
        links.fan_out_to_members(archives, archives.chat_message_join, members)
        .groupBy(*address_key, "message_id")
        .agg(F.min("handle_id").alias("handle_id"))
    )
    messages = slice_large_groups(archives.messages, ARCHIVE_KEY, MESSAGE_ORDER).select(
        *MESSAGE_KEY,
        SLICE,
        "date",
        "is_from_me",
        content.display_text().alias("display_text"),
    )
    return take_first_n_per_group(
        skew_join(address_messages, messages, MESSAGE_KEY),
        address_key,
        MESSAGE_ORDER,
        None,
        "seq",
    ).select(
        *address_key,
        "seq",
        "message_id",
        "handle_id",
        readable_date().alias("readable_date"),
        content.sender("address").alias("sender"),
        "display_text",
    )
