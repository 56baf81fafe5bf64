"""Streaming jobs for new archive files and messages. Each message arrives once; edits go through the update feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstrata.archives import Archives, build_archive_filter
from chatstrata.functions import content
from chatstrata.functions.dates import readable_date
from chatstrata.jobs.ingest import ingest_into_commit
from chatstrata.operators import links
from chatstrata.operators.diagnostics import profile_content
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import ARCHIVE_KEY, CHAT_KEY, CONTACT_KEY, MESSAGE_KEY
from chatstrata.sinks.scratch import materialize
from chatstrata.sinks.store import Commit, Store
from chatstrata.streaming.runner import start

PROFILES = "archive_profiles"
TIMELINE_ENTRIES = "timeline_entries"
INBOX = "inbox"
PLACED_MESSAGES = "placed_messages"


def ingest_files(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest new files as ``jobs.ingest`` does, and upsert each file's status and counts into ``PROFILES``."""

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        ingest_result = ingest_into_commit(batch, commit)
        statuses = ingest_result.report.select("archive_id", "status")
        profiles = statuses.join(
            profile_content(ingest_result.archives.messages, statuses), ARCHIVE_KEY
        )
        commit.upsert(PROFILES, profiles, ARCHIVE_KEY)

    return start(files, store, write_batch, interval)


def append_timelines(
    messages: DataFrame, archives: Archives, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each new message to ``TIMELINE_ENTRIES``, once per contact linked to it in ``archives``."""

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        new_messages = materialize(batch)
        entries = links.get_contact_messages(
            _filter_archives_to_batch(new_messages, archives),
            new_messages,
            "contact_identifier",
        ).select(
            *CONTACT_KEY,
            "message_id",
            "date",
            readable_date().alias("readable_date"),
            content.sender().alias("sender"),
            "display_text",
        )
        commit.append(TIMELINE_ENTRIES, entries)

    decoded_messages = messages.select(
        *MESSAGE_KEY, "date", "is_from_me", content.display_text().alias("display_text")
    )
    return start(decoded_messages, store, write_batch, interval)


def maintain_inbox(
    messages: DataFrame, archives: Archives, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each contact's message counts and latest message (by date, not arrival order) in ``INBOX``.

    Each micro-batch is aggregated per chat, joined to the chat members, and merged with those contacts' existing rows.
    A message is counted once per join path to the contact.
    """
    last_message = F.struct("last_message_date", "last_message_id", "last_display_text")

    def aggregate_stats(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(keys)
            .agg(
                F.sum("message_count").alias("message_count"),
                F.sum("text_message_count").alias("text_message_count"),
                F.max(last_message).alias("latest"),
            )
            .select(
                "*",
                "latest.last_message_id",
                "latest.last_message_date",
                "latest.last_display_text",
            )
            .drop("latest")
        )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        new_messages = materialize(batch)
        archive_filter = build_archive_filter(new_messages)
        affected_archives = archives.narrowed_by(archive_filter)
        chat_stats = aggregate_stats(
            links.join_placements(affected_archives, new_messages), CHAT_KEY
        )
        contact_stats = aggregate_stats(
            skew_join(
                links.get_valid_memberships(affected_archives), chat_stats, CHAT_KEY
            ),
            CONTACT_KEY,
        )
        if commit.store.has_table(INBOX):
            contact_stats = materialize(contact_stats)
            existing_stats = archive_filter(
                commit.store.read_current(INBOX, CONTACT_KEY)
            ).join(contact_stats, CONTACT_KEY, "left_semi")
            contact_stats = aggregate_stats(
                contact_stats.unionByName(existing_stats), CONTACT_KEY
            )
        commit.upsert(INBOX, contact_stats, CONTACT_KEY)

    message_stats = messages.select(
        *MESSAGE_KEY,
        F.lit(1).alias("message_count"),
        content.has_stored_text().cast("int").alias("text_message_count"),
        F.col("date").alias("last_message_date"),
        F.col("message_id").alias("last_message_id"),
        content.display_text().alias("last_display_text"),
    )
    return start(message_stats, store, write_batch, interval)


def join_message_placements(
    messages: DataFrame,
    placements: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Join messages to their chat placements as both arrive, appending one row per pair to ``PLACED_MESSAGES``.

    Either side may be arbitrarily late, so the stream-stream join keeps both in state indefinitely.
    """
    decoded_messages = messages.select(
        *MESSAGE_KEY, "date", content.display_text().alias("display_text")
    )
    chat_messages = (
        placements.dropna()
        .dropDuplicates()
        .join(decoded_messages, MESSAGE_KEY)
        .select(
            *CHAT_KEY,
            "message_id",
            readable_date().alias("readable_date"),
            "display_text",
        )
    )
    return start(
        chat_messages,
        store,
        lambda batch, commit: commit.append(PLACED_MESSAGES, batch),
        interval,
    )


def _filter_archives_to_batch(batch: DataFrame, archives: Archives) -> Archives:
    """Filter the archives to the batch's chat-message links, so unrelated links do not fan out to chat members."""
    archives = archives.narrowed_to(batch)
    return replace(
        archives,
        chat_message_join=skew_join(
            archives.chat_message_join, batch, MESSAGE_KEY, "left_semi"
        ),
    )
