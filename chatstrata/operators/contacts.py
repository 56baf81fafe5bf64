"""Message counts per contact, per address and per chat."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.addresses import address
from chatstrata.functions.basics import or_zero
from chatstrata.functions.content import (
    OWNER_NAME,
    has_attachments,
    has_stored_text,
    is_outgoing,
)
from chatstrata.functions.dates import has_valid_date
from chatstrata.functions.text import recover_text
from chatstrata.operators import links
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.ordering import take_first_n_per_group
from chatstrata.schemas import ARCHIVE_KEY, CHAT_KEY, CONTACT_KEY, MESSAGE_KEY

CONTACT_COLUMNS = ["contact_identifier", "uncanonicalized_id", "service"]
STAT_COLUMNS = ["message_count", "text_message_count", "last_message_date"]

DEFAULT_HIT_LIMIT = 50


def aggregate_path_stats(archives: Archives, *contact_columns: str) -> DataFrame:
    """Aggregate contact-chat-message join paths for each contact that has at least one.

    Returns the path count, the count of paths with stored text, and the latest raw date. Messages are
    pre-aggregated per chat to avoid fan-out when joining to chat members.
    """
    messages_df = archives.messages.select(
        *MESSAGE_KEY, "date", has_stored_text().alias("has_text")
    )
    chat_stats_df = (
        links.join_placements(archives, messages_df)
        .groupBy(CHAT_KEY)
        .agg(
            F.count("*").alias("paths"),
            F.count_if("has_text").alias("text_paths"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        skew_join(
            links.get_valid_memberships(archives, *contact_columns),
            chat_stats_df,
            CHAT_KEY,
        )
        .groupBy(*CONTACT_KEY, *contact_columns)
        .agg(
            F.sum("paths").alias("message_count"),
            F.sum("text_paths").alias("text_message_count"),
            F.max("last_date").alias("last_message_date"),
        )
    )


def get_active_contacts(archives: Archives) -> DataFrame:
    """Return the contacts that have messages, with their identifiers and join path statistics."""
    return aggregate_path_stats(archives, *CONTACT_COLUMNS)


def contact_stats(archives: Archives) -> DataFrame:
    """Return every contact with its join path statistics and an ``active`` flag for whether it has messages."""
    return (
        links.get_contacts(archives)
        .join(aggregate_path_stats(archives), CONTACT_KEY, "left")
        .select(
            *CONTACT_KEY,
            *CONTACT_COLUMNS,
            or_zero("message_count"),
            or_zero("text_message_count"),
            "last_message_date",
            F.col("message_count").isNotNull().alias("active"),
        )
    )


def rank_by_message_count(
    stats_df: DataFrame, keys: Sequence[str], limit: int | None
) -> DataFrame:
    """Rank contacts within each group by descending message count, breaking ties by handle id.

    Keeps the top ``limit`` contacts per group, or all of them if ``limit`` is None or negative.
    """
    limit = None if limit is None or limit < 0 else limit
    sortable_df = stats_df.withColumn("_quietness", -F.col("message_count"))
    ranked_df = take_first_n_per_group(
        sortable_df, keys, ["_quietness", "handle_id"], limit, "rank"
    )
    return ranked_df.withColumn("rank", F.col("rank").cast("int")).drop("_quietness")


def get_top_contacts(
    archives: Archives, limit: int | None = DEFAULT_HIT_LIMIT
) -> DataFrame:
    """Return each archive's top contacts by message count."""
    ranked_df = rank_by_message_count(
        aggregate_path_stats(archives, "contact_identifier"), ARCHIVE_KEY, limit
    )
    return ranked_df.select(
        "archive_id", "rank", "handle_id", "contact_identifier", *STAT_COLUMNS
    )


def build_contact_directory(archives: Archives) -> DataFrame:
    """Return one row per address across all archives, with its most common spelling and join path statistics."""
    handles_df = archives.handles.withColumn("address", address("id")).filter(
        F.col("address").isNotNull()
    )
    spellings_df = (
        handles_df.groupBy("address", "id")
        .count()
        .groupBy("address")
        .agg(F.min(F.struct(-F.col("count"), "id"))["id"].alias("usual_spelling"))
    )
    totals_df = (
        handles_df.join(aggregate_path_stats(archives), CONTACT_KEY, "left")
        .groupBy("address")
        .agg(
            F.count("*").alias("handle_count"),
            F.count_distinct("archive_id").alias("archive_count"),
            F.sum(or_zero("message_count")).alias("message_count"),
            F.max("last_message_date").alias("last_message_date"),
        )
    )
    return spellings_df.join(totals_df, "address")


def count_chat_members(archives: Archives) -> DataFrame:
    """Count distinct valid members per chat, omitting chats that have none."""
    return (
        links.get_valid_memberships(archives)
        .groupBy(CHAT_KEY)
        .agg(F.count_distinct("handle_id").alias("member_count"))
    )


def chat_summary(archives: Archives) -> DataFrame:
    """Return the member count, message counts by type and date range for every chat, including empty ones."""
    messages_df = archives.messages.select(
        *MESSAGE_KEY,
        is_outgoing().alias("outgoing"),
        has_attachments().alias("attached"),
        recover_text().isNotNull().alias("readable"),
        F.when(has_valid_date(), F.col("date")).alias("date"),
    )
    count_exprs = {
        "message_count": F.count("*"),
        "outgoing_count": F.count_if("outgoing"),
        "attachment_count": F.count_if("attached"),
        "readable_count": F.count_if("readable"),
    }
    totals_df = (
        links.get_chat_messages(archives, messages_df)
        .groupBy(CHAT_KEY)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        archives.chats.join(count_chat_members(archives), CHAT_KEY, "left")
        .join(totals_df, CHAT_KEY, "left")
        .select(
            *CHAT_KEY,
            "display_name",
            *map(or_zero, ["member_count", *count_exprs]),
            "first_date",
            "last_date",
        )
    )


def resolve_group_authors(archives: Archives) -> DataFrame:
    """Resolve the author of each message in chats with two or more members.

    ``author_kind`` is ``me``, ``member``, ``outsider`` (a known handle that is not in the chat) or ``unknown``.
    """
    group_chats_df = count_chat_members(archives).filter(F.col("member_count") >= 2)
    placements_df = skew_join(
        archives.chat_message_join, group_chats_df, CHAT_KEY, "left_semi"
    ).distinct()
    messages_df = archives.messages.select(
        *MESSAGE_KEY, "handle_id", is_outgoing().alias("outgoing")
    )
    handles_df = archives.handles.select(
        *CONTACT_KEY, "id", F.lit(True).alias("is_known")
    )
    memberships_df = (
        links.get_valid_memberships(archives)
        .distinct()
        .withColumn("is_member", F.lit(True))
    )

    enriched_df = skew_join(
        skew_join(placements_df, messages_df, MESSAGE_KEY),
        handles_df,
        CONTACT_KEY,
        "left",
    )
    enriched_df = skew_join(
        enriched_df, memberships_df, [*CHAT_KEY, "handle_id"], "left"
    )
    outgoing = F.col("outgoing")
    author_kind = (
        F.when(outgoing, "me")
        .when(F.col("is_member"), "member")
        .when(F.col("is_known"), "outsider")
    )
    return enriched_df.select(
        *CHAT_KEY,
        "message_id",
        author_kind.otherwise("unknown").alias("author_kind"),
        F.when(~outgoing & F.col("is_known"), F.col("handle_id")).alias(
            "author_handle_id"
        ),
        F.when(outgoing, OWNER_NAME).otherwise(F.col("id")).alias("sender"),
    )
