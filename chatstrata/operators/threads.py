"""Resolve replies and reactions to the messages they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.basics import is_non_empty
from chatstrata.functions.content import display_text, is_outgoing
from chatstrata.scaling.forests import find_roots
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import MESSAGE_KEY, MESSAGE_ORDER
from chatstrata.sinks.scratch import materialize

# The associated_message_type ranges for adding and removing a reaction.
REACTION_ADDED_RANGE = (2000, 2005)
REACTION_REMOVED_RANGE = (3000, 3005)


def _build_guid_lookup(
    messages: DataFrame, guid_alias: str, id_alias: str
) -> DataFrame:
    """Return the smallest message id per archive and guid, using the given column aliases."""
    return messages.groupBy("archive_id", F.col("guid").alias(guid_alias)).agg(
        F.min("message_id").alias(id_alias)
    )


def _target_guid() -> Column:
    """Extract the guid of a reaction's target message, stripping the message-part prefix."""
    return F.substring_index(
        F.substring_index("associated_message_guid", "/", -1), ":", -1
    )


def find_referenced_messages(messages: DataFrame) -> DataFrame:
    """Return the key and ``guid`` of each message referenced by a reply or reaction.

    Materialize the result and pass it as ``targets`` to avoid shuffling every message's guid in each lookup.
    """
    refs = messages.select(
        "archive_id", F.explode(F.array("reply_to_guid", _target_guid())).alias("guid")
    )
    return _build_guid_lookup(messages, "guid", "message_id").join(
        refs.distinct(), ["archive_id", "guid"], "left_semi"
    )


def resolve_reply_parents(
    messages: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return the key and ``parent_id`` of every reply; ``parent_id`` is null if the parent is not found.

    Parents are looked up in ``targets``, which defaults to all messages.
    """
    replies = messages.filter(F.col("reply_to_guid").isNotNull()).select(
        *MESSAGE_KEY, "reply_to_guid"
    )
    parents = _build_guid_lookup(
        messages if targets is None else targets, "reply_to_guid", "parent_id"
    )
    return skew_join(replies, parents, ["archive_id", "reply_to_guid"], "left").select(
        *MESSAGE_KEY, "parent_id"
    )


def resolve_reply_threads(messages: DataFrame) -> DataFrame:
    """Resolve every reply to the root message of its thread.

    A reply whose parent is missing becomes a thread root. If the reply chain leads to a cycle,
    ``root_id``, ``depth`` and ``thread_size`` are null.
    """
    replies = materialize(resolve_reply_parents(messages))
    roots = find_roots(replies.dropna().toDF("scope", "node", "parent")).toDF(
        *MESSAGE_KEY, "root_id", "depth"
    )
    is_orphan = F.col("parent_id").isNull()
    resolved = replies.join(roots, MESSAGE_KEY, "left").withColumns(
        {
            "root_id": F.when(is_orphan, F.col("message_id")).otherwise(
                F.col("root_id")
            ),
            "depth": F.when(is_orphan, 0).otherwise(F.col("depth")),
        }
    )
    descendant_counts = roots.groupBy("archive_id", "root_id").count()
    thread_size = F.when(
        F.col("root_id").isNotNull(), F.coalesce("count", F.lit(0)) + 1
    )
    return skew_join(
        resolved, descendant_counts, ["archive_id", "root_id"], "left"
    ).select(
        *MESSAGE_KEY, "parent_id", "root_id", "depth", thread_size.alias("thread_size")
    )


def reaction_tally(messages: DataFrame) -> DataFrame:
    """Join the result of ``count_active_reactions`` to the text of each target message."""
    texts = messages.select(*MESSAGE_KEY, display_text()).toDF(
        "archive_id", "target_message_id", "target_text"
    )
    reaction_counts = count_active_reactions(messages)
    return skew_join(reaction_counts, texts, texts.columns[:2], "left").select(
        *reaction_counts.columns, "target_text"
    )


def count_active_reactions(
    messages: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Count active reactions per message and type. Only each person's latest reaction to a message counts.

    Target messages are looked up in ``targets``, which defaults to all messages.
    """
    target_key = ["archive_id", "target_guid"]
    reaction_type = F.col("associated_message_type")
    sender_key = [
        is_outgoing().alias("by_owner"),
        F.when(~is_outgoing(), F.col("handle_id")).alias("reactor"),
    ]
    reaction_counts = (
        messages.filter(
            reaction_type.between(*REACTION_ADDED_RANGE)
            | reaction_type.between(*REACTION_REMOVED_RANGE)
        )
        .withColumn("target_guid", _target_guid())
        .filter(is_non_empty("target_guid"))
        .groupBy(*target_key, *sender_key)
        .agg(F.max_by(reaction_type, F.struct(*MESSAGE_ORDER)).alias("reaction_type"))
        .filter(F.col("reaction_type").between(*REACTION_ADDED_RANGE))
        .groupBy(*target_key, "reaction_type")
        .agg(F.count("*").alias("reaction_count"))
    )
    target_lookup = _build_guid_lookup(
        messages if targets is None else targets, "target_guid", "target_message_id"
    )
    return reaction_counts.join(target_lookup, target_key, "left")
