"""Joins between contacts and messages.

A *path* is one row of the join handle -> membership (``chat_handle_join``) -> chat -> placement
(``chat_message_join``) -> message. Every member of a chat is linked to all its messages, regardless of author.
Null or dangling foreign keys drop a path, and duplicate join rows multiply it. Contact statistics count paths;
timelines deduplicate messages.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.basics import ColumnOrName
from chatstrata.scaling.joins import (
    SALT,
    find_hot_keys,
    salted_join,
    skew_join,
    with_salt,
)
from chatstrata.schemas import CHAT_KEY, CONTACT_KEY, MESSAGE_KEY
from chatstrata.session import parallelism

PATH_COLUMNS = ["archive_id", "handle_id", "chat_id", "message_id"]

_AUDIENCE_KEY = ["archive_id", "is_shared", "audience_id"]

# The message key reordered for faster sorting, used by an aggregation and a join that share one shuffle.
_MESSAGE_JOIN_KEY = ["message_id", "archive_id"]


class Measure(NamedTuple):
    """A per-message value and an aggregate function that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column


def get_contacts(archives: Archives) -> DataFrame:
    """Return the handles with ``id`` renamed to ``contact_identifier``, the name used in reports."""
    return archives.handles.withColumnRenamed("id", "contact_identifier")


def get_valid_memberships(archives: Archives, *contact_columns: str) -> DataFrame:
    """Return memberships whose chat and handle both exist, with ``contact_columns`` added. Duplicates are kept."""
    memberships = skew_join(
        archives.chat_handle_join, archives.chats, CHAT_KEY, "left_semi"
    )
    contacts = get_contacts(archives).select(*CONTACT_KEY, *contact_columns)
    return skew_join(
        memberships, contacts, CONTACT_KEY, "inner" if contact_columns else "left_semi"
    )


def join_placements(archives: Archives, messages: DataFrame) -> DataFrame:
    """Add ``chat_id`` to the messages, returning one row per placement. The chat need not exist."""
    return skew_join(archives.chat_message_join, messages, MESSAGE_KEY)


def get_chat_messages(
    archives: Archives, messages: DataFrame, in_place: bool = False
) -> DataFrame:
    """Add ``chat_id`` to the messages, returning one row per message and existing chat that contains it.

    With ``in_place``, messages already partitioned by a join on their key are not shuffled again. Each message
    is then joined to all its chats in a single task.
    """
    placements = skew_join(
        archives.chat_message_join, archives.chats, CHAT_KEY, "left_semi"
    ).distinct()
    return (
        placements.join(messages, MESSAGE_KEY)
        if in_place
        else skew_join(placements, messages, MESSAGE_KEY)
    )


def fan_out_to_members(
    archives: Archives, placements: DataFrame, members: DataFrame
) -> DataFrame:
    """Join each placement to every member of its chat, salting hot chats to spread them across tasks."""
    return salted_join(
        placements, members, _find_hot_chats(archives), salt="message_id"
    )


def paths(archives: Archives) -> DataFrame:
    """Return the archive, handle, chat and message ids of every path."""
    placements = skew_join(
        archives.chat_message_join, archives.messages, MESSAGE_KEY, "left_semi"
    )
    return fan_out_to_members(
        archives, placements, get_valid_memberships(archives)
    ).select(PATH_COLUMNS)


def compute_contact_coverage(archives: Archives) -> DataFrame:
    """Return all paths, including incomplete ones. ``chat_id`` and ``message_id`` are null where unmatched."""
    chats = archives.chats.select(*CHAT_KEY, F.col("chat_id").alias("found_chat"))
    messages = archives.messages.select(
        *MESSAGE_KEY, F.col("message_id").alias("found_message")
    )
    members = skew_join(
        archives.chat_handle_join, archives.handles, CONTACT_KEY, "left_semi"
    )
    members = skew_join(members, chats, CHAT_KEY, "left").select(
        *CONTACT_KEY, F.col("found_chat").alias("chat_id")
    )
    placements = skew_join(archives.chat_message_join, messages, MESSAGE_KEY, "left")
    placements = placements.select(
        *CHAT_KEY, F.col("found_message").alias("message_id")
    )

    # An outer join cannot be split on its nullable side, where the skew is, so unmatched rows are added separately.
    matched = fan_out_to_members(archives, placements, members)
    without_messages = skew_join(
        members,
        archives.chat_message_join.select(CHAT_KEY).distinct(),
        CHAT_KEY,
        "left_anti",
    )
    without_chats = archives.handles.select(CONTACT_KEY).join(
        archives.chat_handle_join.select(CONTACT_KEY).distinct(),
        CONTACT_KEY,
        "left_anti",
    )
    unmatched = without_messages.unionByName(without_chats, allowMissingColumns=True)
    return matched.unionByName(unmatched, allowMissingColumns=True).select(PATH_COLUMNS)


def get_contact_messages(
    archives: Archives, messages: DataFrame, *contact_columns: str
) -> DataFrame:
    """Return one row per message and linked contact. ``handle_id`` is the contact, not the author.

    Paths are deduplicated and counted in ``path_count`` before message content is joined, using a window that
    shares the join's shuffle and sort. Duplicate placements are pre-aggregated before the fan-out to members, so
    no message has more rows than its archive has memberships.
    """
    placements = archives.chat_message_join.groupBy(*CHAT_KEY, "message_id").agg(
        F.count("*").alias("repeats")
    )
    contact_window = Window.partitionBy(
        *MESSAGE_KEY, "handle_id", *contact_columns
    ).orderBy("handle_id")
    full_window = contact_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unique_links = (
        fan_out_to_members(
            archives, placements, get_valid_memberships(archives, *contact_columns)
        )
        .repartition(*MESSAGE_KEY)
        .withColumns(
            {
                "path_count": F.sum("repeats").over(full_window),
                "place": F.row_number().over(contact_window),
            }
        )
        .filter(F.col("place") == 1)
        .select(*CONTACT_KEY, *contact_columns, "message_id", "path_count")
    )
    return unique_links.join(messages.drop("handle_id"), MESSAGE_KEY)


def aggregate_by_contact(
    archives: Archives,
    messages: DataFrame,
    by: Mapping[str, Column] | None = None,
    explodes: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Aggregate each contact's distinct messages, with optional extra grouping expressions in ``by``.

    Equivalent to grouping ``get_contact_messages``, but avoids copying a group chat's messages for each member.
    Messages are pre-aggregated per *audience*, and only the partial aggregates are joined to contacts. A
    message's audience is its chat; the rare message that belongs to several chats gets its own audience.

    Set ``explodes`` if ``by`` produces many rows per message, such as one per word. Messages are then
    repartitioned by audience before exploding, which shuffles far less data. Very large chats are salted.
    """
    by = dict(by or {})
    inputs = {**by, **{name: measure.value for name, measure in measures.items()}}
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]
    audiences = _get_message_audiences(archives)
    joined = messages.join(audiences.hint("merge"), _MESSAGE_JOIN_KEY)
    group_key = _AUDIENCE_KEY
    if explodes:
        hot_keys = _to_hot_audiences(
            find_hot_keys(archives.chat_message_join, CHAT_KEY)
        )
        group_key = [*_AUDIENCE_KEY, SALT]
        # Set the partition count explicitly; otherwise Spark would size the tasks by the data before the explode.
        joined = with_salt(joined, hot_keys, "message_id").repartition(
            parallelism(messages.sparkSession), *group_key
        )
    per_audience = (
        joined.select(
            *group_key, *(value.alias(name) for name, value in inputs.items())
        )
        .groupBy(*group_key, *by)
        .agg(*agg_exprs)
        .drop(SALT)
    )
    members = _get_audience_members(archives, audiences)
    if by:
        per_member = salted_join(
            per_audience,
            members,
            _to_hot_audiences(_find_hot_chats(archives)),
            salt=next(iter(by)),
        )
    else:
        per_member = skew_join(per_audience, members, _AUDIENCE_KEY)
    return per_member.groupBy(*CONTACT_KEY, *by).agg(*agg_exprs)


def count_measure(condition: Column | None = None) -> Measure:
    """Build a measure that counts the messages matching ``condition``, or all messages by default."""
    return Measure(F.sum, (F.lit(1) if condition is None else condition).cast("long"))


def _find_hot_chats(archives: Archives) -> DataFrame:
    """Find the chats with the largest join fan-out (messages times members)."""
    return find_hot_keys(
        archives.chat_message_join, CHAT_KEY, partners=archives.chat_handle_join
    )


def _to_hot_audiences(hot_chats: DataFrame) -> DataFrame:
    """Convert hot chat keys to audience keys, keeping their salt bucket counts (``ways``)."""
    return hot_chats.select("archive_id", F.lit(False), "chat_id", "ways").toDF(
        *_AUDIENCE_KEY, "ways"
    )


def _get_message_audiences(archives: Archives) -> DataFrame:
    """Return the audience key of each message that has a placement."""
    is_shared = F.min("chat_id") != F.max("chat_id")
    audience_id = F.when(is_shared, F.col("message_id")).otherwise(F.min("chat_id"))
    per_message = archives.chat_message_join.groupBy(_MESSAGE_JOIN_KEY)
    return per_message.agg(
        is_shared.alias("is_shared"), audience_id.alias("audience_id")
    )


def _get_audience_members(archives: Archives, audiences: DataFrame) -> DataFrame:
    """Return the distinct contacts in each audience."""
    members = get_valid_memberships(archives)
    shared = skew_join(
        archives.chat_message_join,
        audiences.filter("is_shared"),
        MESSAGE_KEY,
        "left_semi",
    )
    chat_members = members.select("archive_id", F.lit(False), "chat_id", "handle_id")
    shared_members = skew_join(shared, members, CHAT_KEY).select(
        "archive_id", F.lit(True), "message_id", "handle_id"
    )
    return (
        chat_members.union(shared_members).toDF(*_AUDIENCE_KEY, "handle_id").distinct()
    )
