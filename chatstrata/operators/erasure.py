"""Erase data subjects from archives: their handles, their messages, and chats with no other members."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.addresses import address
from chatstrata.operators import links
from chatstrata.scaling.joins import broadcast_if_small, skew_join
from chatstrata.schemas import CHAT_KEY, CONTACT_KEY, MESSAGE_KEY
from chatstrata.sinks.scratch import materialize_and_count


@dataclass(frozen=True)
class ErasureKeys:
    """Keys of the rows to erase. They contain no addresses or message content."""

    handles: DataFrame
    chats: DataFrame
    messages: DataFrame


def find_erasure_keys(archives: Archives, terms: DataFrame) -> ErasureKeys:
    """Find the keys to erase for people whose normalized address matches a ``term``.

    A chat is erased if it has members and all of them are erased. A message is erased if its handle is, or if it
    belongs to an erased chat and to no retained chat. Other people's messages that only mention the person are kept.
    """
    addresses = _materialize_keys(
        terms.select(address("term").alias("address")).dropna()
    )
    address_variant = F.explode(
        F.array(address("id"), address("uncanonicalized_id"))
    ).alias("address")
    handles = _materialize_keys(
        _semi_join(
            archives.handles.select(*CONTACT_KEY, address_variant), addresses
        ).select(CONTACT_KEY)
    )

    members = links.get_valid_memberships(archives)
    candidate_chats = _materialize_keys(_semi_join(members, handles).select(CHAT_KEY))
    chats = _materialize_keys(
        _anti_join(
            candidate_chats,
            _anti_join(_semi_join(members, candidate_chats), handles)
            .select(CHAT_KEY)
            .distinct(),
        )
    )

    placements = archives.chat_message_join
    candidate_messages = _materialize_keys(
        _semi_join(placements, chats).select(MESSAGE_KEY)
    )
    retained_placements = _semi_join(
        _anti_join(_semi_join(placements, candidate_messages), chats),
        archives.chats.select(CHAT_KEY),
    )
    orphaned = _anti_join(
        _semi_join(archives.messages, candidate_messages),
        retained_placements.select(MESSAGE_KEY).distinct(),
    )
    return ErasureKeys(
        handles,
        chats,
        _materialize_keys(
            _semi_join(archives.messages, handles).union(orphaned).select(MESSAGE_KEY)
        ),
    )


def apply_erasure(archives: Archives, erasure_keys: ErasureKeys) -> Archives:
    """Drop rows that reference an erased key. All other rows are unchanged, including duplicate and dangling rows."""
    return Archives(
        messages=_anti_join(archives.messages, erasure_keys.messages),
        handles=_anti_join(archives.handles, erasure_keys.handles),
        chats=_anti_join(archives.chats, erasure_keys.chats),
        chat_handle_join=_anti_join(
            _anti_join(archives.chat_handle_join, erasure_keys.chats),
            erasure_keys.handles,
        ),
        chat_message_join=_anti_join(
            _anti_join(archives.chat_message_join, erasure_keys.chats),
            erasure_keys.messages,
        ),
    )


def _materialize_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize the keys, broadcasting them if small.

    Erasures are usually small, so the large tables can typically be filtered without a shuffle.
    """
    return broadcast_if_small(*materialize_and_count(keys.distinct()))


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(df, keys, keys.columns, "left_semi").select(df.columns)


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return skew_join(df, keys, keys.columns, "left_anti").select(df.columns)
