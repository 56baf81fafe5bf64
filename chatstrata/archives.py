"""Container and filters for the five archive tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.scaling.joins import apply_bloom_filter, skew_join
from chatstrata.schemas import (
    ARCHIVE_KEY,
    ARCHIVE_TABLES,
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_KEY,
)

# Maximum number of archive IDs to push down to the scans as an IN predicate.
MAX_LISTED_ARCHIVES = 1000

ArchiveFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Archives:
    """Messages, contact addresses (handles), chats and their two join tables, for any number of archives.

    The tables can come from any Spark source with the columns defined in ``schemas.ARCHIVE_TABLES``.
    ``messages``, ``handles`` and ``chats`` are unique by key; the join tables may have duplicate or orphaned rows.
    """

    messages: DataFrame
    handles: DataFrame
    chats: DataFrame
    chat_handle_join: DataFrame
    chat_message_join: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {name: getattr(self, name) for name in ARCHIVE_TABLES}

    def only_contacts(self, contacts: DataFrame) -> Archives:
        """Filter to the given contacts, restricting every per-contact operator to them.

        Messages outside their chats are dropped at the scan, before any decoding or shuffle.
        """
        chats = self.chat_handle_join.join(contacts, CONTACT_KEY, "left_semi")
        chat_message_links = skew_join(
            self.chat_message_join, chats, CHAT_KEY, "left_semi"
        )
        return replace(
            self,
            handles=self.handles.join(contacts, CONTACT_KEY, "left_semi"),
            messages=apply_bloom_filter(self.messages, chat_message_links, MESSAGE_KEY),
        )

    def only_archives(self, archive_ids: Iterable[str]) -> Archives:
        """Filter to the given archive IDs. Predicate pushdown skips the files of other archives."""
        return self.narrowed_by(_build_id_filter(archive_ids))

    def narrowed_to(self, df: DataFrame) -> Archives:
        """Filter to the archives referenced in ``df``. A few Bloom filter false positives may remain."""
        return self.narrowed_by(build_archive_filter(df))

    def narrowed_by(self, archive_filter: ArchiveFilter) -> Archives:
        """Apply the same filter to every table."""
        return Archives(
            **{name: archive_filter(table) for name, table in self.tables().items()}
        )


def build_archive_filter(df: DataFrame) -> ArchiveFilter:
    """Build a filter that keeps at least the archives referenced in ``df``, without shuffling the filtered table.

    Small ID sets are pushed down so other archives are not read. Larger sets use a Bloom filter after the scan.
    """
    distinct_ids = df.select(ARCHIVE_KEY).dropna().distinct()
    collected_ids = [row[0] for row in distinct_ids.take(MAX_LISTED_ARCHIVES + 1)]
    if len(collected_ids) > MAX_LISTED_ARCHIVES:
        return lambda table: apply_bloom_filter(table, distinct_ids, ARCHIVE_KEY)
    return _build_id_filter(sorted(collected_ids))


def _build_id_filter(archive_ids: Iterable[str]) -> ArchiveFilter:
    predicate = F.col("archive_id").isin(list(archive_ids))
    return lambda table: table.filter(predicate)
