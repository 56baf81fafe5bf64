"""Table maintenance jobs. Source tables are read-only; results are written to a store."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.operators import erasure, snapshots, updates
from chatstrata.operators.contacts import STAT_COLUMNS, contact_stats
from chatstrata.operators.recovery import with_repaired_dates
from chatstrata.schemas import CONTACT_KEY
from chatstrata.session import run_concurrently
from chatstrata.sinks.scratch import materialize, scratch_scope
from chatstrata.sinks.store import Store

CONTACT_STATS = "contact_stats"


def repair_dates(messages: DataFrame, store: Store) -> DataFrame:
    """Repair dates stored in seconds, write all rows to ``messages`` and return the changed rows."""
    repaired = with_repaired_dates(messages)
    with store.commit("repair") as commit:
        commit.replace("messages", repaired.select(messages.columns))
    return repaired.filter(F.col("repaired_values") > 0)


def merge_snapshots(
    messages: DataFrame, archive_list: DataFrame, store: Store
) -> DataFrame:
    """Write each owner's merged history to ``merged_messages`` and return it."""
    with store.commit("merge") as commit:
        return commit.replace(
            "merged_messages", snapshots.merge_snapshots(messages, archive_list)
        )


def upsert_messages(messages: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Apply the update feed, write the result to ``messages`` and return it.

    Updates that cannot be applied are written to ``quarantine`` with a rejection reason.
    """
    merged = updates.apply_to_messages(messages, updates.get_latest_updates(feed))
    with store.commit("upsert") as commit:
        return run_concurrently(
            store.spark,
            partial(commit.replace, "messages", merged),
            partial(commit.replace, "quarantine", updates.get_rejected_updates(feed)),
        )[0]


def erase_contacts(archives: Archives, terms: DataFrame, store: Store) -> DataFrame:
    """Write a copy of the five tables, excluding contacts whose address matches a ``term``.

    The output can be used as a data folder. ``erased_handles``, ``erased_chats`` and ``erased_messages`` record the
    excluded ids. Returns the ``erasure_report`` table, with kept and erased row counts per archive and table.
    """
    with scratch_scope(store.spark), store.commit("erasure") as commit:
        erasure_keys = erasure.find_erasure_keys(archives, terms)
        tables = erasure.apply_erasure(archives, erasure_keys).tables()
        tables |= {f"erased_{name}": keys for name, keys in vars(erasure_keys).items()}
        write_tasks = (partial(commit.replace, name, df) for name, df in tables.items())
        written_tables = dict(
            zip(tables, run_concurrently(store.spark, *write_tasks), strict=True)
        )
        tagged_dfs = [
            df.select(
                "archive_id",
                F.lit(name).alias("table_name"),
                F.lit(is_copy).alias("is_copy"),
            )
            for name, source_df in archives.tables().items()
            for df, is_copy in ((source_df, False), (written_tables[name], True))
        ]
        kept_count = F.count_if("is_copy")
        source_count = F.count_if(~F.col("is_copy"))
        per_table = reduce(DataFrame.union, tagged_dfs).groupBy(
            "archive_id", "table_name"
        )
        report = per_table.agg(
            kept_count.alias("kept_rows"),
            (source_count - kept_count).alias("erased_rows"),
        )
        return commit.replace("erasure_report", report)


def record_text_history(
    messages: DataFrame, feed: DataFrame, store: Store
) -> DataFrame:
    """Write the text versions of every updated message to ``text_history`` and return them."""
    with scratch_scope(store.spark), store.commit("history") as commit:
        return commit.replace("text_history", updates.text_history(messages, feed))


def refresh_contact_stats(
    archives: Archives, feed: DataFrame, store: Store
) -> DataFrame:
    """Incrementally refresh ``contact_stats`` to reflect ``archives`` with the update feed applied.

    If the table does not exist, it is first built from ``archives``. Only contacts affected by the feed are
    recomputed, and only changed rows are upserted. Returns the old and new values of the changed rows.
    """
    if not store.has_table(CONTACT_STATS):
        with store.commit("build") as commit:
            commit.upsert(CONTACT_STATS, contact_stats(archives), CONTACT_KEY)
    old_stats = store.read_current(CONTACT_STATS, CONTACT_KEY).select(
        *CONTACT_KEY, F.struct(STAT_COLUMNS).alias("old")
    )

    with scratch_scope(store.spark), store.commit("refresh") as commit:
        latest_updates = materialize(updates.get_latest_updates(feed))
        archives = archives.narrowed_to(latest_updates)
        affected_contacts = updates.find_affected_contacts(archives, latest_updates)
        new_stats = contact_stats(
            updates.apply_to_archives(archives, latest_updates).only_contacts(
                affected_contacts
            )
        )
        has_changed = ~F.col("old").eqNullSafe(F.struct(STAT_COLUMNS))
        changes = commit.replace(
            "changes",
            new_stats.join(old_stats, CONTACT_KEY, "left").filter(has_changed),
        )
        commit.upsert(CONTACT_STATS, changes.select(new_stats.columns), CONTACT_KEY)

    old_and_new = [
        (F.col("old")[name].alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))
        for name in STAT_COLUMNS
    ]
    return changes.select(
        *CONTACT_KEY, *(column for pair in old_and_new for column in pair)
    )
