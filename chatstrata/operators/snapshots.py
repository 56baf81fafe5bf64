"""Merge and diff snapshots of an owner's archive. Ids may differ between snapshots, so messages are matched by guid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.text import recover_text
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.ordering import (
    previous_row,
    slice_large_groups,
    with_window_columns,
)
from chatstrata.schemas import ARCHIVE_KEY, MESSAGE_CONTENT_FIELDS, MESSAGE_KEY

SNAPSHOT_ORDER = ["copied_at", "archive_id"]


def _select_snapshots(archive_list: DataFrame) -> DataFrame:
    return archive_list.filter(F.col("owner_id").isNotNull()).select(
        "owner_id", *SNAPSHOT_ORDER
    )


def merge_snapshots(messages: DataFrame, archive_list: DataFrame) -> DataFrame:
    """Merge each owner's snapshots, keeping the latest version of every message, including deleted messages.

    Adds ``owner_id``, ``copy_count`` and ``in_latest`` to the message columns. Messages without a guid cannot
    be matched and are all kept. Deduplication runs on ids alone, so only one join carries the message content.
    """
    snapshots = _select_snapshots(archive_list)
    latest = snapshots.groupBy("owner_id").agg(
        F.max_by("archive_id", F.struct(SNAPSHOT_ORDER)).alias("latest")
    )
    snapshots = skew_join(snapshots, latest, ["owner_id"]).withColumn(
        "in_latest", F.col("archive_id") == F.col("latest")
    )

    fallback_key = F.when(F.col("guid").isNull(), F.struct(MESSAGE_KEY)).alias(
        "unmatchable"
    )
    per_snapshot = messages.groupBy("archive_id", "guid", fallback_key).agg(
        F.min("message_id").alias("message_id")
    )
    latest_ids = (
        skew_join(per_snapshot, snapshots, ARCHIVE_KEY)
        .groupBy("owner_id", "guid", "unmatchable")
        .agg(
            F.max(F.struct(*SNAPSHOT_ORDER, "message_id", "in_latest")).alias("row"),
            F.count("*").alias("copy_count"),
        )
        .select(
            "owner_id",
            "row.archive_id",
            "row.message_id",
            "copy_count",
            "row.in_latest",
        )
    )
    return skew_join(messages, latest_ids, MESSAGE_KEY).select(
        "owner_id", *messages.columns, "copy_count", "in_latest"
    )


def diff_snapshots(messages: DataFrame, archive_list: DataFrame) -> DataFrame:
    """Return the messages ``added``, ``removed`` or ``edited`` between consecutive snapshots."""
    snapshots = slice_large_groups(
        _select_snapshots(archive_list), ["owner_id"], SNAPSHOT_ORDER
    )
    pairs = (
        with_window_columns(
            snapshots,
            ["owner_id"],
            SNAPSHOT_ORDER,
            before=previous_row(*SNAPSHOT_ORDER),
        )
        .filter(F.col("before").isNotNull())
        .select("owner_id", "before.archive_id", "archive_id")
        .toDF("owner_id", "old_archive_id", "new_archive_id")
    )
    # A snapshot belongs to at most two pairs, so a single aggregation can compare both sides of every pair.
    exploded_pairs = pairs.withColumn(
        "archive_id", F.explode(F.array("old_archive_id", "new_archive_id"))
    )
    versions = messages.filter(F.col("guid").isNotNull()).select(
        "archive_id",
        "guid",
        F.struct("message_id", recover_text().alias("text")).alias("version"),
    )
    is_new = F.col("archive_id") == F.col("new_archive_id")
    version = F.col("version")
    old = F.col("old")
    new = F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["text"].eqNullSafe(new["text"]), "edited")
    )
    return (
        skew_join(versions, exploded_pairs, ARCHIVE_KEY)
        .groupBy(*pairs.columns, "guid")
        .agg(
            F.min(F.when(~is_new, version)).alias("old"),
            F.min(F.when(is_new, version)).alias("new"),
        )
        .select(
            *pairs.columns,
            "guid",
            change_type.alias("difference"),
            old["text"].alias("old_text"),
            new["text"].alias("new_text"),
        )
        .filter(F.col("difference").isNotNull())
    )


def log_effects(
    pre_wal: DataFrame, post_wal: DataFrame, archives: DataFrame
) -> DataFrame:
    """Compare the archives' messages before and after applying their write-ahead logs (WAL), which preserve ids.

    ``log_effect`` is ``added``, ``deleted``, ``changed`` or ``none``. The other columns come from the post-WAL row, or
    the pre-WAL row if it was deleted. Rows are compared by a hash of all content columns to avoid shuffling blobs.
    """

    def select_state(messages: DataFrame, alias: str) -> DataFrame:
        digest = F.unhex(
            F.sha2(F.to_json(F.struct(*MESSAGE_CONTENT_FIELDS)), 256)
        ).alias("digest")
        state = F.struct(
            "guid", "date", "date_read", recover_text().alias("extracted_text"), digest
        )
        return messages.select(*MESSAGE_KEY, state.alias(alias))

    before = skew_join(
        select_state(pre_wal, "before"), archives, ARCHIVE_KEY, "left_semi"
    )
    change_type = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "deleted")
        .when(F.col("before.digest") != F.col("after.digest"), "changed")
        .otherwise("none")
    )
    return (
        before.join(select_state(post_wal, "after"), MESSAGE_KEY, "full")
        .withColumn("shown", F.coalesce("after", "before").dropFields("digest"))
        .select(*MESSAGE_KEY, change_type.alias("log_effect"), "shown.*")
    )
