"""Data quality checks for referential integrity and date issues that silently drop, duplicate or misplace messages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import dates
from chatstrata.functions.basics import is_flag_set
from chatstrata.functions.content import display_text
from chatstrata.operators import links
from chatstrata.scaling.joins import skew_join
from chatstrata.scaling.ordering import (
    preceding_max,
    slice_large_groups,
    with_window_columns,
)
from chatstrata.schemas import ARCHIVE_KEY, CHAT_KEY, CONTACT_KEY, MESSAGE_KEY

# A message is late if its date trails the latest date among earlier arrivals by more than this threshold.
LATE_ARRIVAL_NS = dates.HOUR_NS


def audit_links(archives: Archives) -> DataFrame:
    """Count each archive's dangling and duplicate join table rows, and its orphaned chats and handles."""
    memberships_df = _check_link_integrity(
        archives.chat_handle_join, archives.chats, archives.handles, CONTACT_KEY
    )
    placements_df = _check_link_integrity(
        archives.chat_message_join, archives.chats, archives.messages, MESSAGE_KEY
    )
    occurrences = F.col("copies")
    missing_chat_count = F.sum(F.when(F.col("has_chat").isNull(), occurrences))
    missing_target_count = F.sum(F.when(F.col("has_target").isNull(), occurrences))
    duplicate_count = F.sum(occurrences - 1)

    def count_linked(column: str) -> Column:
        return F.count_distinct(
            F.when(F.col("has_chat") & F.col("has_target"), F.col(column))
        )

    # Count orphaned chats and handles as the total minus those referenced by a valid link.
    total_count = F.count("*")
    finding_dfs = [
        _count_findings(
            archives.chats,
            chat_without_member=total_count,
            chat_without_message=total_count,
        ),
        _count_findings(archives.handles, handle_without_chat=total_count),
        _count_findings(
            memberships_df,
            member_without_chat=missing_chat_count,
            member_without_handle=missing_target_count,
            repeated_member=duplicate_count,
            chat_without_member=-count_linked("chat_id"),
            handle_without_chat=-count_linked("handle_id"),
        ),
        _count_findings(
            placements_df,
            placement_without_chat=missing_chat_count,
            placement_without_message=missing_target_count,
            repeated_placement=duplicate_count,
            chat_without_message=-count_linked("chat_id"),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, finding_dfs)
        .groupBy("archive_id", "finding")
        .agg(F.sum("row_count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def _check_link_integrity(
    join_table_df: DataFrame,
    chats_df: DataFrame,
    target_df: DataFrame,
    target_key: list[str],
) -> DataFrame:
    """Deduplicate a join table, adding each row's occurrence count and whether its chat and target exist."""
    distinct_df = join_table_df.groupBy(*target_key, "chat_id").agg(
        F.count("*").alias("copies")
    )
    checked_df = skew_join(
        distinct_df,
        chats_df.select(*CHAT_KEY, F.lit(True).alias("has_chat")),
        CHAT_KEY,
        "left",
    )
    return skew_join(
        checked_df,
        target_df.select(*target_key, F.lit(True).alias("has_target")),
        target_key,
        "left",
    )


def _count_findings(df: DataFrame, **findings: Column) -> DataFrame:
    totals_df = df.groupBy(ARCHIVE_KEY).agg(
        *(expr.alias(name) for name, expr in findings.items())
    )
    return totals_df.unpivot("archive_id", list(findings), "finding", "row_count")


def find_unreachable_messages(archives: Archives) -> DataFrame:
    """Return messages absent from every timeline, with a reason: ``no_placement``, ``missing_chat`` or ``no_member``."""
    chats_with_members_df = (
        links.get_valid_memberships(archives)
        .select(CHAT_KEY)
        .distinct()
        .withColumn("has_member", F.lit(True))
    )
    chats_df = (
        archives.chats.select(CHAT_KEY)
        .join(chats_with_members_df, CHAT_KEY, "left")
        .fillna({"has_member": False})
    )
    placement_status_df = (
        skew_join(archives.chat_message_join, chats_df, CHAT_KEY, "left")
        .groupBy(MESSAGE_KEY)
        .agg(F.max("has_member").alias("has_member"), F.lit(True).alias("is_placed"))
    )
    reason = (
        F.when(F.col("is_placed").isNull(), "no_placement")
        .when(F.col("has_member").isNull(), "missing_chat")
        .when(~F.col("has_member"), "no_member")
    )
    return (
        archives.messages.select(
            *MESSAGE_KEY, "date", display_text().alias("display_text")
        )
        .join(placement_status_df, MESSAGE_KEY, "left")
        .select(
            *MESSAGE_KEY,
            reason.alias("reason"),
            dates.readable_date().alias("readable_date"),
            "display_text"
        )
        .filter(F.col("reason").isNotNull())
    )


def audit_dates(messages_df: DataFrame, archive_list_df: DataFrame) -> DataFrame:
    """Count each archive's dates by class: ``missing``, ``negative``, ``seconds``, ``future`` or ``plausible``.

    ``future`` means after the archive was copied. ``late_count`` counts late-arriving messages with plausible dates.
    """
    copied_at_us = dates.timestamp_to_unix_micros("copied_at") - dates.EPOCH_UNIX_US
    copy_times_df = archive_list_df.select(
        "archive_id", (copied_at_us.cast("decimal(19,0)") * 1000).alias("copied_ns")
    )
    date = F.col("date")
    date_class = (
        F.when(~is_flag_set(date), "missing")
        .when(date < 0, "negative")
        .when(dates.is_in_seconds(date), "seconds")
        .when(date > F.col("copied_ns"), "future")
        .otherwise("plausible")
    )
    sliced_df = slice_large_groups(
        messages_df.select(*MESSAGE_KEY, "date"), ARCHIVE_KEY, ["message_id"]
    )
    classified_df = skew_join(sliced_df, copy_times_df, ARCHIVE_KEY, "left").withColumn(
        "date_class", date_class
    )
    plausible_date = F.when(F.col("date_class") == "plausible", date)
    return (
        with_window_columns(
            classified_df,
            ARCHIVE_KEY,
            ["message_id"],
            newest_before=preceding_max(plausible_date),
        )
        .groupBy("archive_id", "date_class")
        .agg(
            F.count("*").alias("message_count"),
            F.min(date).alias("min_date"),
            F.max(date).alias("max_date"),
            F.count_if(F.col("newest_before") - plausible_date > LATE_ARRIVAL_NS).alias(
                "late_count"
            ),
        )
    )
