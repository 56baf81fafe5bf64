"""Messaging activity over time. Only messages with a date greater than 0 are included.

Window functions run over monthly, daily or hourly aggregates rather than individual messages, so the date range
bounds their partition size. The exception is reply latency, which uses sliced windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import dates
from chatstrata.functions.basics import div
from chatstrata.functions.content import is_outgoing
from chatstrata.operators.links import (
    Measure,
    get_chat_messages,
    aggregate_by_contact,
    count_measure,
)
from chatstrata.operators.recovery import with_display_zone
from chatstrata.scaling import ordering
from chatstrata.schemas import (
    ARCHIVE_KEY,
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_KEY,
    MESSAGE_ORDER,
)


def _select_dated_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.filter(dates.has_valid_date()).select(
        *MESSAGE_KEY, "date", is_outgoing().alias("outgoing")
    )


def compute_monthly_activity(archives: Archives) -> DataFrame:
    """Count each contact's messages per UTC month, with the running total and month-over-month change."""
    monthly_df = aggregate_by_contact(
        archives,
        _select_dated_messages(archives.messages),
        by={"first_day": F.trunc(dates.utc_day(), "month")},
        outgoing_count=count_measure(F.col("outgoing")),
        incoming_count=count_measure(~F.col("outgoing")),
    )
    window = Window.partitionBy(CONTACT_KEY).orderBy("first_day")
    total = F.col("outgoing_count") + F.col("incoming_count")
    is_consecutive_month = F.lag("first_day").over(window) == F.add_months(
        "first_day", -1
    )
    return monthly_df.select(
        *CONTACT_KEY,
        dates.month_label("first_day").alias("month"),
        "outgoing_count",
        "incoming_count",
        F.sum(total).over(window).alias("running_count"),
        (
            total - F.when(is_consecutive_month, F.lag(total).over(window)).otherwise(0)
        ).alias("monthly_change"),
    )


def count_by_weekday_and_hour(
    messages_df: DataFrame, archive_list_df: DataFrame
) -> DataFrame:
    """Count each archive's messages by weekday (1 is Monday) and hour in the owner's time zone."""
    local_timestamp = dates.to_local_timestamp("date", F.col("display_zone"))
    total = F.col("outgoing_count") + F.col("incoming_count")
    return (
        with_display_zone(_select_dated_messages(messages_df), archive_list_df)
        .withColumn("local", local_timestamp)
        .groupBy(
            "archive_id",
            (F.weekday("local") + 1).alias("weekday"),
            F.hour("local").alias("local_hour"),
        )
        .agg(
            F.count_if("outgoing").alias("outgoing_count"),
            F.count_if(~F.col("outgoing")).alias("incoming_count"),
        )
        .withColumn(
            "archive_share", total / F.sum(total).over(Window.partitionBy(ARCHIVE_KEY))
        )
    )


def compute_streaks(archives: Archives) -> DataFrame:
    """Compute each contact's longest streak of active UTC days, longest inactivity gap and last active day."""
    daily_df = aggregate_by_contact(
        archives,
        _select_dated_messages(archives.messages),
        by={"day": dates.utc_day()},
        total=count_measure(),
    )
    window = Window.partitionBy(CONTACT_KEY).orderBy("day")
    is_streak_start = F.coalesce(F.col("silence") > 0, F.lit(True))
    streak_length = F.date_diff("day", "streak_start").cast("long") + 1
    return (
        daily_df.withColumn(
            "silence", F.date_diff("day", F.lag("day").over(window)).cast("long") - 1
        )
        .withColumn(
            "streak_start", F.max(F.when(is_streak_start, F.col("day"))).over(window)
        )
        .groupBy(CONTACT_KEY)
        .agg(
            F.count("*").alias("active_days"),
            F.max(streak_length).alias("longest_streak"),
            F.min(F.struct(-streak_length, "streak_start"))["streak_start"]
            .cast("string")
            .alias("streak_start"),
            F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence"),
            F.max("day").cast("string").alias("last_active"),
        )
    )


def with_session_number(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: int,
) -> DataFrame:
    """Sessionize activity intervals, incrementing ``session_no`` after each gap longer than ``max_gap``.

    Pre-aggregate events into one interval per ``time div max_gap`` bucket. A bucket cannot span two sessions,
    and a hot key's events are reduced to one row per bucket before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(start_column)
    is_same_session = F.coalesce(
        F.col(start_column) - F.lag(end_column).over(window) <= max_gap, F.lit(False)
    )
    return intervals_df.withColumn(
        "session_no", F.count_if(~is_same_session).over(window)
    )


def sessions(archives: Archives, max_gap_ns: int = dates.HOUR_NS) -> DataFrame:
    """Group each contact's messages into sessions separated by inactivity gaps longer than ``max_gap_ns``."""
    intervals_df = aggregate_by_contact(
        archives,
        _select_dated_messages(archives.messages),
        by={"bucket": div("date", max_gap_ns)},
        opener=Measure(F.min, F.struct(*MESSAGE_ORDER, "outgoing")),
        end_date=Measure(F.max, F.col("date")),
        message_count=count_measure(),
        outgoing_count=count_measure(F.col("outgoing")),
    ).withColumn("start_date", F.col("opener.date"))
    return (
        with_session_number(
            intervals_df, CONTACT_KEY, "start_date", "end_date", max_gap_ns
        )
        .groupBy(*CONTACT_KEY, "session_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("message_count").alias("message_count"),
            F.sum("outgoing_count").alias("outgoing_count"),
            F.min_by("opener.outgoing", "start_date").alias("opened_by_me"),
        )
    )


def reply_latency(archives: Archives) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum reply latency for each side of a chat."""
    messages_df = ordering.slice_large_groups(
        _select_dated_messages(archives.messages), ARCHIVE_KEY, MESSAGE_ORDER
    )
    previous_message = ordering.previous_row(*MESSAGE_ORDER, "outgoing")
    replies_df = (
        ordering.with_window_columns(
            get_chat_messages(archives, messages_df),
            CHAT_KEY,
            MESSAGE_ORDER,
            before=previous_message,
        )
        .filter(F.col("outgoing") != F.col("before.outgoing"))
        .select(
            *CHAT_KEY,
            ordering.SLICE,
            F.when(F.col("outgoing"), "me").otherwise("them").alias("replier"),
            (F.col("date") - F.col("before.date")).alias("delay"),
            "message_id",
        )
    )
    group_keys = [*CHAT_KEY, "replier"]
    sort_keys = ["delay", "message_id"]
    replies_df = ordering.slice_large_groups(
        ordering.materialize_if_sliced(replies_df), group_keys, sort_keys
    )
    ranked_df = ordering.with_window_columns(
        replies_df,
        group_keys,
        sort_keys,
        place=ordering.position(),
        replies=ordering.group_size(),
    )

    def compute_percentile(percent: int) -> Column:
        return F.max(
            F.when(
                F.col("place") == div(F.col("replies") * percent + 99, 100),
                F.col("delay"),
            )
        )

    return ranked_df.groupBy(group_keys).agg(
        F.count("*").alias("reply_count"),
        compute_percentile(50).alias("median_ns"),
        compute_percentile(90).alias("p90_ns"),
        F.max("delay").alias("max_ns"),
    )
