"""Streaming jobs for the update feed. Redelivered updates are deduplicated and late updates are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatstrata.archives import build_archive_filter
from chatstrata.functions.basics import floor_div
from chatstrata.functions.content import display_text
from chatstrata.functions.dates import timestamp_to_unix_micros
from chatstrata.functions.text import BLOB_COLUMNS
from chatstrata.operators.activity import with_session_number
from chatstrata.operators.keywords import find_phrase_matches
from chatstrata.operators.recovery import with_text
from chatstrata.operators.updates import (
    is_put,
    get_rejected_updates,
    rejection_reason,
    get_valid_updates,
)
from chatstrata.scaling.joins import apply_bloom_filter, skew_join
from chatstrata.schemas import CHAT_KEY, MESSAGE_KEY
from chatstrata.sinks.scratch import materialize
from chatstrata.sinks.store import Commit, Store
from chatstrata.streaming.runner import start

MESSAGE_STATES = "message_states"
QUARANTINE = "quarantine"
HOURS, HOUR_KEY = "hours", ["hour_start"]
SESSIONS = "sessions"
SESSION_KEY = [*CHAT_KEY, "start_us"]
ALERTS = "alerts"
ALERT_KEY = ["term_id", *MESSAGE_KEY]

SESSION_GAP_US = 3600 * 1_000_000
_SESSION_EVENTS = "session_events"


def maintain_message_states(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest update for each changed message into ``MESSAGE_STATES``, keeping deletes as tombstones.

    Invalid updates are appended to ``QUARANTINE`` with their rejection reason in the same commit.
    """
    version = F.struct(
        timestamp_to_unix_micros("captured_at").alias("captured_us"),
        "update_id",
        (~is_put()).alias("deleted"),
        F.when(is_put(), display_text()).alias("display_text"),
    )
    states = (
        get_valid_updates(updates)
        .select(*MESSAGE_KEY, "update_id", version.alias("version"))
        .dropDuplicates(["update_id"])
        .groupBy(MESSAGE_KEY)
        .agg(F.max("version").alias("winner"), F.count("*").alias("update_count"))
        .select(*MESSAGE_KEY, "winner.*", "update_count")
    )
    rejected_updates = get_rejected_updates(updates).select(
        F.struct("*").alias("rejected")
    )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        df = materialize(batch)
        commit.upsert(
            MESSAGE_STATES,
            df.filter(F.col("rejected").isNull()).drop("rejected"),
            MESSAGE_KEY,
        )
        commit.append(
            QUARANTINE, df.filter(F.col("rejected").isNotNull()).select("rejected.*")
        )

    return start(
        states.unionByName(rejected_updates, allowMissingColumns=True),
        store,
        write_batch,
        interval,
        "update",
    )


def maintain_hourly_metrics(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain feed volume, invalid update and unreadable put counts per UTC capture hour in ``HOURS``."""
    text_source = F.col("text_source")
    outcome = (
        F.when(rejection_reason().isNotNull(), "invalid")
        .when(~is_put(), "delete")
        .when(text_source.isNull(), "unreadable")
        .when(text_source.isin(*BLOB_COLUMNS), "blob")
        .otherwise("text")
    )
    hour_start = F.concat(
        F.substring(F.col("captured_at").cast("string"), 1, 13), F.lit(":00:00")
    )
    hourly_metrics = (
        with_text(updates)
        .select("update_id", hour_start.alias("hour_start"), outcome.alias("outcome"))
        .dropDuplicates(["update_id"])
        .groupBy(HOUR_KEY)
        .agg(
            F.count_if(F.col("outcome").isin("text", "blob", "unreadable")).alias(
                "put_count"
            ),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in ("delete", "invalid", "blob", "unreadable")
            ),
        )
    )
    return start(
        hourly_metrics,
        store,
        lambda batch, commit: commit.upsert(HOURS, batch, HOUR_KEY),
        interval,
        "update",
    )


def raise_alerts(
    updates: DataFrame, phrases: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append one row to ``ALERTS`` the first time any version of a message contains one of the ``phrases``."""

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        alerts = (
            find_phrase_matches(batch, phrases, [*MESSAGE_KEY, "update_id"])
            .select(*ALERT_KEY, "term")
            .distinct()
        )
        if commit.store.has_table(ALERTS):
            alerts = materialize(alerts)
            existing_alerts = apply_bloom_filter(
                build_archive_filter(alerts)(commit.store.read(ALERTS)),
                alerts,
                MESSAGE_KEY,
            )
            alerts = alerts.join(existing_alerts, ALERT_KEY, "left_anti")
        commit.append(ALERTS, alerts, lookup_keys=MESSAGE_KEY)

    puts = updates.filter(is_put()).select(
        *MESSAGE_KEY, "update_id", "date", "text", *BLOB_COLUMNS
    )
    return start(puts, store, write_batch, interval)


def track_sessions(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each chat's put events into ``SESSIONS``. A gap of more than one hour starts a new session.

    Spark's session windows cannot update a session without a watermark, and they process a whole chat in one task.
    Instead, puts are written to an event log and each micro-batch recomputes only the sessions it can affect.
    """

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        new_events = commit.append(
            _SESSION_EVENTS, batch, lookup_keys=[*CHAT_KEY, "captured_us"]
        )
        if not commit.store.has_table(SESSIONS):
            commit.upsert(SESSIONS, _sessionize(new_events), SESSION_KEY)
            return
        lookback_bounds = new_events.groupBy(CHAT_KEY).agg(
            (F.min("captured_us") - SESSION_GAP_US).alias("reach_us")
        )
        archive_filter = build_archive_filter(new_events)
        existing_sessions = apply_bloom_filter(
            archive_filter(commit.store.read_current(SESSIONS, SESSION_KEY)),
            new_events,
            CHAT_KEY,
        )
        candidate_sessions = skew_join(existing_sessions, lookback_bounds, CHAT_KEY)
        reopened_sessions = materialize(
            candidate_sessions.filter(F.col("end_us") >= F.col("reach_us")).select(
                SESSION_KEY
            )
        )
        event_log = apply_bloom_filter(
            archive_filter(commit.store.read(_SESSION_EVENTS)),
            reopened_sessions,
            CHAT_KEY,
        )
        rebuilt_sessions = materialize(
            _sessionize(
                new_events.unionByName(
                    _read_reopened_session_events(reopened_sessions, event_log)
                )
            )
        )
        commit.upsert(
            SESSIONS,
            rebuilt_sessions,
            SESSION_KEY,
            removed=reopened_sessions.join(rebuilt_sessions, SESSION_KEY, "left_anti"),
        )

    events = updates.filter(is_put() & F.col("chat_id").isNotNull()).select(
        *CHAT_KEY,
        "message_id",
        "update_id",
        timestamp_to_unix_micros("captured_at").alias("captured_us"),
    )
    return start(
        events.dropDuplicates(["update_id"]).drop("update_id"),
        store,
        write_batch,
        interval,
    )


def _read_reopened_session_events(
    reopened_sessions: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Return the logged events at or after the start of each chat's earliest reopened session.

    The additional global lower bound enables file skipping during the scan.
    """
    earliest_starts = reopened_sessions.groupBy(CHAT_KEY).agg(
        F.min("start_us").alias("start_us")
    )
    recent_events = event_log.filter(
        F.col("captured_us") >= reopened_sessions.agg(F.min("start_us")).scalar()
    )
    return (
        skew_join(recent_events, earliest_starts, CHAT_KEY)
        .filter(F.col("captured_us") >= F.col("start_us"))
        .drop("start_us")
    )


def _sessionize(events: DataFrame) -> DataFrame:
    bucket_key = [*CHAT_KEY, "bucket"]
    events = events.withColumn("bucket", floor_div("captured_us", SESSION_GAP_US))
    bucket_bounds = events.groupBy(bucket_key).agg(
        F.min("captured_us").alias("first"), F.max("captured_us").alias("last")
    )
    session_numbers = with_session_number(
        bucket_bounds, CHAT_KEY, "first", "last", SESSION_GAP_US
    )
    return (
        skew_join(events, session_numbers, bucket_key)
        .groupBy(*CHAT_KEY, "session_no")
        .agg(
            F.min("captured_us").alias("start_us"),
            F.max("captured_us").alias("end_us"),
            F.count("*").alias("update_count"),
            F.count_distinct("message_id").alias("message_count"),
        )
        .drop("session_no")
    )
