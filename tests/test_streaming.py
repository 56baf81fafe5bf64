"""Streaming queries match the batch results regardless of micro-batch boundaries and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from chatstrata.jobs import ingest
from chatstrata.operators.updates import get_rejected_updates
from chatstrata.plans import streams
from chatstrata.sinks import store as stores
from chatstrata.sinks.folders import HadoopPath
from chatstrata.sources.tables import read_table, stream_table
from chatstrata.streaming import feed
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables

STREAMED_TABLES = {
    "stream_timeline_append": ["messages"],
    "stream_contact_inbox": ["messages"],
    "stream_message_placement": ["messages", "chat_message_join"],
    "stream_message_state": ["message_updates"],
    "stream_hourly_recovery": ["message_updates"],
    "stream_chat_sessions": ["message_updates"],
    "stream_keyword_alerts": ["message_updates"],
}


@pytest.fixture
def run_in_three_parts(spark, store, tmp_path, monkeypatch):
    """Return a runner that writes the streamed tables in three batches, restarting the query for each.

    The first run fails just after writing its commit marker, so Spark replays the batch; the second fails just before.
    """
    original_touch = HadoopPath.touch
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)

    def fail_after_commit(marker):
        original_touch(marker)
        raise ConnectionError

    def fail_before_commit(_):
        raise ConnectionError

    def run(query, streamed_tables):
        tables = generate_edge_case_tables()

        def run_batch(index):
            static_tables = tables if index == 0 else {}
            input_dir = write_tables(
                tmp_path / "data",
                static_tables
                | {name: tables[name][index::3] for name in streamed_tables},
                index,
            )
            return query(spark, input_dir, store.folder.uri)

        for index, failing_touch in enumerate([fail_after_commit, fail_before_commit]):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="ConnectionError"
            ):
                patch.setattr(HadoopPath, "touch", failing_touch)
                run_batch(index)
        return run_batch(2)

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, run_in_three_parts, awkward_dir, store, name
):
    result_df = run_in_three_parts(getattr(streams, name), STREAMED_TABLES[name])

    assert_same_rows(result_df, run_sql(awkward_dir, name))
    if name == "stream_message_state":
        rejected_df = get_rejected_updates(
            read_table(spark, awkward_dir, "message_updates")
        )
        assert_same_rows(store.read(feed.QUARANTINE), rejected_df)


def test_incoming_files_are_ingested_exactly_once(run_in_three_parts, store):
    profiles_df = run_in_three_parts(streams.stream_archive_ingest, ["archive_files"])

    rejected = [
        ("file-2", "missing"),
        ("file-3", "unreadable"),
        ("file-4", "bad_schema"),
    ]
    assert_same_rows(
        profiles_df,
        [(name, "ok", 3, 2, 1, 0, 1, 0, 3) for name in ("file-0", "file-1")]
        + [(*row, *[0] * 7) for row in rejected],
    )
    assert store.read("messages").count() == 6
    assert_same_rows(
        store.read(ingest.QUARANTINE).select("archive_id", "status"), rejected
    )


def test_late_update_merges_two_sessions_in_running_query(spark, store, tmp_path):
    def write_updates(batch_index, hours):
        base_update = {"change_kind": "put", "chat_id": 1, "message_id": 1}
        rows = [
            {
                **base_update,
                "update_id": hour,
                "captured_at": datetime(1970, 1, 1, hour),
            }
            for hour in hours
        ]
        return write_tables(tmp_path / "data", {"message_updates": rows}, batch_index)

    def process_and_collect_sessions():
        query.processAllAvailable()
        sessions_df = store.read_current(feed.SESSIONS, feed.SESSION_KEY).orderBy(
            "start_us"
        )
        return collect_tuples(
            sessions_df.selectExpr(
                "start_us div 3600000000", "end_us div 3600000000", "update_count"
            )
        )

    query = feed.track_sessions(
        stream_table(spark, write_updates(0, [1, 3, 9]), "message_updates"),
        store,
        "1 second",
    )
    try:
        assert process_and_collect_sessions() == [(1, 1, 1), (3, 3, 1), (9, 9, 1)]
        write_updates(1, [2, 3])
        assert process_and_collect_sessions() == [(1, 3, 3), (9, 9, 1)]
    finally:
        query.stop()


def test_separate_sessions_are_not_merged_across_unix_epoch(spark, tmp_path):
    timestamps = [datetime(1969, 12, 31, 23, 10), datetime(1970, 1, 1, 0, 50)]
    base_update = {"change_kind": "put", "chat_id": 1, "message_id": 1}
    rows = [
        {**base_update, "update_id": i, "captured_at": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]

    assert (
        streams.stream_chat_sessions(
            spark, write_tables(tmp_path, {"message_updates": rows})
        ).count()
        == 2
    )
