"""Tests for CSV exports: file contents, auxiliary tables, reruns and refreshes. All messages are synthetic."""

import csv
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from chatstrata.jobs import export
from chatstrata.plans import diagnostics, exports, keywords
from chatstrata.schemas import ARCHIVE_TABLES
from chatstrata.sinks import store as stores
from chatstrata.sinks.csv_files import HEADER, read_files, write_files
from chatstrata.sinks.store import Store
from chatstrata.sources.tables import read_archives, read_table
from tests.support import (
    NEW_YEAR_NS,
    assert_same_rows,
    assign_message_ids,
    run_sql,
    collect_tuples,
    write_tables,
)

SUMMARY_COLUMNS = ["archive_id", "handle_id", "record_count", "byte_count", "sha256"]


def snapshot_files(folder):
    """Map each file under ``folder`` to its inode and modification time, to detect rewrites."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


def collect_contact_rows(data, contact_keys):
    return [row for row in collect_tuples(data) if row[:2] in contact_keys]


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "data_dir"), ("scaled_out", "awkward_dir")]
)
def test_file_contents_match_reference_sql(request, tmp_path, session, folder):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(folder)
    output = tmp_path / "a b%" / "é"

    manifest_df = exports.csv_export(session, folder, str(output))

    assert_same_rows(
        manifest_df.select(SUMMARY_COLUMNS), run_sql(folder, "file_measures")
    )
    file_digests = {
        path: hashlib.sha256(path.read_bytes()).hexdigest()
        for path in snapshot_files(output / "files")
    }
    assert file_digests == {
        Path(path): digest
        for path, digest in collect_tuples(manifest_df.select("file_path", "sha256"))
    }
    assert not snapshot_files(output / "_staging")


def test_long_conversation_is_written_and_read_in_segments(
    scaled_out, awkward_dir, tmp_path
):
    store = Store(scaled_out, str(tmp_path))

    manifest_df = export.export_all(
        read_archives(scaled_out, awkward_dir), store, exports.DEFAULT_OPTIONS
    )

    largest_file = manifest_df.orderBy("record_count", ascending=False).first()
    assert (
        max(segment["record_count"] for segment in largest_file["segments"])
        < largest_file["record_count"] / 2
    )
    assert_same_rows(read_files(manifest_df), run_sql(awkward_dir, "export_rows"))


def test_rerun_rewrites_only_corrupt_files(spark, awkward_dir, tmp_path):
    initial_rows = collect_tuples(exports.csv_export(spark, awkward_dir, str(tmp_path)))
    corrupt_path = Path(initial_rows[0][-1])
    original_bytes = corrupt_path.read_bytes()
    corrupt_path.write_bytes(original_bytes[:-2] + b"??")
    before = snapshot_files(tmp_path / "files")

    rerun_df = exports.csv_export(
        spark, awkward_dir, str(tmp_path), export.ExportOptions(datetime(2026, 1, 1))
    )

    assert_same_rows(rerun_df, initial_rows)
    assert corrupt_path.read_bytes() == original_bytes
    assert {
        path for path, _ in snapshot_files(tmp_path / "files").items() ^ before.items()
    } == {corrupt_path}


def test_writes_are_idempotent_under_task_retries(
    scaled_out, awkward_dir, tmp_path, monkeypatch
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    def write_then_fail_once(*args):
        files_df = write_files(*args)
        return files_df.mapInArrow(fail_on_first_attempt, files_df.schema)

    monkeypatch.setattr(export.csv_files, "write_files", write_then_fail_once)
    manifest_df = exports.csv_export(scaled_out, awkward_dir, str(tmp_path))

    assert_same_rows(
        manifest_df.select(SUMMARY_COLUMNS), run_sql(awkward_dir, "file_measures")
    )
    assert len(snapshot_files(tmp_path / "files")) == manifest_df.count()


def test_conversation_export_writes_request_and_contact_reports(
    spark, awkward_dir, store
):
    contact_keys = set(
        collect_tuples(
            exports.conversation_export(spark, awkward_dir, store.folder.uri).select(
                SUMMARY_COLUMNS[:2]
            )
        )
    )

    assert_same_rows(
        store.read("requests").drop("message_limit"), run_sql(awkward_dir, "best_match")
    )
    query_by_table = {
        "preview": "timeline_preview",
        "recovery_summary": "recovery_summary",
        "empty_messages": "empty_message_report",
    }
    for table_name, query_name in query_by_table.items():
        assert_same_rows(
            store.read(table_name),
            collect_contact_rows(run_sql(awkward_dir, query_name), contact_keys),
        )
    expected_manifest = run_sql(awkward_dir, "export_manifest").drop_columns(
        "name_collides"
    )
    assert_same_rows(
        store.read(export.MANIFEST).select(expected_manifest.column_names),
        collect_contact_rows(expected_manifest, contact_keys),
    )


def test_contact_analysis_writes_full_diagnostics(spark, awkward_dir, store):
    contact_keys = set(
        collect_tuples(
            diagnostics.contact_analysis(spark, awkward_dir, store.folder.uri).select(
                SUMMARY_COLUMNS[:2]
            )
        )
    )

    assert_same_rows(
        store.read("empty_messages"),
        collect_contact_rows(
            run_sql(awkward_dir, "empty_message_report"), contact_keys
        ),
    )


@pytest.mark.parametrize(
    ("term", "selection", "records"),
    [
        (
            "",
            1,
            [
                (2, 1, "Unknown", "+15550100002", "hi"),
                (2, 2, "2024-01-01 00:00:02", "+15550100002", 'a, "b"'),
            ],
        ),
        ("", 2, [(1, 1, "2024-01-01 00:00:01", "Me", "hello")]),
        ("nobody", 1, []),
    ],
)
def test_export_directly_from_archive_files(
    spark, awkward_dir, store, term, selection, records
):
    result_df = exports.archive_file_export(
        spark, awkward_dir, store.folder.uri, term, selection
    )

    assert_same_rows(
        result_df,
        [
            (name, *row, "Unknown", "No", "Text")
            for name in ("file-0", "file-1")
            for row in records
        ],
    )
    assert collect_tuples(
        store.read(export.ARCHIVE_REPORT)
        .orderBy("archive_id")
        .select("status", "message_total")
    ) == [
        ("ok", 3),
        ("ok", 3),
        ("missing", 0),
        ("unreadable", 0),
        ("bad_schema", 0),
    ]


def test_refresh_rewrites_only_changed_files_and_recovers_from_crash(
    spark, store, tmp_path, monkeypatch
):
    key_rows = [{"chat_id": i, "handle_id": i, "message_id": i} for i in (1, 2, 3, 4)]
    change_feed = [
        {"change_kind": "put", "text": "old", "date_read": 5},
        {"change_kind": "put", "text": "new"},
        {"change_kind": "delete"},
    ]
    tables = dict.fromkeys(
        ["handles", "chats", "chat_handle_join", "chat_message_join"], key_rows
    ) | {
        "messages": assign_message_ids([{"text": "old"}] * 4),
        "message_updates": [
            {**row, "update_id": row["message_id"], "captured_at": datetime(2025, 1, 1)}
            for row in assign_message_ids(change_feed)
        ],
    }
    folder = write_tables(tmp_path / "data", tables)
    archives = read_archives(spark, folder)
    updates_df = read_table(spark, folder, "message_updates")
    paths = dict(
        collect_tuples(
            export.export_all(archives, store, exports.DEFAULT_OPTIONS).select(
                "handle_id", "file_path"
            )
        )
    )
    before = snapshot_files(Path(paths[1]).parent)

    def simulate_crash(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stores.Commit, "replace", simulate_crash)
        export.refresh_export(archives, updates_df, store)
    changes_df = export.refresh_export(archives, updates_df, store)

    outcomes = dict(collect_tuples(changes_df.select("handle_id", "outcome")))
    assert outcomes == {1: "unchanged", 2: "rewritten", 3: "removed", 4: "unchanged"}
    assert {
        path.stem
        for path, _ in snapshot_files(Path(paths[1]).parent).items() ^ before.items()
    } == {"2", "3"}
    assert Path(paths[3]).read_bytes() == HEADER
    refreshed_df = read_files(store.read(export.MANIFEST))
    assert dict(collect_tuples(refreshed_df.select("handle_id", "message"))) == {
        1: "old",
        2: "new",
        4: "old",
    }
    assert set(
        collect_tuples(
            export.refresh_export(archives, updates_df, store).select("outcome")
        )
    ) == {("unchanged",)}


def test_refresh_preserves_export_time_zone(spark, tmp_path):
    message = {
        "message_id": 1,
        "chat_id": 1,
        "handle_id": 1,
        "text": "same",
        "date": NEW_YEAR_NS,
    }
    upsert = {
        **message,
        "update_id": 1,
        "change_kind": "put",
        "captured_at": datetime(2025, 1, 1),
    }
    tables = dict.fromkeys(ARCHIVE_TABLES, [message])
    tables |= {"search_requests": [{"request_id": 1}], "message_updates": [upsert]}

    options = export.ExportOptions(zone="Asia/Tokyo")
    changes_df = exports.incremental_export(
        spark, write_tables(tmp_path, tables), options=options
    )

    assert collect_tuples(changes_df.select("outcome")) == [("unchanged",)]


def test_passages_round_trip_through_csv(spark, awkward_dir, tmp_path):
    passages_df = keywords.keyword_context_export(spark, awkward_dir, str(tmp_path))

    csv_rows = []
    for path in sorted(tmp_path.glob("*/passages.csv/*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += [
                (row["archive_id"], int(row["seq"]), row["display_text"])
                for row in csv.DictReader(file)
            ]
    sorted_df = passages_df.orderBy("archive_id", "chat_id", "seq")
    assert csv_rows == collect_tuples(
        sorted_df.select("archive_id", "seq", "display_text")
    )
