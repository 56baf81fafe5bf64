"""Test recovery of databases copied while in use, using synthetic files, write-ahead logs (WALs) and corruption."""

import sqlite3
from contextlib import closing
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from chatstrata.jobs import ingest
from chatstrata.plans.files import live_archive_recovery
from chatstrata.schemas import MESSAGE_CONTENT_FIELDS
from chatstrata.sources import archive_files, sqlite
from tests.support import (
    SQLITE_SETUP_SQL,
    assert_same_rows,
    make_sqlite_file_with_wal,
    make_sqlite_file,
    collect_tuples,
    write_tables,
)

EDITS = "UPDATE message SET is_from_me = NULL WHERE ROWID = 1; DELETE FROM message WHERE ROWID = 2;"
MAIN, LOG = make_sqlite_file_with_wal(
    EDITS, "INSERT INTO message (ROWID, text) VALUES (7, 'new');"
)
BAD_LINKS = make_sqlite_file("UPDATE chat_handle_join SET chat_id = 'x';")

HELLO = (1, "hello")
QUOTE = (2, 'a, "b"')
BLOB = (5_000_000_000, "hi")
UNTOUCHED = {HELLO: "none", QUOTE: "none", BLOB: "none"}
EDITED = {HELLO: "changed", QUOTE: "deleted", BLOB: "none"}
ALL_NEW = dict.fromkeys(UNTOUCHED, "added")

CASES = {
    "whole": (MAIN, LOG, {**EDITED, (7, "new"): "added"}),
    "cut": (MAIN, LOG[:-1], EDITED),
    "damaged": (MAIN, LOG[:-9] + b"x" * 9, EDITED),
    "header": (MAIN, LOG[:32], UNTOUCHED),
    "foreign-log": (MAIN, b"not a log" * 999, UNTOUCHED),
    "empty-log": (MAIN, b"", UNTOUCHED),
    "no-log": (MAIN, None, UNTOUCHED),
    "only-in-log": (*make_sqlite_file_with_wal(SQLITE_SETUP_SQL, start=b""), ALL_NEW),
    "mended": (
        *make_sqlite_file_with_wal(
            "UPDATE chat_handle_join SET chat_id = 1;", start=BAD_LINKS
        ),
        ALL_NEW,
    ),
    "no-content": (b"", LOG, {}),
    "foreign": (b"not a database" * 999, b"", {}),
    "spoilt": (*make_sqlite_file_with_wal("UPDATE message SET date = 'noon';"), {}),
}


@pytest.mark.parametrize("source", ["table", "folder", "remote", "remote-unmounted"])
def test_committed_wal_changes_are_ingested_exactly_once(
    spark, store, tmp_path, monkeypatch, source
):
    if source.endswith("unmounted"):
        monkeypatch.setattr(
            archive_files, "scratch_path", lambda *_: "viewfs://remote/files/shared"
        )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, (content, wal, _) in CASES.items():
        (input_dir / f"{name}.db").write_bytes(content)
        if wal is not None:
            (input_dir / f"{name}.db-wal").write_bytes(wal)
    original_contents = {path: path.read_bytes() for path in input_dir.iterdir()}
    copied_at = datetime(2025, 1, 1)
    rows = [
        {
            "archive_id": name,
            "source_path": f"/{name}.db",
            "copied_at": copied_at,
            "content": content,
            "wal_content": wal,
        }
        for name, (content, wal, _) in CASES.items()
    ]
    path = {
        "table": write_tables(tmp_path / "data", {"live_archives": rows}),
        "folder": str(input_dir),
        "remote": f"viewfs://remote/files/{tmp_path.name}/in",
    }[source.removesuffix("-unmounted")]

    live_archive_recovery(spark, path, store.folder.uri)
    recovered_df = live_archive_recovery(spark, path, store.folder.uri)

    report = store.read_current(ingest.REPORT, ["archive_id"])
    case_names = report.selectExpr(
        "archive_id", "regexp_extract(source_path, '([a-z-]+)[.]db$') AS name"
    )
    expected = [
        (name, *message, effect)
        for name, (*_, effects) in CASES.items()
        for message, effect in effects.items()
    ]
    actual = recovered_df.join(case_names, "archive_id")
    assert_same_rows(
        actual.select("name", "message_id", "extracted_text", "log_effect"), expected
    )
    assert store.read("messages").count() == sum(
        effect != "deleted" for *_, effect in expected
    )
    assert_same_rows(
        store.read(ingest.QUARANTINE)
        .join(case_names, "archive_id")
        .select("name", "status"),
        [("no-content", "missing"), ("foreign", "unreadable"), ("spoilt", "bad_cell")],
    )
    assert {
        path: path.read_bytes() for path in input_dir.iterdir()
    } == original_contents


@pytest.mark.parametrize("remote", [False, True])
def test_large_database_with_wal_is_read_by_multiple_tasks(
    spark, tmp_path, monkeypatch, remote
):
    monkeypatch.setattr(
        archive_files, "scratch_path", lambda *_: str(tmp_path / "shared")
    )
    new_rows = [(message_id, "new") for message_id in range(10, 50)]
    content, wal = make_sqlite_file_with_wal(
        EDITS,
        f"INSERT INTO message (ROWID, text) VALUES {', '.join(map(str, new_rows))};",
    )
    (tmp_path / "chat.db").write_bytes(content)
    (tmp_path / "chat.db-wal").write_bytes(wal)
    path = f"viewfs://remote/files/{tmp_path.name}" if remote else str(tmp_path)

    scanned = archive_files.scan_files(
        archive_files.find_archive_files(spark, path), True, 3, max_whole_bytes=0
    )

    messages = scanned.archives.messages
    assert_same_rows(
        messages.select("message_id"),
        [(message_id,) for message_id, _ in [HELLO, BLOB, *new_rows]],
    )
    assert collect_tuples(scanned.verdicts.select("status")) == [("ok",)]
    assert sum("tag=messages/" in file for file in messages.inputFiles()) > 1
    assert sorted(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    ) == sorted([content, wal])


@pytest.mark.parametrize("name", [*CASES, "main-cut-short"])
def test_sqlite_recovery_of_mounted_file_matches_in_memory_recovery(
    tmp_path, monkeypatch, name
):
    def get_dump_or_error(**file):
        try:
            with sqlite.open_archive(file) as conn:
                return list(conn.iterdump())
        except sqlite.InvalidArchiveError as error:
            return error.status, str(error)

    content, wal, *_ = CASES.get(name, (MAIN[:-1], LOG))
    path = tmp_path / "chat.db"
    path.write_bytes(content)
    wal_size = (tmp_path / "chat.db-wal").write_bytes(wal or b"")
    expected = get_dump_or_error(content=content, wal_content=wal)
    if name in CASES:
        monkeypatch.delattr(sqlite, "apply_log")

    assert (
        get_dump_or_error(
            mounted_path=str(path),
            log_size=wal_size,
            shared_folder=str(tmp_path / "shared"),
        )
        == expected
    )
    assert not list(tmp_path.glob("shared/*"))


def test_wal_changes_in_shared_archives_match_sqlite(spark, data_dir, tmp_path):
    def read_messages(name, content, wal):
        (tmp_path / name).write_bytes(content)
        (tmp_path / f"{name}-wal").write_bytes(wal or b"")
        with closing(sqlite3.connect(tmp_path / name)) as conn:
            conn.row_factory = sqlite3.Row
            has_table = conn.execute("PRAGMA table_info(message)").fetchall()
            rows = (
                conn.execute("SELECT ROWID, * FROM message").fetchall()
                if has_table
                else []
            )
        rows_by_id = {
            row[0]: {key.lower(): value for key, value in dict(row).items()}
            for row in rows
        }
        return {
            row_id: [row.get(column) for column in MESSAGE_CONTENT_FIELDS]
            for row_id, row in rows_by_id.items()
        }

    actual = live_archive_recovery(spark, data_dir).select(
        "archive_id", "message_id", "log_effect"
    )

    ingested_ids, files, expected = (
        {row[0] for row in collect_tuples(actual)},
        pq.read_table(f"{data_dir}/live_archives.parquet"),
        [],
    )
    for name, content, wal in collect_tuples(
        files.select(["archive_id", "content", "wal_content"])
    ):
        if name in ingested_ids:
            old, new = read_messages(f"{name}.old", content, None), read_messages(
                name, content, wal
            )
            expected += [
                (name, row_id, "deleted") for row_id in old.keys() - new.keys()
            ]
            expected += [(name, row_id, "added") for row_id in new.keys() - old.keys()]
            expected += [
                (name, row_id, "none" if old[row_id] == new[row_id] else "changed")
                for row_id in old.keys() & new.keys()
            ]
    assert (
        len(ingested_ids) > len(files) / 2
        and len({effect for *_, effect in expected}) == 4
    )
    assert_same_rows(actual, expected)
