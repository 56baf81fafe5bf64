"""Test ingestion and cataloguing of raw archive files, using synthetic valid and corrupt files."""

import sqlite3
from contextlib import closing
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from chatstrata.jobs import ingest
from chatstrata.operators.layouts import EXPECTED_COLUMNS, summarize_schema_drift
from chatstrata.plans import diagnostics, files
from chatstrata.schemas import ARCHIVE_TABLES
from chatstrata.sinks.store import Store
from chatstrata.sources import archive_files
from chatstrata.sources.archive_files import (
    find_archive_files,
    message_columns,
    scan_files,
)
from chatstrata.sources.sqlite import SOURCE_TABLES
from chatstrata.sources.tables import read_archives
from tests.support import assert_same_rows, make_sqlite_file, table, collect_tuples

VALID_ARCHIVE = make_sqlite_file()
ROW_COUNTS = (3, 2, 2, 3, 4)
MESSAGES = [(1, "hello", None), (2, 'a, "b"', None), (5_000_000_000, None, b"hi")]

ACCEPTED = {
    "plain": VALID_ARCHIVE,
    "twin": VALID_ARCHIVE,
    "write-ahead-log": VALID_ARCHIVE[:18] + b"\x02\x02" + VALID_ARCHIVE[20:],
    "utf-16": make_sqlite_file(settings="PRAGMA encoding = 'UTF-16';"),
    "text-in-blob": make_sqlite_file(
        "UPDATE message SET attributedBody = 'hi' WHERE text IS NULL;"
    ),
    "extra-columns": make_sqlite_file(
        "ALTER TABLE message ADD body varchar(9) NOT NULL DEFAULT x'ff'; ALTER TABLE message ADD payloadData;"
    ),
    "other-case": make_sqlite_file(
        "ALTER TABLE message RENAME TO m; ALTER TABLE m RENAME TO MESSAGE; ALTER TABLE MESSAGE RENAME text TO Text;"
    ),
    "unnumbered": make_sqlite_file(
        "DROP TABLE chat_message_join;"
        "CREATE TABLE chat_message_join (message_id, chat_id, PRIMARY KEY (chat_id, message_id)) WITHOUT ROWID;"
        "INSERT INTO chat_message_join VALUES (1, 1), (2, 1), (2, 2), (7, 7);"
    ),
}
REJECTED = {
    "null": (None, "missing", None),
    "foreign": (b"<html>upload failed</html>" * 40, "unreadable", None),
    "one-byte": (b"S", "unreadable", None),
    "half": (VALID_ARCHIVE[: len(VALID_ARCHIVE) // 2], "unreadable", None),
    "last-byte-lost": (VALID_ARCHIVE[:-1], "unreadable", None),
    "scrambled": (
        VALID_ARCHIVE[:4096] + b"\xff" * 4096 + VALID_ARCHIVE[8192:],
        "unreadable",
        None,
    ),
    "no-table": (
        make_sqlite_file("DROP TABLE handle; UPDATE message SET text = x'00';"),
        "bad_schema",
        None,
    ),
    "no-key": (
        make_sqlite_file("ALTER TABLE chat_message_join RENAME message_id TO item;"),
        "bad_schema",
        None,
    ),
    "view": (
        make_sqlite_file(
            "ALTER TABLE message RENAME TO m; CREATE VIEW message AS SELECT * FROM m;"
        ),
        "bad_schema",
        None,
    ),
    "blob-in-text": (
        make_sqlite_file("UPDATE message SET text = x'6869' WHERE ROWID = 2;"),
        "bad_cell",
        2,
    ),
    "text-in-date": (
        make_sqlite_file("UPDATE message SET date = 'noon' WHERE ROWID = 1;"),
        "bad_cell",
        1,
    ),
    "real-in-link": (
        make_sqlite_file("UPDATE chat_message_join SET chat_id = 1.5 WHERE ROWID = 4;"),
        "bad_cell",
        4,
    ),
    "several-bad-cells": (
        make_sqlite_file(
            "UPDATE message SET text = x'00' WHERE ROWID > 2; UPDATE message SET date = 'noon' WHERE ROWID = 2;"
            "UPDATE handle SET id = x'00';"
        ),
        "bad_cell",
        2,
    ),
    "undecodable": (
        make_sqlite_file("UPDATE handle SET id = CAST(x'ff' AS TEXT) WHERE ROWID = 2;"),
        "bad_cell",
        2,
    ),
}
CONTENTS = ACCEPTED | {name: content for name, (content, _, _) in REJECTED.items()}


def make_archive_files_df(spark, contents, day=1):
    rows = [
        {
            "archive_id": name,
            "source_path": f"/in/{name}.db",
            "copied_at": datetime(2025, 1, day),
            "content": content,
        }
        for name, content in contents.items()
    ]
    return table(spark, "archive_files", rows)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("landing")))
    ingest.ingest(make_archive_files_df(spark, CONTENTS), store)
    return store


def test_report_contains_status_and_ingested_row_counts(landing):
    report = landing.read_current(ingest.REPORT, ["archive_id"])

    assert_same_rows(
        report.select("archive_id", "status", *ingest.ROW_COUNTS.values()),
        [(name, "ok", *ROW_COUNTS) for name in ACCEPTED]
        + [(name, status, 0, 0, 0, 0, 0) for name, (_, status, _) in REJECTED.items()],
    )


def test_accepted_files_are_fully_ingested_with_declared_schema(landing):
    for name, schema in ARCHIVE_TABLES.items():
        assert landing.read(name).schema == schema
    assert_same_rows(
        landing.read("messages").select(
            "archive_id", "message_id", "text", "attributedbody", "payload_data"
        ),
        [(name, *message, None) for name in ACCEPTED for message in MESSAGES],
    )


def test_rejected_files_are_quarantined(landing):
    assert_same_rows(
        landing.read(ingest.QUARANTINE)
        .dropna(subset="detail")
        .select("archive_id", "content", "status", "bad_row_id"),
        [(name, *rejection) for name, rejection in REJECTED.items()],
    )


def test_landing_zone_can_be_queried_as_data_dir(spark, landing):
    assert_same_rows(
        diagnostics.message_total(spark, landing.folder.uri),
        [(name, 3) for name in ACCEPTED],
    )


def test_each_archive_is_ingested_exactly_once_across_crash_and_reruns(
    spark, store, monkeypatch
):
    first_batch = make_archive_files_df(spark, {"one": VALID_ARCHIVE, "two": b""})

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest, "_report", raise_connection_error)
        ingest.ingest(first_batch, store)
    ingest.ingest(first_batch, store)
    ingest.ingest(first_batch, store)
    report = ingest.ingest(
        make_archive_files_df(
            spark, {"one": VALID_ARCHIVE, "two": VALID_ARCHIVE}, day=2
        ),
        store,
    )

    assert_same_rows(
        report.select("archive_id", "status"), [("one", "ok"), ("two", "ok")]
    )
    assert_same_rows(
        store.read("messages").groupBy("archive_id").count(), [("one", 3), ("two", 3)]
    )
    assert collect_tuples(
        store.read(ingest.QUARANTINE).select("archive_id", "status")
    ) == [("two", "missing")]


@pytest.mark.parametrize("way", ["in-ranges", "whole", "remote"])
def test_directory_scan_matches_table_validation_and_leaves_files_unchanged(
    spark, landing, tmp_path, way
):
    input_dir = tmp_path / "in" / "a+b (é) [1] 100%"
    input_dir.mkdir(parents=True)
    contents = {f"{name}.db": content or b"" for name, content in CONTENTS.items()} | {
        "notes.txt": b"skipped"
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    root = (
        f"viewfs://remote/files/{tmp_path.name}"
        if way == "remote"
        else f"file:{tmp_path}"
    )
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", "10000" if way == "remote" else "128m"
    )

    files_df = find_archive_files(session, f"{root}/in")
    scanned = scan_files(
        files_df, rows_per_range=1, max_whole_bytes=0 if way == "in-ranges" else 1 << 20
    )

    rejections = collect_tuples(
        landing.read(ingest.QUARANTINE).select(
            "archive_id", "status", "detail", "bad_row_id"
        )
    )
    expected_results = [*rejections, *((name, "ok", None, None) for name in ACCEPTED)]
    assert "content" not in files_df.columns
    assert_same_rows(
        scanned.verdicts.select(
            "source_path", "status", "detail", "bad_row_id", "content"
        ),
        [
            (f"{root}/in/{input_dir.name}/{name}.db", *result, None)
            for name, *result in expected_results
        ],
    )
    assert_same_rows(
        scanned.archives.messages.select("message_id", "text", "attributedbody"),
        MESSAGES * len(ACCEPTED),
    )
    assert scanned.archives.chat_message_join.count() == ROW_COUNTS[-1] * len(ACCEPTED)
    assert {path.name: path.read_bytes() for path in input_dir.iterdir()} == contents


def test_rows_emitted_before_invalid_cell_are_discarded(spark, monkeypatch):
    monkeypatch.setattr(archive_files, "_BATCH_BYTES", 1)

    scanned = scan_files(make_archive_files_df(spark, CONTENTS))

    assert_same_rows(
        scanned.archives.messages.select("archive_id").distinct(),
        [(name,) for name in ACCEPTED],
    )
    assert scanned.verdicts.count() == len(CONTENTS)


def test_rerun_does_not_reopen_ingested_files(spark, store, tmp_path, monkeypatch):
    def raise_permission_error(*_, **__):
        raise PermissionError

    (tmp_path / "phone.db").write_bytes(VALID_ARCHIVE)
    sources = [
        str(tmp_path / "phone.db"),
        f"viewfs://remote/files/{tmp_path.name}/phone.db",
    ]
    for source in sources:
        ingest.ingest(find_archive_files(spark, source), store)
    monkeypatch.setattr(archive_files, "open_archive", raise_permission_error)

    for source in sources:
        assert (
            collect_tuples(
                ingest.ingest(find_archive_files(spark, source), store).select("status")
            )
            == [("ok",)] * 2
        )


def test_output_files_are_range_partitioned_and_sorted_by_key(landing):
    paths = sorted(landing.read("messages").inputFiles())

    keys = [
        key
        for path in paths
        for key in collect_tuples(
            pq.read_table(path, columns=["archive_id", "message_id"])
        )
    ]

    assert keys == sorted(keys)


def test_columns_are_listed_as_declared_for_every_readable_file(spark):
    columns = message_columns(make_archive_files_df(spark, CONTENTS)).toPandas()

    readable_ids = {
        name for name, (_, status, _) in REJECTED.items() if status.startswith("bad_")
    } | ACCEPTED.keys()
    assert set(columns["archive_id"]) == readable_ids - {"view"}
    assert columns[columns["archive_id"] == "extra-columns"].iloc[
        :, 1:
    ].values.tolist() == [
        [0, "ROWID", "INTEGER"],
        [1, "text", "TEXT"],
        [2, "attributedBody", "BLOB"],
        [3, "date", "INTEGER"],
        [4, "is_from_me", "INTEGER"],
        [5, "body", "varchar(9)"],
        [6, "payloadData", ""],
    ]


def test_schema_drift_counts_files_per_column(spark):
    contents = {
        name: CONTENTS[name]
        for name in ("plain", "other-case", "extra-columns", "half")
    }
    contents["typed"] = make_sqlite_file("ALTER TABLE message ADD BODY TEXT;")

    drift = {
        name: stats
        for name, *stats in collect_tuples(
            summarize_schema_drift(
                message_columns(make_archive_files_df(spark, contents))
            )
        )
    }

    assert drift.keys() == {*EXPECTED_COLUMNS, "rowid", "body", "payloaddata"}
    assert drift["text"] == [True, 4, 0, 1, "TEXT"]
    assert drift["payload_data"] == [True, 0, 4, 0, None]
    assert drift["body"] == [False, 2, 2, 2, "TEXT"]
    assert drift["payloaddata"] == [False, 1, 3, 1, ""]


def test_ingested_shared_files_match_sqlite_rows(spark, data_dir, tmp_path):
    report = files.archive_ingest(spark, data_dir, str(tmp_path)).where("status = 'ok'")
    counts = {
        name: rest
        for name, *rest in collect_tuples(
            report.select("archive_id", *ingest.ROW_COUNTS.values())
        )
    }

    expected = []
    for file in pq.read_table(
        f"{data_dir}/archive_files.parquet", filters=[("archive_id", "in", counts)]
    ).to_pylist():
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.deserialize(file["content"])
            source_counts = [
                conn.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
                for name in SOURCE_TABLES.values()
            ]
            expected += conn.execute(
                "SELECT ?, ROWID, guid, text, date FROM message", [file["archive_id"]]
            )
        assert counts[file["archive_id"]] == source_counts
    ingested_df = read_archives(spark, str(tmp_path)).messages
    assert expected
    assert_same_rows(
        ingested_df.select("archive_id", "message_id", "guid", "text", "date"), expected
    )
