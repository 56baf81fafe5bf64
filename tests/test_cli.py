"""End-to-end CLI tests, from a synthetic archive file to the exported CSV."""

import pytest

from chatstrata.cli import main
from chatstrata.sinks.store import Store
from tests.support import make_sqlite_file, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")

ANN_CSV = b"date,sender,message,service,has_attachments,message_type\r\n2024-01-01 00:00:01,Me,hello,Unknown,No,Text\r\n"


@pytest.fixture(scope="module")
def archive_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("device") / "archive.sqlite"
    path.write_bytes(make_sqlite_file())
    return str(path)


@pytest.fixture(scope="module")
def landing(spark, archive_file, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    assert main(["ingest", archive_file, folder]) == 0
    return folder


def read_exported_csvs(folder):
    return [path.read_bytes() for path in sorted(folder.glob("files/*/*.csv"))]


def test_export_directly_from_archive_file(archive_file, tmp_path):
    assert (
        main(["export-files", archive_file, str(tmp_path / "new"), "--term", "ANN"])
        == 0
    )
    assert read_exported_csvs(tmp_path / "new") == [ANN_CSV]


def test_export_in_another_time_zone(archive_file, tmp_path):
    assert (
        main(
            [
                "export-files",
                archive_file,
                str(tmp_path),
                "--term",
                "ann",
                "--zone",
                "Asia/Tokyo",
            ]
        )
        == 0
    )
    assert read_exported_csvs(tmp_path) == [ANN_CSV.replace(b"00:00:01", b"09:00:01")]


def test_search_prints_matches(landing, capsys):
    assert main(["search", landing, "555"]) == 0

    stdout = capsys.readouterr().out
    assert "+15550100002" in stdout and "ann@example.com" not in stdout


def test_preview_and_empty_print_messages_for_selected_contact(landing, capsys):
    assert (
        main(["preview", landing, "", "--selection", "2", "--zone", "Asia/Tokyo"]) == 0
    )
    assert main(["empty", landing, "555"]) == 0

    stdout = capsys.readouterr().out
    assert (
        "[2024-01-01 09:00:01] Me: hello" in stdout
        and "6869" in stdout
        and "+15550100002" not in stdout
    )


def test_transcripts_exclude_erased_contact(landing, tmp_path):
    assert main(["erase", landing, str(tmp_path / "copy"), "+1 (555) 010-0002"]) == 0
    assert main(["transcripts", str(tmp_path / "copy"), str(tmp_path / "chats")]) == 0

    assert [path.name for path in tmp_path.glob("chats/files/*/*")] == ["1.jsonl"]


def test_export_one_or_all_contacts(landing, tmp_path):
    assert (
        main(
            ["export", landing, str(tmp_path / "one"), "--term", "", "--selection", "2"]
        )
        == 0
    )
    assert main(["export", landing, str(tmp_path / "all")]) == 0

    assert read_exported_csvs(tmp_path / "one") == [ANN_CSV]
    assert len(read_exported_csvs(tmp_path / "all")) == 2


def test_analyze_writes_diagnostics(spark, landing, tmp_path):
    assert main(["analyze", landing, "555", str(tmp_path)]) == 0
    assert collect_tuples(
        Store(spark, str(tmp_path)).read("empty_messages").select("attributedbody_hex")
    ) == [("6869",)]


def test_named_query_saves_result(spark, landing, tmp_path):
    assert main(["query", "message_total", landing, "--output", str(tmp_path)]) == 0
    assert collect_tuples(
        Store(spark, str(tmp_path)).read("result").select("message_total")
    ) == [(3,)]


@pytest.mark.parametrize("command", ["ingest", "export", "export-files"])
def test_missing_input_exits_with_error(command, tmp_path, capsys):
    assert main([command, str(tmp_path / "absent"), str(tmp_path / "output")]) == 1
    assert "absent" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_folder_without_archives_exits_with_error(tmp_path):
    assert main(["export-files", str(tmp_path), str(tmp_path / "output")]) == 1
