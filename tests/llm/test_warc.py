"""Tests that WARC output is complete, well-formed and deterministic."""

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from chatstrata.llm import queries, warc
from chatstrata.llm.warc import read_warc, write_warc
from chatstrata.sinks.folders import HadoopPath
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES,
    frame,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
SMALL_FILE_OPTIONS = {"file_bytes": 6000, "shard_bytes": 40_000}


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def reference_summary(rows, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1(payload), *type_and_reference


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def parse_warc_records(data):
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), body[:-4]
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *["<p>copy</p>"] * 70,
        *(generate_text(rng, 90) for _ in range(120)),
    ]
    ids = rng.sample(range(-1000, 1000), len(bodies))
    return [
        (n, f"https://example.org/{n}", body)
        for n, body in zip(ids, bodies, strict=True)
    ]


def test_round_trip_stores_duplicates_as_revisit_records(spark, pages, tmp_path):
    write_warc(
        frame(spark, pages, PAGES),
        str(tmp_path),
        min_revisit_bytes=1,
        **SMALL_FILE_OPTIONS,
    )

    records_df = read_warc(spark, str(tmp_path))

    assert_same_rows(
        records_df.select(SUMMARY_COLUMNS), reference_summary(pages, min_bytes=1)
    )
    records_by_page = {row.page_id: row for row in records_df.collect()}
    for page_id, url, html in pages:
        response = records_by_page.get(
            records_by_page[page_id].refers_to, records_by_page[page_id]
        )
        assert (records_by_page[page_id].url, response.payload) == (
            url,
            (html or "").encode(),
        )


def test_files_are_sorted_rolled_and_well_formed(spark, pages, tmp_path):
    manifest_df = write_warc(
        frame(spark, pages, PAGES), str(tmp_path), **SMALL_FILE_OPTIONS
    )

    files = read_warc_files(tmp_path)
    page_ids = []
    response_ids = set()
    assert_same_rows(
        manifest_df.select("file_name", "byte_count", "sha256"),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in files.items()
        ],
    )
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    for data in files.values():
        (info, _), *records = parse_warc_records(data)
        assert info["WARC-Type"] == "warcinfo" and (
            len(data) <= SMALL_FILE_OPTIONS["file_bytes"] or len(records) == 1
        )
        for fields, block in records:
            assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
                len(block),
                f"sha1:{sha1(block)}",
            )
            page_ids.append(int(fields["WARC-Page-ID"]))
            if fields["WARC-Type"] == "response":
                response_ids.add(fields["WARC-Record-ID"])
            else:
                assert fields["WARC-Refers-To"] in response_ids
    assert page_ids == sorted(page_id for page_id, _, _ in pages)


def test_output_is_identical_after_repartition_task_retries_and_crash(
    spark, scaled_out, pages, tmp_path, monkeypatch
):
    write_warc(frame(spark, pages, PAGES), str(tmp_path / "calm"), **SMALL_FILE_OPTIONS)
    shuffled_df = frame(scaled_out, pages[::-1], PAGES).repartition(3)
    folder = tmp_path / "rough"
    make_record = warc._record

    def fail_on_first_attempt(fields, block):
        if (
            TaskContext.get().attemptNumber() == 0
            and fields.get("WARC-Page-ID", 1) % 16 == 0
        ):
            raise ConnectionError
        return make_record(fields, block)

    def simulate_crash(*_):
        raise ConnectionError

    monkeypatch.setattr(warc, "_record", fail_on_first_attempt)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopPath, "move_to", simulate_crash)
        write_warc(shuffled_df, str(folder), **SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(folder))
    write_warc(shuffled_df, str(folder), **SMALL_FILE_OPTIONS)

    assert read_warc_files(folder) == read_warc_files(tmp_path / "calm")
    assert {path.name for path in folder.iterdir()} == {
        *read_warc_files(folder),
        "manifest.parquet",
    }
    with pytest.raises(FileExistsError):
        write_warc(shuffled_df, str(folder))


def test_corrupt_record_is_detected(spark, tmp_path):
    write_warc(frame(spark, [(1, "u", "the original")], PAGES), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )

    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_one_record_per_edge_case_row(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, "", "a"),
        (2, "x\r\nWARC-Type: é", "b"),
        *[(3, "u", "c")] * 3,
        (3, "u", "d"),
    ]

    write_warc(with_clashing_columns(frame(spark, rows, PAGES)), str(tmp_path / "odd"))
    write_warc(frame(spark, [], PAGES), str(tmp_path / "empty"))

    records_df = read_warc(spark, str(tmp_path / "odd"))
    assert_same_rows(
        records_df.select("page_id", "url", "record_type", "refers_to"),
        [(None, "about:blank", "response", None), (1, "about:blank", "revisit", None)]
        + [(2, "x%0D%0AWARC-Type:%20%C3%A9", "response", None)]
        + [(3, "u", "response", None), (3, "u", "revisit", 3)] * 2,
    )
    assert len(set(collect_tuples(records_df.select("record_id")))) == len(rows)
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0


def test_sample_pages_round_trip(spark, data_dir):
    expected = reference_summary(
        collect_tuples(pq.read_table(f"{data_dir}/pages.parquet"))
    )

    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).select(SUMMARY_COLUMNS), expected
    )
