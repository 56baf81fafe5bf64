"""A deterministic sharded writer and a digest-verifying reader for WARC 1.1 web archives.

Records are range-partitioned and sorted by page id, and each shard rolls over to a new file by compressed size.
Every record is a separate gzip member. Headers, record ids and digests depend only on the content, so the same
input produces identical files on any cluster. Payloads are deduplicated: each is stored once, and later pages with
the same payload become revisit records.
"""

import base64
import gzip
import hashlib
import itertools
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.llm.shards import (
    DEFAULT_SHARD_BYTES,
    compute_shard_boundaries,
    commit_files,
    read_manifest,
    sort_into_shards,
)
from chatstrata.llm.texts import sanitize_text
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import BLOB, INTEGER, TEXT, schema_of
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize
from chatstrata.sinks.task_files import Row, Storage, to_record_batches, iter_rows

_MANIFEST_SCHEMA = schema_of(
    file_name=TEXT,
    first_page_id=INTEGER,
    last_page_id=INTEGER,
    record_count=INTEGER,
    byte_count=INTEGER,
    sha256=TEXT,
)
_RECORDS_SCHEMA = schema_of(
    page_id=INTEGER,
    url=TEXT,
    record_type=TEXT,
    refers_to=INTEGER,
    payload=BLOB,
    payload_bytes=INTEGER,
    payload_digest=TEXT,
    record_id=TEXT,
    file_name=TEXT,
)

# The WARC 1.1 profile for revisit records whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_UNKNOWN_URL = "about:blank"
_HEADER_BYTES = 500
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime = _UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1_000_000_000,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the
    response record, and the rest, including duplicates of that row, become revisit records. A file exceeds
    ``file_bytes`` only if it holds a single page.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null or empty URL becomes
    ``about:blank``, and characters that are invalid in a header are percent-encoded. Null ids sort first. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    payload = sanitize_text("html").cast("binary")
    records_df = pages_df.select(
        F.col("page_id").cast("long").alias("id"),
        sanitize_text("url").alias("url"),
        # The format calls for SHA-1, but SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    index_df = materialize(
        records_df.select("id", "url", "content", F.length("payload").alias("size"))
    )
    boundaries = compute_shard_boundaries(
        index_df.withColumn("size", F.col("size") + _HEADER_BYTES), shard_bytes
    )

    # Union duplicate markers with the pages and sort them together. A join would shuffle every payload a second time.
    combined_df = records_df.unionByName(
        _find_duplicate_payloads(index_df, min_revisit_bytes), allowMissingColumns=True
    )
    sharded_df = sort_into_shards(
        combined_df, boundaries, "url", "content", F.col("original").isNull()
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shards(folder: str, staging_dir: str) -> DataFrame:
        return sharded_df.mapInArrow(
            lambda batches: to_record_batches(
                _write_files(iter_rows(batches), folder, staging_dir, date, file_bytes),
                _MANIFEST_SCHEMA,
            ),
            _MANIFEST_SCHEMA,
        )

    return commit_files(pages_df.sparkSession, path, write_shards)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per page from a directory committed by ``write_warc``. A corrupt record fails the job.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit record has a null
    ``payload``, and its ``refers_to`` is the id of the page that stores the payload.
    """
    files_df = (
        read_manifest(spark, path)
        .select("file_name", "file_path")
        .repartition(parallelism(spark))
    )
    return files_df.mapInArrow(
        lambda batches: to_record_batches(
            _read_files(iter_rows(batches)), _RECORDS_SCHEMA
        ),
        _RECORDS_SCHEMA,
    )


def _find_duplicate_payloads(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return a marker row for each page with a duplicated payload, pointing to the first page with that payload."""
    eligible_df = index_df.filter(F.col("size") >= min_bytes)
    groups_df = eligible_df.groupBy("content").agg(
        F.min(F.struct("id", "url")).alias("original"), F.count("*").alias("n")
    )
    return skew_join(eligible_df, groups_df.filter(F.col("n") > 1), ["content"]).select(
        "id", "url", "content", "original"
    )


def _write_files(
    rows: Iterator[Row], folder: str, staging_dir: str, date: str, file_bytes: int
) -> Iterator[Row]:
    storage = Storage()
    for shard, members in itertools.groupby(
        _iter_gzip_members(rows, date), key=lambda pair: pair[0]["shard"]
    ):
        page, member = next(members)
        file_counter = itertools.count()
        while page:
            file_name = f"pages-{shard:06d}-{next(file_counter):05d}.warc.gz"
            warcinfo = _build_warcinfo_record(file_name, date)
            entry = {
                "file_name": file_name,
                "first_page_id": page["id"],
                "record_count": 0,
                "byte_count": len(warcinfo),
            }
            digest = hashlib.sha256(warcinfo)
            with storage.create(f"{folder}/{file_name}", staging_dir) as file:
                file.write(warcinfo)
                while page and (
                    not entry["record_count"]
                    or entry["byte_count"] + len(member) <= file_bytes
                ):
                    digest.update(member)
                    entry["byte_count"] += file.write(member)
                    entry["record_count"] += 1
                    entry["last_page_id"] = page["id"]
                    page, member = next(members, (None, None))
            yield {**entry, "sha256": digest.hexdigest()}


def _iter_gzip_members(rows: Iterator[Row], date: str) -> Iterator[tuple[Row, bytes]]:
    """Yield each page with its compressed record. Duplicate markers must immediately precede their page."""
    for _, group in itertools.groupby(
        rows, key=lambda row: (row["id"], row["url"], row["content"])
    ):
        original = None
        occurrence_counter = itertools.count()
        for row in group:
            if row["original"]:
                original = {**row["original"], "content": row["content"]}
            else:
                yield row, _build_page_record(
                    row, next(occurrence_counter), original, date
                )


def _build_page_record(
    page: Row, repeat: int, original: Row | None, date: str
) -> bytes:
    payload = page["payload"]
    record_id = _page_record_id(page, repeat)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original or _page_record_id(original, 0) == record_id:
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _page_record_id(original, 0),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return _record(fields | revisit_fields, http_header)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: chatstrata\r\nformat: WARC File Format 1.1\r\n")


def _record(fields: Mapping[str, Any], block: bytes) -> bytes:
    header = _format_header(
        "WARC/1.1",
        {**fields, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(header + block + b"\r\n\r\n", wbits=_GZIP_WBITS)


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _page_record_id(page: Row, repeat: int) -> str:
    return _record_id(f"{page['id']} {repeat} {page['content'].hex()} {page['url']}")


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or _UNKNOWN_URL


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_files(manifest_entries: Iterator[Row]) -> Iterator[Row]:
    storage = Storage()
    for entry in manifest_entries:
        with storage.open(entry["file_path"]) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            for fields, block in _parse_records(stream):
                if fields["WARC-Type"] != "warcinfo":
                    yield {
                        **_parse_page(fields, block),
                        "file_name": entry["file_name"],
                    }


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version_line := stream.readline():
        fields = _parse_header(
            version_line + b"".join(itertools.takewhile(bytes.strip, stream))
        )
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _parse_header(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().splitlines()[1:])


def _parse_page(fields: Mapping[str, str], block: bytes) -> Row:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": int(_parse_header(http_header)["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_id": fields["WARC-Record-ID"],
    }
