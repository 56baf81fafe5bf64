"""Test data builders and assertion helpers."""

import sqlite3
import tempfile
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import closing
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chatstrata.plans import load_sql_definition
from chatstrata.schemas import TABLES
from chatstrata.session import (
    GRAPH_CHUNK_ROWS,
    MAX_BROADCAST_ROWS,
    MAX_DIRECT_NEEDLES,
    MIN_SPLIT_ROWS,
)

Rows = list[dict[str, Any]]

# 2024-01-01 00:00:00 UTC as a raw timestamp (nanoseconds since 2001-01-01).
NEW_YEAR_NS = 725_760_000_000_000_000
SECOND = 1_000_000_000

SCALE_OUT_SETTINGS = {
    MIN_SPLIT_ROWS.name: "2",
    MAX_DIRECT_NEEDLES.name: "3",
    GRAPH_CHUNK_ROWS.name: "40",
    MAX_BROADCAST_ROWS.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.session.timeZone": "America/New_York",
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an input table from partial rows. ``archive_id`` defaults to ``a`` and other columns to null."""
    return pa.Table.from_pylist(
        [{"archive_id": "a", **row} for row in rows], to_arrow_schema(TABLES[name])
    )


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def assign_message_ids(messages: Rows) -> Rows:
    return [
        {"message_id": message_id, **row} for message_id, row in enumerate(messages, 1)
    ]


def write_tables(folder: Path, tables: Mapping[str, Rows], part: int = 0) -> str:
    """Write one Parquet part file per table in a data directory. Omitted tables get a file with no rows."""
    for name in TABLES:
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_folder / f"part-{part}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's ``.sql`` files in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        return conn.sql(load_sql_definition(name)).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def collect_in_message_order(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.orderBy("message_id").select(column).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine decimal places."""

    def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
        rows = collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        return Counter(
            tuple(
                f"{value:.9f}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def make_rich_text_blob(*runs: str, marker: str = "NSAttributedString") -> bytes:
    """Build a blob that is detected as rich text, with the given runs delimited by non-printable bytes."""
    return (
        b"\x84"
        + marker.encode()
        + b"\x00"
        + b"".join(run.encode() + b"\x86" for run in runs)
    )


def length_prefix(length: int) -> bytes:
    if length < 0x80:
        return bytes([length])
    return (
        b"\x81" + length.to_bytes(2, "little")
        if length < 1 << 16
        else b"\x82" + length.to_bytes(4, "little")
    )


RICH_TEXT_HEADER = b"\x04\x0bstreamtyped\x84\x84\x84\x12NSAttributedString\x00\x92\x84\x84\x84\x08NSString\x01\x94\x84\x01+"


def rich_text(*runs: tuple[str, Mapping[str, str]], unit: str = "utf-16-le") -> bytes:
    """Serialize (text, attributes) runs as rich text. Identical attributes are written once and referenced by index."""

    def encode_string(text: str) -> bytes:
        return length_prefix(len(text.encode())) + text.encode()

    blob = RICH_TEXT_HEADER + encode_string("".join(text for text, _ in runs)) + b"\x86"
    seen_attributes: list[Mapping[str, str]] = []
    for text, attributes in runs:
        blob += b"\x97" if seen_attributes else b"\x84\x02iI"
        is_new = attributes not in seen_attributes
        seen_attributes += [attributes] * is_new
        blob += length_prefix(seen_attributes.index(attributes) + 1)
        blob += length_prefix(len(text.encode(unit)) // len("x".encode(unit)))
        if is_new:
            pairs = {"__kIMMessagePartAttributeName": "0", **attributes}.items()
            entries = b"".join(
                b"\x92\x84\x96\x96" + encode_string(item) + b"\x86"
                for pair in pairs
                for item in pair
            )
            blob += (
                b"\x92\x84\x84\x84\x0cNSDictionary\x00\x94\x84\x01i\x01"
                + entries
                + b"\x86"
            )
    return blob + b"\x86"


# The addresses and messages in this file are synthetic test data.
SQLITE_SETUP_SQL = """
CREATE TABLE message (ROWID INTEGER PRIMARY KEY, text TEXT, attributedBody BLOB, date INTEGER, is_from_me INTEGER);
CREATE TABLE handle (ROWID INTEGER PRIMARY KEY, id TEXT);
CREATE TABLE chat (ROWID INTEGER PRIMARY KEY);
CREATE TABLE chat_handle_join (chat_id INTEGER, handle_id INTEGER);
CREATE TABLE chat_message_join (chat_id INTEGER, message_id INTEGER);
INSERT INTO message VALUES (1, 'hello', NULL, 725760001000000000, 1), (2, 'a, "b"', NULL, 725760002000000000, 0),
                           (5000000000, NULL, x'6869', NULL, 0);
INSERT INTO handle VALUES (1, 'ann@example.com'), (2, '+15550100002');
INSERT INTO chat VALUES (1), (2);
INSERT INTO chat_handle_join VALUES (1, 1), (2, 2), (9, NULL);
INSERT INTO chat_message_join VALUES (1, 1), (2, 2), (2, 2), (2, 5000000000);
"""


def make_sqlite_file(extra_sql: str = "", settings: str = "") -> bytes:
    """Build a three-message SQLite archive, apply ``extra_sql`` and return the serialized database."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(settings + SQLITE_SETUP_SQL + extra_sql)
        return conn.serialize()


def make_sqlite_file_with_wal(
    *transactions: str, start: bytes | None = None
) -> tuple[bytes, bytes]:
    """Apply the transactions and return the archive file and its write-ahead log, copied while the database is open."""
    with tempfile.TemporaryDirectory() as folder:
        path = Path(folder) / "live.db"
        path.write_bytes(make_sqlite_file() if start is None else start)
        with closing(sqlite3.connect(path)) as conn:
            conn.executescript(
                "PRAGMA journal_mode = WAL; PRAGMA wal_autocheckpoint = 0;"
            )
            for transaction in transactions:
                conn.executescript(f"BEGIN; {transaction} COMMIT;")
            return path.read_bytes(), Path(f"{path}-wal").read_bytes()
