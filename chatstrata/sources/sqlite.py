"""Opening and checking one SQLite archive inside a task. Files are never changed."""

import io
import os
import shutil
import sqlite3
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from functools import partial
from pathlib import Path
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from chatstrata.schemas import ARCHIVE_TABLES
from chatstrata.sources.write_ahead_log import LOG_SUFFIX, apply_log

# The name that each landed table has inside a file.
SOURCE_TABLES = {
    "messages": "message",
    "handles": "handle",
    "chats": "chat",
    "chat_handle_join": "chat_handle_join",
    "chat_message_join": "chat_message_join",
}

# The landed column that takes the ROWID. The other columns of these tables are optional; join tables need all.
_ID_COLUMNS = {"messages": "message_id", "handles": "handle_id", "chats": "chat_id"}

_ARROW_SCHEMAS = {
    table: to_arrow_schema(schema).remove(0) for table, schema in ARCHIVE_TABLES.items()
}
_ACCEPTED_CELL_TYPES = {
    pa.int64(): (int,),
    pa.string(): (str,),
    pa.binary(): (bytes, str),
}
_STORAGE_CLASSES = {
    int: "an integer",
    float: "a real number",
    str: "text",
    bytes: "a blob",
}
_BATCH_ROWS = 10_000
_HEADER_BYTES = 100

RowRange = tuple[int, int]


class InvalidArchiveError(Exception):
    """An archive that cannot land. ``status`` is ``missing``, ``unreadable``, ``bad_schema`` or ``bad_cell``."""

    def __init__(self, status: str, detail: str, row_id: int | None = None):
        super().__init__(detail)
        self.status = status
        self.row_id = row_id


def open_temp_file(shared_folder: str | None) -> BinaryIO:
    """An empty file that vanishes when closed: in the cluster's shared folder if that is mounted, else in memory."""
    if shared_folder is None:
        return io.BytesIO()
    os.makedirs(shared_folder, exist_ok=True)
    return tempfile.NamedTemporaryFile(dir=shared_folder)


@contextmanager
def open_archive(
    file: Mapping[str, Any], with_log: bool = True, verify: bool = True
) -> Iterator[sqlite3.Connection]:
    """Open a database from its ``content``, from a private ``copy`` or, read-only, from its ``mounted_path``.

    What its write-ahead log commits counts as well: the log is ``wal_content`` or ``log_copy``, or lies beside the
    path. Raises ``Rejected`` if the result is not an intact database, also when that only shows inside the block.
    """
    with ExitStack() as resources:
        main = _open_recovered(file, with_log, resources)
        size = main.seek(0, io.SEEK_END)
        in_memory = isinstance(main, io.BytesIO)
        if size < _HEADER_BYTES:
            raise InvalidArchiveError(
                "unreadable", "the file is too short to be a database"
            )

        location = (
            ":memory:"
            if in_memory
            else f"{Path(main.name).absolute().as_uri()}?immutable=1"
        )
        database = resources.enter_context(closing(sqlite3.connect(location, uri=True)))
        database.text_factory = partial(str, encoding="utf-8", errors="surrogateescape")
        try:
            if in_memory:
                database.deserialize(_clear_wal_flags(main.getvalue()))
            database.execute("PRAGMA trusted_schema = OFF")
            if verify:
                _verify_integrity(database, size)
            yield database
        except (sqlite3.DatabaseError, UnicodeDecodeError) as error:
            raise InvalidArchiveError("unreadable", str(error)) from error


def create_shared_copy(file: Mapping[str, Any], with_log: bool, folder: str) -> str:
    """The path of a new copy in ``folder`` that other tasks can open without a log. May raise ``Rejected``."""
    os.makedirs(folder, exist_ok=True)
    with ExitStack() as resources:
        main = _open_recovered(file, with_log, resources)
        copy = resources.enter_context(
            tempfile.NamedTemporaryFile(dir=folder, delete=False)
        )
        main.seek(0)
        shutil.copyfileobj(main, copy)
        return copy.name


def _open_recovered(
    file: Mapping[str, Any], with_log: bool, resources: ExitStack
) -> BinaryIO:
    """The database as its log leaves it, or on its own."""
    main, log = _open_database_and_wal(file, with_log, resources)
    if not main.seek(0, io.SEEK_END):
        raise InvalidArchiveError("missing", "the file has no content")
    main.flush()
    if not (with_log and log.read(1)):
        return main
    log.seek(0)
    # SQLite recovers only files, and would pad one that is cut short with zeros, which can hide the loss.
    if isinstance(main, io.BytesIO) or _is_truncated(main):
        apply_log(log, main)
        main.flush()
        return main
    _checkpoint(main.name, log)
    return resources.enter_context(open(main.name, "rb"))


def _is_truncated(main: BinaryIO) -> bool:
    """Whether a file ends before the pages that its header counts. A page size of 1 stands for 65,536."""
    main.seek(0)
    header = main.read(_HEADER_BYTES)
    page_size = int.from_bytes(header[16:18])
    pages = int.from_bytes(header[28:32])
    return main.seek(0, io.SEEK_END) < max(
        _HEADER_BYTES, pages * (65_536 if page_size == 1 else page_size)
    )


def _checkpoint(private_path: str, log: BinaryIO) -> None:
    """Have SQLite move the log's commits into a private copy. It clears away its copy of the log when it closes."""
    with open(private_path + LOG_SUFFIX, "xb") as beside:
        shutil.copyfileobj(log, beside)
    with closing(sqlite3.connect(private_path)) as database:
        try:
            # An exclusive connection needs no shared memory, which network mounts lack.
            database.execute("PRAGMA locking_mode = EXCLUSIVE")
            database.execute("PRAGMA trusted_schema = OFF")
            database.execute("PRAGMA wal_checkpoint(TRUNCATE)").fetchall()
        except (sqlite3.DatabaseError, UnicodeDecodeError) as error:
            # A full or failing disk is no fault of the archive.
            if getattr(error, "sqlite_errorcode", 0) & 0xFF in (
                sqlite3.SQLITE_FULL,
                sqlite3.SQLITE_IOERR,
            ):
                raise
            raise InvalidArchiveError("unreadable", str(error)) from error


def _open_database_and_wal(
    file: Mapping[str, Any], with_log: bool, resources: ExitStack
) -> tuple[BinaryIO, BinaryIO]:
    """The database and its log, which may be empty. Where there is a log to apply, the database is a private copy."""
    if "copy" in file:
        file["log_copy"].seek(0)
        return file["copy"], file["log_copy"]
    if "mounted_path" not in file:
        return io.BytesIO(file["content"]), io.BytesIO(file.get("wal_content"))
    original = resources.enter_context(open(file["mounted_path"], "rb"))
    if not (with_log and file["log_size"]):
        return original, io.BytesIO()
    copy = resources.enter_context(open_temp_file(file["shared_folder"]))
    shutil.copyfileobj(original, copy)
    return copy, resources.enter_context(open(file["mounted_path"] + LOG_SUFFIX, "rb"))


def _clear_wal_flags(content: bytes) -> bytes:
    """Header bytes 18 and 19 are 2 if the device used a write-ahead log, which an in-memory copy cannot have."""
    return (
        content[:18] + b"\x01\x01" + content[20:]
        if content[18:20] == b"\x02\x02"
        else content
    )


def _verify_integrity(database: sqlite3.Connection, size: int) -> None:
    (finding,) = database.execute("PRAGMA integrity_check(1)").fetchone()
    if finding != "ok":
        raise InvalidArchiveError("unreadable", _replace_unencodable_chars(finding))
    pages, page_size = database.execute(
        "SELECT * FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    if size < max(pages, 1) * page_size:
        raise InvalidArchiveError("unreadable", "the file ends inside a page")


def get_declared_columns(
    database: sqlite3.Connection, source_table: str
) -> list[tuple[str, str]]:
    """The name and declared type of each column of a table, in order; none if there is no such table."""
    found = database.execute(
        """SELECT c.name, c.type FROM sqlite_master AS t, pragma_table_xinfo(t.name) AS c
           WHERE t.type = 'table' AND t.name = ? COLLATE NOCASE ORDER BY c.cid""",
        [source_table],
    )
    return [
        (_replace_unencodable_chars(name), _replace_unencodable_chars(declared_type))
        for name, declared_type in found
    ]


def validate_schema(database: sqlite3.Connection) -> dict[str, list[str]]:
    """For each landed table, the SQL expression of each column. Raises ``Rejected`` if a required one is absent."""
    layout = {}
    for table, source in SOURCE_TABLES.items():
        declared = {
            name.lower()
            for name, _ in get_declared_columns(database, source)
            if name.isascii()
        }
        if not declared:
            raise InvalidArchiveError("bad_schema", f"there is no table {source}")
        expressions = {
            name: f'"{name}"' if name in declared else "NULL"
            for name in _ARROW_SCHEMAS[table].names
        }
        if table in _ID_COLUMNS:
            expressions[_ID_COLUMNS[table]] = "ROWID"
            absent = (
                [] if "rowid" in declared or _has_rowid(database, source) else ["ROWID"]
            )
        else:
            absent = [name for name in expressions if name not in declared]
        if absent:
            raise InvalidArchiveError(
                "bad_schema", f"table {source} has no column {absent[0]}"
            )
        layout[table] = list(expressions.values())
    return layout


def _has_rowid(database: sqlite3.Connection, source_table: str) -> bool:
    """Whether SQLite numbers the table's rows itself, as it does unless the table is WITHOUT ROWID."""
    try:
        database.execute(f"SELECT _rowid_ FROM {source_table} LIMIT 0")
    except sqlite3.OperationalError:
        return False
    return True


def compute_row_ranges(
    database: sqlite3.Connection, table: str, rows_per_range: int
) -> Iterator[RowRange | None]:
    """Inclusive ranges of row numbers that split a table evenly; just None if its rows are not numbered."""
    source = SOURCE_TABLES[table]
    if not _has_rowid(database, source):
        yield None
        return
    first = -(2**63)
    skip_ahead = f"SELECT _rowid_ FROM {source} WHERE _rowid_ >= ? ORDER BY _rowid_ LIMIT 1 OFFSET ?"
    while following := database.execute(skip_ahead, (first, rows_per_range)).fetchone():
        yield first, following[0] - 1
        first = following[0]
    yield first, 2**63 - 1


def read_rows(
    database: sqlite3.Connection,
    table: str,
    expressions: list[str],
    row_range: RowRange | None = None,
) -> Iterator[pa.RecordBatch]:
    """A table's rows with the landed columns and types. Raises ``Rejected`` at a cell that does not fit."""
    source = SOURCE_TABLES[table]
    row_id = "ROWID" if table in _ID_COLUMNS or _has_rowid(database, source) else "NULL"
    within = "WHERE _rowid_ BETWEEN ? AND ?" if row_range else ""
    query = f"SELECT CAST({row_id} AS INTEGER), {', '.join(expressions)} FROM {source} NOT INDEXED {within}"
    cursor = database.execute(query, row_range or ())
    while rows := cursor.fetchmany(_BATCH_ROWS):
        _, *columns = zip(*rows, strict=True)
        try:
            arrays = [
                _to_array(table, field, cells)
                for field, cells in zip(_ARROW_SCHEMAS[table], columns, strict=True)
            ]
        except ValueError:
            _raise_on_first_invalid_cell(table, rows)
            raise
        yield pa.record_batch(arrays, schema=_ARROW_SCHEMAS[table])


def _to_array(table: str, field: pa.Field, cells: tuple) -> pa.Array:
    """Raises ``ValueError``, naming what a cell holds, if one does not fit."""
    accepted = set(_ACCEPTED_CELL_TYPES[field.type])
    if field.name != _ID_COLUMNS.get(table):
        accepted.add(type(None))
    if wrong := set(map(type, cells)) - accepted:
        raise ValueError(_STORAGE_CLASSES.get(wrong.pop(), "null"))
    try:
        return pa.array(cells, field.type)
    except UnicodeEncodeError as error:
        raise ValueError("undecodable text") from error


def _raise_on_first_invalid_cell(table: str, rows: list[tuple]) -> None:
    """Going row by row names the same cell however the table was cut into ranges and batches."""
    for row_id, *cells in rows:
        for field, cell in zip(_ARROW_SCHEMAS[table], cells, strict=True):
            try:
                _to_array(table, field, (cell,))
            except ValueError as problem:
                where = f"{SOURCE_TABLES[table]}.{field.name} of ROWID {row_id}"
                raise InvalidArchiveError(
                    "bad_cell", f"{where} holds {problem}", row_id
                ) from None


def _replace_unencodable_chars(text: str) -> str:
    return text.encode(errors="replace").decode()
