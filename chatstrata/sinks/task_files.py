"""Executor-side file I/O for formats that have no Spark reader or writer."""

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, Any]

_ARROW_SCHEMES = {"": "file", "s3a": "s3"}
_BLOCK_BYTES = 1 << 20
_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20


class Storage:
    """PyArrow file access for Spark URIs and local paths. Caches one connection per host."""

    def __init__(self) -> None:
        self._hosts: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, authority, path = re.fullmatch(
            r"(?s)(?:(\w+):(?://([^/]*))?)?(/.*)", uri
        ).groups(default="")
        host = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if host not in self._hosts:
            self._hosts[host] = fs.FileSystem.from_uri(host)
        filesystem, root = self._hosts[host]
        return filesystem, root.rstrip("/") + path

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_file(path)

    def blocks(self, uri: str) -> Iterator[bytes]:
        """Yield the contents of a file in 1 MiB blocks."""
        with self.open(uri) as file:
            for offset in range(0, file.size(), _BLOCK_BYTES):
                yield file.read(min(_BLOCK_BYTES, file.size() - offset))

    @contextmanager
    def create(self, uri: str, staging_dir: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file in ``staging_dir`` for writing, and move it to ``uri`` on success."""
        filesystem, staged_path = self.resolve(f"{staging_dir}/{uuid.uuid4().hex}")
        with filesystem.open_output_stream(
            staged_path, buffer_size=_BLOCK_BYTES
        ) as file:
            yield file
        filesystem.move(staged_path, self.resolve(uri)[1])


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """Yield the rows of Arrow batches as dicts, converting at most ``_BATCH_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def to_record_batches(
    rows: Iterator[Row], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by both row count and byte size."""
    arrow_schema = to_arrow_schema(schema)
    for first_row in rows:
        chunk, size = [], 0
        for row in itertools.chain([first_row], rows):
            chunk.append(row)
            size += sum(
                len(value) for value in row.values() if isinstance(value, bytes | str)
            )
            if len(chunk) == _BATCH_ROWS or size >= _BATCH_BYTES:
                break
        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
