"""Read and write one ordered CSV file per contact."""

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chatstrata.functions.csv_format import EXPORT_COLUMNS, RECORD_END
from chatstrata.schemas import TEXT
from chatstrata.sinks import ordered_files
from chatstrata.sinks.ordered_files import Renderer

HEADER = (",".join(EXPORT_COLUMNS) + RECORD_END).encode()

_LAYOUT = ordered_files.FileLayout(
    "handle_id", "csv", labels=("contact_identifier",), header=HEADER, quote=b'"'
)


def write_files(
    records_df: DataFrame, folder: str, staging_dir: str, render: Renderer | None = None
) -> DataFrame:
    """Write each contact's ``record`` strings to ``<folder>/<archive>/<handle_id>.csv``; see ``ordered_files``."""
    return ordered_files.write_files(records_df, _LAYOUT, folder, staging_dir, render)


def read_files(manifest_df: DataFrame) -> DataFrame:
    """Read the CSV files in a ``write_files`` manifest, with ``seq`` as the record number after the header."""
    return ordered_files.read_files(
        manifest_df, _LAYOUT, _parse_csv, dict.fromkeys(EXPORT_COLUMNS, TEXT)
    )


def _parse_csv(file: pa.NativeFile) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.TextIOWrapper(file, encoding="utf-8", newline=""))
