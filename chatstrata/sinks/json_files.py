"""Read and write one ordered JSON Lines file per chat."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatstrata.schemas import TEXT
from chatstrata.sinks import ordered_files

_LAYOUT = ordered_files.FileLayout("chat_id", "jsonl")


def write_files(
    df: DataFrame, schema: StructType, folder: str, staging_dir: str
) -> DataFrame:
    """Write each chat's ``schema`` columns to ``<folder>/<archive>/<chat_id>.jsonl``; see ``ordered_files``."""
    json_line = F.concat(
        F.to_json(F.struct(schema.names), {"ignoreNullFields": "false"}), F.lit("\n")
    )
    return ordered_files.write_files(
        df.withColumn("record", json_line), _LAYOUT, folder, staging_dir
    )


def read_files(manifest_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the files in a ``write_files`` manifest using ``schema``. A malformed record fails the job."""
    lines_df = ordered_files.read_files(
        manifest_df, _LAYOUT, _parse_lines, {"line": TEXT}
    )
    return lines_df.select(
        F.inline(F.array(F.from_json("line", schema, {"mode": "FAILFAST"})))
    )


def _parse_lines(file: pa.NativeFile) -> Iterator[tuple[str]]:
    return zip(io.TextIOWrapper(file, encoding="utf-8", newline="\n"))
