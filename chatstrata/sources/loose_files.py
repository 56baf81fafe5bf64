"""List and read standalone databases and their optional write-ahead logs (WALs) on any file system Spark supports.

Listing does not read file contents. Files on a mounted path are opened in place. All others are streamed
through Spark in small chunks to the task that opens them, and are never loaded into a single column value.
"""

import itertools
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.scaling.joins import broadcast_if_small
from chatstrata.schemas import TIMESTAMP
from chatstrata.sinks.folders import HadoopPath
from chatstrata.sinks.task_files import Row
from chatstrata.sources.sqlite import open_temp_file
from chatstrata.sources.write_ahead_log import LOG_SUFFIX

_SEPARATOR = b"\n"


def list_databases(location: HadoopPath, pattern: str) -> DataFrame:
    """Return ``archive_id``, ``source_path``, ``copied_at``, ``size`` and ``log_size`` for each database.

    ``location`` is a file or a directory. The ID is a hash of the path and modification time, so a fresh copy is a
    new archive. ``mounted_path`` is added if tasks can open the files directly. Raises ``FileNotFoundError`` if no
    databases are found.
    """
    reader = location.spark.read.format("binaryFile")
    uris = [location.uri]
    if location.is_folder():
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"{pattern}{{,{LOG_SUFFIX}}}"
        )
    elif HadoopPath(location.spark, location.uri + LOG_SUFFIX).exists():
        uris.append(location.uri + LOG_SUFFIX)
    files_df = reader.load(list(map(_escape_glob, uris)))
    input_paths = list(map(_normalize_file_uri, files_df.inputFiles()))
    if all(path.endswith(LOG_SUFFIX) for path in input_paths):
        raise FileNotFoundError(f"no archive files like {pattern} at {location.uri}")

    is_wal = F.col("path").endswith(LOG_SUFFIX)
    last_modified_us = F.max("changed_us")
    databases_df = (
        _with_empty_files(
            files_df.select(
                "path", "length", F.unix_micros("modificationTime").alias("changed_us")
            ),
            input_paths,
        )
        .groupBy(F.regexp_replace("path", f"{LOG_SUFFIX}$", "").alias("source_path"))
        .agg(
            last_modified_us.alias("changed_us"),
            F.timestamp_add(
                "MICROSECOND", last_modified_us, F.lit("1970-01-01").cast(TIMESTAMP)
            ).alias("copied_at"),
            F.max(F.when(~is_wal, F.col("length"))).alias("size"),
            F.max(F.when(is_wal, F.col("length")).otherwise(0)).alias("log_size"),
        )
        .dropna(subset="size")
        .withColumn(
            "archive_id",
            F.substring(
                F.sha2(F.concat_ws("@", "source_path", "changed_us"), 256), 1, 24
            ),
        )
        .drop("changed_us")
    )
    if location.uri.startswith("file:"):
        return databases_df.withColumn(
            "mounted_path", F.regexp_replace("source_path", "^file:/*", "/")
        )
    return databases_df


def read_file_chunks(databases_df: DataFrame) -> DataFrame:
    """Read databases and their WALs as newline-delimited chunks, partitioned by database and sorted in file order.

    The text source reads any file system in parallel and preserves the raw bytes, even if they are not valid text.
    """
    spark = databases_df.sparkSession
    suffixes = F.array_compact(
        F.array(F.lit(""), F.when(F.col("log_size") > 0, LOG_SUFFIX))
    )
    files_df = databases_df.withColumn("suffix", F.explode(suffixes)).withColumn(
        "path", F.concat("source_path", "suffix")
    )
    # Collecting the paths is safe because Spark's file index holds them on the driver anyway.
    uris = files_df.select("path").toArrow()["path"].to_pylist()
    lines_df = spark.read.text(
        list(map(_escape_glob, uris)), lineSep=_SEPARATOR.decode()
    ).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").cast("binary").alias("bytes"),
    )
    chunks_df = lines_df.join(
        broadcast_if_small(files_df.select("path", "archive_id", "suffix"), len(uris)),
        "path",
    )
    with_metadata_df = chunks_df.drop("path").unionByName(
        databases_df, allowMissingColumns=True
    )
    return with_metadata_df.repartition("archive_id").sortWithinPartitions(
        "archive_id", "suffix", "block", "line"
    )


def reassemble_databases(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """Reassemble each database from the output of ``read_file_chunks`` within a task.

    The ``copy`` and ``log_copy`` temporary files are valid only until the iterator advances.
    """
    for _, chunk_groups in itertools.groupby(
        _group_chunks_by_file(batches), key=lambda group: group[0]["archive_id"]
    ):
        metadata, _ = next(chunk_groups)
        with open_temp_file(metadata["shared_folder"]) as db_file, open_temp_file(
            metadata["shared_folder"]
        ) as wal_file:
            for first_row, lines in chunk_groups:
                target_file, size = (
                    (wal_file, metadata["log_size"])
                    if first_row["suffix"]
                    else (db_file, metadata["size"])
                )
                # Truncate to the original size, since the file may not end with a line feed.
                target_file.write(
                    _SEPARATOR.join([*lines.to_pylist(), b""])[
                        : size - target_file.tell()
                    ]
                )
            yield {**metadata, "copy": db_file, "log_copy": wal_file}


def _group_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Row, pa.Array]]:
    """Yield the first row and the byte chunks of each group of consecutive rows from the same file."""
    for batch in batches:
        file_keys = pc.binary_join_element_wise(
            batch["archive_id"], batch["suffix"], "/", null_handling="skip"
        )
        for start, end in itertools.pairwise(
            [0, *pc.run_end_encode(file_keys).run_ends.to_pylist()]
        ):
            yield batch.slice(start, 1).to_pylist()[0], batch["bytes"][start:end]


def _with_empty_files(files_df: DataFrame, input_paths: list[str]) -> DataFrame:
    """Add rows for zero-byte files, which Spark's file sources list as inputs but return no rows for."""
    spark = files_df.sparkSession
    if files_df.count() == len(input_paths):
        return files_df
    empty_file_paths = (
        spark.createDataFrame(pa.table({"path": input_paths}))
        .join(files_df, "path", "left_anti")
        .toArrow()["path"]
    )
    modified_times = [
        HadoopPath(spark, uri).changed_us() for uri in empty_file_paths.to_pylist()
    ]
    return files_df.union(
        spark.createDataFrame(
            pa.table(
                [empty_file_paths, [0] * len(modified_times), modified_times],
                files_df.columns,
            )
        )
    )


def _normalize_file_uri(url: str) -> str:
    return unquote(url).replace(":///", ":/", 1)


def _escape_glob(uri: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", uri)
