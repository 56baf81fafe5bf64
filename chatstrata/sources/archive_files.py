"""Read raw SQLite archives as a Spark source.

The input DataFrame either embeds each database in ``content``, with an optional write-ahead log (WAL) in
``wal_content``, or lists standalone files. Large standalone files are split into row ranges that are read in parallel.
If such a file is remote or has a WAL, tasks read a recovered copy in the shared scratch directory; if that directory is
not mounted, a single task reads the file. File size and location do not affect the ingested rows or validation results.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, StructType

from chatstrata.archives import Archives
from chatstrata.scaling.joins import broadcast_if_small, skew_join
from chatstrata.scaling.ranking import first_per_group
from chatstrata.schemas import (
    ARCHIVE_KEY,
    ARCHIVE_TABLES,
    BLOB,
    INTEGER,
    TABLES,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from chatstrata.session import parallelism
from chatstrata.sinks.folders import HadoopPath
from chatstrata.sinks.scratch import materialize_and_count, scratch_path
from chatstrata.sinks.task_files import Row
from chatstrata.sources.loose_files import (
    list_databases,
    read_file_chunks,
    reassemble_databases,
)
from chatstrata.sources.sqlite import (
    SOURCE_TABLES,
    InvalidArchiveError,
    validate_schema,
    get_declared_columns,
    open_archive,
    read_rows,
    compute_row_ranges,
    create_shared_copy,
)

MAX_UNSPLIT_BYTES = 128 * 1024 * 1024
ROWS_PER_RANGE = 250_000

_FILE_FIELDS = {"archive_id": TEXT, "source_path": TEXT, "copied_at": TIMESTAMP}
_VALIDATION_FIELDS = {
    **_FILE_FIELDS,
    "status": TEXT,
    "detail": TEXT,
    "bad_row_id": INTEGER,
    "content": BLOB,
    "wal_content": BLOB,
}
# A validation result is provisional if it covers only a row range, or if rows were emitted before the file failed.
_SPLIT_VALIDATION_FIELDS = {
    **_VALIDATION_FIELDS,
    "range_no": INTEGER,
    "provisional": BooleanType(),
}
_MOUNTED_FILE_FIELDS = {
    **_FILE_FIELDS,
    "mounted_path": TEXT,
    "log_size": INTEGER,
    "shared_folder": TEXT,
}
_COPY_STATUS_FIELDS = {"copy_status": TEXT, "copy_detail": TEXT}
_RANGE_SCHEMA = schema_of(
    **_MOUNTED_FILE_FIELDS,
    **_COPY_STATUS_FIELDS,
    range_no=INTEGER,
    only_table=TEXT,
    first_row=INTEGER,
    last_row=INTEGER,
)
_COLUMN_INFO_SCHEMA = schema_of(
    archive_id=TEXT, position=IntegerType(), column_name=TEXT, declared_type=TEXT
)

# Each file is opened once, so the task emits all of its tables and its validation result as one tagged table.
_TAGGED_SCHEMA = schema_of(
    **{
        field.name: field.dataType
        for schema in ARCHIVE_TABLES.values()
        for field in schema
    }
    | _SPLIT_VALIDATION_FIELDS,
    tag=TEXT,
)
_TAGGED_ARROW_SCHEMA = to_arrow_schema(_TAGGED_SCHEMA)
_VALIDATION_ARROW_SCHEMA = to_arrow_schema(schema_of(**_SPLIT_VALIDATION_FIELDS))
_VALIDATION_TAG = "verdicts"
_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class ScannedFiles:
    """The tables read from valid files, and one validation result per file in ``verdicts``.

    Each result has a ``status`` and, unless it is ``ok``, a ``detail`` and the ``bad_row_id`` of the first invalid
    value. Rejected embedded files keep their ``content`` and ``wal_content``; standalone files stay at ``source_path``.
    """

    archives: Archives
    verdicts: DataFrame


def find_archive_files(
    spark: SparkSession, path: str, pattern: str = "*.db", table: str = "archive_files"
) -> DataFrame:
    """List the archive files at ``path``: a Parquet table, a data directory, a database or a directory of databases.

    Standalone databases are paired with their ``-wal`` files. Raises ``FileNotFoundError`` if no archives are found.
    """
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no archive files at {path}")
    if location.is_folder() and (location / f"{table}.parquet").exists():
        location /= f"{table}.parquet"
    if location.uri.endswith(".parquet"):
        return spark.read.schema(TABLES["live_archives"]).parquet(location.uri)
    return list_databases(location, pattern)


def scan_files(
    files: DataFrame,
    with_log: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
    max_whole_bytes: int = MAX_UNSPLIT_BYTES,
) -> ScannedFiles:
    """Read and validate each file once, optionally applying its WAL, and materialize the rows in a scratch table."""
    spark = files.sparkSession
    read_splits = partial(_read_splits, with_log=with_log)
    shared_dir = HadoopPath(spark, scratch_path(spark, "copies"))
    with ExitStack() as stack:
        if "mounted_path" in files.columns or (
            "content" not in files.columns and _get_mounted_path(shared_dir)
        ):
            split_files = partial(
                _split_files,
                with_log=with_log,
                rows_per_range=rows_per_range,
                max_whole_bytes=max_whole_bytes,
                copies=_get_mounted_path(
                    stack.enter_context(shared_dir.temporary_folder())
                ),
            )
            splits_df = _map_files(files, split_files, _RANGE_SCHEMA).repartition(
                parallelism(spark), "archive_id", "range_no"
            )
            tagged_df = splits_df.mapInArrow(
                lambda batches: read_splits(_iter_single_rows(batches)), _TAGGED_SCHEMA
            )
        else:
            tagged_df = _map_files(files, read_splits, _TAGGED_SCHEMA)
        tagged_df, provisional_count = materialize_and_count(
            tagged_df, F.col("provisional"), "tag"
        )

    validation_df = tagged_df.where(F.col("tag") == _VALIDATION_TAG).select(
        *_SPLIT_VALIDATION_FIELDS
    )
    tables = {
        name: tagged_df.where(F.col("tag") == name).select(schema.names)
        for name, schema in ARCHIVE_TABLES.items()
    }
    if provisional_count:
        validation_df = first_per_group(
            validation_df, ARCHIVE_KEY, [F.col("status") == "ok", "range_no"]
        )
        rejected_df = validation_df.where(
            F.col("provisional") & (F.col("status") != "ok")
        ).select(ARCHIVE_KEY)
        rejected_df = broadcast_if_small(rejected_df, provisional_count)
        tables = {
            name: skew_join(df, rejected_df, ARCHIVE_KEY, "left_anti")
            for name, df in tables.items()
        }
    return ScannedFiles(Archives(**tables), validation_df.select(*_VALIDATION_FIELDS))


def message_columns(files: DataFrame) -> DataFrame:
    """Return the position, name and declared type of each message table column, skipping corrupt files."""
    return _map_files(files, _list_columns, _COLUMN_INFO_SCHEMA)


def _map_files(
    files: DataFrame,
    func: Callable[[Iterator[Row]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition, passing files one at a time in the format ``open_archive`` expects."""
    shared_dir = _get_mounted_path(
        HadoopPath(files.sparkSession, scratch_path(files.sparkSession, "copies"))
    )
    files = files.withColumn("shared_folder", F.lit(shared_dir).cast("string"))
    if not {"content", "mounted_path"} & set(files.columns):
        return read_file_chunks(files).mapInArrow(
            lambda batches: func(reassemble_databases(batches)), schema
        )
    # Databases compress so well that a few Parquet files can hold thousands. Shuffle content only in that case.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    if "content" not in files.columns or len(files.inputFiles()) < num_partitions:
        files = files.repartition(num_partitions, "archive_id")
    return files.mapInArrow(lambda batches: func(_iter_single_rows(batches)), schema)


def _get_mounted_path(folder: HadoopPath) -> str | None:
    return folder.uri.removeprefix("file:") if folder.uri.startswith("file:") else None


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def _list_columns(files: Iterator[Row]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_COLUMN_INFO_SCHEMA)
    for file in files:
        try:
            with open_archive(file) as database:
                columns = get_declared_columns(database, SOURCE_TABLES["messages"])
        except InvalidArchiveError:
            continue
        rows = [
            (file["archive_id"], position, *column)
            for position, column in enumerate(columns)
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )


def _split_files(
    files: Iterator[Row],
    with_log: bool,
    rows_per_range: int,
    max_whole_bytes: int,
    copies: str | None,
) -> Iterator[pa.RecordBatch]:
    """Split each large file into numbered row ranges.

    A file is not split if it is invalid, or if it has a WAL to apply and there is no ``copies`` directory.
    """
    for source_file in files:
        splits, is_large = [], source_file["size"] > max_whole_bytes
        needs_copy = "copy" in source_file or (
            is_large and with_log and source_file["log_size"]
        )
        file = (
            _stage_shared_copy(source_file, with_log, copies)
            if copies and needs_copy
            else source_file
        )
        if (
            is_large
            and "copy_status" not in file
            and not (with_log and file["log_size"])
        ):
            with suppress(InvalidArchiveError):
                splits = list(_iter_file_ranges(file, rows_per_range))
        numbered_splits = [
            {**file, **split, "range_no": range_no}
            for range_no, split in enumerate(splits)
        ]
        yield pa.RecordBatch.from_pylist(
            numbered_splits or [file], to_arrow_schema(_RANGE_SCHEMA)
        )


def _stage_shared_copy(file: Row, with_log: bool, folder: str) -> Row:
    """Stage a WAL-free copy in the shared directory. Return the file metadata with its path or rejection reason."""
    metadata = {name: file[name] for name in _FILE_FIELDS}
    try:
        return {
            **metadata,
            "mounted_path": create_shared_copy(file, with_log, folder),
            "log_size": 0,
        }
    except InvalidArchiveError as error:
        return {**metadata, "copy_status": error.status, "copy_detail": str(error)}


def _iter_file_ranges(file: Row, rows_per_range: int) -> Iterator[Row]:
    with open_archive(file, with_log=False) as database:
        for table in validate_schema(database):
            for row_range in compute_row_ranges(database, table, rows_per_range):
                first_row, last_row = row_range or (None, None)
                yield {
                    "only_table": table,
                    "first_row": first_row,
                    "last_row": last_row,
                }


def _read_splits(pieces: Iterator[Row], with_log: bool) -> Iterator[pa.RecordBatch]:
    """Yield tagged rows and validation results for all splits. Most files are tiny, so batches are combined by tag."""
    batches_by_tag = defaultdict(list)
    buffered_bytes = 0
    for split in pieces:
        for tag, batch in _scan_split(split, with_log):
            batches_by_tag[tag].append(batch)
            buffered_bytes += batch.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES:
                yield from itertools.starmap(
                    _build_tagged_batch, batches_by_tag.items()
                )
                batches_by_tag = defaultdict(list)
                buffered_bytes = 0
    yield from itertools.starmap(_build_tagged_batch, batches_by_tag.items())


def _scan_split(split: Row, with_log: bool) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield a split's rows, then its validation result. Rows are buffered, so a small invalid file emits no rows."""
    buffer = []
    buffered_bytes = 0
    is_provisional = split.get("range_no") is not None
    try:
        for table, batch in _read_split(split, with_log):
            buffer.append((table, batch))
            buffered_bytes += batch.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES:
                yield from buffer
                buffer, buffered_bytes, is_provisional = [], 0, True
        yield from buffer
        result = {"status": "ok", "content": None, "wal_content": None}
    except InvalidArchiveError as error:
        result = {
            "status": error.status,
            "detail": str(error),
            "bad_row_id": error.row_id,
        }
    yield _VALIDATION_TAG, pa.RecordBatch.from_pylist(
        [{**split, **result, "provisional": is_provisional}], _VALIDATION_ARROW_SCHEMA
    )


def _read_split(split: Row, with_log: bool) -> Iterator[tuple[str, pa.RecordBatch]]:
    if split.get("copy_status"):
        raise InvalidArchiveError(split["copy_status"], split["copy_detail"])
    only_table = split.get("only_table")
    row_range = (
        None
        if split.get("first_row") is None
        else (split["first_row"], split["last_row"])
    )
    archive_id = pa.scalar(split["archive_id"], pa.string())
    with open_archive(split, with_log, verify=only_table is None) as database:
        for table, expressions in validate_schema(database).items():
            if only_table in (None, table):
                for batch in read_rows(database, table, expressions, row_range):
                    yield table, batch.append_column(
                        "archive_id", pa.repeat(archive_id, batch.num_rows)
                    )


def _build_tagged_batch(tag: str, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(batches)
    columns_by_name = dict(
        zip(batch.schema.names, batch.columns, strict=True),
        tag=pa.repeat(tag, batch.num_rows),
    )
    arrays = [
        columns_by_name.get(field.name, pa.nulls(batch.num_rows, field.type))
        for field in _TAGGED_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_TAGGED_ARROW_SCHEMA)
