"""Write and read one ordered file per conversation on the executors.

Spark renders, partitions and sorts the records; tasks only stream the bytes to files. Each file is written
to a unique staging path and renamed on completion, so task retries and speculative execution are safe. Very
long conversations are sorted and written in parallel slices. Concatenating those segments is a plain byte
copy, and the only step that must run sequentially to produce a single file.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from chatstrata.scaling.joins import KEY_HASH
from chatstrata.scaling.ordering import SLICE, has_slices
from chatstrata.schemas import INTEGER, MESSAGE_ORDER, TEXT, schema_of
from chatstrata.session import parallelism
from chatstrata.sinks.task_files import Row, Storage, to_record_batches, iter_rows

_SEGMENTS_TYPE = ArrayType(
    schema_of(byte_offset=INTEGER, first_seq=INTEGER, record_count=INTEGER)
)
_PART_FIELDS = {
    "part": INTEGER,
    "file_path": TEXT,
    "record_count": INTEGER,
    "byte_count": INTEGER,
    "sha256": TEXT,
    "segments": _SEGMENTS_TYPE,
}
_BATCH_ROWS = 2048

Parser = Callable[[pa.NativeFile], Iterator[Sequence]]
Renderer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileLayout:
    """An output file format: the ID column used as the file name, the extension and any string metadata columns.

    Records are delimited by line feeds. Line feeds between a pair of ``quote`` bytes are not delimiters.
    """

    id_column: str
    extension: str
    labels: tuple[str, ...] = ()
    header: bytes = b""
    quote: bytes | None = None

    @property
    def key(self) -> dict[str, DataType]:
        """The columns that uniquely identify a file."""
        return {"archive_id": TEXT, self.id_column: INTEGER}


def write_files(
    records: DataFrame,
    layout: FileLayout,
    folder: str,
    staging_dir: str,
    render: Renderer | None = None,
) -> DataFrame:
    """Write each conversation's ``record`` strings in message order to ``<folder>/<archive>/<id>.<extension>``.

    ``records`` must be sliced by conversation, and ``staging_dir`` must be a new directory on the same file
    system. Returns a manifest with each file's path, stats and segments. Files are written whenever the result
    is evaluated, so save it only once. Existing files with identical content are left untouched.

    Records that already have ``KEY_HASH`` from a window over the same slices are not shuffled or sorted again.
    ``render`` adds ``record`` row by row after the shuffle, so only the smaller raw values are shuffled.
    """
    metadata_fields = layout.key | dict.fromkeys(layout.labels, TEXT)
    schema = schema_of(**metadata_fields, **_PART_FIELDS)
    make_writer = partial(
        _PartitionWriter, layout, folder.removeprefix("file:"), staging_dir
    )
    hash_columns = [KEY_HASH] if KEY_HASH in records.columns else []
    partition_keys = (
        [*hash_columns, *layout.key, SLICE]
        if has_slices(records)
        else [*hash_columns, *layout.key]
    )
    sorted_df = records.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, *MESSAGE_ORDER
    )
    manifest_df = (
        (render(sorted_df) if render else sorted_df)
        .select(
            *metadata_fields, F.col(SLICE).alias("part"), F.col("record").cast("binary")
        )
        .mapInArrow(
            lambda batches: to_record_batches(
                make_writer().write_parts(batches), schema
            ),
            schema,
        )
    )
    if has_slices(records):
        manifest_df = (
            manifest_df.repartition(parallelism(records.sparkSession), *layout.key)
            .groupBy(*metadata_fields)
            .agg(F.sort_array(F.collect_list(F.struct(*_PART_FIELDS))).alias("parts"))
            .mapInArrow(
                lambda batches: to_record_batches(
                    map(make_writer().join_parts, iter_rows(batches)), schema
                ),
                schema,
            )
        )
    return manifest_df.drop("part")


def read_files(
    manifest_df: DataFrame,
    layout: FileLayout,
    parse: Parser,
    fields: Mapping[str, DataType],
) -> DataFrame:
    """Parse the files in a ``write_files`` manifest, adding each record's position in its file as ``seq``."""
    schema = schema_of(**layout.key, seq=INTEGER, **fields)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _read_segments(iter_rows(batches), layout, parse)
        arrow_schema = to_arrow_schema(schema)
        while chunk := list(itertools.islice(records, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    segments_df = manifest_df.select(*layout.key, "file_path", F.inline("segments"))
    return segments_df.repartition(
        parallelism(manifest_df.sparkSession), "file_path", "first_seq"
    ).mapInArrow(read_partition, schema)


@dataclass(frozen=True)
class _FileStats:
    record_count: int
    byte_count: int
    sha256: str


class _PartitionWriter:
    """Writes a partition's sorted records to files. Part 0 is a complete conversation; other parts are slices."""

    def __init__(self, layout: FileLayout, folder: str, staging_dir: str):
        self._layout = layout
        self._folder = folder
        self._storage = Storage()
        # Give each task its own staging directory to avoid directory lock contention.
        self._staging = f"{staging_dir}/{uuid.uuid4().hex}"
        filesystem, path = self._storage.resolve(self._staging)
        filesystem.create_dir(path)

    def write_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        """Publish complete conversations and stage slices for later concatenation."""
        get_part_key = itemgetter(*self._layout.key, "part")
        for _, chunks in itertools.groupby(
            _iter_part_chunks(batches, self._layout),
            key=lambda chunk: get_part_key(chunk[0]),
        ):
            metadata, first_block = next(chunks)
            data = itertools.chain([first_block], map(itemgetter(1), chunks))
            if metadata["part"] == 0:
                yield self._publish(metadata, data, [])
            else:
                staged_uri = self._stage(data)
                yield {
                    **metadata,
                    "file_path": staged_uri,
                    **asdict(self._measure(staged_uri, b"")),
                }

    def join_parts(self, metadata: Row) -> Row:
        """Concatenate a conversation's staged slices and publish the file. Unsliced ones are already published."""
        parts = metadata.pop("parts")
        if parts[0]["part"] == 0:
            return {**metadata, **parts[0]}
        data = (
            block for part in parts for block in self._storage.blocks(part["file_path"])
        )
        return self._publish(metadata, data, parts)

    def _stage(self, data: Iterable[bytes]) -> str:
        uri = f"{self._staging}/{uuid.uuid4().hex}"
        filesystem, path = self._storage.resolve(uri)
        with filesystem.open_output_stream(path) as file:
            for block in data:
                file.write(block)
        return uri

    def _publish(self, metadata: Row, data: Iterable[bytes], parts: list[Row]) -> Row:
        """Stage the header and data, then move the file to its final path unless an identical file exists there."""
        header = self._layout.header
        filename = f"{metadata[self._layout.id_column]}.{self._layout.extension}"
        staged_uri = self._stage(itertools.chain([header], data))
        stats = self._measure(staged_uri, header)
        uri = f"{self._folder}/{_safe_folder_name(metadata['archive_id'])}/{filename}"
        filesystem, path = self._storage.resolve(uri)
        _, staged_path = self._storage.resolve(staged_uri)
        size_matches = filesystem.get_file_info(path).size == stats.byte_count
        if size_matches and self._measure(uri, header) == stats:
            filesystem.delete_file(staged_path)
        else:
            filesystem.create_dir(path.rpartition("/")[0])
            filesystem.move(staged_path, path)

        segments, offset, seq = [], len(header), 1
        for part in parts or [asdict(stats)]:
            segments.append(
                {
                    "byte_offset": offset,
                    "first_seq": seq,
                    "record_count": part["record_count"],
                }
            )
            offset = offset + part["byte_count"]
            seq = seq + part["record_count"]
        return {
            **metadata,
            "part": 0,
            "file_path": uri,
            **asdict(stats),
            "segments": segments,
        }

    def _measure(self, uri: str, header: bytes) -> _FileStats:
        """Read a file and compute its record count, size and SHA-256 checksum."""
        digest = hashlib.sha256()
        size = 0
        line_count = 0
        in_quotes = 0
        for block in self._storage.blocks(uri):
            digest.update(block)
            size += len(block)
            spans = block.split(self._layout.quote) if self._layout.quote else [block]
            line_count += b"".join(spans[in_quotes::2]).count(b"\n")
            in_quotes = (in_quotes + len(spans) - 1) % 2
        return _FileStats(line_count - header.count(b"\n"), size, digest.hexdigest())


def _safe_folder_name(archive_id: str) -> str:
    """Return the ID if it is safe on every file system, otherwise its hash. Distinct IDs never collide."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,62}", archive_id):
        return archive_id
    return hashlib.sha256(archive_id.encode()).hexdigest()


def _iter_part_chunks(
    batches: Iterator[pa.RecordBatch], layout: FileLayout
) -> Iterator[tuple[Row, pa.Buffer]]:
    """Group each batch's consecutive rows by file and part, and yield their metadata and concatenated records."""
    for batch in filter(len, batches):
        is_boundary = np.zeros(batch.num_rows + 1, dtype=bool)
        is_boundary[[0, -1]] = True
        for name in (*layout.key, "part"):
            is_boundary[1:-1] |= pc.not_equal(
                batch[name][1:], batch[name][:-1]
            ).to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        records = batch["record"]
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(offsets, records), pa.scalar(b"", records.type)
        )
        metadata_rows = batch.drop_columns("record").take(offsets[:-1]).to_pylist()
        yield from zip(
            metadata_rows, (data.as_buffer() for data in concatenated), strict=True
        )


def _read_segments(
    segments: Iterator[Row], layout: FileLayout, parse: Parser
) -> Iterator[tuple]:
    storage = Storage()
    for segment in segments:
        with storage.open(segment["file_path"]) as file:
            file.seek(segment["byte_offset"])
            for seq, record in enumerate(
                itertools.islice(parse(file), segment["record_count"]),
                segment["first_seq"],
            ):
                yield segment["archive_id"], segment[layout.id_column], seq, *record
