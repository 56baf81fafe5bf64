"""Store token ids in the Zstandard seekable format, so that readers decompress only the requested documents.

Each file holds one range of document ids in ascending order::

    one frame per document    token ids as little-endian integers
    a skippable frame         bytes per token id, the number of null document ids, and the non-null document ids
    the seek table            per frame: compressed size, uncompressed size and checksum

The checksum is the low 32 bits of the XXH64 of the uncompressed bytes. Standard Zstandard tools skip the last two
sections and output all token ids in order.
"""

import itertools
import struct
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatstrata.llm.shards import (
    DEFAULT_SHARD_BYTES,
    compute_shard_boundaries,
    commit_files,
    read_manifest,
    sort_into_shards,
)
from chatstrata.llm.texts import map_texts
from chatstrata.llm.tokens import Encoder, widen_to_uint32
from chatstrata.schemas import BLOB, INTEGER, TEXT, schema_of
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize
from chatstrata.sinks.task_files import Row, Storage, to_record_batches, iter_rows

# Magic numbers and struct layouts of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9

_INDEX_MAGIC = 0x184D2A50
_INDEX_HEADER_FORMAT = "<II"
_DOC_ID_FORMAT = "<q"

# Per-document overhead added when sizing shards. It bounds the seek table size for a shard of tiny documents.
_DOCUMENT_BYTES = 512

_MANIFEST_SCHEMA = schema_of(
    file_name=TEXT,
    first_doc_id=INTEGER,
    last_doc_id=INTEGER,
    n_documents=INTEGER,
    n_tokens=INTEGER,
    byte_count=INTEGER,
)
_DOCUMENTS_SCHEMA = schema_of(
    doc_id=INTEGER, start=INTEGER, n_tokens=INTEGER, token_ids=BLOB
)


def write_token_files(
    documents_df: DataFrame,
    path: str,
    encoder: Encoder,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents in full, write them to a new directory in ``doc_id`` order, and return the manifest.

    Texts are encoded and compressed before the shuffle. A null or empty text encodes to just the end-of-text token.
    Null ids sort first, and rows with duplicate ids are all written, ordered by content. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    texts_df = documents_df.select(F.col("doc_id").cast("long").alias("id"), "text")
    sizes_df = texts_df.select(
        "id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + _DOCUMENT_BYTES).alias("size"),
    )
    boundaries = compute_shard_boundaries(materialize(sizes_df), shard_bytes)
    frames = map_texts(
        "text",
        lambda batch: _compress(encoder.encode(batch)),
        "frame binary, entry binary",
    )
    sharded_df = sort_into_shards(
        texts_df.select("id", frames.alias("made")).select("id", "made.*"),
        boundaries,
        "frame",
    )
    bytes_per_token = encoder.id_type.itemsize

    def write_shards(folder: str, staging_dir: str) -> DataFrame:
        manifest_df = sharded_df.mapInArrow(
            lambda batches: to_record_batches(
                _write_files(iter_rows(batches), folder, staging_dir, bytes_per_token),
                _MANIFEST_SCHEMA,
            ),
            _MANIFEST_SCHEMA,
        )
        # The unpartitioned window is safe: there is one row per shard, and the number of shards is bounded.
        return manifest_df.withColumn(
            "start",
            F.sum("n_tokens").over(Window.orderBy("file_name")) - F.col("n_tokens"),
        )

    return commit_files(documents_df.sparkSession, path, write_shards)


def read_token_files(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read documents from a committed directory, optionally filtered to the ``doc_id`` values in ``doc_ids_df``.

    ``token_ids`` holds little-endian uint32 values, and ``start`` is the document's global token offset.
    Null, unknown and duplicate requested ids add no rows. A checksum mismatch in a frame fails the job.
    """
    manifest_df = read_manifest(spark, path)
    if doc_ids_df is None:
        requests_df = manifest_df.select("file_path", "start").repartition(
            parallelism(spark)
        )
    else:
        id_ranges = (
            manifest_df.filter(F.col("last_doc_id").isNotNull())
            .toArrow()
            .sort_by("file_name")
        )
        shard_lookup = id_ranges.select(["file_path", "start"]).append_column(
            "shard", [np.arange(len(id_ranges)) + 1]
        )
        distinct_ids_df = doc_ids_df.select(
            F.col("doc_id").cast("long").alias("id")
        ).distinct()
        sharded_df = sort_into_shards(
            distinct_ids_df, id_ranges["first_doc_id"].to_pylist()
        )
        requests_df = sharded_df.join(
            F.broadcast(spark.createDataFrame(shard_lookup)), "shard"
        ).sortWithinPartitions("id")
    return requests_df.mapInArrow(
        lambda batches: to_record_batches(
            _read_files(iter_rows(batches)), _DOCUMENTS_SCHEMA
        ),
        _DOCUMENTS_SCHEMA,
    )


class TokenFile:
    """Random-access reader for a token file. Opening it reads only the seek table and the document id index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._sizes = compressed_sizes
        self._ends = np.cumsum(compressed_sizes, dtype=np.int64)
        self._decompressor = zstandard.ZstdDecompressor()

        index = self._frame(num_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        bytes_per_token, self._unnamed = struct.unpack_from(_INDEX_HEADER_FORMAT, index)
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._doc_ids = np.frombuffer(
            index[struct.calcsize(_INDEX_HEADER_FORMAT) :], _DOC_ID_FORMAT
        )
        self._starts = (
            np.cumsum(uncompressed_sizes, dtype=np.int64) - uncompressed_sizes
        ) // bytes_per_token

    def __len__(self) -> int:
        return self._unnamed + len(self._doc_ids)

    def places_of(self, doc_id: int) -> range:
        """Return the frame indices of the documents with this id."""
        return range(
            *(
                self._unnamed + np.searchsorted(self._doc_ids, doc_id, side)
                for side in ("left", "right")
            )
        )

    def document(self, frame_index: int) -> Row:
        """Decompress one document and verify its checksum. ``start`` is its token offset within this file."""
        token_bytes = self._decompressor.decompress(self._frame(frame_index))
        if _checksum(token_bytes) != self._checksums[frame_index]:
            raise ValueError(f"frame {frame_index} fails its checksum")
        return {
            "doc_id": (
                int(self._doc_ids[frame_index - self._unnamed])
                if frame_index >= self._unnamed
                else None
            ),
            "start": int(self._starts[frame_index]),
            "n_tokens": len(token_bytes) // self._id_type.itemsize,
            "token_ids": widen_to_uint32(token_bytes, self._id_type),
        }

    def _frame(self, frame_index: int) -> bytes:
        size = int(self._sizes[frame_index])
        return self._file.read_at(size, int(self._ends[frame_index]) - size)


def _compress(documents: list[bytes]) -> pa.Array:
    frames = list(map(zstandard.ZstdCompressor().compress, documents))
    seek_entries = [
        struct.pack(_ENTRY, len(frame), len(ids), _checksum(ids))
        for frame, ids in zip(frames, documents, strict=True)
    ]
    return pa.StructArray.from_arrays([frames, seek_entries], ["frame", "entry"])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _write_files(
    rows: Iterator[Row], folder: str, staging_dir: str, bytes_per_token: int
) -> Iterator[Row]:
    storage = Storage()
    for shard, documents in itertools.groupby(rows, key=itemgetter("shard")):
        file_name = f"tokens-{shard:06d}.zst"
        with storage.create(f"{folder}/{file_name}", staging_dir) as file:
            file_stats = _write_file(file, documents, bytes_per_token)
        yield {"file_name": file_name, **file_stats}


def _write_file(
    file: pa.NativeFile, documents: Iterable[Row], bytes_per_token: int
) -> Row:
    seek_entries, doc_id_bytes = bytearray(), bytearray()
    for document in documents:
        file.write(document["frame"])
        seek_entries += document["entry"]
        if document["id"] is not None:
            doc_id_bytes += struct.pack(_DOC_ID_FORMAT, document["id"])

    num_docs = len(seek_entries) // _ENTRY_BYTES
    doc_ids = np.frombuffer(doc_id_bytes, _DOC_ID_FORMAT)
    index = _build_skippable_frame(
        _INDEX_MAGIC,
        struct.pack(_INDEX_HEADER_FORMAT, bytes_per_token, num_docs - len(doc_ids))
        + doc_id_bytes,
    )
    seek_entries += struct.pack(_ENTRY, len(index), 0, _checksum(b""))
    footer = struct.pack(_FOOTER, num_docs + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    file.write(index + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_entries + footer))
    return {
        "first_doc_id": doc_ids[0] if len(doc_ids) else None,
        "last_doc_id": doc_ids[-1] if len(doc_ids) else None,
        "n_documents": num_docs,
        "n_tokens": sum(
            uncompressed_size
            for _, uncompressed_size, _ in struct.iter_unpack(_ENTRY, seek_entries)
        )
        // bytes_per_token,
        "byte_count": file.tell(),
    }


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _read_files(requests: Iterator[Row]) -> Iterator[Row]:
    """Yield the requested documents.

    Each request holds a file path and the file's global token offset. A request with no ``id`` reads the whole file.
    """
    storage = Storage()
    for (uri, token_offset), file_requests in itertools.groupby(
        requests, key=itemgetter("file_path", "start")
    ):
        with storage.open(uri) as file:
            reader = TokenFile(file)
            for request in file_requests:
                frame_indices = (
                    reader.places_of(request["id"])
                    if "id" in request
                    else range(len(reader))
                )
                for document in map(reader.document, frame_indices):
                    yield {**document, "start": token_offset + document["start"]}
