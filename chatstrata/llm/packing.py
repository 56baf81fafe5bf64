"""First-fit decreasing bin packing of tokenized documents into training sequences.

Documents are hashed into random groups of a few thousand, and each group is packed independently. A group that large
has enough short documents to fill the gaps left by long ones, so nearly all padding is in its last sequence, and a
task only needs to hold one group in memory.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.llm.texts import map_texts
from chatstrata.llm.tokens import UINT32_ID_DTYPE, Encoder, widen_to_uint32

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack all documents into sequences of at most ``capacity`` tokens. Returns one row per piece.

    Only documents longer than a sequence are split, into full sequences and a remainder. ``start`` is a piece's
    position in its document and ``offset`` its position in its sequence; ``token_ids`` holds little-endian uint32
    ids. A ``sequence_id`` is the group number times 2**32 plus a zero-based index. Groups average at most
    ``group_pieces`` pieces.

    A null or empty text encodes to just the end token. Rows with null or duplicate ids are packed normally, and ties
    in length go to the smaller id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("capacity and group_pieces must be positive")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_rows, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_groups = max(
        math.ceil((n_rows + (total_bytes or 0) / capacity) / group_pieces), 1
    )
    id_type = encoder.id_type

    def tokenize_and_split(batch: pa.Array) -> pa.Array:
        encoded = encoder.encode(batch)
        piece_bytes = capacity * id_type.itemsize
        pieces = [
            [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]
        token_counts = [len(ids) // id_type.itemsize for ids in encoded]
        return pa.StructArray.from_arrays(
            [token_counts, pieces], ["doc_tokens", "pieces"]
        )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        # Only a heavily duplicated row can make a group large enough to need more than one iteration.
        for pieces in _coalesce_batches(batches, 4 * group_pieces):
            packed = _pack_pieces(pieces, next_sequence_id, capacity, id_type)
            next_sequence_id = pc.max(packed["sequence_id"]).as_py() + 1
            yield from packed.to_batches()

    return (
        texts.select(
            "doc_id",
            map_texts(
                "text", tokenize_and_split, "doc_tokens long, pieces array<binary>"
            ).alias("cut"),
        )
        .select(
            "doc_id",
            "cut.doc_tokens",
            F.posexplode("cut.pieces").alias("piece", "packed"),
        )
        .withColumn(
            "group",
            F.pmod(
                F.xxhash64(F.lit(seed), "doc_id", "piece", "packed"), F.lit(n_groups)
            ),
        )
        .groupBy("group")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its document ids, piece lengths and concatenated ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, UINT32_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        "n_tokens",
        F.call_function(
            "rpad",
            token_ids,
            (padded_length * UINT32_ID_DTYPE.itemsize).cast("int"),
            padding,
        ).alias("token_ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length, in order, to the first bin it fits in, yielding the bin index and the offset within it.

    The leaves of a tournament tree hold each bin's free space, and every internal node holds the maximum of its two
    children. Finding the first bin that fits therefore takes one root-to-leaf traversal.
    """
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    for first_batch in batches:
        buffer = [first_batch]
        while sum(map(len, buffer)) < target_rows and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        yield pa.Table.from_batches(buffer)


def _pack_pieces(
    group: pa.Table, first_sequence_id: int, capacity: int, id_type: np.dtype
) -> pa.Table:
    lengths = pc.divide(
        pc.binary_length(group["packed"]).cast(pa.int64()), id_type.itemsize
    )
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("doc_id", "piece", "doc_tokens", "packed")),
    ]
    pieces = group.append_column("length", lengths).sort_by(sort_keys)
    bins, offsets = np.array(list(first_fit(pieces["length"].to_pylist(), capacity))).T
    return pa.table(
        {
            "doc_id": pieces["doc_id"],
            "start": pieces["piece"].to_numpy().astype(np.int64) * capacity,
            "length": pieces["length"],
            "doc_tokens": pieces["doc_tokens"],
            "sequence_id": first_sequence_id + bins,
            "offset": offsets,
            "token_ids": [
                widen_to_uint32(packed, id_type)
                for packed in pieces["packed"].to_pylist()
            ],
        }
    )
