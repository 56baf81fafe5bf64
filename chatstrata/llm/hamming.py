"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into segments, with one hash table per segment. A search probes the tables in turn, at radius 0,
then 1, and so on. A code not found after ``n`` such steps differs from the query in at least ``n`` bits, so the
search stops as soon as its k-th verified distance is below the number of steps taken.

Codes are partitioned into shards and queries into blocks. Each task indexes one shard and runs one block against it.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName
from chatstrata.llm.texts import counts_to_offsets
from chatstrata.scaling.ranking import top_per_group
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize_and_count

_MAX_SEGMENT_BITS = 20
_MIN_SHARD_ROWS = 2048
_CELL_KEY = ("shard", "block", "width")


def sign_code(vector: ColumnOrName) -> Column:
    """Binarize a vector to one bit per element, set for positive numbers, and zero-pad to a byte boundary."""
    bits = F.array_join(
        F.transform(
            vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
        ),
        "",
    )
    octets = F.regexp_extract_all(bits, F.lit(".{1,8}"), 0)
    return F.unhex(
        F.array_join(
            F.transform(
                octets, lambda x: F.lpad(F.conv(F.rpad(x, 8, "0"), 2, 16), 2, "0")
            ),
            "",
        )
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 262_144,
    block_rows: int = 65_536,
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by Hamming distance. Both tables have an ``id`` and a ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``id`` and ``distance``. Ties are broken by ascending id, and a query
    present in ``codes`` matches itself. Codes may have any length but are only compared with codes of equal length.
    Rows with a null id or a null or empty code are dropped, and the rest are deduplicated. Distinct codes sharing an
    id are treated separately in both tables. Other columns are ignored; an empty table yields no rows.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    valid_codes, code_count = materialize_and_count(_select_valid_codes(codes))
    valid_queries, query_count = materialize_and_count(_select_valid_codes(queries))
    target_parallelism = min(
        parallelism(codes.sparkSession), code_count // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(code_count / shard_rows), target_parallelism, 1)
    num_blocks = max(math.ceil(query_count / block_rows), 1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        # Repartition explicitly: cells are small but compute-heavy, and Spark would coalesce many into one task.
        keyed_df = df.withColumns(
            {"shard": shard, "block": block, "width": F.length("code")}
        )
        return keyed_df.repartition(num_shards * num_blocks, *_CELL_KEY).groupBy(
            *_CELL_KEY
        )

    candidates = (
        group_by_cell(
            valid_codes, _assign_bucket(num_shards), _explode_buckets(num_blocks)
        )
        .cogroup(
            group_by_cell(
                valid_queries, _explode_buckets(num_shards), _assign_bucket(num_blocks)
            )
        )
        .applyInArrow(
            search,
            "query_id long, query binary, ids array<long>, distances array<long>",
        )
        .select(
            "query_id",
            "query",
            F.inline(F.arrays_zip("ids", "distances")).alias("id", "distance"),
        )
    )
    nearest = top_per_group(candidates, ["query_id", "query"], ["distance", "id"], k)
    return nearest.select("query_id", "rank", "id", "distance")


class MultiIndex:
    """Multi-index hash tables for one shard. Segments are sized to give roughly one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        num_bits = 8 * codes.shape[1]
        segment_bits = min(len(codes).bit_length(), _MAX_SEGMENT_BITS)
        self._segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / segment_bits)
        )
        self._tables = [
            _BucketIndex(keys, 1 << len(segment))
            for segment, keys in zip(self._segments, self._keys(codes), strict=True)
        ]
        # XOR masks for each segment length, grouped by the number of bits they flip.
        self._flips = {
            length: _BucketIndex(
                np.bitwise_count(np.arange(1 << length)), segment_bits + 1
            )
            for length in set(map(len, self._segments))
        }

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distances and row indices of each query's nearest codes, sorted by distance and then index."""
        k = min(k, len(self._words))
        for words, keys in zip(
            _to_uint64_words(queries), np.transpose(self._keys(queries)), strict=True
        ):
            top_k = np.empty(0, np.int64)
            for step in itertools.count():
                radius, segment = divmod(step, len(self._segments))
                masks = self._flips[len(self._segments[segment])].members(
                    np.array([radius])
                )
                indices = self._tables[segment].members(keys[segment] ^ masks)
                candidates = (
                    np.bitwise_count(self._words[indices] ^ words).sum(
                        axis=1, dtype=np.int64
                    )
                    << 32
                    | indices
                )
                top_k = np.union1d(
                    top_k,
                    (
                        candidates
                        if len(top_k) < k
                        else candidates[candidates < top_k[-1]]
                    ),
                )[:k]
                if len(top_k) == k and top_k[-1] >> 32 <= step:
                    break
            yield top_k >> 32, top_k & 0xFFFFFFFF

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        return [
            sum(
                (codes[:, bit // 8] >> bit % 8 & 1).astype(np.int32) << power
                for power, bit in enumerate(segment)
            )
            for segment in self._segments
        ]


class _BucketIndex:
    """An inverted index from small integer keys to their positions in an array."""

    def __init__(self, keys: np.ndarray, size: int):
        self._places = np.argsort(keys, kind="stable").astype(np.int32)
        self._offsets = counts_to_offsets(np.bincount(keys, minlength=size)).astype(
            np.int32
        )

    def members(self, keys: np.ndarray) -> np.ndarray:
        ends = self._offsets[keys + 1]
        sizes = ends - self._offsets[keys]
        return self._places[
            np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]


def _select_valid_codes(df: DataFrame) -> DataFrame:
    projected_df = df.select(F.col("id").cast("long").alias("id"), "code")
    return projected_df.filter(
        F.col("id").isNotNull() & (F.length("code") > 0)
    ).distinct()


def _assign_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "code"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard, block = shard.sort_by("id"), block if len(shard) else block.slice(0, 0)
    hits = (
        list(MultiIndex(_to_byte_matrix(shard)).search(_to_byte_matrix(block), k))
        if len(block)
        else []
    )
    ids = shard["id"].to_numpy()
    long_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "query_id": block["id"],
            "query": block["code"],
            "ids": pa.array([ids[indices] for _, indices in hits], long_list_type),
            "distances": pa.array([distances for distances, _ in hits], long_list_type),
        }
    )


def _to_byte_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
