"""Tests that multi-index hashing matches a brute-force Hamming search."""

import random

import pyarrow.parquet as pq
import pytest

from chatstrata.llm import queries
from chatstrata.llm.hamming import find_nearest_codes, sign_code
from tests.llm.support import frame
from tests.support import assert_same_rows, collect_tuples

CODES = "id long, code binary, shard string, distance string"


def reference_hamming_search(codes, query_codes, k):
    for query_id, query in query_codes:
        candidates = [
            (code_id, code) for code_id, code in codes if len(code) == len(query)
        ]
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in candidates
        )
        yield from (
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("k", "shard_rows"), [(1, 100_000), (10, 500), (1001, 2000)])
def test_nearest_neighbours_match_brute_force(scaled_out, k, shard_rows):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = [centre.to_bytes(8)] * 900
    values += [
        (centre ^ rng.getrandbits(64) & rng.getrandbits(64)).to_bytes(8)
        for _ in range(300)
    ]
    values += [rng.randbytes(size) for size in (1, 3, 8, 17) for _ in range(400)] + [
        b"\x00" * 5,
        b"\xff" * 5,
    ]
    codes = list(zip(rng.sample(range(-9999, 9999), len(values)), values, strict=True))
    query_codes = [
        *codes[::-70],
        (10_000, rng.randbytes(8)),
        (10_001, b"no code is as long"),
    ]

    result_df = find_nearest_codes(
        frame(scaled_out, codes, CODES),
        frame(scaled_out, query_codes, CODES),
        k,
        shard_rows,
        20,
    )

    assert_same_rows(result_df, reference_hamming_search(codes, query_codes, k))


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.5, -0.5, 2.0],
        [],
        None,
    ]

    codes_df = frame(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    ).select(sign_code("vector"))

    assert collect_tuples(codes_df) == [
        (bytes([0b10000110, 0b10000000]),),
        (b"",),
        (None,),
    ]


def test_search_ignores_nulls_empty_codes_and_duplicates(spark):
    codes_df = frame(
        spark,
        [(None, b"a"), (1, None), (2, b""), (3, b"a"), (3, b"a"), (4, b"c")],
        CODES,
    )

    assert_same_rows(
        find_nearest_codes(codes_df, codes_df),
        [(3, 1, 3, 0), (3, 2, 4, 1), (4, 1, 4, 0), (4, 2, 3, 1)],
    )
    assert (
        find_nearest_codes(codes_df.limit(0), codes_df).count()
        == find_nearest_codes(codes_df, codes_df.limit(0)).count()
        == 0
    )


def test_sample_embedding_search_matches_brute_force(spark, data_dir):
    vectors = collect_tuples(
        pq.read_table(f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"])
    )
    codes = [
        (vec_id, int("".join(str(int(x > 0)) for x in vector), 2).to_bytes(8))
        for vec_id, vector in vectors
    ]

    result_df = queries.hamming_neighbours(spark, data_dir)

    assert_same_rows(
        result_df,
        reference_hamming_search(
            codes, [row for row in codes if row[0] % 100 == 0], 10
        ),
    )
