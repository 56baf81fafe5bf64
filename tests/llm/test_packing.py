"""Tests that first-fit-decreasing sequence packing places every token exactly once."""

import itertools
import random
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from chatstrata.llm import queries
from chatstrata.llm.packing import assemble_sequences, first_fit, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    encode_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_first_fit(lengths, capacity):
    bin_loads = [0] * len(lengths)
    for length in lengths:
        bin_index = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + length <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += length


def assemble_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces by `group_col` in `offset_col` order, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_reference(lengths):
    assert list(first_fit(lengths, 20)) == list(reference_first_fit(lengths, 20))


def test_packs_groups_longest_first_and_preserves_all_tokens(
    spark, scaled_out, encoder
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
    ]
    options = {"capacity": 64, "group_pieces": 400}

    packed_df = pack_documents(frame(spark, enumerate(texts)), encoder, **options)

    pieces = packed_df.collect()
    pieces_by_doc = assemble_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        assert b"".join(
            piece.token_ids for piece in pieces_by_doc[doc_id]
        ) == encode_token_ids(text)
    pieces.sort(
        key=lambda piece: (
            piece.sequence_id >> 32,
            -piece.length,
            piece.doc_id,
            piece.start,
        )
    )
    groups = [
        list(group)
        for _, group in itertools.groupby(
            pieces, key=lambda piece: piece.sequence_id >> 32
        )
    ]
    assert len(groups) > 2
    for group in groups:
        expected = reference_first_fit([piece.length for piece in group], 64)
        assert [(piece.sequence_id % 2**32, piece.offset) for piece in group] == list(
            expected
        )
    assert_same_rows(
        pack_documents(
            frame(scaled_out, enumerate(texts)).repartition(3), encoder, **options
        ),
        packed_df,
    )


def test_pads_sequences_unless_length_is_power_of_two(spark, encoder):
    texts = ["a " * 8, "b " * 7, "c " * 2]

    sequences_df = assemble_sequences(
        pack_documents(frame(spark, enumerate(texts)), encoder, 16), 16, pad_id=7
    )

    first, second = sequences_df.orderBy("sequence_id").collect()
    assert first == (
        0,
        [0, 2],
        [9, 3],
        12,
        encode_token_ids(texts[0]) + encode_token_ids(texts[2]) + b"\x07\0\0\0" * 4,
    )
    assert second == (1, [1], [8], 8, encode_token_ids(texts[1]))


def test_packs_all_edge_case_rows(spark, encoder):
    rows = [(None, None), (None, "a"), (1, "same"), (1, "same"), (1, "other")]

    packed_df = pack_documents(with_clashing_columns(frame(spark, rows)), encoder)

    assert_same_rows(
        packed_df.select("doc_id", "token_ids"),
        [(doc_id, encode_token_ids(text)) for doc_id, text in rows],
    )
    assert pack_documents(frame(spark, []), encoder).count() == 0


def test_packs_heavily_duplicated_row_in_bounded_batches(scaled_out, encoder):
    pieces = pack_documents(
        frame(scaled_out, [(1, "a b")] * 500), encoder, capacity=10, group_pieces=10
    ).collect()

    assert len(pieces) == 500
    assert (
        max(
            map(
                len,
                assemble_contiguous_pieces(pieces, "sequence_id", "offset").values(),
            )
        )
        == 3
    )


def test_packs_sample_corpus_with_low_padding_overhead(
    spark, data_dir, sample_documents
):
    pieces = queries.packed_pieces(spark, data_dir).collect()

    pieces_by_doc = assemble_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, row in sample_documents.items():
        token_bytes = encode_token_ids(row["text"])
        assert (
            sum(piece.length for piece in pieces_by_doc[doc_id])
            == len(token_bytes) // 4
        )
        for piece in pieces_by_doc[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
            )
            assert piece.doc_tokens == len(token_bytes) // 4
    lengths = [
        last.offset + last.length
        for *_, last in assemble_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
