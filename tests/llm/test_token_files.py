"""Tests that token files round-trip token IDs exactly, preserve order and support per-document reads."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from chatstrata.llm import queries, tokens
from chatstrata.llm.token_files import TokenFile, read_token_files, write_token_files
from chatstrata.llm.tokens import Encoder, widen_to_uint32
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    encode_token_ids,
    generate_text,
    _load_tokenizer,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_token_index(rows):
    start = 0
    for doc_id, text in sorted(rows):
        ids = encode_token_ids(text)
        yield doc_id, start, len(ids) // 4, ids
        start += len(ids) // 4


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(200)) for _ in range(150)),
    ]
    return list(
        zip(
            [2**62, *rng.sample(range(-999, 999, 2), len(texts) - 1)],
            texts,
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def folder(spark, encoder, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    write_token_files(frame(spark, documents), str(path), encoder, shard_bytes=20_000)
    return path


@pytest.mark.parametrize(
    ("name", "end_id", "word_by_word"),
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_encoding_matches_full_text_tokenization(
    spark, monkeypatch, name, end_id, word_by_word
):
    monkeypatch.setattr(tokens, "_MAX_CACHE_BYTES", 150_000)
    rng = random.Random(2)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 'sStΣaJ1.é世🎉\u0301\u030c",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\x01 a~",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    encoder = Encoder.from_file(spark, _load_tokenizer(name), end_id)

    for start in range(0, len(texts), 250):
        actual = [
            widen_to_uint32(ids, encoder.id_type)
            for ids in encoder.encode(pa.array(texts)[start : start + 500])
        ]
        assert actual == [
            encode_token_ids(text, name, end_id) for text in texts[start : start + 500]
        ]
    assert encoder.word_by_word == word_by_word


def test_round_trip_preserves_documents_and_order(scaled_out, documents, folder):
    assert len(list(folder.glob("*.zst"))) > 4
    assert_same_rows(
        read_token_files(scaled_out, str(folder)), reference_token_index(documents)
    )


def test_standard_zstd_decompressor_reads_all_token_ids(documents, folder):
    compressed = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))

    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )

    assert widen_to_uint32(decompressed, np.dtype("<u2")) == b"".join(
        ids for *_, ids in reference_token_index(documents)
    )


def test_reads_only_requested_documents(spark, documents, folder):
    requested_ids = [doc_id for doc_id, _ in documents[::7]] + [min(documents)[0]]
    requests_df = frame(
        spark,
        [
            (doc_id,)
            for doc_id in [*requested_ids, *requested_ids, None, 0, -5000, 5000]
        ],
    )

    result_df = read_token_files(spark, str(folder), requests_df)

    assert_same_rows(
        result_df,
        [row for row in reference_token_index(documents) if row[0] in requested_ids],
    )


def test_corruption_is_detected_and_isolated_to_one_frame(spark, encoder, tmp_path):
    write_token_files(
        frame(spark, [(1, "first text"), (2, "second text")]), str(tmp_path), encoder
    )
    (path,) = tmp_path.glob("*.zst")
    data = bytearray(path.read_bytes())
    # A frame this short is stored uncompressed, after nine header bytes.
    data[10] ^= 1

    token_file = TokenFile(pa.BufferReader(bytes(data)))

    assert token_file.document(*token_file.places_of(2))[
        "token_ids"
    ] == encode_token_ids("second text")
    with pytest.raises(ValueError, match="checksum"):
        token_file.document(0)
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(pa.BufferReader(bytes(data[:-1])))


def test_round_trip_handles_nulls_duplicates_and_empty_input(spark, encoder, tmp_path):
    rows = [(5, "a"), (None, None), (5, "a"), (None, None), (5, "b")]

    write_token_files(
        with_clashing_columns(frame(spark, rows)), str(tmp_path / "odd"), encoder
    )
    write_token_files(frame(spark, []), str(tmp_path / "empty"), encoder)

    result_df = read_token_files(spark, str(tmp_path / "odd"))
    assert_same_rows(
        result_df.select("doc_id", "token_ids"),
        [(doc_id, encode_token_ids(text)) for doc_id, text in rows],
    )
    assert collect_tuples(result_df.orderBy("start").select("doc_id", "start")) == [
        (None, 0),
        (None, 1),
        (5, 2),
        (5, 4),
        (5, 6),
    ]
    assert (
        read_token_files(spark, str(tmp_path / "odd"), frame(spark, rows)).count() == 3
    )
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0
    assert (
        read_token_files(spark, str(tmp_path / "empty"), frame(spark, rows)).count()
        == 0
    )


def test_sample_corpus_round_trip(spark, data_dir, sample_documents):
    expected_index = reference_token_index(
        (doc_id, row["text"]) for doc_id, row in sample_documents.items()
    )

    assert_same_rows(
        queries.token_file_round_trip(spark, data_dir),
        [(*row, zlib.crc32(ids)) for *row, ids in expected_index],
    )
