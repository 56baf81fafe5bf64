"""Tests that line deduplication removes repeated chunks and preserves first occurrences and all other text."""

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from chatstrata.llm import line_chunks, queries
from chatstrata.llm.line_chunks import remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

SPARK_HASH_SEED = 42


def reference_chunks(lines, window):
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag in range(min(window, i + 1)):
            window_hash ^= (
                hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            ) % 2**64
        rolling_hashes.append(int.from_bytes(window_hash.to_bytes(8), signed=True))
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    return [
        lines[start:end]
        for start, end in itertools.pairwise([0, *boundaries, len(lines)])
    ]


def reference_repeated_runs(rows):
    """Yield (doc_id, text, runs) in sorted order, where each run lists the indices of consecutive repeated lines."""
    rows = sorted(rows)
    line_counts = Counter(
        line for _, text in rows if text is not None for line in text.split("\n")
    )
    for doc_id, text in rows:
        groups = itertools.groupby(
            enumerate((text or "").split("\n")), lambda item: line_counts[item[1]] > 1
        )
        yield doc_id, text, [
            [index for index, _ in run] for is_repeated, run in groups if is_repeated
        ]


def reference_chunk_removal(rows, min_bytes=32):
    """Remove repeated passages by brute force, checking every passage of every length."""
    seen = {}
    for doc_id, text, runs in reference_repeated_runs(rows):
        lines, removed = (text or "").split("\n"), set()
        for first, end in ((first, run[-1] + 1) for run in runs for first in run):
            passage_id = None
            n_bytes = -1
            duplicate_end = first
            for last in range(first, end):
                n_bytes += len(lines[last].encode()) + 1
                is_passage = n_bytes >= min_bytes and (
                    last > first or len(lines[last].encode().split()) > 50
                )
                if is_passage and (passage_id, lines[last]) in seen:
                    duplicate_end = last + 1
                passage_id = seen.setdefault((passage_id, lines[last]), len(seen))
            removed.update(range(first, duplicate_end))
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def run_chunk_removal(df, **options):
    return remove_repeated_chunks(df, **options).select(
        "doc_id", "text", "n_removed_lines"
    )


def generate_lines(rng, n_lines):
    return "\n".join(generate_text(rng, 5) for _ in range(n_lines))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    passages = [generate_lines(rng, n_lines) for n_lines in (1, 2, 5, 12, 30)] + [
        "",
        "\n\n",
        "}\n}",
        "é\r",
    ]
    mixed_texts = [
        "\n".join(rng.sample([*passages, generate_lines(rng, 4)], 4)) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *mixed_texts,
        *[passages[3]] * 50,
        "the same long line again\n" * 50,
        generate_lines(rng, 100_000),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("window", [1, 2, 4])
def test_chunk_removal_matches_reference(scaled_out, documents, window):
    assert_same_rows(
        run_chunk_removal(frame(scaled_out, documents), window=window),
        reference_chunk_removal(documents),
    )


@pytest.mark.parametrize("window", [1, 2, 4])
def test_chunks_end_at_rolling_hash_minima(spark, documents, window):
    expected = []
    for doc_id, text, runs in reference_repeated_runs(documents):
        lines = (text or "").split("\n")
        for run in runs:
            first_line = run[0]
            for chunk in reference_chunks(lines[first_line : run[-1] + 1], window):
                if len(chunk) > 1 and len("\n".join(chunk).encode()) >= 32:
                    expected.append((doc_id, first_line, len(chunk)))
                first_line += len(chunk)
    texts_df = frame(spark, documents).selectExpr(
        "doc_id AS chunk_doc", "doc_id AS chunk_row", "text"
    )

    chunks_df = line_chunks._chunks(
        line_chunks._find_repeated_lines(texts_df), window, 32
    )

    assert_same_rows(chunks_df.select("chunk_doc", "first_line", "n_lines"), expected)


def test_fingerprint_collisions_do_not_affect_results(spark, documents, monkeypatch):
    def force_collisions(span_fn):
        return lambda *args: span_fn(*args).withColumn("fingerprint", F.lit(0))

    monkeypatch.setattr(line_chunks, "_chunks", force_collisions(line_chunks._chunks))
    monkeypatch.setattr(line_chunks, "_probes", force_collisions(line_chunks._probes))

    assert_same_rows(
        run_chunk_removal(frame(spark, documents)), reference_chunk_removal(documents)
    )


def test_removes_shifted_passage_and_preserves_surrounding_lines(spark):
    rng = random.Random(2)
    passage = generate_lines(rng, 60)
    contexts = [
        (generate_lines(rng, shift), generate_lines(rng, 3)) for shift in range(1, 9)
    ]
    texts = [f"{before}\n{passage}\n{after}" for before, after in contexts]

    first, *rest = collect_tuples(
        run_chunk_removal(frame(spark, enumerate(texts))).orderBy("doc_id")
    )

    assert first == (0, texts[0], 0)
    for doc_id, text, n_removed in rest:
        assert (
            n_removed >= 48
            and text.startswith(contexts[doc_id][0])
            and text.endswith(contexts[doc_id][1])
        )


def test_fully_removes_multiline_passages_and_keeps_single_lines(spark):
    rng = random.Random(6)
    rows, expected = [], []
    for n_lines in [1, 2, 3, 4, 5, 8, 13] * 10:
        passage = generate_lines(rng, n_lines)
        for copy_index in range(3):
            before = generate_lines(rng, rng.randint(1, 5))
            after = generate_lines(rng, 2)
            text = f"{before}\n{passage}\n{after}"
            expected.append(
                (len(rows), f"{before}\n{after}", n_lines)
                if copy_index and n_lines > 1
                else (len(rows), text, 0)
            )
            rows.append((len(rows), text))

    assert_same_rows(run_chunk_removal(frame(spark, rows)), expected)


def test_chunk_boundaries_resynchronize_within_longer_repeated_run(spark):
    rng = random.Random(7)
    passage = generate_lines(rng, 60)
    prefixes = [generate_lines(rng, shift) for shift in range(1, 9)]
    texts = [f"{prefix}\n{passage}" for prefix in prefixes]

    actual = collect_tuples(
        run_chunk_removal(frame(spark, enumerate([*texts, *prefixes]))).orderBy(
            "doc_id"
        )
    )

    assert actual[0] == (0, texts[0], 0)
    assert all(
        n_removed >= 52 and text.startswith(prefixes[doc_id])
        for doc_id, text, n_removed in actual[1 : len(texts)]
    )


def test_fully_removes_short_passage_when_first_document_is_duplicated(spark):
    rng = random.Random(8)
    rows, expected = [], []
    for n_lines in [2, 3, 4, 5, 8] * 6:
        passage = generate_lines(rng, n_lines)
        before = generate_lines(rng, 2)
        after = generate_lines(rng, 2)
        original = f"{generate_lines(rng, 3)}\n{passage}\n{generate_lines(rng, 3)}"
        doc_id = len(rows)
        rows += [
            (doc_id, original),
            (doc_id + 1, original),
            (doc_id + 2, f"{before}\n{passage}\n{after}"),
        ]
        expected += [
            (doc_id, original, 0),
            (doc_id + 1, "", n_lines + 6),
            (doc_id + 2, f"{before}\n{after}", n_lines),
        ]

    assert_same_rows(run_chunk_removal(frame(spark, rows)), expected)


@pytest.mark.parametrize("min_bytes", [0, 32])
def test_fully_removes_passages_of_short_and_blank_lines(spark, min_bytes):
    rng = random.Random(9)
    line_pool = [
        "",
        "",
        "}",
        "é",
        "end",
        "x" * 9,
        "y" * 15,
        "z" * 30,
        "w" * 31,
        "v" * 32,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for doc_id in range(200)
    ]

    assert_same_rows(
        run_chunk_removal(frame(spark, rows), min_bytes=min_bytes),
        reference_chunk_removal(rows, min_bytes),
    )


def test_removes_repeated_line_over_fifty_words_at_any_position(spark):
    long, short = (
        " ".join(f"{letter}{i}" for i in range(n_words))
        for letter, n_words in (("a", 51), ("b", 50))
    )
    cases = [
        (f"{long}\nfirst\n{short}\nagain\n{long}", f"{long}\nfirst\n{short}\nagain", 1),
        (long, "", 1),
        (short, short, 0),
        (f"before\n{long}\nafter", "before\nafter", 1),
        (f"after\n{long}\nbefore", "after\nbefore", 1),
    ]

    result_df = run_chunk_removal(
        frame(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    )

    assert_same_rows(
        result_df, [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)]
    )


def test_sample_corpus_matches_reference(spark, data_dir, sample_documents):
    result_df = queries.deduplicated_lines(spark, data_dir).drop("removed")

    assert_same_rows(
        result_df,
        reference_chunk_removal(
            (doc_id, row["text"]) for doc_id, row in sample_documents.items()
        ),
    )


def test_plan_shuffles_documents_once_without_python_udfs(scaled_out, data_dir, capsys):
    cleaned_df = remove_repeated_chunks(
        queries.read_corpus_table(scaled_out, data_dir, "documents")
    )
    cleaned_df.collect()
    cleaned_df.explain()

    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
    assert "ReusedExchange" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_chunk_removal_preserves_edge_case_rows(spark):
    a, b = (generate_lines(random.Random(seed), 6) for seed in (3, 4))
    rows = [(None, a), (1, a), (2, b), (2, b), (3, b), (3, "its own"), (4, None)]

    cleaned_df = remove_repeated_chunks(with_clashing_columns(frame(spark, rows)))

    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(None, a), (1, ""), *rows[2:4], (3, ""), *rows[5:]],
    )
    assert cleaned_df.first()["spans"] == {"mine": "spans"}
    assert remove_repeated_chunks(frame(spark, [])).count() == 0


def test_duplicate_rows_report_each_removed_chunk_once(spark):
    text = generate_lines(random.Random(5), 9)

    single_df, duplicated_df = (
        remove_repeated_chunks(frame(spark, [(1, text), *[(2, text)] * n]))
        for n in (1, 3)
    )

    (expected,) = single_df.where("doc_id = 2").collect()
    assert expected["n_removed_lines"] == 9
    assert duplicated_df.where("doc_id = 2").collect() == [expected] * 3
