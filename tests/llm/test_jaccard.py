"""Tests that the Jaccard join finds the same connected components as brute force without generating all pairs."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
import pytest

from chatstrata.llm import jaccard, queries
from chatstrata.llm.jaccard import jaccard_components, deduplicate_by_component
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_shingle_sets(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
    return shingle_sets


def reference_components(rows, width, threshold):
    shingle_sets = reference_shingle_sets(rows, width)
    labels, min_similarity = {doc_id: doc_id for doc_id in shingle_sets}, Fraction(
        str(threshold)
    )
    for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2):
        if labels[a] != labels[b] and (overlap := len(set_a & set_b)):
            if overlap >= min_similarity * (len(set_a) + len(set_b) - overlap):
                low, high = sorted([labels[a], labels[b]])
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    base, excluded_base, shared_prefix, long_text = (
        generate_text(rng, n_words) for n_words in (100, 120, 30, 20_000)
    )
    edit_chain = itertools.accumulate(
        range(60), lambda text, _: edited(rng, text, 2), initial=generate_text(rng, 110)
    )
    prefix_words = generate_text(rng, 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *[base] * 40,
        *(edited(rng, base, rng.randint(1, 5)) for _ in range(150)),
        *(edited(rng, excluded_base, rng.randint(2, 4)) for _ in range(100)),
        *edit_chain,
        *(" ".join(prefix_words[:n_words]) for n_words in range(1, 60)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 9))}"
            for _ in range(60)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(120)),
        *(generate_text(rng, 50) for _ in range(40)),
        long_text,
        edited(rng, long_text, 200),
    ]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("session", "width", "threshold", "shape"),
    [
        ("spark", 3, 0.9, {"tile_shingles": 1500}),
        ("scaled_out", 5, 0.8, {"fragments": 3}),
        ("spark", 1, 0.4, {"fragments": 1}),
        ("spark", 2, 1.0, {}),
    ],
)
def test_components_match_brute_force(
    request, documents, session, width, threshold, shape
):
    result_df = jaccard_components(
        frame(request.getfixturevalue(session), documents), width, threshold, **shape
    )

    assert_same_rows(result_df, reference_components(documents, width, threshold))


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 3, 0.9), ("scaled_out", 2, 0.5)]
)
def test_link_counts_match_brute_force(request, documents, session, width, threshold):
    shingle_sets = reference_shingle_sets(documents, width)
    min_similarity = Fraction(str(threshold))
    link_counts = Counter()
    for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2):
        if (overlap := len(set_a & set_b)) and overlap >= min_similarity * (
            len(set_a) + len(set_b) - overlap
        ):
            link_counts.update([a, b])
    input_df = frame(
        request.getfixturevalue(session), [*documents, (None, documents[-1][1])]
    )

    result_df = jaccard_components(
        input_df, width, threshold, tile_shingles=4000, count_links=True
    )

    assert_same_rows(
        result_df.select("doc_id", "n_links"),
        [(doc_id, link_counts[doc_id]) for doc_id in [*shingle_sets, None]],
    )


def test_large_groups_near_threshold_keep_intermediate_row_counts_bounded(
    spark, monkeypatch
):
    rng = random.Random(2)
    match_base = generate_text(rng, 100)
    miss_base = generate_text(rng, 100)
    # With 5 unique words per text, pairwise Jaccard similarity is 96 / 106; with 13, it is 96 / 122.
    texts = [
        f"{base} {i} {generate_text(rng, n_unique - 1)}"
        for base, n_unique in [(match_base, 5), (miss_base, 13)]
        for i in range(1500)
    ]
    materialize, row_counts = jaccard.materialize, []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(jaccard, "materialize", materialize_and_count)

    result_df = jaccard_components(frame(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )

    assert_same_rows(
        result_df, [(doc_id, 0 if doc_id < 1500 else doc_id) for doc_id in range(3000)]
    )
    assert max(row_counts) < 40 * len(texts)


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()

    assert len(expected["component_id"].unique()) < len(expected)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_components_and_deduplication_handle_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A  B"),
        (7, "a b"),
        (7, "c"),
        (8, "c"),
        (9, None),
        (10, None),
    ]
    input_df = with_clashing_columns(frame(spark, rows))

    components_df = jaccard_components(input_df)
    deduplicated_df = deduplicate_by_component(input_df, components_df)

    labels = [None, 5, 5, 5, 5, 7, 7, 9, 10]
    assert_same_rows(
        components_df,
        [
            (doc_id, int(bool(text)), label)
            for (doc_id, text), label in zip(rows, labels, strict=True)
        ],
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] not in (6, 8)},
    )
    assert deduplicated_df.columns == input_df.columns
    assert jaccard_components(frame(spark, [])).count() == 0
    assert jaccard_components(frame(spark, []), count_links=True).collect() == []
