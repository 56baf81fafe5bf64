"""Tests for Kneser-Ney scoring, language identification and rejection of unknown languages."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatstrata.llm import kneser_ney, language, queries
from chatstrata.llm.language import identify_language, train_language_models
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ALPHABETS = {"aa": "aaabcdeé", "bb": "abeeefgh", "cc": "абвгде"}


def reference_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_cross_entropy(train_texts, text, order):
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in reference_ngrams(train_text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-17
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = reference_ngrams(text, order)
    return -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)


def generate_corpus(rng, n_docs, alphabets=ALPHABETS):
    languages = rng.choices(list(alphabets), k=n_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(8, 90), alphabets[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.mark.parametrize(("order", "bound"), [(2, 1_000_000), (4, 1_000_000), (4, 300)])
def test_cross_entropy_matches_reference(scaled_out, monkeypatch, order, bound):
    monkeypatch.setattr(language, "_STRETCH_CHARS", 100)
    rng = random.Random(1)
    train_rows = generate_corpus(rng, 24)
    texts = [
        "Abé, 12 ABBA!",
        "a",
        "unseen 世界",
        *(text for _, text, _ in generate_corpus(rng, 3)),
    ]

    models = train_language_models(
        frame(scaled_out, train_rows), order, max_broadcast_ngrams=bound
    )

    for row in identify_language(frame(scaled_out, enumerate(texts)), models).collect():
        entropy, lang = min(
            (
                reference_cross_entropy(
                    [text for _, text, label in train_rows if label == lang],
                    row.text,
                    order,
                ),
                lang,
            )
            for lang in ALPHABETS
        )
        assert (row.cross_entropy, row.lang_pred) == (pytest.approx(entropy), lang)


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(2)
    models = train_language_models(
        frame(spark, generate_corpus(rng, 3000)), false_rejection=0.05
    )

    known = identify_language(
        frame(spark, generate_corpus(rng, 1000)), models
    ).toPandas()
    unknown = identify_language(
        frame(spark, generate_corpus(rng, 100, {"dd": "abcdefgh", "ee": "xyz"})), models
    ).toPandas()

    assert (known["lang_pred"] == known["lang"]).all() and known["score"].between(
        0.9, 1
    ).all()
    assert 0.01 < known["rejected"].mean() < 0.09
    assert unknown["rejected"].all()


def test_predictions_are_unchanged_when_models_exceed_broadcast_limit(spark):
    rng = random.Random(2)
    train_df = frame(spark, generate_corpus(rng, 3000))
    texts = [
        text
        for _, text, _ in generate_corpus(rng, 1000)
        + generate_corpus(rng, 100, {"dd": "abcdefgh", "ee": "xyz"})
    ]
    input_df = frame(spark, enumerate([*texts, *texts[:50], *EDGE_CASE_TEXTS]))
    broadcast_models = train_language_models(train_df, false_rejection=0.05)
    capped_models = train_language_models(
        train_df, false_rejection=0.05, max_broadcast_ngrams=600
    )

    expected, actual = (
        sorted(identify_language(input_df, models).drop("text").collect())
        for models in (broadcast_models, capped_models)
    )

    assert (
        broadcast_models.ngrams is None
        and 0 < capped_models.tables.value[1].size <= 600 < capped_models.ngrams.count()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]


def test_decodes_millions_of_multibyte_ngrams_into_single_array():
    ngrams = kneser_ney.decode_code_points(np.full((1 << 21, 4), ord("世"), "<u4"))

    assert isinstance(ngrams, pa.Array) and ngrams.unique().to_pylist() == ["世世世世"]


def test_identifies_language_of_held_out_sample_documents(
    spark, data_dir, sample_documents
):
    predictions = queries.language_predictions(spark, data_dir).collect()

    assert sorted(row.doc_id for row in predictions) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("bound", [1_000_000, 1])
def test_training_and_prediction_handle_edge_case_rows(spark, bound):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 🎉", "\u0301"]
    train_rows = [
        (None, text, lang) for text in texts for lang in ("twin", "first twin", None)
    ] + [(1, "42", "digits")]
    input_df = with_clashing_columns(frame(spark, [(None, text) for text in texts * 2]))
    models = train_language_models(
        with_clashing_columns(frame(spark, train_rows)), max_broadcast_ngrams=bound
    )

    result_df = identify_language(input_df, models)
    untrained_df = identify_language(input_df, train_language_models(frame(spark, [])))

    prediction_by_has_letters = {
        True: ("first twin", 0.5, False),
        False: ("und", 0.0, True),
    }
    expected = [
        (text, *prediction_by_has_letters[any(map(str.isalpha, text or ""))])
        for text in texts * 2
    ]
    assert_same_rows(
        result_df.select("text", "lang_pred", "score", "rejected"), expected
    )
    assert_same_rows(
        untrained_df.select("lang_pred", "score", "rejected").distinct(),
        [prediction_by_has_letters[False]],
    )
    assert result_df.first()["fit"] == {"mine": "fit"}
