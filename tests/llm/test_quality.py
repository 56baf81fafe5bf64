"""Tests for quality metrics and the false rejection bounds of certified cutoffs."""

import math
import random
import re
from collections import Counter

import pytest

from chatstrata.llm import queries
from chatstrata.llm.quality import (
    binomial_upper_bound,
    choose_cutoffs,
    with_quality_metrics,
    with_verdicts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS = "doc_id long, quality int"
NOISE_METRICS = {"noise": ("noise", "whole")}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labeled_docs(spark, strata):
    """Build documents with one synthetic metric, and their labels, from (stratum, quality, values) tuples."""
    samples = [
        (stratum, quality, value)
        for stratum, quality, values in strata
        for value in values
    ]
    rows = [
        (n, stratum, value, 1.0, False) for n, (stratum, _, value) in enumerate(samples)
    ]
    metrics_df = frame(
        spark,
        rows,
        "doc_id long, lang string, noise double, whole double, base_failed boolean",
    )
    return metrics_df, frame(
        spark, [(n, quality) for n, (_, quality, _) in enumerate(samples)], LABELS
    )


def test_metrics_match_reference_implementation(scaled_out):
    rng = random.Random(1)
    passage = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join("a" * count) for count in (7, 8, 8, 9, 4, 4, 4, 4)),
        *(generate_text(rng, count) for count in (19, 20)),
        *(
            f"{passage} {generate_text(rng, gap_words)} {passage}"
            for gap_words in (69, 70)
        ),
        "a\n \n \na\r\na\n\n\n#*$%&|<>\na",
        *(
            "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(90)))
            for _ in range(60)
        ),
        generate_text(rng, 400_000, "ab"),
    ]

    metrics_df = with_quality_metrics(frame(scaled_out, enumerate(texts)))

    assert_same_rows(
        metrics_df.select(BASE_COLUMNS),
        [(n, *reference_metrics(text)) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 59), (3, 100), (40, 41), (250, 900)]
)
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)

    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.01)


def test_cutoffs_limit_false_rejection_in_every_stratum(spark):
    rng = random.Random(2)

    def sample_uniform(low, high, count):
        return [rng.uniform(low, high) for _ in range(count)]

    # Noise in good documents is uniform from 0 to this maximum, so any cutoff's true false rejection rate is known.
    max_noise = {"tidy": 0.3, None: 0.45, "messy": 0.5}
    strata = [
        (stratum, 1, sample_uniform(0, high, 3000))
        for stratum, high in max_noise.items()
    ]
    strata += [(stratum, 0, sample_uniform(0.35, 0.6, 3000)) for stratum in max_noise]
    metrics_df, labels_df = make_labeled_docs(
        spark,
        [
            *strata,
            ("few", 1, sample_uniform(0, 0.1, 40)),
            ("few", 0, sample_uniform(0.8, 1, 40)),
        ],
    )

    cutoffs_df = choose_cutoffs(metrics_df, labels_df, rules=NOISE_METRICS)

    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert cutoffs_by_stratum.keys() == max_noise.keys()
    for stratum, row in cutoffs_by_stratum.items():
        assert 1 - row.cutoffs.noise / max_noise[stratum] <= row.bound <= 0.05
        assert row.bound == pytest.approx(
            binomial_upper_bound(row.good_rejected, row.n_good, 0.05 / 4)
        )
    assert (
        cutoffs_by_stratum["tidy"].cutoffs.noise < 0.37
        and cutoffs_by_stratum["messy"].cutoffs.noise > 0.47
    )
    for lang, noise, kept in collect_tuples(
        with_verdicts(metrics_df, cutoffs_df, rules=NOISE_METRICS).select(
            "lang", "noise", "kept"
        )
    ):
        assert kept == (
            lang == "few" or noise <= cutoffs_by_stratum[lang].cutoffs.noise
        )


def test_sample_corpus_drops_low_quality_and_keeps_clean_documents(
    spark, data_dir, sample_documents
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)

    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [(n, *reference_metrics(row["text"])) for n, row in sample_documents.items()],
    )
    labeled_df = verdicts_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = Counter(
        collect_tuples(labeled_df.select("base_failed", "quality", "kept"))
    )
    assert not outcomes[True, 0, True] and not outcomes[True, 1, True]
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert outcomes[False, 0, False] >= 10


def test_verdicts_handle_edge_case_rows_and_labels(scaled_out):
    clean_text = generate_text(random.Random(3), 50)
    rows = [
        (n % 3 or None, text) for n, text in enumerate([*EDGE_CASE_TEXTS, clean_text])
    ] * 2
    labels_df = frame(
        scaled_out, [(None, 0), (1, None), (2, 0), (2, 1), (2, 1), (77, 0)], LABELS
    )
    metrics_df = with_quality_metrics(with_clashing_columns(frame(scaled_out, rows)))
    empty_df = with_quality_metrics(frame(scaled_out, []))

    verdicts_df = with_verdicts(metrics_df, choose_cutoffs(metrics_df, labels_df))

    assert_same_rows(
        verdicts_df.select("doc_id", "text", "kept"),
        [(*row, row[1] == clean_text) for row in rows],
    )
    assert verdicts_df.first()["grades"] == {"mine": "grades"}
    assert (
        with_verdicts(empty_df, choose_cutoffs(empty_df, labels_df.limit(0))).count()
        == 0
    )
