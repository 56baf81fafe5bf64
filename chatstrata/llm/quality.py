"""Quality filters with cutoffs calibrated to bound the false-rejection rate.

Fixed base rules reject texts that are too short or too repetitive. The other rules' cutoffs are calibrated on labelled
documents, following Learn then Test (Angelopoulos et al., 2021). A training split is used to propose increasingly
strict candidate sets of cutoffs. In each stratum, the held-out split gives every candidate an exact binomial upper
bound on its false-rejection rate. Candidates are nested, so fixed-sequence testing applies with no loss of
confidence, and a Bonferroni correction is applied across strata.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.llm.columns import stash_columns, restore_columns
from chatstrata.llm.texts import Words, map_texts, sum_segments
from chatstrata.scaling.joins import broadcast_if_small
from chatstrata.sinks.scratch import materialize, materialize_and_count

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_doubled_words",
)

# Each rule is the ratio of two metrics, between 0 and 1. It rejects a document whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capital_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
}

# Cutoffs are quantized to multiples of 1 / _GRID_STEPS.
_GRID_STEPS = 200

# For each candidate, the number of bad documents a rule must reject to offset rejecting one good document.
_FALSE_REJECTION_COSTS = (math.inf, 64, 16, 4, 2, 1)

Rules = Mapping[str, tuple[str, str]]


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns, computed over the full ``text``, and ``base_failed``.

    Words are split on ASCII whitespace, and only lines containing a word are counted. ``n_repeat_words`` counts the
    words in any 8-gram repeated within the text, ``n_dup_lines`` the lines that duplicate an earlier one and
    ``n_doubled_words`` the words equal to the previous word. A null or empty text has all-zero metrics and fails.
    Rows are processed independently, regardless of ids or duplicates, and empty input returns no rows.
    Other columns are preserved unless an output column has the same name.
    """
    metrics_df = stash_columns(
        documents,
        found=map_texts(
            "text", _measure, ", ".join(f"{name} long" for name in METRICS)
        ),
    )
    metrics = {name: F.col("found")[name] for name in METRICS}
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return restore_columns(
        metrics_df,
        documents,
        **metrics,
        base_failed=(metrics["n_words"] < MIN_WORDS) | is_repetitive,
    )


def choose_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Calibrate cutoffs on ``labels``, returning one row per stratum for which they can be certified.

    ``labels`` has the columns ``doc_id`` and ``quality``, where 0 means bad.

    With the given confidence, jointly over all strata, the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, provided the labelled ones are a random sample. The certified candidate with
    the fewest misclassifications is chosen, with ties going to the least strict. ``bound`` is its upper confidence
    bound.

    Null is treated as a regular stratum. Labels with a null id or quality are ignored, ids are deduplicated, and an
    id with conflicting labels counts as good. A stratum with too few labels, or none, produces no row.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") != 0).alias("good"))
        .dropna()
    )
    doc_ratios = (
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            F.struct(
                _stratum_key(stratum).alias("stratum"),
                _quantize_ratios(rules).alias("grades"),
            ).alias("row"),
        )
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
    )
    is_held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("held_out")
    labelled = materialize(
        doc_ratios.join(doc_labels, "doc_id").select("row.*", "good", is_held_out)
    )
    candidates = _propose_candidate_cutoffs(
        labelled.filter(~F.col("held_out")), len(rules)
    )

    is_good = F.col("good")
    is_rejected = F.array_contains(
        _exceeds_limits(F.col("grades"), F.col("limits")), True
    )
    evaluations, n_evaluations = materialize_and_count(
        labelled.filter("held_out")
        .select("*", F.posexplode(F.lit(candidates)).alias("rung", "limits"))
        .groupBy("stratum", "rung", "limits")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good).alias("n_bad"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    alpha = (1 - confidence) / max(n_evaluations // len(candidates), 1)

    @F.arrow_udf("double")
    def compute_upper_bound(failures: pa.Array, sample_sizes: pa.Array) -> pa.Array:
        counts = zip(failures.to_pylist(), sample_sizes.to_pylist(), strict=True)
        return pa.array(
            [binomial_upper_bound(k, n, alpha) for k, n in counts], pa.float64()
        )

    with_bounds = evaluations.withColumn(
        "bound", compute_upper_bound("good_rejected", "n_good")
    )
    certified = with_bounds.filter(F.col("bound") <= max_false_rejection)
    cutoffs = F.struct(
        *(
            (F.col("limits")[index] / _GRID_STEPS).alias(rule)
            for index, rule in enumerate(rules)
        )
    )
    result = F.struct(
        cutoffs.alias("cutoffs"),
        "bound",
        "n_good",
        "good_rejected",
        "n_bad",
        "bad_rejected",
    )
    best = F.min_by(
        result, F.struct(F.col("good_rejected") - F.col("bad_rejected"), "rung")
    )
    return materialize(
        certified.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")
    )


def with_verdicts(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Rules = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to every row.

    A ratio equal to its cutoff passes. In a stratum without cutoffs only the base rules apply.
    """
    limits = F.array(*(F.round(F.col("cutoffs")[rule] * _GRID_STEPS) for rule in rules))
    stratum_limits = cutoffs.select(
        F.col("stratum").alias("certified"), limits.alias("limits")
    )
    rows = stash_columns(
        metrics_df,
        stratum=_stratum_key(stratum),
        grades=_quantize_ratios(rules),
        base_failed=F.col("base_failed"),
    )
    join_condition = F.col("stratum").eqNullSafe(F.col("certified"))
    joined = rows.join(
        broadcast_if_small(stratum_limits, cutoffs.count()), join_condition, "left"
    )
    violations = (
        F.when(F.col("grades")[index] > F.col("limits")[index], rule)
        for index, rule in enumerate(rules)
    )
    failed_rules = F.array_compact(F.array(*violations))
    return restore_columns(
        joined,
        metrics_df,
        failed_rules=failed_rules,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which ``P(X <= failures)`` equals ``alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _stratum_key(name: str) -> Column:
    return F.col(name).cast("string")


def _quantize_ratios(rules: Rules) -> Column:
    """Quantize each rule's ratio to a number of grid steps, rounding up."""
    ratios = (
        F.try_divide(F.col(numerator) * _GRID_STEPS, F.col(denominator))
        for numerator, denominator in rules.values()
    )
    return F.array(
        *(
            F.least(F.greatest(F.ceil(ratio), F.lit(0)), F.lit(_GRID_STEPS))
            for ratio in ratios
        )
    )


def _exceeds_limits(ratios: Column, limits: Column) -> Column:
    return F.zip_with(ratios, limits, lambda ratio, limit: ratio > limit)


def _propose_candidate_cutoffs(labelled: DataFrame, rule_count: int) -> list[list[int]]:
    """For each false-rejection cost, pick the limit that maximizes each rule's net gain, taking the median of ties."""
    counts = np.zeros((2, rule_count, _GRID_STEPS + 1))
    grouped = labelled.select(
        "good", F.posexplode("grades").alias("rule", "grade")
    ).groupBy("good", "rule", "grade")
    for is_good, rule_index, ratio_bin, count in grouped.count().collect():
        counts[int(is_good), rule_index, ratio_bin] = count
    bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
        axis=2
    )

    candidates = []
    for cost in _FALSE_REJECTION_COSTS:
        gains = bad_rejected - min(cost, counts.sum()) * good_rejected
        candidates.append(
            [
                (
                    int(np.median(np.flatnonzero(row == row.max())))
                    if row.max() > 0
                    else _GRID_STEPS
                )
                for row in gains
            ]
        )
    return np.minimum.accumulate(candidates).tolist()


def _measure(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    doc_word_ids = _factorize_pairs(
        np.repeat(np.arange(len(texts)), words.counts), words.ids
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": sum_segments(
            _in_repeated_window(doc_word_ids), words.offsets
        ),
        "n_lines": list(map(len, lines)),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_doubled_words": sum_segments(
            np.diff(doc_word_ids, prepend=-1) == 0, words.offsets
        ),
    }
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside a repeated 8-gram. N-grams get collision-free ids by prefix doubling."""
    ngram_ids = word_ids
    for length in (1, 2, 4):
        ngram_ids = _factorize_pairs(ngram_ids[:-length], ngram_ids[length:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    for offset in range(8):
        mask[starts + offset] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
