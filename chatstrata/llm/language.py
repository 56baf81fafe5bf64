"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all training texts and turns the counts into discounted probabilities. Each model is
then stored in sorted arrays of n-gram hashes and broadcast. A text is assigned the language with the lowest
per-character cross-entropy. Held-out texts calibrate two parameters: the softmax scale that converts cross-entropies
to probabilities, and the threshold above which a text is rejected as matching none of the languages.

Models that are too large to broadcast stay in a DataFrame, without pruning. In that case only the surprisals of the
most common n-grams are broadcast, and the remaining n-grams of each text are scored by joins.

Texts are lower-cased, and every run of characters that are neither letters nor marks becomes one space.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.llm.columns import bind, stash_columns, restore_columns
from chatstrata.llm.kneser_ney import (
    build_model_lookups,
    to_code_points,
    find,
    compute_surprisals_by_join,
    smooth_counts,
    build_sorted_lookup,
    decode_code_points,
    surprisals,
)
from chatstrata.llm.texts import (
    hash_rows,
    map_texts,
    counts_to_offsets,
    iter_text_slices,
    sum_segments,
    sanitize_text,
)
from chatstrata.scaling.joins import skew_join
from chatstrata.sinks.scratch import materialize, materialize_and_count

MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_STRETCH_CHARS = 1 << 21

# Hold out about one text in ten for calibration, unless that would leave its language with too few training texts.
_CALIBRATION_STRIDE = 10
_MIN_COUNTED_TEXTS = 20
_SHARPNESS_CHOICES = [0.125, 0.25, 0.5, 1.0, 2.0, 4.0]
# Beyond about this many characters, cross-entropy variance comes from the topic rather than from sampling noise.
_MISFIT_SATURATION_LENGTH = 500


@dataclass(frozen=True)
class LanguageModels:
    """The trained models and calibration parameters returned by ``train_language_models``.

    Per language, ``tables`` holds the discounted probability of each n-gram and the backoff weight of each context.
    If these exceed the broadcast limit, they stay in ``ngrams``, and ``tables`` holds the surprisals of the most
    common n-grams instead. ``typical`` is the mean cross-entropy of each language's calibration texts, if any.
    """

    languages: list[str]
    order: int
    tables: Broadcast
    typical: list[float | None]
    ngrams: DataFrame | None = None
    sharpness: float = 1.0
    max_misfit: float = math.inf


def train_language_models(
    documents: DataFrame,
    order: int = 4,
    false_rejection: float = 0.01,
    max_broadcast_ngrams: int = 4_000_000,
) -> LanguageModels:
    """Train one model per ``lang`` on the full ``text`` of its rows; ``doc_id`` only selects the calibration split.

    ``false_rejection`` is the target rejection rate for in-distribution texts. No threshold is set if there are too
    few calibration texts. Counts cover all training texts and no n-gram is pruned. ``max_broadcast_ngrams`` caps the
    broadcast (n-gram, language) pairs, with a minimum of one per language. It affects performance, not results.

    Rows with a null language or without a letter are ignored, and duplicate rows are counted each time they occur.
    Other columns are ignored. Empty input returns models with no languages.
    """
    if order < 2 or not 0 <= false_rejection < 1:
        raise ValueError(
            "order must be at least 2, and false_rejection at least 0 and below 1"
        )
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_STRIDE)) == 0
    labelled = documents.select(
        F.col("lang").cast("string").alias("lang"), "text", is_sampled.alias("drawn")
    ).dropna()
    train_sizes = (
        labelled.groupBy("lang")
        .agg(F.count_if(~F.col("drawn")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(train_sizes) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    is_held_out = F.col("drawn") & F.col("lang").isin(
        [lang for lang, count in train_sizes if count >= _MIN_COUNTED_TEXTS]
    )

    counts = materialize(_count_ngrams(labelled.filter(~is_held_out), order))
    models = _build_models_from_counts(counts, order, max_broadcast_ngrams)
    return _calibrate(models, labelled.filter(is_held_out), false_rejection)


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in nats per character, and ``rejected``.

    Each row is scored independently on its full ``text``. Rejected texts still get the closest language. A text that
    is null or has no letter is labelled ``und``, scored 0 and rejected, as is every text if no language was trained.
    Ties go to the language that sorts first. Duplicate rows get the same result, and empty input returns no rows.
    Input columns are preserved unless an output column has the same name.
    """
    scored = _with_fit(stash_columns(documents, text=F.col("text")), models)
    min_entropy = F.array_min("fit.entropies")
    best_index = F.array_position("fit.entropies", min_entropy).cast("int") - 1
    return restore_columns(
        scored,
        documents,
        lang_pred=F.coalesce(
            F.get(_build_language_array(models), best_index), F.lit("und")
        ),
        score=F.coalesce(
            F.exp(_log_probability(min_entropy, F.lit(models.sharpness))), F.lit(0.0)
        ),
        cross_entropy=min_entropy,
        rejected=min_entropy.isNull()
        | F.coalesce(
            _compute_misfit(best_index, models) > models.max_misfit, F.lit(False)
        ),
    )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunks = (
                    chunk
                    for text_slice in iter_text_slices(texts)
                    for chunk in _iter_ngram_batches(*_normalise(text_slice), order)
                )
                for unique_ngrams, ngram_indices, _ in chunks:
                    ngrams = decode_code_points(unique_ngrams)
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams,
                        np.bincount(ngram_indices),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "seen"])

    partial_counts = labelled.select(
        "lang", sanitize_text("text").alias("text")
    ).mapInArrow(count_partition, "lang string, gram string, seen long")
    return partial_counts.groupBy("gram", "lang").agg(F.sum("seen").alias("seen"))


def _build_models_from_counts(
    counts: DataFrame, order: int, max_broadcast_ngrams: int
) -> LanguageModels:
    ngrams, num_ngrams = materialize_and_count(smooth_counts(counts, order))
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    broadcast = counts.sparkSession.sparkContext.broadcast
    mean_entropies = [None] * len(languages)
    if num_ngrams <= max_broadcast_ngrams:
        all_ngrams = ngrams.toArrow()
        tables = [
            build_model_lookups(all_ngrams.filter(pc.field("lang") == lang), order)
            for lang in languages
        ]
        return LanguageModels(languages, order, broadcast(tables), mean_entropies)

    top_ngrams = _select_top_ngrams(
        counts, max(max_broadcast_ngrams // len(languages), 1)
    )
    top_surprisals = compute_surprisals_by_join(
        top_ngrams, ngrams, languages, order
    ).toArrow()
    surprisal_matrix = (
        pc.list_flatten(top_surprisals["surprisals"])
        .to_numpy()
        .reshape(-1, len(languages))
    )
    lookup = build_sorted_lookup(
        to_code_points(top_surprisals["gram"], order), surprisal_matrix
    )
    return LanguageModels(languages, order, broadcast(lookup), mean_entropies, ngrams)


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select between one and ``limit`` of the most frequent n-grams. A histogram cutoff avoids a global sort."""
    bucketed = materialize(
        counts.groupBy("gram").agg(F.floor(8 * F.log2(F.sum("seen"))).alias("level"))
    )
    levels, bucket_sizes = zip(
        *sorted(bucketed.groupBy("level").count().collect(), reverse=True), strict=True
    )
    num_top_buckets = np.searchsorted(np.cumsum(bucket_sizes), limit, "right")
    return bucketed.filter(F.col("level") >= levels[max(num_top_buckets - 1, 0)]).limit(
        limit
    )


def _calibrate(
    models: LanguageModels, labelled: DataFrame, false_rejection: float
) -> LanguageModels:
    label_index = (
        F.array_position(_build_language_array(models), F.col("lang")).cast("int") - 1
    ).alias("own")
    scored = _with_fit(labelled.select(label_index, "text"), models).withColumn(
        "entropy", F.get("fit.entropies", "own")
    )
    scored = materialize(scored.filter(F.col("entropy").isNotNull()))
    mean_entropies = dict(
        scored.groupBy("own").agg(F.round(F.avg("entropy"), 6)).collect()
    )
    if not mean_entropies:
        return models
    models = replace(
        models,
        typical=[mean_entropies.get(index) for index in range(len(models.languages))],
    )

    by_sharpness = scored.withColumn(
        "sharpness", F.explode(F.lit(_SHARPNESS_CHOICES))
    ).groupBy("sharpness")
    losses = by_sharpness.agg(
        F.round(
            -F.avg(_log_probability(F.col("entropy"), F.col("sharpness"))), 6
        ).alias("loss")
    )
    _, sharpness = min(losses.select("loss", "sharpness").collect())

    # The split-conformal threshold: a new text exceeds it with a probability of at most false_rejection.
    misfits, counts = zip(
        *sorted(
            scored.groupBy(_compute_misfit(F.col("own"), models)).count().collect()
        ),
        strict=True,
    )
    threshold_index = np.searchsorted(
        np.cumsum(counts), math.ceil((sum(counts) + 1) * (1 - false_rejection))
    )
    return replace(
        models, sharpness=sharpness, max_misfit=[*misfits, math.inf][threshold_index]
    )


def _build_language_array(models: LanguageModels) -> Column:
    return F.lit(models.languages).cast("array<string>")


def _log_probability(entropy: Column, sharpness: Column) -> Column:
    """Return the log-softmax for one entropy in ``fit``. Logits scale with the square root of the text length."""
    scale = sharpness * F.sqrt("fit.length")

    def log_softmax(min_entropy: Column) -> Column:
        total = F.aggregate(
            "fit.entropies",
            F.lit(0.0),
            lambda acc, x: acc + F.exp(scale * (min_entropy - x)),
        )
        return scale * (min_entropy - entropy) - F.log(total)

    return bind(F.array_min("fit.entropies"), log_softmax)


def _compute_misfit(lang_index: Column, models: LanguageModels) -> Column:
    """Return the excess of the entropy in ``fit`` over the language's mean, scaled to be comparable across lengths."""
    excess = F.get("fit.entropies", lang_index) - F.get(
        F.lit(models.typical).cast("array<double>"), lang_index
    )
    return F.round(
        excess
        * F.sqrt(
            F.col("fit.length")
            * _MISFIT_SATURATION_LENGTH
            / (F.col("fit.length") + _MISFIT_SATURATION_LENGTH)
        ),
        1,
    )


def _with_fit(rows: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``fit``: the normalised length of ``text`` and, if it has a letter, its cross-entropy per model."""
    if models.ngrams is None:
        return rows.withColumn("fit", _score_with_broadcast("text", models))

    hashed = rows.withColumn("digest", F.unhex(F.sha2(sanitize_text("text"), 256)))
    unique_texts = hashed.select("digest", "text").dropDuplicates(["digest"])
    partial_scores = materialize(
        unique_texts.select(
            "digest", _score_common_ngrams("text", models).alias("part")
        )
    )
    rare_ngrams = partial_scores.select("digest", F.inline("part.rare"))
    rare_surprisals = compute_surprisals_by_join(
        rare_ngrams, models.ngrams, models.languages, models.order
    )
    common_surprisals = partial_scores.select(
        "digest", F.lit(1).alias("seen"), "part.surprisals"
    )
    # Sum as decimals so that the result is independent of row order and ties are preserved.
    weighted_surprisal = (F.col("seen") * F.col("surprisal")).cast("decimal(28,14)")
    totals = (
        common_surprisals.unionByName(
            skew_join(rare_ngrams, materialize(rare_surprisals), ["gram"]).drop("gram")
        )
        .select(
            "digest", "seen", F.posexplode("surprisals").alias("language", "surprisal")
        )
        .groupBy("digest", "language")
        .agg(F.sum(weighted_surprisal).cast("double").alias("total"))
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("language", "total")))["total"].alias(
                "totals"
            )
        )
    )
    entropies = F.transform(
        F.coalesce("totals", F.array()), lambda total: total / F.col("length")
    )
    scores = partial_scores.select("digest", "part.length").join(
        totals, "digest", "left"
    )
    scores = scores.select(
        "digest", F.struct("length", entropies.alias("entropies")).alias("fit")
    )
    return skew_join(hashed, materialize(scores), ["digest"])


def _score_with_broadcast(text: str, models: LanguageModels) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        symbols, lengths = _normalise(texts)
        totals = np.zeros((len(models.languages), len(texts)))
        for unique_ngrams, ngram_indices, offsets in _iter_ngram_batches(
            symbols, lengths, models.order
        ):
            for total, lang_surprisals in zip(
                totals, surprisals(unique_ngrams, models.tables.value), strict=True
            ):
                total += sum_segments(lang_surprisals[ngram_indices], offsets)
        entropies = (totals / np.maximum(lengths, 1)).T[lengths > 0]
        entropies_by_text = pa.ListArray.from_arrays(
            counts_to_offsets((lengths > 0) * len(totals)), entropies.ravel()
        )
        return pa.StructArray.from_arrays(
            [lengths, entropies_by_text], ["length", "entropies"]
        )

    return map_texts(text, score_batch, "length long, entropies array<double>")


def _score_common_ngrams(text: str, models: LanguageModels) -> Column:
    """Return a text's ``length``, the summed ``surprisals`` of its common n-grams, and its ``rare`` n-gram counts."""
    order, lookup = models.order, models.tables

    def score_batch(texts: pa.Array) -> pa.Array:
        (keys, surprisal_matrix), (symbols, lengths) = lookup.value, _normalise(texts)
        totals = np.zeros((surprisal_matrix.shape[1], len(texts)))
        lookup_misses = [
            (
                np.empty(0, np.int64),
                np.empty((0, order), symbols.dtype),
                np.empty(0, np.int64),
            )
        ]
        for unique_ngrams, ngram_indices, offsets in _iter_ngram_batches(
            symbols, lengths, order
        ):
            positions, found = find(keys, hash_rows(unique_ngrams))
            for total, lang_surprisals in zip(totals, surprisal_matrix.T, strict=True):
                total += sum_segments(
                    (lang_surprisals[positions] * found)[ngram_indices], offsets
                )
            pair_ids = (
                np.repeat(np.arange(len(texts)), np.diff(offsets)) * len(unique_ngrams)
                + ngram_indices
            )
            pair_ids, counts = np.unique(
                pair_ids[~found[ngram_indices]], return_counts=True
            )
            lookup_misses.append(
                (
                    pair_ids // len(unique_ngrams),
                    unique_ngrams[pair_ids % len(unique_ngrams)],
                    counts,
                )
            )
        text_indices, ngrams, counts = map(
            np.concatenate, zip(*lookup_misses, strict=True)
        )
        rare_ngrams = pa.StructArray.from_arrays(
            [decode_code_points(ngrams), counts], ["gram", "seen"]
        )
        rare_ngrams = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            rare_ngrams,
        )
        surprisal_sums = pa.ListArray.from_arrays(
            counts_to_offsets((lengths > 0) * len(totals)),
            totals.T[lengths > 0].ravel(),
        )
        return pa.StructArray.from_arrays(
            [lengths, surprisal_sums, rare_ngrams], ["length", "surprisals", "rare"]
        )

    return map_texts(
        text,
        score_batch,
        "length long, surprisals array<double>, rare array<struct<gram string, seen long>>",
    )


def _iter_ngram_batches(
    symbols: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-grams of normalised texts in batches of bounded size, regardless of text length.

    Each batch holds the unique n-grams as rows of code points, the index of the n-gram ending at each character,
    and the text offsets within the batch.
    """
    offsets = counts_to_offsets(lengths)
    padded = np.insert(symbols, np.repeat(offsets, order - 1), _SPACE)
    for batch_start in range(0, len(symbols), _STRETCH_CHARS):
        batch_offsets = np.clip(offsets - batch_start, 0, _STRETCH_CHARS)
        starts = np.arange(batch_offsets[-1]) + np.repeat(
            np.arange(len(lengths)) * (order - 1), np.diff(batch_offsets)
        )
        windows = sliding_window_view(
            padded[batch_start : batch_start + starts[-1] + order], order
        )
        encoded = pa.array(hash_rows(windows)[starts]).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        unique_starts = np.empty(len(encoded.dictionary), np.intp)
        unique_starts[ngram_indices] = starts
        yield windows[unique_starts], ngram_indices, batch_offsets


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts, each ending in a space, and their lengths.

    A text without a letter has length 0.
    """
    lowered = [text.lower() + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    offsets = counts_to_offsets(np.fromiter(map(len, lowered), np.int64))

    frequency = np.bincount(code_points)
    unique_code_points = np.flatnonzero(frequency)
    category_lookup = np.zeros(len(frequency), np.uint8)
    category_lookup[unique_code_points] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in unique_code_points
    ]
    categories = category_lookup[code_points]
    has_letter = np.repeat(
        sum_segments(categories == ord("L"), offsets) > 0, np.diff(offsets)
    )
    in_word = (categories == ord("L")) | (categories == ord("M")) & has_letter
    keep_mask = in_word | np.roll(in_word, 1)
    return np.where(in_word, code_points, _SPACE)[keep_mask], sum_segments(
        keep_mask, offsets
    )
