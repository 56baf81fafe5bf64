"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

``pyspark.ml.clustering.LDA`` fits the same model given the same rows and seed, but processes one document at a time
and spends most of its time in a slow digamma function. This implementation vectorizes over blocks of documents
within each task, and Spark aggregates the results by feature.
"""

import math
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
_INIT_GAMMA_SHAPE = 100.0
# Seed for the initial topic weights of every document at scoring time, matching MLlib.
_SCORING_SEED = 1421925485
# A document has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3
# Approximate number of (word, topic) pairs per block. A document that exceeds this gets its own block.
_BLOCK_CELLS = 1 << 19


class TopicModel(NamedTuple):
    """Dirichlet parameters of the topic-word distributions and the document-topic prior."""

    word_weights: np.ndarray
    prior: np.ndarray


def fit(
    vectors_df: DataFrame, topics: int, steps: int, share: float, seed: int
) -> TopicModel:
    """Fit an LDA model on ``features``, a column of sparse, nonzero word count vectors.

    ``share`` is the fraction of rows sampled for each step's mini-batch.
    """
    spark = vectors_df.sparkSession
    documents_jdf = vectors_df.select("features")._jdf
    # Sample from an RDD to match MLlib. ``DataFrame.sample`` would select different rows for the same seed.
    documents_rdd = documents_jdf.javaRDD().persist(
        spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )
    try:
        num_docs = documents_rdd.count()
        num_features = documents_rdd.first().get(0).size()
        rng = spark._jvm.java.util.Random(seed)
        word_weights = _sample_initial_weights(
            spark, rng.nextLong(), 1, topics * num_features
        ).reshape(topics, num_features)
        model, num_updates = TopicModel(word_weights, np.full(topics, 1 / topics)), 0
        for _ in range(steps):
            batch_rdd = documents_rdd.sample(True, share, rng.nextLong())
            if batch_rdd.isEmpty():
                continue
            initial_weights = _sample_initial_weights(
                spark, rng.nextLong(), batch_rdd.getNumPartitions(), topics
            )
            batch_df = DataFrame(
                spark._jsparkSession.createDataFrame(batch_rdd, documents_jdf.schema()),
                spark,
            )
            expected_counts, mean_log_proportions = _run_e_step(
                batch_df, model, initial_weights
            )

            num_updates += 1
            learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
            batch_estimate = (
                expected_counts * (num_docs / math.ceil(share * num_docs)) + 1 / topics
            )
            prior = model.prior + learning_rate * _newton_step(
                model.prior, mean_log_proportions
            )
            word_weights = (
                1 - learning_rate
            ) * word_weights + learning_rate * batch_estimate
            model = TopicModel(
                word_weights, prior if (prior > 0).all() else model.prior
            )
        return model
    finally:
        documents_rdd.unpersist()


def with_topic_distribution(vectors_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add a ``shares`` column with the topic distribution inferred from each row's ``features``."""
    spark = vectors_df.sparkSession
    prior = model.prior
    word_factors_bc = spark.sparkContext.broadcast(_compute_word_weights(model))
    initial_weights = _sample_initial_weights(spark, _SCORING_SEED, 1, len(prior))

    @F.arrow_udf("array<double>")
    def infer_topic_distribution(documents: pa.Array) -> pa.Array:
        weights = np.tile(initial_weights, (len(documents), 1))
        for doc_indices, word_ids, counts in _iter_padded_blocks(documents, len(prior)):
            weights[doc_indices] = _infer_topic_weights(
                weights[doc_indices], word_factors_bc.value[word_ids], counts, prior
            )
        weights /= weights.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1) * len(prior), weights.ravel()
        )

    return vectors_df.withColumn(
        "shares", infer_topic_distribution(F.unwrap_udt("features"))
    )


def _sample_initial_weights(
    spark: SparkSession, first_seed: int, num_rows: int, row_size: int
) -> np.ndarray:
    """Sample one row of gamma-distributed weights near 1 for each consecutive seed.

    Uses MLlib's random generator so that a given seed produces the same weights in both implementations.
    """
    jvm, rows = spark._jvm, []
    gamma = jvm.breeze.stats.distributions.Gamma
    rand_basis = jvm.breeze.stats.distributions.RandBasis
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    # Pass the seed as two ints. A small scalar would resolve to the 32-bit constructor and give a different sequence.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for seed in range(first_seed, first_seed + num_rows):
        seed_parts[0], seed_parts[1] = struct.unpack(
            ">ii", struct.pack(">Q", seed % (1 << 64))
        )
        samples = gamma(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_parts)),
        ).sample(row_size)
        rows.append(np.fromstring(samples.mkString(" "), sep=" "))
    return np.array(rows)


def _run_e_step(
    documents_df: DataFrame, model: TopicModel, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected topic-feature counts and mean log topic proportions for a mini-batch.

    ``initial_weights`` has one row per partition, used to initialize every document in that partition.
    """
    sc, prior, (topics, num_features) = (
        documents_df.sparkSession.sparkContext,
        model.prior,
        model.word_weights.shape,
    )
    word_factors = _compute_word_weights(model)
    word_factors_bc = sc.broadcast(word_factors)
    topic_columns = [f"topic_{topic}" for topic in range(topics)]
    # Two extra entries after the features hold the sum of the log proportions and the document count.
    log_sum_index = num_features
    doc_count_index = num_features + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics, num_features + 2))
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for doc_indices, word_ids, counts in _iter_padded_blocks(
                batch["features"], topics
            ):
                block_factors = word_factors_bc.value[word_ids]
                log_proportions = _dirichlet_expectation(
                    _infer_topic_weights(
                        initial_weights[partition_ids[doc_indices]],
                        block_factors,
                        counts,
                        prior,
                    )
                )
                topic_factors = np.exp(log_proportions)
                rows, cols = np.nonzero(counts)
                feature_indices = word_ids[rows, cols].astype(np.intp)
                ratios = _compute_count_ratios(topic_factors, block_factors, counts)[
                    rows, cols
                ]
                for topic in range(topics):
                    np.add.at(
                        sums[topic],
                        feature_indices,
                        ratios * topic_factors[:, topic].take(rows),
                    )
                sums[:, log_sum_index] += log_proportions.sum(axis=0)
                sums[:, doc_count_index] += len(doc_indices)
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums.take(nonzero_indices, axis=1)],
            ["place", *topic_columns],
        )

    schema = ", ".join(
        ["place long", *(f"{column} double" for column in topic_columns)]
    )
    sums_table = (
        documents_df.select(
            F.unwrap_udt("features").alias("features"),
            F.spark_partition_id().alias("part"),
        )
        # Each task's partial sums can be as large as the model, so run only a few tasks per core.
        .coalesce(2 * sc.defaultParallelism)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("place")
        .sum(*topic_columns)
        .toArrow()
    )
    word_factors_bc.destroy()
    totals = np.zeros((topics, num_features + 2))
    totals[:, sums_table["place"].to_numpy()] = [
        column.to_numpy() for column in sums_table.columns[1:]
    ]
    return (
        totals[:, :num_features] * word_factors.T,
        totals[:, log_sum_index] / totals[:, doc_count_index],
    )


def _iter_padded_blocks(
    vectors: pa.StructArray, topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (document indices, word ids, zero-padded counts) for blocks of similar-length documents."""
    offsets = vectors.field("indices").offsets.to_numpy()
    word_ids, counts = (
        vectors.field(name).values.to_numpy() for name in ("indices", "values")
    )
    lengths = np.diff(offsets)
    length_buckets = np.ceil(np.log2(lengths))
    for bucket in np.unique(length_buckets):
        bucket_docs = np.flatnonzero(length_buckets == bucket)
        bucket_docs = bucket_docs[np.argsort(lengths[bucket_docs], kind="stable")]
        block_size = max(_BLOCK_CELLS // (int(lengths[bucket_docs[-1]]) * topics), 1)
        for doc_indices in np.split(
            bucket_docs, range(block_size, len(bucket_docs), block_size)
        ):
            positions = np.arange(lengths[doc_indices[-1]])
            valid_mask = positions < lengths[doc_indices, None]
            flat_indices = offsets[doc_indices, None] + positions * valid_mask
            yield doc_indices, word_ids[flat_indices], counts[flat_indices] * valid_mask


def _infer_topic_weights(
    weights: np.ndarray, word_factors: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Update each document's topic weights until convergence, independently of the other documents in the block."""
    final_weights, doc_indices, is_active = (
        np.empty_like(weights),
        np.arange(len(weights)),
        np.ones(len(weights), bool),
    )
    while len(doc_indices):
        topic_factors = np.exp(_digamma(weights))
        new_weights = (
            topic_factors
            * (
                _compute_count_ratios(topic_factors, word_factors, counts)[:, None]
                @ word_factors
            )[:, 0]
            + prior
        )
        final_weights[doc_indices[is_active]] = new_weights[is_active]
        is_active &= np.abs(new_weights - weights).sum(axis=1) > _TOLERANCE * len(prior)
        weights = new_weights
        # Dropping converged documents copies the block, so wait until enough have converged to justify the cost.
        if np.count_nonzero(is_active) <= 0.75 * len(is_active):
            doc_indices, weights, word_factors, counts, is_active = (
                values[is_active]
                for values in (doc_indices, weights, word_factors, counts, is_active)
            )
    return final_weights


def _compute_count_ratios(
    topic_factors: np.ndarray, word_factors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Divide each word count by the word's unnormalized likelihood under the document's topics."""
    return counts / ((word_factors @ topic_factors[:, :, None])[:, :, 0] + 1e-100)


def _compute_word_weights(model: TopicModel) -> np.ndarray:
    """Return the geometric mean probability, exp(E[log beta]), as a (features, topics) matrix."""
    return np.ascontiguousarray(
        np.exp([_dirichlet_expectation(weights) for weights in model.word_weights]).T
    )


def _newton_step(prior: np.ndarray, mean_log_proportions: np.ndarray) -> np.ndarray:
    """Return the Newton step towards the maximum likelihood prior for the given mean log topic proportions."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log theta] for theta ~ Dirichlet(alpha), with the parameters along the last axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with the asymptotic series at x + 6, minus the recurrence terms 1 / x, ..., 1 / (x + 5).

    The recurrence terms are summed in pairs from both ends.
    """
    shifted_x, pair_product = x + 5.5, x * (x + 5)
    z = 1 / (shifted_x * shifted_x)
    series = z * (511 / 67584)
    for coefficient in (-127 / 30720, 31 / 8064, -7 / 960, 1 / 24):
        series += coefficient
        series *= z
    series += np.log(shifted_x)
    series -= (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match MLlib's digamma, which is lower by this term (at most 3e-9). Without it, some topic proportions
    # differ in the sixth digit.
    series -= (1 / 60) / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    return series


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma with the asymptotic series at x + 50, plus the recurrence terms."""
    z = 1 / (x + 50)
    return (
        z
        + z**2 / 2
        + z**3 / 6
        - z**5 / 30
        + z**7 / 42
        + sum(1 / (x + shift) ** 2 for shift in range(50))
    )
