"""Topic modelling for chats."""

import itertools
from string import ascii_lowercase

import numpy as np
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.text import recover_text
from chatstrata.models import lda
from chatstrata.operators.links import get_chat_messages
from chatstrata.schemas import CHAT_KEY, MESSAGE_KEY
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize, materialize_and_count

# Each training step samples this fraction of chats regardless of corpus size, so training runs for about six epochs.
_STEPS, _SHARE_PER_STEP = 24, 0.25
_EXTRA_TOPICS = 16
_LABEL_WORDS = 8

_URL_PATTERN = r"(?:https?://|www\.)\S+"
# Scripts written without spaces have no word delimiters, so they are tokenized into character bigrams.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD_PATTERN = rf"([a-z[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]*)"
_CHAR_BIGRAM_PATTERN = rf"(?=[^\x00-\x7F])(?=([{_UNSPACED_SCRIPTS}]{{2}}|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]))"
# Fragments left over from tokenizing contractions and alphanumeric codes.
_CONTRACTION_FRAGMENTS = [*ascii_lowercase, "ll", "re", "ve"]


def infer_chat_topics(
    archives: Archives, topics: int = 16, num_features: int = 1 << 15, seed: int = 0
) -> DataFrame:
    """Infer each chat's topic distribution by running latent Dirichlet allocation on its recovered text.

    Returns one row per chat and ``topic``, with the topic's ``weight`` in the chat and its top words in
    ``topic_words``. A chat's weights sum to 1. The vocabulary is not truncated: words are hashed into
    ``num_features`` buckets, which bounds the model size. A chat with no words other than stop words, numbers
    and URLs has ``has_words`` set to false and gets the model's prior distribution.
    """
    term_counts_df, row_count = materialize_and_count(
        _count_terms(archives, num_features)
    )
    chats_df = archives.chats.select(CHAT_KEY)
    if row_count:
        distributions_df, word_weights, prior = _fit_lda(
            _build_feature_vectors(term_counts_df, num_features), topics, seed
        )
        chats_df = chats_df.join(distributions_df, CHAT_KEY, "left")
        labels = _build_topic_labels(word_weights, term_counts_df)
    else:
        chats_df, labels, prior = (
            chats_df.withColumn("mix", F.lit(None).cast("array<double>")),
            [""] * topics,
            [1.0] * topics,
        )
    distribution = F.coalesce("mix", F.lit([weight / sum(prior) for weight in prior]))
    return chats_df.select(
        "*", F.posexplode(distribution).alias("topic", "weight")
    ).select(
        *CHAT_KEY,
        "topic",
        "weight",
        F.lit(labels)[F.col("topic")].alias("topic_words"),
        F.col("mix").isNotNull().alias("has_words"),
    )


def _count_terms(archives: Archives, num_features: int) -> DataFrame:
    """Count occurrences of each word per chat. ``feature`` is the index that ``HashingTF`` assigns to ``term``."""
    text = F.regexp_replace(F.lower(recover_text()), _URL_PATTERN, " ")
    tokens = F.concat(
        *(
            F.regexp_extract_all("text", F.lit(pattern), 1)
            for pattern in (_WORD_PATTERN, _CHAR_BIGRAM_PATTERN)
        )
    )
    stop_words = (
        StopWordsRemover.loadDefaultStopWords("english") + _CONTRACTION_FRAGMENTS
    )
    return (
        get_chat_messages(
            archives, archives.messages.select(*MESSAGE_KEY, text.alias("text"))
        )
        .select(*CHAT_KEY, F.explode(tokens).alias("word"))
        .filter(~F.col("word").isin(stop_words))
        .groupBy(*CHAT_KEY, "word")
        .count()
        .withColumn("term", F.hash("word"))
        .withColumn("feature", F.pmod(F.hash("term"), F.lit(num_features)))
    )


def _build_feature_vectors(term_counts_df: DataFrame, num_features: int) -> DataFrame:
    """Build a log-scaled term frequency vector for each chat.

    Log scaling stops large chats from dominating the model, and the number of features bounds each row's size.
    """
    repeated_terms = F.array_repeat(
        F.min("term"), F.log2(F.sum("count")).cast("int") + 1
    )
    feature_terms_df = term_counts_df.groupBy(*CHAT_KEY, "feature").agg(
        repeated_terms.alias("terms")
    )
    chat_terms_df = feature_terms_df.groupBy(CHAT_KEY).agg(
        F.flatten(F.collect_list("terms")).alias("terms")
    )
    vectors_df = (
        HashingTF(numFeatures=num_features, inputCol="terms", outputCol="features")
        .transform(chat_terms_df)
        .drop("terms")
    )
    return (
        materialize(vectors_df)
        .repartition(parallelism(term_counts_df.sparkSession), *CHAT_KEY)
        .sortWithinPartitions(CHAT_KEY)
    )


def _fit_lda(
    vectors_df: DataFrame, topics: int, seed: int
) -> tuple[DataFrame, np.ndarray, list[float]]:
    """Fit LDA and return each chat's topic distribution (``mix``), the topic-feature weights and the prior.

    With random initialization, two subjects often get stuck in one topic while another topic stays empty. To
    counter this, the model is trained with extra topics and the most similar ones are merged afterwards.
    """
    model = lda.fit(vectors_df, topics + _EXTRA_TOPICS, _STEPS, _SHARE_PER_STEP, seed)
    unmerged_weights, prior = model
    unmerged_weights = np.maximum(
        unmerged_weights - np.median(unmerged_weights, axis=1, keepdims=True), 0
    )
    clusters = _cluster_topics(unmerged_weights, topics)

    scored_df = lda.with_topic_distribution(vectors_df, model)
    distribution = F.array(
        *(sum(F.col("shares")[topic] for topic in cluster) for cluster in clusters)
    )
    word_weights = np.array(
        [unmerged_weights[cluster].sum(axis=0) for cluster in clusters]
    )
    return (
        scored_df.select(*CHAT_KEY, distribution.alias("mix")),
        word_weights,
        [float(prior[cluster].sum()) for cluster in clusters],
    )


def _cluster_topics(weights: np.ndarray, num_clusters: int) -> list[list[int]]:
    """Cluster topics by Ward's criterion on the Hellinger distance, merging low-weight and similar topics first."""
    clusters = [[topic] for topic in range(len(weights))]
    while len(clusters) > num_clusters:
        cluster_weights = np.array(
            [weights[cluster].sum(axis=0) for cluster in clusters]
        )
        masses = cluster_weights.sum(axis=1, keepdims=True)
        sqrt_probs = np.sqrt(cluster_weights / masses)
        merge_costs = (
            masses * masses.T / (masses + masses.T) * (1 - sqrt_probs @ sqrt_probs.T)
        )
        i, j = min(
            itertools.combinations(range(len(clusters)), 2), key=merge_costs.__getitem__
        )
        clusters[i] += clusters.pop(j)
    return clusters


def _build_topic_labels(
    word_weights: np.ndarray, term_counts_df: DataFrame
) -> list[str]:
    """Label each topic with its top features, resolving hash collisions to the word used in the most chats."""
    top_features = np.argsort(-word_weights)[:, :_LABEL_WORDS].tolist()
    doc_frequencies_df = (
        term_counts_df.filter(F.col("feature").isin(set().union(*top_features)))
        .groupBy("feature", "word")
        .count()
    )
    word_by_feature = dict(
        doc_frequencies_df.groupBy("feature")
        .agg(F.max(F.struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(
            word_by_feature[feature]
            for feature in features
            if feature in word_by_feature
        )
        for features in top_features
    ]
