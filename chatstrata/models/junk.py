"""Score incoming messages with a junk classifier trained on human labels."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.content import is_outgoing, service_name
from chatstrata.functions.text import recover_text, extract_words
from chatstrata.schemas import MESSAGE_KEY
from chatstrata.sinks.scratch import materialize

# Hold out every fifth message from training, so that the scores can be evaluated on unseen labels.
HOLD_OUT_EVERY = 5

_HASHED_FEATURES = 1 << 16
_SMOOTHING = 0.1

# Cap the number of training tasks, because each one sends a full count vector to be merged.
_MAX_TRAINING_TASKS = 1000


def get_unanimous_labels(verdicts_df: DataFrame) -> DataFrame:
    """Return one ``label`` per message, which is null unless all of its verdicts agree."""
    min_label = F.min("is_junk")
    max_label = F.max("is_junk")
    return verdicts_df.groupBy(MESSAGE_KEY).agg(
        F.when(min_label == max_label, min_label).alias("label")
    )


def junk_scores(messages_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return a ``junk_score`` from 0 to 1 for every readable incoming message, with its ``label`` if it has one.

    The model is naive Bayes over hashed word and service features. It is trained in a single pass using integer
    counts, so it has a fixed size and does not depend on how the input is partitioned.
    """
    incoming_df = messages_df.filter(~is_outgoing()).select(
        *MESSAGE_KEY, service_name().alias("service"), recover_text().alias("text")
    )
    is_held_out = F.col("label").isNotNull() & (
        F.col("message_id") % HOLD_OUT_EVERY == 0
    )
    labelled_df = incoming_df.join(
        get_unanimous_labels(verdicts_df), MESSAGE_KEY, "left"
    ).withColumn("held_out", is_held_out)
    tokens = F.array_append(
        extract_words(F.regexp_replace("text", "[0-9]+", "0")),
        F.concat(F.lit("service:"), "service"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        materialize(labelled_df).dropna(subset="text").withColumn("tokens", tokens)
    )
    train_df = features_df.filter(F.col("label").isNotNull() & ~F.col("held_out"))

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return features_df.select(
            *MESSAGE_KEY, "label", "held_out", F.lit(0.5).alias("junk_score")
        )

    train_df = train_df.withColumn("label", F.col("label").cast("double")).coalesce(
        _MAX_TRAINING_TASKS
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)
    log_likelihood = vector_to_array(F.col("rawPrediction"))
    # Scale log-odds by length: words are not independent, so raw scores would saturate at 0 or 1 for long texts.
    log_odds = (log_likelihood[1] - log_likelihood[0]) / F.sqrt(F.size("tokens"))
    score = 1 / (1 + F.exp(-log_odds))
    return model.transform(features_df).select(
        *MESSAGE_KEY, "label", "held_out", score.alias("junk_score")
    )
