"""Predict which incoming messages the owner replies to promptly."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.basics import is_flag_set
from chatstrata.functions.content import is_outgoing
from chatstrata.functions.dates import HOUR_NS, has_valid_date
from chatstrata.functions.text import recover_text
from chatstrata.operators.links import get_chat_messages
from chatstrata.scaling.ordering import (
    SLICE,
    running_count,
    materialize_if_sliced,
    next_row,
    previous_row,
    slice_large_groups,
    with_window_columns,
)
from chatstrata.schemas import ARCHIVE_KEY, CHAT_KEY, MESSAGE_KEY, MESSAGE_ORDER
from chatstrata.sinks.scratch import materialize

PROMPT_REPLY_NS = HOUR_NS


def predict_replies(archives: Archives, cutoff_date: int) -> DataFrame:
    """Train on incoming messages before ``cutoff_date`` (a raw date) and score those on or after it.

    ``replied`` is true if the next message in the chat is from the owner and is sent within an hour.
    ``reply_score`` estimates that probability using only the message itself and earlier messages in the chat.
    """
    features = _build_features()
    examples_df = materialize(
        _with_context(archives)
        .filter(~F.col("outgoing"))
        .select(
            *CHAT_KEY,
            "message_id",
            "date",
            _is_prompt_reply(F.struct("date", "outgoing"), F.col("after")).alias(
                "replied"
            ),
            *(
                F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
                for name, expr in features.items()
            ),
        )
    )
    training_df = examples_df.filter(F.col("date") < cutoff_date)
    return examples_df.filter(F.col("date") >= cutoff_date).select(
        *CHAT_KEY,
        "message_id",
        "replied",
        _fit_logistic_regression(training_df, list(features)).alias("reply_score"),
    )


def _is_prompt_reply(message: Column, next_message: Column) -> Column:
    is_prompt = next_message["date"] - message["date"] <= PROMPT_REPLY_NS
    return F.coalesce(
        ~message["outgoing"] & next_message["outgoing"] & is_prompt, F.lit(False)
    )


def _with_context(archives: Archives) -> DataFrame:
    """Return each chat's dated messages with the previous message, the next message and running counts."""
    messages_df = slice_large_groups(
        archives.messages.filter(has_valid_date()), ARCHIVE_KEY, MESSAGE_ORDER
    )
    messages_df = messages_df.withColumn("text", recover_text()).select(
        *MESSAGE_KEY,
        SLICE,
        "date",
        is_outgoing().alias("outgoing"),
        F.col("text").contains("?").alias("asks"),
        F.col("text").contains("://").alias("links"),
        F.col("service").isin("SMS", "sms").alias("by_sms"),
        is_flag_set("associated_message_type").alias("reacts"),
    )
    context_columns = (*MESSAGE_ORDER, "outgoing")
    context_df = with_window_columns(
        get_chat_messages(archives, messages_df),
        CHAT_KEY,
        MESSAGE_ORDER,
        before=previous_row(*context_columns),
        after=next_row(*context_columns),
    )
    return with_window_columns(
        materialize_if_sliced(context_df),
        CHAT_KEY,
        MESSAGE_ORDER,
        received=running_count(~F.col("outgoing")),
        sent=running_count(F.col("outgoing")),
        answered=running_count(
            _is_prompt_reply(F.col("before"), F.struct("date", "outgoing"))
        ),
    )


def _build_features() -> dict[str, Column]:
    """Return low-cardinality feature expressions, keyed by column name."""

    def quantize_log_odds(positives: Column, negatives: Column) -> Column:
        return (
            F.round(
                F.greatest(
                    F.least(F.log((positives + 1) / (negatives + 2)), F.lit(4)),
                    F.lit(-4),
                )
                * 4
            )
            / 4
        )

    previously_received = F.col("received") - 1
    return {
        "asks": F.col("asks"),
        "links": F.col("links"),
        "by_sms": F.col("by_sms"),
        "reacts": F.col("reacts"),
        "follows_owner": F.col("before.outgoing"),
        "continues": F.col("date") - F.col("before.date") <= PROMPT_REPLY_NS,
        "answer_habit": quantize_log_odds(
            F.col("answered"), previously_received - F.col("answered")
        ),
        "writing_habit": quantize_log_odds(F.col("sent"), previously_received),
    }


def _fit_logistic_regression(
    training_df: DataFrame, feature_columns: list[str]
) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the feature columns.

    Identical examples are first aggregated into weighted rows. That leaves at most 2^7 * 33^2 rows regardless of
    input size, so the optimizer never rescans the messages and sums in a deterministic order.
    """
    weighted_df = (
        training_df.groupBy("replied", *feature_columns)
        .count()
        .repartition(1)
        .sortWithinPartitions("replied", *feature_columns)
    )
    weighted_df = materialize(
        weighted_df.withColumn("label", F.col("replied").cast("double"))
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(0.5)
    vectors_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        vectors_df
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_columns, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
