"""Test model accuracy on held-out data and check for data leakage."""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.dates import day_to_raw_date
from chatstrata.models import forecast, junk, lda, replies, segments, topics
from chatstrata.plans import learning
from chatstrata.sources.tables import read_archives, read_table
from tests.support import (
    NEW_YEAR_NS,
    SECOND,
    assert_same_rows,
    assign_message_ids,
    run_sql,
    table,
    collect_tuples,
    write_tables,
)


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def make_direct_chat_archives(spark, output_dir: Path, chats) -> Archives:
    """Build an archive with one chat and one contact for each list of synthetic messages."""
    messages = assign_message_ids(
        [
            {**message, "chat_id": chat_id}
            for chat_id, chat in enumerate(chats)
            for message in chat
        ]
    )
    members = [
        {"chat_id": chat_id, "handle_id": chat_id} for chat_id in range(len(chats))
    ]
    tables = dict.fromkeys(["messages", "chat_message_join"], messages)
    tables |= dict.fromkeys(["chats", "handles", "chat_handle_join"], members)
    return read_archives(spark, write_tables(output_dir, tables))


def test_junk_scores_separate_held_out_messages(spark, data_dir):
    predictions = learning.junk_message_scores(spark, data_dir).toArrow()
    held_out = predictions.filter(predictions["held_out"]).to_pandas()

    assert_same_rows(
        predictions.drop_columns("junk_score"), run_sql(data_dir, "junk_labels")
    )
    assert predictions["junk_score"].to_pandas().between(0, 1).all()
    assert area_under_curve(held_out["junk_score"], held_out["label"]) >= 0.8


def test_junk_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward_dir
):
    messages, labels = (
        read_table(spark, awkward_dir, name) for name in ("messages", "message_labels")
    )
    flipped_labels = labels.withColumn(
        "is_junk", F.col("is_junk") != (F.col("message_id") % 5 == 0)
    )

    predictions = junk.junk_scores(messages, labels)

    assert_same_rows(
        predictions.drop("junk_score"), run_sql(awkward_dir, "junk_labels")
    )
    assert_same_rows(
        junk.junk_scores(messages.repartition(5), flipped_labels).drop("label"),
        predictions.drop("label"),
    )


def test_junk_scores_are_constant_with_single_class(spark):
    messages = table(
        spark,
        "messages",
        assign_message_ids([{"text": "win now"}, {"text": "see you"}]),
    )
    labels = table(spark, "message_labels", [{"message_id": 1, "is_junk": True}])

    assert collect_tuples(junk.junk_scores(messages, labels).select("junk_score")) == [
        (0.5,),
        (0.5,),
    ]


def test_reply_scores_predict_future_replies(spark, data_dir):
    predictions = learning.reply_likelihood(spark, data_dir).toArrow()
    pdf = predictions.to_pandas()

    assert_same_rows(
        predictions.drop_columns("reply_score"), run_sql(data_dir, "prompt_replies")
    )
    assert pdf["reply_score"].between(0, 1).all()
    assert area_under_curve(pdf["reply_score"], pdf["replied"]) >= 0.68


def test_reply_scores_do_not_leak_future_data(spark, scaled_out, awkward_dir):
    predictions = learning.reply_likelihood(scaled_out, awkward_dir).toArrow()
    archives = read_archives(spark, awkward_dir)
    truncated_messages = archives.messages.where(
        F.col("date") < day_to_raw_date(date(2024, 8, 15))
    )
    truncated_archives = Archives(
        **archives.tables()
        | {"messages": truncated_messages.withColumn("date_read", F.lit(0))}
    )

    truncated_rows = collect_tuples(
        replies.predict_replies(truncated_archives, day_to_raw_date(date(2024, 7, 1)))
    )

    assert_same_rows(
        predictions.drop_columns("reply_score"), run_sql(awkward_dir, "prompt_replies")
    )
    scores = {row[:3]: row[-1] for row in collect_tuples(predictions)}
    assert 0 < len(truncated_rows) < len(scores)
    assert [row[-1] for row in truncated_rows] == pytest.approx(
        [scores[row[:3]] for row in truncated_rows]
    )


def test_reply_scores_are_constant_with_single_class(spark, tmp_path):
    unanswered = [
        {"date": NEW_YEAR_NS + day * 86_400 * SECOND, "text": "?" * (day % 2)}
        for day in range(-3, 3)
    ]

    predictions = replies.predict_replies(
        make_direct_chat_archives(spark, tmp_path, [unanswered]), NEW_YEAR_NS
    )

    assert collect_tuples(predictions.select("reply_score")) == [(0.5,)] * 3


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    actual = learning.contact_segments(spark, data_dir).toArrow()
    pdf = actual.to_pandas()
    features = pdf[segments.FEATURES]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf["segment"]).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf["segment"]]

    assert_same_rows(
        actual.drop_columns("segment"), run_sql(data_dir, "contact_features")
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_segments_with_fewer_distinct_points_than_clusters(spark, tmp_path, kinds):
    chats = [[{"text": "hi"}] * (1 + i % kinds) for i in range(6)]

    actual = segments.cluster_contacts(
        make_direct_chat_archives(spark, tmp_path, chats)
    )

    assignments = set(collect_tuples(actual.select("log_messages", "segment")))
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_forecast_error_is_within_tolerance_of_baseline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    predictions = learning.daily_volume_forecast(spark, folder).toArrow()
    pdf = predictions.to_pandas()
    errors = pdf[["forecast", "baseline"]].sub(pdf["actual"], axis=0).abs().sum()

    assert_same_rows(
        predictions.drop_columns("forecast"), run_sql(folder, "daily_volume_baseline")
    )
    assert (pdf["forecast"] >= 0).all()
    assert errors["forecast"] <= 1.2 * errors["baseline"] + 28


def test_forecast_does_not_leak_future_data(spark, data_dir):
    messages = read_table(spark, data_dir, "messages")
    first_day = date(2024, 6, 5)

    def run_forecast(history):
        return forecast.daily_volume_forecast(history, first_day).drop("actual")

    assert_same_rows(
        run_forecast(messages.where(F.col("date") < day_to_raw_date(first_day))),
        run_forecast(messages),
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    true_topics = [
        "oven flour recipe dough butter",
        "flight hotel ticket luggage visa",
        "guitar drums stage chord song",
    ]
    rng = random.Random(4)
    chats = [
        [
            {
                "text": "about the "
                + " and ".join(rng.sample(true_topics[i % 3].split(), 3))
            }
            for _ in range(8)
        ]
        for i in range(60)
    ]

    chat_topics = topics.infer_chat_topics(
        make_direct_chat_archives(spark, tmp_path, chats), topics=3
    ).toPandas()

    assert chat_topics.groupby("chat_id")["weight"].sum().to_numpy() == pytest.approx(
        np.ones(60)
    )
    for top_topic in chat_topics.loc[
        chat_topics.groupby("chat_id")["weight"].idxmax()
    ].itertuples():
        assert set(top_topic.topic_words.split()[:5]) == set(
            true_topics[top_topic.chat_id % 3].split()
        )


def test_every_shared_chat_has_topic_distribution_without_url_tokens(spark, data_dir):
    chat_topics = learning.conversation_topics(spark, data_dir).toPandas()

    totals = chat_topics.groupby(["archive_id", "chat_id"])["weight"].sum()
    assert totals.to_numpy() == pytest.approx(
        np.ones(read_table(spark, data_dir, "chats").count())
    )
    assert not {
        word for words in set(chat_topics["topic_words"]) for word in words.split()
    } & {"http", "https", "www"}


def test_has_words_is_false_only_for_chats_without_valid_tokens(spark, tmp_path):
    texts = {
        "ok": True,
        "x" * 50: True,
        "明天见": True,
        "好": True,
        "HTTPS://Example.org/a 12 the": False,
        None: False,
    }

    chat_topics = topics.infer_chat_topics(
        make_direct_chat_archives(
            spark, tmp_path, [[{"text": text}] for text in texts]
        ),
        topics=2,
    )

    totals = chat_topics.groupBy("chat_id", "has_words").sum("weight")
    assert_same_rows(
        totals,
        [(chat_id, has_words, 1.0) for chat_id, has_words in enumerate(texts.values())],
    )


def test_topic_inference_uses_single_vectorized_udf(spark, tmp_path, capsys):
    chats = [[{"text": "oven flour dough"}], [{"text": "flight hotel visa"}]]

    topics.infer_chat_topics(
        make_direct_chat_archives(spark, tmp_path, chats), topics=2
    ).explain()

    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


@pytest.mark.parametrize(("documents", "partitions"), [(2, 3), (400, 40)])
def test_topic_model_matches_mllib(spark, documents, partitions):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lengths = [1, 600, *(rng.randint(1, 40) for _ in range(documents - 2))]
    word_counts = [
        {word: rng.randint(1, 9) for word in rng.sample(range(length + 50), length)}
        for length in lengths
    ]
    rows = [
        (doc_id, Vectors.sparse(700, counts))
        for doc_id, counts in enumerate(word_counts)
    ]
    vectors = (
        session.createDataFrame(rows, ["id", "features"])
        .repartition(partitions, "id")
        .sortWithinPartitions("id")
    )
    expected = LDA(
        k=5, maxIter=6, subsamplingRate=0.25, learningOffset=1.0, seed=3
    ).fit(vectors)

    model = lda.fit(vectors, topics=5, steps=6, share=0.25, seed=3)

    assert model.word_weights == pytest.approx(expected.topicsMatrix().toArray().T)
    assert model.prior == pytest.approx(expected.estimatedDocConcentration().toArray())
    predictions = expected.transform(
        lda.with_topic_distribution(vectors, model)
    ).collect()
    assert len(predictions) == documents
    for row in predictions:
        assert row.shares == pytest.approx(row.topicDistribution.toArray())


def test_reply_model_trains_on_messages_just_before_cutoff(spark, tmp_path):
    after_cutoff = {"text": "lunch?", "date": NEW_YEAR_NS + 9000 * SECOND}
    answered = [
        {"text": "coffee?", "date": NEW_YEAR_NS - 2},
        {"text": "yes", "date": NEW_YEAR_NS - 1, "is_from_me": 1},
    ]
    chats = [
        answered,
        [{"text": "fine", "date": NEW_YEAR_NS - 1}],
        [after_cutoff],
        [{**after_cutoff, "text": "bye"}],
    ]

    scores = replies.predict_replies(
        make_direct_chat_archives(spark, tmp_path, chats), NEW_YEAR_NS
    )

    question_score, statement_score = collect_tuples(
        scores.orderBy("chat_id").select("reply_score")
    )
    assert question_score > statement_score
