"""Tests that each corpus pipeline stage affects only the documents it targets."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatstrata.sinks.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    encode_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

LABELS = "doc_id long, quality int"


def test_stages_remove_injected_defects_and_retain_clean_documents(spark, tmp_path):
    rng = random.Random(1)

    def make_article(num_lines=6):
        return "\n".join(generate_text(rng, 20) for _ in range(num_lines))

    clean = {n: make_article() for n in range(400)} | {
        400: make_article(40),
        401: generate_text(rng, 200),
        None: make_article(),
    }
    low_quality = {
        1000 + n: make_article().replace(" ", "### ") for n in range(60)
    } | dict(enumerate(EDGE_CASE_TEXTS, 1100))
    duplicates = {2000 + n: clean[n] for n in range(10)}
    overlapping = {3000: f"{make_article()}\n{clean[400]}"}
    near_duplicates = {
        4000: clean[401] + " and more",
        4001: clean[5].replace("\n", " "),
    }
    texts = clean | low_quality | duplicates | overlapping | near_duplicates
    rows = [
        (n, text, None, rng.choice(["hot", "hot", "hot", "a", None]))
        for n, text in texts.items()
    ]
    frame(
        spark, [(n, int(n in clean)) for n in clean | low_quality], LABELS
    ).write.parquet(str(tmp_path / "labels.parquet"))
    input_df = with_clashing_columns(frame(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))

    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    filtered, trimmed, deduped, mixed = (
        dict(collect_tuples(output.select("doc_id", "text")))
        for output in outputs[1:-1]
    )
    assert filtered == clean | duplicates | overlapping | near_duplicates
    assert (
        trimmed == clean | near_duplicates | {3000: trimmed[3000]}
        and len(trimmed[3000]) < len(overlapping[3000]) / 3
    )
    assert outputs[2].filter(F.col("n_chars") != F.length("text")).count() == 0
    assert deduped == clean | {3000: trimmed[3000]}
    assert mixed.items() < deduped.items() and len(mixed) == pytest.approx(
        0.75 * len(deduped), rel=0.12
    )
    assert {source for n, _, _, source in rows if n in deduped and n not in mixed} == {
        "hot"
    }
    assert_same_rows(
        outputs[-1].select("doc_id", "token_ids"),
        [(n, encode_token_ids(text)) for n, text in mixed.items()],
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_rows(spark, data_dir, name):
    rows = [(n or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(frame(spark, rows)), data_dir
    )

    docs_df = result_df.filter("start = 0") if name == "packing" else result_df
    expected = {
        "quality_rules": [],
        "jaccard_join": rows[: len(EDGE_CASE_TEXTS) + 1],
    }.get(name, rows)
    assert_same_rows(docs_df.select("doc_id"), [(n,) for n, _ in expected])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, [], LABELS).write.parquet(str(tmp_path / "labels.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_most_of_the_sample_corpus_is_packed(
    spark, data_dir, sample_documents, tmp_path
):
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])

    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(sequences_df.select(F.explode("doc_ids")))
    }
    assert (
        len({sample_documents[doc_id]["text"] for doc_id in packed_ids})
        == len(packed_ids)
        > len(sample_documents) / 2
    )
