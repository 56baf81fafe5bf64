"""Convert raw documents into packed training sequences using the ``chatstrata.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages but the last preserve their input columns, regardless of name. Texts are never truncated on
read, null is treated as a regular language or source value, and empty input produces empty output.

Run ``python corpus_pipeline.py DATA OUTPUT`` to write the sequences as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.llm.columns import stash_columns, get_stashed_name, restore_columns
from chatstrata.llm.jaccard import jaccard_components, deduplicate_by_component
from chatstrata.llm.line_chunks import remove_repeated_chunks
from chatstrata.llm.mixing import mix_sources
from chatstrata.llm.packing import assemble_sequences, pack_documents
from chatstrata.llm.quality import (
    MIN_WORDS,
    choose_cutoffs,
    with_quality_metrics,
    with_verdicts,
)
from chatstrata.llm.queries import load_corpus_encoder, read_corpus_table
from chatstrata.scaling.joins import apply_bloom_filter
from chatstrata.session import build_session
from chatstrata.sinks.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the cutoffs derived from ``labels``.

    Null and empty texts fail the base rules. A value equal to a cutoff passes. Rows with null or duplicate IDs are
    evaluated independently on their text.
    """
    inputs = _select_operator_inputs(docs, "doc_id", "text", "lang")
    labels = read_corpus_table(spark, sf_dir, "labels")
    cutoffs = choose_cutoffs(
        with_quality_metrics(apply_bloom_filter(inputs, labels, ["doc_id"])), labels
    )
    return restore_columns(
        with_verdicts(with_quality_metrics(inputs), cutoffs).filter("kept"), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and update ``n_chars``.

    Documents that become too short for the quality rules, such as exact copies, are dropped. Null and empty texts
    pass through unchanged. The smallest ID (nulls first) keeps each chunk, and identical rows get identical results.
    """
    inputs = _select_operator_inputs(docs, "doc_id", "text").drop(
        get_stashed_name(docs, "text")
    )
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    deduplicated_docs = remove_repeated_chunks(inputs).filter(
        (F.col("n_removed_lines") == 0) | has_min_words
    )
    return restore_columns(
        deduplicated_docs,
        docs,
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words and rows with a null ID are not clustered. Duplicate rows with a non-null ID are kept once.
    """
    return deduplicate_by_component(
        docs, jaccard_components(docs, width=5, threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 75% of the corpus with sources balanced as evenly as possible, and return it in schedule order.

    Only sources that exceed their quota are randomly downsampled. Null and empty texts, null IDs and
    duplicate rows are scheduled like any other row.
    """
    scheduled_docs = mix_sources(
        _select_operator_inputs(docs, "doc_id", "text", "source")
    )
    return restore_columns(
        scheduled_docs.filter("selected").orderBy("slot", "position"), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each segment with its token IDs and position.

    Every row is packed regardless of its ID. A null or empty text encodes to just the end token. Ties in length are
    broken by the smaller document ID.
    """
    return pack_documents(docs, load_corpus_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each one's result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write one row per padded sequence and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _select_operator_inputs(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select an operator's input columns and stash all original columns so its output cannot overwrite them."""
    return stash_columns(docs, **{name: F.col(name) for name in column_names})


if __name__ == "__main__":
    main()
