"""Queries that run each operator, with its production settings, over a full table in a data directory.

Queries that write files take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Those that tokenize take a ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatstrata.llm.extraction import extract_main_text, fit_block_classifier
from chatstrata.llm.hamming import find_nearest_codes, sign_code
from chatstrata.llm.jaccard import jaccard_components
from chatstrata.llm.language import identify_language, train_language_models
from chatstrata.llm.line_chunks import remove_repeated_chunks
from chatstrata.llm.mixing import mix_sources
from chatstrata.llm.packing import pack_documents
from chatstrata.llm.quality import choose_cutoffs, with_quality_metrics, with_verdicts
from chatstrata.llm.token_files import read_token_files, write_token_files
from chatstrata.llm.tokens import Encoder
from chatstrata.llm.warc import read_warc, write_warc
from chatstrata.sinks.scratch import materialize, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# DuckDB reference implementation of ``near_duplicate_groups``. Not designed to scale.
NEAR_DUPLICATE_GROUPS_SQL = (
    resources.files(__package__).joinpath("near_duplicate_groups.sql").read_text()
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from a data directory.

    Rows are large, so this also sets a small Arrow batch size on the session, unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the tokenizer used to encode the corpus."""
    return Encoder.from_file(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the most uniform source mix that uses 75% of the corpus."""
    scheduled = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return scheduled.select(
        "doc_id",
        "source",
        "weight",
        "size",
        "position",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the certified cutoffs."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = materialize(with_quality_metrics(documents).drop("text"))
    verdicts = with_verdicts(
        metrics_df,
        choose_cutoffs(metrics_df, read_corpus_table(spark, data_dir, "labels")),
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return verdicts.select("doc_id", *base_columns, "kept", "failed_rules")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, and list the records read back from them."""
    path = output_dir or scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_language(
        documents, train_language_models(documents.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_content_blocks"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as seekable token files, then read them back and return a summary of each document."""
    path = output_dir or scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        load_corpus_encoder(spark, tokenizer_dir),
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by sign-bit Hamming distance, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(
        codes, codes.filter(F.col("id") % 100 == 0)
    ).withColumnRenamed("id", "vec_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and return each document with its removed spans."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a group, linking texts whose three-word shingles have Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and return the position of each piece."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        load_corpus_encoder(spark, tokenizer_dir),
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
