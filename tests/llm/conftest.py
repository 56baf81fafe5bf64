"""Sample corpus and tokenizer fixtures."""

import pyarrow.parquet as pq
import pytest

from chatstrata.llm.queries import load_corpus_encoder


@pytest.fixture(scope="session")
def sample_documents(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def encoder(spark):
    return load_corpus_encoder(spark)
