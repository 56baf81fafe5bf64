"""Synthetic corpus builders and reference implementations of logic shared by several operators."""

import itertools
import os
import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from chatstrata.llm.queries import END_ID, TOKENIZER_FILE

DOCUMENTS = "doc_id long, text string, lang string, source string"
PAGES = "page_id long, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\xa0break here\x1c nor\x85here\x00",
    "İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301 世界 🎉",
    "<|endoftext|> it's 12,5 a<|startoftext|>b",
    "x" * 30_000,
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "id size count range block slot weight selected position spans removed chunk_row fingerprint kept n_words found "
    "stratum grades fit score main n_chars digest set shard group start length content payload _given_0 a.b"
).split()


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(itertools.zip_longest(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit("mine"), F.lit(name)).alias(name)
            for name in CLASHING_NAMES
        ),
    )


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _load_tokenizer(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(_load_tokenizer(name))


def encode_token_ids(
    text: str | None, name: str = TOKENIZER_FILE, end_id: int = END_ID
) -> bytes:
    """Tokenize the full text in one call and return the token IDs plus `end_id` as little-endian uint32 bytes."""
    return np.array(
        [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()
