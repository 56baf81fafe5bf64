"""Vectorised text transformations, applied to slices of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName

_SLICE_BYTES = 2 << 20
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about 2 MiB. Texts are never split, so a long text produces a larger slice."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def map_texts(
    text: ColumnOrName, transform_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``transform_fn`` as an Arrow UDF. It receives slices of non-null texts and returns one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(transform_fn, iter_text_slices(texts))

    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=sums.dtype
    )
    return sums


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row of an unsigned integer matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes += column
        hashes *= _HASH_FACTOR
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            ids[is_word],
            counts_to_offsets(sum_segments(is_word, word_lists.offsets.to_numpy())),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, value_by_word: pa.Array) -> np.ndarray:
        """Sum the values of the words in each text, given one value per vocabulary entry."""
        return sum_segments(
            value_by_word.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )
