"""Shingle (word n-gram) sets, stored as sorted 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from chatstrata.llm.texts import Words, hash_rows, counts_to_offsets, sum_segments


@dataclass(frozen=True)
class ShingleSets:
    """One shingle set per text, as a flat array with offsets. Shingles are globally ordered by unsigned hash."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> "ShingleSets":
        """Build the set of distinct word n-grams for each text, after ASCII lowercasing.

        A text with fewer than ``ngram_size`` words has one shingle, and a text with no words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        padded_hashes = np.insert(
            words.hashes()[words.ids], np.repeat(words.offsets[1:], ngram_size), 0
        )
        ngrams = hash_rows(sliding_window_view(padded_hashes, ngram_size))

        starts = words.offsets[:-1] + np.arange(len(texts)) * ngram_size
        counts = np.maximum(words.counts - ngram_size + 1, np.minimum(words.counts, 1))
        hashes = np.concatenate(
            [
                np.sort(ngrams[start : start + n])
                for start, n in zip(starts, counts, strict=True)
            ]
        )
        offsets = counts_to_offsets(counts)
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_distinct], counts_to_offsets(sum_segments(is_distinct, offsets))
        )

    def sizes(self) -> pa.Array:
        """Return the number of shingles in each set."""
        return pa.array(np.diff(self.offsets))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.hashes[start:end])
                for start, end in pairwise(self.offsets)
            ]
        )

    def heads(self, fraction: float) -> pa.Array:
        """Return each set's prefix: the shingles in the lowest ``fraction`` of the hash space."""
        in_prefix = self.hashes >> 32 < fraction * 2**32
        offsets = counts_to_offsets(sum_segments(in_prefix, self.offsets))
        return pa.ListArray.from_arrays(offsets, self.hashes[in_prefix].view(np.int64))

    def segments(self, num_fragments: int) -> pa.Array:
        """Split each set into one list per fragment, where fragments are equal-width ranges of the hash space."""
        sizes = np.diff(self.offsets)
        fragment_ids = ((self.hashes >> 32) * num_fragments >> 32).view(np.int64)
        segment_ids = (
            np.repeat(np.arange(len(sizes)) * num_fragments, sizes) + fragment_ids
        )
        offsets = counts_to_offsets(
            np.bincount(segment_ids, minlength=len(sizes) * num_fragments)
        )
        segments = pa.ListArray.from_arrays(offsets, self.hashes.view(np.int64))
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * num_fragments, segments
        )
