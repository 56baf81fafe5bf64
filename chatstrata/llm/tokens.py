"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chatstrata.llm.texts import Words

# Token ids are returned as little-endian uint32. Shuffles and files use uint16 when all ids fit.
UINT32_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 500
_SEPARATORS = "\x01~"


@dataclass(frozen=True)
class Encoder:
    """A serializable wrapper around a broadcast tokenizer, for use in Spark tasks.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. Each Python
    worker then keeps a bounded word cache, which makes encoding several times faster without changing the output.
    """

    worker_state: Broadcast
    id_type: np.dtype
    end_id: int
    separator: str | None

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer on the driver and broadcast it, so that executors do not need the file.

        ``end_id`` is the end-of-text token id appended to every text.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_type = (
            np.dtype("<u2")
            if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
            else UINT32_ID_DTYPE
        )
        worker_state = spark.sparkContext.broadcast((tokenizer, {}))
        separator = next(
            (char for char in _SEPARATORS if len(_encode_text(tokenizer, char)) == 1),
            None,
        )
        return cls(
            worker_state,
            id_type,
            end_id,
            separator if _ignores_white_space(tokenizer) else None,
        )

    @property
    def word_by_word(self) -> bool:
        """Whether texts are encoded word by word, using the word cache."""
        return self.separator is not None

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's untruncated token ids followed by ``end_id``, packed as ``id_type`` integers."""
        tokenizer, local_state = self.worker_state.value
        end_token = self._packed([self.end_id])
        if not self.word_by_word:
            return [
                self._packed(_encode_text(tokenizer, text)) + end_token
                for text in texts.to_pylist()
            ]

        words = Words.of(texts)
        cache = local_state.setdefault("cache", _WordCache())
        encoded_vocab = cache.complete(
            words, lambda uncached_words: self._encode_words(tokenizer, uncached_words)
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            words.offsets, encoded_vocab.take(words.ids)
        )
        return [ids + end_token for ids in pc.binary_join(ids_by_text, b"").to_pylist()]

    def _encode_words(self, tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        """Encode words in separator-delimited batches, with one tokenizer call per batch.

        Falls back to one call per word if any word in the batch contains the separator token.
        """
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(
                _encode_text(tokenizer, f" {self.separator} ".join([*batch, ""])),
                self.id_type,
            )
            end_offsets, token_bytes = (
                np.flatnonzero(ids == ids[-1]) * ids.itemsize
            ).tolist(), ids.tobytes()
            if len(end_offsets) == len(batch):
                yield from [
                    token_bytes[prev + ids.itemsize : end]
                    for prev, end in pairwise([-ids.itemsize, *end_offsets])
                ]
            else:
                yield from [
                    self._packed(_encode_text(tokenizer, word)) for word in batch
                ]

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()


class _WordCache:
    """A bounded per-worker cache from word to packed token ids, indexed by sorted word hash.

    Entries are never evicted, since the first words a worker sees include the frequent ones.
    """

    def __init__(self) -> None:
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._words = pa.array([""])
        self._encoded = pa.array([b""])

    def complete(
        self, words: Words, encode_fn: Callable[[list[str]], Iterator[bytes]]
    ) -> pa.Array:
        """Return packed token ids for every vocabulary entry, calling ``encode_fn`` on cache misses.

        Entries are looked up by hash and then compared by word, to guard against hash collisions.
        """
        hashes = words.hashes()
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        vocabulary = words.vocabulary.take(sort_order).cast(pa.string())
        insert_positions = np.searchsorted(self._hashes, hashes, "right")
        row_indices = self._rows[insert_positions - 1]
        is_miss = pc.not_equal(self._words.take(row_indices), vocabulary).to_numpy(
            zero_copy_only=False
        )

        new_words = vocabulary.filter(is_miss)
        new_ids = pa.array(
            encode_fn(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        encoded = pa.concat_arrays([self._encoded, new_ids])
        row_indices[is_miss] = np.arange(len(self._encoded), len(encoded))
        if (
            sum(
                arr.nbytes
                for arr in (self._hashes, self._rows, self._words, new_words, encoded)
            )
            < _MAX_CACHE_BYTES
        ):
            self._hashes = np.insert(
                self._hashes, insert_positions[is_miss], hashes[is_miss]
            )
            self._rows = np.insert(
                self._rows, insert_positions[is_miss], row_indices[is_miss]
            )
            self._words, self._encoded = (
                pa.concat_arrays([self._words, new_words]),
                encoded,
            )
        row_indices[sort_order] = row_indices.copy()
        return encoded.take(row_indices)


def widen_to_uint32(token_bytes: bytes, id_type: np.dtype) -> bytes:
    """Convert packed token ids from ``id_type`` to little-endian uint32."""
    return np.frombuffer(token_bytes, id_type).astype(UINT32_ID_DTYPE).tobytes()


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on and discards all ASCII whitespace, across sample character classes."""
    if any(
        token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    samples = [
        "of",
        "the",
        "New",
        "York",
        "'s",
        "12",
        ".",
        "é",
        "\N{COMBINING ACUTE ACCENT}",
        "世界",
    ]
    probes = (
        f"{sep}{a}{sep}{b}{sep}{sep}"
        for sep in string.whitespace
        for a in samples
        for b in samples
    )
    return all(
        _encode_text(tokenizer, probe)
        == [token for word in probe.split() for token in _encode_text(tokenizer, word)]
        for probe in probes
    )
