"""Vectorized tokenization of text batches into words and word n-grams, without a Python object per token."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    run_start_mask,
    from_binary_array,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
# All non-ASCII bytes are treated as letters.
LETTERS = bytes(byte for byte in range(256) if byte >= 128 or chr(byte).isalpha())


def get_bytes_except(excluded: bytes) -> bytes:
    return bytes(range(256)).translate(None, excluded)


def classify_bytes(data: bytes, *alphabets: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of the alphabet that contains it, or 0 if none does."""
    table = np.zeros(256, np.uint8)
    for class_id, alphabet in enumerate(alphabets, 1):
        table[list(alphabet)] = class_id
    return np.frombuffer(data.translate(table.tobytes()), np.uint8)


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    def coded_hashes(self) -> pa.DictionaryArray:
        encoded = pc.dictionary_encode(self.values)
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return pa.DictionaryArray.from_arrays(encoded.indices, hashes)

    def hashes(self) -> np.ndarray:
        return self.coded_hashes().dictionary_decode().to_numpy()


def split_words(texts: pa.Array, *alphabets: bytes, lower_ascii: bool = False) -> Words:
    """Tokenize texts into maximal runs of bytes from a single alphabet. All other bytes are delimiters."""
    data, text_offsets = from_binary_array(texts)
    byte_classes = np.append(classify_bytes(data, *alphabets), np.uint8(0))
    is_run_start = run_start_mask(byte_classes)
    is_run_start[text_offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    is_word = byte_classes[run_offsets[:-1]] > 0
    word_bytes = (data.lower() if lower_ascii else data).translate(
        None, get_bytes_except(b"".join(alphabets))
    )
    values = to_binary_array(
        word_bytes, lengths_to_offsets(np.diff(run_offsets)[is_word])
    )
    return Words(values, np.searchsorted(run_offsets[:-1][is_word], text_offsets))


class Ngrams(NamedTuple):
    """N-grams for a batch of texts: their hashes, the index of each one's first word, and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def build_ngrams(word_hashes: np.ndarray, word_offsets: np.ndarray, n: int) -> Ngrams:
    """Hash every sequence of ``n`` consecutive words, without crossing text boundaries."""
    counts = np.maximum(np.diff(word_offsets) - n + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    hashes = word_hashes
    for shift in range(1, n):
        hashes = combine_hashes(hashes[:-1], word_hashes[shift:])
    return Ngrams(hashes[starts], starts, lengths_to_offsets(counts))


class WordCache:
    """Caches an expensive per-word function across batches. Above ``max_bytes``, evicts entries that were not reused."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)
        self._asked_again = np.zeros(0, bool)

    def look_up(self, words: pa.LargeBinaryArray) -> tuple[pa.Array, pa.Array]:
        """Return the values of the distinct words and each input word's index into those values."""
        encoded = pc.dictionary_encode(words)
        batch_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._asked_again = np.append(
            self._asked_again | (batch_indices >= 0), np.zeros(len(misses), bool)
        )
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = self._words.filter(
                self._asked_again
            ), self._values.filter(self._asked_again)
            self._asked_again = np.zeros(len(self._words), bool)
        return values, encoded.indices
