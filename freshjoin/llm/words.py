"""Vectorized word splitting that avoids allocating a Python object per word."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from freshjoin.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    build_list_array,
    unpack_list_array,
    find_true_runs,
    unpack_string_array,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"


def build_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte table that maps `separators` to spaces and optionally lowercases A to Z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table.lower() if lower_case else table)


CASE_SENSITIVE = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASED = build_translation_table(WHITE_SPACE, lower_case=True)
ALPHANUMERIC = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
"""Treats runs of digits, letters and non-ASCII characters as words."""


class Words(NamedTuple):
    """The words of a batch of texts, flattened into one dictionary-encoded sequence."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    """The index into `distinct` of each word in the sequence."""
    bounds: np.ndarray
    """Offsets into `codes`: the words of text `i` are `codes[bounds[i]:bounds[i + 1]]`."""


class WordSpans(NamedTuple):
    """The byte ranges of the words in a batch of concatenated texts."""

    content: np.ndarray
    """The concatenated bytes, after applying the translation table."""
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def words(self) -> Words:
        word_bytes = self.content[self.content != SPACE]
        return _dictionary_encode_words(
            build_binary_array(word_bytes, sizes_to_offsets(self.stops - self.starts)),
            self.bounds,
        )


def find_word_spans(texts: pa.Array, translation_table: bytes) -> WordSpans:
    data, text_offsets = unpack_string_array(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    starts, stops = find_true_runs(translated != SPACE, text_offsets)
    return WordSpans(translated, starts, stops, np.searchsorted(starts, text_offsets))


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    return find_word_spans(texts, translation_table).words()


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts before each byte selected by `find_boundaries`, without dropping any bytes."""
    data, text_offsets = unpack_string_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        build_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
    )


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(words))


def count_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return the distinct words of each text and their counts within that text."""
    text_keys = np.arange(len(words.bounds), dtype=np.int64) << 32
    pairs = np.repeat(text_keys[:-1], np.diff(words.bounds)) | words.codes
    pairs, counts = np.unique(pairs, return_counts=True)
    return (
        Words(words.distinct, pairs & 0xFFFFFFFF, np.searchsorted(pairs, text_keys)),
        counts,
    )


def _dictionary_encode_words(words: pa.BinaryArray, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class TokenCache:
    """Caches token ids by word to avoid re-tokenizing repeated words.

    Above `max_bytes`, the newest half is evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        ids, word_offsets = unpack_list_array(
            self._look_up(words.distinct).take(words.codes)
        )
        return build_list_array(ids, word_offsets[words.bounds])

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        token_ids = self._ids.take(cache_indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return token_ids
