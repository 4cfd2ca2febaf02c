"""Split a block of documents into short passages so that identical windows share an anchor.

A word window's anchor is the minimum hash of its shorter n-grams (a minimizer; see Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on the
window's contents. Adjacent windows usually share a minimizer position and are then merged into one
passage. Every window therefore belongs to exactly one passage, and no passage repeats a window.
"""

from typing import NamedTuple

import numpy as np

from freshjoin.llm.arrays import (
    intervals_to_mask,
    concat_ranges,
    find_run_starts,
    mix64,
)
from freshjoin.llm.words import Words, hash_words

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_ANCHOR_FRACTION = 0.4
"""Anchor length as a fraction of the window size. Longer anchors have fewer chance matches; shorter
ones produce fewer passages."""


class Passages(NamedTuple):
    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Passages":
        return Passages(*(column[indices] for column in self))

    def cover(self, words: int) -> np.ndarray:
        """Return a mask of the words in the block that are covered by a passage."""
        return intervals_to_mask(self.starts, self.starts + self.lengths, words)


class PassageSplitter:
    """Splits a block's words into passages. Documents must be sorted, earliest first."""

    def __init__(self, words: Words, window: int):
        self._words, self._window = words, window
        size = len(words.codes)
        hashes = hash_words(words.distinct)[words.codes]
        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * _powers(_ROLLING_HASH_BASE, size))
        )
        self._inverse_powers = _powers(pow(_ROLLING_HASH_BASE, -1, 1 << 64), size)

    def passages(self) -> Passages:
        """Return all passages, ordered by position."""
        bounds = self._words.bounds
        ngram_size = max(int(self._window * _ANCHOR_FRACTION), 1)
        windows = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self._window + 1, 0)
        )
        ngram_hashes = self._hashes(np.arange(bounds[-1] - ngram_size + 1), ngram_size)
        count = max(bounds[-1] - self._window + 1, 0)
        min_hashes = ngram_hashes[:count].copy()
        offsets = np.zeros(count, np.int32)
        for offset in range(1, self._window - ngram_size + 1):
            candidates = ngram_hashes[offset : offset + count]
            np.putmask(offsets, candidates < min_hashes, offset)
            np.minimum(min_hashes, candidates, out=min_hashes)
        run_starts = find_run_starts(windows + offsets[windows])
        lengths = np.diff(run_starts, append=len(windows)) + self._window - 1
        # Minimum hashes are skewed towards zero, so rehash them for a uniform distribution.
        return Passages(
            mix64(min_hashes[windows[run_starts]]), windows[run_starts], lengths
        )

    def single_windows(self, passages: Passages) -> Passages:
        """Explode `passages` into windows ordered by position, each anchored by its full hash."""
        starts = np.sort(
            concat_ranges(passages.starts, passages.lengths - self._window + 1)
        )
        lengths = np.full(len(starts), self._window)
        return Passages(self._hashes(starts, lengths), starts, lengths)

    def fold(self, passages: Passages) -> tuple[Passages, Passages]:
        """Split position-ordered passages into first occurrences in the block and duplicates."""
        codes = self._words.codes
        starts = passages.starts
        lengths = passages.lengths
        hashes = self._hashes(starts, lengths)
        _, first_indices, groups = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        originals = first_indices[groups]
        duplicates = np.flatnonzero(
            (starts != starts[originals]) & (lengths == lengths[originals])
        )
        for step in range(lengths.max(initial=0)):
            offsets = np.minimum(step, lengths[duplicates] - 1)
            expected = codes[starts[originals[duplicates]] + offsets]
            duplicates = duplicates[codes[starts[duplicates] + offsets] == expected]
        return passages.take(
            np.delete(np.arange(len(starts)), duplicates)
        ), passages.take(duplicates)

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
