"""A word-level FM-index with vectorized backward search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000. The index stores
neither the text nor the suffix array, only the Burrows-Wheeler transform and the text ID of each
suffix. The transform is held in a wavelet tree whose bits per word are close to the word entropy.
"""

import numpy as np

from freshjoin.llm.arrays import sizes_to_offsets, offsets_to_segment_ids


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.nbytes = self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask
        )


class WaveletTree:
    """A frequency-balanced wavelet tree over a sequence of integer symbols.

    Every symbol from 0 to the maximum must occur, and the maximum must be at least 1.

    Each node covers a range of symbols and stores one bit per occurrence that selects the left or
    right child. Ranges are split in half by occurrence count, so frequent symbols use fewer bits.
    """

    def __init__(self, sequence: np.ndarray):
        offsets = sizes_to_offsets(np.bincount(sequence))
        centres = (offsets[:-1] + offsets[1:]) / 2
        lows = np.array([0])
        highs = np.array([len(offsets) - 1])
        bits, splits, sizes, children = [], [], [], []
        n_nodes = 1
        while len(lows):
            medians = np.searchsorted(centres, (offsets[lows] + offsets[highs]) / 2)
            splits.append(np.clip(medians, lows + 1, highs - 1))
            sizes.append(offsets[highs] - offsets[lows])
            bits.append(sequence >= np.repeat(splits[-1], sizes[-1]))
            # The next level lists all left children, then all right. A leaf is encoded as ~symbol.
            sequence = np.concatenate(
                [sequence.compress(~bits[-1]), sequence.compress(bits[-1])]
            )
            lows = np.append(lows, splits[-1])
            highs = np.append(splits[-1], highs)
            is_inner = highs - lows > 1
            children.append(
                np.where(is_inner, n_nodes - 1 + is_inner.cumsum(), ~lows).reshape(
                    2, -1
                )
            )
            sequence = sequence[np.repeat(is_inner, offsets[highs] - offsets[lows])]
            lows, highs = lows[is_inner], highs[is_inner]
            n_nodes += len(lows)

        self._bits = BitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.hstack(children).T.ravel()
        starts = sizes_to_offsets(np.concatenate(sizes))[:-1]
        ranks = self._bits.rank(starts)
        # Per-edge shift: the child's start offset minus the edge bit's rank at the parent's start.
        child_starts = np.append(starts, offsets[::-1])[self._children]
        self._shifts = child_starts - np.column_stack([starts - ranks, ranks]).ravel()
        components = (self._bits, self._splits, self._children, self._shifts)
        self.nbytes = sum(component.nbytes for component in components)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's rank at a position.

        `positions` has one column per entry of `symbols`, and any number of rows.
        """
        results = np.empty_like(positions)
        pending = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(pending):
            is_right = symbols >= self._splits.take(nodes)
            edges = 2 * nodes + is_right
            ranks = self._bits.rank(positions)
            positions = np.where(
                is_right, ranks, positions - ranks
            ) + self._shifts.take(edges)
            nodes = self._children.take(edges)
            if len(done := np.flatnonzero(nodes < 0)):
                results[:, pending[done]] = positions[:, done]
                active = np.flatnonzero(nodes >= 0)
                pending = pending.take(active)
                nodes = nodes.take(active)
                symbols = symbols.take(active)
                positions = positions.take(active, axis=1)
        return results


class FMIndex:
    """An FM-index over multiple texts, where text `i` is `codes[bounds[i]:bounds[i + 1]]`.

    `codes` must not be empty, and every code from 0 to the maximum must occur.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        n_texts = len(bounds) - 1
        # Each text ends in a unique separator, so suffix comparisons never cross a text boundary.
        joined = np.insert(
            codes.astype(np.int64) + n_texts, bounds[1:], np.arange(n_texts)
        )
        suffix_array = _build_suffix_array(joined)
        self._transform = WaveletTree(
            np.maximum(joined[suffix_array - 1] - n_texts + 1, 0)
        )
        text_ids = offsets_to_segment_ids(bounds + np.arange(len(bounds)))
        self._text_of = text_ids[suffix_array].astype(np.min_scalar_type(n_texts))
        self.nbytes = self._transform.nbytes + self._text_of.nbytes

    def matching_statistics(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        text_limits: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each pattern `codes[start:stop]` that occurs
        in the first `text_limits` texts, or 0 if it is shorter than `min_length`."""
        lengths = np.zeros(len(stops), np.int64)
        active = np.flatnonzero(stops > starts)
        intervals = np.tile([[0], [len(self._text_of)]], len(active))
        length = 0
        while len(active):
            length += 1
            intervals = self._transform.sorted_places(
                codes[stops[active] - length] + 1, intervals
            )
            occurrences = intervals[1] - intervals[0]
            is_below_limit = (
                self._text_of.take(intervals[0], mode="clip") < text_limits[active]
            )
            matched = np.flatnonzero(
                (occurrences > 1) | (occurrences == 1) & is_below_limit
            )
            if length >= min_length:
                matched = matched[
                    self._first_text(*intervals[:, matched])
                    < text_limits[active[matched]]
                ]
                lengths[active[matched]] = length
            matched = matched[stops[active[matched]] - length > starts[active[matched]]]
            active = active[matched]
            intervals = intervals.take(matched, axis=1)
        return lengths

    def _first_text(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return the minimum text ID in each pattern's suffix array interval.

        Patterns of equal length have identical or disjoint intervals, so no row is read twice.
        """
        bounds = np.union1d(lows, highs[highs < len(self._text_of)])
        return np.minimum.reduceat(self._text_of, bounds)[np.searchsorted(bounds, lows)]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by generalized prefix doubling, packing as many ranks as fit into each key."""
    size = len(symbols)
    rank_bits = size.bit_length()
    ranks, prefix_length = symbols, 1
    while True:
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        sorted_ranks = sizes_to_offsets(np.diff(keys[order]) != 0)
        if sorted_ranks[-1] == size - 1:
            return order
        ranks = np.empty_like(ranks)
        ranks[order] = sorted_ranks
        prefix_length *= 63 // rank_bits
