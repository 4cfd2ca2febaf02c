"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from freshjoin.llm.arrays import sizes_to_offsets, unpack_string_array

_DEAD, _ROOT = 0, 1


class PieceTrie:
    """A trie of reversed pieces, used to find the pieces that end at a given position.

    Every single byte is added as a fallback piece, so each word has at least one segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {bytes([byte]) for byte in range(256)}.union(pieces) - {b""}
        )
        suffixes = sorted(
            {piece[start:] for piece in self.pieces for start in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate([b"", *suffixes], _ROOT)}
        n_states = len(states) + 1
        self.next_state = np.zeros((n_states, 256), np.min_scalar_type(n_states))
        for suffix in suffixes:
            self.next_state[states[suffix[1:]], suffix[0]] = states[suffix]
        self.piece_at = np.full(n_states, -1, np.int32)
        self.piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class Lattice:
    """A DAG in which each path from the start to a word's last node is a segmentation of that word.

    Node 0 is the shared start node, and one node follows each byte. Each arc is a piece. Nodes are
    numbered in depth order, so each step is vectorized across all words.
    """

    def __init__(self, trie: PieceTrie, words: pa.BinaryArray):
        content, bounds = unpack_string_array(words)
        depths = np.arange(len(content)) - np.repeat(bounds[:-1], np.diff(bounds))
        positions = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        node_after = np.empty(len(content), np.int64)
        node_after[positions] = targets = np.arange(1, len(content) + 1)

        arcs = [np.empty((3, 0), np.int64)]
        states = np.full(len(content), _ROOT)
        while len(positions):
            states = trie.next_state[states, content[positions]]
            pieces = trie.piece_at[states]
            has_previous = depths[positions] > 0
            matched = np.flatnonzero(pieces >= 0)
            sources = node_after[positions[matched] - 1] * has_previous[matched]
            arcs.append([sources, targets[matched], pieces[matched]])
            active = np.flatnonzero((states != _DEAD) & has_previous)
            states = states[active]
            targets = targets[active]
            positions = positions[active] - 1

        sources, targets, pieces = map(np.concatenate, zip(*arcs))
        order = np.argsort(targets, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._arcs_into = sizes_to_offsets(
            np.bincount(targets, minlength=len(content) + 1)
        )
        self._step_bounds = sizes_to_offsets(np.bincount(depths)) + 1
        self._last_nodes = node_after[bounds[1:] - 1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each row of piece log-probabilities."""
        return self._forward(log_probabilities)[:, self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        log_alpha = self._forward(log_probabilities[None])[0]
        arc_weights = np.exp(
            log_alpha[self._sources]
            + log_probabilities[self._pieces]
            - log_alpha[self._targets]
        )
        visits = np.zeros(len(log_alpha))
        visits[self._last_nodes] = word_counts
        for _, arcs in reversed(list(self._steps())):
            visits[self._sources[arcs]] += (
                visits[self._targets[arcs]] * arc_weights[arcs]
            )
        return np.bincount(
            self._pieces, visits[self._targets] * arc_weights, len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the log of each node's total path probability."""
        log_alpha = np.zeros((len(log_probabilities), self._step_bounds[-1]))
        for nodes, arcs in self._steps():
            scores = log_alpha.take(self._sources[arcs], 1)
            scores += log_probabilities.take(self._pieces[arcs], 1)
            log_alpha[:, nodes] = np.logaddexp.reduceat(
                scores, self._arcs_into[nodes] - arcs.start, 1
            )
        return log_alpha

    def _steps(self) -> Iterator[tuple[slice, slice]]:
        """Iterate over the slices of nodes and their incoming arcs at each depth."""
        nodes = self._step_bounds.tolist()
        arcs = self._arcs_into[self._step_bounds].tolist()
        return ((slice(*n), slice(*a)) for n, a in zip(pairwise(nodes), pairwise(arcs)))
