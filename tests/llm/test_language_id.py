import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from freshjoin.llm.lattice import Lattice, PieceTrie

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages that share an alphabet and differ only in letter frequencies.
LETTERS = {"aa": "aaaattnneié", "ee": "eeeennttaié", "ii": "iiiééttnnae"}


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            yield from (
                [word[:size], *rest]
                for rest in enumerate_segmentations(word[size:], pieces)
            )


def test_forward_backward_matches_brute_force():
    trie = PieceTrie([b"ab", b"aba", b"ba", b"bab", b"aa", b"cab"])
    log_probabilities = np.log(np.random.default_rng(0).random((2, len(trie.pieces))))
    words = [b"abababa", b"c", b"aacabab", b"\xff\x00b"]
    word_counts = np.array([2, 1, 5, 1])
    lattice = Lattice(trie, pa.array(words))

    for row, log_likelihoods in zip(
        log_probabilities, lattice.log_likelihoods(log_probabilities)
    ):
        piece_probs, expected = dict(zip(trie.pieces, np.exp(row))), Counter()
        for word, count, log_likelihood in zip(words, word_counts, log_likelihoods):
            segmentations = enumerate_segmentations(word, piece_probs)
            paths = [
                (math.prod(map(piece_probs.get, path)), path) for path in segmentations
            ]
            total = sum(weight for weight, _ in paths)
            assert log_likelihood == pytest.approx(math.log(total))
            for weight, path in paths:
                for piece in path:
                    expected[piece] += count * weight / total
        piece_counts = lattice.expected_counts(row, word_counts)
        assert piece_counts == pytest.approx([expected[piece] for piece in trie.pieces])


def test_long_word_does_not_underflow():
    lattice = Lattice(PieceTrie([]), pa.array([b"a" * 70_000]))
    assert lattice.log_likelihoods(np.full((1, 256), -9.0)).item() == pytest.approx(
        -630_000
    )
