import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from freshjoin.llm.fm_index import FMIndex, WaveletTree
from tests.llm.corpora import (
    words_of,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aabcdef", min_size=1, max_size=25), min_size=1), st.integers(1, 4)
)
def test_matching_statistics_match_brute_force(texts, threshold):
    codes = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = sizes_to_offsets(list(map(len, texts)))
    doc_ids = offsets_to_segment_ids(offsets)
    stops = np.arange(1, len(codes) + 1)
    index = FMIndex(codes, offsets)
    actual = index.matching_statistics(
        codes, offsets[doc_ids], stops, doc_ids, threshold
    )

    def get_suffix_match_length(pattern, preceding_text):
        sizes = range(threshold, len(pattern) + 1)
        return max(
            (size for size in sizes if pattern[-size:] in preceding_text), default=0
        )

    assert actual.tolist() == [
        get_suffix_match_length(text[:stop], "|".join(texts[:doc_id]))
        for doc_id, text in enumerate(texts)
        for stop in range(1, len(text) + 1)
    ]


def test_wavelet_tree_compresses_skewed_symbols():
    skewed = np.minimum(np.random.default_rng(0).geometric(0.5, 200_000), 255)
    sequence = np.append(np.arange(256), skewed)
    # Allow 1 bit above the 2-bit entropy (fixed-width codes use 8), plus 50% for the rank index.
    assert 8 * WaveletTree(sequence).nbytes / len(sequence) < (2 + 1) * 1.5


def deduplicate_brute_force(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]
