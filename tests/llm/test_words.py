import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin.llm import arrays, words

TEXTS = st.lists(
    st.text(st.sampled_from("aZé東 \n\t\x1c .,_0"), max_size=12), max_size=6
)


def as_lists(tokenized):
    decoded_words = tokenized.distinct.take(tokenized.codes).cast(pa.string())
    return arrays.build_list_array(decoded_words, tokenized.bounds).to_pylist()


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert as_lists(words.split_words(sliced, words.CASE_SENSITIVE)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert as_lists(words.split_words(sliced, words.ALPHANUMERIC)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("Z", "z"))
        for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=20))
def test_pack_sorted_round_trip(values):
    keys = np.array(sorted(values), np.uint64)
    assert arrays.unpack_sorted(arrays.pack_sorted(keys)).tolist() == keys.tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_balanced_slices_cover_all_segments_with_bounded_size(sizes, limit):
    groups = [
        sizes[group_slice]
        for group_slice in arrays.iter_balanced_slices(
            arrays.sizes_to_offsets(sizes), limit
        )
    ]
    assert sum(groups, []) == sizes
    assert all(group and sum(group[:-1]) <= limit for group in groups)


def test_token_cache_reencodes_words_only_after_eviction():
    cache_misses = []

    def encode_words(new_words):
        cache_misses.extend(new_words.to_pylist())
        return pa.array(list(map(list, new_words.to_pylist())), pa.list_(pa.int32()))

    tokenized = words.split_words(
        pa.array(["ab c ab", "", "c d"]), words.CASE_SENSITIVE
    )
    for capacity, expected_misses in ((1_000, 3), (1, 6)):
        cache_misses.clear()
        cache = words.TokenCache(encode_words, capacity)
        for _ in range(2):
            assert cache.encode(tokenized).to_pylist() == [
                list(b"abcab"),
                [],
                list(b"cd"),
            ]
        assert len(cache_misses) == expected_misses
