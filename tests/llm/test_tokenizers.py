"""Test that both tokenizers exactly match their reference libraries."""

import json
import weakref

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from freshjoin.llm.byte_tokenizer import ByteTokenizer
from freshjoin.llm.piece_tokenizer import (
    BacktrackingEncoder,
    PieceTokenizer,
    decode,
    encode,
    apply_bpe_merges,
)
from freshjoin.llm.vocabularies import BYTE_MODEL, PIECE_MODEL, read_vocabulary
from tests.llm.corpora import to_string_array

FRAGMENTS = [
    *"aeinrst  \n\t  \x1c\x85▁'.-=1é東🦀",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_MODEL))


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_buffer(read_vocabulary(None, BYTE_MODEL))


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_piece_encoding_matches_sentencepiece(pieces, piece_library, texts):
    encoded = pieces.encode_texts(to_string_array(*texts))
    assert encoded.to_pylist() == list(map(piece_library.encode, texts))


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8)
    )
)
@example(sequences=[[197, 1, 131], [197, 131], [1, 258, 2], [1], [2, 28705, 264]])
def test_decoding_arbitrary_ids_matches_sentencepiece(pieces, piece_library, sequences):
    decoded = pieces.decode_ids(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(piece_library.decode, sequences))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(0, 3), max_size=30
    ),
    st.text("abcd", min_size=1, max_size=40),
)
def test_backtracking_matches_bpe_merges_with_tied_scores(scores, word):
    scores = {"ab": 1, **scores}
    assert BacktrackingEncoder(scores).split(word) == apply_bpe_merges(scores, word)


def test_caches_do_not_create_reference_cycles():
    tokenizer_ref = weakref.ref(PieceTokenizer.load())
    encoder_ref = weakref.ref(BacktrackingEncoder({"ab": 1}))
    assert tokenizer_ref() is None and encoder_ref() is None


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_byte_level_bpe_matches_huggingface(byte_pairs, byte_library, texts):
    assert byte_pairs.encode_texts(to_string_array(*texts)).to_pylist() == [
        byte_library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(read_vocabulary(None, BYTE_MODEL))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteTokenizer.load(str(tmp_path / "altered.json"))
