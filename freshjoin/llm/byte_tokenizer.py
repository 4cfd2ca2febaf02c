"""Byte-level BPE using the `tokenizers` library, cached so each distinct word is encoded once."""

import json
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freshjoin.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    build_list_array,
    unpack_string_array,
)
from freshjoin.llm.vocabularies import BYTE_MODEL, read_vocabulary
from freshjoin.llm.words import SPACE, TokenCache, split_texts

_WORDS_PER_TEXT = 200

_MAY_END_WHITE_SPACE = np.zeros(256, bool)
_MAY_END_WHITE_SPACE[
    [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
] = True


class ByteTokenizer:
    """Produces the same ids as `tokenizers` does on the full text, without adding special tokens.

    Special tokens that appear literally in the text map to their ids, as is the library's default.
    """

    def __init__(self, model_bytes: bytes):
        self._model_file = model_bytes
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # Vocabulary tokens use one character per byte, whereas added tokens are plain text.
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._token_bytes = np.array(list(map(len, tokens)))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._memo = TokenCache(self._encode_words)

    def __reduce__(self):
        return type(self), (self._model_file,)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tokenizer. Raise `ValueError` if a word's ids could depend on its context."""
        model_bytes = read_vocabulary(path, BYTE_MODEL)
        config = json.loads(model_bytes)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        modifies_text = any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        consumes_spaces = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
        if modifies_text or consumes_spaces or not splits_at_spaces:
            raise ValueError("only a plain byte-level BPE tokenizer is supported")
        return cls(model_bytes)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(split_texts(texts, _find_safe_split_points))

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word.

        One call per word would cost more than the BPE merges, so words are concatenated wherever
        the pre-tokenizer will split them again. Token byte lengths then map tokens back to words.
        """
        content, offsets = unpack_string_array(words)
        must_split = ~np.isin(offsets, _find_safe_split_points(content))
        must_split[::_WORDS_PER_TEXT] = True
        texts = (
            build_binary_array(content, offsets[must_split])
            .view(pa.string())
            .to_pylist()
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.concatenate(
            [np.array(encode([text])[0].ids, np.int32) for text in texts]
        )
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return the indices of spaces after non-whitespace, where the pre-tokenizer also splits."""
    space_indices = np.flatnonzero(content == SPACE)
    return space_indices[~_MAY_END_WHITE_SPACE[content[space_indices - 1]]]
