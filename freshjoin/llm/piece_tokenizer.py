"""Encode and decode text with a SentencePiece BPE model, using a backtracking encoder.

A piece sequence is the BPE encoding of a text if and only if every adjacent pair is compatible:
applying BPE to the pair's characters yields the same two pieces. This sequence is unique, so no
merges need to run on the text itself. The encoder takes the longest match at each position, found
with an Aho-Corasick automaton, and tries shorter pieces until one is compatible with the previous
piece. If none is, it marks the position in a bitset and backtracks. No position fails twice, so
encoding takes linear time even for multi-megabyte words.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from freshjoin.llm.arrays import build_list_array, unpack_list_array
from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.tasks import SMALL_CHUNK_BYTES, Columns, with_computed_columns
from freshjoin.llm.vocabularies import PIECE_MODEL, read_vocabulary
from freshjoin.llm.words import TokenCache, split_texts

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
"""The character SentencePiece uses to represent a space."""

_PAIR_CACHE_SIZE = 1 << 18

# A control token produces no output but separates the surrounding bytes. Decode it as 0xFF, which
# never occurs in valid UTF-8, and drop that sentinel when replacing the other invalid bytes.
_CONTROL_BYTE = 0xFF
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
)
_INVALID_BYTE_REPLACEMENTS[0xDC00 + _CONTROL_BYTE] = ""


def encode(
    docs: DataFrame, tokenizer: "PieceTokenizer", round_trip: bool = False
) -> DataFrame:
    """Add the token `ids` of the full `text`, matching `sentencepiece` output without BOS or EOS.

    With `round_trip`, also add the text `decoded` from those ids. Null or empty text yields no ids.
    Rows are encoded independently without a shuffle, so duplicate rows get identical results and
    empty input gives empty output. Existing columns with the same names are overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode_texts(texts)
        return (
            {"ids": ids, "decoded": tokenizer_bc.value.decode_ids(ids)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(
        docs, text_or_empty(), encode_batch, schema, SMALL_CHUNK_BYTES
    )


def decode(sequences: DataFrame, tokenizer: "PieceTokenizer") -> DataFrame:
    """Add the text `decoded` from `ids`, matching `sentencepiece` output.

    A null list decodes to an empty string and null ids are skipped. Out-of-vocabulary ids raise.
    """
    tokenizer_bc = sequences.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(ids: pa.ListArray) -> Columns:
        return {"decoded": tokenizer_bc.value.decode_ids(ids)}

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return with_computed_columns(
        sequences, ids, decode_batch, "decoded string", SMALL_CHUNK_BYTES
    )


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(piece_id): piece_id for piece_id in piece_ids}


class PieceTokenizer:
    """A SentencePiece BPE tokenizer. Requires byte fallback and pieces that do not span words.

    Model loading and text normalisation are delegated to the `sentencepiece` library.
    """

    def __init__(self, model_proto: bytes):
        self._model_file = model_proto
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self.vocabulary_size = len(model)
        self._ids = get_text_piece_ids(model)
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        encoder = BacktrackingEncoder(
            {piece: model.get_score(i) for piece, i in self._ids.items()}
        )
        # No cache references its owner, so a worker frees them all as soon as its job finishes.
        self._memo = TokenCache(
            partial(_encode_words, encoder, self._ids, self._byte_ids)
        )
        self._is_control = np.array(
            [model.is_control(piece_id) for piece_id in range(len(model))]
        )
        self._surfaces = self._surface_table()

    def __reduce__(self):
        return type(self), (self._model_file,)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        tokenizer = cls(read_vocabulary(path, PIECE_MODEL))
        tokenizer._check_model()
        return tokenizer

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._model.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return self._memo.encode(
            split_texts(pa.array(normalised, pa.binary()), _find_word_starts)
        )

    def decode_ids(self, sequences: pa.ListArray) -> pa.StringArray:
        values, offsets = unpack_list_array(sequences)
        ids = values.to_numpy().copy()
        if ((ids < 0) | (ids >= self.vocabulary_size)).any():
            raise ValueError("an id is outside the vocabulary")
        visible_indices = np.flatnonzero(~self._is_control[ids])
        visible_offsets = np.searchsorted(visible_indices, offsets)
        ids[
            visible_indices[visible_offsets[:-1][np.diff(visible_offsets) > 0]]
        ] += self.vocabulary_size
        joined = pc.binary_join(
            build_list_array(self._surfaces.take(ids), offsets), b""
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (raw.decode(errors="surrogateescape") for raw in joined.to_pylist())
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts]
            )

    def _surface_table(self) -> pa.BinaryArray:
        """Build the id-to-bytes lookup table: all mid-text forms, then all start-of-text forms."""
        surfaces = [bytes([_CONTROL_BYTE])] * self.vocabulary_size
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([min(byte, _CONTROL_BYTE - 1)])
        start_surfaces = surfaces.copy()
        dummy_prefix = self._model.normalize("a").removesuffix("a")
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            start_surfaces[piece_id] = (
                piece.removeprefix(dummy_prefix)
                .replace(WORD_BOUNDARY_MARKER, " ")
                .encode()
            )
        return pa.array(surfaces + start_surfaces, pa.binary())

    def _check_model(self) -> None:
        if not all(map(self._model.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("the model has pieces that span words")
        sample_text = "".join(list(self._ids)[:2000])
        if self.encode_texts(pa.array([sample_text])).to_pylist() != [
            self._model.encode(sample_text)
        ]:
            raise ValueError(
                "the model is not of the merge type, or has user-defined pieces"
            )


class BacktrackingEncoder:
    """Splits a word into the pieces BPE would produce by merging in descending `scores` order."""

    def __init__(self, scores: Mapping[str, float]):
        # Single characters are always valid, via byte fallback if needed, so match only longer pieces.
        pieces = {
            piece
            for piece in scores
            if len(piece) > 1 and apply_bpe_merges(scores, piece) == [piece]
        }
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in pieces:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                filter(pieces.__contains__, prefixes), piece[0]
            )
        self._matcher.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: apply_bpe_merges(scores, left + right) == [left, right]
        )

    def split(self, word: str) -> list[str]:
        """Split a non-empty word into pieces."""
        longest_match = list(word)
        for last_pos, (start_offset, piece) in self._matcher.iter(word):
            longest_match[last_pos - start_offset] = piece

        length = len(word)
        are_compatible = self._are_compatible
        failed_bitset = bytearray(length // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while True:
            end = pos + len(piece)
            is_viable = not failed_bitset[end >> 3] & 1 << (end & 7)
            if is_viable and (not pieces or are_compatible(pieces[-1], piece)):
                pieces.append(piece)
                if end == length:
                    return pieces
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)


def apply_bpe_merges(scores: Mapping[str, float], text: str) -> list[str]:
    """Apply BPE to a short text, merging the highest-scoring pair first (leftmost on ties)."""
    pieces = list(text)
    while len(pieces) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(pieces)
        ]
        if (best_score := max(pair_scores)) == -inf:
            break
        pos = pair_scores.index(best_score)
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


def _encode_words(
    encoder: BacktrackingEncoder,
    piece_ids: Mapping[str, int],
    byte_ids: Sequence[int],
    words: pa.Array,
) -> pa.ListArray:
    ids, offsets = [], [0]
    for word in words.view(pa.string()).to_numpy(zero_copy_only=False):
        for piece in encoder.split(word):
            if (piece_id := piece_ids.get(piece)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(byte_ids[byte] for byte in piece.encode())
        offsets.append(len(ids))
    return build_list_array(np.array(ids, np.int32), np.array(offsets))


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of word boundary markers."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]
