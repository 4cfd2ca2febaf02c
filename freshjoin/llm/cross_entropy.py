"""Score documents by the cross-entropy difference between a target and a background model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data", 2010. The two n-gram
models share the same order, smoothing and vocabulary. The vocabulary consists of the words that
occur repeatedly in the target; both models map all other words to a single unknown token.

Nothing is pruned, sampled or broadcast. The models are stored as distributed counts, and each block
of documents is joined with the totals for its words, then with those for its n-grams. Words and
n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode

from freshjoin.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    pack,
    pack_sorted,
    mix64,
    unpack,
    unpack_sorted,
)
from freshjoin.llm.blocks import (
    LocalCounts,
    join_to_blocks,
    count_across_blocks,
    estimate_shard_count,
    store_blocks,
    totals_per_block,
    unpack_totals,
)
from freshjoin.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from freshjoin.llm.tasks import Columns, map_chunks, map_large_rows
from freshjoin.llm.words import LOWER_CASED, hash_words, split_words
from freshjoin.runtime import ScratchSpace, materialize

BLOCK_BYTES = 6 << 20

_END, _UNKNOWN, _BEGIN = (np.uint64(key) for key in range(3))
"""Keys of the special tokens. `_END` sorts first, so its code is 0 in every block."""

_TARGET, _BACKGROUND = range(2)
_BLOCK_SCHEMA = f"""doc_keys array<{DOC_KEY_TYPE}>, doc_lengths array<bigint>, n_tokens bigint,
    word_keys binary, codes binary"""
_SCORE_SCHEMA = f"doc_key {DOC_KEY_TYPE}, n_tokens bigint, target_bits double, background_bits double"


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models."""

    order: int = 2
    min_target_count: int = 2
    """Minimum number of occurrences in the target for a word to be in the vocabulary."""
    prior_weight: float = 1000.0
    """P(word | context) = (count + prior_weight * P(word | shorter context)) / (count of the
    context + prior_weight). Unigrams use add-one smoothing."""

    def __post_init__(self):
        if self.order < 1 or self.prior_weight <= 0:
            raise ValueError("order and prior_weight must be positive")


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row of `docs`. Lower scores indicate greater similarity to the target.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus an end token. A null
    or empty text has only the end token. The background model is trained on all rows, and the
    target model on those whose `doc_id` is in `target`; null ids never match. Scoring is
    leave-one-out: a row's own counts are excluded from both models, so being in the target gives it
    no advantage. Duplicate rows are all counted and get equal scores. Other columns are ignored.
    An empty `target` makes every word out-of-vocabulary, and empty `docs` produce no rows.

    Returns:
        For each row: `doc_id`, `n_tokens`, the two cross-entropies `target_bits` and
        `background_bits` in bits per token, their difference `score`, and `doc_key`.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        encoded = map_chunks(
            select_keyed_texts(docs), _encode_block, _BLOCK_SCHEMA, block_bytes
        )
        stored = store_blocks(encoded, scratch.new_path())
        num_shards = estimate_shard_count(
            stored, col("n_tokens") * max(settings.order - 1, 1)
        )
        blocks = join_to_blocks(
            stored, scratch.keep(_get_target_doc_indices(stored, target))
        )

        summarise = partial(_summarise_counts, settings=settings)
        word_totals = scratch.keep(
            count_across_blocks(blocks, _count_block_words, num_shards, summarise)
        )
        corpus = _Corpus.of(word_totals)
        blocks = join_to_blocks(blocks, totals_per_block(word_totals, "word_totals"))

        ngram_totals = count_across_blocks(
            blocks, partial(_count_block_ngrams, settings=settings), num_shards
        )
        blocks = join_to_blocks(blocks, totals_per_block(ngram_totals, "ngram_totals"))

        scores = map_large_rows(
            blocks, partial(_scores, settings=settings, corpus=corpus), _SCORE_SCHEMA
        )
        return materialize(
            scores.selectExpr(
                "doc_key.doc_id",
                "n_tokens",
                "target_bits",
                "background_bits",
                "target_bits - background_bits AS score",
                "doc_key",
            )
        )


def _get_target_doc_indices(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Return the indices of the target documents within each block."""
    block_docs = blocks.select(
        "block", posexplode("doc_keys.doc_id").alias("row", "doc_id")
    )
    target_docs = block_docs.join(target.select("doc_id").distinct(), "doc_id", "semi")
    return target_docs.groupBy("block").agg(collect_list("row").alias("target_rows"))


def _encode_block(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"], LOWER_CASED)
    keys, inverse = np.unique(
        np.append(hash_words(words.distinct), _END), return_inverse=True
    )
    codes = np.insert(inverse[words.codes], words.bounds[1:], 0)
    return {
        "doc_keys": build_list_array(docs["doc_key"]),
        "doc_lengths": build_list_array(np.diff(words.bounds) + 1),
        "n_tokens": [len(codes)],
        "word_keys": [pack_sorted(keys)],
        "codes": [pack(codes)],
    }


def _is_in_vocabulary(
    keys: np.ndarray, totals: np.ndarray, settings: NgramSettings
) -> np.ndarray:
    return (totals[_TARGET] >= settings.min_target_count) | (keys == _END)


def _summarise_counts(
    keys: np.ndarray, totals: np.ndarray, settings: NgramSettings
) -> list[int]:
    in_vocab = _is_in_vocabulary(keys, totals, settings)
    return [in_vocab.sum(), *totals.sum(axis=1), *totals[:, ~in_vocab].sum(axis=1)]


class _Corpus(NamedTuple):
    """Corpus statistics summed over all shard summaries. Each list has one entry per model."""

    vocabulary_size: int
    tokens: list[int]
    unknown_tokens: list[int]

    @classmethod
    def of(cls, shard_totals: DataFrame) -> "_Corpus":
        sums = shard_totals.agg(*(F.sum(col("summary")[i]) for i in range(5))).first()
        num_known_words, *counts = (value or 0 for value in sums)
        return cls(num_known_words + 1, counts[:2], counts[2:])


class _Block:
    """A decoded block row, including the columns joined to it so far."""

    def __init__(self, row: dict):
        self.word_keys = unpack_sorted(row["word_keys"])
        self.codes = unpack(row["codes"])
        self.word_totals = unpack_totals(row.get("word_totals"), 2)
        self.lengths = row["doc_lengths"].to_numpy()
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.is_target = np.zeros(len(self.lengths), bool)
        if row["target_rows"] is not None:
            self.is_target[row["target_rows"].to_numpy()] = True

    def tally(self, codes: np.ndarray, num_codes: int) -> np.ndarray:
        """Count the occurrences of each code per model. The last axis of `codes` indexes tokens."""
        target_codes = codes[..., self.per_token(self.is_target)]
        return np.array(
            [np.bincount(c.ravel(), minlength=num_codes) for c in (target_codes, codes)]
        )

    def ngrams(self, settings: NgramSettings) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys and each token's n-gram code for every order >= 2."""
        in_vocab = _is_in_vocabulary(self.word_keys, self.word_totals, settings)
        lower_order_keys = token_keys = np.where(in_vocab, self.word_keys, _UNKNOWN)[
            self.codes
        ]
        keys = np.empty((settings.order - 1, len(token_keys)), np.uint64)
        for order, order_keys in enumerate(keys, 2):
            context = mix64(
                self.previous(lower_order_keys, _BEGIN) + np.uint64(order << 32)
            )
            lower_order_keys = order_keys[:] = mix64(context ^ token_keys)
        unique_keys, codes = np.unique(keys, return_inverse=True)
        return unique_keys, codes.reshape(keys.shape)

    def previous(
        self, values: np.ndarray, fill_value: np.ndarray | np.integer
    ) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def in_own_document(self, codes: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's code."""
        doc_code_pairs = (
            offsets_to_segment_ids(sizes_to_offsets(self.lengths)) << 32 | codes
        )
        _, inverse, counts = np.unique(
            doc_code_pairs, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


def _count_block_words(row: dict) -> LocalCounts:
    block = _Block(row)
    return block.word_keys, block.tally(block.codes, len(block.word_keys))


def _count_block_ngrams(row: dict, settings: NgramSettings) -> LocalCounts:
    block = _Block(row)
    keys, codes = block.ngrams(settings)
    return keys, block.tally(codes, len(keys))


def _scores(row: dict, settings: NgramSettings, corpus: _Corpus) -> Iterator[Columns]:
    block = _Block(row)
    in_vocab = _is_in_vocabulary(block.word_keys, block.word_totals, settings)
    word_codes = np.where(in_vocab[block.codes], block.codes, len(in_vocab))
    word_totals = np.column_stack([block.word_totals, corpus.unknown_tokens])
    ngram_totals = unpack_totals(row["ngram_totals"], 2)
    orders = [
        (word_totals, word_codes),
        *((ngram_totals, c) for c in block.ngrams(settings)[1]),
    ]
    doc_counts_by_order = [block.in_own_document(codes) for _, codes in orders]

    def compute_cross_entropy(model: int, in_training_set: np.ndarray) -> np.ndarray:
        """Return each document's leave-one-out cross-entropy under `model`."""
        counts = (
            totals[model, codes] - doc_counts * block.per_token(in_training_set)
            for (totals, codes), doc_counts in zip(orders, doc_counts_by_order)
        )
        num_other_tokens = corpus.tokens[model] - block.lengths * in_training_set
        num_other_docs = word_totals[model, 0] - in_training_set
        lower_order_counts = next(counts)
        probs = (lower_order_counts + 1) / block.per_token(
            num_other_tokens + corpus.vocabulary_size
        )
        for ngram_counts in counts:
            probs = ngram_counts + settings.prior_weight * probs
            probs /= (
                block.previous(lower_order_counts, num_other_docs)
                + settings.prior_weight
            )
            lower_order_counts = ngram_counts
        return -np.add.reduceat(np.log2(probs), block.firsts) / block.lengths

    yield {
        "doc_key": row["doc_keys"],
        "n_tokens": block.lengths,
        "target_bits": compute_cross_entropy(_TARGET, block.is_target),
        "background_bits": compute_cross_entropy(
            _BACKGROUND, np.ones_like(block.is_target)
        ),
    }
