"""Language identification using unigram models over a fixed, public SentencePiece vocabulary.

Each language has its own distribution over pieces. The likelihood of a text is marginalized over
all segmentations rather than taken from one tokenization, so each language can favour different
ones. Pieces never span whitespace, so the likelihood factorizes over words, and a task runs the
forward algorithm once per distinct word in a batch of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from freshjoin.llm.arrays import offsets_to_segment_ids
from freshjoin.llm.documents import text_or_empty
from freshjoin.llm.lattice import Lattice, PieceTrie
from freshjoin.llm.piece_tokenizer import WORD_BOUNDARY_MARKER, get_text_piece_ids
from freshjoin.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunk_slices,
    map_chunks,
    map_partitions,
    with_computed_columns,
)
from freshjoin.llm.training import sample_by_label
from freshjoin.llm.vocabularies import PIECE_MODEL, read_vocabulary
from freshjoin.llm.words import LOWER_CASED, Words, count_words, split_words
from freshjoin.runtime import ScratchSpace

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 3_000
ITERATIONS = 3
SMOOTHING = 0.01
"""Pseudocount added to the expected count of every piece."""

_NODES_PER_BATCH = 1 << 19
"""Limit on the word bytes in one lattice multiplied by the number of languages."""


@dataclass(frozen=True)
class LanguageIdentifier:
    vocabulary: bytes
    """A serialized SentencePiece model. Only its piece strings are used."""
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    """Shape (n_languages, n_pieces)."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str | None = None,
        rows_per_language: int = ROWS_PER_LANGUAGE,
        iterations: int = ITERATIONS,
    ) -> Self:
        """Train on `text` and `lang` using expectation-maximisation on the executors.

        Samples at most `rows_per_language` documents per language. Rows with a null `lang` or
        `doc_id` are ignored. If no rows remain, the model predicts `und` for every text.
        """
        vocabulary = read_vocabulary(vocabulary_path, PIECE_MODEL)
        labels = docs.select(
            "doc_id", col("lang").cast("string").alias("label")
        ).dropna()
        sample = sample_by_label(docs, labels, rows_per_language)
        label_counts = dict(sorted(labels.groupBy("label").count().collect()))
        log_priors = np.log(np.fromiter(label_counts.values(), float))

        def build_model(counts: np.ndarray) -> Self:
            smoothed = counts + SMOOTHING
            probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
            return cls(
                vocabulary, list(label_counts), log_priors, np.log(probabilities)
            )

        model = build_model(
            np.zeros((len(label_counts), len(_build_trie(vocabulary).pieces)))
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            word_counts = scratch.keep(_count_words_by_label(sample))
            for _ in range(iterations):
                model = build_model(model._expected_counts(word_counts))
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole `text`, and its posterior `score`.

        Texts that are null or contain no letters get `und` with score 0. Ties go to the language
        that sorts first. Rows are scored independently, without a shuffle, so duplicate rows get
        the same prediction and empty input stays empty. Columns with these names are overwritten.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, text_or_empty(), lambda texts: model_bc.value._judge(texts), schema
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (n_languages, n_texts)."""
        bag, counts = count_words(_split_space_prefixed_words(texts))
        order = np.argsort(bag.codes, kind="stable")
        text_ids = offsets_to_segment_ids(bag.bounds)[order]
        codes = bag.codes[order]
        counts = counts[order]
        totals = np.zeros((len(self.languages), len(texts)))
        for chunk in iter_chunk_slices(
            bag.distinct, _NODES_PER_BATCH // len(self.languages)
        ):
            lattice = Lattice(_build_trie(self.vocabulary), bag.distinct[chunk])
            entries = slice(*np.searchsorted(codes, [chunk.start, chunk.stop]))
            for total, word_scores in zip(
                totals, lattice.log_likelihoods(self.log_probabilities)
            ):
                weighted_scores = (
                    word_scores[codes[entries] - chunk.start] * counts[entries]
                )
                total += np.bincount(text_ids[entries], weighted_scores, len(texts))
        return totals

    def _judge(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = self.log_likelihoods(texts) + self.log_priors[:, None]
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter, log_joint.argmax(axis=0), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predictions),
            "score": posteriors * has_letter,
        }

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        """Compute the expected piece counts per language under this model (the E-step)."""
        model_bc = word_counts.sparkSession.sparkContext.broadcast(self)
        partial_counts = map_partitions(
            word_counts,
            lambda batches: [model_bc.value._count_pieces(batches)],
            "cell bigint, uses double",
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros_like(self.log_probabilities)
        counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        return counts

    def _count_pieces(self, batches: Iterator[pa.RecordBatch]) -> Columns:
        counts = np.zeros_like(self.log_probabilities)
        for batch in batches:
            for language in batch["label"].unique().to_pylist():
                row = self.languages.index(language)
                language_batch = batch.filter(pc.equal(batch["label"], language))
                for chunk in iter_chunk_slices(
                    language_batch["word"], _NODES_PER_BATCH
                ):
                    lattice = Lattice(
                        _build_trie(self.vocabulary), language_batch["word"][chunk]
                    )
                    word_counts = language_batch["uses"][chunk].to_numpy()
                    counts[row] += lattice.expected_counts(
                        self.log_probabilities[row], word_counts
                    )
        flat_indices = np.flatnonzero(counts)
        return {"cell": flat_indices, "uses": counts.flat[flat_indices]}


@lru_cache(maxsize=1)
def _build_trie(vocabulary: bytes) -> PieceTrie:
    pieces = get_text_piece_ids(SentencePieceProcessor(model_proto=vocabulary))
    return PieceTrie(
        piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in pieces
    )


def _split_space_prefixed_words(texts: pa.Array) -> Words:
    """Split texts into words, prefixing each with a space so that word-initial pieces match."""
    words = split_words(texts, LOWER_CASED)
    return words._replace(distinct=pc.binary_replace_slice(words.distinct, 0, 0, " "))


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count the occurrences (`uses`) of each `word` per `label`."""

    def count_chunk(docs: pa.RecordBatch) -> Columns:
        words = _split_space_prefixed_words(docs["text"])
        labels = docs["label"].dictionary_encode()
        label_ids = np.repeat(
            labels.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
        )
        pairs, counts = np.unique(label_ids << 32 | words.codes, return_counts=True)
        return {
            "label": labels.dictionary.take(pairs >> 32),
            "word": words.distinct.take(pairs & 0xFFFFFFFF),
            "uses": counts,
        }

    partial_counts = map_chunks(
        sample, count_chunk, "label string, word binary, uses bigint", CHUNK_BYTES
    )
    totals = partial_counts.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
    return totals.sortWithinPartitions("label")
